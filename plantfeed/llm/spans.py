"""Column expressions for finding and extracting text spans.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
Naive versions of these expressions are quadratic in the text length, so these work in blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 512


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra ``fields``."""
    columns = {"start": start, "end": end, **fields}
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def chunk_text(text: Column, size: int) -> Column:
    """Split ``text`` into an array of chunks of ``size`` code points; the last may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregate (e.g. sum or max) of the integer ``values``."""

    def scan_block(initial: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        def get_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _BLOCK_SIZE - 1, F.size(values))
            )
            return F.transform(
                indices, lambda index: F.coalesce(F.get(values, index), F.lit(0))
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE)), get_block
        )

    def scan_all_blocks(blocks: Column) -> Column:
        def exclusive_scan(block: Column, initial: Column) -> Column:
            return F.slice(scan_block(initial, block), 1, F.size(block))

        def reduce_block(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda acc, value: combine(acc, value))

        return F.flatten(
            F.zip_with(
                blocks,
                exclusive_scan(F.transform(blocks, reduce_block), F.lit(0)),
                exclusive_scan,
            )
        )

    return bind(bind(values, split_into_blocks), scan_all_blocks)


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with a ``value``."""

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda value, i: span(
                    ends[i + 1] - F.length(value), ends[i + 1], value=value
                ),
            )

        offset_deltas = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        spans = bind(prefix_scan(offset_deltas, operator.add), build_spans)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each of ``spans``, or an empty string where ``end <= start``."""

    def extract_spans(blocks: Column) -> Column:
        def extract_span(bounds: Column) -> Column:
            start = bounds["start"]
            length = F.greatest(bounds["end"] - bounds["start"], F.lit(0))
            block_indices = F.sequence(
                *(
                    (offset / _BLOCK_SIZE).cast("int")
                    for offset in (start, start + length)
                )
            )
            enclosing_text = F.array_join(
                F.transform(block_indices, lambda index: F.get(blocks, index)), ""
            )
            return F.substring(enclosing_text, start % _BLOCK_SIZE + 1, length)

        return F.transform(spans, extract_span)

    return bind(chunk_text(text, _BLOCK_SIZE), extract_spans)
