r"""A reversible chat template that prevents control-token injection.

A conversation is ``<s>`` followed by ``<|role|>\ntext</s>\n`` for each turn. Roles and texts are
escaped by inserting a backslash after every backslash and after the first character of each
control string.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.spans import bind, prefix_scan, span, span_texts

_BEGIN = "<s>"
_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
# The template's delimiters, plus special tokens used by common tokenizers.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape control strings and backslashes in ``text``. Null becomes an empty string."""
    pattern = "|".join(map(re.escape, ("\\", *CONTROL_STRINGS)))
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"(?={pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_turns(
    turns: DataFrame, conversation_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Render ``turns`` (``role``, ``text``) as one string per conversation, sorted by ``order_by``.

    Returns the ``conversation_keys`` columns, ``n_turns``, ``text`` and ``loss_spans``. Loss spans
    are the character ranges of the assistant's messages, excluding delimiters. An empty message has
    an empty span.
    """
    turn = F.struct(
        order_by,
        F.concat(F.lit(_ROLE_START), escape(F.col("role")), F.lit(_ROLE_END)).alias(
            "opening"
        ),
        escape(F.col("text")).alias("body"),
        F.col("role").eqNullSafe(TARGET_ROLE).alias("is_learnt"),
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["opening"], turn["body"], F.lit(_TURN_END))

    def build_loss_spans(offsets: Column) -> Column:
        def build_body_span(turn: Column, index: Column) -> Column:
            start = len(_BEGIN) + offsets[index] + F.length(turn["opening"])
            return F.when(
                turn["is_learnt"], span(start, start + F.length(turn["body"]))
            )

        return F.array_compact(F.transform("turns", build_body_span))

    lengths = F.transform("turns", lambda turn: F.length(render_turn(turn)))
    return (
        turns.groupBy(*conversation_keys)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            *conversation_keys,
            F.size("turns").cast("bigint").alias("n_turns"),
            F.concat_ws("", F.lit(_BEGIN), F.transform("turns", render_turn)).alias(
                "text"
            ),
            bind(prefix_scan(lengths, operator.add), build_loss_spans).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        role, body = (F.split(turn, re.escape(_ROLE_END), 2)[index] for index in (0, 1))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    pattern = f"(?s){re.escape(_ROLE_START)}(.*?){re.escape(_TURN_END)}"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), parse_turn)


def extract_target_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the parts of a formatted conversation covered by ``loss_spans``."""
    return unescape(F.array_join(span_texts(text, loss_spans), ""))
