"""Exact token counts from a prefix scan over the state maps of a text's chunks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import document_key, text_or_empty
from plantfeed.llm.spans import chunk_text
from plantfeed.llm.transducer import StateMap, Transducer, read_merges
from plantfeed.operators.row_work import with_python_columns
from plantfeed.sources.folders import stage

_STATE_MAP_SCHEMA = "struct<head: string, tokens: bigint, exit: binary>"
_CHARS_PER_BATCH = 1 << 19


def count_tokens(
    docs: DataFrame, model_path: str, *, token_limit: int = 4096, **chunk_options: int
) -> DataFrame:
    """Count the tokens in each document using the SentencePiece model at ``model_path``.

    The result has ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit``
    (the end offset of the last chunk whose cumulative count is within ``token_limit``). BOS and EOS
    tokens are not counted, and their literal strings are tokenized as ordinary text. A null or
    empty text has no tokens. Duplicate documents produce a single row.
    """
    end_within_limit = F.when(
        F.col("tokens_so_far") <= token_limit, F.col("end")
    ).otherwise(0)
    return (
        token_offsets(docs, model_path, **chunk_options)
        .groupBy("doc_key")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.max_by("tokens_so_far", "chunk").alias("n_tokens"),
            F.max(end_within_limit).alias("chars_within_limit"),
        )
        .selectExpr(
            "doc_key.doc_id",
            "n_bytes",
            "n_tokens",
            f"n_tokens > {token_limit} AS over_limit",
            "chars_within_limit",
        )
    )


def token_offsets(
    docs: DataFrame, model_path: str, *, chunk_chars: int = 8192, fan_in: int = 512
) -> DataFrame:
    """Return the cumulative token count at the end of each chunk of each document.

    The columns are ``doc_key``, ``chunk``, ``end`` (in code points), ``n_bytes`` and
    ``tokens_so_far``. Chunks may split a word and are processed independently. Their state maps are
    composed in blocks of ``fan_in``, a prefix scan over a document's blocks finds each block's
    entry state, and each block is then scanned from that state. With the defaults no group has more
    than 512 members, even for a 2 GB text.
    """
    # The vocabulary has a fixed size, so it is safe to broadcast. Workers keep broadcast values
    # between tasks, which also preserves the transitions they have cached.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"merges": read_merges(model_path)}
    )

    def get_transducer() -> Transducer:
        if "transducer" not in model_broadcast.value:
            model_broadcast.value["transducer"] = Transducer(
                model_broadcast.value["merges"]
            )
        return model_broadcast.value["transducer"]

    def compute_state_maps(texts: list[str]) -> Iterator[tuple[StateMap]]:
        batch_ids = (
            offset // _CHARS_PER_BATCH for offset in accumulate(map(len, texts))
        )
        for _, batch in groupby(texts, lambda _: next(batch_ids)):
            yield from zip(get_transducer().state_maps(list(batch)))

    def sweep_up(blocks: list[list[dict]]) -> Iterator[tuple[StateMap]]:
        for maps in blocks:
            yield (reduce(get_transducer().compose, _state_maps(maps)),)

    def scan_block_totals(
        totals_by_doc: list[list[dict]],
    ) -> Iterator[tuple[list[StateMap]]]:
        compose = get_transducer().compose
        initial_state = get_transducer().opening()
        for totals in totals_by_doc:
            yield (
                list(
                    accumulate(_state_maps(totals[:-1]), compose, initial=initial_state)
                ),
            )

    def sweep_down(
        entry_states: list[dict], blocks: list[list[dict]]
    ) -> Iterator[tuple[list[int]]]:
        for entry_state, maps in zip(entry_states, blocks):
            prefixes = accumulate(
                _state_maps([entry_state, *maps]), get_transducer().compose
            )
            yield (list(map(get_transducer().count, prefixes))[1:],)

    chunks = _chunk_documents(docs, chunk_chars)
    sorted_chunks_sql = (
        "sort_array(collect_list(struct(struct(chunk, end, n_bytes) AS chunk, map)))"
    )
    blocks = (
        with_python_columns(
            chunks,
            compute_state_maps,
            ["text"],
            f"map {_STATE_MAP_SCHEMA}",
            drop=["text"],
        )
        .dropDuplicates(["doc_key", "chunk"])
        .groupBy("doc_key", F.expr(f"chunk DIV {fan_in} AS block"))
        .agg(F.expr(sorted_chunks_sql).alias("members"))
        .selectExpr(
            "doc_key", "block", "members.chunk AS chunks", "members.map AS maps"
        )
    )
    blocks = stage(
        with_python_columns(blocks, sweep_up, ["maps"], f"total {_STATE_MAP_SCHEMA}")
    )
    totals = blocks.groupBy("doc_key").agg(
        F.expr("sort_array(collect_list(struct(block, total))).total AS totals")
    )
    entry_states = with_python_columns(
        totals,
        scan_block_totals,
        ["totals"],
        f"entries array<{_STATE_MAP_SCHEMA}>",
        ["totals"],
    )
    blocks_with_state = blocks.drop("total").join(
        entry_states.selectExpr("doc_key", "posexplode(entries) AS (block, entry)"),
        ["doc_key", "block"],
    )
    input_columns = ["entry", "maps"]
    return (
        with_python_columns(
            blocks_with_state,
            sweep_down,
            input_columns,
            "counts array<bigint>",
            drop=input_columns,
        )
        .selectExpr("doc_key", "inline(arrays_zip(chunks, counts))")
        .selectExpr(
            "doc_key", "chunks.*", "if(chunks.end = 0, 0, counts) AS tokens_so_far"
        )
    )


def _chunk_documents(docs: DataFrame, size: int) -> DataFrame:
    """Split documents into chunks, rebalancing all but the first of each across the cluster."""
    texts = docs.select(document_key(), text_or_empty())
    first_chunks = texts.selectExpr(
        "doc_key", "0 AS chunk", f"left(text, {size}) AS text"
    )
    remaining_chunks = (
        texts.filter(F.octet_length("text") > size)
        .select(
            "doc_key",
            F.posexplode(chunk_text(F.col("text"), size)).alias("chunk", "text"),
        )
        .filter("chunk > 0")
        .hint("rebalance", "doc_key", "chunk")
    )
    return first_chunks.union(remaining_chunks).selectExpr(
        "*", f"chunk * {size}L + length(text) AS end", "octet_length(text) AS n_bytes"
    )


def _state_maps(structs: list[dict]) -> Iterator[StateMap]:
    return (StateMap(**fields) for fields in structs)
