"""Skew-tolerant joins against lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. The false positive rate is about 10% at six million keys.
_SIEVE_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys`` and ``condition``, letting Spark split hot keys.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions of
    ``rows`` across tasks. This AQE skew join optimization requires that both sides come directly
    from a shuffle and that no later step relies on the join's partitioning. Neither holds when rows
    are joined back to their own aggregate. Adding a redundant join key that nothing else is
    partitioned by ensures both.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS _lane"
    aliases = {key: f"_their_{key}" for key in (*keys, "_lane")}
    join_expr = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    lookup_df = lookup_df.selectExpr("*", hash_expr).withColumnsRenamed(aliases)
    joined_df = rows.selectExpr("*", hash_expr).join(lookup_df, F.expr(join_expr), how)
    return joined_df.drop("_lane", *aliases.values())


def split_by_possible_match(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches.

    Only the possible matches need to be joined. The ``keys`` of ``lookup_df`` are broadcast as a
    Bloom filter of bounded size, so false positives increase as it fills up.

    Rows with equal keys go to the same output. Each output scans both inputs independently.
    """
    # Cast keys to a common type, since equal numbers of different types hash differently.
    key_types = rows.select(*keys).union(lookup_df.select(*keys)).dtypes
    hash_expr = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in key_types)})"
    )
    word_index = f"pmod({hash_expr}, {_SIEVE_WORDS}) AS _word"
    bitmask = (
        f"(1L << int({hash_expr} >>> 58)) | (1L << int(({hash_expr} >>> 52) & 63))"
    )
    bloom_df = lookup_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.selectExpr("*", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return tuple(
        joined_df.filter(cond).select(rows.columns) for cond in (may_match, ~may_match)
    )


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows`` whose ``keys`` are not in ``lookup_df``, shuffling only possible matches."""
    candidates_df, unmatched_df = split_by_possible_match(rows, lookup_df, keys)
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df.select(*keys).distinct(), list(keys), "left_anti")
    )
