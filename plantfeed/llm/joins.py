"""Skew-tolerant joins and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantfeed.sources.folders import stage

BROADCAST_SETTING = "spark.plantfeed.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_MAX_HOT_KEYS = 16_384
_MIN_ROWS_PER_SALT = 64


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size as JSON is within the ``BROADCAST_SETTING`` limit.

    Larger tables use a shuffle join. Measuring the size scans ``df``, so it should be materialized.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a materialized ``df`` to ``lookup_df`` with null-safe equality, salting hot keys.

    ``lookup_df`` must be unique on ``key``. Each hot key gets a number of salts proportional to its
    row count, and its rows are distributed by the hash of ``spread_by``. Only the lookup rows for
    hot keys are replicated. A key must have more than 1 / ``_MAX_HOT_KEYS`` of the rows to be hot,
    which bounds the size of the broadcast hot key list.
    """
    rows_per_salt = max(_MIN_ROWS_PER_SALT, df.count() / _MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        df.groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salted_key(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, F.xxhash64(key) == F.col("_hash"), "left")
            .withColumn("_salt", salt)
            .withColumn("_salted_key", F.struct(key, "_salt"))
            .drop("_hash", "_salts", "_salt")
        )

    df = add_salted_key(df, F.pmod(F.xxhash64(spread_by), n_salts))
    lookup_df = add_salted_key(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(key)
    return df.join(lookup_df, "_salted_key", "left").drop("_salted_key")


def aggregate_preceding_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum, min or max of ``value_col`` over a group's preceding rows.

    The result is null for a group's first row. A window over ``group_cols`` would put an entire
    group in one task. Instead, the rows are range-partitioned into roughly equal parts, each
    starting with a carry-over row that holds the group's aggregate over earlier partitions. The
    partitions are staged because their bounds come from sampling, which also scans ``df`` again.
    """
    partitioned = stage(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over_rows = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(
            value_col,
            agg_func(value_col).over(
                preceding.partitionBy(*group_cols).orderBy("_range")
            ),
        )
        .filter(F.col(value_col).isNotNull())
        .withColumn("_is_given", F.lit(False))
    )
    partition_window = preceding.partitionBy(*group_cols, "_range").orderBy(
        "_is_given", *order_cols
    )
    return (
        partitioned.withColumn("_is_given", F.lit(True))
        .unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(partition_window))
        .filter("_is_given")
        .drop("_range", "_is_given")
    )
