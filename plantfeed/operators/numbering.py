"""Assign consecutive row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantfeed.operators.row_work import bounded_task_count
from plantfeed.sources.folders import ScratchFolder

# Expands each row into the records it represents, preserving order and without a shuffle.
Unpack = Callable[[DataFrame], DataFrame]


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchFolder,
    partition_by: Sequence[str] = (),
    derived_cols: Mapping[str, Column] | None = None,
    unpack: Unpack | None = None,
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``id`` per ``group_by`` group, ordered by ``order_by``.

    A window over ``group_by`` would sort each group in a single task. Instead, rows are split into
    sorted range partitions of similar size regardless of skew: the input partition ID breaks ties,
    so even duplicate rows are distributed. A row's number is its position within its range plus
    the group's row count in preceding ranges.

    Range boundaries are randomly sampled, so the ranges are materialized in ``scratch`` to keep
    them stable before counting. The result stays clustered by group and can be written by group
    without another shuffle. ``group_by`` is intended for kinds and hours, not high-cardinality
    keys. Filters on the grouping columns listed in ``partition_by`` benefit from partition pruning.
    ``derived_cols`` adds columns computed from ``group_by`` without evaluating them for every row.

    If ``unpack`` is provided, each input row is a container such as a file. Only the containers
    are shuffled and sorted, and the unpacked records are numbered.
    """
    range_keys = [*group_by, "_range"]
    # Spark would otherwise size tasks by the container rows, which may hold only file names.
    num_partitions_arg = [bounded_task_count(df)] if unpack else []
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*num_partitions_arg, *group_by, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*partition_by, *group_by, *order_by)
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ranges_df = scratch.stage(
        (unpack(sorted_df) if unpack else sorted_df).withColumns(position_cols),
        *partition_by,
    )
    group_window = Window.partitionBy(*group_by)
    preceding_count = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    offsets_df = scratch.stage(
        ranges_df.groupBy(range_keys)
        .agg(F.expr("count(*) AS size"), F.expr("min(_place) AS first_place"))
        .select(
            *range_keys,
            (preceding_count - F.col("first_place")).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
            *(column.alias(name) for name, column in (derived_cols or {}).items()),
        )
    )
    # Broadcast the offsets (one per group and range) to avoid shuffling all rows again.
    return (
        ranges_df.join(F.broadcast(offsets_df), range_keys)
        .withColumn("id", F.expr("_place + _offset"))
        .drop("_range", "_place", "_offset")
    )
