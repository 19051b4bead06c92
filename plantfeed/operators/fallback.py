"""Forward-fill failed hours with the previous hour's snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import is_consecutive_hour


def resolve_source_hours(
    hours_df: DataFrame,
    feed_keys: Sequence[str],
    has_snapshot: Column,
    falls_back: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``source_hour``, the hour of the snapshot to use for each feed and ``snapshot_hour``.

    An hour matching ``has_snapshot`` is its own source. An hour matching ``falls_back`` inherits
    the source of the immediately preceding hour, so fallbacks chain until an hour has no source.
    The ``carry`` columns are replaced with the source hour's values, or null if there is no source.

    ``hours_df`` has one row per feed and hour, so window size is bounded by the time span, and
    snapshots only need to be joined once regardless of chain length.
    """
    window = Window.partitionBy(*feed_keys).orderBy("snapshot_hour")
    is_consecutive = is_consecutive_hour("snapshot_hour", window)
    fields = {"source_hour": "snapshot_hour", **{column: column for column in carry}}
    source = F.struct(
        *(F.when(has_snapshot, F.col(old)).alias(new) for new, old in fields.items())
    )
    return (
        hours_df.withColumn(
            "_source", F.when(has_snapshot | ~(falls_back & is_consecutive), source)
        )
        .withColumn("_source", F.last("_source", ignorenulls=True).over(window))
        .drop(*carry)
        .select("*", "_source.*")
        .drop("_source")
    )
