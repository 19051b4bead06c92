"""Query execution and state storage shared by the streaming jobs.

Feeds can deliver a day late and sensor clocks can reset by decades, but no data may be dropped.
This rules out a watermark, and without one Spark's state store would grow unbounded. The jobs keep
their state in Parquet journals partitioned by day instead, and each micro-batch reads only the
affected partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantfeed.sources.folders import ScratchFolder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)


class StreamSink(Protocol):
    """A ``foreachBatch`` sink that applies micro-batches to stored tables.

    Spark can replay the last micro-batch after a restart, so :meth:`apply` must be idempotent. The
    checkpoint is stored under ``root`` and must be kept or moved together with the tables.
    """

    root: str

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    def read(self) -> DataFrame:
        """Return the current result."""


def start(
    stream: DataFrame, sink: StreamSink, every: timedelta | None = None
) -> StreamingQuery:
    """Start writing ``stream`` to ``sink``, resuming from its checkpoint.

    ``every`` is the trigger interval. If omitted, the query processes all available data and stops.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(sink.apply)
    writer = writer.option("checkpointLocation", f"{sink.root}/checkpoint")
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()


def run_stream(
    stream: DataFrame, sink: StreamSink, every: timedelta | None = None
) -> DataFrame:
    """Run the stream with :func:`start`, await termination and return the sink's result."""
    start(stream, sink, every).awaitTermination()
    return sink.read()


class Journal(PartitionedTable):
    """A log of ingested rows, partitioned by ``day`` and ``batch_id``.

    Each micro-batch writes only its own partitions, so a replay overwrites its previous output.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        super().__init__(
            spark, path, f"{schema_ddl}, day date, batch_id bigint", "day", "batch_id"
        )
        self.columns = self.schema.names[:-1]

    def record(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write ``df`` under ``batch_id`` and return the days written, sorted."""
        self.replace(df.select(*self.columns, F.lit(batch_id).alias("batch_id")))
        partition_paths = self.folder.matching(f"day=*/batch_id={batch_id}")
        return sorted(
            path.split("/")[-2].removeprefix("day=") for path in partition_paths
        )

    def record_new(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write ``df``, deduplicated across this and earlier batches; return the days written."""
        distinct_df = df.select(self.columns).distinct()
        if not self.exists():
            return self.record(distinct_df, batch_id)
        with ScratchFolder(self.spark) as scratch:
            distinct_df = scratch.stage(distinct_df)
            existing_df = self.read(
                collect_partition_values(distinct_df, "day")
            ).filter(f"batch_id < {batch_id}")
            return self.record(
                distinct_df.join(existing_df, self.columns, "left_anti"), batch_id
            )


def expand_days(days: Iterable[str], margin: timedelta) -> list[str]:
    """Return ``days`` and every day within ``margin`` of any time in them, sorted."""
    margin_days = math.ceil(margin / timedelta(days=1))
    ordinals = [date.fromisoformat(day).toordinal() for day in days]
    expanded = {
        day + offset
        for day in ordinals
        for offset in range(-margin_days, margin_days + 1)
    }
    return sorted(
        str(date.fromordinal(day))
        for day in expanded
        if 1 <= day <= date.max.toordinal()
    )
