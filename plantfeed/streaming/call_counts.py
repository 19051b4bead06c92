"""Hourly counts of the crawler's calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import extract_date, truncate_to_hour
from plantfeed.jobs import job
from plantfeed.sources.folders import resolve_output_folder
from plantfeed.sources.http_feeds import MAX_TRIES
from plantfeed.sources.partitioned_table import PartitionedTable
from plantfeed.sources.tables import stream_table
from plantfeed.streaming.runtime import Journal, run_stream

_CALLS_SCHEMA = "response_id bigint, kind string, hour timestamp_ntz, tries int, answered boolean, size int"
_COUNTS_SCHEMA = (
    "kind string, hour timestamp_ntz, call_count bigint, try_count bigint, "
    "unanswered_count bigint, byte_count bigint, day date"
)


class CallCounts:
    """Sink that counts distinct calls, attempts and response bytes per kind and hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/calls"
        self.calls = Journal(spark, f"{self.root}/calls", _CALLS_SCHEMA)
        self.counts = PartitionedTable(
            spark, f"{self.root}/counts", _COUNTS_SCHEMA, "day"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write new calls to the journal and recompute the counts for the affected days."""
        calls = batch_df.select(
            "response_id",
            "kind",
            truncate_to_hour("requested_at").alias("hour"),
            F.expr(
                f"nvl2(body, least(size(errors) + 1, {MAX_TRIES}), {MAX_TRIES}) AS tries"
            ),
            F.expr("body IS NOT NULL AS answered"),
            F.expr("coalesce(octet_length(body), 0) AS size"),
            extract_date("requested_at").alias("day"),
        )
        if days := self.calls.record_new(calls, batch_id):
            self.counts.replace(
                self.calls.read(days)
                .groupBy("day", "kind", "hour")
                .agg(
                    F.expr("count(*) AS call_count"),
                    F.expr("sum(tries) AS try_count"),
                    F.expr("count_if(NOT answered) AS unanswered_count"),
                    F.expr("sum(size) AS byte_count"),
                )
            )

    def read(self) -> DataFrame:
        """Return the counts for all hours so far, including incomplete hours."""
        return self.counts.read().drop("day")


@job
def stream_call_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly call and attempt counts per kind, to monitor the quota consumed by retries.

    Each response is counted exactly once, even if it arrives late or is redelivered.
    """
    responses = stream_table(spark, data_dir, "plant_responses", files_per_batch)
    return run_stream(
        responses, CallCounts(spark, resolve_output_folder(spark, out_dir)), every
    )
