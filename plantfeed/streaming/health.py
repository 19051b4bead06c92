"""Streaming jobs that monitor feed health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import extract_date, epoch_seconds, seconds_between
from plantfeed.jobs import job
from plantfeed.kinds import FEED_KEYS
from plantfeed.operators.lookup import lookup
from plantfeed.sources.audit_log import extract_logged_failures
from plantfeed.sources.folders import resolve_output_folder
from plantfeed.sources.partitioned_table import PartitionedTable
from plantfeed.sources.tables import stream_table
from plantfeed.sources.xml_payloads import classify_payloads
from plantfeed.streaming.runtime import Journal, expand_days, run_stream

# Number of consecutive failed calls after which a feed is considered down.
DOWN_AFTER_FAILURES = 3
BURST_GAP = timedelta(minutes=90)

_CALLS_SCHEMA = "kind string, plant string, requested_at timestamp_ntz, response_id bigint, ok boolean"
_STATUS_SCHEMA = (
    "plant string, call_count bigint, last_call_at timestamp_ntz, last_ok_at timestamp_ntz, "
    "failure_streak bigint, state string, last_ok_id bigint, kind string"
)
_FAILURES_SCHEMA = (
    "plant string, kind string, logged_at timestamp_ntz, source string, message string"
)
_BURSTS_SCHEMA = (
    "plant string, start_time timestamp_ntz, end_time timestamp_ntz, failure_count bigint, "
    "kinds array<string>, superseded boolean, end_day date"
)


class FeedHealth:
    """Sink that maintains one status row per plant feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/feed_health"
        self.calls = Journal(spark, f"{self.root}/calls", _CALLS_SCHEMA)
        self.status = PartitionedTable(
            spark, f"{self.root}/status", _STATUS_SCHEMA, "kind"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the status with previously unseen calls, which may arrive out of order."""
        classified = classify_payloads(
            batch_df.select(*FEED_KEYS, "requested_at", "response_id", "body")
        )
        calls = classified.selectExpr(
            "*", "status = 'ok' AS ok", "date(requested_at) AS day"
        )
        if days := self.calls.record_new(calls, batch_id):
            self.status.update(
                lambda: self._updated(days[0], batch_id), f"stream-{batch_id}"
            )

    def read(self) -> DataFrame:
        """Return the status of every feed seen so far."""
        return self.status.read().selectExpr("kind", "* EXCEPT (kind, last_ok_id)")

    def _updated(self, first_day: str, batch_id: int) -> DataFrame:
        """Compute each feed's status after this batch.

        A failure streak is either extended by the new failures or reset by a success in this batch.
        In both cases, only calls on or after the batch's first day need to be counted.
        """
        recent_calls = self.calls.read_since(first_day)
        recent_calls = recent_calls.withColumn("is_new", F.col("batch_id") == batch_id)
        new_calls = recent_calls.filter("is_new").selectExpr(
            *FEED_KEYS,
            "1L AS call_count",
            "requested_at AS last_call_at",
            "if(ok, requested_at, NULL) AS last_ok_at",
            "if(ok, response_id, NULL) AS last_ok_id",
            "ok AS restarts",
        )
        latest_success = "max(struct(last_ok_at, last_ok_id, restarts)) AS latest"
        feed_stats = (
            self.status.read()
            .unionByName(new_calls, allowMissingColumns=True)
            .groupBy(*FEED_KEYS)
            .agg(
                F.expr("sum(call_count) AS call_count"),
                F.expr("max(last_call_at) AS last_call_at"),
                F.expr("coalesce(max(failure_streak), 0) AS streak_so_far"),
                F.expr(latest_success),
            )
            .select("*", "latest.*")
        )
        is_after_last_success = "last_ok_at IS NULL OR (requested_at, response_id) > (last_ok_at, last_ok_id)"
        failure_counts = (
            lookup(recent_calls, feed_stats, FEED_KEYS)
            .filter(f"NOT ok AND (is_new OR restarts) AND ({is_after_last_success})")
            .groupBy(*FEED_KEYS)
            .agg(F.expr("count(*) AS failures"))
        )
        streak = F.expr("if(restarts, 0, streak_so_far) + coalesce(failures, 0)")
        state = (
            F.when(streak == 0, "up")
            .when(streak < DOWN_AFTER_FAILURES, "failing")
            .otherwise("down")
        )
        stats_with_failures = feed_stats.join(failure_counts, list(FEED_KEYS), "left")
        return stats_with_failures.withColumns(
            {"failure_streak": streak, "state": state}
        )


@job
def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a live status per plant feed: its last success and the number of failures since.

    A feed is ``up`` if its latest call returned items, ``failing`` after one or two consecutive
    failures, and ``down`` after more.
    """
    sink = FeedHealth(spark, resolve_output_folder(spark, out_dir))
    return run_stream(
        stream_table(spark, data_dir, "plant_responses", files_per_batch), sink, every
    )


class FailureBursts:
    """Sink that sessionises each plant's failures into bursts, partitioned by end day.

    Failures at most :data:`BURST_GAP` apart belong to the same burst. When a burst is extended or
    merged, its old row is excluded from the result immediately. The row is retained as
    ``superseded`` until its partition is next rewritten, so an alert sent for it can be retracted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/failure_bursts"
        self.failures = Journal(spark, f"{self.root}/failures", _FAILURES_SCHEMA)
        self.bursts = PartitionedTable(
            spark, f"{self.root}/bursts", _BURSTS_SCHEMA, "end_day"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new failures with the existing bursts that are recent enough to be affected."""
        failures = extract_logged_failures(batch_df).filter("plant IS NOT NULL")
        failures = failures.withColumn("day", extract_date("logged_at"))
        if days := self.failures.record_new(failures, batch_id):
            self.bursts.update(
                lambda: self._updated(days, batch_id), f"stream-{batch_id}"
            )

    def read(self) -> DataFrame:
        """Return the current bursts, including single-failure and still-open bursts."""
        current_bursts = (
            self.bursts.read().filter("NOT superseded").drop("superseded", "end_day")
        )
        return current_bursts.withColumn("kind_count", F.size("kinds")).drop("kinds")

    def _updated(self, days: list[str], batch_id: int) -> DataFrame:
        # Failures in the same gap-sized time bucket always share a burst. Pre-aggregating them
        # bounds the intervals to sort per plant by the time range, regardless of the failure count.
        time_bucket = F.floor(epoch_seconds("logged_at") / BURST_GAP.total_seconds())
        new_intervals = (
            self.failures.read(days)
            .filter(f"batch_id = {batch_id}")
            .groupBy("plant", time_bucket.alias("slot"))
            .agg(
                F.expr("min(logged_at) AS start_time"),
                F.expr("max(logged_at) AS end_time"),
                F.expr("count(*) AS failure_count"),
                F.expr("collect_set(kind) AS kinds"),
            )
            .drop("slot")
        )
        existing_bursts = self.bursts.read_since(expand_days(days, BURST_GAP)[0])
        existing_bursts = existing_bursts.filter("NOT superseded").select(
            new_intervals.columns
        )
        merged = _merge_intervals(existing_bursts.union(new_intervals))
        superseded = existing_bursts.join(
            merged, ["plant", "start_time", "end_time"], "left_anti"
        )
        return (
            merged.withColumn("superseded", F.lit(False))
            .unionByName(superseded.withColumn("superseded", F.lit(True)))
            .withColumn("end_day", extract_date("end_time"))
        )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("plant").orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        seconds_between(max_previous_end, "start_time") > BURST_GAP.total_seconds()
    )
    return (
        intervals.withColumn("apart", exceeds_gap)
        .withColumn("burst", F.count_if("apart").over(window))
        .groupBy("plant", "burst")
        .agg(
            F.expr("min(start_time) AS start_time"),
            F.expr("max(end_time) AS end_time"),
            F.expr("sum(failure_count) AS failure_count"),
            F.expr("array_distinct(flatten(collect_set(sort_array(kinds)))) AS kinds"),
        )
        .drop("burst")
    )


@job
def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream the failure log and group each plant's failures into bursts, for one alert per outage.

    Failures at most 90 minutes apart share a burst, so a late log line can merge two bursts.
    """
    sink = FailureBursts(spark, resolve_output_folder(spark, out_dir))
    return run_stream(
        stream_table(spark, data_dir, "crawl_log", files_per_batch), sink, every
    )
