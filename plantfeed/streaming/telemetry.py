"""Streaming jobs over the sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.quantities import DISCHARGE_TEMPERATURE, REACTOR_OUTPUT
from plantfeed.functions.times import (
    add_hours,
    extract_date,
    epoch_seconds,
    truncate_to_hour,
)
from plantfeed.jobs import job
from plantfeed.kinds import COOLING_WATER, POWER, RADIATION, SENSOR_KEYS, WEATHER, Kind
from plantfeed.operators.hours import HOUR
from plantfeed.operators.lookup import split_by_possible_match
from plantfeed.operators.readings import (
    PUBLICATION_ORDER,
    last_per_key,
    readings,
    parse_sensor_readings,
)
from plantfeed.operators.row_work import bounded_tasks
from plantfeed.sources.folders import ScratchFolder, resolve_output_folder
from plantfeed.sources.partitioned_table import PartitionedTable
from plantfeed.sources.tables import stream_raw
from plantfeed.streaming.runtime import Journal, expand_days, run_stream

WINDOW_HOURS = 3
DISCHARGE_LAG = timedelta(minutes=90)

# Overlap between consecutive sliding windows.
_WINDOW_OVERLAP_HOURS = WINDOW_HOURS - 1

_READING_SCHEMA = "plant string, name_eng string, time timestamp_ntz, value double"
_WINDOWS_SCHEMA = (
    "plant string, window_start timestamp_ntz, reading_count bigint, monitor_count bigint, "
    "mean_value double, max_value double, day date"
)
_PAIRS_SCHEMA = (
    "plant string, power_tag string, power_time timestamp_ntz, reactor_pct double, "
    "water_tag string, water_time timestamp_ntz, discharge_temp double"
)


class DeduplicatedReadings:
    """An append-only table of readings, deduplicated by sensor, time and value."""

    def __init__(self, spark: SparkSession, root: str, kind: Kind):
        self.root = f"{root}/streams/new_{kind.name}"
        self.readings = Journal(spark, f"{self.root}/readings", _READING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the readings and corrected values that have not been seen before."""
        self.readings.record_new(parse_sensor_readings(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return all readings appended so far."""
        return self.readings.read().drop("day", "batch_id")


@job
def stream_new_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    kind: Kind = WEATHER,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate readings across snapshots, emitting each correction as an additional row.

    The table is append-only, so consumers can read it incrementally without seeing duplicates.
    """
    sink = DeduplicatedReadings(spark, resolve_output_folder(spark, out_dir), kind)
    return run_stream(stream_raw(spark, data_dir, kind, files_per_batch), sink, every)


class RadiationWindows:
    """Per-plant statistics over sliding windows of :data:`WINDOW_HOURS`, starting on each hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/radiation_windows"
        journal_schema = f"kind string, {_READING_SCHEMA}, snapshot_hour timestamp_ntz, row_pos bigint"
        self.readings = Journal(spark, f"{self.root}/readings", journal_schema)
        self.windows = PartitionedTable(
            spark, f"{self.root}/windows", _WINDOWS_SCHEMA, "day"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the windows affected by the readings in ``batch_df``.

        A correction retracts the previous value, so the maximum cannot be updated incrementally.
        """
        with bounded_tasks(batch_df):
            days = self.readings.record(readings(batch_df), batch_id)
        if not days:
            return
        candidates = self.readings.read(expand_days(days, WINDOW_HOURS * HOUR))
        candidates = candidates.withColumn("hour", truncate_to_hour("time"))
        affected_hours = (
            candidates.filter(f"batch_id = {batch_id}")
            .select("plant", "hour")
            .distinct()
        )
        with bounded_tasks(candidates), ScratchFolder(
            candidates.sparkSession
        ) as scratch:
            self._recompute(candidates, scratch.stage(affected_hours))

    def _recompute(self, candidates: DataFrame, affected_hours: DataFrame) -> None:
        affected_windows = affected_hours.select(
            "plant",
            _explode_hour_range(-_WINDOW_OVERLAP_HOURS, 0).alias("window_start"),
        )
        required_hours = affected_hours.select(
            "plant",
            _explode_hour_range(-_WINDOW_OVERLAP_HOURS, _WINDOW_OVERLAP_HOURS).alias(
                "hour"
            ),
        )
        # False positives are harmless: those hours only contribute to unaffected windows.
        versions, _ = split_by_possible_match(
            candidates, required_hours, required_hours.columns
        )
        # Repartition once so that deduplication and the hourly aggregation share a shuffle.
        versions = versions.repartition("plant", "hour")
        # A rerun ties with the snapshot it replaces on publication order, but has a later batch_id.
        latest = last_per_key(
            versions, [*SENSOR_KEYS, "hour", "time"], [*PUBLICATION_ORDER, "batch_id"]
        )
        windows = compute_window_statistics(latest).join(
            affected_windows.hint("merge"), affected_windows.columns, "semi"
        )
        self.windows.upsert(windows, affected_windows.columns)

    def read(self) -> DataFrame:
        """Return all windows with at least one reading, including incomplete windows."""
        return self.windows.read().drop("day")


def compute_window_statistics(readings_df: DataFrame) -> DataFrame:
    """Compute statistics per plant and window from readings that have an ``hour`` column.

    Pre-aggregates by hour, so only hourly totals and monitor sets are replicated to each window.
    """
    return (
        readings_df.groupBy("plant", "hour")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("collect_set(name_eng) AS monitors"),
            F.expr("sum(value) AS total"),
            F.expr("max(value) AS highest"),
        )
        .withColumn("window_start", _explode_hour_range(-_WINDOW_OVERLAP_HOURS, 0))
        .groupBy("plant", "window_start")
        .agg(
            F.expr("sum(readings) AS reading_count"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_set(monitors))))) AS monitor_count"
            ),
            F.expr("sum(total) / sum(readings) AS mean_value"),
            F.expr("max(highest) AS max_value"),
        )
        .withColumn("day", extract_date("window_start"))
    )


def _explode_hour_range(start_offset: int, end_offset: int) -> Column:
    """Explode the hours from ``hour + start_offset`` to ``hour + end_offset``, inclusive."""
    bounds = (add_hours("hour", start_offset), add_hours("hour", end_offset))
    return F.explode(F.sequence(*bounds, F.expr("INTERVAL 1 HOUR")))


@job
def stream_radiation_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain sliding three-hour radiation statistics per plant as snapshots arrive.

    A corrected reading replaces its earlier value in all three of its windows, however late it
    arrives.
    """
    sink = RadiationWindows(spark, resolve_output_folder(spark, out_dir))
    return run_stream(
        stream_raw(spark, data_dir, RADIATION, files_per_batch), sink, every
    )


class OutputDischargePairs:
    """An append-only table of reactor outputs joined to subsequent discharge temperatures."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/output_with_discharge"
        self.readings = Journal(
            spark, f"{self.root}/readings", f"kind string, {_READING_SCHEMA}"
        )
        self.pairs = Journal(spark, f"{self.root}/pairs", _PAIRS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the joined pairs in which at least one side is a new reading from ``batch_df``."""
        relevant = batch_df.filter(
            REACTOR_OUTPUT.matches() | DISCHARGE_TEMPERATURE.matches()
        )
        days = self.readings.record_new(parse_sensor_readings(relevant), batch_id)
        if not days:
            return
        candidates = self.readings.read(expand_days(days, DISCHARGE_LAG))
        outputs = candidates.filter(F.col("kind") == POWER.name)
        temperatures = candidates.filter(F.col("kind") == COOLING_WATER.name)
        is_new = F.col("batch_id") == batch_id
        new_output_pairs = pair_with_discharge(outputs.filter(is_new), temperatures)
        new_temperature_pairs = pair_with_discharge(
            outputs.filter(~is_new), temperatures.filter(is_new)
        )
        self.pairs.record(new_output_pairs.union(new_temperature_pairs), batch_id)

    def read(self) -> DataFrame:
        """Return all pairs appended so far."""
        return self.pairs.read().drop("day", "batch_id")


def pair_with_discharge(outputs: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Range-join each output to its plant's temperatures in the next :data:`DISCHARGE_LAG`.

    Time is bucketed by that interval, so an output joins only its own bucket and the next.
    """
    lag_seconds = int(DISCHARGE_LAG.total_seconds())
    time_bucket = F.floor(epoch_seconds("time") / lag_seconds)
    left = outputs.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    ).selectExpr(
        "plant",
        "slot",
        "name_eng AS power_tag",
        "time AS power_time",
        "value AS reactor_pct",
    )
    right = temperatures.withColumn("slot", time_bucket).selectExpr(
        "plant",
        "slot",
        "name_eng AS water_tag",
        "time AS water_time",
        "value AS discharge_temp",
    )
    within_lag = f"water_time >= power_time AND water_time < power_time + INTERVAL {lag_seconds} SECOND"
    pairs = left.join(right, ["plant", "slot"]).filter(within_lag).drop("slot")
    return pairs.withColumn("day", extract_date("power_time"))


@job
def stream_output_with_discharge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Join streaming reactor output to subsequent discharge temperatures at the same plant.

    A temperature matches each output measured at the same time or less than 90 minutes earlier.
    Every pair is appended once, regardless of which side arrives first.
    """
    power = stream_raw(spark, data_dir, POWER, files_per_batch)
    water = stream_raw(spark, data_dir, COOLING_WATER, files_per_batch)
    sink = OutputDischargePairs(spark, resolve_output_folder(spark, out_dir))
    return run_stream(power.union(water), sink, every)
