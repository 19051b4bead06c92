"""Health checks for radiation monitors: flatlines, drift, peer disagreement and renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import truncate_to_hour
from plantfeed.jobs import job
from plantfeed.kinds import RADIATION
from plantfeed.operators.components import connected_groups
from plantfeed.operators.lookup import lookup
from plantfeed.operators.readings import (
    PUBLICATION_ORDER,
    last_per_key,
    readings,
    parse_sensor_readings,
)
from plantfeed.operators.row_work import stage_in_bounded_tasks
from plantfeed.operators.series import cumulative_excess, find_runs
from plantfeed.operators.statistics import exact_median
from plantfeed.plans.analysis.radiation import MIN_HISTORY_READINGS, MONITOR_KEYS
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

MIN_FLATLINE_READINGS = 6

# Only the excess above this multiple of a monitor's median adds to its drift score.
DRIFT_ALLOWANCE = 1.1
DRIFT_ALARM_THRESHOLD = 2.0
_ROUNDING_TOLERANCE = 1e-9

# Minimum number of monitors for a site median to be meaningful.
MIN_PEERS = 3


def find_flatlines(
    raw: DataFrame, min_readings: int = MIN_FLATLINE_READINGS
) -> DataFrame:
    """Return each sensor's runs of at least ``min_readings`` consecutive identical values."""
    runs = find_runs(
        readings(raw), MONITOR_KEYS, F.col("value"), min_length=min_readings
    )
    columns = ("start_time", "end_time", "length AS reading_count", "state AS value")
    return stage_in_bounded_tasks(runs.selectExpr(*MONITOR_KEYS, *columns))


@job
def sensor_flatlines(
    spark: SparkSession, data_dir: str, *, min_readings: int = MIN_FLATLINE_READINGS
) -> DataFrame:
    """Find stuck radiation monitors, whose timestamp advances while the value stays constant.

    Readings repeated in later snapshots are deduplicated, and a gap in time does not end a
    run.
    """
    return find_flatlines(read_raw(spark, data_dir, RADIATION), min_readings)


def score_drift(
    raw: DataFrame,
    allowance: float = DRIFT_ALLOWANCE,
    alarm: float = DRIFT_ALARM_THRESHOLD,
) -> DataFrame:
    """Compute a one-sided CUSUM of each monitor's readings relative to its median."""
    series = stage(readings(raw).select(*MONITOR_KEYS, "day", "time", "value"))
    baselines = (
        exact_median(series, MONITOR_KEYS, "value")
        .selectExpr(*MONITOR_KEYS, "value_count AS reading_count", "median AS baseline")
        .filter(f"reading_count >= {MIN_HISTORY_READINGS} AND baseline > 0")
    )
    return (
        lookup(series, baselines, MONITOR_KEYS)
        .selectExpr("*", f"value / baseline - {allowance}D AS step")
        .transform(cumulative_excess, baselines.columns, alarm)
        .withColumns(
            {name: _clamp_to_zero(name) for name in ("peak_score", "final_score")}
        )
    )


def _clamp_to_zero(column: str) -> Column:
    return F.expr(f"if({column} < {_ROUNDING_TOLERANCE}, 0, {column})")


@job
def radiation_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    allowance: float = DRIFT_ALLOWANCE,
    alarm: float = DRIFT_ALARM_THRESHOLD,
) -> DataFrame:
    """Detect slow upward drift in radiation monitors that is too small to trigger a spike alert.

    Each reading's ratio to the monitor's median, minus ``allowance``, is added to a running score
    floored at 0. ``alarm_time`` is when the score first exceeded ``alarm``.
    """
    return score_drift(read_raw(spark, data_dir, RADIATION), allowance, alarm)


def compare_with_peers(raw: DataFrame) -> DataFrame:
    """Compare each monitor's last reading of each hour with its site median.

    Using the median instead of pairwise comparisons keeps the cost linear in the monitor count.
    """
    site_hour_keys = ["plant", "hour"]
    with_hour = parse_sensor_readings(raw).withColumn("hour", truncate_to_hour("time"))
    latest = last_per_key(
        with_hour, [*MONITOR_KEYS, "day", "hour"], ["time", *PUBLICATION_ORDER]
    )
    latest = stage(latest.select(*MONITOR_KEYS, "hour", "value"))
    site_medians = exact_median(latest, site_hour_keys, "value").filter(
        f"value_count >= {MIN_PEERS}"
    )
    both_vary = "min(value) < max(value) AND min(median) < max(median)"
    pearson = (
        "try_divide(covar_pop(value, median), stddev_pop(value) * stddev_pop(median))"
    )
    return (
        lookup(latest, site_medians, site_hour_keys)
        .groupBy(*MONITOR_KEYS)
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr("avg(abs(value - median)) AS mean_abs_gap"),
            F.expr(f"if({both_vary}, {pearson}, NULL) AS correlation"),
        )
        .filter(f"hour_count >= {MIN_HISTORY_READINGS}")
    )


@job
def monitor_peer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each radiation monitor's agreement with its site peers to find faulty monitors.

    A monitor's last value of each hour is compared with the site median, for hours with at least
    three monitors. ``correlation`` is null if either series is constant.
    """
    return compare_with_peers(read_raw(spark, data_dir, RADIATION))


def trace_lineages(raw: DataFrame) -> DataFrame:
    """Map each tag to the earliest in its lineage (a plant's tags connected by shared labels)."""
    range_aggs = (
        F.expr("min(first_hour) AS first_hour"),
        F.expr("max(last_hour) AS last_hour"),
    )
    tag_labels = stage(
        raw.filter("name_eng IS NOT NULL")
        .selectExpr(
            *MONITOR_KEYS,
            "label",
            "snapshot_hour AS first_hour",
            "snapshot_hour AS last_hour",
        )
        .groupBy(*MONITOR_KEYS, "label")
        .agg(*range_aggs)
        .withColumn("node", F.expr("plant || ' ' || name_eng"))
        .withColumn("link", F.expr("plant || ' ' || nullif(label, '')"))
        .drop("label")
    )
    tags = (
        tag_labels.groupBy(*MONITOR_KEYS, "node")
        .agg(*range_aggs)
        .join(connected_groups(tag_labels.select("node", "link")), "node", "left")
        .selectExpr(
            *MONITOR_KEYS,
            "first_hour",
            "last_hour",
            "coalesce(component, node) AS lineage",
        )
    )
    lineages = tags.groupBy("lineage").agg(
        F.expr("min_by(name_eng, struct(first_hour, name_eng)) AS original_tag"),
        F.expr("count(*) AS tag_count"),
    )
    return lookup(tags, lineages, ["lineage"]).drop("lineage")


@job
def monitor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each radiation monitor a stable identity across tag and label changes.

    Tags at the same plant that ever shared a label, directly or transitively, resolve to one
    monitor. ``original_tag`` is the tag that was seen first.
    """
    return trace_lineages(read_raw(spark, data_dir, RADIATION))
