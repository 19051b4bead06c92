"""Dose rate analyses: alerts, resampling, rainfall enrichment, quantiles and background levels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.quantities import RAINFALL
from plantfeed.functions.times import (
    add_hours,
    truncate_to_hour,
    parse_time,
    seconds_between,
)
from plantfeed.jobs import job
from plantfeed.kinds import RADIATION, WEATHER
from plantfeed.operators.clipping import sigma_clip
from plantfeed.operators.lookup import lookup
from plantfeed.operators.readings import readings
from plantfeed.operators.series import (
    asof_join,
    with_previous_reading,
    with_trailing_mean,
)
from plantfeed.sources.tables import read_raw

MONITOR_KEYS = ("plant", "name_eng")

# Minimum sample size for reliable per-monitor statistics.
MIN_HISTORY_READINGS = 12

ALERT_HISTORY = timedelta(hours=24)
ALERT_FACTOR = 1.5
MAX_INTERPOLATION_GAP = timedelta(hours=6)
MAX_RAINFALL_AGE = timedelta(hours=3)
OUTLIER_SIGMAS = 3.0

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def find_alerts(
    raw: DataFrame,
    history: timedelta = ALERT_HISTORY,
    min_history: int = MIN_HISTORY_READINGS,
    factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Return the readings above ``factor`` times their monitor's trailing mean over ``history``."""
    series = readings(raw).select(*MONITOR_KEYS, "time", "value")
    return (
        with_trailing_mean(series, MONITOR_KEYS, history)
        .selectExpr(
            *series.columns,
            "trailing_mean AS baseline",
            "trailing_count AS history_count",
            "try_divide(value, trailing_mean) AS ratio",
        )
        .filter(
            f"history_count >= {min_history} AND baseline > 0 AND ratio > {factor}D"
        )
    )


@job
def radiation_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    history: timedelta = ALERT_HISTORY,
    min_history: int = MIN_HISTORY_READINGS,
    factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Flag dose rates that spike above the monitor's recent baseline.

    The ``baseline`` is the mean of the monitor's readings over the preceding ``history`` and
    requires at least ``min_history`` readings.
    """
    return find_alerts(
        read_raw(spark, data_dir, RADIATION), history, min_history, factor
    )


def on_hourly_grid(
    raw: DataFrame, longest_bridge: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample each sensor's readings to whole hours, filling gaps of up to ``longest_bridge``.

    Values in a gap are interpolated linearly in time; ``gap_seconds`` is 0 for observed values.
    """
    series = readings(raw).select(*MONITOR_KEYS, "time", "value")
    first_hour = F.coalesce(add_hours(truncate_to_hour("previous_time"), 1), "time")
    interpolated_value = (
        "previous_value + (value - previous_value) * elapsed / gap_seconds"
    )
    return (
        with_previous_reading(series, MONITOR_KEYS, longest_bridge)
        .withColumns({"first_hour": first_hour, "last_hour": truncate_to_hour("time")})
        .filter("first_hour <= last_hour")
        .selectExpr(
            "*",
            "explode(sequence(first_hour, last_hour, INTERVAL 1 HOUR)) AS grid_time",
        )
        .withColumn("elapsed", seconds_between("previous_time", "grid_time"))
        .selectExpr(
            *MONITOR_KEYS,
            "grid_time",
            f"if(grid_time = time, value, {interpolated_value}) AS value",
            "if(grid_time = time, 0, gap_seconds) AS gap_seconds",
        )
    )


@job
def resample_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    longest_bridge: timedelta = MAX_INTERPOLATION_GAP,
) -> DataFrame:
    """Resample irregular radiation readings to an hourly grid, interpolating only short gaps.

    Values are interpolated linearly across gaps of up to ``longest_bridge``, by default six hours.
    Nothing is extrapolated.
    """
    return on_hourly_grid(read_raw(spark, data_dir, RADIATION), longest_bridge)


def join_latest_rainfall(
    radiation: DataFrame, weather: DataFrame, tolerance: timedelta = MAX_RAINFALL_AGE
) -> DataFrame:
    """Left join each radiation reading to its plant's latest rainfall, at most ``tolerance`` old.

    Rainfall is looked up once per plant and time, regardless of how many monitors share that time.
    """
    join_keys = ["plant", "time"]
    gauge_readings = readings(weather).filter(RAINFALL.matches())
    rainfall = gauge_readings.groupBy(join_keys).agg(F.expr("max(value) AS value"))
    raw_times = radiation.select("plant", "time_text").distinct()
    query_times = (
        raw_times.select("plant", parse_time("time_text").alias("time"))
        .dropna()
        .distinct()
    )
    latest_rainfall = asof_join(query_times, rainfall, ["plant"], tolerance).toDF(
        *join_keys, "rain_time", "rain_mm"
    )
    return lookup(
        readings(radiation).select(*MONITOR_KEYS, "time", "value"),
        latest_rainfall,
        join_keys,
        "left",
    )


@job
def radiation_with_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich dose rates with the site's latest rainfall, since rain raises them naturally.

    Rainfall matches if it was measured at or up to three hours before the reading; otherwise the
    rain columns are null.
    """
    return join_latest_rainfall(
        read_raw(spark, data_dir, RADIATION), read_raw(spark, data_dir, WEATHER)
    )


def estimate_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles per plant and overall (plant ``*``)."""
    quantiles = F.percentile_approx("value", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        readings(raw)
        .rollup("plant")
        .agg(F.expr("count(*) AS reading_count"), quantiles.alias("q"))
        .selectExpr(
            "plant", "reading_count", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
        )
        .fillna("*", "plant")
    )


@job
def approx_radiation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of dose rates per site and for the whole fleet.

    The fleet-wide row has plant ``*``. The relative rank error is at most 1/10,000.
    """
    return estimate_quantiles(read_raw(spark, data_dir, RADIATION))


def estimate_background_levels(
    raw: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Compute each monitor's mean and standard deviation after sigma clipping."""
    return (
        sigma_clip(readings(raw), MONITOR_KEYS, sigmas)
        .filter(f"value_count >= {MIN_HISTORY_READINGS}")
        .toDF(
            *MONITOR_KEYS,
            "reading_count",
            "kept_count",
            "rounds",
            "background",
            "spread",
        )
    )


@job
def radiation_background(
    spark: SparkSession, data_dir: str, *, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Estimate each monitor's natural background by sigma clipping spikes and rain peaks.

    Each iteration removes values more than ``sigmas`` standard deviations from the mean of the
    remaining values, until no more are removed.
    """
    return estimate_background_levels(read_raw(spark, data_dir, RADIATION), sigmas)
