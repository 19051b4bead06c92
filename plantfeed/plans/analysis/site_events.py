"""Detect events where several radiation monitors at a site are elevated at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.quantities import RAINFALL
from plantfeed.functions.times import add_hours, is_consecutive_hour, truncate_to_hour
from plantfeed.jobs import job
from plantfeed.kinds import RADIATION, WEATHER
from plantfeed.operators.lookup import lookup
from plantfeed.operators.readings import readings
from plantfeed.operators.statistics import exact_median
from plantfeed.plans.analysis.radiation import MONITOR_KEYS
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

_SITE_HOUR_KEYS = ["plant", "hour"]


def hourly_ratios(radiation: DataFrame) -> DataFrame:
    """Return each monitor's hourly peak divided by its median, skipping non-positive medians."""
    series = stage(
        readings(radiation).select(
            *MONITOR_KEYS, truncate_to_hour("time").alias("hour"), "value"
        )
    )
    peaks = series.groupBy(*MONITOR_KEYS, "hour").agg(F.expr("max(value) AS peak"))
    medians = exact_median(series, MONITOR_KEYS, "value").filter("median > 0")
    ratio = "round(peak / median, 6) AS ratio"
    return lookup(peaks, medians, MONITOR_KEYS).selectExpr(*MONITOR_KEYS, "hour", ratio)


def find_site_events(
    ratios: DataFrame,
    weather: DataFrame,
    raised_above: float,
    min_monitors: int,
    min_share: float,
) -> DataFrame:
    """Group each plant's consecutive hours with enough elevated monitors into events.

    Each event includes the maximum rainfall during it or in the preceding hour. Events are detected
    on one row per plant and hour, and the monitors are then joined back by hour.
    """
    ratios = stage(ratios.withColumn("is_raised", F.col("ratio") > raised_above))
    plant_window = Window.partitionBy("plant").orderBy("hour")
    event_start_hour = F.when(~is_consecutive_hour("hour", plant_window), F.col("hour"))
    rain_affected_hours = F.explode(
        F.array(truncate_to_hour("time"), add_hours(truncate_to_hour("time"), 1))
    )
    hourly_rain = (
        readings(weather)
        .filter(RAINFALL.matches())
        .withColumn("hour", rain_affected_hours)
        .groupBy(_SITE_HOUR_KEYS)
        .agg(F.expr("max(value) AS rain"))
    )
    event_hours = (
        ratios.groupBy(_SITE_HOUR_KEYS)
        .agg(F.expr("count_if(is_raised) AS raised"), F.expr("count(*) AS reporting"))
        .filter(f"raised >= {min_monitors} AND raised >= {min_share}D * reporting")
        .withColumn(
            "start_hour", F.last(event_start_hour, ignorenulls=True).over(plant_window)
        )
        .join(hourly_rain, _SITE_HOUR_KEYS, "left")
    )
    cause = (
        "CASE WHEN max_rain > 0 THEN 'rain' WHEN max_rain <= 0 THEN 'unexplained' END"
    )
    return (
        lookup(ratios.filter("is_raised"), event_hours, _SITE_HOUR_KEYS)
        .groupBy("plant", "start_hour")
        .agg(
            F.expr("max(hour) AS end_hour"),
            F.expr("count(DISTINCT name_eng) AS monitor_count"),
            F.expr("max(ratio) AS peak_ratio"),
            F.expr("max(rain) AS max_rain"),
        )
        .selectExpr("*", f"coalesce({cause}, 'unknown') AS cause")
    )


@job
def site_radiation_events(
    spark: SparkSession,
    data_dir: str,
    *,
    raised_above: float = 1.2,
    min_monitors: int = 2,
    min_share: float = 0.25,
) -> DataFrame:
    """Find events where several monitors at a site are elevated, and check them against rainfall.

    A monitor is elevated in any hour where it exceeds ``raised_above`` times its median. An event
    lasts while at least ``min_monitors``, and ``min_share`` of the reporting monitors, are
    elevated. Its ``cause`` is ``rain``, ``unexplained`` if the gauge measured no rain, or
    ``unknown`` if there are no rainfall readings.
    """
    ratios = hourly_ratios(read_raw(spark, data_dir, RADIATION))
    weather = read_raw(spark, data_dir, WEATHER)
    return find_site_events(ratios, weather, raised_above, min_monitors, min_share)
