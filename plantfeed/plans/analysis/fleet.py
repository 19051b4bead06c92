"""Fleet-wide views across all kinds of telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions import quantities
from plantfeed.functions.times import truncate_to_hour, seconds_between, time_literal
from plantfeed.functions.values import grade_letter
from plantfeed.jobs import job
from plantfeed.kinds import KINDS, NUMERIC_KINDS, SENSOR_KEYS
from plantfeed.operators.hours import HOUR, HourRange
from plantfeed.operators.readings import (
    PUBLICATION_ORDER,
    last_per_key,
    readings,
    parse_sensor_readings,
)
from plantfeed.operators.row_work import bounded_tasks
from plantfeed.operators.statistics import sample_stddev
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw


def current_values(raw: DataFrame) -> DataFrame:
    """Return each sensor's latest reading and its age at the end of the latest snapshot hour.

    Readings timestamped after the end of their own snapshot hour are excluded, so that clock skew
    cannot mask subsequent readings.
    """
    valid_readings = parse_sensor_readings(raw).filter(
        "time <= snapshot_hour + INTERVAL 1 HOUR"
    )
    latest = last_per_key(valid_readings, SENSOR_KEYS, ["time", *PUBLICATION_ORDER])
    with bounded_tasks(raw):
        as_of_time = time_literal(HourRange.spanning(raw).last + HOUR)
        age = seconds_between("time", as_of_time).alias("age_seconds")
        return stage(
            latest.select(*SENSOR_KEYS, "time", "value", "label", "snapshot_hour", age)
        )


@job
def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading and its age for every sensor in the fleet.

    Age is measured at the end of the latest snapshot hour. Readings that are future-dated because
    of clock skew are ignored.
    """
    return current_values(read_raw(spark, data_dir, *NUMERIC_KINDS))


def daily_statistics(raw: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, standard deviation and closing value per sensor and day."""
    return (
        readings(raw)
        .groupBy(*SENSOR_KEYS, "day")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            sample_stddev("value").alias("stddev_value"),
            F.expr("max_by(value, time) AS closing_value"),
        )
    )


@job
def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated numeric readings into daily statistics per sensor.

    Days are based on event time, so fallback copies do not affect the result. ``closing_value`` is
    the day's last reading.
    """
    return daily_statistics(read_raw(spark, data_dir, *NUMERIC_KINDS))


def hourly_overview(raw: DataFrame) -> DataFrame:
    """Compute each kind's key metrics per plant and hour in a single aggregation, without joins."""
    kind_count_expr = " + ".join(
        f"int(bool_or(kind = '{kind.name}'))" for kind in KINDS
    )
    metrics = {
        "reactor_pct": quantities.REACTOR_OUTPUT.aggregate("avg"),
        "air_temp": quantities.AIR_TEMPERATURE.aggregate("avg"),
        "wind_speed": quantities.WIND_SPEED.aggregate("avg"),
        "discharge_temp": quantities.DISCHARGE_TEMPERATURE.aggregate("avg"),
        "effluent_ph": quantities.EFFLUENT_PH.aggregate("avg"),
        "max_dose_rate": quantities.DOSE_RATE.aggregate("max"),
        "max_grade": grade_letter(quantities.STABILITY.aggregate("max")),
        "kind_count": F.expr(kind_count_expr),
    }
    by_plant_hour = readings(raw).groupBy(
        "plant", truncate_to_hour("time").alias("hour")
    )
    return by_plant_hour.agg(*(metric.alias(name) for name, metric in metrics.items()))


@job
def plant_hour_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all six telemetry kinds into one row per plant and hour, for dashboards and models.

    Metrics are hourly means, except for dose rate and stability grade, which are maxima.
    ``kind_count`` is the number of kinds with a reading in the hour.
    """
    return hourly_overview(read_raw(spark, data_dir, *KINDS))
