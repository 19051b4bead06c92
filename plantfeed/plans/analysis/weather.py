"""Site weather and atmospheric stability analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.quantities import (
    AIR_TEMPERATURE,
    HUMIDITY,
    RAINFALL,
    STABILITY,
    WIND_DIRECTION,
    WIND_SPEED,
)
from plantfeed.functions.times import is_consecutive_hour, truncate_to_hour
from plantfeed.functions.values import grade_letter, wind_sector, wind_speed_class
from plantfeed.jobs import job
from plantfeed.kinds import AIR, FEED_KEYS, WEATHER
from plantfeed.operators.readings import (
    PUBLICATION_ORDER,
    last_per_key,
    parse_measurements,
    readings,
    parse_sensor_readings,
)
from plantfeed.sources.tables import read_raw

# Quantities that describe site conditions, keyed by output column name.
CONDITIONS = {
    "air_temp": AIR_TEMPERATURE,
    "humidity": HUMIDITY,
    "wind_speed": WIND_SPEED,
    "wind_direction": WIND_DIRECTION,
    "rainfall": RAINFALL,
    "grade_rank": STABILITY,
}


def daily_weather(raw: DataFrame) -> DataFrame:
    """Compute daily temperature range, humidity, peak wind, rainfall and prevailing wind per plant.

    Rainfall is averaged per hour and wind directions are counted per sector before the daily
    aggregation.
    """
    rain_hour = F.when(RAINFALL.matches(), F.hour("time"))
    sector = F.when(WIND_DIRECTION.matches(), wind_sector(F.col("value")))
    mean_humidity = HUMIDITY.aggregate("sum", "total") / HUMIDITY.aggregate("sum", "n")
    prevailing_sector = (
        "min_by(sector, struct(-n, sector)) FILTER (WHERE sector IS NOT NULL)"
    )
    return (
        readings(raw)
        .groupBy(*FEED_KEYS, "day", "label", rain_hour, sector.alias("sector"))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(value) AS total"),
            F.expr("count(*) AS n"),
        )
        .groupBy("plant", "day")
        .agg(
            AIR_TEMPERATURE.aggregate("min", "low").alias("min_temp"),
            AIR_TEMPERATURE.aggregate("max", "high").alias("max_temp"),
            mean_humidity.alias("mean_humidity"),
            WIND_SPEED.aggregate("max", "high").alias("max_wind"),
            RAINFALL.aggregate("sum", "total / n").alias("rain_mm"),
            F.expr(prevailing_sector).alias("prevailing_sector"),
        )
    )


@job
def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site's weather per day, including the prevailing wind sector.

    There are 16 sectors, numbered clockwise from 0 for north. ``rain_mm`` is the sum of the hourly
    mean rainfall.
    """
    return daily_weather(read_raw(spark, data_dir, WEATHER))


def latest_hourly_conditions(measurements: DataFrame) -> DataFrame:
    """Return the latest value of each quantity in :data:`CONDITIONS` per plant and hour.

    ``measurements`` holds parsed weather and air rows. The source sensor is ignored.
    """
    return (
        measurements.withColumn("hour", truncate_to_hour("time"))
        .transform(
            last_per_key, [*FEED_KEYS, "hour", "label"], ["time", *PUBLICATION_ORDER]
        )
        .groupBy("plant", "hour")
        .agg(
            *(
                quantity.aggregate("max").alias(name)
                for name, quantity in CONDITIONS.items()
            )
        )
    )


def joint_frequencies(raw: DataFrame) -> DataFrame:
    """Compute the joint frequency of stability grade, wind sector and speed class per plant."""
    wind_and_stability = raw.filter(
        WIND_SPEED.matches() | WIND_DIRECTION.matches() | STABILITY.matches()
    )
    is_invalid_direction = WIND_DIRECTION.matches() & (F.col("value") > 360)
    valid_measurements = (
        parse_measurements(wind_and_stability)
        .filter("value >= 0")
        .filter(~is_invalid_direction)
    )
    return (
        latest_hourly_conditions(valid_measurements)
        .dropna(subset=["grade_rank", "wind_direction", "wind_speed"])
        .groupBy(
            "plant",
            grade_letter(F.col("grade_rank")).alias("grade"),
            wind_sector(F.col("wind_direction")).alias("sector"),
            wind_speed_class(F.col("wind_speed")).alias("speed_class"),
        )
        .agg(F.expr("count(*) AS hour_count"))
        .selectExpr(
            "*", "hour_count / sum(hour_count) OVER (PARTITION BY plant) AS share"
        )
    )


@job
def dispersion_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's joint frequency table of wind and stability for dispersion studies.

    Each hour is counted once, using its latest wind speed, wind direction and grade. Hours missing
    any of the three are excluded. Shares sum to 1 per plant.
    """
    return joint_frequencies(read_raw(spark, data_dir, WEATHER, AIR))


def count_transitions(raw: DataFrame) -> DataFrame:
    """Count hour-to-hour grade transitions per plant, using each sensor's last grade per hour."""
    sensor_keys = ["plant", "name_eng"]
    sensor_window = Window.partitionBy(sensor_keys).orderBy("hour")
    is_consecutive = is_consecutive_hour("hour", sensor_window)
    probability = (
        "transition_count / sum(transition_count) OVER (PARTITION BY plant, from_grade)"
    )
    return (
        parse_sensor_readings(raw)
        .withColumn("hour", truncate_to_hour("time"))
        .transform(
            last_per_key, [*sensor_keys, "day", "hour"], ["time", *PUBLICATION_ORDER]
        )
        .select(
            "plant",
            grade_letter(
                F.when(is_consecutive, F.lag("value").over(sensor_window))
            ).alias("from_grade"),
            grade_letter(F.col("value")).alias("to_grade"),
        )
        .filter("from_grade IS NOT NULL")
        .groupBy("plant", "from_grade", "to_grade")
        .agg(F.expr("count(*) AS transition_count"))
        .selectExpr("*", f"{probability} AS probability")
    )


@job
def air_grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly transition probabilities between atmospheric stability grades per site.

    The result is a transition matrix: probabilities sum to 1 for each plant and ``from_grade``.
    """
    return count_transitions(read_raw(spark, data_dir, AIR))
