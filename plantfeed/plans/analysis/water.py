"""Cooling water and wastewater analysis: temperature rise, pollutant loads and pH excursions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions import labels
from plantfeed.functions.times import truncate_to_hour
from plantfeed.jobs import job
from plantfeed.kinds import COOLING_WATER, WASTEWATER
from plantfeed.operators.readings import readings
from plantfeed.operators.row_work import with_columns_once
from plantfeed.operators.series import find_runs
from plantfeed.sources.tables import read_raw

# Concentrations in mg/L: total nitrogen, chemical oxygen demand and suspended solids.
POLLUTANTS = ("T-N", "COD", "SS")

MIN_PH = 6.0
MAX_PH = 8.5
MAX_READING_GAP = timedelta(hours=3)

_PH_LABEL_PATTERN = rf"\A[^-]*+-{labels.ACIDITY}(?:\(|\z)"
_LINE_BREAK_PATTERN = r"[\n\r\x{85}\x{2028}\x{2029}]"


def daily_temperature_rise(raw: DataFrame) -> DataFrame:
    """Aggregate the hourly temperature rise (max discharge minus min intake) per plant and day."""
    max_discharge_temp = f"max(value) FILTER (WHERE location = '{labels.DISCHARGE}')"
    min_intake_temp = f"min(value) FILTER (WHERE location = '{labels.INTAKE}')"
    return (
        with_columns_once(readings(raw), labels.cooling_water_columns(F.col("label")))
        .filter(f"parameter = '{labels.WATER_TEMPERATURE}'")
        .groupBy("plant", "day", truncate_to_hour("time").alias("hour"))
        .agg(F.expr(f"round({max_discharge_temp} - {min_intake_temp}, 6) AS rise"))
        .filter("rise IS NOT NULL")
        .groupBy("plant", "day")
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr("avg(rise) AS mean_rise"),
            F.expr("max(rise) AS max_rise"),
            F.expr("min_by(hour, struct(-rise, hour)) AS peak_hour"),
        )
    )


@job
def cooling_water_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cooling water temperature rise from intake to discharge per plant and day.

    The hourly rise is the maximum discharge temperature minus the minimum intake temperature. Hours
    missing either reading are excluded.
    """
    return daily_temperature_rise(read_raw(spark, data_dir, COOLING_WATER))


def daily_pollutant_loads(raw: DataFrame) -> DataFrame:
    """Sum flow times concentration per plant, day and pollutant, over the hours that have both."""
    label = F.col("label")
    valid_readings = readings(raw).filter(
        (F.col("value") >= 0) & ~label.rlike(_LINE_BREAK_PATTERN)
    )

    def build_avg_expr(quantity: str) -> str:
        return f"avg(value) FILTER (WHERE type = '{quantity}')"

    concentrations = ", ".join(
        f"'{name}', {build_avg_expr(name)}" for name in POLLUTANTS
    )
    return (
        with_columns_once(valid_readings, labels.wastewater_columns(label))
        .groupBy("plant", "day", truncate_to_hour("time"))
        .agg(
            F.expr(f"{build_avg_expr(labels.FLOW)} AS flow"),
            F.expr(f"map({concentrations}) AS measured"),
        )
        .selectExpr("plant", "day", "flow", "explode(measured) AS (type, mg_l)")
        .filter("flow IS NOT NULL AND mg_l IS NOT NULL")
        .groupBy("plant", "day", "type")
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr("sum(flow) AS volume_m3"),
            F.expr("sum(flow * mg_l) / 1000 AS load_kg"),
        )
        .selectExpr("*", "try_divide(1000 * load_kg, volume_m3) AS weighted_mg_l")
    )


@job
def wastewater_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the mass of each pollutant discharged per plant and day.

    The load is flow times concentration, summed over the hours that have both. The pollutants are
    total nitrogen, chemical oxygen demand and suspended solids.
    """
    return daily_pollutant_loads(read_raw(spark, data_dir, WASTEWATER))


def find_ph_excursions(
    raw: DataFrame,
    lowest: float = MIN_PH,
    highest: float = MAX_PH,
    max_gap: timedelta = MAX_READING_GAP,
) -> DataFrame:
    """Find each pH sensor's runs of consecutive readings above or below the permitted range."""
    ph_readings = readings(raw).filter(F.col("label").rlike(_PH_LABEL_PATTERN))
    side = F.when(F.col("value") < lowest, "low").when(F.col("value") > highest, "high")
    return find_runs(
        ph_readings, ["plant", "name_eng"], side, max_gap=max_gap
    ).selectExpr(
        "plant",
        "name_eng",
        "start_time",
        "end_time",
        "state AS side",
        "length AS reading_count",
        "if(state = 'low', min_value, max_value) AS worst_value",
    )


@job
def wastewater_ph_excursions(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest: float = MIN_PH,
    highest: float = MAX_PH,
) -> DataFrame:
    """List the periods when a plant's wastewater was outside the permitted pH range.

    An excursion is either entirely above or entirely below the range. It ends at an in-range
    reading or a gap of more than three hours between readings.
    """
    return find_ph_excursions(read_raw(spark, data_dir, WASTEWATER), lowest, highest)
