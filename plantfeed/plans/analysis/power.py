"""Generating unit output analyses. A unit is keyed by plant and the ``plant_num`` in its labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.labels import (
    GENERATOR,
    NEW_UNIT,
    OUTPUT,
    REACTOR,
    power_columns,
)
from plantfeed.functions.times import SECONDS_PER_HOUR, truncate_to_hour, month_key
from plantfeed.jobs import job
from plantfeed.kinds import POWER
from plantfeed.operators.readings import last_per_key, readings
from plantfeed.operators.row_work import with_columns_once
from plantfeed.operators.series import find_runs, with_previous_reading
from plantfeed.plans.curate.grid import parse_grid_items, get_latest_items
from plantfeed.sources.tables import read_raw, read_table

UNIT_KEYS = ("plant", "plant_num")

# Maximum gaps between readings for integrating output and for counting a drop as sudden.
MAX_READING_INTERVAL = timedelta(hours=3)
MAX_DROP_INTERVAL = timedelta(hours=2)
DROPS_PER_DAY = 10


def output_readings(raw: DataFrame) -> DataFrame:
    """Return the generator and reactor output readings whose label identifies a unit."""
    return with_columns_once(readings(raw), power_columns(F.col("label"))).filter(
        f"plant_num NOT IN ('', '{NEW_UNIT}') AND measure = '{OUTPUT}' "
        f"AND component IN ('{GENERATOR}', '{REACTOR}')"
    )


def generator_output(raw: DataFrame) -> DataFrame:
    """Return each unit's electrical output series in MW, taking the maximum across its sensors."""
    generator_readings = output_readings(raw).filter(f"component = '{GENERATOR}'")
    return generator_readings.groupBy(*UNIT_KEYS, "day", "time").agg(
        F.expr("max(value) AS value")
    )


def hourly_output(raw: DataFrame) -> DataFrame:
    """Compute mean generator (MW) and reactor (%) output per unit and hour."""
    return (
        output_readings(raw)
        .groupBy(*UNIT_KEYS, truncate_to_hour("time").alias("hour"))
        .agg(
            F.expr(
                f"avg(value) FILTER (WHERE component = '{GENERATOR}') AS generator_mw"
            ),
            F.expr(f"avg(value) FILTER (WHERE component = '{REACTOR}') AS reactor_pct"),
            F.expr("count(*) AS reading_count"),
        )
    )


@job
def unit_output_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's hourly generator and reactor output.

    Both are means of the hour's readings: electrical output in MW and reactor output in percent.
    """
    return hourly_output(read_raw(spark, data_dir, POWER))


def daily_energy(
    raw: DataFrame, max_gap: timedelta = MAX_READING_INTERVAL
) -> DataFrame:
    """Compute daily energy for each unit, each plant and the fleet using the trapezoidal rule.

    Negative output is clamped to zero, and each interval is assigned to the day on which it
    starts. ``*`` denotes all units or all plants.
    """
    clamped_output = generator_output(raw).withColumn(
        "value", F.expr("greatest(value, 0)")
    )
    return (
        with_previous_reading(clamped_output, UNIT_KEYS, max_gap)
        .filter("gap_seconds IS NOT NULL")
        .selectExpr(
            "date(previous_time) AS day",
            *UNIT_KEYS,
            f"gap_seconds / {SECONDS_PER_HOUR} AS hours",
            "(previous_value + value) / 2 AS mean_mw",
        )
        .groupingSets(
            [["day", *UNIT_KEYS], ["day", "plant"], ["day"]], "day", *UNIT_KEYS
        )
        .agg(
            F.expr("sum(mean_mw * hours) AS energy_mwh"),
            F.expr("sum(hours) AS covered_hours"),
        )
        .selectExpr(
            "day",
            *UNIT_KEYS,
            "nvl2(plant_num, 'unit', nvl2(plant, 'plant', 'fleet')) AS level",
            "energy_mwh",
            "covered_hours",
        )
        .fillna("*", list(UNIT_KEYS))
    )


@job
def unit_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate generator output into daily energy per unit, plant and fleet.

    Only intervals of up to three hours between readings are integrated; ``covered_hours`` is the
    number of unit-hours included.
    """
    return daily_energy(read_raw(spark, data_dir, POWER))


def capacity_factors(
    raw: DataFrame, max_gap: timedelta = MAX_READING_INTERVAL
) -> DataFrame:
    """Compute each unit's ratio of mean to peak output and the fraction of time it was running.

    The feeds do not report rated power, so peak observed output is used as a proxy. Both ratios
    use only the ``covered_hours`` between readings, so missing data does not count as an outage.
    """
    return _mean_output(raw, max_gap).selectExpr(
        "*", "try_divide(mean_mw, peak_mw) AS capacity_factor"
    )


def _mean_output(
    raw: DataFrame, max_gap: timedelta, *period_columns: Column
) -> DataFrame:
    clamped_output = generator_output(raw).withColumn(
        "value", F.expr("greatest(value, 0)")
    )

    def time_weighted_mean(start_value: str, end_value: str) -> str:
        return (
            f"sum(({start_value} + {end_value}) / 2 * gap_seconds) / sum(gap_seconds)"
        )

    return (
        with_previous_reading(clamped_output, UNIT_KEYS, max_gap)
        .groupBy(*UNIT_KEYS, *period_columns)
        .agg(
            F.expr(f"sum(gap_seconds) / {SECONDS_PER_HOUR} AS covered_hours"),
            F.expr("max(value) AS peak_mw"),
            F.expr(f"{time_weighted_mean('previous_value', 'value')} AS mean_mw"),
            F.expr(
                f"{time_weighted_mean('sign(previous_value)', 'sign(value)')} AS running_share"
            ),
        )
        .filter("covered_hours > 0")
    )


@job
def unit_capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's capacity factor and the fraction of time it was running.

    The feeds do not report rated power, so a unit's peak output is used as a proxy.
    """
    return capacity_factors(read_raw(spark, data_dir, POWER))


@job
def rated_capacity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's monthly mean output with its rated power in ``generating_units``.

    An interval between readings is assigned to the month in which it ends. The rating comes from
    the unit's latest entry; ``capacity_factor`` is null if the rating is missing or not positive.
    """
    month = month_key("time").alias("month")
    monthly_output = _mean_output(
        read_raw(spark, data_dir, POWER), MAX_READING_INTERVAL, month
    )
    ratings = last_per_key(
        read_table(spark, data_dir, "generating_units"), UNIT_KEYS, ["entry_id"]
    )
    return monthly_output.join(
        ratings.drop("entry_id"), list(UNIT_KEYS), "left"
    ).selectExpr("*", "if(rated_mw > 0, mean_mw / rated_mw, NULL) AS capacity_factor")


def find_unit_outages(raw: DataFrame) -> DataFrame:
    """Find each unit's runs of readings at or below zero, with the prior output and restart time."""
    outage_state = F.when(F.col("value") <= 0, True)
    return find_runs(generator_output(raw), UNIT_KEYS, outage_state).selectExpr(
        *UNIT_KEYS,
        "start_time",
        "end_time",
        "length AS time_count",
        "value_before AS output_before",
        "time_after AS restart_time",
    )


@job
def unit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each generating unit's outages.

    An outage is a run of readings at or below zero, regardless of the gaps between them. Each row
    includes the last output before the outage and the time of the first reading after it.
    """
    return find_unit_outages(read_raw(spark, data_dir, POWER))


def rank_drops(
    raw: DataFrame, per_day: int = DROPS_PER_DAY, max_gap: timedelta = MAX_DROP_INTERVAL
) -> DataFrame:
    """Return each day's ``per_day`` largest output drops between consecutive readings of a unit."""
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("drop_mw"), "time", *UNIT_KEYS
    )
    detail_columns = ("time", "output_before", "output_after", "drop_mw")
    return (
        with_previous_reading(generator_output(raw), UNIT_KEYS, max_gap)
        .withColumnsRenamed(
            {"previous_value": "output_before", "value": "output_after"}
        )
        .selectExpr("*", "round(output_before - output_after, 6) AS drop_mw")
        .filter("output_before > output_after AND drop_mw > 0")
        .select(
            "day",
            F.row_number().over(rank_window).alias("rank"),
            *UNIT_KEYS,
            *detail_columns,
        )
        .filter(F.col("rank") <= per_day)
    )


@job
def steepest_output_drops(
    spark: SparkSession, data_dir: str, *, per_day: int = DROPS_PER_DAY
) -> DataFrame:
    """Rank each day's largest sudden drops in generator output across the fleet.

    A drop is sudden if it occurs between two readings at most two hours apart. It takes the
    timestamp of the later reading.
    """
    return rank_drops(read_raw(spark, data_dir, POWER), per_day)


def compare_with_demand(raw: DataFrame, grid_responses: DataFrame) -> DataFrame:
    """Compare the sum of the units' latest outputs with mean grid demand for each hour."""
    hour = truncate_to_hour("time").alias("hour")
    fleet_output = (
        generator_output(raw)
        .groupBy(*UNIT_KEYS, hour)
        .agg(F.expr("max_by(value, time) AS value"))
        .groupBy("hour")
        .agg(F.expr("count(*) AS unit_count"), F.expr("sum(value) AS fleet_mw"))
    )
    demand_readings = get_latest_items(
        parse_grid_items(grid_responses).filter("demand IS NOT NULL")
    )
    hourly_demand = demand_readings.groupBy(hour).agg(
        F.expr("avg(demand) AS demand_mw")
    )
    ratio = "try_divide(fleet_mw, demand_mw) AS demand_ratio"
    return fleet_output.join(hourly_demand, "hour", "left").selectExpr("*", ratio)


@job
def fleet_output_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet's hourly generation with grid demand.

    ``fleet_mw`` sums each unit's last output of the hour. ``demand_mw`` is the hour's mean demand,
    or null if the grid feed has no demand for that hour.
    """
    grid_responses = read_table(spark, data_dir, "grid_responses")
    return compare_with_demand(read_raw(spark, data_dir, POWER), grid_responses)
