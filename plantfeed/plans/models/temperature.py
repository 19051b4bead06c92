"""Per-plant temperature models, fitted with aggregations so all plants are trained in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.quantities import (
    AIR_TEMPERATURE,
    DISCHARGE_TEMPERATURE,
    INTAKE_TEMPERATURE,
    REACTOR_OUTPUT,
)
from plantfeed.functions.times import truncate_to_hour, hours_between, time_literal
from plantfeed.jobs import job
from plantfeed.kinds import COOLING_WATER, POWER, WEATHER
from plantfeed.operators.hours import HourRange
from plantfeed.operators.readings import readings
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

MIN_HEAT_MODEL_HOURS = 12
# Minimum standard deviation of reactor output, in percentage points, needed to estimate a slope.
_MIN_OUTPUT_SPREAD = 0.001

FORECAST_HOURS = 12
FORECAST_HISTORY_HOURS = 24
_LEVEL_HALF_LIFE_HOURS = 2
# Keeps the fit well-conditioned and its weights small when only some hours of the day have data.
_RIDGE_PENALTY = 0.005
_DAILY_HARMONIC_EXPRS = (
    "sin(hour(hour) * pi() / 12) AS sine",
    "cos(hour(hour) * pi() / 12) AS cosine",
)


def fit_heat_models(raw: DataFrame) -> DataFrame:
    """Fit a per-plant least-squares regression of cooling-water temperature rise on reactor output.

    ``raw`` holds power and cooling-water rows, which are averaged by hour before fitting.
    """
    reactor_output = REACTOR_OUTPUT.aggregate("avg")
    temp_rise = DISCHARGE_TEMPERATURE.aggregate("avg") - INTAKE_TEMPERATURE.aggregate(
        "avg"
    )
    slope = "try_divide(covar_pop(x, y), var_pop(x))"
    return (
        readings(raw)
        .groupBy("plant", truncate_to_hour("time"))
        .agg(reactor_output.alias("x"), temp_rise.alias("y"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("plant")
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr(f"avg(y) - {slope} * avg(x) AS intercept"),
            F.expr(f"{slope} AS slope"),
            F.expr(
                f"sqrt(greatest(0, var_pop(y) - {slope} * covar_pop(x, y))) AS rmse"
            ),
            F.expr("stddev_pop(x) AS output_spread"),
        )
        .filter(
            f"hour_count >= {MIN_HEAT_MODEL_HOURS} AND output_spread > {_MIN_OUTPUT_SPREAD}"
        )
        .drop("output_spread")
    )


@job
def discharge_heat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each plant's cooling-water temperature rise as a function of reactor output.

    ``slope`` is in degrees per percentage point of output. Plants with fewer than twelve usable
    hours, or with constant output, are excluded.
    """
    return fit_heat_models(read_raw(spark, data_dir, POWER, COOLING_WATER))


def forecast_temperatures(raw: DataFrame, horizon: HourRange) -> DataFrame:
    """Forecast each plant's air temperature for ``horizon`` using only earlier data.

    The model is a daily harmonic fitted to the plant's full history, plus an exponentially weighted
    level. ``actual`` and ``last_known`` (the naive baseline) are included for evaluation.
    """
    hourly = (
        readings(raw)
        .filter(AIR_TEMPERATURE.matches())
        .groupBy("plant", truncate_to_hour("time").alias("hour"))
        .agg(F.expr("avg(value) AS actual"))
        .transform(stage)
    )
    history = hourly.withColumn(
        "age", hours_between("hour", time_literal(horizon.first))
    )
    forecast_expr = "level + sine_weight * sine + cosine_weight * cosine AS forecast"
    return (
        _fit_daily_harmonics(history.filter("age > 0"))
        .withColumn("hour", horizon.each_hour())
        .join(hourly.filter(horizon.covers("hour")), ["plant", "hour"], "left")
        .selectExpr("*", *_DAILY_HARMONIC_EXPRS)
        .selectExpr("plant", "hour", "actual", "last_known", forecast_expr)
    )


def _fit_daily_harmonics(history: DataFrame) -> DataFrame:
    """Fit a per-plant ridge regression on sine and cosine, with a recency-weighted level."""
    # Cap the exponent to avoid underflow, so a plant with only old data gets an unweighted mean.
    weight = f"pow(0.5, least(age / {_LEVEL_HALF_LIFE_HOURS}, 500))"

    def weighted_mean(column: str) -> Column:
        return F.expr(f"sum({weight} * {column}) / sum({weight}) AS recent_{column}")

    determinant = "(sine_var * cosine_var - wave_cov * wave_cov)"
    level = "recent_actual - sine_weight * recent_sine - cosine_weight * recent_cosine AS level"
    return (
        history.selectExpr("*", *_DAILY_HARMONIC_EXPRS)
        .groupBy("plant")
        .agg(
            F.expr("count(*) AS hours_seen"),
            F.expr("max_by(actual, hour) AS last_known"),
            F.expr(f"var_pop(sine) + {_RIDGE_PENALTY} AS sine_var"),
            F.expr(f"var_pop(cosine) + {_RIDGE_PENALTY} AS cosine_var"),
            F.expr("covar_pop(sine, cosine) AS wave_cov"),
            F.expr("covar_pop(sine, actual) AS sine_cov"),
            F.expr("covar_pop(cosine, actual) AS cosine_cov"),
            *map(weighted_mean, ("sine", "cosine", "actual")),
        )
        .filter(f"hours_seen >= {FORECAST_HISTORY_HOURS}")
        .selectExpr(
            "*",
            f"(sine_cov * cosine_var - cosine_cov * wave_cov) / {determinant} AS sine_weight",
            f"(cosine_cov * sine_var - sine_cov * wave_cov) / {determinant} AS cosine_weight",
        )
        .selectExpr("plant", "last_known", "sine_weight", "cosine_weight", level)
    )


@job
def temperature_forecast(
    spark: SparkSession, data_dir: str, *, horizon: HourRange | None = None
) -> DataFrame:
    """Forecast each site's air temperature, by default backtesting on the last twelve hours.

    Data within ``horizon`` is excluded from training. ``actual`` and ``last_known`` (the naive
    baseline) are included to evaluate forecast accuracy.
    """
    raw = read_raw(spark, data_dir, WEATHER)
    return forecast_temperatures(
        raw, horizon or HourRange.spanning(raw).tail(FORECAST_HOURS)
    )
