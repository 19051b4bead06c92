"""Parse and deduplicate raw rows into readings.

A snapshot repeats its feed's last known values, so one reading can appear in many snapshots, and a
later snapshot can correct it. These operators are the common first step of the analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.times import parse_time
from plantfeed.functions.values import grade_rank, parse_number
from plantfeed.kinds import AIR, FEED_KEYS, SENSOR_KEYS
from plantfeed.operators.row_work import with_columns_once

# The order in which rows were published: a later row supersedes an earlier one.
PUBLICATION_ORDER = ("snapshot_hour", "row_pos")


def deduplicate_raw_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Select the row key and ``columns`` from ``raw`` and drop duplicate deliveries."""
    return raw.select(*FEED_KEYS, *PUBLICATION_ORDER, *columns).distinct()


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each value of ``keys``.

    Spark applies a rank limit on both sides of the shuffle, so a hot key shuffles one row per task.
    """
    descending_order = ", ".join(f"{column} DESC" for column in order)
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {descending_order})"
    return rows.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def unvalidated_day() -> Column:
    """Extract the date from ``time_text``, skipping the much costlier timestamp validation."""
    return F.expr("try_cast(left(time_text, 10) AS DATE)")


def parse_measurements(raw: DataFrame) -> DataFrame:
    """Parse ``time``, ``day`` and ``value``, dropping rows with an invalid time or value.

    For air, the value is the rank of the stability grade. Negative zero is normalized to zero.
    """
    value_text = F.col("value_text")
    value = F.when(F.col("kind") == AIR.name, grade_rank(value_text)).otherwise(
        parse_number(value_text) + 0.0
    )
    with_day = raw.withColumn("day", unvalidated_day())
    parsed = with_columns_once(
        with_day, {"time": parse_time("time_text"), "value": value}
    )
    return parsed.filter("time IS NOT NULL AND value IS NOT NULL").drop(
        "time_text", "value_text"
    )


def parse_sensor_readings(raw: DataFrame) -> DataFrame:
    """Apply :func:`parse_measurements` to the rows that have a sensor name."""
    return parse_measurements(raw.filter("name_eng IS NOT NULL"))


def get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the last published :func:`parse_sensor_readings` row for each sensor and time."""
    return last_per_key(rows, (*SENSOR_KEYS, "day", "time"), PUBLICATION_ORDER)


def readings(raw: DataFrame) -> DataFrame:
    """Return one row per sensor and time, with the most recently published value and label.

    Times are whole seconds, so a sensor has at most 86,400 readings a day. The series operators
    rely on that bound.
    """
    return get_latest_versions(parse_sensor_readings(raw))
