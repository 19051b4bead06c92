"""Curate the grid feed into a typed time series of supply and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import truncate_to_hour, month_key, parse_grid_timestamp
from plantfeed.functions.values import parse_number
from plantfeed.jobs import job
from plantfeed.operators.hours import HourRange
from plantfeed.operators.readings import last_per_key
from plantfeed.operators.row_work import with_columns_once
from plantfeed.sources.folders import ScratchFolder, resolve_output_folder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import read_table
from plantfeed.sources.xml_payloads import explode_items, parse_payloads

_SERIES_SCHEMA = (
    "time timestamp_ntz, supply double, demand double, reserve_ratio double, "
    "snapshot_hour timestamp_ntz, requested_at timestamp_ntz, response_id bigint, row_pos bigint, "
    "month string"
)
_SEND_ORDER_COLUMNS = ("requested_at", "response_id", "row_pos")


def parse_grid_items(responses: DataFrame) -> DataFrame:
    """Parse ``time``, ``supply`` and ``demand`` (MW) from all responses, including reruns.

    Items without a valid timestamp are dropped.
    """
    request_columns = ("response_id", "requested_at")
    payloads = parse_payloads(
        responses.select(*request_columns, "body"), any_namespace=True
    )
    items = explode_items(payloads, *request_columns)
    parsed_columns = {
        "time": parse_grid_timestamp(F.col("item.stamp")),
        "supply": parse_number(F.col("item.supply")),
        "demand": parse_number(F.col("item.demand")),
    }
    return (
        with_columns_once(items, parsed_columns).filter("time IS NOT NULL").drop("item")
    )


def get_latest_items(items: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`parse_grid_items` by time, keeping the last item sent."""
    return last_per_key(items, ["time"], _SEND_ORDER_COLUMNS)


@job
def curate_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Upsert grid responses for ``hours`` (default: all) into a series with one row per timestamp.

    For duplicate timestamps, the last item sent replaces the entire row, regardless of which run
    loads it. ``reserve_ratio`` is surplus supply as a fraction of demand.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/grid_series"
    table = PartitionedTable(spark, path, _SERIES_SCHEMA, "month")
    responses = read_table(spark, data_dir, "grid_responses", hours)
    items = parse_grid_items(responses).withColumns(
        {
            "reserve_ratio": F.expr("try_divide(supply - demand, demand)"),
            "snapshot_hour": truncate_to_hour("requested_at"),
            "month": month_key("time"),
        }
    )
    with ScratchFolder(spark) as scratch:
        items = scratch.stage(items)
        months = collect_partition_values(items, "month")
        table.update(lambda: get_latest_items(table.read(months).unionByName(items)))
    return table.read().drop(*_SEND_ORDER_COLUMNS, "month")
