"""Curate raw rows by parsing types, deriving label columns and assigning per-batch row IDs.

A batch contains the rows for one kind and snapshot hour from all plants that list that kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.times import FEED_TIME_FORMATS, hour_key, parse_time
from plantfeed.functions.values import parse_number
from plantfeed.kinds import AIR, FEED_KEYS, Kind
from plantfeed.operators.catalog import listed_feeds
from plantfeed.operators.lookup import lookup
from plantfeed.operators.numbering import Unpack, number_rows
from plantfeed.sources.folders import ScratchFolder

# Within a batch, sort plants in catalog order and each plant's rows in source order.
PLANT_ORDER = ("plant_no", "plant")
BATCH_ORDER = (*PLANT_ORDER, "row_pos")

# Columns that apply across all kinds.
COMMON_COLUMNS = (
    "kind",
    "snapshot_hour",
    "id",
    "plant",
    "name_eng",
    "time",
    "value",
    "grade",
)


def typed_columns(time_formats: Sequence[str] = FEED_TIME_FORMATS) -> dict[str, Column]:
    """Return ``time``, ``value`` and ``grade`` expressions for any kind; null if unparseable."""
    is_graded = F.col("kind") == AIR.name
    value_text = F.col("value_text")
    return {
        "time": parse_time("time_text", time_formats),
        "value": F.when(~is_graded, parse_number(value_text)),
        "grade": F.when(is_graded, value_text),
    }


def derive_columns(raw_df: DataFrame, kind: Kind, typed: bool = True) -> DataFrame:
    """Add the curated columns for ``kind``. If ``typed`` is false, time and value stay strings."""
    raw_cols = {"time": "time_text", "value": "value_text", "grade": "value_text"}
    measurement_cols = (
        typed_columns()
        if typed
        else {name: F.col(source) for name, source in raw_cols.items()}
    )
    label_cols = kind.parse_label(F.col("label")) if kind.parse_label else {}
    return raw_df.withColumns(measurement_cols | label_cols)


def assign_batch_row_ids(
    rows: DataFrame,
    plants: DataFrame,
    kinds: Sequence[Kind],
    scratch: ScratchFolder,
    unpack: Unpack | None = None,
) -> DataFrame:
    """Filter to the listed feeds of ``kinds`` and add ``id``, ``batch_rows`` and ``hour``.

    If ``unpack`` is provided, each input row is a snapshot that it expands into raw rows.
    """
    order_by = PLANT_ORDER if unpack else BATCH_ORDER
    listed_df = lookup(rows, listed_feeds(plants, kinds), FEED_KEYS)
    # Range-partition by hour first so each range has all kinds and each kind's write uses all tasks.
    batch_keys = ["snapshot_hour", "kind"]
    partition_cols = {"hour": hour_key("snapshot_hour")}
    numbered_df = number_rows(
        listed_df, batch_keys, order_by, scratch, ["kind"], partition_cols, unpack
    )
    return numbered_df.withColumnRenamed("group_size", "batch_rows")


def curate(
    raw_df: DataFrame, plants: DataFrame, kind: Kind, typed: bool = True
) -> DataFrame:
    """Return the curated table for ``kind``, leaving the write to the caller."""
    numbered_df = assign_batch_row_ids(
        raw_df, plants, [kind], ScratchFolder(raw_df.sparkSession)
    )
    return derive_columns(numbered_df, kind, typed).select(*kind.columns)
