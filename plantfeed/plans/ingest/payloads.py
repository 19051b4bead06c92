"""Classify recorded XML payloads, extract their items and infer their schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.csv_text import ITEM_FIELDS
from plantfeed.functions.times import truncate_to_hour
from plantfeed.functions.values import is_integer_string, parse_number
from plantfeed.jobs import job
from plantfeed.operators.lookup import lookup
from plantfeed.operators.outcomes import deduplicate_responses
from plantfeed.session import run_concurrently
from plantfeed.sources.folders import resolve_output_folder, save, stage, create_writer
from plantfeed.sources.tables import (
    GRID_SOURCE,
    PLANT_SOURCE,
    RESPONSE_KEY,
    read_responses,
)
from plantfeed.sources.xml_payloads import (
    ROW_TAG,
    strip_attribute_prefixes,
    classify_payloads,
    explode_items,
    explode_fields,
    flatten_items,
    parse_payloads,
)

# A feed with more fields than this encodes data in its field names and is better stored as maps.
MAX_TABLE_COLUMNS = 1000
_MAP_COLUMNS_BY_TYPE = {
    "bigint": "whole_numbers",
    "double": "numbers",
    "string": "texts",
}

_ITEM_LINEAGE_COLUMNS = ("response_id", "plant", "requested_at")


def distinct_bodies(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses with their feed, request time and body."""
    return deduplicate_responses(
        responses.select(*RESPONSE_KEY, "kind", "plant", "requested_at", "body")
    )


@job
def route_outcomes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Classify each whole payload from both crawls, and write the results partitioned by route.

    Payloads with items go to ``routed/route=save`` and all others to ``routed/route=failure``. The
    job fails if ``routed`` already exists.
    """
    responses = distinct_bodies(
        read_responses(spark, data_dir, PLANT_SOURCE, GRID_SOURCE)
    )
    routed = classify_payloads(responses, keep_body=True).withColumns(
        {
            "snapshot_hour": truncate_to_hour("requested_at"),
            "route": F.expr("if(status = 'ok', 'save', 'failure')"),
        }
    )
    path = f"{resolve_output_folder(spark, out_dir)}/routed"
    create_writer(routed).partitionBy("route").parquet(path)
    stored = spark.read.schema(routed.schema).parquet(path)
    return stored.select(
        *RESPONSE_KEY, "kind", "plant", "snapshot_hour", "status", "item_count"
    )


@job
def xml_items(
    spark: SparkSession,
    data_dir: str,
    *,
    row_tag: str = ROW_TAG,
    fields: Mapping[str, str] = ITEM_FIELDS,
) -> DataFrame:
    """Parse every plant response, including reruns, into rows of unmodified strings.

    Returns one row per ``row_tag`` element. ``fields`` maps XML tags to output column names.
    """
    responses = distinct_bodies(read_responses(spark, data_dir, PLANT_SOURCE))
    payloads = parse_payloads(responses, row_tag)
    rows = flatten_items(payloads, "response_id", "kind", "plant", fields=fields)
    return rows.select("response_id", "row_pos", "kind", "plant", *fields.values())


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count total, non-null and numeric values per kind and field, and infer each field's type."""
    text = F.col("field_text")
    inferred_type = """
        CASE WHEN filled_count = 0 OR filled_count > number_count THEN 'string'
             WHEN whole_count = filled_count THEN 'bigint'
             ELSE 'double' END AS inferred_type"""
    return (
        explode_fields(payloads, "kind", "requested_at")
        .groupBy("kind", "field")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count(field_text) AS filled_count"),
            F.count(parse_number(text)).alias("number_count"),
            F.count_if(is_integer_string(text)).alias("whole_count"),
            F.expr("min(requested_at) AS first_seen"),
            F.expr("max(requested_at) AS last_seen"),
        )
        .selectExpr(
            "kind", "field", inferred_type, "* EXCEPT (kind, field, whole_count)"
        )
    )


def build_inferred_tables(
    payloads: DataFrame, profile: DataFrame, widest_table: int = MAX_TABLE_COLUMNS
) -> dict[str, DataFrame]:
    """Build a typed table of items per kind, using the schema from :func:`profile_fields`.

    A kind with more than ``widest_table`` fields gets three map columns instead, one per type.
    """
    tables = {}
    for kind, field_count in profile.groupBy("kind").count().collect():
        fields, kind_payloads = (
            df.filter(F.col("kind") == kind) for df in (profile, payloads)
        )
        fields = fields.select("field", "inferred_type")
        items = explode_items(kind_payloads, *_ITEM_LINEAGE_COLUMNS)
        items = items.withColumn("fields", strip_attribute_prefixes(F.col("item")))
        if field_count <= widest_table:
            columns = _build_typed_columns(sorted(fields.collect()))
            tables[kind] = items.select(*_ITEM_LINEAGE_COLUMNS, "row_pos", *columns)
        else:
            tables[kind] = _build_typed_maps(items, fields)
    return tables


def _build_typed_maps(items: DataFrame, fields: DataFrame) -> DataFrame:
    def build_map_column(data_type: str, name: str) -> Column:
        entries = f"collect_list(struct(field, try_cast(text AS {data_type})))"
        matching_entries = F.expr(
            f"{entries} FILTER (WHERE inferred_type = '{data_type}')"
        )
        return F.map_from_entries(matching_entries).alias(name)

    field_values = items.selectExpr(
        *_ITEM_LINEAGE_COLUMNS, "row_pos", "explode_outer(fields) AS (field, text)"
    )
    by_item = lookup(field_values, fields, ["field"], "left").groupBy(
        *_ITEM_LINEAGE_COLUMNS, "row_pos"
    )
    return by_item.agg(
        *(build_map_column(*pair) for pair in _MAP_COLUMNS_BY_TYPE.items())
    )


def _build_typed_columns(fields: Sequence[Row]) -> list[Column]:
    used_names = {*_ITEM_LINEAGE_COLUMNS, "row_pos"}
    columns = []
    for field in fields:
        # Avoid collisions: XML names are case-sensitive, but Spark column names are not.
        name = field.field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(
            F.col("fields")[field.field].cast(field.inferred_type).alias(name)
        )
    return columns


@job
def xml_items_inferred(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    widest_table: int = MAX_TABLE_COLUMNS,
) -> DataFrame:
    """Infer each feed kind's schema from all its payloads, and write its items as a typed table.

    Tables are written to ``items/{kind}``, which must not already exist. A kind with more than
    ``widest_table`` fields gets one map column per type instead of one column per field. Returns
    the field profile for all kinds.
    """
    responses = distinct_bodies(
        read_responses(spark, data_dir, PLANT_SOURCE, GRID_SOURCE)
    )
    payloads = parse_payloads(responses, any_namespace=True).filter("item_count > 0")
    payloads = stage(payloads.sortWithinPartitions("kind"))
    profile = stage(profile_fields(payloads))
    root = f"{resolve_output_folder(spark, out_dir)}/items"
    tables = build_inferred_tables(payloads, profile, widest_table)
    run_concurrently(
        spark, *(partial(save, df, f"{root}/{kind}") for kind, df in tables.items())
    )
    return profile
