"""Resolve each feed's hourly snapshot from all of its responses in that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.paths import snapshot_path
from plantfeed.functions.times import truncate_to_hour
from plantfeed.operators.fallback import resolve_source_hours
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import PLANT_SOURCE, RESPONSE_KEY

CRAWLED_FEED_KEYS = ("source", "kind", "plant")

# Matches responses whose items can be written as a snapshot.
VALID_RESPONSE_CONDITION = "status = 'ok' AND encodable"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate ``responses`` by response key.

    Duplicates are detected from the ids alone. Their keys are staged so that Spark knows their
    size and can broadcast them when small, which avoids shuffling the other responses' bodies.
    """
    key_columns = list(RESPONSE_KEY)
    duplicate_keys = stage(
        responses.groupBy(key_columns).count().filter("count > 1").select(key_columns)
    )
    deduplicated = responses.join(
        duplicate_keys, key_columns, "left_semi"
    ).dropDuplicates(key_columns)
    return responses.join(duplicate_keys, key_columns, "left_anti").unionByName(
        deduplicated
    )


def aggregate_calls_by_hour(payloads: DataFrame) -> DataFrame:
    """Aggregate calls to one row per feed and ``snapshot_hour``.

    ``response_id`` and ``item_count`` come from the latest valid response, if any. ``failed`` is
    true if any response has a status other than ``ok``. ``called_at`` is the latest request time
    and ``last_id`` is the maximum response id.
    """
    latest_valid = f"max(if({VALID_RESPONSE_CONDITION}, struct(requested_at, response_id, item_count), NULL))"
    return payloads.groupBy(
        *CRAWLED_FEED_KEYS, truncate_to_hour("requested_at").alias("snapshot_hour")
    ).agg(
        F.expr(f"{latest_valid}.response_id AS response_id"),
        F.expr(f"{latest_valid}.item_count AS item_count"),
        F.expr("bool_or(status != 'ok') AS failed"),
        F.expr("max(requested_at) AS called_at"),
        F.expr("max(response_id) AS last_id"),
    )


def resolve_hourly_outcomes(
    hourly_calls: DataFrame, stored_snapshots: DataFrame | None = None
) -> DataFrame:
    """Add ``outcome``, ``source_hour`` and ``file_path`` to :func:`aggregate_calls_by_hour` rows.

    ``stored_snapshots`` lists the feeds and hours already in the raw zone, with the ``origin_hour``
    and ``item_count`` of their content if known. The first matching outcome applies:

    * ``saved``: at least one response was valid;
    * ``refused``: no response failed, but their text cannot be encoded;
    * ``kept``: the hour is already stored, and a fallback never overwrites a snapshot;
    * ``carried``: a plant feed falls back to the previous hour's snapshot;
    * ``lost``: no fallback is available.

    ``response_id``, ``item_count`` and ``origin_hour`` are taken from the source hour. If
    ``from_store`` is true there is no response, and the stored snapshot may itself be a fallback.
    """
    hours = hourly_calls.selectExpr(
        "*", "nvl2(response_id, snapshot_hour, NULL) AS origin_hour", "false AS stored"
    )
    if stored_snapshots is not None:
        key_columns = [*CRAWLED_FEED_KEYS, "snapshot_hour"]
        stored_snapshots = stored_snapshots.selectExpr(
            *key_columns, "origin_hour", "item_count", "true AS stored"
        )
        combined = hours.unionByName(stored_snapshots, allowMissingColumns=True)
        aggregations = {
            name: F.max(name) for name in hours.columns if name not in key_columns
        }
        aggregations["item_count"] = F.expr(
            "max_by(item_count, struct(response_id, stored))"
        )
        hours = combined.groupBy(key_columns).agg(
            *(column.alias(name) for name, column in aggregations.items())
        )
    resolved = resolve_source_hours(
        hours.selectExpr("*", "response_id IS NOT NULL AS saved"),
        CRAWLED_FEED_KEYS,
        has_snapshot=F.expr("saved OR stored"),
        falls_back=F.expr(f"failed AND source = '{PLANT_SOURCE}'"),
        carry=["response_id", "item_count", "origin_hour"],
    )
    outcome = """
        CASE WHEN saved THEN 'saved'
             WHEN NOT failed THEN 'refused'
             WHEN stored THEN 'kept'
             WHEN source_hour IS NOT NULL THEN 'carried'
             ELSE 'lost' END AS outcome"""
    return resolved.filter("called_at IS NOT NULL").select(
        snapshot_path().alias("file_path"),
        *CRAWLED_FEED_KEYS,
        "snapshot_hour",
        F.expr(outcome),
        "source_hour",
        F.expr("coalesce(origin_hour, source_hour) AS origin_hour"),
        F.expr("source_hour IS NOT NULL AND response_id IS NULL AS from_store"),
        F.expr("source_hour != snapshot_hour AS is_carried"),
        "response_id",
        "item_count",
        "called_at",
        "last_id",
    )


def apply_write_results(hours: DataFrame) -> DataFrame:
    """Update the outcomes from :func:`resolve_hourly_outcomes` using each write's ``error``.

    A failed save becomes ``unsaved`` and a failed copy becomes ``lost``. The source columns are
    cleared in both cases.
    """
    outcome = "CASE WHEN error IS NULL THEN outcome WHEN is_carried THEN 'lost' ELSE 'unsaved' END"
    source_columns = ("source_hour", "origin_hour", "is_carried", "item_count")
    return hours.withColumns(
        {
            "outcome": F.expr(outcome),
            "from_store": F.expr("from_store AND error IS NULL"),
            **{
                name: F.expr(f"if(error IS NULL, {name}, NULL)")
                for name in source_columns
            },
        }
    )


def attach_items(
    hours: DataFrame, payloads: DataFrame, items_column: str = "items"
) -> DataFrame:
    """Inner join ``hours`` to valid ``payloads`` (already deduplicated) to add ``items_column``."""
    return hours.join(
        payloads.filter(VALID_RESPONSE_CONDITION).select(*RESPONSE_KEY, items_column),
        list(RESPONSE_KEY),
    )
