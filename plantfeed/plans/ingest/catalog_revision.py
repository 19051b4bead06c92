"""Reconcile the feed catalog with the recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.jobs import job
from plantfeed.kinds import FEED_KEYS, KIND_NAMES
from plantfeed.operators.catalog import listed_feeds
from plantfeed.operators.hours import HourRange
from plantfeed.operators.numbering import number_rows
from plantfeed.sources.folders import ScratchFolder, resolve_output_folder, save
from plantfeed.sources.tables import PLANT_SOURCE, read_responses, read_table
from plantfeed.sources.xml_payloads import classify_payloads

_ACTION_EXPR = """
    CASE WHEN listed AND ok_count = 0 AND empty_count > 0 THEN 'drop'
         WHEN listed THEN 'keep'
         WHEN ok_count > 0 THEN 'add'
         ELSE 'ignore' END"""
_RETAINED_FILTER = "action IN ('keep', 'add')"


def evaluate_feeds(responses: DataFrame, plants: DataFrame) -> DataFrame:
    """Return response counts and an ``action`` for each feed in the catalog or in ``responses``."""
    response_counts = (
        classify_payloads(responses.select("response_id", *FEED_KEYS, "body"))
        .select("response_id", *FEED_KEYS, "status")
        .distinct()
        .groupBy(*FEED_KEYS)
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr("count_if(status = 'ok') AS ok_count"),
            F.expr("count_if(status = 'empty') AS empty_count"),
        )
    )
    feeds = (
        listed_feeds(plants)
        .selectExpr(*FEED_KEYS, "true AS listed")
        .join(response_counts, [*FEED_KEYS], "full")
    )
    return feeds.fillna(0).fillna(False).withColumn("action", F.expr(_ACTION_EXPR))


def build_revised_catalog(
    evaluated_feeds: DataFrame, plants: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the kept and added feeds in the ``plants`` schema, numbering new plants last."""
    kinds = F.array_intersect(F.lit(list(KIND_NAMES)), F.collect_set("kind")).alias(
        "kinds"
    )
    revised = (
        evaluated_feeds.filter(_RETAINED_FILTER)
        .groupBy("plant")
        .agg(kinds)
        .join(plants.select("plant", "plant_no"), "plant", "left")
        .withColumn("is_new", F.col("plant_no").isNull())
    )
    max_plant_no = plants.agg(F.max("plant_no")).first()[0] or 0
    return number_rows(revised, ["is_new"], ["plant"], scratch).selectExpr(
        "plant", f"coalesce(plant_no, {max_plant_no} + 1 + id) AS plant_no", "kinds"
    )


@job
def revise_feed_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Revise the catalog: drop feeds that never return items and add unlisted feeds that do.

    A feed is kept if it was never requested, or was always unreachable or malformed. The catalog is
    written to a new ``plants.parquet`` in ``out_dir``. ``plant_ord`` is a feed's ordinal within its
    kind in the revised catalog.
    """
    scratch = ScratchFolder(spark)
    plants = read_table(spark, data_dir, "plants")
    responses = read_responses(spark, data_dir, PLANT_SOURCE, hours=hours)
    evaluated_feeds = scratch.stage(evaluate_feeds(responses, plants))
    path = f"{resolve_output_folder(spark, out_dir)}/plants.parquet"
    catalog = save(build_revised_catalog(evaluated_feeds, plants, scratch), path)
    ordinals = number_rows(
        listed_feeds(catalog), ["kind"], ["plant_no", "plant"], scratch
    )
    return evaluated_feeds.join(
        ordinals.selectExpr(*FEED_KEYS, "id AS plant_ord"), list(FEED_KEYS), "left"
    )
