"""Find the gaps that snapshots from crawler reruns can fill, and apply those snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import add_hours
from plantfeed.jobs import job
from plantfeed.kinds import BATCH_KEYS, FEED_KEYS, KINDS, SNAPSHOT_KEYS, Kind
from plantfeed.operators.catalog import listed_feeds, filter_listed_feeds
from plantfeed.operators.curation import COMMON_COLUMNS
from plantfeed.operators.hours import HourRange, HourSet, split_into_loads
from plantfeed.operators.lookup import lookup, split_by_possible_match
from plantfeed.operators.readings import last_per_key
from plantfeed.operators.row_work import (
    bounded_tasks,
    shuffle_task_count,
    stage_in_bounded_tasks,
)
from plantfeed.plans.ingest.raw_files import listed_versions
from plantfeed.plans.quality.coverage import flag_duplicate_snapshots
from plantfeed.session import run_concurrently
from plantfeed.sources.curated_zone import CuratedZone
from plantfeed.sources.folders import Folder, ScratchFolder, resolve_output_folder
from plantfeed.sources.raw_tables import RawTables
from plantfeed.sources.tables import read_raw, read_table

_COPIED_MARKER = "_TABLES_COPIED"


def plan_recrawl(raw: DataFrame, reruns: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each catalog feed's missing or carried-forward hours, with the best replacement.

    Only hours within the time range of ``raw`` are considered.
    """
    flagged_snapshots = flag_duplicate_snapshots(raw).selectExpr(
        *SNAPSHOT_KEYS, "copy", "content.row_count"
    )
    snapshots = stage_in_bounded_tasks(flagged_snapshots)
    rerun_sizes = reruns.selectExpr(
        *SNAPSHOT_KEYS, "stored_at", "rerun_id", "size(items) AS rerun_items"
    )
    latest_reruns = last_per_key(rerun_sizes, SNAPSHOT_KEYS, ["stored_at", "rerun_id"])
    candidates = (
        snapshots.join(latest_reruns, list(SNAPSHOT_KEYS), "full")
        .filter("nvl2(rerun_id, rerun_items > 0, NOT copy)")
        .selectExpr("*", "posexplode(array(0, 1, -1)) AS (choice, reach)")
        .select(
            *FEED_KEYS,
            add_hours("snapshot_hour", F.col("reach")).alias("snapshot_hour"),
            F.expr("""
                struct(
                    choice,
                    snapshot_hour AS source_hour,
                    coalesce(rerun_items, row_count) AS item_count,
                    rerun_id
                ) AS offer"""),
        )
    )
    # Force a sort-merge join: snapshots compress so well that Spark would broadcast millions.
    gaps = stage_in_bounded_tasks(
        listed_feeds(plants)
        .repartition(shuffle_task_count(raw), *FEED_KEYS)
        .select(
            *FEED_KEYS, HourRange.spanning(snapshots).each_hour().alias("snapshot_hour")
        )
        .join(snapshots.hint("merge"), list(SNAPSHOT_KEYS), "left")
        .filter("copy IS NOT FALSE")
        .selectExpr(*SNAPSHOT_KEYS, "if(copy, 'carried', 'lost') AS state")
    )
    candidates, _ = split_by_possible_match(candidates, gaps, SNAPSHOT_KEYS)
    is_carry_forward_source = (
        "state = 'carried' AND offer.choice = 1 AND offer.rerun_id IS NULL"
    )
    return (
        gaps.join(candidates.hint("merge"), list(SNAPSHOT_KEYS), "left")
        .groupBy(*SNAPSHOT_KEYS, "state")
        .agg(
            F.expr(f"min(offer) FILTER (WHERE NOT ({is_carry_forward_source})) AS best")
        )
        .selectExpr(
            *SNAPSHOT_KEYS,
            "state",
            "coalesce(elt(best.choice + 1, 'rerun', 'previous', 'next'), 'none') AS remedy",
            "best.* EXCEPT (choice)",
        )
    )


@job
def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's missing or carried-forward hours and the source that could fill each gap.

    In priority order, ``remedy`` is the hour's own latest ``rerun``, the ``previous`` hour or the
    ``next`` hour. An adjacent hour supplies its latest rerun if it has one, otherwise its snapshot
    unless that is itself a copy. An empty rerun is not a candidate, and a carried-forward hour is
    never filled from the snapshot it duplicates.
    """
    reruns, plants = (
        read_table(spark, data_dir, name) for name in ("snapshot_reruns", "plants")
    )
    return plan_recrawl(read_raw(spark, data_dir, *KINDS), reruns, plants)


def apply_reruns(
    reruns: DataFrame, plants: DataFrame, raw_tables: RawTables, zone: CuratedZone
) -> None:
    """Load ``reruns`` into ``raw_tables`` and rebuild the affected curated batches."""

    def rebuild_kind(affected_batches: DataFrame, kind: Kind) -> None:
        hours = HourSet.of(affected_batches.filter(F.col("kind") == kind.name))
        if hours.hours:
            raw = read_raw(zone.spark, raw_tables.root, kind, hours=hours)
            zone.write(raw, plants, [kind], "replace", covering=hours)

    def rebuild_all_kinds(replaced_snapshots: DataFrame) -> None:
        affected_batches = filter_listed_feeds(replaced_snapshots, plants).select(
            *BATCH_KEYS
        )
        run_concurrently(
            zone.spark,
            *(partial(rebuild_kind, affected_batches, kind) for kind in KINDS),
        )

    with bounded_tasks(reruns), ScratchFolder(zone.spark) as scratch:
        raw_tables.load(reruns, scratch, downstream=rebuild_all_kinds)


@job
def replace_rerun_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    hours: HourRange | None = None,
    loads: int = 2,
) -> DataFrame:
    """Replace each snapshot with its latest rerun in the raw and curated tables.

    Both are stored in ``out_dir``. If that differs from ``data_dir``, the first run copies the raw
    tables there and curates them. Reruns for ``hours`` (default: all) are applied in ``loads``
    increments, followed by any files in ``raw_dir`` rewritten since they were loaded. An older
    version never overwrites a newer one. Returns the curated rows with their source ``rerun_id``.
    """
    root = Folder(spark, resolve_output_folder(spark, out_dir))
    raw_tables = RawTables(spark, root.path)
    zone = CuratedZone(spark, root.path)
    plants = read_table(spark, data_dir, "plants")
    if root.uri() != Folder(spark, data_dir).uri() and not root.exists(_COPIED_MARKER):
        raw = read_raw(spark, data_dir, *KINDS)
        copy_tasks = (partial(raw_tables.store, raw, kind) for kind in KINDS)
        with bounded_tasks(raw):
            run_concurrently(
                spark, partial(zone.write, raw, plants, KINDS, "replace"), *copy_tasks
            )
        root.touch(_COPIED_MARKER)

    reruns = read_table(spark, data_dir, "snapshot_reruns", hours)
    for load in split_into_loads(reruns, "stored_at", loads):
        apply_reruns(load, plants, raw_tables, zone)
    if raw_dir:
        apply_reruns(
            listed_versions(spark, data_dir, raw_dir, hours), plants, raw_tables, zone
        )

    stored = zone.read(*KINDS, hours=hours and hours.keys()).select(*COMMON_COLUMNS)
    versions = (
        raw_tables.versions.read()
        .filter("rerun_id IS NOT NULL")
        .select(*SNAPSHOT_KEYS, "rerun_id")
    )
    candidates, unmatched = split_by_possible_match(stored, versions, SNAPSHOT_KEYS)
    return lookup(candidates, versions, SNAPSHOT_KEYS, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
