"""Repair curated tables: resume interrupted runs, backfill hours and merge late-arriving rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import is_late_arrival
from plantfeed.jobs import job
from plantfeed.kinds import (
    BATCH_KEYS,
    FEED_KEYS,
    KINDS,
    RADIATION,
    SNAPSHOT_KEYS,
    WEATHER,
    Kind,
)
from plantfeed.operators.catalog import listed_feeds, filter_listed_feeds
from plantfeed.operators.curation import derive_columns
from plantfeed.operators.hours import HourRange, HourSet, select_hours
from plantfeed.operators.lookup import lookup
from plantfeed.sources.curated_zone import CuratedZone
from plantfeed.sources.folders import stage
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import get_latest_hour, read_raw, read_table

BACKFILL_HOURS = 24


def _get_run_manifest(zone: CuratedZone) -> PartitionedTable:
    """Return the manifest of batches claimed by each run. The last run to claim one wrote it."""
    schema = "kind string, snapshot_hour timestamp_ntz, run_no int"
    return PartitionedTable(zone.spark, f"{zone.root}/curation_runs", schema, "run_no")


def write_missing_batches(
    raw: DataFrame,
    plants: DataFrame,
    zone: CuratedZone,
    complete_batches: DataFrame | None = None,
) -> DataFrame:
    """Curate and return the batches in ``raw`` that are not in ``complete_batches``."""
    manifest = _get_run_manifest(zone)
    run_no = 1 + max(map(int, manifest.partitions()), default=0)
    missing_batches = filter_listed_feeds(raw, plants).select(*BATCH_KEYS).distinct()
    if complete_batches is not None:
        missing_batches = missing_batches.join(
            complete_batches, list(BATCH_KEYS), "left_anti"
        )
    manifest.append(missing_batches.withColumn("run_no", F.lit(run_no)))

    claimed_batches = manifest.read([str(run_no)])
    if kinds := _get_batch_kinds(claimed_batches):
        rows = select_hours(raw, HourRange.spanning(claimed_batches))
        rows = rows.filter(F.col("kind").isin([kind.name for kind in kinds]))
        zone.write(
            rows.join(claimed_batches, list(BATCH_KEYS), "left_semi"),
            plants,
            kinds,
            "replace",
        )
    return claimed_batches


def _get_batch_kinds(batches: DataFrame) -> list[Kind]:
    kind_names = collect_partition_values(batches, "kind")
    return [kind for kind in KINDS if kind.name in kind_names]


@job
def curate_restart(
    spark: SparkSession, data_dir: str, *, out_dir: str, hours: HourRange | None = None
) -> DataFrame:
    """Resume an interrupted curation run without a checkpoint, and list the batches.

    Completeness is inferred in one pass over the stored rows for ``hours`` (default: all). A batch
    with a missing or partially written file has fewer rows than the expected count stored in its
    rows, and is rewritten.
    """
    zone = CuratedZone(spark, out_dir)
    raw = read_raw(spark, data_dir, *KINDS, hours=hours)
    batches = stage(zone.complete_batches(KINDS, hours))
    written_batches = write_missing_batches(
        raw, read_table(spark, data_dir, "plants"), zone, batches
    )
    if kinds := _get_batch_kinds(written_batches):
        new_batches = zone.complete_batches(kinds, HourSet.of(written_batches))
        batches = batches.unionByName(
            new_batches.join(written_batches, list(BATCH_KEYS), "left_semi")
        )
    latest_runs = (
        _get_run_manifest(zone)
        .read()
        .groupBy(*BATCH_KEYS)
        .agg(F.expr("max(run_no) AS run_no"))
    )
    return latest_runs.join(batches, list(BATCH_KEYS), "right")


@job
def curate_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    kind: Kind = WEATHER,
    hours: HourRange | None = None,
) -> DataFrame:
    """Rebuild a range of hours (default: the raw table's last 24), leaving other hours unchanged.

    Hours that no longer have raw rows are cleared. Returns the full stored table, with ``rebuilt``
    flagging the rows in the range.
    """
    zone = CuratedZone(spark, out_dir)
    hours = hours or get_latest_hour(spark, data_dir, kind).tail(BACKFILL_HOURS)
    raw = read_raw(spark, data_dir, kind, hours=hours)
    zone.write(
        raw, read_table(spark, data_dir, "plants"), [kind], "replace", covering=hours
    )
    return zone.read(kind).select(*kind.columns, hours.covers().alias("rebuilt"))


@job
def merge_late_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    kind: Kind = RADIATION,
    landed: HourRange | None = None,
) -> DataFrame:
    """Merge rows that arrived after their snapshot hour, renumbering only the affected batches.

    ``landed`` limits the merge to rows that arrived in those hours. Returns the full stored table,
    with ``is_late`` flagging late rows and ``hour_touched`` flagging the batches that contain any.
    """
    zone = CuratedZone(spark, out_dir)
    late_rows = select_hours(
        read_raw(spark, data_dir, kind), landed, "landed_at"
    ).filter(is_late_arrival())
    zone.merge(late_rows, read_table(spark, data_dir, "plants"), kind)

    stored = zone.read(kind).withColumn("is_late", is_late_arrival())
    hourly_late_flags = stored.groupBy("snapshot_hour").agg(
        F.expr("bool_or(is_late) AS hour_touched")
    )
    measurement_columns = [
        name for name in ("time", "value", "grade") if name in kind.columns
    ]
    rows = stored.select(
        "snapshot_hour", "id", "plant", "name_eng", *measurement_columns, "is_late"
    )
    return lookup(rows, hourly_late_flags, ["snapshot_hour"])


def compare_with_raw(
    raw: DataFrame, plants: DataFrame, stored: DataFrame, kinds: Sequence[Kind] = KINDS
) -> DataFrame:
    """Check whether each batch in ``stored`` matches what curating ``raw`` would produce now.

    Snapshots are compared by row count, a checksum of the curated content and row positions, and
    their first id. Only aggregates are shuffled, not individual rows.
    """

    def summarise_snapshots(df: DataFrame, kind: Kind, prefix: str) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{name}, isnull({name})" for name in kind.own_columns)
        return (
            df.filter(F.col("kind") == kind.name)
            .groupBy(*SNAPSHOT_KEYS)
            .agg(
                F.expr(f"count(*) AS {prefix}_rows"),
                F.expr(
                    f"sum(xxhash64(row_pos, {hash_inputs})::DECIMAL(20)) AS {prefix}_content"
                ),
                *([F.expr("min(id) AS first_id")] if "id" in df.columns else []),
            )
        )

    expected = reduce(
        DataFrame.union,
        (summarise_snapshots(derive_columns(raw, k), k, "raw") for k in kinds),
    )
    actual = reduce(
        DataFrame.union, (summarise_snapshots(stored, kind, "stored") for kind in kinds)
    )
    cumulative_rows = (
        "sum(raw_rows) OVER (PARTITION BY kind, snapshot_hour ORDER BY plant_no, plant)"
    )
    is_match = "raw_rows <=> stored_rows AND raw_content <=> stored_content"
    state = """
        CASE WHEN stored_rows = 0 THEN 'missing'
             WHEN raw_rows = 0 THEN 'orphaned'
             WHEN differing_plants > 0 OR NOT in_order THEN 'stale'
             ELSE 'current' END AS state"""
    return (
        lookup(expected, listed_feeds(plants), FEED_KEYS)
        .withColumn("due_id", F.expr(f"{cumulative_rows} - raw_rows"))
        .join(actual, list(SNAPSHOT_KEYS), "full")
        .groupBy(*BATCH_KEYS)
        .agg(
            F.expr("coalesce(sum(raw_rows), 0) AS raw_rows"),
            F.expr("coalesce(sum(stored_rows), 0) AS stored_rows"),
            F.expr(f"count_if(NOT ({is_match})) AS differing_plants"),
            F.expr("bool_and(first_id <=> due_id) AS in_order"),
        )
        .selectExpr("* EXCEPT (in_order)", state)
    )


@job
def reconcile_curated(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    kind: Kind | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Reconcile the curated tables against the raw tables to find batches that need rebuilding.

    A batch is ``missing`` if it was never curated, ``stale`` if the raw rows or the catalog changed
    after curation, ``orphaned`` if it no longer has raw rows, and ``current`` otherwise.
    """
    kinds = [kind] if kind else KINDS
    raw = read_raw(spark, data_dir, *kinds, hours=hours)
    stored = CuratedZone(spark, out_dir).read(*kinds, hours=hours and hours.keys())
    return compare_with_raw(raw, read_table(spark, data_dir, "plants"), stored, kinds)
