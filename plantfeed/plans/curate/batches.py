"""Curate raw snapshots into one typed Parquet table per kind, with sequential row ids.

Each job writes to the curated zone under ``out_dir`` and returns the stored rows for the hours it
processed. It fails before writing if any batch exists, unless ``if_exists`` is ``"replace"``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import hour_key
from plantfeed.jobs import job
from plantfeed.kinds import (
    AIR,
    BATCH_KEYS,
    COOLING_WATER,
    FEED_KEYS,
    KINDS,
    POWER,
    RADIATION,
    SNAPSHOT_KEYS,
    WASTEWATER,
    WEATHER,
    Kind,
)
from plantfeed.operators.catalog import listed_feeds
from plantfeed.operators.curation import BATCH_ORDER, COMMON_COLUMNS, typed_columns
from plantfeed.operators.hours import HourRange
from plantfeed.operators.lookup import lookup
from plantfeed.operators.row_work import stage_in_bounded_tasks
from plantfeed.plans.ingest.crawl import (
    ingest_source,
    read_catalog_responses,
    get_raw_zone,
)
from plantfeed.plans.ingest.raw_files import (
    expected_files,
    load_listed_files,
    report_problems,
    scan_snapshots,
)
from plantfeed.session import run_concurrently
from plantfeed.sources.csv_snapshots import raw_rows
from plantfeed.sources.curated_zone import CuratedZone, IfExists
from plantfeed.sources.folders import resolve_output_folder, stage
from plantfeed.sources.partitioned_table import collect_partition_values
from plantfeed.sources.tables import PLANT_SOURCE, get_latest_hour, read_raw, read_table

PREVIEW_ROWS = 20

_ROWS_PER_BLOCK = 100


def curate_kind(
    spark: SparkSession,
    data_dir: str,
    kind: Kind,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
    if_exists: IfExists = "error",
    typed: bool = True,
) -> DataFrame:
    """Curate the raw table of one kind for all plants that list it in the catalog."""
    zone = CuratedZone(spark, resolve_output_folder(spark, out_dir), typed)
    raw = read_raw(spark, data_dir, kind, hours=hours)
    zone.write(raw, read_table(spark, data_dir, "plants"), [kind], if_exists)
    return zone.read(kind, hours=hours and hours.keys()).select(*kind.columns)


@job(options_of=curate_kind)
def curate_pwr(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate generating-unit output, parsing unit, component and measure from the label."""
    return curate_kind(spark, data_dir, POWER, **options)


@job(options_of=curate_kind)
def curate_weather(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate site weather, using the label as the reading type."""
    return curate_kind(spark, data_dir, WEATHER, **options)


@job(options_of=curate_kind)
def curate_air(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate atmospheric stability, leaving the source grade unchanged."""
    return curate_kind(spark, data_dir, AIR, **options)


@job(options_of=curate_kind)
def curate_radiorate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate radiation dose rates, parsing the monitor location from the label."""
    return curate_kind(spark, data_dir, RADIATION, **options)


@job(options_of=curate_kind)
def curate_inoutwater(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate intake and discharge water, parsing location and parameter from the label."""
    return curate_kind(spark, data_dir, COOLING_WATER, **options)


@job(options_of=curate_kind)
def curate_wastewater(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Curate wastewater, parsing the measured quantity from the label."""
    return curate_kind(spark, data_dir, WASTEWATER, **options)


@job
def curate_current_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hour: datetime | None = None,
    if_exists: IfExists = "error",
) -> DataFrame:
    """Curate one hour (default: the latest with data) of all six kinds, as the scheduled job."""
    hours = HourRange(hour, hour) if hour else get_latest_hour(spark, data_dir, *KINDS)
    raw = read_raw(spark, data_dir, *KINDS, hours=hours)
    zone = CuratedZone(spark, resolve_output_folder(spark, out_dir))
    zone.write(raw, read_table(spark, data_dir, "plants"), KINDS, if_exists)
    return zone.read(*KINDS, hours=hours.keys()).select(*COMMON_COLUMNS)


@job
def curate_all_kinds(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    hours: HourRange | None = None,
    if_exists: IfExists = "error",
    typed: bool = True,
) -> DataFrame:
    """Curate the CSV snapshot files of all six kinds, from ``raw_dir`` or ``snapshot_files``.

    Missing files do not fail the run. Undecodable files and records with the wrong field count are
    reported in ``file_problems``. If ``hours`` is set, files are fetched from ``raw_dir`` by name,
    so the cost of a run does not grow with the amount of history in the zone.
    """
    root = resolve_output_folder(spark, out_dir)
    zone = CuratedZone(spark, root, typed)
    plants = read_table(spark, data_dir, "plants")
    snapshots = scan_snapshots(
        load_listed_files(spark, data_dir, raw_dir, hours), hours
    )
    raw = raw_rows(snapshots.withColumnRenamed("modified_at", "landed_at"), "landed_at")
    run_concurrently(
        spark,
        partial(zone.write, raw, plants, KINDS, if_exists),
        partial(report_problems, snapshots, root),
    )
    return zone.read(*KINDS, hours=hours and hours.keys()).select(*COMMON_COLUMNS)


@job
def crawl_to_curated(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
    if_exists: IfExists = "error",
) -> DataFrame:
    """Ingest the responses of the plant feeds in the catalog, then curate the stored files.

    Curation reads every catalog feed's file for the crawled hours back from the raw zone, so the
    batches also include snapshots that other runs stored for those hours.
    """
    root = resolve_output_folder(spark, out_dir)
    plants = read_table(spark, data_dir, "plants")
    responses = read_catalog_responses(spark, data_dir, hours)
    outcomes = ingest_source(responses, root, PLANT_SOURCE, keep_items=False).outcomes
    crawled_hours = collect_partition_values(outcomes, hour_key("snapshot_hour"))
    raw_zone = get_raw_zone(spark, root, PLANT_SOURCE)

    def read_snapshot_rows(snapshots: DataFrame) -> DataFrame:
        return raw_rows(raw_zone.fetch_records(snapshots), "is_carried", "landed_at")

    lineage = outcomes.selectExpr(
        *SNAPSHOT_KEYS, "is_carried", "called_at AS landed_at"
    )
    expected_snapshots = expected_files(plants, crawled_hours).join(
        lineage, list(SNAPSHOT_KEYS), "left"
    )
    curated_zone = CuratedZone(spark, root)
    curated_zone.write(
        expected_snapshots, plants, KINDS, if_exists, unpack=read_snapshot_rows
    )
    return curated_zone.read(*KINDS, hours=crawled_hours).select(
        *COMMON_COLUMNS, "is_carried"
    )


def preview(raw: DataFrame, plants: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``rows`` curated rows of each batch, with the batch's total row count.

    Rows are first counted per snapshot block, so that only the leading blocks of each batch are
    sorted and only the selected rows are parsed.
    """
    feed_rows = lookup(raw, listed_feeds(plants), FEED_KEYS)
    feed_rows = feed_rows.selectExpr("*", f"row_pos DIV {_ROWS_PER_BLOCK} AS block")
    block_keys = ("plant_no", "plant", "block")
    block_offset = F.sum("count").over(
        Window.partitionBy(*BATCH_KEYS).orderBy(*block_keys)
    ) - F.col("count")
    batch_stats = stage_in_bounded_tasks(
        feed_rows.groupBy(*BATCH_KEYS, *block_keys)
        .count()
        .withColumn("shown", F.when(block_offset < rows, F.struct(*block_keys)))
        .groupBy(*BATCH_KEYS)
        .agg(F.expr("sum(count) AS batch_rows"), F.expr("max(shown) AS last_shown"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*BATCH_KEYS).orderBy(*BATCH_ORDER)
    )
    return (
        feed_rows.join(F.broadcast(batch_stats), list(BATCH_KEYS))
        .filter(F.struct(*block_keys) <= F.col("last_shown"))
        .withColumn("place", row_number)
        .filter(F.col("place") <= rows)
        .withColumns({"id": F.expr("bigint(place - 1)"), **typed_columns()})
        .select(*COMMON_COLUMNS, "batch_rows")
    )


@job
def preview_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: HourRange | None = None,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview each batch without writing any output.

    Returns the first ``rows`` rows of each batch with the ids that curation would assign, and the
    batch's total row count.
    """
    raw = read_raw(spark, data_dir, *KINDS, hours=hours)
    return preview(raw, read_table(spark, data_dir, "plants"), rows)
