"""Ingest recorded responses as hourly snapshots, with fallback and audit logging.

Under a job's ``out_dir``, the raw zones are ``plant/`` and ``grid/``, and both crawls share one
audit log. ``snapshot_origins`` tracks which hour's response each snapshot contains. Failed
responses and writes are recorded as rows, so a failure in one feed does not affect the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.csv_text import ITEM_FIELDS
from plantfeed.functions.paths import snapshot_path
from plantfeed.functions.times import add_hours, extract_date, truncate_to_hour
from plantfeed.jobs import job
from plantfeed.kinds import FEED_KEYS, POWER, SNAPSHOT_KEYS, Kind
from plantfeed.operators.catalog import filter_listed_feeds
from plantfeed.operators.fallback import resolve_source_hours
from plantfeed.operators.hours import HourRange
from plantfeed.operators.outcomes import (
    CRAWLED_FEED_KEYS,
    apply_write_results,
    attach_items,
    aggregate_calls_by_hour,
    resolve_hourly_outcomes,
)
from plantfeed.operators.readings import deduplicate_raw_rows
from plantfeed.session import run_concurrently
from plantfeed.sources.audit_log import (
    AuditLog,
    build_audit_records,
    build_failed_write_records,
    extract_logged_failures,
)
from plantfeed.sources.csv_snapshots import raw_rows, split_records
from plantfeed.sources.folders import ScratchFolder, resolve_output_folder, stage
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.raw_zone import NOTHING_TO_COPY, FileStore, RawZone
from plantfeed.sources.tables import (
    GRID_SOURCE,
    PLANT_SOURCE,
    RESPONSE_KEY,
    read_raw,
    read_responses,
    read_table,
)
from plantfeed.sources.xml_payloads import (
    classify_payloads,
    explode_fields,
    flatten_items,
    render_payloads,
)

_ORIGINS_SCHEMA = (
    "file_path string, origin_hour timestamp_ntz, item_count bigint, day date"
)


@dataclass(frozen=True)
class IngestResult:
    """The result of a crawl.

    Attributes:
        outcomes: the outcome of each requested feed and hour.
        snapshots: the outcomes backed by this crawl's responses, with their ``items`` if kept.
    """

    outcomes: DataFrame
    snapshots: DataFrame


def get_raw_zone(
    spark: SparkSession, root: str, source: str, raw_dir: str | None = None
) -> RawZone:
    """Return the raw zone for ``source``, at ``raw_dir`` if given and otherwise under ``root``."""
    return RawZone(spark, raw_dir or f"{root}/{source}")


def ingest_responses(
    responses: DataFrame,
    zones: Mapping[str, RawZone],
    root: str,
    resume: bool = False,
    keep_items: bool = True,
) -> IngestResult:
    """Write ``responses`` as snapshots to each source's raw zone, and audit the failures.

    A fallback can always use the previous hour's snapshot from an earlier run. If the failed hour
    already has a snapshot, ``resume=True`` preserves it. Otherwise the responses are treated as
    authoritative for their hours and the fallback is recomputed.

    Set ``keep_items=False`` to save time when only the files and outcomes are needed.
    """
    spark = responses.sparkSession
    scratch = ScratchFolder(spark)
    origins = PartitionedTable(
        spark, f"{root}/snapshot_origins", _ORIGINS_SCHEMA, "day"
    )
    # A run's responses are stored in only a few files. Shuffling by id is far cheaper than parsing,
    # and spreads the parsing and all later steps across cores.
    deduplicated = responses.dropDuplicates(list(RESPONSE_KEY))
    payloads = scratch.stage(
        render_payloads(deduplicated, F.col("source") == GRID_SOURCE, keep_items)
    )
    hourly_calls = aggregate_calls_by_hour(payloads)
    fallback_snapshots = _find_fallback_snapshots(hourly_calls, zones, origins, resume)
    planned = scratch.stage(resolve_hourly_outcomes(hourly_calls, fallback_snapshots))

    needs_write = F.col("outcome").isin("saved", "carried") & F.col("source").isin(
        *zones
    )
    origin_path = F.when(F.col("is_carried"), snapshot_path("source_hour")).otherwise(
        F.col("file_path")
    )
    write_results = [
        planned.filter(~needs_write).selectExpr(
            "*", "int(NULL) AS tries", "string(NULL) AS error"
        )
    ]
    for source, zone in zones.items():
        pending = planned.filter(needs_write & (F.col("source") == source)).withColumn(
            "origin", origin_path
        )
        # Force a sort-merge join: snapshots compress so well that Spark would underestimate their
        # size and broadcast them.
        write_results.append(
            zone.store_chains(attach_items(pending.hint("merge"), payloads, "content"))
        )
        if fallback_snapshots is not None:
            copies = pending.filter("response_id IS NULL")
            contents = zone.fetch(copies.select("origin").distinct(), "origin").drop(
                "modified_at"
            )
            write_results.append(
                zone.store_chains(copies.join(contents, "origin", "left"))
            )
    outcomes = scratch.stage(
        apply_write_results(reduce(DataFrame.unionByName, write_results))
    )

    audit_records = build_audit_records(payloads, outcomes).unionByName(
        build_failed_write_records(outcomes)
    )
    written = outcomes.filter("tries IS NOT NULL").withColumn(
        "day", extract_date("snapshot_hour")
    )
    run_concurrently(
        spark,
        partial(AuditLog(spark, root).append, audit_records),
        partial(origins.upsert, written, ["file_path"]),
    )
    return IngestResult(outcomes, attach_items(written, payloads))


def ingest_source(
    responses: DataFrame, root: str, source: str, keep_items: bool = True
) -> IngestResult:
    """Run :func:`ingest_responses` for one source, using the default paths under ``root``."""
    zones = {source: get_raw_zone(responses.sparkSession, root, source)}
    return ingest_responses(responses, zones, root, keep_items=keep_items)


def _find_fallback_snapshots(
    hourly_calls: DataFrame,
    zones: Mapping[str, RawZone],
    origins: PartitionedTable,
    resume: bool,
) -> DataFrame | None:
    """Look up only the stored snapshots that are needed to resolve failed hours."""
    failed = hourly_calls.filter("failed AND response_id IS NULL")
    candidates = (
        failed.selectExpr("*", "explode(array(-1, 0)) AS offset")
        .groupBy(
            *CRAWLED_FEED_KEYS,
            add_hours("snapshot_hour", F.col("offset")).alias("snapshot_hour"),
        )
        .agg(F.expr("bool_or(offset = 0) AS failed"))
        .filter(F.lit(resume) | ~F.col("failed"))
        .withColumn("file_path", snapshot_path())
    )
    existing_snapshots = [
        zone.probe(candidates.filter(F.col("source") == source)).filter("stored")
        for source, zone in zones.items()
        if not zone.is_new()
    ]
    if not existing_snapshots:
        return None
    origins.finish_update()
    known_origins = origins.read(
        collect_partition_values(candidates, extract_date("snapshot_hour"))
    )
    return reduce(DataFrame.union, existing_snapshots).join(
        known_origins, "file_path", "left"
    )


def read_catalog_responses(
    spark: SparkSession, data_dir: str, hours: HourRange | None
) -> DataFrame:
    """Read the recorded responses for the plant feeds in the catalog."""
    plants = read_table(spark, data_dir, "plants")
    return filter_listed_feeds(
        read_responses(spark, data_dir, PLANT_SOURCE, hours=hours), plants
    )


@job
def ingest_plants(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Ingest every plant feed as hourly CSV snapshots, using the previous hour on failure.

    Returns the items of the written snapshots, each with its source hour.
    """
    responses = read_responses(spark, data_dir, PLANT_SOURCE, hours=hours)
    root = resolve_output_folder(spark, out_dir)
    zone = get_raw_zone(spark, root, PLANT_SOURCE)
    has_history = not zone.is_new()
    result = ingest_responses(responses, {PLANT_SOURCE: zone}, root)
    lineage_columns = ("origin_hour", "is_carried")
    rows = flatten_items(result.snapshots, *SNAPSHOT_KEYS, *lineage_columns)
    if has_history:
        copies = zone.fetch(result.outcomes.filter("from_store"))
        rows = rows.unionByName(
            stage(raw_rows(split_records(copies), *lineage_columns))
        )
    return rows.selectExpr(
        *SNAPSHOT_KEYS,
        "row_pos",
        *ITEM_FIELDS.values(),
        "origin_hour AS source_hour",
        "is_carried",
    )


@job
def ingest_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Ingest the grid feed as hourly CSV snapshots, with no fixed schema and no fallback.

    Returns the written snapshots with one row per item and field.
    """
    responses = read_responses(spark, data_dir, GRID_SOURCE, hours=hours)
    result = ingest_source(
        responses, resolve_output_folder(spark, out_dir), GRID_SOURCE
    )
    return explode_fields(result.snapshots, "snapshot_hour")


@job
def crawl_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    plant_raw_dir: str | None = None,
    grid_raw_dir: str | None = None,
    hours: HourRange | None = None,
    resume: bool = False,
) -> DataFrame:
    """Ingest all catalog plant feeds and the grid feed, and return the outcome per feed and hour.

    This is the scheduled crawl. With ``resume``, a fallback never overwrites an existing snapshot,
    even if its response is missing from the tables. Either raw zone can be located outside
    ``out_dir``, for example in its own bucket. A snapshot whose write fails is marked ``unsaved``.
    """
    grid_responses = read_responses(spark, data_dir, GRID_SOURCE, hours=hours)
    responses = read_catalog_responses(spark, data_dir, hours).unionByName(
        grid_responses
    )
    root = resolve_output_folder(spark, out_dir)
    zones = {
        PLANT_SOURCE: get_raw_zone(spark, root, PLANT_SOURCE, plant_raw_dir),
        GRID_SOURCE: get_raw_zone(spark, root, GRID_SOURCE, grid_raw_dir),
    }
    return ingest_responses(
        responses, zones, root, resume, keep_items=False
    ).outcomes.selectExpr(
        "file_path",
        *SNAPSHOT_KEYS,
        "outcome",
        "origin_hour AS source_hour",
        "item_count",
    )


@job
def ingest_store_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hours: HourRange | None = None,
    open_store: Callable[[str], FileStore] = FileStore,
) -> DataFrame:
    """Ingest all feeds with responses, in the catalog or not, and report the result of each write.

    Each save and fallback copy is attempted up to ten times. If it still fails, or there is nothing
    to copy, it produces one audit record and no file, and the crawl continues. Pass ``open_store``
    to use a custom storage backend.
    """
    root = resolve_output_folder(spark, out_dir)
    sources = (PLANT_SOURCE, GRID_SOURCE)
    zones = {
        source: RawZone(spark, f"{root}/{source}", open_store) for source in sources
    }
    responses = read_responses(spark, data_dir, *sources, hours=hours)
    outcomes = ingest_responses(responses, zones, root, keep_items=False).outcomes
    action_expr = f"""
        CASE WHEN outcome IN ('saved', 'unsaved') THEN 'save'
             WHEN outcome IN ('carried', 'lost') AND source = '{PLANT_SOURCE}' THEN 'copy' END"""
    writes = outcomes.withColumn("action", F.expr(action_expr)).filter(
        "action IS NOT NULL"
    )
    skipped_writes = writes.filter("tries IS NULL AND error IS NULL")
    audit_records = build_failed_write_records(
        skipped_writes.withColumn("error", F.lit(NOTHING_TO_COPY))
    )
    AuditLog(spark, root).append(audit_records)
    return writes.selectExpr(
        "file_path",
        "action",
        "tries IS NOT NULL AS stored",
        "tries",
        "origin_hour AS source_hour",
        "item_count",
    )


@job
def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    raw_dir: str | None = None,
    hours: HourRange | None = None,
) -> DataFrame:
    """Resume the plant crawl on a raw zone that already contains snapshots.

    Fallbacks can read existing snapshots, but only a successful response overwrites one. The zone
    is at ``raw_dir`` if given and otherwise under ``out_dir``. If it does not exist yet, it is
    first restored from the ``snapshot_files`` table.
    """
    root = resolve_output_folder(spark, out_dir)
    zone = get_raw_zone(spark, root, PLANT_SOURCE, raw_dir)
    if zone.is_new():
        zone.restore(read_table(spark, data_dir, "snapshot_files"))
    responses = read_responses(spark, data_dir, PLANT_SOURCE, hours=hours)
    outcomes = ingest_responses(
        responses, {PLANT_SOURCE: zone}, root, resume=True, keep_items=False
    ).outcomes
    not_refused = outcomes.filter("outcome != 'refused'")
    return not_refused.select(*SNAPSHOT_KEYS, "outcome", "source_hour", "from_store")


@job
def ingest_audit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the failures, fallbacks and refused saves of both crawls to the audit log.

    No snapshots are written, so this can rebuild the log from historical responses. Returns the
    full log. Each log line is ``line_head`` and ``message`` separated by a space.
    """
    payloads = stage(
        classify_payloads(read_responses(spark, data_dir, PLANT_SOURCE, GRID_SOURCE))
    )
    audit_log = AuditLog(spark, resolve_output_folder(spark, out_dir))
    audit_log.append(
        build_audit_records(
            payloads, resolve_hourly_outcomes(aggregate_calls_by_hour(payloads))
        )
    )
    return audit_log.read()


def forward_fill_failed_hours(raw: DataFrame, failures: DataFrame) -> DataFrame:
    """Forward-fill ``raw`` from the previous hour for each failed hour that has no snapshot.

    Rows are deduplicated. ``source_hour`` and ``is_carried`` record each row's lineage.
    """
    stored_hours = raw.selectExpr(*SNAPSHOT_KEYS, "true AS stored")
    failed_hours = failures.select(
        *FEED_KEYS, truncate_to_hour("logged_at"), F.lit(False)
    )
    hours = (
        stored_hours.union(failed_hours)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.expr("bool_or(stored) AS stored"))
    )
    source_hours = resolve_source_hours(
        hours, FEED_KEYS, has_snapshot=F.col("stored"), falls_back=F.lit(True)
    )
    rows = deduplicate_raw_rows(raw, *ITEM_FIELDS.values())
    rows = rows.withColumnRenamed("snapshot_hour", "source_hour")
    return rows.join(source_hours, [*FEED_KEYS, "source_hour"]).selectExpr(
        *SNAPSHOT_KEYS,
        "row_pos",
        *ITEM_FIELDS.values(),
        "source_hour",
        "source_hour != snapshot_hour AS is_carried",
    )


@job
def carry_forward(
    spark: SparkSession, data_dir: str, *, kind: Kind = POWER
) -> DataFrame:
    """Fill gaps in a raw table where the log shows a failure but no fallback was applied.

    Each failed hour without a snapshot gets all rows of the previous hour, which may itself be
    forward-filled. Returns the filled table without modifying stored data.
    """
    failures = extract_logged_failures(read_table(spark, data_dir, "crawl_log"))
    kind_failures = failures.filter(F.col("kind") == kind.name)
    return forward_fill_failed_hours(
        read_raw(spark, data_dir, kind), kind_failures
    ).drop("kind")
