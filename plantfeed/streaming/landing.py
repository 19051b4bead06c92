"""Streaming versions of the crawl and curation stages."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import extract_date, hour_key, time_literal
from plantfeed.jobs import job
from plantfeed.kinds import COOLING_WATER, SNAPSHOT_KEYS, Kind
from plantfeed.operators.hours import HOUR, HourRange, HourSet
from plantfeed.operators.outcomes import (
    attach_items,
    aggregate_calls_by_hour,
    deduplicate_responses,
    resolve_hourly_outcomes,
)
from plantfeed.session import run_concurrently
from plantfeed.sources.audit_log import AuditLog, build_audit_records
from plantfeed.sources.curated_zone import CuratedZone
from plantfeed.sources.folders import ScratchFolder, resolve_output_folder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import (
    PLANT_SOURCE,
    normalise_responses,
    read_raw,
    read_table,
    stream_raw,
    stream_table,
)
from plantfeed.sources.xml_payloads import flatten_items, parse_payloads
from plantfeed.streaming.runtime import Journal, run_stream

_PAYLOADS_SCHEMA = (
    "source string, response_id bigint, kind string, plant string, requested_at timestamp_ntz, "
    "errors array<string>, status string, problem string, item_count bigint, encodable boolean, "
    "items array<map<string, string>>"
)
_ITEMS_SCHEMA = (
    "kind string, plant string, snapshot_hour timestamp_ntz, row_pos bigint, label string, "
    "name_eng string, time_text string, value_text string, response_id bigint, "
    "source_hour timestamp_ntz, item_count bigint, is_carried boolean, hour string"
)
_LINEAGE_COLUMNS = ("response_id", "source_hour", "item_count", "is_carried")


class IncrementalCuration:
    """Sink that rebuilds the affected hours of a kind's curated table as raw rows arrive."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, kind: Kind):
        self.root = f"{root}/streams/curate_{kind.name}"
        self.zone = CuratedZone(spark, root)
        self.data_dir, self.kind = data_dir, kind

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the hours present in ``batch_df`` from the raw table.

        The result is independent of earlier output, so batch jobs can share the table between runs.
        """
        spark = self.zone.spark
        affected_hours = HourSet.of(batch_df)
        if affected_hours.hours:
            raw_df = read_raw(spark, self.data_dir, self.kind, hours=affected_hours)
            plants = read_table(spark, self.data_dir, "plants")
            self.zone.write(
                raw_df, plants, [self.kind], "replace", covering=affected_hours
            )

    def read(self) -> DataFrame:
        """Return the curated table."""
        return self.zone.read(self.kind).select(*self.kind.columns)


@job
def curate_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    kind: Kind = COOLING_WATER,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Curate a raw table incrementally, processing only the files added since the last run.

    The result matches a batch curation, even if files arrive late or out of order.
    """
    sink = IncrementalCuration(
        spark, data_dir, resolve_output_folder(spark, out_dir), kind
    )
    return run_stream(stream_raw(spark, data_dir, kind, files_per_batch), sink, every)


class LiveSnapshots:
    """Sink for every plant feed's snapshot items, including fallbacks, partitioned by hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/streams/snapshots"
        self.payloads = Journal(spark, f"{self.root}/payloads", _PAYLOADS_SCHEMA)
        self.items = PartitionedTable(
            spark, f"{self.root}/items", _ITEMS_SCHEMA, "hour"
        )
        self.audit = AuditLog(spark, root)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Resolve outcomes from the batch's earliest hour onwards and rewrite the changed hours.

        A response can affect its own hour and later carried-forward hours, but never earlier ones.
        The output depends only on the journal and on the hour before the earliest, which is not
        modified, so a batch is safe to retry after failing at any point.
        """
        parsed = parse_payloads(batch_df).withColumn(
            "day", extract_date("requested_at")
        )
        days = self.payloads.record(parsed, batch_id)
        if not days:
            return
        recent_payloads = self.payloads.read_since(days[0])
        new_payloads = recent_payloads.filter(f"batch_id = {batch_id}")
        earliest_hour = HourRange.spanning(new_payloads, "requested_at").first
        previous_hour = HourRange(earliest_hour - HOUR, earliest_hour - HOUR)
        existing_snapshots = _select_snapshots(
            self.items.read_since(previous_hour.keys()[0])
        )
        hourly_calls = aggregate_calls_by_hour(
            recent_payloads.filter(F.col("requested_at") >= time_literal(earliest_hour))
        )

        with ScratchFolder(self.items.spark) as scratch:
            outcomes = scratch.stage(
                _resolve_outcomes_with_previous(
                    existing_snapshots.filter(previous_hour.covers()), hourly_calls
                )
            )
            run_concurrently(
                self.items.spark,
                partial(self.audit.append, build_audit_records(new_payloads, outcomes)),
                partial(self._rewrite_changed_hours, outcomes, existing_snapshots),
            )

    def _rewrite_changed_hours(
        self, outcomes: DataFrame, existing_snapshots: DataFrame
    ) -> None:
        snapshots = outcomes.filter("response_id IS NOT NULL")
        snapshots = snapshots.withColumn("hour", hour_key("snapshot_hour"))
        changed = snapshots.join(
            existing_snapshots, [*SNAPSHOT_KEYS, "response_id"], "left_anti"
        )
        to_rewrite = snapshots.join(
            changed.select("hour").distinct(), "hour", "left_semi"
        )
        days = collect_partition_values(to_rewrite, extract_date("source_hour"))
        source_payloads = deduplicate_responses(self.payloads.read(days))
        self.items.replace(
            flatten_items(
                attach_items(to_rewrite, source_payloads),
                *SNAPSHOT_KEYS,
                *_LINEAGE_COLUMNS,
                "hour",
            )
        )

    def read(self) -> DataFrame:
        """Return one row per snapshot, with the lineage of its source response."""
        return _select_snapshots(self.items.read())


def _select_snapshots(items: DataFrame) -> DataFrame:
    return items.filter("row_pos = 0").select(*SNAPSHOT_KEYS, *_LINEAGE_COLUMNS)


def _resolve_outcomes_with_previous(
    previous_snapshots: DataFrame, hourly_calls: DataFrame
) -> DataFrame:
    """Resolve hourly outcomes; hours that fall back to a previous snapshot inherit its lineage."""
    fallbacks = previous_snapshots.selectExpr(
        "*", f"'{PLANT_SOURCE}' AS source", "source_hour AS origin_hour"
    )
    fallback_ids = previous_snapshots.selectExpr(
        "kind", "plant", "response_id AS stored_id"
    )
    lineage_cols = {
        "response_id": F.expr("if(from_store, stored_id, response_id)"),
        "source_hour": F.col("origin_hour"),
    }
    outcomes = resolve_hourly_outcomes(hourly_calls, fallbacks).join(
        fallback_ids, ["kind", "plant"], "left"
    )
    return outcomes.withColumns(lineage_cols).drop("stored_id")


@job
def stream_ingest_plants(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest plant responses as they arrive, updating fallbacks when a late response corrects them.

    Snapshot items are stored in a table partitioned by hour, and each failure is written to the
    audit log once. Returns one row per snapshot.
    """
    responses = stream_table(spark, data_dir, "plant_responses", files_per_batch)
    sink = LiveSnapshots(spark, resolve_output_folder(spark, out_dir))
    return run_stream(normalise_responses(responses, PLANT_SOURCE), sink, every)
