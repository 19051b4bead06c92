"""The curated zone: a Parquet table per kind at ``{root}/transform/{kind}/hour={hour}/``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.paths import CURATED_FOLDER
from plantfeed.functions.times import hour_key
from plantfeed.kinds import BATCH_KEYS, KINDS, Kind
from plantfeed.operators.catalog import filter_listed_feeds
from plantfeed.operators.curation import derive_columns, assign_batch_row_ids
from plantfeed.operators.hours import Hours
from plantfeed.operators.lookup import anti_join
from plantfeed.operators.numbering import Unpack
from plantfeed.operators.row_work import bounded_tasks
from plantfeed.session import run_concurrently
from plantfeed.sources.folders import ScratchFolder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    limit_listing_parallelism,
    collect_partition_values,
)

IfExists = Literal["error", "replace"]

# Lineage columns, stored after each kind's own columns. They allow a batch to be renumbered and
# checked for completeness using only its own rows. Null when the source does not provide them.
_LINEAGE_TYPES = {
    "row_pos": "bigint",
    "landed_at": "timestamp_ntz",
    "is_carried": "boolean",
    "batch_rows": "bigint",
}
_KEY_TYPES = {"id": "bigint", "snapshot_hour": "timestamp_ntz"}
_DECLARED_TYPES = {"time": "timestamp_ntz", "value": "double"}
_UNTYPED_MARKER = "_UNTYPED"


class BatchExistsError(RuntimeError):
    """Raised when a write would overwrite curated batches without ``if_exists="replace"``."""


class CuratedZone:
    """The curated tables under ``root``. If ``typed`` is False, time and value are strings."""

    def __init__(self, spark: SparkSession, root: str, typed: bool = True):
        self.spark = spark
        self.root = root
        self.typed = typed

    def table(self, kind: Kind) -> PartitionedTable:
        """Return the curated table for ``kind``."""
        column_types = (
            _KEY_TYPES | _LINEAGE_TYPES | (_DECLARED_TYPES if self.typed else {})
        )
        columns = (*kind.columns, *_LINEAGE_TYPES, "hour")
        schema = ", ".join(
            f"{name} {column_types.get(name, 'string')}" for name in columns
        )
        path = f"{self.root}/{CURATED_FOLDER}/{kind.name}"
        return PartitionedTable(self.spark, path, schema, "hour")

    def read(
        self,
        *kinds: Kind,
        hours: Iterable[str] | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Union the tables for ``kinds``, adding a ``kind`` column. Missing columns are null."""
        hours = None if hours is None else list(hours)

        def read_kind(kind: Kind) -> DataFrame:
            df = self.table(kind).read(hours, skip_damaged=skip_damaged)
            return df.selectExpr(f"'{kind.name}' AS kind", "* EXCEPT (hour)")

        with limit_listing_parallelism(self.spark):
            dfs = run_concurrently(
                self.spark, *(partial(read_kind, kind) for kind in kinds)
            )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def complete_batches(
        self, kinds: Sequence[Kind] = KINDS, hours: Hours | None = None
    ) -> DataFrame:
        """Return summary statistics for each batch that has its expected row count."""
        return (
            self.read(*kinds, hours=hours and hours.keys(), skip_damaged=True)
            .groupBy(*BATCH_KEYS)
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT plant) AS plant_count"),
                F.expr("count(time) AS timed_count"),
                F.expr("max(id) AS max_id"),
                F.expr("max(batch_rows) AS batch_rows"),
            )
            .filter("row_count = batch_rows")
            .drop("batch_rows")
        )

    def write(
        self,
        raw_df: DataFrame,
        plants_df: DataFrame,
        kinds: Sequence[Kind] = KINDS,
        if_exists: IfExists = "error",
        covering: Hours | None = None,
        unpack: Unpack | None = None,
    ) -> None:
        """Curate ``raw_df`` rows for feeds listed in the catalog and write them as whole batches.

        If any target batch already exists, nothing is written for any kind unless ``if_exists`` is
        ``"replace"``. Batches with no rows in ``raw_df`` are left unchanged, except those for the
        hours in ``covering``, which are truncated.

        If ``unpack`` is given, ``raw_df`` has one row per snapshot and ``unpack`` expands it into
        raw rows. The rows are then read and numbered in the same task, avoiding a shuffle.
        """
        if if_exists not in get_args(IfExists):
            raise ValueError(
                f"if_exists must be one of {get_args(IfExists)}, not {if_exists!r}"
            )
        if if_exists == "error":
            self._refuse_to_overwrite(
                unpack(raw_df) if unpack else raw_df, plants_df, kinds
            )
        for kind in kinds:
            self._settle_types(kind)
        covered_hours = covering.keys() if covering else []
        with bounded_tasks(raw_df), ScratchFolder(self.spark) as scratch:
            numbered_df = assign_batch_row_ids(
                raw_df, plants_df, kinds, scratch, unpack
            )

            def write_kind(kind: Kind) -> None:
                curated_df = derive_columns(
                    numbered_df.filter(f"kind = '{kind.name}'"), kind, self.typed
                )
                table = self.table(kind)
                table.finish_update()
                table.replace(
                    curated_df.to(table.schema), clustered=True, covering=covered_hours
                )

            run_concurrently(self.spark, *(partial(write_kind, kind) for kind in kinds))

    def merge(self, raw_df: DataFrame, plants_df: DataFrame, kind: Kind) -> list[str]:
        """Upsert ``raw_df`` into the hourly batches and return the affected hours.

        Affected batches are renumbered as if all their rows had been curated together; no other
        batch is read or written. Incoming rows replace existing rows with the same snapshot and
        row position, so the merge is idempotent.
        """
        self._settle_types(kind)
        table = self.table(kind)
        hour_col = hour_key("snapshot_hour")
        hours = collect_partition_values(
            filter_listed_feeds(raw_df, plants_df, [kind]), hour_col
        )
        if not hours:
            return hours
        table.finish_update()
        existing_df = self.read(kind, hours=hours).drop("id", "batch_rows")
        retained_df = anti_join(
            existing_df, raw_df, ["plant", "snapshot_hour", "row_pos"]
        )
        updates_df = derive_columns(raw_df, kind, self.typed)
        merged_df = retained_df.unionByName(
            updates_df, allowMissingColumns=True
        ).select(existing_df.columns)

        def reassign_row_ids(scratch: ScratchFolder) -> DataFrame:
            return assign_batch_row_ids(merged_df, plants_df, [kind], scratch)

        with bounded_tasks(existing_df), ScratchFolder(self.spark) as scratch:
            table.update(partial(reassign_row_ids, scratch), clustered=True)
        return hours

    def _settle_types(self, kind: Kind) -> None:
        """Enforce one typing mode per table, as typed and untyped batches can't be read together."""
        folder = self.table(kind).folder
        if not self.typed and not folder.exists():
            folder.touch(_UNTYPED_MARKER)
        if folder.exists() and folder.exists(_UNTYPED_MARKER) == self.typed:
            raise ValueError(f"{folder.path} was not written with typed={self.typed}")

    def _refuse_to_overwrite(
        self, raw_df: DataFrame, plants_df: DataFrame, kinds: Sequence[Kind]
    ) -> None:
        tables = {
            kind.name: table for kind in kinds if (table := self.table(kind)).exists()
        }
        if not tables:
            return
        listed_df = filter_listed_feeds(
            raw_df.filter(F.col("kind").isin(*tables)), plants_df, kinds
        )
        target_batches = collect_partition_values(
            listed_df, F.concat_ws(" ", "kind", hour_key("snapshot_hour"))
        )
        for kind, hour in map(str.split, target_batches):
            if tables[kind].has(hour):
                raise BatchExistsError(
                    f"The {kind} batch for {hour} is already curated below {self.root}; "
                    "set if_exists to 'replace' to rebuild it"
                )
