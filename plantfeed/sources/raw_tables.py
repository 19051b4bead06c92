"""Incremental snapshot loading for the six raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import extract_date
from plantfeed.kinds import KINDS, SNAPSHOT_KEYS, Kind
from plantfeed.operators.hours import HourSet
from plantfeed.operators.lookup import split_by_possible_match, anti_join
from plantfeed.operators.readings import last_per_key
from plantfeed.session import run_concurrently
from plantfeed.sources.folders import ScratchFolder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import has_table, read_table, get_day_partitioned_table

_VERSIONS_SCHEMA = (
    "kind string, plant string, snapshot_hour timestamp_ntz, stored_at timestamp_ntz, "
    "rerun_id bigint, digest string, day date"
)


class RawTables:
    """The raw tables under ``root``, with a ``versions`` table tracking the loaded snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.versions = PartitionedTable(
            spark, f"{root}/snapshot_versions", _VERSIONS_SCHEMA, "day"
        )

    def store(self, raw_df: DataFrame, kind: Kind) -> None:
        """Write the rows of ``kind`` in ``raw_df``, overwriting their day partitions.

        There is no shuffle, so each task writes one file per day present in its rows.
        """
        self._days(kind).replace(_to_storage_schema(raw_df, kind), clustered=True)

    def load(
        self,
        snapshots: DataFrame,
        scratch: ScratchFolder,
        downstream: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Upsert ``snapshots``, replacing older versions, and return the snapshots written.

        Each snapshot has its feed and hour, ``stored_at``, a ``rerun_id`` tiebreaker and ``items``.
        Versions are committed last, after ``downstream`` has received the result, so an interrupted
        load is safe to retry and repeating a completed load is a no-op.
        """
        incoming = scratch.stage(
            last_per_key(
                snapshots, SNAPSHOT_KEYS, ["stored_at", "rerun_id"]
            ).withColumns(
                {
                    "digest": F.md5(F.to_json("items")),
                    "day": extract_date("snapshot_hour"),
                }
            )
        )
        self.versions.finish_update()
        existing_versions = self.versions.read(
            collect_partition_values(incoming, "day")
        )
        is_stale_or_duplicate = """
            (known.stored_at, known.rerun_id) > (stored_at, rerun_id)
            OR known = (stored_at, rerun_id, digest)"""
        updates = scratch.stage(
            incoming.join(
                existing_versions.selectExpr(
                    *SNAPSHOT_KEYS, "(stored_at, rerun_id, digest) AS known"
                ),
                list(SNAPSHOT_KEYS),
                "left",
            )
            .filter(f"known IS NULL OR NOT ({is_stale_or_duplicate})")
            .drop("known")
        )
        if kind_names := collect_partition_values(updates, "kind"):
            kinds = (kind for kind in KINDS if kind.name in kind_names)
            run_concurrently(
                self.spark, *(partial(self._put, updates, kind) for kind in kinds)
            )
            if downstream:
                downstream(updates)
            self.versions.upsert(updates, SNAPSHOT_KEYS)
        return updates

    def _days(self, kind: Kind) -> PartitionedTable:
        return get_day_partitioned_table(self.spark, self.root, f"raw_{kind.name}")

    def _put(self, snapshots: DataFrame, kind: Kind) -> None:
        """Rewrite day partitions that already contain any of ``snapshots``; append to the rest."""
        table, snapshots = self._days(kind), snapshots.filter(
            F.col("kind") == kind.name
        )
        items = snapshots.selectExpr("*", "posexplode(items) AS (row_pos, item)")
        items = items.selectExpr(
            *SNAPSHOT_KEYS, "row_pos", "item.*", "stored_at AS landed_at"
        )
        new_rows = _to_storage_schema(items, kind)
        table.finish_update()
        days = self._days_holding(snapshots, kind)
        needs_rewrite = F.col("day").cast("string").isin(days)

        def merge_rows() -> DataFrame:
            unchanged_rows = anti_join(
                table.read(days), snapshots, ["plant", "snapshot_hour"]
            )
            return unchanged_rows.unionByName(
                new_rows.filter(needs_rewrite).select(unchanged_rows.columns)
            )

        if days:
            table.update(merge_rows, clustered=True, covering=days)
        table.append(new_rows.filter(~needs_rewrite))

    def _days_holding(self, snapshots: DataFrame, kind: Kind) -> list[str]:
        table_name = f"raw_{kind.name}"
        if not has_table(self.spark, self.root, table_name):
            return []
        partition_day = F.regexp_extract(
            "_metadata.file_path", "/day=([^/]+)/[^/]+$", 1
        ).alias("folder")
        existing_rows = read_table(
            self.spark, self.root, table_name, HourSet.of(snapshots)
        )
        join_keys = ["plant", "snapshot_hour"]
        candidates, _ = split_by_possible_match(
            existing_rows.select(*join_keys, partition_day), snapshots, join_keys
        )
        stale_rows = candidates.join(snapshots, join_keys, "left_semi")
        days = collect_partition_values(stale_rows, "folder")
        if "" in days:
            raise ValueError(
                f"{table_name} holds one of these snapshots outside its day folders, where it cannot be "
                "replaced; copy the tables to a new folder with replace_rerun_snapshots first"
            )
        return days


def _to_storage_schema(raw_df: DataFrame, kind: Kind) -> DataFrame:
    rows = raw_df.filter(F.col("kind") == kind.name)
    return rows.withColumns(
        {"grade": F.col("value_text"), "day": extract_date("snapshot_hour")}
    )
