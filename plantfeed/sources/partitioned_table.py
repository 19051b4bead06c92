"""A Parquet table with partition-level reads and overwrites."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantfeed.session import overriding
from plantfeed.sources.folders import Folder, ScratchFolder, create_writer

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Above this many partitions, listing the table once is cheaper than checking each individually.
_MAX_PARTITION_LOOKUPS = 24
_TOMBSTONE_PREFIX = "_EMPTIED-"


class PartitionedTable:
    """A Hive-style partitioned Parquet table at ``path``. Concurrent writers are not supported.

    In the methods below, a "partition" is a string value of the first ``partition_by`` column. That
    column is an hour, a day or a kind, so partition counts grow with time span, not data volume.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *partition_by: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._prefix = f"{partition_by[0]}="

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return self.folder.exists()

    def has(self, partition: str) -> bool:
        """Return whether ``partition`` exists and has not been truncated."""
        return bool(_list_data_files(self._folder_of([partition])))

    def partitions(self) -> list[str]:
        """List the existing partitions in sorted order, without opening any data files."""
        names = (name for name in self.folder.names() if name.startswith(self._prefix))
        return [name.removeprefix(self._prefix) for name in names]

    def read(
        self, partitions: Iterable[str] | None = None, *, skip_damaged: bool = False
    ) -> DataFrame:
        """Read the table, or only the given ``partitions`` that exist, pruning before listing."""
        root = self.folder.path
        paths = [root] if self.exists() else []
        if paths and partitions is not None:
            paths = [
                f"{root}/{self._prefix}{name}"
                for name in self._stored_among(partitions)
            ]
        if not paths:
            return self.spark.range(1).select().limit(0).to(self.schema)
        reader = self.spark.read.schema(self.schema)
        with limit_listing_parallelism(self.spark):
            return reader.options(
                basePath=root, ignoreCorruptFiles=skip_damaged
            ).parquet(*paths)

    def read_since(self, start: str) -> DataFrame:
        """Read all partitions from ``start`` onward, inclusive."""
        return self.read(
            partition for partition in self.partitions() if partition >= start
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(self._clustered(df), "append")

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append rows not already in the table, so reruns are idempotent."""
        df = self._conformed(df).distinct()
        if self.exists():
            df = df.subtract(
                self.read(collect_partition_values(df, self.partition_by[0]))
            )
        self.append(df)

    def replace(
        self, df: DataFrame, *, clustered: bool = False, covering: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Partitions in ``covering`` are truncated if ``df`` has no rows for them. Each is identified
        by the values of all ``partition_by`` columns, joined by slashes. Pass ``clustered=True`` to
        skip a shuffle if ``df`` is already clustered by partition.
        """
        covering = [name.split("/") for name in covering]
        existing = self._stored_among(values[0] for values in covering)
        self._write(df if clustered else self._clustered(df), "overwrite")
        written = set(
            collect_partition_values(df, F.concat_ws("/", *self.partition_by))
            if existing
            else ()
        )
        unwritten = (values for values in covering if "/".join(values) not in written)
        self._empty(
            self._folder_of(values) for values in unwritten if values[0] in existing
        )

    def update(
        self,
        build_partitions: Callable[[], DataFrame],
        update_id: str | None = None,
        *,
        clustered: bool = False,
        covering: Iterable[str] = (),
    ) -> None:
        """Overwrite partitions with rows derived from the table itself, with crash recovery.

        Spark swaps partitions one at a time, so an interrupted :meth:`replace` could lose rows that
        exist nowhere else. The new rows are therefore staged under ``_pending`` first, and the next
        update completes any interrupted swap before calling its own ``build_partitions``. An update
        whose ``update_id`` has already been applied is skipped.
        """
        if update_id is None and not self.exists():
            self.replace(build_partitions(), clustered=clustered)
            return
        self.finish_update()
        if update_id and self.folder.exists(f"_applied/{update_id}"):
            return
        df = self._conformed(build_partitions())
        staging_folder = ScratchFolder(self.spark, f"{self.folder.path}/_pending")
        staging_path = f"{staging_folder.path}/{update_id or uuid4().hex}"
        create_writer(df).option(_SUCCESS_MARKER_KEY, "true").parquet(staging_path)
        staging_folder.keep()
        self.replace(
            self._read_pending(staging_path), clustered=clustered, covering=covering
        )
        if update_id:
            self.folder.touch(f"_applied/{update_id}")
        staging_folder.remove()

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_columns``, which must determine each row's partition."""
        if not self.exists():
            self.replace(df)
            return
        with ScratchFolder(self.spark) as scratch:
            updates_df = scratch.stage(self._conformed(df))
            affected_partitions = collect_partition_values(
                updates_df, self.partition_by[0]
            )

            def merge_updates() -> DataFrame:
                return (
                    self.read(affected_partitions)
                    .join(updates_df, list(key_columns), "left_anti")
                    .unionByName(updates_df)
                )

            if affected_partitions:
                self.update(merge_updates)

    def finish_update(self) -> None:
        """Complete any :meth:`update` that was interrupted after its rows were staged."""
        pending_folder = Folder(self.spark, f"{self.folder.path}/_pending")
        for name in pending_folder.names():
            staging_folder = Folder(self.spark, f"{pending_folder.path}/{name}")
            for update_id in staging_folder.names():
                is_applied = self.folder.exists(f"_applied/{update_id}")
                if staging_folder.exists(f"{update_id}/_SUCCESS") and not is_applied:
                    self.replace(
                        self._read_pending(f"{staging_folder.path}/{update_id}")
                    )
                    self.folder.touch(f"_applied/{update_id}")

    def _folder_of(self, values: Sequence[str]) -> Folder:
        path_segments = map("{}={}".format, self.partition_by, values)
        return Folder(self.spark, "/".join([self.folder.path, *path_segments]))

    def _empty(self, partitions: Iterable[Folder]) -> None:
        """Truncate ``partitions``: overwrite each data file with an empty one and tombstone it."""
        files = [
            (folder, name) for folder in partitions for name in _list_data_files(folder)
        ]
        if not files:
            return
        with ScratchFolder(self.spark) as scratch:
            template_folder = Folder(self.spark, f"{scratch.path}/blank")
            create_writer(self.read([]).drop(*self.partition_by)).parquet(
                template_folder.path
            )
            (empty_file_name,) = _list_data_files(template_folder)
            for folder, name in files:
                folder.copy_from(template_folder, empty_file_name, name)
                folder.touch(_TOMBSTONE_PREFIX + name)

    def _read_pending(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _stored_among(self, partitions: Iterable[str]) -> set[str]:
        requested = set(partitions)
        if len(requested) > _MAX_PARTITION_LOOKUPS:
            return requested.intersection(self.partitions())
        return {name for name in requested if self.folder.exists(self._prefix + name)}

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits a partition that is too large for one task.
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = create_writer(self._conformed(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode(mode).partitionBy(*self.partition_by).parquet(self.folder.path)


def _list_data_files(folder: Folder) -> list[str]:
    """List the Spark part files in ``folder``, excluding tombstoned ones."""
    names = set(folder.names())
    return [
        name
        for name in names
        if name.startswith("part-") and _TOMBSTONE_PREFIX + name not in names
    ]


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list[str]:
    """Collect the distinct non-null values of ``partition_col`` as sorted strings."""
    values_df = (
        df.select(partition_col)
        .toDF("value")
        .distinct()
        .selectExpr("CAST(value AS STRING)")
    )
    return sorted(row.value for row in values_df.collect() if row.value is not None)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition discovery parallelism, unless the caller has already set it.

    Spark launches one task per folder, which costs more than listing an hour's few files.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        return nullcontext()
    return overriding(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )
