"""Folder operations and scratch space on the session's configured Hadoop file system."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Parquet pages have their own checksums. On local disks Hadoop would add a checksum file for each
# data file, which nearly doubles the cost of a small partition. Other file systems ignore this.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_HADOOP_IO_UTILS_CLASS = "org.apache.hadoop.io.IOUtils"

# Scratch folders created by this process and scheduled for deletion on exit, keyed by path.
_active_scratch_folders: dict[str, ScratchFolder] = {}


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for ``rows`` with the options shared by all of the library's tables."""
    return rows.write.options(**_NO_CHECKSUM_OPTIONS)


def save(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read the result back."""
    create_writer(rows).partitionBy(*partition_by).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(rows.columns) if partition_by else saved_df


class Folder:
    """A directory accessed through the Hadoop FileSystem API with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark.sparkContext._jvm, _HADOOP_PATH_CLASS)
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether the folder, or its entry ``name`` if given, exists."""
        return self._files.exists(self._entry(name) if name else self._location)

    def names(self) -> list[str]:
        """List the sorted names of the folder's direct children; empty if it does not exist."""
        entries = (
            self._paths(self._files.listStatus(self._location)) if self.exists() else []
        )
        return sorted(path.rpartition("/")[2] for path in entries)

    def matching(self, pattern: str) -> list[str]:
        """List paths under the folder matching a glob ``pattern``, which must have a wildcard."""
        return self._paths(self._files.globStatus(self._entry(pattern)))

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._files.create(self._entry(name)).close()

    def copy_from(self, source: Folder, source_name: str, target_name: str) -> None:
        """Copy the file ``source_name`` in ``source`` to ``target_name`` in this folder."""
        input_stream = source._files.open(source._entry(source_name))
        copy_and_close = getattr(
            self.spark.sparkContext._jvm, _HADOOP_IO_UTILS_CLASS
        ).copyBytes
        copy_and_close(
            input_stream,
            self._files.create(self._entry(target_name)),
            self._files.getConf(),
        )

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)

    def _paths(self, statuses) -> list[str]:
        return [status.getPath().toString() for status in statuses]


class ScratchFolder(Folder):
    """A uniquely named temporary folder for intermediate results, accessible to all executors.

    It is created under ``parent``, which defaults to ``spark.checkpoint.dir``. Cleanup deletes only
    this folder, and happens on leaving a ``with`` block, through :func:`freeing_scratch`, or
    otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or _get_shared_folder(spark)}/plantfeed-{uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        _active_scratch_folders[self.path] = self

    def stage(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` in this folder and return the staged copy.

        Unlike a cache, the copy survives executor loss and has no lineage to recompute.
        """
        return save(rows, f"{self.path}/{uuid4().hex}", *partition_by)

    def keep(self) -> None:
        """Cancel deletion on application exit. :meth:`remove` still deletes the folder."""
        self._files.cancelDeleteOnExit(self._location)
        _active_scratch_folders.pop(self.path, None)

    def remove(self) -> None:
        """Recursively delete this scratch folder."""
        self._files.delete(self._location, True)
        self.keep()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Run :meth:`ScratchFolder.stage` in a new folder that lasts until the application exits."""
    return ScratchFolder(rows.sparkSession).stage(rows)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that any thread created during the ``with`` block.

    A job's result may still read from those folders, so write or collect it within the block.
    """
    preexisting_paths = set(_active_scratch_folders)
    try:
        yield
    finally:
        for path in set(_active_scratch_folders) - preexisting_paths:
            _active_scratch_folders[path].remove()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise the path of a new scratch folder for a trial run."""
    return str(out_dir) if out_dir else ScratchFolder(spark).path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='plantfeed-')}"
