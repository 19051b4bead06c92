"""Input tables, stored at ``{data_dir}/{name}.parquet`` and read with an explicit schema.

A table is a single file or a directory of files. The library appends to day partitions, so jobs
limited to certain hours can prune the other days. Unpartitioned files are always read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plantfeed.functions.times import extract_date
from plantfeed.kinds import GRID_KIND, KINDS, Kind
from plantfeed.operators.hours import HourRange, Hours, select_hours
from plantfeed.sources.folders import Folder
from plantfeed.sources.partitioned_table import PartitionedTable

_CALL_SCHEMA = (
    "requested_at timestamp_ntz, errors array<string>, http_status int, body string"
)
_RAW_KEY_SCHEMA = "plant string, snapshot_hour timestamp_ntz, row_pos bigint"
_MEASUREMENT_SCHEMA = (
    "label string, name_eng string, time_text string, value_text string"
)
_GRADE_SCHEMA = "name_eng string, time_text string, grade string"

SCHEMAS = {
    "plants": "plant string, plant_no bigint, kinds array<string>",
    "plant_responses": f"response_id bigint, kind string, plant string, {_CALL_SCHEMA}",
    "grid_responses": f"response_id bigint, {_CALL_SCHEMA}",
    "raw_answers": "response_id bigint, content binary, http_charset string",
    "snapshot_files": "file_path string, modified_at timestamp_ntz, content binary",
    "crawl_log": "line_id bigint, line_text string",
    "generating_units": "entry_id bigint, plant string, plant_num string, rated_mw double",
    "snapshot_reruns": (
        "rerun_id bigint, kind string, plant string, snapshot_hour timestamp_ntz, "
        f"stored_at timestamp_ntz, items array<struct<{_MEASUREMENT_SCHEMA}>>"
    ),
    **{
        f"raw_{kind.name}": (
            f"{_RAW_KEY_SCHEMA}, {_MEASUREMENT_SCHEMA if kind.parse_label else _GRADE_SCHEMA}, landed_at timestamp_ntz"
        )
        for kind in KINDS
    },
}

# The two crawl sources. Each has its own response table with an independent ID space.
PLANT_SOURCE = "plant"
GRID_SOURCE = "grid"
RESPONSE_KEY = ("source", "response_id")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return Folder(spark, data_dir).exists(f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, hours: Hours | None = None
) -> DataFrame:
    """Read an input table. Snapshot and response tables can be filtered to ``hours``."""
    root = f"{data_dir}/{name}.parquet"
    paths = [root]
    if hours is not None:
        requested_days = {key[:10] for key in hours.keys()}
        unpartitioned_paths, partition_days = _list_table_layout(spark, root)
        if partition_days:
            paths = unpartitioned_paths + [
                f"{root}/day={day}" for day in partition_days if day in requested_days
            ]
    return select_hours(_read_paths(spark, name, paths), hours, _get_time_column(name))


def get_day_partitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> PartitionedTable:
    """Return the part of an input table that is partitioned by ``day``."""
    schema = f"{SCHEMAS[name]}, day date"
    return PartitionedTable(spark, f"{data_dir}/{name}.parquet", schema, "day")


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append ``df`` to an input table as new files, which its streaming readers will pick up."""
    dated_df = df.withColumn("day", extract_date(_get_time_column(name)))
    get_day_partitioned_table(df.sparkSession, data_dir, name).append(dated_df)


def get_latest_hour(spark: SparkSession, data_dir: str, *kinds: Kind) -> HourRange:
    """Return the latest hour with raw rows of ``kinds``, pruning each table's older partitions."""

    def read_recent_hours(name: str) -> DataFrame:
        table = get_day_partitioned_table(spark, data_dir, name)
        paths, partition_days = _list_table_layout(spark, table.folder.path)
        if latest_day := next(filter(table.has, reversed(partition_days)), None):
            paths.append(f"{table.folder.path}/day={latest_day}")
        df = _read_paths(spark, name, paths if partition_days else [table.folder.path])
        return df.select("snapshot_hour")

    recent_hours = reduce(
        DataFrame.union, (read_recent_hours(f"raw_{kind.name}") for kind in kinds)
    )
    return HourRange.spanning(recent_hours).tail(1)


def _get_time_column(name: str) -> str:
    return "requested_at" if name.endswith("_responses") else "snapshot_hour"


def _list_table_layout(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Return a table's unpartitioned paths and its sorted ``day`` partition values."""
    names = [
        name for name in Folder(spark, root).names() if not name.startswith(("_", "."))
    ]
    return (
        [f"{root}/{name}" for name in names if not name.startswith("day=")],
        [name.removeprefix("day=") for name in names if name.startswith("day=")],
    )


def _read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(*paths, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # A file is only missing if its partition was rewritten, so its rows will arrive in a new file.
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def as_raw_rows(table: DataFrame, kind: Kind) -> DataFrame:
    """Project a raw table onto the schema all kinds share, mapping ``grade`` to ``value_text``."""
    return table.selectExpr(
        f"'{kind.name}' AS kind",
        "plant",
        "snapshot_hour",
        "row_pos",
        "label" if kind.parse_label else "CAST(NULL AS STRING) AS label",
        "name_eng",
        "time_text",
        "value_text" if kind.parse_label else "grade AS value_text",
        "landed_at",
    )


def read_raw(
    spark: SparkSession, data_dir: str, *kinds: Kind, hours: Hours | None = None
) -> DataFrame:
    """Read and union the raw tables of ``kinds``."""
    tables = (read_table(spark, data_dir, f"raw_{kind.name}", hours) for kind in kinds)
    return reduce(DataFrame.unionByName, map(as_raw_rows, tables, kinds))


def stream_raw(
    spark: SparkSession, data_dir: str, kind: Kind, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw table of ``kind`` as a stream."""
    return as_raw_rows(
        stream_table(spark, data_dir, f"raw_{kind.name}", files_per_batch), kind
    )


def normalise_responses(table: DataFrame, source: str) -> DataFrame:
    """Project responses onto the schema both sources share; ``plant`` is null for the grid feed."""
    grid_feed_exprs = [f"'{GRID_KIND}' AS kind", "CAST(NULL AS STRING) AS plant"]
    return table.selectExpr(
        f"'{source}' AS source",
        "response_id",
        *(grid_feed_exprs if source == GRID_SOURCE else ["kind", "plant"]),
        "requested_at",
        "errors",
        "http_status",
        "body",
    )


def read_responses(
    spark: SparkSession, data_dir: str, *sources: str, hours: Hours | None = None
) -> DataFrame:
    """Read and union the response tables of ``sources``."""
    tables = [
        normalise_responses(
            read_table(spark, data_dir, f"{source}_responses", hours), source
        )
        for source in sources
    ]
    return reduce(DataFrame.unionByName, tables)
