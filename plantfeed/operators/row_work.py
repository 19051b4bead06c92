"""Helpers for evaluating expensive per-row computations once and sizing their tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import islice
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantfeed.session import overriding
from plantfeed.sources.folders import stage

_BYTES_PER_SHUFFLE_TASK = 8 << 20
# An input path or URL can expand to a whole file, so Python returns results in smaller batches.
_ROWS_PER_RESULT = 1000

_STORED_BYTES_PER_TASK = 4 << 20
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": _STORED_BYTES_PER_TASK,
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_settings_lock = Lock()


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that task count, not task size, grows with ``rows``.

    Spark sizes tasks by compressed bytes, and a telemetry row is about 30 times larger in a sort
    than in Parquet. A task still reads whole row groups. Session settings that are already below
    the caps are left unchanged.
    """
    spark = rows.sparkSession
    target_partitions = _stored_bytes(rows) // _STORED_BYTES_PER_TASK
    with ExitStack() as overrides:
        with _settings_lock:
            for key, max_bytes in _TASK_BYTES.items():
                if _parse_byte_size(spark.conf.get(key)) > max_bytes:
                    overrides.enter_context(overriding(spark, key, max_bytes))
            needs_more_partitions = (
                int(spark.conf.get("spark.sql.shuffle.partitions")) < target_partitions
            )
            if (
                needs_more_partitions
                and spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is None
            ):
                overrides.enter_context(
                    overriding(spark, _INITIAL_PARTITIONS_SETTING, target_partitions)
                )
        yield


def stage_in_bounded_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` under :func:`bounded_tasks` and return the staged copy."""
    with bounded_tasks(rows):
        return stage(rows)


def bounded_task_count(rows: DataFrame) -> int:
    """Return a task count for the :func:`bounded_tasks` size, rounded to a multiple of the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, round(_stored_bytes(rows) / _STORED_BYTES_PER_TASK / cores))


def shuffle_task_count(rows: DataFrame) -> int:
    """Return a size-based shuffle task count, between the core count and the session's setting."""
    spark = rows.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    estimated_partitions = _estimated_bytes(rows) // _BYTES_PER_SHUFFLE_TASK
    return max(
        spark.sparkContext.defaultParallelism,
        min(configured_partitions, estimated_partitions),
    )


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new ``columns`` so that a downstream filter on them does not recompute them.

    Catalyst inlines a projection's expressions into the filters above it, but not a generator's.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def with_python_columns(
    rows: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add columns computed in Python, one Arrow batch at a time.

    ``compute`` takes one list per column in ``input_columns`` and yields one tuple per row,
    matching the schema ``output_ddl``. Columns in ``drop`` are not sent back from Python.
    """
    computed_schema = StructType.fromDDL(output_ddl)
    row_type = pa.struct(to_arrow_schema(computed_schema))
    passthrough_fields = [field for field in rows.schema if field.name not in drop]
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = passthrough_names + computed_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = iter(
                compute(*(batch[name].to_pylist() for name in input_columns))
            )
            for start in range(0, len(batch), _ROWS_PER_RESULT):
                passthrough = batch.slice(start, _ROWS_PER_RESULT).select(
                    passthrough_names
                )
                computed = pa.array(islice(results, _ROWS_PER_RESULT), row_type)
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + computed.flatten(), output_names
                )

    return rows.mapInArrow(
        append_columns, StructType(passthrough_fields + computed_schema.fields)
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``, excluding those of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    default_size = _parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.defaultSizeInBytes")
    )
    return sum(size for size in sizes if size < default_size)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
