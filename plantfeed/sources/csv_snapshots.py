"""Parsing and rendering of snapshot files: CSV encoded in Windows code page 949.

Spark's CSV reader supports this charset only through a legacy setting, silently replaces invalid
bytes, and does not number records. Each file holds just one feed's response for one hour, so files
are instead strictly decoded and parsed in Python, in Arrow batches.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.csv_text import (
    ITEM_FIELDS,
    csv_document,
    csv_field,
    csv_record,
    declared_fields,
)
from plantfeed.functions.paths import path_columns, snapshot_path
from plantfeed.kinds import AIR, SNAPSHOT_KEYS
from plantfeed.operators.row_work import with_columns_once, with_python_columns

ENCODING = "cp949"

_LINE_END_PATTERN = re.compile(r"\r?\n")
_MAX_FIELD_SIZE = 2**31 - 1
_LABEL_OFFSET_EXPR = f"int(kind != '{AIR.name}')"


def encode(text: str) -> bytes | None:
    """Encode ``text`` as cp949, or return None if it contains an unsupported character."""
    try:
        return text.encode(ENCODING)
    except UnicodeEncodeError:
        return None


def decode(content: bytes) -> str | None:
    """Decode ``content`` as cp949, or return None if it is invalid."""
    try:
        return content.decode(ENCODING)
    except UnicodeDecodeError:
        return None


def parse_csv_records(content: bytes) -> list[list[str]] | None:
    """Parse CSV records, skipping the header and blank lines. Return None if decoding fails."""
    if (text := decode(content)) is None:
        return None
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]


def filter_plant_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Keep files with a plant snapshot path, adding the feed and hour parsed from that path."""
    tagged_df = with_columns_once(files_df, path_columns(F.col("file_path")))
    return tagged_df.filter("plant IS NOT NULL")


def split_records(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed ``records``, as arrays of strings.

    The header and blank lines are skipped. If decoding fails, ``records`` is null and the raw bytes
    are kept in ``undecodable``. ``byte_count`` is the file size.
    """

    def parse_batch(contents: list[bytes]) -> Iterator[tuple]:
        for content in contents:
            records = parse_csv_records(content)
            yield records, content if records is None else None

    output_schema = "records array<array<string>>, undecodable binary"
    sized_df = files_df.selectExpr("*", "length(content) AS byte_count")
    return with_python_columns(
        sized_df, parse_batch, ["content"], output_schema, drop=["content"]
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` line; null if undecodable or blank."""

    def extract_headers(contents: list[bytes]) -> Iterator[tuple]:
        for content in contents:
            yield (
                next(
                    filter(None, _LINE_END_PATTERN.split(decode(content) or "")), None
                ),
            )

    return with_python_columns(
        files_df, extract_headers, ["content"], "header string", drop=["content"]
    )


def map_fields_by_position(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode :func:`split_records` output into raw rows, mapping fields by position, not header.

    ``record_no`` is the zero-based index within the file. Empty and missing fields become null,
    extra fields are dropped, and ``wrong_width`` flags records with too few or too many fields.
    """
    records_df = files_df.selectExpr(
        *SNAPSHOT_KEYS, *extra_columns, "posexplode(records) AS (record_no, fields)"
    )
    return records_df.selectExpr(
        *SNAPSHOT_KEYS,
        *extra_columns,
        "bigint(record_no) AS record_no",
        "nullif(get(fields, 0), '') AS id_text",
        *_build_field_exprs(),
        f"size(fields) != {len(ITEM_FIELDS)} + {_LABEL_OFFSET_EXPR} AS wrong_width",
    )


def snapshot_versions(files_df: DataFrame) -> DataFrame:
    """Convert each decodable file from :func:`split_records` to a snapshot in the rerun schema."""
    return files_df.filter("records IS NOT NULL").selectExpr(
        "bigint(NULL) AS rerun_id",
        *SNAPSHOT_KEYS,
        "modified_at AS stored_at",
        f"transform(records, fields -> struct({', '.join(_build_field_exprs())})) AS items",
    )


def _build_field_exprs() -> Iterator[str]:
    label_field, *other_fields = ITEM_FIELDS.values()
    yield f"if({_LABEL_OFFSET_EXPR} = 1, nullif(get(fields, 1), ''), NULL) AS {label_field}"
    for position, name in enumerate(other_fields, 1):
        yield f"nullif(get(fields, {position} + {_LABEL_OFFSET_EXPR}), '') AS {name}"


def raw_rows(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the output of :func:`map_fields_by_position` in the raw table schema.

    The position field in a file can be corrupt, so ``row_pos`` is derived from record order.
    """
    records_df = map_fields_by_position(files_df, *extra_columns).drop(
        "id_text", "wrong_width"
    )
    return records_df.withColumnRenamed("record_no", "row_pos")


def find_file_problems(files_df: DataFrame) -> DataFrame:
    """Report undecodable files and field count mismatches in :func:`split_records` output."""
    file_columns = ("file_path", "modified_at")
    undecodable_df = files_df.filter("undecodable IS NOT NULL").selectExpr(
        *file_columns, "snapshot_hour", "'undecodable' AS problem", "NULL AS record_no"
    )
    malformed_df = map_fields_by_position(files_df, *file_columns).filter("wrong_width")
    return undecodable_df.union(
        malformed_df.selectExpr(
            *file_columns, "snapshot_hour", "'wrong_width' AS problem", "record_no"
        )
    )


def render_snapshots(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows and return ``file_path``, ``row_count`` and ``csv_text`` per snapshot.

    A snapshot is a single feed response, so each group is no larger than its original payload.
    Duplicate rows are combined map-side, before the shuffle.
    """
    label_field, *other_fields = (
        csv_field(F.col(name)) for name in ITEM_FIELDS.values()
    )
    record = csv_record(
        F.col("row_pos"), F.when(F.col("kind") != AIR.name, label_field), *other_fields
    )
    sorted_records = F.sort_array(F.collect_set(F.struct("row_pos", "record")))
    return (
        raw_df.withColumn("record", record)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(sorted_records["record"].alias("records"))
        .select(
            snapshot_path().alias("file_path"),
            F.expr("bigint(size(records)) AS row_count"),
            csv_document(declared_fields(F.col("kind")), F.col("records")).alias(
                "csv_text"
            ),
        )
    )
