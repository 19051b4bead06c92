"""Read WARC files and parse the HTTP captures in their records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.operators.row_work import with_columns_once

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,10})\b", re.IGNORECASE
)
_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_READ = 1 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path`` and binary ``record``.

    Spark lists the files and assigns them to tasks by size. Tasks stream them through Arrow
    filesystems, so a file can be much larger than task memory. A truncated or corrupt file yields
    the records before the error, followed by one row with a null ``record``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"]:
                for records in _batch_records(_read_file_records(file_path.as_py())):
                    columns = [
                        pa.repeat(file_path, len(records)),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["path", "record"])

    files_df = spark.read.format("binaryFile").load(path).select("path")
    return files_df.mapInArrow(read_partition, "path string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into WARC and HTTP columns.

    The WARC header provides ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``,
    ``refers_to`` and ``payload_digest``. An HTTP response in the content block provides ``status``,
    ``headers`` (lines, in order) and ``payload`` (raw bytes). Missing or malformed fields are null,
    as are truncated payloads.
    """
    df = with_columns_once(
        records.select("record"), _split_header(F.col("record"), "warc", "rest")
    )
    length = _extract_header_field("warc", "Content-Length").try_cast("int")
    is_complete = (F.octet_length("rest") >= length) & _extract_header_field(
        "warc", "WARC-Truncated"
    ).isNull()
    df = with_columns_once(
        df, {"block": F.substring("rest", 1, length), "is_whole": is_complete}
    )
    df = with_columns_once(df, _split_header(F.col("block"), "http", "body"))

    status = F.regexp_extract("http", r"^HTTP/[0-9.]+ +([0-9]{3})", 1).try_cast("int")
    is_response = F.col("http").startswith("HTTP/")
    header_lines = F.regexp_extract_all("http", F.lit(r"\n([^\r\n]+)"), 1)
    return df.select(
        _extract_header_field("warc", "WARC-Record-ID").alias("record_id"),
        F.lower(_extract_header_field("warc", "WARC-Type")).alias("record_type"),
        F.btrim(_extract_header_field("warc", "WARC-Target-URI"), F.lit("<>")).alias(
            "url"
        ),
        _extract_header_field("warc", "WARC-Date")
        .try_cast("timestamp")
        .alias("captured_at"),
        _extract_header_field("warc", "WARC-Profile").alias("profile"),
        _extract_header_field("warc", "WARC-Refers-To").alias("refers_to"),
        _extract_header_field("warc", "WARC-Payload-Digest").alias("payload_digest"),
        status.alias("status"),
        F.when(is_response, header_lines).alias("headers"),
        F.when(is_response & F.col("is_whole"), F.col("body")).alias("payload"),
    )


def header_name(line: Column) -> Column:
    """Extract the lowercase field name from a header line."""
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching lowercase ``name``; null if absent or empty."""
    line = F.get(F.filter(headers, lambda line: header_name(line) == name), 0)
    return F.regexp_substr(
        F.regexp_replace(line, r"^[^:]*:", ""), F.lit(r"\S(?:.*\S)?")
    )


def _split_header(message: Column, header_col: str, body_col: str) -> dict[str, Column]:
    """Split a message at the first blank line into unfolded header text and body bytes."""
    header = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    return {
        header_col: F.regexp_replace(header, r"\r\n[ \t]+", " "),
        body_col: F.substr(message, F.octet_length(header) + len(_BLANK_LINE) + 1),
    }


def _extract_header_field(header_col: str, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(
            header_col, F.lit(rf"\n(?i:{name}):[ \t]*(\S(?:.*\S)?)"), 1
        ),
        0,
    )


def _read_file_records(location: str) -> Iterator[bytes | None]:
    # Spark returns unescaped paths that use Hadoop's S3 schemes (s3a, s3n).
    uri = quote(re.sub(r"\As3[an]:", "s3:", location), safe=":/@")
    filesystem, path = arrow_fs.FileSystem.from_uri(uri)
    raw_stream = filesystem.open_input_stream(path, compression=None)
    with io.BufferedReader(raw_stream, _BYTES_PER_READ) as stream:
        is_gzipped = stream.peek().startswith(b"\x1f\x8b")
        try:
            yield from _read_stream_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _read_stream_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield records from ``stream``, raising ``EOFError`` on a truncated or malformed record."""
    read_line = partial(stream.readline, _BYTES_PER_READ)
    for first_line in filter(bytes.strip, iter(read_line, b"")):
        if not first_line.startswith(b"WARC/"):
            raise EOFError
        chunks = [first_line]
        while chunks[-1].strip():
            chunks.append(read_line())
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(b"".join(chunks))):
            raise EOFError
        # Read in chunks so that a corrupt Content-Length cannot cause an oversized allocation.
        remaining_bytes = int(length_match[1])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _BYTES_PER_READ))):
                raise EOFError
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        yield b"".join(chunks)


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record or b"")
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
