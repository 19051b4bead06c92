"""Building input tables from a few rows, all of which are made up for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from plantfeed.kinds import KIND_NAMES
from plantfeed.sources.tables import SCHEMAS

START = datetime(2025, 3, 8)

_LIST_TYPE_REPLACEMENT = r"\1[]"


def at(hours: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(hours=hours, minutes=minutes)


@cache
def _get_arrow_schema(name: str) -> pa.Schema:
    ddl = re.sub(r"struct<(.*?)>", r"struct(\1)", SCHEMAS[name].replace("_ntz", ""))
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE TABLE shape ({re.sub(r'array<(.*?)>', _LIST_TYPE_REPLACEMENT, ddl)})"
        )
        return conn.table("shape").to_arrow_table().schema


def append_table_file(data_dir: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to the table ``name`` as a new Parquet file."""
    schema = _get_arrow_schema(name)
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{file_index:04}.parquet"
    )


def write_tables(data_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{name}.parquet", partitioning=None).to_pylist()


def plant(code: str, plant_no: int, kinds: Iterable[str | None] = KIND_NAMES) -> dict:
    """Build a ``plants`` row."""
    return {"plant": code, "plant_no": plant_no, "kinds": list(kinds)}


def make_raw_row(
    code: str, hour: int, position: int = 0, value: object = 1, **columns: object
) -> dict:
    """Build an on-time raw row whose event time is the start of its snapshot hour."""
    return {
        "plant": code,
        "snapshot_hour": at(hour),
        "row_pos": position,
        "label": None,
        "name_eng": f"S{position}",
        "time_text": f"{at(hour):%Y-%m-%d %H:%M}",
        "value_text": str(value),
        "grade": str(value),
        "landed_at": at(hour, 20),
    } | columns


def xml(*items: Mapping[str, str | None]) -> str:
    """Build an XML payload with one ``<item>`` per mapping of child tag to text."""

    def render_child(tag: str, text: str | None) -> str:
        # A literal carriage return would be read back as a line feed.
        escaped = escape(text or "", {"\r": "&#13;"})
        return f"<{tag}>{escaped}</{tag}>"

    elements = (
        f"<item>{''.join(map(render_child, item, item.values()))}</item>"
        for item in items
    )
    return f"<reply><items>{''.join(elements)}</items></reply>"


def response(number: int, hour: float, body: str | None, **columns: object) -> dict:
    """Build a response table row, defaulting to plant A's power feed."""
    return {
        "response_id": number,
        "kind": "pwr",
        "plant": "A",
        "requested_at": at(hour),
        "errors": [],
        "http_status": None if body is None else 200,
        "body": body,
    } | columns


def make_snapshot_file(kind: str, code: str, hour: int, content: str | bytes) -> dict:
    """Build a ``snapshot_files`` row."""
    return {
        "file_path": f"raw/{kind}/{code}/{at(hour):%Y-%m-%d_%H}.csv",
        "modified_at": at(hour, 20),
        "content": content.encode("cp949") if isinstance(content, str) else content,
    }


def read_files_recursively(root: Path, pattern: str = "*") -> dict[str, bytes]:
    """Return the contents of all matching files under ``root``, keyed by relative path."""
    paths = (path for path in root.rglob(pattern) if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}
