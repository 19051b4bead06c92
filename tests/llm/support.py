"""Helpers for building small test corpora. All texts, ids and personal data are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WORDS = [
    "".join(parts)
    for parts in product("bdklmnrstv", "aeioué", "lmnrs", ["", "a", "ön"])
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "score",
    "label",
    "host",
    "size",
    "spans",
    "copies",
    "_salt",
)


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate a random text of ``num_words`` words, deterministic for a given ``seed``."""
    return " ".join(Random(str(seed)).choices(WORDS, k=num_words))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, duplicate rows and ids."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "a"),
        (9004, "Éin Wort 🙂 İ\x00 x", "é"),
        (9005, generate_text("long", 40_000), "b"),
        (9006, "x" * 50_000, "b"),
        (None, generate_text("no id"), "a"),
        (9007, generate_text("repeated"), "B"),
        (9007, generate_text("repeated"), "B"),
        (9008, generate_text("one id"), None),
        (9008, generate_text("two texts"), None),
    ]
