"""Tests for writing, reading, reporting on and compacting snapshot files."""

import pytest
from plantfeed.plans.quality.content import apply_declared_types
from tests.support.compare import to_sorted_rows
from tests.support.tables import at, make_raw_row, make_snapshot_file, write_tables

# The corrupt files are synthetic test data.
FILES = [
    make_snapshot_file("pwr", "A", 0, ',a,b,c,d\r\n0,"x\r\ny",S,,1\r\n\r\n1,short\r\n'),
    make_snapshot_file("pwr", "B", 0, b",a\n\xff\xff"),
    make_snapshot_file("pwr", "A", 24, ",a,b,c,d\n0,x,S,,2\n"),
]


def test_rejected_rows_are_quarantined_with_raw_text(spark, tmp_path):
    dotted_time = {"time_text": "08.03.2025 00:00"}
    rows = [
        make_raw_row("A", 0, 0, 1, **dotted_time),
        make_raw_row("A", 0, 1, "<0.01", **dotted_time),
    ]
    input_dir = write_tables(tmp_path / "in", raw_pwr=rows * 2)
    apply_declared_types(
        spark, input_dir, out_dir=tmp_path, time_formats=["dd.MM.yyyy HH:mm"]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "rows"))
    columns = ("time_text", "time_state", "value_text", "value_state")
    assert to_sorted_rows(quarantined_df.select(*columns)) == [
        (dotted_time["time_text"], "ok", "<0.01", "bad")
    ]
