"""Test that hourly runs and reruns match a single full run and access only their own day partition."""

import os

import pytest

from plantfeed.kinds import POWER
from plantfeed.operators.hours import HourRange
from plantfeed.plans.curate.batches import curate_all_kinds, curate_current_hour
from plantfeed.plans.curate.repairs import curate_restart
from plantfeed.plans.curate.reruns import replace_rerun_snapshots
from plantfeed.plans.ingest.catalog_revision import revise_feed_catalog
from plantfeed.plans.ingest.crawl import crawl_all_feeds, ingest_plants
from plantfeed.sources.tables import append_to_table, read_raw, read_table
from plantfeed.streaming.landing import curate_incremental
from tests.support.compare import to_sorted_rows
from tests.support.tables import (
    at,
    read_files_recursively,
    append_table_file,
    plant,
    make_raw_row,
    response,
    make_snapshot_file,
    write_tables,
    xml,
)

PLANTS = [plant("A", 1)]
SUCCESS_THEN_FAILURE_RESPONSES = [
    response(1, 0.5, xml({"name": "S", "value": "1"}, {"value": "2"})),
    response(2, 1.5, None),
    response(3, 2.5, "<html>"),
]


def _make_hour_range(hour):
    return HourRange(at(hour), at(hour))


def _make_rerun(rerun_id, hour, stored_hour, *values):
    items = [{"name_eng": "S", "value_text": value} for value in values]
    snapshot_key = {"kind": "pwr", "plant": "A", "snapshot_hour": at(hour)}
    return {
        "rerun_id": rerun_id,
        **snapshot_key,
        "stored_at": at(stored_hour),
        "items": items,
    }


def test_hourly_run_prunes_other_day_partitions(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "given",
        raw_pwr=[make_raw_row("A", 0), make_raw_row("A", 30)],
        plant_responses=[response(1, 0, xml({})), response(2, 30, xml({}))],
    )
    input_dir = write_tables(tmp_path / "in", plants=PLANTS)
    for table_name in ("raw_pwr", "plant_responses"):
        append_to_table(
            read_table(spark, source_dir, table_name), input_dir, table_name
        )
    # Deliberately corrupt the previous day's files so that any job that opens them fails.
    previous_day_files = list((tmp_path / "in").glob("*/day=2025-03-08/*.parquet"))
    for file in previous_day_files:
        file.write_bytes(b"damaged")

    assert len(previous_day_files) == 2
    assert to_sorted_rows(
        curate_current_hour(spark, input_dir).select("snapshot_hour")
    ) == [(at(30),)]
    assert crawl_all_feeds(spark, input_dir, hours=_make_hour_range(30)).count() == 1
    assert (
        curate_restart(
            spark, input_dir, out_dir=str(tmp_path), hours=_make_hour_range(30)
        ).count()
        == 1
    )


def test_stale_rerun_is_ignored_but_rewritten_file_overwrites_snapshot(spark, tmp_path):
    def curated(**options):
        curated_df = replace_rerun_snapshots(
            spark, input_dir, out_dir=output_dir, loads=1, **options
        )
        return to_sorted_rows(curated_df.select("snapshot_hour", "value", "rerun_id"))

    raw_rows = [make_raw_row("A", hour) for hour in (0, 1, 24)]
    output_dir = tmp_path / "out"
    reruns = [_make_rerun(1, 0, 50, "5"), _make_rerun(2, 24, 50)]
    input_dir = write_tables(
        tmp_path / "in", plants=PLANTS, raw_pwr=raw_rows, snapshot_reruns=reruns
    )
    assert curated() == [(at(0), 5.0, 1), (at(1), 1.0, None)]
    assert read_raw(spark, str(output_dir), POWER).count() == 2

    files_before = read_files_recursively(output_dir, "*.parquet")
    append_table_file(input_dir, "snapshot_reruns", [_make_rerun(3, 0, 49, "4")])
    assert curated() == [(at(0), 5.0, 1), (at(1), 1.0, None)]
    assert read_files_recursively(output_dir, "*.parquet") == files_before

    snapshot_path = (
        tmp_path / "zone" / make_snapshot_file("pwr", "A", 0, "")["file_path"]
    )
    snapshot_path.parent.mkdir(parents=True)
    snapshot_path.write_text(",label,name,time,value\n0,,S,,6\n")
    os.utime(snapshot_path, (at(99).timestamp(),) * 2)
    assert curated(raw_dir=str(tmp_path / "zone")) == [
        (at(0), 6.0, None),
        (at(1), 1.0, None),
    ]


def test_revised_catalog_is_readable_as_plants_table(spark, tmp_path):
    responses = [
        response(1, 0, xml()),
        response(2, 0, None, kind="air"),
        response(3, 0, xml({}), kind="weather"),
        response(4, 0, xml({}), plant="New"),
    ]
    catalog_rows = [plant("A", 7, ["pwr", "air"])]
    input_dir = write_tables(
        tmp_path / "in", plants=catalog_rows, plant_responses=responses
    )
    revise_feed_catalog(spark, input_dir, out_dir=tmp_path)
    revised_rows = to_sorted_rows(read_table(spark, str(tmp_path), "plants"))
    assert revised_rows == [("A", 7, ["weather", "air"]), ("New", 8, ["pwr"])]
