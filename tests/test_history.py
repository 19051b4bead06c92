"""Test that history loads are idempotent and independent of batching and load order."""

from plantfeed.functions.times import is_late_arrival
from plantfeed.kinds import NUMERIC_KINDS, RADIATION
from plantfeed.operators.hours import HourRange, split_into_loads
from plantfeed.plans.curate.grid import curate_grid
from plantfeed.plans.curate.history import LabelHistory, ReadingHistory
from plantfeed.sources.tables import read_raw
from tests.support.expected import assert_expected
from tests.support.tables import at, make_raw_row, write_tables


def test_reading_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    history = ReadingHistory(spark, str(tmp_path))
    raw_df = read_raw(spark, awkward_dir, RADIATION)
    for bucket in (2, 0, 1, 2):
        history.upsert(
            raw_df.filter(f"pmod(hash(snapshot_hour, row_pos), 3) = {bucket}")
        )
    assert_expected("upsert_reading_history", history.read(), awkward_dir)


def test_label_history_merges_late_snapshots_from_their_hour(
    spark, awkward_dir, tmp_path
):
    history = LabelHistory(spark, str(tmp_path))
    raw_df = read_raw(spark, awkward_dir, *NUMERIC_KINDS)
    is_pending = is_late_arrival() & HourRange(at(30), at(99)).covers()
    history.merge(raw_df.filter(~is_pending), since=at(0))
    history.merge(raw_df, since=at(30))
    assert_expected("sensor_label_history", history.read(), awkward_dir)


def test_out_of_order_grid_runs_produce_one_row_per_timestamp(
    spark, awkward_dir, tmp_path
):
    curate_grid(spark, awkward_dir, out_dir=tmp_path, hours=HourRange(at(30), at(99)))
    grid_df = curate_grid(
        spark, awkward_dir, out_dir=tmp_path, hours=HourRange(at(0), at(35))
    )
    assert_expected("curate_grid", grid_df, awkward_dir)


def test_rows_landed_minutes_apart_still_split_into_three_loads(spark, tmp_path):
    rows = [
        make_raw_row("A", 0, minute, landed_at=at(0, minute)) for minute in range(6)
    ]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_radiorate=rows), RADIATION)
    assert [
        load_df.count() for load_df in split_into_loads(raw_df, "landed_at", 3)
    ] == [2, 2, 2]
