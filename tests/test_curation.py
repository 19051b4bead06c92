"""Tests for curated output across reruns, restarts, backfills and late-arriving data."""

import pytest

from plantfeed.kinds import KINDS, POWER, WEATHER, Kind
from plantfeed.operators.curation import curate
from plantfeed.operators.hours import HourRange
from plantfeed.plans.curate import batches, repairs
from plantfeed.plans.ingest.crawl import crawl_all_feeds
from plantfeed.sources.curated_zone import BatchExistsError, CuratedZone
from plantfeed.sources.tables import as_raw_rows, read_raw, read_table
from plantfeed.streaming.landing import curate_incremental
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.expected import assert_expected
from tests.support.tables import (
    at,
    read_files_recursively,
    plant,
    make_raw_row,
    response,
    make_snapshot_file,
    write_tables,
    xml,
)

PLANTS = [plant("B", 1), plant("A", 2)]
ON_TIME_ROWS = [
    make_raw_row("A", hour, position) for hour in range(3) for position in range(2)
]
LATE_ROWS = [make_raw_row("B", hour, landed_at=at(30)) for hour in (0, 1, 1)]


def _find_rewritten_hours(before: dict, after: dict) -> set[str]:
    return {
        path.split("/")[-2].removeprefix("hour=")
        for path in before.keys() ^ after.keys()
    }


def test_curate_returns_expected_rows_without_writing(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir, *KINDS)
    plants_df = read_table(spark, awkward_dir, "plants")
    assert_expected("curate_pwr", curate(raw_df, plants_df, POWER), awkward_dir)


def test_curates_custom_kind(spark, tmp_path):
    seismic = Kind(
        "seismic", ("axis", "value"), lambda label: {"axis": label.substr(1, 1)}
    )
    rows = [make_raw_row("A", 0, value="0.02", label="Z축")]
    data_dir = write_tables(
        tmp_path / "in", plants=[plant("A", 1, ["seismic"])], raw_pwr=rows
    )
    raw_df = as_raw_rows(read_table(spark, data_dir, "raw_pwr"), seismic)
    zone = CuratedZone(spark, str(tmp_path))
    zone.write(raw_df, read_table(spark, data_dir, "plants"), [seismic])
    assert to_sorted_rows(zone.read(seismic).select(*seismic.columns)) == [
        (0, "Z", 0.02, "A", at(0))
    ]


def test_existing_batch_fails_run_before_any_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", plants=PLANTS, raw_pwr=ON_TIME_ROWS, raw_air=ON_TIME_ROWS
    )
    out_dir = tmp_path / "out"
    batches.curate_air(spark, data_dir, out_dir=out_dir, hours=HourRange(at(1), at(2)))
    before = read_files_recursively(out_dir, "*.parquet")
    with pytest.raises(BatchExistsError, match="air batch for 2025-03-08_02"):
        batches.curate_current_hour(spark, data_dir, out_dir=out_dir)
    assert read_files_recursively(out_dir, "*.parquet") == before

    assert (
        batches.curate_current_hour(
            spark, data_dir, out_dir=out_dir, hour=at(0)
        ).count()
        == 4
    )
    assert (
        batches.curate_current_hour(
            spark, data_dir, out_dir=out_dir, if_exists="replace"
        ).count()
        == 4
    )
    after = read_files_recursively(out_dir, "*.parquet")
    assert _find_rewritten_hours(before, after) == {"2025-03-08_00", "2025-03-08_02"}
    assert len(after) == 5, "each of these small batches should be a single file"


def test_untyped_curation_keeps_time_and_value_as_strings(spark, tmp_path):
    files = [
        make_snapshot_file(
            "pwr", "A", 0, ",a,b,c,d\n7,신가람2호기 발전기 출력,U2,noon,007\n"
        )
    ]
    data_dir = write_tables(tmp_path / "in", plants=PLANTS, snapshot_files=files)
    batches.curate_all_kinds(spark, data_dir, out_dir=tmp_path, typed=False)
    stored_df = spark.read.parquet(str(tmp_path / "transform" / "pwr")).select(
        *POWER.columns
    )
    assert to_sorted_rows(stored_df) == [
        (0, "U2", "noon", "007", "신2", "발전기", "출력", "A", at(0))
    ]
    with pytest.raises(ValueError, match="typed=True"):
        batches.curate_pwr(spark, data_dir, out_dir=tmp_path)


def test_crawl_to_curated_is_idempotent(spark, tmp_path):
    body = xml({"label": "가람1호기 원자로 출력", "value": "99"})
    responses = [response(1, 0.5, body), response(2, 1.5, None)]
    data_dir = write_tables(tmp_path / "in", plants=PLANTS, plant_responses=responses)
    zone = CuratedZone(spark, str(tmp_path))
    batches.crawl_to_curated(spark, data_dir, out_dir=zone.root)
    first_run_rows = to_sorted_rows(zone.read(POWER))
    second_hour = HourRange(at(1), at(1))
    batches.crawl_to_curated(
        spark, data_dir, out_dir=zone.root, hours=second_hour, if_exists="replace"
    )
    assert to_sorted_rows(zone.read(POWER)) == first_run_rows
    derived_df = zone.read(POWER).select("component", "is_carried")
    assert to_sorted_rows(derived_df) == [("원자로", False), ("원자로", True)]


def test_restart_writes_only_missing_and_corrupt_batches(spark, tmp_path):
    out_dir = tmp_path / "out"
    partial_dir = write_tables(
        tmp_path / "reached", plants=PLANTS, raw_pwr=ON_TIME_ROWS[:4]
    )
    repairs.curate_restart(spark, partial_dir, out_dir=str(out_dir))
    # Truncate the file to simulate corruption.
    (file,) = (out_dir / "transform" / "pwr" / "hour=2025-03-08_01").glob("*.parquet")
    file.write_bytes(file.read_bytes()[:100])

    data_dir = write_tables(
        tmp_path / "all", plants=PLANTS, raw_pwr=ON_TIME_ROWS, raw_air=ON_TIME_ROWS[:2]
    )
    runs = {("pwr", 0): 1, ("pwr", 1): 2, ("pwr", 2): 2, ("air", 0): 2}
    expected = [
        (kind, at(hour), run_no, 2, 1, 2, 1) for (kind, hour), run_no in runs.items()
    ]
    assert_same_rows(
        repairs.curate_restart(spark, data_dir, out_dir=str(out_dir)), expected
    )
    completed_files = read_files_recursively(out_dir, "*.parquet")
    repairs.curate_restart(spark, data_dir, out_dir=str(out_dir))
    assert read_files_recursively(out_dir, "*.parquet") == completed_files


def test_batch_with_missing_rows_is_incomplete(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", plants=PLANTS, raw_pwr=ON_TIME_ROWS[:4])
    batches.curate_pwr(spark, data_dir, out_dir=tmp_path)
    zone = CuratedZone(spark, str(tmp_path))
    table = zone.table(POWER)
    table.update(lambda: table.read(["2025-03-08_01"]).filter("id = 0"))
    assert to_sorted_rows(zone.complete_batches().select("kind", "snapshot_hour")) == [
        ("pwr", at(0))
    ]


@pytest.fixture
def lacking_late_rows(spark, tmp_path):
    """Return an input directory with all weather rows and an output curated from on-time rows."""
    on_time_dir = write_tables(
        tmp_path / "punctual", plants=PLANTS, raw_weather=ON_TIME_ROWS
    )
    batches.curate_weather(spark, on_time_dir, out_dir=tmp_path / "out")
    full_dir = write_tables(
        tmp_path / "all", plants=PLANTS, raw_weather=ON_TIME_ROWS + LATE_ROWS
    )
    return full_dir, tmp_path / "out"


def test_backfill_rebuilds_only_requested_range(spark, lacking_late_rows):
    data_dir, out_dir = lacking_late_rows
    before = read_files_recursively(out_dir, "*.parquet")
    for _ in range(2):
        hours = HourRange(at(1), at(1))
        result_df = repairs.curate_backfill(
            spark, data_dir, out_dir=str(out_dir), hours=hours
        )
        assert to_sorted_rows(
            result_df.filter("plant = 'B'").select("snapshot_hour", "id", "rebuilt")
        ) == [
            (at(1), 0, True),
            (at(1), 1, True),
        ]
    assert _find_rewritten_hours(
        before, read_files_recursively(out_dir, "*.parquet")
    ) == {"2025-03-08_01"}


def test_merging_late_rows_matches_full_refresh(spark, lacking_late_rows):
    data_dir, out_dir = lacking_late_rows
    before = read_files_recursively(out_dir, "*.parquet")
    for _ in range(2):
        merged_df = repairs.merge_late_snapshots(
            spark, data_dir, out_dir=str(out_dir), kind=WEATHER
        )
        stored_df = (
            CuratedZone(spark, str(out_dir)).read(WEATHER).select(*WEATHER.columns)
        )
        assert_expected("curate_weather", stored_df, data_dir)
    assert _find_rewritten_hours(
        before, read_files_recursively(out_dir, "*.parquet")
    ) == {
        "2025-03-08_00",
        "2025-03-08_01",
    }
    for row in merged_df.collect():
        assert (row.is_late, row.hour_touched) == (
            row.plant == "B",
            row.snapshot_hour < at(2),
        )


def test_reconciliation_reports_batches_to_rebuild(spark, lacking_late_rows, tmp_path):
    _, out_dir = lacking_late_rows
    changed_plant_rows = [make_raw_row("A", 1), make_raw_row("B", 1)]
    rows = [
        *ON_TIME_ROWS[:2],
        make_raw_row("Unlisted", 0),
        *changed_plant_rows,
        make_raw_row("A", 3),
    ]
    data_dir = write_tables(tmp_path / "changed", plants=PLANTS, raw_weather=rows)
    assert to_sorted_rows(
        repairs.reconcile_curated(spark, data_dir, out_dir=str(out_dir))
    ) == [
        ("weather", at(0), 2, 2, 0, "current"),
        ("weather", at(1), 2, 2, 2, "stale"),
        ("weather", at(2), 0, 2, 1, "orphaned"),
        ("weather", at(3), 1, 0, 1, "missing"),
    ]
    repairs.curate_backfill(
        spark, data_dir, out_dir=str(out_dir), hours=HourRange(at(0), at(3))
    )
    states_df = repairs.reconcile_curated(
        spark, data_dir, out_dir=str(out_dir), kind=WEATHER
    )
    expected = [(at(hour), "current") for hour in (0, 1, 3)]
    assert to_sorted_rows(states_df.select("snapshot_hour", "state")) == expected
    assert not CuratedZone(spark, str(out_dir)).table(WEATHER).has("2025-03-08_02")


def test_changed_value_or_plant_order_marks_batch_stale(spark, tmp_path):
    rows = [
        make_raw_row("A", 0),
        make_raw_row("A", 1),
        make_raw_row("A", 2),
        make_raw_row("B", 2),
    ]
    before_dir = write_tables(tmp_path / "before", plants=PLANTS, raw_weather=rows)
    batches.curate_weather(spark, before_dir, out_dir=tmp_path)
    rows[1] = make_raw_row("A", 1, value=999)
    reordered_plants = [plant("A", 1), plant("B", 2)]
    after_dir = write_tables(
        tmp_path / "after", plants=reordered_plants, raw_weather=rows
    )
    states_df = repairs.reconcile_curated(
        spark, after_dir, out_dir=str(tmp_path), kind=WEATHER
    )
    assert [row[-1] for row in to_sorted_rows(states_df)] == [
        "current",
        "stale",
        "stale",
    ]


def test_streaming_and_batch_jobs_share_output_table(spark, lacking_late_rows):
    data_dir, out_dir = lacking_late_rows
    repairs.curate_backfill(
        spark, data_dir, out_dir=str(out_dir), hours=HourRange(at(1), at(1))
    )
    result_df = curate_incremental(spark, data_dir, out_dir=out_dir, kind=WEATHER)
    assert_expected("curate_weather", result_df, data_dir)
