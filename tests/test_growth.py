"""Scalability tests: jobs avoid unnecessary shuffles and task size stays bounded as input grows."""

from random import Random

import pytest

from plantfeed.kinds import RADIATION
from plantfeed.operators import clipping, curation, lookup
from plantfeed.operators.catalog import listed_feeds
from plantfeed.operators.row_work import bounded_tasks, with_python_columns
from plantfeed.plans.curate.batches import crawl_to_curated
from plantfeed.sources.curated_zone import BatchExistsError, CuratedZone
from plantfeed.sources.folders import ScratchFolder
from plantfeed.sources.raw_tables import RawTables
from plantfeed.sources.tables import read_raw, read_table
from plantfeed.streaming.telemetry import RadiationWindows
from tests.support.compare import assert_same_rows
from tests.support.expected import JOBS, assert_expected
from tests.support.tables import (
    at,
    append_table_file,
    plant,
    make_raw_row,
    response,
    write_tables,
    xml,
)
from tests.support.usage import measuring

HOURS, SENSORS = 20, 200
ROWS = HOURS * SENSORS


@pytest.fixture
def session(spark):
    """Return a session that simulates large tables: full scan partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory):
    """Write tables for a plant with one corrected reading, one missing sensor and an empty rerun."""
    rows = {
        (hour, n): make_raw_row("A", hour, n)
        for hour in range(HOURS)
        for n in range(SENSORS)
    }
    rows[4, 1] = make_raw_row("A", 4, 1, value=2, time_text=rows[3, 1]["time_text"])
    del rows[7, 2]
    rerun = {"rerun_id": 1, "kind": "radiorate", "plant": "A", "snapshot_hour": at(5)}
    return write_tables(
        tmp_path_factory.mktemp("steady"),
        plants=[plant("A", 1, ["radiorate"])],
        raw_radiorate=rows.values(),
        snapshot_reruns=[rerun | {"stored_at": at(30), "items": []}],
    )


@pytest.mark.parametrize("words", [1, 8, 4096])
def test_anti_join_loses_no_rows_at_any_prefilter_saturation(
    session, monkeypatch, words
):
    monkeypatch.setattr(lookup, "_SIEVE_WORDS", words)
    df = session.range(2000).selectExpr("nullif(id % 900, 7) AS key", "id % 2 AS value")
    lookup_df = df.filter("key % 5 = 0 OR key IS NULL")
    expected = df.join(lookup_df.select("key"), "key", "left_anti").collect()
    assert_same_rows(lookup.anti_join(df, lookup_df, ["key"]), expected)


def test_bounded_tasks_scales_partitions_with_input_and_restores_conf(session):
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = session.conf.getAll
    with bounded_tasks(session.range(1 << 29)), bounded_tasks(session.range(1 << 30)):
        scoped_conf = session.conf.getAll
    assert scoped_conf["spark.sql.files.maxPartitionBytes"] == "1m"
    assert (
        scoped_conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
        == "1024"
    )
    assert session.conf.getAll == original_conf


def test_rerun_does_not_shuffle_unchanged_snapshots(session, steady_dir, tmp_path):
    tables = RawTables(session, str(tmp_path))
    with measuring(session) as metrics, ScratchFolder(session) as scratch:
        tables.store(read_raw(session, steady_dir, RADIATION), RADIATION)
        tables.load(read_table(session, steady_dir, "snapshot_reruns"), scratch)
    assert read_raw(session, tables.root, RADIATION).count() == ROWS - 1 - SENSORS
    assert 0 < metrics.shuffled_rows < ROWS / 4


def test_readings_are_not_shuffled_once_per_window(session, steady_dir, tmp_path):
    sink = RadiationWindows(session, str(tmp_path))
    with measuring(session) as metrics:
        sink.apply(read_raw(session, steady_dir, RADIATION), 0)
    assert_expected("stream_radiation_windows", sink.read(), steady_dir)
    assert 0 < metrics.shuffled_rows < 3.5 * ROWS


def _measure_job(job_name, session, input_dir):
    with measuring(session) as metrics:
        assert_expected(job_name, JOBS[job_name](session, input_dir), input_dir)
    return metrics


def test_rosters_are_aggregated_before_shuffle(session, steady_dir):
    assert (
        0
        < _measure_job("sensor_roster_changes", session, steady_dir).shuffled_rows
        < ROWS / 4
    )


def test_sigma_clip_bounds_python_batch_size(session, monkeypatch):
    def with_checked_batches(df, compute, *columns, **options):
        def compute_with_size_check(groups):
            if sum(map(len, groups)) > 200_000:
                raise MemoryError("too many values in one batch")
            return compute(groups)

        return with_python_columns(df, compute_with_size_check, *columns, **options)

    monkeypatch.setattr(clipping, "with_python_columns", with_checked_batches)
    df = session.range(1_200_000).selectExpr(
        "id DIV 2000 AS key", "double(id % 2) AS value"
    )
    clipped_df = clipping.sigma_clip(df, ["key"], 3).select("key", "kept_count", "mean")
    assert_same_rows(clipped_df, [(key, 2000, 0.5) for key in range(600)])


def test_merge_shuffles_existing_rows_only_for_renumbering(
    session, steady_dir, tmp_path, monkeypatch
):
    raw_df = read_raw(session, steady_dir, RADIATION)
    plants_df = read_table(session, steady_dir, "plants")
    # The catalog is broadcast even when the other tables are large.
    monkeypatch.setattr(
        curation, "listed_feeds", lambda *args: listed_feeds(*args).hint("broadcast")
    )
    zone = CuratedZone(session, str(tmp_path))
    zone.write(raw_df.filter("row_pos != 0"), plants_df, [RADIATION])
    late_df = raw_df.filter("row_pos < 2").withColumn(
        "row_pos", raw_df.row_pos.cast("int")
    )
    with measuring(session) as metrics:
        zone.merge(late_df, plants_df, RADIATION)
    merged_df = zone.read(RADIATION).select(*RADIATION.columns)
    assert_expected("curate_radiorate", merged_df, steady_dir)
    assert 0 < metrics.shuffled_rows < 1.5 * ROWS


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """A file per hour, 16 MB in all. The long labels are made up for the test, to fill them."""
    input_dir = write_tables(
        tmp_path_factory.mktemp("bulky"), plants=[plant("A", 1, ["radiorate"])]
    )
    for hour in range(HOURS):
        rows = [
            make_raw_row("A", hour, n, label=f"gate {hour // 8}") for n in range(10)
        ]
        rows += [
            make_raw_row(
                "Unlisted",
                hour,
                n,
                name_eng=None,
                label=Random(n).randbytes(2100).hex(),
            )
            for n in range(10, SENSORS)
        ]
        append_table_file(input_dir, "raw_radiorate", rows)
    return input_dir


def test_flatlines_are_detected_in_bounded_tasks(session, bulky_dir):
    assert (
        0
        < _measure_job("sensor_flatlines", session, bulky_dir).most_rows_read
        <= ROWS / 4
    )


def test_value_revisions_joins_only_revised_minutes(session, steady_dir):
    assert (
        0
        < _measure_job("value_revisions", session, steady_dir).shuffled_rows
        < 1.5 * ROWS
    )


def test_readings_are_upserted_in_bounded_tasks(session, bulky_dir):
    assert (
        0
        < _measure_job("upsert_reading_history", session, bulky_dir).most_rows_read
        <= ROWS / 4
    )


def test_labels_are_merged_in_bounded_tasks(session, bulky_dir):
    assert (
        0
        < _measure_job("sensor_label_history", session, bulky_dir).most_rows_read
        <= ROWS / 4
    )


def test_duplicate_snapshots_are_detected_without_row_level_shuffle(
    session, steady_dir
):
    assert (
        0 < _measure_job("recrawl_plan", session, steady_dir).shuffled_rows < ROWS / 4
    )


def test_batches_are_curated_in_bounded_tasks(session, bulky_dir):
    assert (
        0
        < _measure_job("curate_radiorate", session, bulky_dir).most_rows_read
        <= ROWS / 4
    )


def test_preview_ranks_only_displayed_blocks(session, steady_dir, capsys):
    preview_df = JOBS["preview_batches"](session, steady_dir)
    preview_df.explain()
    plan = capsys.readouterr().out
    assert "last_shown" in plan[plan.rindex("WindowGroupLimit") :]
    assert_expected("preview_batches", preview_df, steady_dir)

    last_rows_df = JOBS["preview_batches"](session, steady_dir, rows=100).filter(
        "id = 99"
    )
    expected = [(at(hour), "S100" if hour == 7 else "S99") for hour in range(HOURS)]
    assert_same_rows(last_rows_df.select("snapshot_hour", "name_eng"), expected)


def test_latest_readings_are_computed_in_bounded_tasks(session, bulky_dir):
    assert (
        0
        < _measure_job("latest_readings", session, bulky_dir).most_rows_read
        <= ROWS / 4
    )


def test_crawled_items_are_numbered_without_being_shuffled(session, tmp_path):
    names = [f"S{n}" for n in range(1500)]
    body = xml(*({"name": name} for name in names))
    calls = [
        ("A", 0, body),
        ("A", 1, None),
        ("B", 0, body),
        ("B", 1, body),
        ("C", 0, None),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        plants=[plant("A", 3, ["pwr"]), plant("B", 1, ["pwr"]), plant("C", 2, ["pwr"])],
        plant_responses=[
            response(n, hour, text, plant=code)
            for n, (code, hour, text) in enumerate(calls)
        ],
    )
    with measuring(session) as metrics:
        curated_df = crawl_to_curated(session, input_dir, out_dir=tmp_path)
    expected_batch = [(code, name) for code in "BA" for name in names]
    assert_same_rows(
        curated_df.select("snapshot_hour", "id", "plant", "name_eng", "is_carried"),
        [
            (at(hour), n, code, name, (code, hour) == ("A", 1))
            for hour in (0, 1)
            for n, (code, name) in enumerate(expected_batch)
        ],
    )
    assert metrics.shuffled_rows < len(names)
    with pytest.raises(BatchExistsError):
        crawl_to_curated(session, input_dir, out_dir=tmp_path)
