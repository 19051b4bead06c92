"""Test that streams produce correct results with out-of-order data and across restarts."""

from datetime import timedelta

import pytest

from plantfeed.kinds import WEATHER
from plantfeed.sources.audit_log import AuditLog
from plantfeed.sources.tables import stream_raw
from plantfeed.streaming import call_counts, health, landing, telemetry
from plantfeed.streaming.runtime import start
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.expected import assert_expected
from tests.support.tables import (
    at,
    read_files_recursively,
    append_table_file,
    make_raw_row,
    response,
    write_tables,
    xml,
)

STREAMS = {
    "curate_incremental": (landing.IncrementalCuration, ["raw_inoutwater"]),
    "stream_ingest_plants": (landing.LiveSnapshots, ["plant_responses"]),
    "stream_new_readings": (telemetry.DeduplicatedReadings, ["raw_weather"]),
    "stream_radiation_windows": (telemetry.RadiationWindows, ["raw_radiorate"]),
    "stream_output_with_discharge": (
        telemetry.OutputDischargePairs,
        ["raw_pwr", "raw_inoutwater"],
    ),
    "stream_feed_health": (health.FeedHealth, ["plant_responses"]),
    "stream_failure_bursts": (health.FailureBursts, ["crawl_log"]),
    "stream_call_counts": (call_counts.CallCounts, ["plant_responses"]),
}


def test_late_response_corrects_subsequent_forward_filled_hours(spark, tmp_path):
    batches = [
        [response(1, 22, xml({"name": "old"}, {"name": "old"})), response(2, 23, None)],
        [response(3, 24, None), response(4, 25, "")],
        [response(5, 24.5, xml({"name": "late"})), response(4, 25, "")],
    ]
    input_dir = write_tables(tmp_path / "in")
    out_dir = tmp_path / "out"
    for batch in batches:
        previous_day_files = read_files_recursively(
            out_dir, "hour=2025-03-08_*/*.parquet"
        )
        append_table_file(input_dir, "plant_responses", batch)
        snapshots_df = landing.stream_ingest_plants(spark, input_dir, out_dir=out_dir)
        assert_expected("stream_ingest_plants", snapshots_df, input_dir)
    assert (
        read_files_recursively(out_dir, "hour=2025-03-08_*/*.parquet")
        == previous_day_files
    )

    items_df = landing.LiveSnapshots(spark, str(out_dir)).items.read()
    assert_expected(
        "ingest_plants", items_df.drop("response_id", "item_count", "hour"), input_dir
    )
    audit_df = AuditLog(spark, str(out_dir)).read()
    assert_same_rows(audit_df.drop("message"), brute_force.ingest_audit(input_dir))


def test_late_log_line_merges_two_bursts_across_midnight(spark, tmp_path):
    input_dir = str(tmp_path)
    for line_id, (hour, kind) in enumerate([(22.5, "pwr"), (25.5, "air"), (24, "pwr")]):
        line = f"plant [{at(hour)}] [Kind: {kind} GenName: A] [Requesting data] made up"
        append_table_file(
            input_dir, "crawl_log", [{"line_id": line_id, "line_text": line}]
        )
        bursts_df = health.stream_failure_bursts(
            spark, input_dir, out_dir=tmp_path / "out"
        )
        assert bursts_df.count() == [1, 2, 1][line_id]
    assert to_sorted_rows(bursts_df) == [("A", at(22.5), at(25.5), 3, 2)]


def test_late_success_shortens_multi_day_failure_streak(spark, tmp_path):
    input_dir = str(tmp_path)
    calls = [(1, None, 1), (50, None, 2), (75, "", 3), (30, xml({}), 2)]
    for hour, body, streak in calls:
        append_table_file(input_dir, "plant_responses", [response(hour, hour, body)])
        status = health.stream_feed_health(
            spark, input_dir, out_dir=tmp_path / "out"
        ).first()
        assert (status.failure_streak, status.state == "down") == (streak, streak == 3)


def test_call_counts_include_arbitrarily_late_arrivals(spark, tmp_path):
    for hours in [{1: 0, 2: 9 * 24}, {3: 0, 4: 1}]:
        append_table_file(
            tmp_path, "plant_responses", [response(*call, "") for call in hours.items()]
        )
        counts_df = call_counts.stream_call_counts(
            spark, str(tmp_path), out_dir=tmp_path / "out"
        )
    assert_same_rows(
        counts_df.select("hour", "call_count"), [(at(0), 2), (at(1), 1), (at(216), 1)]
    )


def test_windows_are_updated_when_snapshot_is_replaced(spark, tmp_path):
    for value in (5, 1):
        append_table_file(
            tmp_path, "raw_radiorate", [make_raw_row("A", 0, value=value)]
        )
        windows_df = telemetry.stream_radiation_windows(
            spark, str(tmp_path), out_dir=tmp_path / "out"
        )
    assert (
        to_sorted_rows(windows_df.select("reading_count", "max_value"))
        == [(1, 1.0)] * 3
    )


def test_stream_processes_one_file_per_batch_and_stays_active(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", raw_weather=[make_raw_row("A", 0, value="1.50")]
    )
    for value in ("1.5", "-0"):
        append_table_file(input_dir, "raw_weather", [make_raw_row("A", 0, value=value)])
    sink = telemetry.DeduplicatedReadings(spark, str(tmp_path), WEATHER)
    stream_df = stream_raw(spark, input_dir, WEATHER, files_per_batch=1)
    query = start(stream_df, sink, every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [batch.numInputRows for batch in query.recentProgress][:3] == [1, 1, 1]
    finally:
        query.stop()
    assert [str(row.value) for row in sink.read().orderBy("value").collect()] == [
        "0.0",
        "1.5",
    ]


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crawl_log"):
        health.stream_failure_bursts(spark, str(tmp_path))
