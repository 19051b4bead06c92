"""Check reusable operators against brute-force results, with low limits to force skew handling."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from plantfeed.operators import series
from plantfeed.operators.clipping import sigma_clip
from plantfeed.operators.components import connected_groups
from plantfeed.operators.fallback import resolve_source_hours
from plantfeed.operators.hours import HourRange
from plantfeed.operators.numbering import number_rows
from plantfeed.operators.statistics import exact_median
from plantfeed.sources.folders import ScratchFolder, stage
from tests.support.compare import assert_same_rows
from tests.support.tables import at

SPAN = timedelta(hours=6)


def _make_history(key: str) -> list[Row]:
    """Generate weeks of readings with gaps above and below ``SPAN`` and runs longer than a day."""
    rng = Random(key)
    time = at()
    value = 0.0
    rows = []
    for _ in range(300):
        time += timedelta(
            seconds=rng.choice([1, 600, 3600, 3600, 21_600, 21_601, 90_000])
        )
        value = rng.choice([0.0, 1.0, 2.5]) if rng.random() < 0.25 else value
        rows.append(Row(key=key, day=time.date(), time=time, value=value))
    return rows


HISTORIES = [_make_history("a"), _make_history("b"), _make_history("c")[:1]]


@pytest.fixture(scope="module")
def readings(spark):
    schema = "key string, day date, time timestamp_ntz, value double"
    return stage(
        spark.createDataFrame([row for rows in HISTORIES for row in rows], schema)
    )


def test_previous_reading_is_found_across_time_buckets(readings):
    expected = []
    for rows in HISTORIES:
        for prev, row in pairwise([None, *rows]):
            in_span = prev and row.time - prev.time <= SPAN
            prev_fields = (
                (*prev[2:], (row.time - prev.time).seconds) if in_span else (None,) * 3
            )
            expected.append((*row, *prev_fields))
    assert_same_rows(series.with_previous_reading(readings, ["key"], SPAN), expected)


def test_trailing_mean_window_includes_start_and_excludes_end(readings):
    expected = []
    for rows in HISTORIES:
        for row in rows:
            window = [
                other.value
                for other in rows
                if row.time - SPAN <= other.time < row.time
            ]
            expected.append(
                (*row, len(window), statistics.mean(window) if window else None)
            )
    assert_same_rows(series.with_trailing_mean(readings, ["key"], SPAN), expected)


@pytest.mark.parametrize(("max_gap", "min_length"), [(None, 1), (SPAN, 3)])
def test_runs_are_merged_across_days(readings, max_gap, min_length):
    expected = []
    for rows in HISTORIES:
        boundaries = [
            index
            for index, (prev, row) in enumerate(pairwise(rows), 1)
            if row.value != prev.value or (max_gap and row.time - prev.time > max_gap)
        ]
        for start, end in pairwise([0, *boundaries, len(rows)]):
            key, _, time, value = rows[start]
            prev_value = rows[start - 1].value if start else None
            next_time = rows[end].time if end < len(rows) else None
            if value and end - start >= min_length:
                run = (time, rows[end - 1].time, end - start)
                expected.append((key, value, *run, value, value, prev_value, next_time))
    state = F.expr("nullif(value, 0)")
    runs_df = series.find_runs(
        readings, ["key"], state, max_gap=max_gap, min_length=min_length
    )
    assert_same_rows(runs_df, expected)


def test_asof_join_matches_latest_reading_within_tolerance(readings):
    timestamps_df = readings.filter("key != 'c'").selectExpr("'a' AS key", "time")
    expected = []
    for row in HISTORIES[0] + HISTORIES[1]:
        recent = [
            other[2:]
            for other in HISTORIES[0]
            if row.time - SPAN <= other.time <= row.time
        ]
        if recent:
            expected.append(("a", row.time, *max(recent)))
    assert_same_rows(series.asof_join(timestamps_df, readings, ["key"], SPAN), expected)


@pytest.mark.parametrize(
    ("threshold", "dip"), [(1.0, 0), (15.0, 0), (1.0, 9.9e37), (15.0, 9.9e37)]
)
def test_cumulative_excess_matches_cusum_recurrence(readings, threshold, dip):
    expected = []
    dip_times = [row.time for rows in HISTORIES for row in rows[3::100]]
    for rows in HISTORIES:
        scores = [0.0]
        for row in rows:
            scores.append(
                max(0.0, scores[-1] + row.value - 1.25 - dip * (row.time in dip_times))
            )
        alarm_times = (
            row.time for row, score in zip(rows, scores[1:]) if score > threshold
        )
        expected.append((rows[0].key, max(scores), scores[-1], next(alarm_times, None)))
    is_dip = F.col("time").cast("string").isin(*map(str, dip_times)).cast("int")
    steps_df = readings.withColumn("step", F.col("value") - 1.25 - dip * is_dip)
    assert_same_rows(series.cumulative_excess(steps_df, ["key"], threshold), expected)


def test_numbering_is_contiguous_and_spreads_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(9000, numPartitions=9).selectExpr(
        "if(id % 10 = 1, 'small', 'large') AS batch",
        "if(id % 2 = 0, 4000, id) AS position",
    )
    with ScratchFolder(spark) as scratch:
        numbered_df = number_rows(df, ["batch"], ["position"], scratch)
        result = sorted(
            numbered_df.select("batch", "id", "position", "group_size").collect()
        )
        partition_sizes = [
            spark.read.parquet(file).count() for file in numbered_df.inputFiles()
        ]
    assert max(partition_sizes) < 2500
    assert Counter((row.batch, row.position) for row in result) == Counter(df.collect())
    for _, batch in groupby(result, lambda row: row.batch):
        _, ids, positions, sizes = map(list, zip(*batch))
        assert (ids, positions) == (list(range(len(ids))), sorted(positions))
        assert set(sizes) == {len(ids)}


def test_median_is_exact_for_groups_exceeding_task_limit(spark):
    rng = Random(1)
    groups = {
        "odd": [(rng.gauss(0, 1), 1) for _ in range(1501)],
        "two halves": [(rng.random() + 100 * (n % 2), 1) for n in range(1280)],
        "weighted": [(rng.expovariate(1), rng.randint(1, 50)) for _ in range(1000)],
        "one value": [(7.0, 1)] * 600,
        "small": [(1.0, 1), (2.0, 1), (None, 5)],
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    df = stage(spark.createDataFrame(rows, "key string, x double, times int"))
    expected = []
    for key, group in groups.items():
        expanded_values = [
            x for x, weight in group if x is not None for _ in range(weight)
        ]
        expected.append((key, statistics.median(expanded_values), len(expanded_values)))
    assert_same_rows(
        exact_median(df, ["key"], "x", "times", values_per_task=300), expected
    )


def test_distributed_sigma_clip_matches_single_task_result(spark):
    rng = Random(2)
    groups = {
        "spiky": [rng.gauss(0, 1) for _ in range(150)] + [30.0, -500.0, 9000.0],
        "steady but once": [0.1] * 120 + [5.0],
        "small": [1.0, 2.0, 3.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = spark.createDataFrame(rows, "key string, value double")
    single_task_results = {row.key: row for row in sigma_clip(df, ["key"], 3).collect()}
    assert single_task_results["steady but once"][1:] == (121, 120, 1, 0.1, 0.0)
    assert single_task_results["spiky"].passes >= 3
    assert_same_rows(
        sigma_clip(df, ["key"], 3, values_per_task=100), single_task_results.values()
    )


@pytest.mark.parametrize("values_per_task", [10, 100])
def test_sigma_clip_keeps_boundary_values_for_any_group_size(spark, values_per_task):
    means = [n / 1000 for n in range(100, 130)]
    rows = [
        (mean, round(mean + delta, 3))
        for mean in means
        for delta in [0] * 17 + [-0.001, 0.001]
    ]
    df = spark.createDataFrame(rows, "key double, value double")
    clipped_df = sigma_clip(df, ["key"], 3, values_per_task)
    assert [row.kept_count for row in clipped_df.collect()] == [19] * 30


def test_connected_components_span_multiple_chunks(spark):
    chain = [f"chain {n}" for n in Random(3).sample(range(150), 150)]
    members = [
        (node, f"step {n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    members += [(f"star {n}", "hub") for n in range(200)] + [
        ("alone", None),
        ("apart", None),
    ]
    df = stage(spark.createDataFrame(members, "node string, link string"))
    result = connected_groups(df, edges_per_chunk=40).collect()
    sizes = Counter((row.node.split()[0], row.component) for row in result)
    assert sorted((topology, size) for (topology, _), size in sizes.items()) == [
        ("chain", 150),
        ("star", 200),
    ]
    assert len({row.component for row in result}) == 2


def test_source_hour_is_forward_filled_until_an_hour_is_missing(spark):
    success_by_hour = {
        0: False,
        1: True,
        2: False,
        3: False,
        5: False,
        6: True,
        7: False,
    }
    rows = [("feed", at(hour), ok) for hour, ok in success_by_hour.items()]
    df = spark.createDataFrame(
        rows, "feed string, snapshot_hour timestamp_ntz, ok boolean"
    )
    resolved_df = resolve_source_hours(df, ["feed"], F.col("ok"), ~F.col("ok")).orderBy(
        "snapshot_hour"
    )
    source_hours = [
        row.source_hour and row.source_hour.hour for row in resolved_df.collect()
    ]
    assert source_hours == [None, 1, 1, 1, None, 6, 6]


def test_hour_ranges():
    hours = HourRange.parse("2024-12-31_22..2025-01-01_02")
    assert hours.tail(2).keys() == ["2025-01-01_01", "2025-01-01_02"]
    assert [key for part in hours.split(3) for key in part.keys()] == hours.keys()
    assert [len(hours.split(num_parts)) for num_parts in (1, 3, 9)] == [1, 3, 5]
    with pytest.raises(ValueError, match="whole hour"):
        HourRange(at(0, 30), at(1))
