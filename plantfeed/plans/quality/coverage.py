"""Coverage checks on the raw tables: gaps, late or duplicate snapshots, and sensor changes.

Rows are aggregated to one per feed or sensor and hour before any window function, so window
partition size is bounded by the time range regardless of how many rows a plant sends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    extract_date,
    is_consecutive_hour,
    hours_between,
    is_late_arrival,
    parse_time,
    seconds_between,
    time_literal,
)
from plantfeed.jobs import job
from plantfeed.kinds import (
    BATCH_KEYS,
    FEED_KEYS,
    KIND_NAMES,
    KINDS,
    SENSOR_KEYS,
    SNAPSHOT_KEYS,
)
from plantfeed.operators.catalog import listed_feeds, filter_listed_feeds
from plantfeed.operators.fallback import resolve_source_hours
from plantfeed.operators.hours import HOUR, HourRange, select_hours
from plantfeed.operators.lookup import lookup
from plantfeed.operators.readings import deduplicate_raw_rows
from plantfeed.operators.row_work import stage_in_bounded_tasks, with_columns_once
from plantfeed.operators.statistics import exact_median
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw, read_table

STALE_AFTER = timedelta(hours=2)

# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14
_ROWS_PER_BLOCK = 10_000


def find_gaps(raw: DataFrame, plants: DataFrame, hours: HourRange) -> DataFrame:
    """Return the intervals within ``hours`` in which a catalog feed has no snapshot.

    Gaps are derived from adjacent snapshots, which avoids generating a row per missing hour.
    """
    feeds = listed_feeds(plants).select(*FEED_KEYS)
    snapshots = filter_listed_feeds(
        select_hours(raw, hours).select(*SNAPSHOT_KEYS).distinct(), plants
    )
    end_sentinels = feeds.withColumn("snapshot_hour", time_literal(hours.last + HOUR))
    prev_hour = F.lag("snapshot_hour").over(
        Window.partitionBy(*FEED_KEYS).orderBy("snapshot_hour")
    )
    return (
        snapshots.union(end_sentinels)
        .withColumn(
            "start_hour", F.coalesce(add_hours(prev_hour, 1), time_literal(hours.first))
        )
        .filter("start_hour < snapshot_hour")
        .select(
            *FEED_KEYS,
            "start_hour",
            add_hours("snapshot_hour", -1).alias("end_hour"),
            hours_between("start_hour", "snapshot_hour").alias("hours_missing"),
        )
        .selectExpr("*", f"hours_missing = {hours.hour_count} AS never_delivered")
    )


@job
def snapshot_gaps(
    spark: SparkSession, data_dir: str, *, hours: HourRange | None = None
) -> DataFrame:
    """List the hour ranges in which a catalog feed has no raw snapshot.

    ``hours`` defaults to the range from the earliest to the latest snapshot of any kind. A feed
    with no snapshot in the range is flagged ``never_delivered``.
    """
    raw = read_raw(spark, data_dir, *KINDS)
    return find_gaps(
        raw, read_table(spark, data_dir, "plants"), hours or HourRange.spanning(raw)
    )


def check_batches(raw: DataFrame, plants: DataFrame, hours: HourRange) -> DataFrame:
    """Count the on-time, late and missing catalog plants for each kind and hour."""
    feeds = listed_feeds(plants)
    kind_column = F.explode(F.lit(list(KIND_NAMES))).alias("kind")
    kinds = raw.sparkSession.range(1, numPartitions=1).select(kind_column)
    expected_counts = (
        feeds.unionByName(kinds, allowMissingColumns=True)
        .groupBy("kind")
        .agg(F.expr("count(plant) AS expected_plants"))
        .withColumn("snapshot_hour", hours.each_hour())
    )
    actual_counts = (
        select_hours(raw, hours)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.expr("max(landed_at) AS landed_at"))
        .join(feeds, list(FEED_KEYS), "left")
        .withColumns(
            {"listed": F.expr("plant_no IS NOT NULL"), "late": is_late_arrival()}
        )
        .groupBy(*BATCH_KEYS)
        .agg(
            F.expr("count_if(listed AND NOT late) AS punctual_plants"),
            F.expr("count_if(listed AND late) AS late_plants"),
            F.expr("count_if(NOT listed) AS unlisted_plants"),
            F.expr("max(landed_at) FILTER (WHERE listed) AS last_landed_at"),
        )
    )
    missing_count_expr = "expected_plants - punctual_plants - late_plants"
    return (
        expected_counts.join(actual_counts, list(BATCH_KEYS), "left")
        .fillna(0)
        .selectExpr(
            *BATCH_KEYS,
            "expected_plants",
            "punctual_plants",
            "late_plants",
            f"{missing_count_expr} AS missing_plants",
            "unlisted_plants",
            f"{missing_count_expr} = 0 AS complete",
            "last_landed_at",
        )
    )


@job
def batch_completeness(
    spark: SparkSession, data_dir: str, *, hours: HourRange | None = None
) -> DataFrame:
    """Check each hourly batch for completeness and timeliness before curation.

    A plant is expected if its catalog entry lists the kind, and is late if any of its rows landed
    after the hour ended. Hours with no rows are also reported.
    """
    raw = read_raw(spark, data_dir, *KINDS)
    plants = read_table(spark, data_dir, "plants")
    return check_batches(raw, plants, hours or HourRange.spanning(raw))


def compute_arrival_curve(raw: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of snapshot arrival delays per kind, in whole hours.

    A snapshot is complete once its last row has landed. ``wait_hours`` is 0 for on-time snapshots.
    """
    delay_hours = F.greatest(F.lit(0), hours_between("snapshot_hour", "landed_at"))
    running_total = "sum(snapshot_count) OVER (PARTITION BY kind ORDER BY wait_hours)"
    return (
        raw.groupBy(*SNAPSHOT_KEYS)
        .agg(F.expr("max(landed_at) AS landed_at"))
        .groupBy("kind", delay_hours.alias("wait_hours"))
        .agg(F.expr("count(*) AS snapshot_count"))
        .selectExpr(
            "*",
            f"{running_total} / sum(snapshot_count) OVER (PARTITION BY kind) AS landed_share",
        )
    )


@job
def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot arrival delays, for tuning the curation wait time and backfill window.

    ``landed_share`` is the fraction of a kind's snapshots that are complete ``wait_hours`` after
    their hour has ended.
    """
    return compute_arrival_curve(read_raw(spark, data_dir, *KINDS))


def flag_duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Fingerprint each snapshot as ``content`` and set ``copy`` if it matches the previous hour's.

    Snapshots are compared by row count and a 128-bit fingerprint to avoid shuffling text. Rows are
    deduplicated within each block of a snapshot, and each block is shuffled as a single row.
    """
    text_columns = ("label", "name_eng", "time_text", "value_text")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{column}, isnull({column})" for column in text_columns)
    hashed = raw.selectExpr(
        "*",
        f"xxhash64(1, row_pos, {hash_args}) AS high",
        f"xxhash64(2, row_pos, {hash_args}) AS low",
    )
    xor_hashes = (
        "aggregate(hashes.{0}, 0L, (so_far, one) -> so_far ^ one) AS {0}".format
    )
    snapshots = (
        hashed.groupBy(*SNAPSHOT_KEYS, F.expr(f"row_pos DIV {_ROWS_PER_BLOCK}"))
        .agg(F.expr("collect_set(struct(high, low)) AS hashes"))
        .selectExpr(
            *SNAPSHOT_KEYS,
            "size(hashes) AS size",
            xor_hashes("high"),
            xor_hashes("low"),
        )
        .repartition(*FEED_KEYS)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr(
                "struct(sum(size) AS row_count, bit_xor(high), bit_xor(low)) AS content"
            )
        )
    )
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("snapshot_hour")
    is_unchanged = F.lag("content").over(feed_window) == F.col("content")
    return snapshots.withColumn(
        "copy", is_consecutive_hour("snapshot_hour", feed_window) & is_unchanged
    )


def find_duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Return snapshots that duplicate the previous hour's, each with its original source hour."""
    flagged = flag_duplicate_snapshots(raw)
    resolved = resolve_source_hours(
        flagged, FEED_KEYS, has_snapshot=~F.col("copy"), falls_back=F.col("copy")
    )
    age = hours_between("source_hour", "snapshot_hour").alias("age_hours")
    return resolved.filter("copy").select(
        *SNAPSHOT_KEYS, "source_hour", age, "content.row_count"
    )


@job
def copied_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fallback copies in the raw tables, which otherwise look like fresh snapshots.

    A copy has exactly the same rows as the previous hour. ``source_hour`` identifies the original
    snapshot at the start of the chain, and ``age_hours`` is its age at the time of the copy.
    """
    return find_duplicate_snapshots(read_raw(spark, data_dir, *KINDS))


def measure_freshness(
    raw: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Summarise row age per feed and day, in seconds as of the end of the snapshot hour."""
    group_keys = [*FEED_KEYS, "day"]
    age = seconds_between(parse_time("time_text"), "snapshot_hour") + SECONDS_PER_HOUR
    with_day = raw.withColumn("day", extract_date("snapshot_hour"))
    age_histogram = stage(
        deduplicate_raw_rows(with_day, "day", "time_text")
        .groupBy(*group_keys, age.alias("age"))
        .agg(F.expr("count(*) AS n"))
    )
    counts = age_histogram.groupBy(group_keys).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(age IS NULL, n, 0)) AS untimed_count"),
        F.expr(f"sum(if(age > {stale_after.total_seconds()}D, n, 0)) AS stale_count"),
        F.expr("sum(if(age < 0, n, 0)) AS future_count"),
        F.expr("max(age) AS max_age"),
    )
    medians = exact_median(age_histogram, group_keys, "age", frequency="n")
    return counts.join(medians, group_keys, "left").selectExpr(
        *counts.columns[:-1], "median AS median_age", "max_age"
    )


@job
def snapshot_freshness(
    spark: SparkSession, data_dir: str, *, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Compare event times with snapshot hours to find feeds with stale or future-dated data.

    A row's age is the number of seconds from its event time to the end of its snapshot hour. It is
    stale if its age exceeds ``stale_after`` (default: two hours), and future-dated if negative.
    """
    return measure_freshness(read_raw(spark, data_dir, *KINDS), stale_after)


def find_sensor_set_changes(raw: DataFrame) -> DataFrame:
    """Return sensors present in only one of two consecutive snapshots of their feed.

    Each sensor's snapshot hours are collected into one row per day before the shuffle, then
    compared with the feed's pairs of consecutive snapshots. A sensor present on both sides of a day
    boundary yields a removal and an addition for the same pair, which cancel out.
    """
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("snapshot_hour")
    days = F.array_distinct(
        F.array(extract_date("previous_hour"), extract_date("snapshot_hour"))
    )
    snapshot_pairs = (
        raw.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumn("previous_hour", F.lag("snapshot_hour").over(feed_window))
        .filter("previous_hour IS NOT NULL")
        .withColumn("day", F.explode(days))
        .groupBy(*FEED_KEYS, "day")
        .agg(F.expr("collect_list(struct(previous_hour, snapshot_hour)) AS steps"))
    )
    sensor_hours = (
        raw.filter("name_eng IS NOT NULL")
        .groupBy(*SENSOR_KEYS, extract_date("snapshot_hour").alias("day"))
        .agg(F.expr("collect_set(snapshot_hour) AS seen"))
    )
    presence_delta = "int(array_contains(seen, snapshot_hour)) - int(array_contains(seen, previous_hour))"
    return stage_in_bounded_tasks(
        lookup(sensor_hours, snapshot_pairs, [*FEED_KEYS, "day"])
        .selectExpr(*SENSOR_KEYS, "seen", "inline(steps)")
        .filter(f"{presence_delta} != 0")
        .groupBy(*SENSOR_KEYS, "snapshot_hour", "previous_hour")
        .agg(F.expr(f"sum({presence_delta}) AS arrivals"))
        .filter("arrivals != 0")
        .withColumn("change", F.expr("if(arrivals > 0, 'added', 'removed')"))
        .select(*SNAPSHOT_KEYS, "name_eng", "change", "previous_hour")
    )


@job
def sensor_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors added to or removed from a feed between consecutive snapshots.

    The previous snapshot may be arbitrarily old. Sensors in a feed's first snapshot are not
    reported as added.
    """
    return find_sensor_set_changes(read_raw(spark, data_dir, *KINDS))


def estimate_distinct(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sensors and readings per kind, by day and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the overall totals.
    """
    sensor_rows = raw.filter("name_eng IS NOT NULL").withColumn(
        "day", extract_date("snapshot_hour")
    )
    daily_sketches = (
        with_columns_once(sensor_rows, {"time": parse_time("time_text")})
        .filter("time IS NOT NULL")
        .groupBy("kind", "day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64(plant, name_eng), {_HLL_PRECISION_BITS}) AS sensors"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(plant, name_eng, time), {_HLL_PRECISION_BITS}) AS readings"
            ),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("kind", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sensors)) AS sensor_estimate"),
            F.expr("hll_sketch_estimate(hll_union_agg(readings)) AS reading_estimate"),
        )
    )


@job
def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors and readings in the raw tables, by day and overall.

    ``row_count`` is exact and includes duplicates, so it shows how much stored data is redundant.
    The estimates are typically within one percent.
    """
    return estimate_distinct(read_raw(spark, data_dir, *KINDS))
