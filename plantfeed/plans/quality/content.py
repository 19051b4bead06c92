"""Data quality checks on feed content: labels, types, headers and revised values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import FEED_TIME_FORMATS, extract_date
from plantfeed.jobs import job
from plantfeed.kinds import (
    AIR,
    COOLING_WATER,
    FEED_KEYS,
    KINDS,
    NUMERIC_KINDS,
    POWER,
    RADIATION,
    SENSOR_KEYS,
    SNAPSHOT_KEYS,
    WASTEWATER,
)
from plantfeed.operators.curation import typed_columns
from plantfeed.operators.lookup import lookup, split_by_possible_match
from plantfeed.operators.readings import (
    PUBLICATION_ORDER,
    deduplicate_raw_rows,
    parse_sensor_readings,
)
from plantfeed.operators.row_work import stage_in_bounded_tasks, with_columns_once
from plantfeed.plans.ingest.raw_files import load_files
from plantfeed.sources.csv_snapshots import filter_plant_snapshot_files, read_headers
from plantfeed.sources.folders import resolve_output_folder, stage
from plantfeed.sources.partitioned_table import PartitionedTable
from plantfeed.sources.tables import read_raw

_LABEL_COLUMNS = ("plant_num", "component", "measure", "location", "parameter", "type")

# The pattern a single-line label must match for its kind's parser to populate every column.
_LABEL_PATTERNS = {
    POWER: r"\A[^ 0-9]*+[0-9][^ ]*+ [^ ]++ [^ ]",
    RADIATION: r"(?s)ERMS-.+\(MS-[0-9]+\)",
    COOLING_WATER: r"\A[^-]++-[^-]",
    WASTEWATER: r"\A[^-]*+-[^(]",
}

_REJECTED_ROWS_SCHEMA = (
    "plant string, snapshot_hour timestamp_ntz, row_pos bigint, name_eng string, time_text string, "
    "value_text string, time_state string, value_state string, kind string, day date"
)

# Number of row positions per block when comparing rows within a snapshot.
_ROWS_PER_BLOCK = 100_000


def parse_labels(raw: DataFrame) -> DataFrame:
    """Parse each feed's distinct labels once and return their row counts and derived columns."""
    label, kind = F.col("label"), F.col("kind")
    parsed_by_kind = {k.name: k.parse_label(label) for k in NUMERIC_KINDS}

    def derive_column(name: str) -> Column:
        kind_names = [k for k, columns in parsed_by_kind.items() if name in columns]
        return F.coalesce(
            *(F.when(kind == k, parsed_by_kind[k][name]) for k in kind_names)
        )

    return (
        raw.filter(label.isNotNull())
        .groupBy(*FEED_KEYS, label)
        .agg(F.expr("count(*) AS row_count"))
        .withColumns({name: derive_column(name) for name in _LABEL_COLUMNS})
    )


@job
def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every label in use, with the columns that curation derives from it.

    Useful for inspecting parser output for a feed. Columns that do not apply to a kind are null.
    """
    return parse_labels(read_raw(spark, data_dir, *NUMERIC_KINDS))


def find_unparsable_labels(raw: DataFrame) -> DataFrame:
    """Return sensors with labels that are null, multiline, or do not match their kind's pattern."""
    label, kind = F.col("label"), F.col("kind")
    matches = (
        F.when(kind == k.name, label.rlike(regex))
        for k, regex in _LABEL_PATTERNS.items()
    )
    is_invalid = (
        label.isNull()
        | label.contains("\n")
        | label.contains("\r")
        | ~F.coalesce(*matches)
    )
    deduplicated = deduplicate_raw_rows(raw.filter("name_eng IS NOT NULL"), "name_eng")
    row_counts = deduplicated.groupBy(*SENSOR_KEYS).agg(F.expr("count(*) AS row_count"))
    parse_failures = (
        deduplicate_raw_rows(raw.filter(is_invalid), "name_eng", "label")
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.expr("count(*) AS miss_count"),
            F.expr("min(snapshot_hour) AS first_miss"),
            F.expr("max(snapshot_hour) AS last_miss"),
            F.expr("max_by(label, struct(snapshot_hour, row_pos)) AS last_label"),
        )
    )
    return row_counts.join(parse_failures, list(SENSOR_KEYS))


@job
def label_parse_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose labels fail to parse, leaving curated columns empty.

    For each sensor, reports the number of distinct rows affected, the first and last affected
    snapshot hours, and the latest invalid label.
    """
    return find_unparsable_labels(read_raw(spark, data_dir, *_LABEL_PATTERNS))


def check_types(
    raw: DataFrame, time_formats: Sequence[str] = FEED_TIME_FORMATS
) -> DataFrame:
    """Add typed columns and their parse states (ok, missing or bad), and flag rows with any bad."""

    def state_expr(name: str) -> str:
        return f"nvl2({name}, 'ok', nvl2({name}_text, 'bad', 'missing'))"

    return (
        with_columns_once(raw, typed_columns(time_formats))
        .selectExpr(
            "*",
            f"{state_expr('time')} AS time_state",
            f"if(kind = '{AIR.name}', NULL, {state_expr('value')}) AS value_state",
        )
        .selectExpr("*", "time_state = 'bad' OR value_state <=> 'bad' AS rejected")
    )


@job
def apply_declared_types(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    time_formats: Sequence[str] = FEED_TIME_FORMATS,
) -> DataFrame:
    """Cast time and value for all kinds in one table, and quarantine rows that fail to convert.

    Rows are deduplicated. Rejected rows go to ``quarantine/rows`` with their original text.
    """
    raw = read_raw(spark, data_dir, *KINDS)
    path = f"{resolve_output_folder(spark, out_dir)}/quarantine/rows"
    quarantine = PartitionedTable(spark, path, _REJECTED_ROWS_SCHEMA, "day")
    text_columns = ("time_text", "value_text")
    typed = stage(
        check_types(deduplicate_raw_rows(raw, "name_eng", *text_columns), time_formats)
    )
    quarantine.append_new(
        typed.filter("rejected").withColumn("day", extract_date("snapshot_hour"))
    )
    return typed.drop(*text_columns)


def find_header_changes(files: DataFrame) -> DataFrame:
    """Return snapshot files whose header differs from that of the feed's previous readable file."""
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("snapshot_hour")
    change_expr = """
        CASE WHEN size(names) > size(previous_names) THEN 'wider'
             WHEN size(names) < size(previous_names) THEN 'narrower'
             WHEN sort_array(names) = sort_array(previous_names) THEN 'reordered'
             ELSE 'renamed' END AS change"""
    return (
        read_headers(
            filter_plant_snapshot_files(files).select(*SNAPSHOT_KEYS, "content")
        )
        .filter("header IS NOT NULL")
        .withColumn("previous_hour", F.lag("snapshot_hour").over(feed_window))
        .withColumn("previous_header", F.lag("header").over(feed_window))
        .filter("header != previous_header")
        .withColumn("names", F.split("header", ","))
        .withColumn("previous_names", F.split("previous_header", ","))
        .selectExpr(
            *SNAPSHOT_KEYS, "previous_hour", "header", "previous_header", change_expr
        )
    )


@job
def header_drift(
    spark: SparkSession, data_dir: str, *, raw_dir: str | None = None
) -> DataFrame:
    """Detect schema drift in CSV headers, which positional column mapping would silently misread.

    Each file is compared with its feed's previous readable file, and changes are classified as
    ``wider``, ``narrower``, ``reordered`` or ``renamed``.
    """
    return find_header_changes(load_files(spark, data_dir, raw_dir))


def find_revisions(raw: DataFrame) -> DataFrame:
    """Return readings published with more than one value, with a summary of their revisions.

    A stuck sensor clock can produce unbounded rows for one reading. To handle this skew, changes
    are counted within each block of a snapshot first, then across blocks.
    """
    reading_keys = [*SENSOR_KEYS, "day", "time"]
    block_keys = [*reading_keys, "snapshot_hour", "block"]
    block_window = Window.partitionBy(block_keys).orderBy("row_pos")
    reading_window = Window.partitionBy(reading_keys).orderBy("snapshot_hour", "block")
    return (
        parse_sensor_readings(_find_revision_candidates(raw))
        .select(*reading_keys, *PUBLICATION_ORDER, "value")
        .distinct()
        .selectExpr("*", f"row_pos DIV {_ROWS_PER_BLOCK} AS block")
        .withColumn("before", F.lag("value").over(block_window))
        .groupBy(block_keys)
        .agg(
            F.expr("min_by(value, row_pos) AS opening"),
            F.expr("max_by(value, row_pos) AS closing"),
            F.expr("count(*) AS row_count"),
            F.expr("count_if(value != before) AS changes"),
        )
        .withColumn("before", F.lag("closing").over(reading_window))
        .withColumn("changes", F.expr("changes + if(opening != before, 1, 0)"))
        .groupBy(reading_keys)
        .agg(
            F.expr("min_by(opening, struct(snapshot_hour, block)) AS original_value"),
            F.expr("max_by(closing, struct(snapshot_hour, block)) AS final_value"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(changes) AS change_count"),
            F.expr("max(snapshot_hour) FILTER (WHERE changes > 0) AS changed_at"),
        )
        .filter("change_count > 0")
        .drop("day")
    )


def _find_revision_candidates(raw: DataFrame) -> DataFrame:
    """Prefilter to rows whose sensor reported different value strings for the same minute.

    This leaves few rows to parse and sort, and only hashes are shuffled to find them. Hash
    collisions between minutes only add false positives.
    """
    rows = raw.selectExpr(
        "*", f"xxhash64({', '.join(SENSOR_KEYS)}, left(time_text, 16)) AS minute"
    )
    values_differ = F.expr(
        "min(xxhash64(value_text)) < max(xxhash64(value_text)) AS differ"
    )
    candidate_keys = (
        rows.groupBy("minute").agg(values_differ).filter("differ").select("minute")
    )
    candidate_keys = stage_in_bounded_tasks(candidate_keys)
    possible_matches, _ = split_by_possible_match(rows, candidate_keys, ["minute"])
    return lookup(possible_matches, candidate_keys, ["minute"], "left_semi")


@job
def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose value was corrected in a later snapshot.

    Values are compared numerically, so ``1.50`` is not a revision of ``1.5``. Reports the first and
    last values, the number of changes, and the snapshot hour of the last change.
    """
    return find_revisions(read_raw(spark, data_dir, *NUMERIC_KINDS))
