"""Feed failure analysis based on the recorded responses and the crawler log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import (
    add_hours,
    extract_date,
    hour_key,
    truncate_to_hour,
    month_key,
)
from plantfeed.jobs import job
from plantfeed.kinds import FEED_KEYS, GRID_KIND
from plantfeed.operators.components import connected_groups
from plantfeed.operators.lookup import lookup
from plantfeed.session import run_concurrently
from plantfeed.sources.audit_log import extract_logged_failures, parse_log
from plantfeed.sources.folders import resolve_output_folder, stage
from plantfeed.sources.partitioned_table import PartitionedTable
from plantfeed.sources.tables import read_table
from plantfeed.sources.xml_payloads import classify_payloads

_LOG_RECORDS_SCHEMA = (
    "line_id bigint, source string, logged_at timestamp_ntz, kind string, plant string, "
    "stage string, message string, month string"
)
_MALFORMED_LINES_SCHEMA = "line_id bigint, line_text string, problem string"
_LINE_PROBLEM_EXPR = """
    CASE WHEN trim(line_text) = '' THEN 'blank'
         WHEN startswith(line_text, ' ') THEN 'continued'
         ELSE 'malformed' END AS problem"""

_HOST_PATTERN = r"http://([^/ ]*)"


@job
def parse_crawl_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the crawler's text log into a table and quarantine malformed lines.

    Well-formed lines go to ``log_records`` and the rest to ``quarantine/log_lines`` with their
    original text. The load is idempotent.
    """
    root = resolve_output_folder(spark, out_dir)
    lines = stage(parse_log(read_table(spark, data_dir, "crawl_log")))
    valid = lines.filter("well_formed").withColumn("month", month_key("logged_at"))
    malformed = lines.filter("NOT well_formed").selectExpr("*", _LINE_PROBLEM_EXPR)
    records = PartitionedTable(
        spark, f"{root}/log_records", _LOG_RECORDS_SCHEMA, "month"
    )
    quarantine = PartitionedTable(
        spark, f"{root}/quarantine/log_lines", _MALFORMED_LINES_SCHEMA, "problem"
    )
    run_concurrently(
        spark,
        partial(records.append_new, valid),
        partial(quarantine.append_new, malformed),
    )
    return lines.drop("line_text")


def summarise_causes(crawl_log: DataFrame) -> DataFrame:
    """Count failures by day, source, kind and cause (the message up to its first colon)."""
    group_keys = ["day", "source", "kind", "cause"]
    worst_plant_expr = (
        "min_by(plant, struct(-failures, plant)) FILTER (WHERE plant IS NOT NULL)"
    )
    causes = (
        extract_logged_failures(crawl_log)
        .distinct()
        .groupBy(
            extract_date("logged_at").alias("day"),
            "source",
            F.expr(f"coalesce(kind, '{GRID_KIND}') AS kind"),
            F.expr("substring_index(message, ':', 1) AS cause"),
            "plant",
        )
        .agg(F.expr("count(*) AS failures"))
        .groupBy(group_keys)
        .agg(
            F.expr("sum(failures) AS failure_count"),
            F.expr("count(plant) AS plant_count"),
            F.expr(f"{worst_plant_expr} AS worst_plant"),
        )
    )
    daily_totals = causes.groupBy("day").agg(F.expr("sum(failure_count) AS day_total"))
    share_expr = "failure_count / day_total AS day_share"
    return lookup(causes, daily_totals, ["day"]).selectExpr(*causes.columns, share_expr)


@job
def failure_causes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the failure log by day, kind and cause, including the plant with the most failures.

    Duplicate lines count once, and the grid feed's lines have the kind ``sukub``. ``day_share`` is
    the cause's fraction of all failures that day.
    """
    return summarise_causes(read_table(spark, data_dir, "crawl_log"))


def group_incidents(crawl_log: DataFrame) -> DataFrame:
    """Assign each plant and hour with a logged failure to an incident.

    Failed hours are connected if they are consecutive at one plant, or reference the same host in
    the same hour. Each run of consecutive hours at a plant is first collapsed into a single node,
    so long outages do not create long paths in the graph.
    """
    host = F.regexp_extract("message", _HOST_PATTERN, 1).alias("host")
    failures = extract_logged_failures(crawl_log).filter("plant IS NOT NULL")
    events = failures.select(
        "plant", truncate_to_hour("logged_at").alias("hour"), host
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("plant").orderBy("hour"))
    run_id = F.concat_ws(" ", hour_key(add_hours("hour", -row_number)), "plant")
    runs = events.select("plant", "hour").distinct().withColumn("node", run_id)
    events = stage(events.join(runs, ["plant", "hour"]))

    host_edges = events.filter("host != ''").selectExpr(
        "node", "concat_ws(' ', hour, host) AS link"
    )
    failed_hours = (
        events.select("plant", "hour", "node")
        .distinct()
        .join(connected_groups(host_edges), "node", "left")
        .selectExpr("plant", "hour", "coalesce(component, node) AS incident")
    )
    incidents = (
        failed_hours.groupBy("incident", "plant")
        .agg(F.expr("min(hour) AS first_hour"), F.expr("max(hour) AS last_hour"))
        .groupBy("incident")
        .agg(
            F.expr("min(first_hour) AS incident_start"),
            F.expr("min_by(plant, struct(first_hour, plant)) AS incident_plant"),
            F.expr("max(last_hour) AS incident_end"),
            F.expr("count(*) AS plant_count"),
        )
    )
    return lookup(failed_hours, incidents, ["incident"]).drop("incident")


@job
def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged failures into incidents across consecutive hours and plants that share a host.

    Returns one row per plant and hour with a failure. An incident is identified by the hour and
    plant at which it began.
    """
    return group_incidents(read_table(spark, data_dir, "crawl_log"))


def count_hourly_calls(responses: DataFrame) -> DataFrame:
    """Count distinct and failed calls per feed and ``hour``, and set ``up`` if any succeeded."""
    call_columns = ("response_id", *FEED_KEYS, "requested_at")
    return (
        classify_payloads(
            responses.selectExpr(*call_columns, "size(errors) AS errors", "body")
        )
        .select(
            "response_id",
            *FEED_KEYS,
            truncate_to_hour("requested_at").alias("hour"),
            "errors",
            "status",
        )
        .distinct()
        .groupBy(*FEED_KEYS, "hour")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(status != 'ok') AS failed"),
            F.expr("sum(errors) AS errors"),
            F.expr("bool_or(status = 'ok') AS up"),
        )
    )


def compute_daily_availability(responses: DataFrame) -> DataFrame:
    """Compute each feed's daily availability over polled hours, with call and error counts."""
    return (
        count_hourly_calls(responses)
        .groupBy(*FEED_KEYS, extract_date("hour").alias("day"))
        .agg(
            F.expr("sum(calls) AS call_count"),
            F.expr("sum(failed) AS failed_count"),
            F.expr("sum(errors) AS error_count"),
            F.expr("int(count(*)) AS hours_called"),
            F.expr("int(count_if(up)) AS hours_ok"),
            F.expr("count_if(up) / count(*) AS availability"),
        )
    )


@job
def feed_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plant feed's daily availability, with call and retry counts.

    An hour is available if any of its calls returned items, including a successful rerun. Hours
    with no calls do not count against a feed.
    """
    return compute_daily_availability(read_table(spark, data_dir, "plant_responses"))


def find_feed_outages(responses: DataFrame) -> DataFrame:
    """Return each feed's runs of consecutive hours in which it was polled and every call failed."""
    feed_window = Window.partitionBy(*FEED_KEYS).orderBy("hour")
    up_hour = F.when(F.col("up"), F.col("hour"))
    return (
        count_hourly_calls(responses)
        .withColumns(
            {
                "after_up": F.lag(up_hour)
                .over(feed_window)
                .eqNullSafe(add_hours("hour", -1)),
                "before_up": F.lead(up_hour)
                .over(feed_window)
                .eqNullSafe(add_hours("hour", 1)),
                "outage": add_hours(
                    "hour", -F.count_if(~F.col("up")).over(feed_window)
                ),
            }
        )
        .filter("NOT up")
        .groupBy(*FEED_KEYS, "outage")
        .agg(
            F.expr("min(hour) AS start_hour"),
            F.expr("max(hour) AS end_hour"),
            F.expr("count(*) AS hours_down"),
            F.expr("sum(calls) AS call_count"),
            F.expr("bool_or(after_up) AS had_fallback"),
            F.expr("bool_or(before_up) AS recovered"),
        )
        .drop("outage")
    )


@job
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed hours into outages per feed, and report whether a fallback was available.

    ``had_fallback`` is true if the feed was up in the hour before the outage, and ``recovered`` if
    it was up in the hour after. An hour with no calls ends an outage.
    """
    return find_feed_outages(read_table(spark, data_dir, "plant_responses"))
