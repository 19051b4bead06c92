"""Audit log of crawl failures, stored as both a table and text log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.log_lines import (
    COPYING,
    REQUESTING,
    SAVING,
    line_columns,
    line_head,
    replace_line_breaks,
    split_line,
    without_service_key,
)
from plantfeed.functions.paths import snapshot_path
from plantfeed.functions.times import extract_date, month_key
from plantfeed.operators.row_work import with_columns_once
from plantfeed.sources.csv_snapshots import ENCODING
from plantfeed.sources.folders import ScratchFolder, create_writer
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import PLANT_SOURCE, RESPONSE_KEY

_SCHEMA = (
    "source string, response_id bigint, stage string, logged_at timestamp_ntz, kind string, "
    "plant string, cause string, line_head string, message string, month string"
)
_RECORD_KEY = [*RESPONSE_KEY, "stage"]

_STAGES_EXPR = f"""
    CASE WHEN cause = 'unencodable' THEN array('{SAVING}')
         WHEN source = '{PLANT_SOURCE}' THEN array('{REQUESTING}', '{COPYING}')
         ELSE array('{REQUESTING}') END"""
_FAILURE_MESSAGE_EXPR = f"""
    CASE cause
      WHEN 'fetch_error' THEN 'No answer: ' || coalesce(try_element_at(errors, -1), 'no details')
      WHEN 'malformed' THEN 'Bad XML: ' || problem
      WHEN 'empty' THEN 'No items: the answer is XML but holds none'
      ELSE 'Not stored: the items hold text outside {ENCODING}' END"""
_FALLBACK_MESSAGE_EXPR = """
    CASE outcome
      WHEN 'carried' THEN 'Fallback used: the snapshot of ' || string(origin_hour)
      WHEN 'lost' THEN 'Fallback failed: no snapshot of the hour before could be copied'
      WHEN 'unsaved' THEN 'Fallback not tried: the hour had a good answer'
      ELSE 'Fallback not needed: the hour has a snapshot of its own' END"""


def build_audit_records(payloads_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Build one audit record per response and failed stage. Successful responses produce none.

    A failed plant response also gets a record of the fallback outcome for its hour. Each message
    is a single line prefixed with its cause, with the service key redacted.
    """
    failures_df = (
        payloads_df.filter("status != 'ok' OR NOT encodable")
        .selectExpr("*", "if(status = 'ok', 'unencodable', status) AS cause")
        .select(
            *RESPONSE_KEY,
            F.expr("requested_at AS logged_at"),
            F.expr("if(plant IS NULL, NULL, kind) AS kind"),
            "plant",
            "cause",
            replace_line_breaks(
                without_service_key(F.expr(_FAILURE_MESSAGE_EXPR))
            ).alias("failure"),
            snapshot_path("requested_at").alias("file_path"),
        )
        .distinct()
    )
    return (
        failures_df.join(
            outcomes_df.select("file_path", "outcome", "origin_hour"), "file_path"
        )
        .selectExpr("*", f"explode({_STAGES_EXPR}) AS stage")
        .select(
            *_RECORD_KEY,
            "logged_at",
            "kind",
            "plant",
            "cause",
            line_head().alias("line_head"),
            F.expr(
                f"if(stage = '{COPYING}', {_FALLBACK_MESSAGE_EXPR}, failure) AS message"
            ),
        )
    )


def build_failed_write_records(outcomes_df: DataFrame) -> DataFrame:
    """Build one record per hour with a write ``error``, in :func:`build_audit_records` format."""
    return (
        outcomes_df.filter("error IS NOT NULL")
        .selectExpr(
            "source",
            "if(outcome = 'unsaved', response_id, last_id) AS response_id",
            f"'{SAVING}' AS stage",
            "called_at AS logged_at",
            "if(plant IS NULL, NULL, kind) AS kind",
            "plant",
            "'write_error' AS cause",
            "'Not stored: ' || error AS message",
        )
        .withColumn("line_head", line_head())
        .withColumn(
            "message", replace_line_breaks(without_service_key(F.col("message")))
        )
    )


class AuditLog:
    """An append-only table at ``{root}/audit``, mirrored as text logs at ``{root}/log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(spark, f"{root}/audit", _SCHEMA, "month")
        self.lines_path = f"{root}/log"

    def read(self) -> DataFrame:
        """Read all audit records."""
        return self.table.read().drop("month")

    def append(self, records_df: DataFrame) -> None:
        """Append records from :func:`build_audit_records`, skipping any already in the table.

        Text logs for the affected days are then regenerated from the table. This is idempotent:
        rerunning after an interruption at any point leaves one copy of each record in both outputs.
        """
        with ScratchFolder(self.table.spark) as scratch:
            new_df = scratch.stage(
                records_df.withColumn("month", month_key("logged_at"))
            )
            days = collect_partition_values(new_df, extract_date("logged_at"))
            months = {day[:7] for day in days}
            if self.table.exists():
                existing_df = self.table.read(months)
                new_df = scratch.stage(
                    new_df.join(existing_df, [*_RECORD_KEY, "cause"], "left_anti")
                )
            self.table.append(new_df)
        lines_df = (
            self.table.read(months)
            .select(
                F.expr("concat_ws(' ', line_head, message)"),
                extract_date("logged_at").alias("day"),
            )
            .filter(F.col("day").cast("string").isin(days))
        )
        writer = (
            create_writer(lines_df)
            .partitionBy("day")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").text(self.lines_path)


def parse_log(log_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``well_formed`` flag and six fields, null for malformed lines."""
    parts_df = with_columns_once(log_df, {"parts": split_line(F.col("line_text"))})
    columns = line_columns(F.col("parts"))
    return with_columns_once(parts_df, columns).selectExpr(
        *log_df.columns,
        "logged_at IS NOT NULL AS well_formed",
        *(f"if(logged_at IS NULL, NULL, {name}) AS {name}" for name in columns),
    )


def extract_logged_failures(log_df: DataFrame) -> DataFrame:
    """Return ``source``, ``logged_at``, ``kind``, ``plant`` and ``message`` per failed request.

    These columns fully determine the log line, so identical rows come from duplicate lines.
    """
    candidates_df = log_df.filter(F.col("line_text").contains(f"] [{REQUESTING}] "))
    failures_df = parse_log(candidates_df).filter(F.col("stage") == REQUESTING)
    return failures_df.select("source", "logged_at", "kind", "plant", "message")
