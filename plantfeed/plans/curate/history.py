"""Incrementally merge snapshots into the reading and label history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.times import time_literal
from plantfeed.jobs import job
from plantfeed.kinds import NUMERIC_KINDS, RADIATION, SENSOR_KEYS, Kind
from plantfeed.operators.hours import HourRange, select_hours, split_into_loads
from plantfeed.operators.readings import (
    last_per_key,
    parse_sensor_readings,
    unvalidated_day,
)
from plantfeed.operators.row_work import bounded_tasks
from plantfeed.sources.folders import resolve_output_folder
from plantfeed.sources.partitioned_table import (
    PartitionedTable,
    collect_partition_values,
)
from plantfeed.sources.tables import read_raw

_READING_HISTORY_SCHEMA = (
    "plant string, name_eng string, time timestamp_ntz, value double, label string, "
    "first_snapshot_hour timestamp_ntz, last_snapshot_hour timestamp_ntz, last_row_pos bigint, "
    "day date"
)
_LABEL_HISTORY_SCHEMA = (
    "plant string, name_eng string, version int, label string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean, kind string"
)


class ReadingHistory:
    """Table of the latest published value and label per sensor and timestamp, for one kind."""

    def __init__(self, spark: SparkSession, root: str, kind: Kind = RADIATION):
        path = f"{root}/reading_history/{kind.name}"
        self.table = PartitionedTable(spark, path, _READING_HISTORY_SCHEMA, "day")

    def read(self) -> DataFrame:
        """Return the history, with the first and last snapshot hour of each reading."""
        return self.table.read().drop("last_row_pos", "day")

    def upsert(self, raw: DataFrame) -> None:
        """Upsert the readings in ``raw``, rewriting only the affected day partitions.

        Each row stores the snapshot hour and row position of its value, so loads are idempotent and
        can run in any order without an older snapshot overwriting a newer one.
        """
        updates = parse_sensor_readings(raw).selectExpr(
            "*",
            "snapshot_hour AS first_snapshot_hour",
            "snapshot_hour AS last_snapshot_hour",
            "row_pos AS last_row_pos",
        )
        latest_reading = (
            "max(struct(last_snapshot_hour, last_row_pos, value, label)) AS newest"
        )
        days = collect_partition_values(raw, unvalidated_day())

        def merge_readings() -> DataFrame:
            stored = self.table.read(days)
            return (
                stored.union(updates.select(stored.columns))
                .groupBy("day", "plant", "name_eng", "time")
                .agg(
                    F.expr(latest_reading),
                    F.expr("min(first_snapshot_hour) AS first_snapshot_hour"),
                )
                .select("*", "newest.*")
            )

        self.table.update(merge_readings)


@job
def upsert_reading_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    kind: Kind = RADIATION,
    landed: HourRange | None = None,
    loads: int = 3,
) -> DataFrame:
    """Upsert raw snapshots into the reading history in arrival order.

    Rows that arrived in the ``landed`` range (default: all) are processed in ``loads`` increments.
    """
    history = ReadingHistory(spark, resolve_output_folder(spark, out_dir), kind)
    raw = select_hours(read_raw(spark, data_dir, kind), landed, "landed_at")
    with bounded_tasks(raw):
        for load in split_into_loads(raw, "landed_at", loads):
            history.upsert(load)
    return history.read()


class LabelHistory:
    """Sensor label history, stored as a type 2 slowly changing dimension (SCD)."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark, f"{root}/label_history", _LABEL_HISTORY_SCHEMA, "kind"
        )

    def read(self) -> DataFrame:
        """Return one row per label version, valid until the sensor's next version."""
        return self.table.read().selectExpr("kind", "* EXCEPT (kind)")

    def merge(self, raw: DataFrame, since: datetime) -> None:
        """Rebuild the history from ``since`` onward using ``raw``, closing superseded versions.

        Versions that started earlier are retained, and earlier snapshots are not read. To include a
        late-arriving snapshot, merge again from its hour.
        """
        start = time_literal(since)
        observed_labels = (
            raw.filter(F.col("snapshot_hour") >= start)
            .dropna(subset=["name_eng", "label"])
            .selectExpr(
                "*", "snapshot_hour AS valid_from", "date(snapshot_hour) AS day"
            )
            .transform(last_per_key, [*SENSOR_KEYS, "day", "valid_from"], ["row_pos"])
            .transform(_find_label_changes, *SENSOR_KEYS, "day")
            .select(*SENSOR_KEYS, "valid_from", "label")
        )
        sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("valid_from")

        def build_versions() -> DataFrame:
            prior_versions = (
                self.table.read()
                .filter(F.col("valid_from") < start)
                .select(observed_labels.columns)
            )
            return (
                _find_label_changes(prior_versions.union(observed_labels), *SENSOR_KEYS)
                .withColumn("version", F.row_number().over(sensor_window))
                .withColumn("valid_to", F.lead("valid_from").over(sensor_window))
                .selectExpr("*", "valid_to IS NULL AS is_current")
            )

        self.table.update(build_versions)


def _find_label_changes(sightings: DataFrame, *within: str) -> DataFrame:
    """Return the rows whose label differs from the previous row in the same ``within`` partition.

    Expects at most one row per sensor and hour.
    """
    previous_label = F.lag("label").over(
        Window.partitionBy(*within).orderBy("valid_from")
    )
    return sightings.withColumn("before", previous_label).filter(
        "label IS DISTINCT FROM before"
    )


@job
def sensor_label_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    since: datetime | None = None,
    loads: int = 2,
) -> DataFrame:
    """Merge snapshots from ``since`` onward (default: all) into the sensor label history.

    Snapshots are processed in ``loads`` time ranges of equal length, oldest first.
    """
    history = LabelHistory(spark, resolve_output_folder(spark, out_dir))
    raw = read_raw(spark, data_dir, *NUMERIC_KINDS)
    with bounded_tasks(raw):
        raw_range = HourRange.spanning(raw)
        for load_range in HourRange(since or raw_range.first, raw_range.last).split(
            loads
        ):
            history.merge(select_hours(raw, load_range), load_range.first)
    return history.read()
