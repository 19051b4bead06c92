"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from plantfeed.kinds import KINDS, RADIATION
from plantfeed.operators.curation import assign_batch_row_ids
from plantfeed.operators.hours import HourRange
from plantfeed.operators.lookup import lookup
from plantfeed.operators.readings import readings
from plantfeed.sources.folders import ScratchFolder
from plantfeed.sources.tables import read_raw, read_table
from tests.support.expected import JOBS
from tests.support.tables import at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "preview_batches",
        "carry_forward",
        "request_table",
        "batch_completeness",
        "plant_hour_overview",
        "unit_outages",
        "radiation_alerts",
        "radiation_with_rain",
        "temperature_forecast",
    ],
)
def test_jobs_run_in_jvm_with_equi_joins_only(spark, fleet_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, fleet_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_hour_filter_is_pushed_down_to_every_raw_scan(spark, fleet_dir, plan_of):
    plan = plan_of(
        JOBS["preview_batches"](spark, fleet_dir, hours=HourRange(at(0), at(0)))
    )
    pushed_filters = re.findall(r"raw_\w+\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) >= 6
    assert all(
        "GreaterThanOrEqual(snapshot_hour" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "unused"),
    [("radiation_alerts", "label"), ("request_table", "body")],
)
def test_unused_wide_columns_are_pruned(spark, fleet_dir, plan_of, name, unused):
    schemas = re.findall("ReadSchema: (.*)", plan_of(JOBS[name](spark, fleet_dir)))
    assert schemas and not any(unused in schema for schema in schemas)


def test_readings_are_parsed_once_and_deduplicated_before_single_shuffle(
    spark, fleet_dir, plan_of
):
    plan = plan_of(readings(read_raw(spark, fleet_dir, RADIATION)))
    plan_nodes = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)", plan, re.MULTILINE)
    assert plan_nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert plan.count("RLIKE(time_text") == 1


@pytest.mark.parametrize("name", ["sensor_daily_stats", "xml_items"])
def test_shuffle_keys_are_independent_of_input_size(spark, data_root, plan_of, name):
    def get_shuffle_keys(scale):
        plan = re.sub(r"#\d+L?", "", plan_of(JOBS[name](spark, f"{data_root}/{scale}")))
        return re.findall(r"hashpartitioning\((.*?), \d+\)", plan)

    keys = get_shuffle_keys("sf0.001")
    assert keys == get_shuffle_keys("sf0.1")
    assert keys and not any("body" in key for key in keys)


def test_kind_filter_prunes_partitions_and_reuses_stored_offsets(
    spark, fleet_dir, plan_of
):
    raw_df = read_raw(spark, fleet_dir, *KINDS)
    plants_df = read_table(spark, fleet_dir, "plants")
    with ScratchFolder(spark) as scratch:
        plan = plan_of(
            assign_batch_row_ids(raw_df, plants_df, KINDS, scratch).filter(
                "kind = 'air'"
            )
        )
    assert re.search(r"PartitionFilters: .*= air", plan)
    assert not re.search("Aggregate|Window|hashpartitioning", plan)


def test_lookup_splits_skewed_key_unlike_plain_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "id"
    )
    means_df = df.groupBy("key").avg("id").toDF("key", "mean")

    for joined_df, expect_split in [
        (lookup(df, means_df, ["key"]), True),
        (df.join(means_df, "key"), False),
    ]:
        above_mean_df = joined_df.filter("id >= mean").groupBy("key").count()
        assert len(above_mean_df.collect()) == 3001
        assert ("skew=true" in plan_of(above_mean_df)) == expect_split


def test_hour_key_is_not_formatted_per_row(spark, awkward_dir, plan_of):
    raw_df = read_raw(spark, awkward_dir, RADIATION)
    plants_df = read_table(spark, awkward_dir, "plants")
    with ScratchFolder(spark) as scratch:
        hours_df = assign_batch_row_ids(raw_df, plants_df, [RADIATION], scratch).select(
            "snapshot_hour", "hour"
        )
        assert "translate" not in plan_of(hours_df)
        hour_keys = hours_df.distinct().collect()
    assert hour_keys and all(key == f"{hour:%Y-%m-%d_%H}" for hour, key in hour_keys)
