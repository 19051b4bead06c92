"""Tests comparing skew-safe joins, running aggregates and span expressions with plain Python."""

import operator
import re
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from plantfeed.llm import joins
from plantfeed.llm.spans import find_spans, prefix_scan, span_texts
from plantfeed.session import overriding
from tests.llm.support import table


def test_salted_join_spreads_skewed_null_key_across_partitions(finely_split):
    df = finely_split.range(9000).selectExpr("id", "if(id % 3 = 0, id, NULL) AS key")
    lookup_df = df.selectExpr("key", "coalesce(string(key), 'none') AS name").distinct()
    joined = joins.salted_join(df, lookup_df.where("name != '3'"), "key", "id")
    result = joined.withColumn("task", F.spark_partition_id()).toPandas()
    expected = {n: "none" if n % 3 else str(n) for n in range(9000)} | {3: "missing"}
    assert dict(zip(result["id"], result["name"].fillna("missing"))) == expected
    assert len(result) == 9000 and result["task"].value_counts().max() < 1500


def test_running_sums_carry_across_range_partitions(finely_split):
    df = finely_split.range(3000).selectExpr(
        "id", "if(id % 10 = 0, 'small', NULL) AS part"
    )
    result = joins.aggregate_preceding_rows(
        df, ["part"], ["id"], F.sum, "id", "ahead"
    ).collect()
    assert len(result) == 3000
    for part in ("small", None):
        ids, sums = zip(
            *sorted((row.id, row.ahead) for row in result if row.part == part)
        )
        assert list(sums) == [None, *accumulate(ids[:-1])]


def test_table_above_threshold_is_not_broadcast(spark):
    small, large = spark.range(5), spark.range(50)
    with overriding(spark, joins.BROADCAST_SETTING, 100):
        assert joins.broadcast_if_small(small) is not small
        assert joins.broadcast_if_small(large) is large


def test_prefix_scan_carries_across_block_boundaries(spark):
    arrays = [
        Random(size).choices(range(99), k=size) for size in (0, 1, 511, 512, 513, 1500)
    ]
    df = table(spark, zip(arrays), "values array<int>")
    scans = (
        prefix_scan(F.col("values"), combine) for combine in (operator.add, F.greatest)
    )
    for values, sums, maxima in df.select("values", *scans).collect():
        assert sums == list(accumulate(values, initial=0))
        assert maxima == list(accumulate(values, max, initial=0))


def test_span_offsets_use_code_points(spark):
    texts = [
        "",
        "none",
        "12",
        "".join(Random(1).choices("🙂é\n123", k=5000)),
        "7" * 1024,
    ]
    result = table(spark, zip(texts), "text string").withColumn(
        "spans", find_spans(F.col("text"), "[0-9]+")
    )
    for text, spans, substrings in result.select(
        "*", span_texts(F.col("text"), F.col("spans"))
    ).collect():
        assert spans == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]
        assert substrings == [span.value for span in spans]
