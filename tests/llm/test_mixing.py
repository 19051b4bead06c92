"""Tests for source mix targets, epoch limits and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantfeed.llm.mixing import (
    named_weights,
    plan_mix,
    compute_document_sizes,
    apply_mix_plan,
)
from plantfeed.llm.reports import plan_standard_mix
from plantfeed.sources.folders import stage
from tests.llm.brute_force import compute_mix_targets
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark):
    counts = {"a": 30, "B": 900, "c": 500, "d10": 40, "d9": 1500, "🙂": 300, "￮": 700}
    rows = [
        (n, generate_text(n, 5 + n % 60), s)
        for n, s in enumerate(Counter(counts).elements())
    ]
    rows += [*make_edge_case_documents(), (8000, None, "empty")]
    docs = with_conflicting_columns(table(spark, rows))
    plan = stage(plan_standard_mix(docs))
    plan_rows = plan.collect()
    assert len(plan_rows) == len(set(rows))

    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += len((text or "").encode().split())
    for source, target in compute_mix_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(2, min(copies) + 1)

    mixed = apply_mix_plan(docs, plan)
    assert mixed.dtypes == docs.dtypes
    expected_ids = [row.doc_id for row in plan_rows for _ in range(row.copies)]
    assert_same_rows(mixed.select("doc_id"), zip(expected_ids))
    assert_same_rows(
        plan_standard_mix(docs.repartition(5)).drop("doc_key"), plan.drop("doc_key")
    )


def test_sampling_is_weighted_by_document_quality(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "if(id % 4 = 3, NULL, 'web') AS source"
    )
    quality = F.expr("array(1D, 2D, double('NaN'), 1D)[int(doc_id % 4)]")
    # When documents with quality 1 are sampled at 50%, those with quality 2 are sampled at 75%.
    budget_share = (0.5 + 0.75) / 4
    plan = plan_mix(
        compute_document_sizes(docs, quality),
        named_weights({"web": 1}),
        budget_share=budget_share,
    )
    sampling_rates = dict(plan.groupBy(F.expr("doc_id % 4")).avg("copies").collect())
    assert sampling_rates == pytest.approx({0: 0.5, 1: 0.75, 2: 0, 3: 0}, abs=0.02)
