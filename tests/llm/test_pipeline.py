"""Tests for the end-to-end pipeline, and for every report on empty input."""

import pytest

import corpus_pipeline
from plantfeed.llm import reports
from plantfeed.llm.reply_trees import as_reply_chains, format_best_branches
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows

BENCHMARK_ITEM = generate_text("benchmark item", 30)


def _write_corpus(spark, data_dir, rows, benchmark_items):
    docs = table(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": with_conflicting_columns(docs),
        "benchmark": table(spark, benchmark_items, "item_id bigint, text string"),
        "labels": table(spark, [], "doc_id bigint, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    _write_corpus(spark, data_dir, [], [])
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, tmp_path, either_join):
    # The email address is synthetic test data.
    injected_rows = [
        (101, "spam " * 80, "a"),
        (102, generate_text(0).replace("a", "A"), "c"),
        (103, f"{generate_text(103)} {BENCHMARK_ITEM}", "a"),
        (104, f"{generate_text(104)} someone@example.org", "a"),
    ]
    rows = (
        [(n, generate_text(n), "abc"[n % 3]) for n in range(30)]
        + injected_rows
        + make_edge_case_documents()
    )
    docs = _write_corpus(spark, tmp_path, rows, [(1, BENCHMARK_ITEM)])
    mixed = corpus_pipeline.run(spark, str(tmp_path), out_dir=str(tmp_path / "out"))

    remaining_ids = [row[0] for row in rows]
    for stage_name, removed_ids in {
        "quality_rules": [101, 9001, 9002, 9003, 9004, 9006],
        "near_duplicates": [102, 9007],
        "decontamination": [103],
        "personal_data": [],
    }.items():
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == docs.dtypes
        assert to_sorted_rows(stage_df.select("doc_id")) == to_sorted_rows(
            zip(remaining_ids)
        )
    redacted_text = f"{generate_text(104)} [EMAIL]"
    assert stage_df.filter("doc_id = 104").select("text", "n_chars").first() == (
        redacted_text,
        len(redacted_text),
    )
    assert set(mixed.collect()) <= set(stage_df.collect())
    assert {row[-1] for row in mixed.groupBy("doc_id", "text").count().collect()} == {
        1,
        2,
    }


@pytest.mark.parametrize(
    "report",
    [
        reports.toxicity_scores,
        reports.host_rule_verdicts,
        reports.quality_scores,
        reports.near_duplicate_groups,
        reports.benchmark_contamination,
        reports.personal_data_spans,
        reports.source_mix,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_empty_conversations_table_returns_no_rows(spark):
    empty_df = table(spark, [], "conv_id bigint, turn bigint, role string, text string")
    assert format_best_branches(as_reply_chains(empty_df)).collect() == []
