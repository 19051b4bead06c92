"""One report per corpus operator, each taking a Spark session and a directory of tables.

Reports read ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``) and ``benchmark`` (``item_id``, ``text``), and return one row per document. Lists are
hashed so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.llm.corpus import read_corpus_table
from plantfeed.llm.decontamination import measure_contamination
from plantfeed.llm.host_rules import apply_rules
from plantfeed.llm.mixing import plan_mix, round_robin_weights, compute_document_sizes
from plantfeed.llm.personal_data import BASE_KINDS, LEARNED_KIND, find_personal_data
from plantfeed.llm.quality_model import score_quality
from plantfeed.llm.simhash import group_near_duplicates
from plantfeed.llm.token_counts import count_tokens
from plantfeed.llm.toxicity import score_toxicity

TOKENIZER_MODEL = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is toxic.

    ``predicted`` is 1 for scores of at least 0.5. About 20% of documents are ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        score_toxicity(docs, _training_labels(spark, data_dir, "toxic")), 0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is high quality.

    ``predicted`` is 1 for scores of at least 0.3. About 20% of documents are ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predictions(
        score_quality(docs, _training_labels(spark, data_dir, "quality")), 0.3
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality rule metrics and whether it and its source pass the filter."""
    return apply_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the minimum id and size of its group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Report byte and token counts, using ``TOKENIZER_MODEL`` in $TOKENIZER_DIR by default."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, and its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(LEARNED_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes under :func:`plan_standard_mix`."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus with round-robin weights 5, 2, 1 and at most two epochs."""
    weighting = round_robin_weights([5, 2, 1])
    return plan_mix(
        compute_document_sizes(docs), weighting, budget_share=1.5, max_epochs=2
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )
