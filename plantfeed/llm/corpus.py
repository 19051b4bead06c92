"""Helpers for reading documents, cleaning labels and joining decisions back to document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.llm.joins import broadcast_if_small
from plantfeed.session import overriding
from plantfeed.sources.folders import stage

_TEXT_BYTES_PER_BATCH = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table at ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Build ``doc_key``, a non-null struct of the document id and a hash of its text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest")).alias(
        "doc_key"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, so Python splits and lowercases it by ASCII rules only."""
    return text_or_empty().cast("binary").alias("text")


def stage_text_results(df: DataFrame) -> DataFrame:
    """Stage Python text-processing results, capping the Arrow batch size to limit worker memory."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with overriding(df.sparkSession, config_key, _TEXT_BYTES_PER_BATCH):
        return stage(df)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary and conflicting labels."""
    return (
        labels.selectExpr("doc_id", "try_cast(label AS int) AS given")
        .filter("doc_id IS NOT NULL AND given IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("greatest"))
        .filter("label = greatest")
        .drop("greatest")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to materialized ``decisions`` on ``doc_key``.

    The original columns are nested in a ``document`` struct to avoid name collisions.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("document"))
    return keyed_docs.join(broadcast_if_small(decisions), "doc_key", how)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``exclusions`` table on ``doc_key``."""
    return join_decisions(docs, exclusions.select("doc_key"), "left_anti").select(
        "document.*"
    )


def deduplicate_documents(joined_docs: DataFrame) -> DataFrame:
    """Deterministically deduplicate the output of :func:`join_decisions` by ``doc_key``."""
    canonical_row = F.min_by(F.struct("*"), F.to_json("document")).alias("chosen")
    return joined_docs.groupBy("doc_key").agg(canonical_row).select("chosen.*")
