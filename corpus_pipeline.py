"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory, and
returns a DataFrame with the same columns. See ``plantfeed.llm`` for null and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantfeed.llm.corpus import read_corpus_table
from plantfeed.llm.decontamination import drop_contaminated
from plantfeed.llm.host_rules import drop_rejected
from plantfeed.llm.mixing import apply_mix_plan
from plantfeed.llm.personal_data import redact
from plantfeed.llm.reports import plan_standard_mix
from plantfeed.llm.simhash import drop_near_duplicates
from plantfeed.sources.folders import freeing_scratch, resolve_output_folder, save


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and those from low-quality sources."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from ``benchmark``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL] and update ``n_chars``, keeping all rows."""
    return redact(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix plan."""
    return apply_mix_plan(docs, plan_standard_mix(docs))


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written as Parquet to a new directory named after the stage, under
    ``out_dir`` (scratch space by default), and read back by the next stage. A stage's intermediate
    data is cleaned up once its output is written.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in PIPELINE_STAGES:
        with freeing_scratch():
            docs = save(apply_stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs
