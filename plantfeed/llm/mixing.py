"""Mix sources to target weights using full epochs followed by Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import (
    join_decisions,
    deduplicate_documents,
    stage_text_results,
)
from plantfeed.llm.joins import aggregate_preceding_rows, salted_join
from plantfeed.llm.text_statistics import compute_text_statistics
from plantfeed.sources.folders import stage

# Adds the column ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# 1 for plain prose, lower for repetition and symbols. The floor keeps every text eligible.
_PROSE_QUALITY = (
    "greatest(0.05, (n_words - n_repeat_words) / greatest(n_words + n_symbols, 1))"
)


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source each get ``default_weight``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit(list(weights.values())).cast("array<double>"),
    )
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(default_weight)
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.selectExpr("*", "source IS NULL AS is_null", "1L AS one")
        ranked = aggregate_preceding_rows(
            flagged, [], ["is_null", "source"], F.sum, "one", "place"
        )
        index = (F.coalesce("place", F.lit(0)) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(weights)), index).alias("weight")
        )

    return assign_weights


def compute_document_sizes(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Return ``doc_key``, ``source``, ``size`` in words, ``quality`` and ``n_rows`` per document.

    ``quality`` defaults to the fraction of plain prose in the text. A null text has size 0.
    Duplicates are merged into one document with their minimum source and maximum quality.
    """
    quality_cols = [] if quality is None else [quality.cast("double").alias("quality")]
    text_stats = compute_text_statistics(
        docs, F.col("source").cast("string"), *quality_cols
    )
    return text_stats.groupBy("doc_key").agg(
        F.min("source").alias("source"),
        F.max("n_words").alias("size"),
        F.max("quality" if quality_cols else F.expr(_PROSE_QUALITY)).alias("quality"),
        F.count("*").alias("n_rows"),
    )


def plan_mix(
    doc_sizes: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count from the output of :func:`compute_document_sizes`.

    A budget of ``budget_share`` times the corpus size is split among the sources by weight. Each
    source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the others. A source first contributes as many full epochs as fit. To fill the
    remainder, its documents get exponential sampling keys with their quality as the rate, and are
    selected in ascending key order while that brings the source closer to its target. It therefore
    misses the target by at most half a document.

    The result adds ``doc_id``, ``source_size``, ``target``, ``copies`` and ``taken`` (the total
    size of the copies). Keys are hash-based, so sampling is deterministic. Documents without a
    positive quality sort last, ordered by their uniform draw. The null source is treated like any
    other, and a source of size 0 has a target of 0.
    """
    doc_sizes = stage_text_results(doc_sizes)
    source_sizes = stage(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_budget(stage(weighting(source_sizes)), budget_share, max_epochs)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_key"), 12) + 0.5
    ) / 2.0**52
    rate = F.nanvl("quality", F.lit(0.0))
    sort_keys = {
        "key": F.when(rate > 0, -F.log(uniform) / rate).otherwise(inf),
        "draw": uniform,
    }
    keyed_docs = stage(
        salted_join(doc_sizes, targets, "source", spread_by="doc_key").withColumns(
            sort_keys
        )
    )
    running_totals = aggregate_preceding_rows(
        keyed_docs, ["source"], [*sort_keys, "doc_key"], F.sum, "size", "ahead"
    )

    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.coalesce("ahead", F.lit(0)) + F.col("size") / 2 < remainder
    return (
        running_totals.withColumn("copies", epochs + is_sampled.cast("bigint"))
        .drop("ahead", *sort_keys)
        .selectExpr("doc_key.doc_id", "*", "copies * size AS taken")
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialized ``sources`` table that has ``source_size`` and ``weight``.

    Uses water-filling: every source gets the same budget per unit of weight, up to its cap. That
    amount is increased, with one small aggregation per iteration, until no more sources are capped.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = size * float(max_epochs)
    unit_budget = 0.0
    while True:
        is_capped = weight * unit_budget >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_unit_budget = (
            (budget_share * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_unit_budget <= unit_budget:
            return sources.withColumn("target", F.least(cap, weight * unit_budget))
        unit_budget = next_unit_budget


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document in ``docs`` unchanged, repeated as many times as ``plan`` specifies."""
    selected = stage(plan.filter("copies > 0").select("doc_key", "copies", "n_rows"))
    unique, duplicated = (
        selected.filter(f"n_rows {condition}").drop("n_rows")
        for condition in ("= 1", "> 1")
    )
    selected_docs = join_decisions(docs, unique, "inner")
    if not duplicated.isEmpty():
        selected_docs = selected_docs.union(
            deduplicate_documents(join_decisions(docs, duplicated, "inner"))
        )
    return selected_docs.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )
