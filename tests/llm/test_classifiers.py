"""Tests for the toxicity and quality classifiers on held-out documents."""

import os
from random import Random

import numpy as np
import pytest

from plantfeed.llm import reports
from plantfeed.llm.quality_model import (
    FourierFeatures,
    extract_features,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from plantfeed.llm.toxicity import score_toxicity
from plantfeed.sources.folders import stage
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Nonsense words used as placeholders for toxic language.
_INSULTS = ["Grobnik", "zwuffel", "quaxpig!", "fyzgump"]


def _add_insults(text):
    rng, words = Random(text), text.split()
    for insult in rng.sample(_INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def _make_low_quality_text(text):
    words = text.split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 12)),
    ]
    return Random(text).choice(variants)


def _make_labelled_documents(transform, transformed_label):
    texts = [generate_text(n, 60 + n % 90) for n in range(400)]
    rows = [
        (n, text if n % 4 else transform(text), "a") for n, text in enumerate(texts)
    ]
    return rows, [
        (n, 1 - transformed_label if n % 4 else transformed_label) for n in range(400)
    ]


@pytest.mark.parametrize(
    ("score", "change", "changed_label"),
    [(score_toxicity, _add_insults, 1), (score_quality, _make_low_quality_text, 0)],
)
def test_classifies_held_out_documents_despite_edge_case_rows(
    spark, score, change, changed_label
):
    rows, labels = _make_labelled_documents(change, changed_label)
    rows += make_edge_case_documents()
    invalid_labels = [
        (None, 1),
        (301, None),
        (302, 7),
        (303, 0),
        (303, 1),
        (9001, 0),
        (9007, None),
    ]
    training_labels = table(
        spark, labels[:300] + labels[:5] + invalid_labels, LABELS_SCHEMA
    )
    scored = score(
        with_conflicting_columns(table(spark, rows)), training_labels
    ).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    scores = {row.doc_id: row.score for row in scored}
    assert sum((scores[n] >= 0.5) == label for n, label in labels[300:]) >= 98
    assert scores[9001] == scores[9002]


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_scoring_handles_empty_or_single_class_labels(spark, score):
    docs = table(spark, [(n, generate_text(n), "a") for n in range(20)])
    assert {
        row.score for row in score(docs, table(spark, [], LABELS_SCHEMA)).collect()
    } == {0.5}
    positive_labels = table(spark, [(n, 1) for n in range(10)], LABELS_SCHEMA)
    assert all(row.score > 0.9 for row in score(docs, positive_labels).collect())


@pytest.mark.parametrize(
    ("report", "column"),
    [(reports.toxicity_scores, "toxic"), (reports.quality_scores, "quality")],
)
def test_held_out_accuracy_on_realistic_corpus(spark, data_root, report, column):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        report(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    )
    assert (held_out["predicted"] == held_out[column]).groupby(
        held_out[column]
    ).mean().min() >= 0.85


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    rows, labels = _make_labelled_documents(_make_low_quality_text, 0)
    features_df = stage(extract_features(table(spark, rows)).repartition(7))
    model = fit_quality_model(
        features_df, table(spark, labels, LABELS_SCHEMA), fourier_size=32, penalty=0.5
    )
    design_matrix = model.fourier(
        np.array([row.features for row in sorted(features_df.collect())])
    )
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.5 * np.eye(33),
        design_matrix.T @ np.array(labels)[:, 1],
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_isotonic_calibration_pools_adjacent_violators():
    bins = [(0.0, 0, 2), (0.2, 3, 4), (0.4, 1, 2), (0.6, 0, 2), (0.8, 1, 1)]
    scores, probabilities = fit_isotonic_curve(bins)
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.0, 0.2, 0.6, 0.8],
        [0.0, 0.5, 0.5, 1.0],
    )
