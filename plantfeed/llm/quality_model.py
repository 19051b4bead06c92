"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import stage_text_results, clean_labels
from plantfeed.llm.text_statistics import compute_text_statistics
from plantfeed.sources.folders import ScratchFolder

_FEATURES = (
    "log1p(n_words)",
    "log1p(word_chars / greatest(n_words, 1))",
    "n_distinct_words / greatest(n_words, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_lines / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "sqrt(n_capitals / greatest(word_chars, 1))",
    "sqrt(n_digits / greatest(word_chars, 1))",
    "sqrt(n_pauses / greatest(word_chars, 1))",
    "sqrt(n_exclamations / greatest(word_chars, 1))",
)
# Prevents scaling from amplifying features with near-zero variance in the labelled documents.
_MIN_STDDEV = 0.05
# Number of calibration histogram bins between the ridge regression targets, 0 and 1.
_CALIBRATION_BINS = 1024


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_components: int, seed: int
    ) -> FourierFeatures:
        """Sample ``n_components`` features for a kernel with per-dimension ``length_scales``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_components)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_components))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        cosines = np.cos(features @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with an isotonic curve mapping scores to probabilities."""

    fourier: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``ridge_score`` for each row.

        ``features_df`` is the output of :func:`extract_features`.
        """
        ridge_udf = _make_arrow_udf(
            lambda features: self.fourier(_to_feature_matrix(features)) @ self.weights
        )
        calibrate_udf = _make_arrow_udf(
            lambda scores: np.interp(
                scores.to_numpy(), self.ridge_scores, self.probabilities
            )
        )
        return features_df.withColumn("ridge_score", ridge_udf("features")).select(
            "doc_id", calibrate_udf("ridge_score").alias("score"), "ridge_score"
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 for good) and score every row of ``docs``.

    Scores depend only on the text, so duplicates and identical texts score the same. A null or
    empty text is scored with all statistics set to 0. With no usable labels, every score is 0.5.
    """
    features_df = stage_text_results(extract_features(docs))
    return fit_quality_model(features_df, labels).score(features_df)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the model's input ``features`` for each row of ``docs``."""
    return compute_text_statistics(docs).selectExpr(
        "doc_key.doc_id", f"array({', '.join(_FEATURES)}) AS features"
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    fourier_size: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on all labelled rows of ``features_df``; ``bandwidth`` is in standard deviations.

    Only aggregates are collected to the driver: the normal equations, whose size is set by
    ``fourier_size``, and a histogram of scores. Calibration uses each row's leave-one-out score,
    which has a closed form for ridge regression, so no holdout set is needed.
    """
    with ScratchFolder(features_df.sparkSession) as scratch:
        examples = scratch.stage(
            features_df.join(clean_labels(labels), "doc_id").drop("doc_id")
        )
        stddevs = examples.agg(
            *(
                F.greatest(F.stddev_pop(F.col("features")[i]), F.lit(_MIN_STDDEV))
                for i in range(len(_FEATURES))
            )
        ).first()
        fourier = FourierFeatures.draw(
            bandwidth * np.array(stddevs), fourier_size, seed
        )
        gram, moments = _normal_equations(examples, fourier)
        inverse = np.linalg.pinv(gram + penalty * np.eye(len(gram)), hermitian=True)
        weights = inverse @ moments

        def predict_leave_one_out(features: pa.Array, label: pa.Array) -> np.ndarray:
            design_matrix = fourier(_to_feature_matrix(features))
            leverage = np.sum((design_matrix @ inverse) * design_matrix, axis=1)
            return (design_matrix @ weights - leverage * label.to_numpy()) / (
                1 - leverage
            )

        histogram = (
            examples.withColumn(
                "score", _make_arrow_udf(predict_leave_one_out)("features", "label")
            )
            .groupBy(F.expr(f"width_bucket(score, 0, 1, {_CALIBRATION_BINS}) AS step"))
            .agg(F.sum("label"), F.count("*"))
            .collect()
        )
    bins = [
        ((bucket - 0.5) / _CALIBRATION_BINS, positives, count)
        for bucket, positives, count in histogram
    ]
    return QualityModel(fourier, weights, *fit_isotonic_curve(sorted(bins)))


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the isotonic regression knots for sorted (score, positive count, row count) bins.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    blocks: list[tuple[float, float, int, int]] = []
    for score, positives, count in bins:
        min_score = score
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            min_score, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((min_score, score, positives, count))
    knots = {
        edge: positives / count for *edges, positives, count in blocks for edge in edges
    } or {0.0: 0.5}
    return np.array(list(knots)), np.array(list(knots.values()))


def _normal_equations(
    examples: DataFrame, fourier: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute Z'Z and Z'y per partition, then sum the partial results grouped by equation."""
    n_equations = len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_equations, n_equations + 1))
        for batch in batches:
            design_matrix = fourier(_to_feature_matrix(batch["features"]))
            total += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        yield pa.record_batch(
            {"equation": np.arange(n_equations), "terms": list(total)}
        )

    equations = np.zeros((n_equations, n_equations + 1))
    for equation, terms in (
        examples.mapInArrow(sum_partition, "equation bigint, terms array<double>")
        .groupBy("equation")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("terms"))))
        .collect()
    ):
        equations[equation] = terms
    return equations[:, :-1], equations[:, -1]


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), len(_FEATURES))


def _make_arrow_udf(func: Callable[..., np.ndarray]) -> Callable[..., Column]:
    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns))

    return F.arrow_udf(process_batch, "double")
