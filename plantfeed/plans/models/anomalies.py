"""Detect anomalous hours relative to each plant's baseline."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.functions.values import grade_rank
from plantfeed.jobs import job
from plantfeed.kinds import KINDS
from plantfeed.plans.analysis.fleet import hourly_overview
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

# Hourly plant features and their minimum scales. Each minimum is roughly the sensor resolution, so
# a one-step change in an otherwise constant feature is not flagged as an anomaly.
FEATURES = {
    "reactor_pct": 0.5,
    "air_temp": 0.5,
    "wind_speed": 0.3,
    "stability": 0.5,
    "max_dose_rate": 0.002,
    "discharge_temp": 0.2,
    "effluent_ph": 0.1,
}
MIN_TRAINING_HOURS = 24

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Z-scores are clipped to this magnitude during training, so that outliers do not skew the baseline.
_TRAINING_DEVIATION_CAP = 3
# Shrink correlations towards zero by this fraction to keep the matrix well-conditioned.
_SHRINKAGE = 0.1

_SCORED_HOUR_COLUMNS = ("plant", "hour", "hours_seen")
_DISTANCES_SCHEMA = (
    "plant string, hour timestamp_ntz, hours_seen bigint, feature_count int, main_feature string, "
    "squared double"
)


def score_hours(overview: DataFrame, min_hours: int = MIN_TRAINING_HOURS) -> DataFrame:
    """Score each row of an hourly overview by its distance from the plant's baseline.

    Each plant's model consists of a median and robust scale per feature plus a correlation matrix,
    all computed with aggregations. Scoring uses the Mahalanobis distance over the hour's non-null
    features, so it also detects unusual combinations of individually normal values. ``score``
    converts the distance to a z-score, making hours with different ``feature_count`` comparable.
    ``main_feature`` is the top contributor, and ``rank`` 1 is the plant's most anomalous hour. All
    three are null for hours with no features and for plants with fewer than ``min_hours`` hours.
    """
    hourly_features = stage(
        overview.withColumn("stability", grade_rank(F.col("max_grade")))
    )
    z_scores = _compute_robust_z_scores(hourly_features)
    distances = (
        z_scores.join(_compute_correlations(z_scores), "plant")
        .select(
            *_SCORED_HOUR_COLUMNS,
            F.array(*FEATURES).alias("deviations"),
            "correlations",
        )
        .mapInArrow(_compute_mahalanobis_distances, _DISTANCES_SCHEMA)
    )
    # Wilson-Hilferty normal approximation of the chi-squared distribution.
    variance = "(2 / (9 * feature_count))"
    score = f"(cbrt(squared / feature_count) - 1 + {variance}) / sqrt({variance})"
    is_scorable = f"feature_count > 0 AND hours_seen >= {min_hours}"
    scores = distances.selectExpr(
        "plant",
        "hour",
        f"if({is_scorable}, {score}, NULL) AS score",
        "feature_count",
        f"if({is_scorable}, main_feature, NULL) AS main_feature",
    )
    rank = F.row_number().over(
        Window.partitionBy("plant").orderBy(F.desc("score"), "hour")
    )
    return scores.withColumn("rank", F.when(F.col("score").isNotNull(), rank))


def _compute_robust_z_scores(hourly_features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the plant's median and interquartile range."""

    def quartiles(name: str) -> Column:
        return F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_q")

    def z_score_expr(name: str) -> str:
        scale = f"({name}_q[2] - {name}_q[0]) / {_NORMAL_IQR}D"
        return (
            f"({name} - {name}_q[1]) / greatest({scale}, {FEATURES[name]}D) AS {name}"
        )

    plant_stats = hourly_features.groupBy("plant").agg(
        F.expr("count(*) AS hours_seen"), *map(quartiles, FEATURES)
    )
    return hourly_features.join(stage(plant_stats), "plant").selectExpr(
        *_SCORED_HOUR_COLUMNS, *map(z_score_expr, FEATURES)
    )


def _compute_correlations(z_scores: DataFrame) -> DataFrame:
    """Compute each plant's feature correlation matrix, flattened in row-major order.

    Missing values are imputed with the median, which keeps the matrix positive definite.
    """

    def moment_expr(a: str, b: str) -> str:
        return f"avg({min(a, b)} * {max(a, b)})"

    def correlation_expr(a: str, b: str) -> str:
        correlation = f"try_divide({moment_expr(a, b)}, sqrt({moment_expr(a, a)} * {moment_expr(b, b)}))"
        return "1D" if a == b else f"{1 - _SHRINKAGE}D * coalesce({correlation}, 0)"

    def clip_expr(name: str) -> str:
        return f"least(greatest(coalesce({name}, 0), -{_TRAINING_DEVIATION_CAP}), {_TRAINING_DEVIATION_CAP}) AS {name}"

    matrix = ", ".join(correlation_expr(a, b) for a, b in product(FEATURES, repeat=2))
    by_plant = z_scores.selectExpr("plant", *map(clip_expr, FEATURES)).groupBy("plant")
    return by_plant.agg(F.expr(f"array({matrix}) AS correlations"))


def _compute_mahalanobis_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    feature_names = pa.array(list(FEATURES))
    num_features = len(FEATURES)
    for batch in batches:
        z_scores = (
            batch["deviations"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_features)
        )
        correlations = (
            batch["correlations"]
            .flatten()
            .to_numpy()
            .reshape(-1, num_features, num_features)
        )
        is_observed = ~np.isnan(z_scores)
        # Replacing a missing feature's row and column with those of the identity matrix excludes
        # it from the distance exactly.
        correlations = np.where(
            is_observed[:, :, None] & is_observed[:, None, :],
            correlations,
            np.eye(num_features),
        )
        z_scores = np.nan_to_num(z_scores)
        contributions = (
            z_scores * np.linalg.solve(correlations, z_scores[:, :, None])[:, :, 0]
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _SCORED_HOUR_COLUMNS},
                "feature_count": is_observed.sum(axis=1, dtype=np.int32),
                "main_feature": feature_names.take(
                    np.where(is_observed, contributions, -np.inf).argmax(axis=1)
                ),
                "squared": contributions.sum(axis=1),
            }
        )


@job
def plant_anomaly_scores(
    spark: SparkSession, data_dir: str, *, min_hours: int = MIN_TRAINING_HOURS
) -> DataFrame:
    """Fit a baseline for each plant across all feed kinds, and rank its hours by anomaly score.

    ``score`` is about 0 for a typical hour and above 3 for a rare one. ``main_feature`` is the top
    contributor, and ``rank`` 1 is the plant's most anomalous hour. A plant with fewer than
    ``min_hours`` hours has too little data for a baseline, so its hours get a null score.
    """
    return score_hours(hourly_overview(read_raw(spark, data_dir, *KINDS)), min_hours)
