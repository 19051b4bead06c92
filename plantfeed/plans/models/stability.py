"""Predict the atmospheric stability grade from weather features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import time_literal
from plantfeed.functions.values import grade_letter
from plantfeed.jobs import job
from plantfeed.kinds import AIR, WEATHER
from plantfeed.operators.hours import HOUR, HourRange
from plantfeed.operators.readings import parse_measurements
from plantfeed.plans.analysis.weather import latest_hourly_conditions
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

HOLDOUT_HOURS = 24

# Fixed split candidates for each feature. By default the tree derives them from a sample, which
# varies with row count and partitioning. Missing weather values fall below the first edge.
_BIN_EDGES = {
    "hour_of_day": range(1, 24),
    "wind_speed": [step / 2 for step in range(1, 21)],
    "air_temp": [-100, *range(-10, 40, 5)],
    "humidity": range(0, 100, 20),
    "rainfall": [0, 0.1, 5],
}
_BINARY_ATTRIBUTE_METADATA = {"ml_attr": {"type": "binary"}}


def predict_grades(raw: DataFrame, train_until: datetime) -> DataFrame:
    """Return the predicted and observed grades for every plant and hour with a wind speed.

    ``raw`` contains weather and air rows. Stability classes are defined by wind and sunlight
    thresholds, which suits a decision tree. The model is trained on labelled hours up to and
    including ``train_until``; later hours are flagged as ``held_out``.
    """
    bins = {
        name: F.expr(
            f"size(filter(array({', '.join(map(str, edges))}), cut -> {name} >= cut))"
        )
        for name, edges in _BIN_EDGES.items()
    }
    hourly_features = stage(
        latest_hourly_conditions(parse_measurements(raw))
        .filter("wind_speed IS NOT NULL")
        .withColumn("hour_of_day", F.hour("hour"))
        .withColumns({**bins, "held_out": F.col("hour") > time_literal(train_until)})
    )
    training = hourly_features.filter("grade_rank IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        predictions = hourly_features.withColumn("prediction", F.lit(None))
    else:
        tree = DecisionTreeClassifier(
            labelCol="grade_rank",
            weightCol="count",
            maxDepth=7,
            minWeightFractionPerNode=0.001,
        )
        samples = training.groupBy(*_BIN_EDGES, "grade_rank").count()
        # Duplicate the samples because the tree needs at least two rows for binary features.
        # Doubling every weight does not affect the splits.
        predictions = tree.fit(_with_features(samples.union(samples))).transform(
            _with_features(hourly_features)
        )
    return predictions.select(
        "plant",
        "hour",
        grade_letter(F.col("grade_rank")).alias("grade"),
        "held_out",
        grade_letter(F.col("prediction")).alias("predicted_grade"),
    )


def _with_features(binned: DataFrame) -> DataFrame:
    """Add a ``features`` vector indicating whether the row's bin is above each bin edge."""
    indicators = {
        f"{name}_{edge_index}": F.expr(f"double({name} > {edge_index})")
        for name, edges in _BIN_EDGES.items()
        for edge_index in range(len(edges))
    }
    binary_columns = (
        indicator.alias(name, metadata=_BINARY_ATTRIBUTE_METADATA)
        for name, indicator in indicators.items()
    )
    assembler = VectorAssembler(inputCols=list(indicators), outputCol="features")
    return assembler.transform(binned.select("*", *binary_columns))


@job
def air_grade_classifier(
    spark: SparkSession, data_dir: str, *, held_out_hours: int = HOLDOUT_HOURS
) -> DataFrame:
    """Train a classifier on weather and time of day to impute missing stability grades.

    The last ``held_out_hours`` of weather data are held out for model evaluation.
    """
    latest_hour = HourRange.spanning(read_raw(spark, data_dir, WEATHER)).last
    return predict_grades(
        read_raw(spark, data_dir, WEATHER, AIR), latest_hour - held_out_hours * HOUR
    )
