"""Cluster hourly site conditions into weather regimes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantfeed.functions.times import truncate_to_hour
from plantfeed.jobs import job
from plantfeed.kinds import WEATHER
from plantfeed.operators.readings import readings
from plantfeed.plans.analysis.weather import CONDITIONS
from plantfeed.sources.folders import stage
from plantfeed.sources.tables import read_raw

NUM_REGIMES = 6

_FEATURES = ("air_temp", "humidity", "wind_speed")


def cluster_hours(raw: DataFrame, regimes: int = NUM_REGIMES) -> DataFrame:
    """Return each plant's hourly mean temperature, humidity and wind speed with a cluster label.

    One k-means model is fitted across all plants. The features are standardised first, so that
    none dominates because of its scale.
    """
    by_hour = readings(raw).groupBy("plant", truncate_to_hour("time").alias("hour"))
    hourly_means = (CONDITIONS[name].aggregate("avg").alias(name) for name in _FEATURES)
    hourly_features = stage(by_hour.agg(*hourly_means).dropna())
    means, stddevs = hourly_features.agg(
        F.array(*map(F.avg, _FEATURES)), F.array(*map(F.stddev_pop, _FEATURES))
    ).first()
    if None in means:
        return hourly_features.withColumn("regime", F.lit(0))

    feature_stats = zip(_FEATURES, means, stddevs)
    standardised = (
        (F.col(name) - mean) / (stddev or 1.0) for name, mean, stddev in feature_stats
    )
    points = hourly_features.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=regimes, predictionCol="regime", maxIter=50, tol=0.02, seed=1).fit(
        points
    )
    return model.transform(points).drop("features")


@job
def weather_regimes(
    spark: SparkSession, data_dir: str, *, regimes: int = NUM_REGIMES
) -> DataFrame:
    """Cluster all site hours into weather regimes, to compare readings under similar conditions.

    Uses k-means on standardised temperature, humidity and wind speed. The cluster labels are
    arbitrary.
    """
    return cluster_hours(read_raw(spark, data_dir, WEATHER), regimes)
