"""Accuracy tests for models and sketches, using held-out data and error bounds."""

import math
import os
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from plantfeed.definitions import with_shared_terms
from plantfeed.plans.analysis.radiation import approx_radiation_quantiles
from plantfeed.plans.models.anomalies import plant_anomaly_scores
from plantfeed.plans.models.regimes import weather_regimes
from plantfeed.plans.models.stability import air_grade_classifier
from plantfeed.plans.models.temperature import (
    discharge_heat_model,
    temperature_forecast,
)
from plantfeed.plans.quality.coverage import approx_distinct_readings
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.support.tables import at, load_rows, make_raw_row, write_tables


@pytest.fixture(scope="module")
def fortnight_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _modify_last_hours(data_dir, table_name, hours, **overrides):
    """Return the table's rows with ``overrides`` applied to the last ``hours`` of event time."""
    rows = load_rows(data_dir, table_name)
    cutoff = max(row["snapshot_hour"] for row in rows) - timedelta(hours=hours - 1)
    return [
        row | overrides if (row["time_text"] or "") >= str(cutoff)[:13] else row
        for row in rows
    ]


def test_grade_classifier_beats_majority_baseline_without_leakage(
    spark, fortnight_dir, tmp_path
):
    result_df = air_grade_classifier(spark, fortnight_dir)
    result_pdf = result_df.toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.held_out == flag].dropna() for flag in (False, True)
    )
    baseline_accuracy = (test_pdf.grade == train_pdf.grade.mode()[0]).mean()
    assert (
        test_pdf.grade == test_pdf.predicted_grade
    ).mean() >= baseline_accuracy + 0.1
    assert set(result_pdf.predicted_grade) <= set(train_pdf.grade)

    modified_dir = write_tables(
        tmp_path,
        raw_weather=load_rows(fortnight_dir, "raw_weather"),
        raw_air=_modify_last_hours(fortnight_dir, "raw_air", 24, grade="A"),
    )
    assert_same_rows(
        air_grade_classifier(spark, modified_dir).drop("grade"), result_df.drop("grade")
    )


def test_grade_classifier_is_independent_of_partition_count(spark, data_root):
    def predict(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return air_grade_classifier(session, os.path.join(data_root, "sf0.1"))

    assert_same_rows(predict(4), predict(16))


def test_grade_classifier_covers_every_hour_with_wind_speed(spark, awkward_dir):
    query = """
        SELECT
            plant,
            date_trunc('hour', time) AS hour,
            last(grade ORDER BY time, snapshot_hour, row_pos) FILTER (graded) AS grade,
            hour > (SELECT max(snapshot_hour) - INTERVAL 24 HOUR FROM raw_weather) AS held_out
        FROM typed_rows
        WHERE time IS NOT NULL
        GROUP BY plant, hour
        HAVING count(value) FILTER (kind = 'weather' AND label = '풍속') > 0"""
    result_df = air_grade_classifier(spark, awkward_dir).where(
        "predicted_grade IS NOT NULL"
    )
    assert_matches_sql(
        result_df.drop("predicted_grade"), with_shared_terms(query), awkward_dir
    )


@pytest.mark.parametrize("grade", ["A", None])
def test_grade_classifier_handles_zero_or_one_training_hour(spark, tmp_path, grade):
    wind_rows = [make_raw_row("A", hour, label="풍속") for hour in (0, 30)]
    data_dir = write_tables(
        tmp_path, raw_weather=wind_rows, raw_air=[make_raw_row("A", 0, grade=grade)]
    )
    assert (
        to_sorted_rows(air_grade_classifier(spark, data_dir).select("predicted_grade"))
        == [(grade,)] * 2
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, fortnight_dir, tmp_path):
    result_df = temperature_forecast(spark, fortnight_dir)
    result_pdf = result_df.toPandas()
    assert np.isfinite(result_pdf.forecast).all() and set(
        result_pdf.plant.value_counts()
    ) == {12}
    mae = (
        result_pdf[["forecast", "last_known"]]
        .sub(result_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.7 * mae.last_known

    weather_rows = _modify_last_hours(
        fortnight_dir, "raw_weather", 12, value_text="-40"
    )
    modified_df = temperature_forecast(
        spark, write_tables(tmp_path, raw_weather=weather_rows)
    )
    assert_same_rows(modified_df.drop("actual"), result_df.drop("actual"))


def test_forecast_is_finite_for_sparse_stale_history(spark, tmp_path):
    rows = [
        make_raw_row("A", 12 + 24 * day, value=20, label="온도") for day in range(24)
    ]
    short_history_rows = [
        make_raw_row("B", 9000 + hour, label="온도") for hour in range(35)
    ]
    result_df = temperature_forecast(
        spark, write_tables(tmp_path, raw_weather=rows + short_history_rows)
    )
    assert_same_rows(
        result_df, [("A", at(9023 + n), None, 20.0, 20.0) for n in range(12)]
    )


def test_regime_clusters_are_compact_and_converged(spark, fortnight_dir):
    result_df = weather_regimes(spark, fortnight_dir)
    result_pdf = result_df.toPandas()
    features = result_pdf[["air_temp", "humidity", "wind_speed"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result_pdf.regime).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        sq_distances[result_pdf.index, result_pdf.regime].sum()
        <= 0.5 * (scaled**2).to_numpy().sum()
    )
    assert (sq_distances.argmin(axis=1) == result_pdf.regime).mean() >= 0.95

    means_query = """
        SELECT * FROM (
            SELECT plant, hour, avg(value) FILTER (label = '온도') AS air_temp,
                avg(value) FILTER (label = '습도') AS humidity,
                avg(value) FILTER (label = '풍속') AS wind_speed
            FROM readings WHERE kind = 'weather' GROUP BY ALL
        ) WHERE air_temp + humidity + wind_speed IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("regime"), with_shared_terms(means_query), fortnight_dir
    )


def test_constant_weather_yields_single_regime(spark, tmp_path):
    labels = list(enumerate(["온도", "습도", "풍속"]))
    rows = [
        make_raw_row("A", hour, n, 0.1, label=label)
        for hour in range(3)
        for n, label in labels
    ]
    regimes_df = weather_regimes(spark, write_tables(tmp_path, raw_weather=rows))
    assert to_sorted_rows(regimes_df.select("regime")) == [(0,)] * 3


def test_anomaly_scores_detect_spike_and_multivariate_outlier(spark, tmp_path):
    rng = Random(5)
    power = [rng.uniform(60, 100) for _ in range(200)]
    discharge_temps = [15 + percent / 10 + rng.gauss(0, 0.1) for percent in power]
    dose_rates = [rng.gauss(0.1, 0.003) for _ in power]
    dose_rates[50] = 0.5
    power[120], discharge_temps[120] = 61, 24.9

    def make_rows(values, label):
        return [
            make_raw_row("A", hour, value=value, label=label)
            for hour, value in enumerate(values)
        ]

    data_dir = write_tables(
        tmp_path,
        raw_pwr=make_rows(power, "가람1호기 원자로 출력"),
        raw_inoutwater=make_rows(discharge_temps[:190], "배수구-수온"),
        raw_radiorate=make_rows(dose_rates, None),
    )
    scores = plant_anomaly_scores(spark, data_dir).orderBy("rank").collect()
    assert [row.rank for row in scores] == list(range(1, 201))
    assert [row.hour for row in scores[:2]] == [at(50), at(120)]
    assert scores[0].main_feature == "max_dose_rate"
    assert {row.feature_count for row in scores} == {2, 3}


def test_plant_with_insufficient_history_keeps_rows_with_null_scores(spark, tmp_path):
    rows = [
        make_raw_row(code, hour)
        for code, n in [("New", 23), ("A", 24)]
        for hour in range(n)
    ]
    scores_df = plant_anomaly_scores(spark, write_tables(tmp_path, raw_radiorate=rows))
    counts_df = scores_df.groupBy(
        "plant", scores_df.score.isNull(), scores_df.rank.isNull()
    ).count()
    assert to_sorted_rows(counts_df) == [
        ("A", False, False, 24),
        ("New", True, True, 23),
    ]


def test_quantile_estimates_are_within_rank_error(spark, fortnight_dir):
    query = "SELECT coalesce(plant, '*'), list(value) FROM dose_rates GROUP BY ROLLUP (plant)"
    values_by_plant = dict(
        to_sorted_rows(run_sql(with_shared_terms(query), fortnight_dir))
    )
    for row in approx_radiation_quantiles(spark, fortnight_dir).collect():
        values = np.array(values_by_plant.pop(row.plant))
        assert row.reading_count == len(values)
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1
    assert not values_by_plant


def test_distinct_estimates_are_within_five_percent(spark, fortnight_dir):
    query = """
        SELECT kind, coalesce(day::VARCHAR, 'all'), count(*),
            count(DISTINCT (plant, name_eng)), count(DISTINCT (plant, name_eng, time))
        FROM (SELECT *, snapshot_hour::DATE AS day FROM typed_rows)
        WHERE name_eng IS NOT NULL AND time IS NOT NULL
        GROUP BY kind, ROLLUP (day)"""
    exact_rows = to_sorted_rows(run_sql(with_shared_terms(query), fortnight_dir))
    estimated_rows = to_sorted_rows(approx_distinct_readings(spark, fortnight_dir))
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert all(
            math.isclose(*pair, rel_tol=0.04) for pair in zip(actual[3:], expected[3:])
        )


def test_heat_model_recovers_coefficients_and_skips_constant_output_plants(
    spark, tmp_path
):
    power_rows, water_rows = [], []
    for hour in range(16):
        for code, percent in {"Varying": 50 + 5 * (hour // 2), "Steady": 100}.items():
            temp_rise = 1 + 0.08 * percent + (-0.5, 0.5)[hour % 2]
            power_rows.append(
                make_raw_row(code, hour, value=percent, label="가람1호기 원자로 출력")
            )
            water_rows.append(
                make_raw_row(code, hour, 0, 10 + hour, label="취수구-수온")
            )
            water_rows.append(
                make_raw_row(
                    code, hour, 1, 10 + hour + temp_rise, label="배수구-수온-2"
                )
            )
    data_dir = write_tables(tmp_path, raw_pwr=power_rows, raw_inoutwater=water_rows)
    assert_same_rows(
        discharge_heat_model(spark, data_dir), [("Varying", 16, 1.0, 0.08, 0.5)]
    )
