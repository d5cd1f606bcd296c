"""Tests that the models beat simple baselines on held-out rows without leaking future data."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import hour_start
from stationwatch.models import faults, forecasts
from stationwatch.models.weather_types import cluster_weather_types
from stationwatch.operators.series import hourly_series, temperature_series
from stationwatch.operators.summaries import MAIN_MEASURES
from stationwatch.plans import learning, learning_sql
from stationwatch.plans.learning import CUTOFF
from stationwatch.sources.datasets import Dataset
from stationwatch.sources.streams import replay_by_time
from stationwatch.streaming.learned import AdaptiveAlerts
from tests.support import (
    assert_same_rows,
    collect_as_arrow,
    create_df,
    line,
    make_message,
    query,
    make_reading,
    write_parquet,
)

CURRENT_TIME = CUTOFF + timedelta(hours=12)


def test_next_hour_forecast_beats_persistence_baseline(spark, sample_dir):
    predictions = learning.forecast_next_hour(spark, sample_dir).toArrow().to_pandas()
    assert len(predictions) >= 1000 and np.isfinite(predictions.predicted).all()
    mae = (predictions.predicted - predictions.temperature).abs().mean()
    assert (
        mae
        <= 0.9
        * (predictions.previous_temperature - predictions.temperature).abs().mean()
    )


def test_temperature_forecast_does_not_leak_target_or_future_data(spark, odd_dir):
    original_df = temperature_series(Dataset(spark, odd_dir).readings())
    shift = F.when(hour_start("hour_no") >= CURRENT_TIME, 25).otherwise(0)
    perturbed_df = original_df.withColumn("temperature", F.col("temperature") + shift)
    before_df, after_df = (
        forecasts.forecast_next_hour_temperatures(series_df, CUTOFF).where(
            F.col("reading_time") <= CURRENT_TIME
        )
        for series_df in (original_df, perturbed_df)
    )
    assert_same_rows(
        collect_as_arrow(after_df.drop("temperature")),
        collect_as_arrow(before_df.drop("temperature")),
    )


def test_rain_forecast_beats_best_constant_baseline(spark, sample_dir):
    predictions = learning.forecast_rain(spark, sample_dir).toArrow().to_pandas()
    assert predictions.probability.between(0, 1).all()
    assert (
        (predictions.probability - predictions.rained) ** 2
    ).mean() <= 0.85 * predictions.rained.var(ddof=0)


def test_rain_forecast_does_not_leak_future_data(spark, odd_dir):
    original_df = hourly_series(Dataset(spark, odd_dir).readings())
    shift = F.when(hour_start("hour_no") > CUTOFF, 3).otherwise(0)
    perturbed_df = original_df.withColumns(
        {name: F.col(name) + shift for name in schemas.NUMERIC_MEASURES}
    )
    before_df, after_df = (
        forecasts.forecast_rain_probabilities(series_df, CUTOFF)
        .where(F.col("reading_time") == CUTOFF)
        .drop("rained")
        for series_df in (original_df, perturbed_df)
    )
    assert not before_df.isEmpty()
    assert_same_rows(collect_as_arrow(after_df), collect_as_arrow(before_df))


def test_fault_classifier_meets_minimum_auc(spark, sample_dir):
    scored_rows = learning.classify_faulty_readings(spark, sample_dir).collect()
    assert all(0 <= row.fault_score <= 1 for row in scored_rows)
    faulty_scores, valid_scores = (
        [row.fault_score for row in scored_rows if row.label is label]
        for label in (True, False)
    )
    assert min(len(faulty_scores), len(valid_scores)) >= 20
    assert (
        np.sign(np.subtract.outer(faulty_scores, valid_scores)).mean() + 1
    ) / 2 >= 0.8


def test_fault_scores_do_not_leak_held_out_labels(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    before_df, after_df = (
        faults.compute_fault_scores(
            hourly_series(dataset.readings()), reviews_df, CUTOFF
        ).drop("label")
        for reviews_df in (
            dataset.reviews(),
            dataset.reviews().where(F.col("reading_time") < CUTOFF),
        )
    )
    assert_same_rows(collect_as_arrow(after_df), collect_as_arrow(before_df))


def test_weather_types_are_compact_clusters(spark, data_dir):
    days = learning.cluster_weather_days(spark, data_dir).toArrow().to_pandas()
    features = days[
        ["mean_temperature", "temperature_range", "mean_dryness", "mean_wind"]
    ]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(days.weather_type).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(days)), days.weather_type
    ]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_squared_distances.sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_day_with_overflowing_mean_gets_separate_cluster(spark):
    readings = [
        make_reading("A", hour, 1e308 if hour < 24 else hour / 10)
        for hour in range(240)
    ]
    clustered_df = cluster_weather_types(
        hourly_series(create_df(spark, readings, schemas.READINGS_SCHEMA)), types=2
    )
    assert sorted(
        count for _, count in clustered_df.groupBy("weather_type").count().collect()
    ) == [1, 9]


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir):
    expected = {}
    for wsid, readings in (
        query(data_dir, learning_sql.FULLY_MEASURED_HOURS).to_pandas().groupby("wsid")
    ):
        values = readings[list(MAIN_MEASURES)].to_numpy()
        all_features_vary = np.ptp(values, axis=0).all()
        if (
            len(values) >= 48
            and all_features_vary
            and np.linalg.det(np.corrcoef(values.T)) >= 1e-6
        ):
            centred = values - values.mean(axis=0)
            scores = (
                centred @ np.linalg.inv(np.cov(values.T, bias=True)) * centred
            ).sum(axis=1)
            expected |= {
                (wsid, time): score
                for time, score in zip(readings.reading_time, scores)
            }
    actual = collect_as_arrow(
        learning.multivariate_outlier_scores(spark, data_dir)
    ).to_pandas()
    assert len(actual) == len(expected) > 0
    assert dict(
        zip(zip(actual.wsid, actual.reading_time), actual.score)
    ) == pytest.approx(expected)
    assert (actual.is_outlier == (actual.score > 18.47)).all()


@pytest.mark.parametrize("batches", [1, 3])
def test_adaptive_alerts_detect_spikes_and_adapt_to_drift_and_level_shifts(
    spark, home, tmp_path, batches
):
    rng = random.Random(2)
    perturbations = {
        "spike": lambda hour: 15 * (hour == 400),
        "shift": lambda hour: 12 * (hour >= 400),
        "cooling": lambda hour: -hour / 20,
        "newcomer": lambda hour: -15 * (hour == 500),
    }

    def simulate_temperature(wsid: str, hour: int) -> float:
        return (
            8
            + 6 * math.sin(hour * math.pi / 12)
            + rng.gauss(0, 0.3)
            + perturbations[wsid](hour)
        )

    known_stations = list(perturbations)[:3]
    history_hours = range(300)
    stream_hours = range(300, 600)
    history = [
        make_reading(wsid, hour, simulate_temperature(wsid, hour))
        for wsid in known_stations
        for hour in history_hours
    ]
    arrivals = [
        (hour, line(wsid, hour, simulate_temperature(wsid, hour)))
        for hour in stream_hours
        for wsid in perturbations
    ]
    # Add synthetic bad data: duplicates, missing measurements, a late reading and a null message value.
    arrivals += arrivals[::7] + [
        (450, line("cooling", 451, sentinel)) for sentinel in ("NaN", -9999, "Infinity")
    ]
    arrivals += [(460, line("cooling", 450, 40)), (470, None)]
    messages = [
        make_message(n, second, None, value)
        for n, (second, value) in enumerate(arrivals)
    ]
    archive_path = write_parquet(
        tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA
    )

    job = AdaptiveAlerts(spark, home)
    job.start_from(create_df(spark, history, schemas.READINGS_SCHEMA))
    job.run(replay_by_time(spark, archive_path, f"{home}/replay", min_batches=batches))
    alerts = sorted(
        (row.wsid, arrivals[row.msg_offset][0]) for row in job.result().collect()
    )
    shift_alert_hours = [hour for wsid, hour in alerts if wsid == "shift"]
    assert [alert for alert in alerts if alert[0] != "shift"] == [
        ("newcomer", 500),
        ("spike", 400),
    ]
    assert shift_alert_hours[0] == 400 and shift_alert_hours[-1] < 412
