"""Forecasting, anomaly scoring and clustering plans for the stored readings."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stationwatch.models import faults, forecasts, mahalanobis
from stationwatch.models.weather_types import cluster_weather_types
from stationwatch.operators.series import hourly_series, temperature_series
from stationwatch.sources.datasets import Dataset

# Train/test split: models train on readings before this time and score those at or after it.
CUTOFF = datetime(2008, 3, 12, tzinfo=UTC)


def forecast_next_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each observed temperature with its one-hour-ahead forecast."""
    temperatures = temperature_series(Dataset(spark, data_dir).readings())
    return forecasts.forecast_next_hour_temperatures(temperatures, cutoff)


def forecast_rain(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the probability of precipitation in the next three hours, with the observed outcome."""
    return forecasts.forecast_rain_probabilities(
        hourly_series(Dataset(spark, data_dir).readings()), cutoff
    )


def classify_faulty_readings(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate the probability that each temperature reading is a sensor fault."""
    dataset = Dataset(spark, data_dir)
    return faults.compute_fault_scores(
        hourly_series(dataset.readings()), dataset.reviews(), cutoff
    )


def alert_rule_accuracy(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = 3,
    threshold_percents: Sequence[int] = (10, 20, 30, 50, 100),
) -> DataFrame:
    """Compute detection and false alarm rates on labelled readings for each band and threshold."""
    dataset = Dataset(spark, data_dir)
    temperatures = temperature_series(dataset.readings())
    return faults.evaluate_alert_accuracy(
        temperatures, dataset.reviews(), window_hours, threshold_percents
    )


def cluster_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station-days into six weather types by temperature mean and range, dryness and wind."""
    return cluster_weather_types(hourly_series(Dataset(spark, data_dir).readings()))


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's Mahalanobis outlier score from temperature, dewpoint, pressure and wind."""
    return mahalanobis.compute_outlier_scores(
        hourly_series(Dataset(spark, data_dir).readings())
    )
