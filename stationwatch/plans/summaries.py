"""Daily, monthly and regional summaries of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch.operators import summaries
from stationwatch.operators.series import hourly_series, temperature_series
from stationwatch.sources.datasets import Dataset


def daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per station-day, including the hours of the high and low."""
    return summaries.compute_daily_statistics(
        temperature_series(Dataset(spark, data_dir).readings())
    )


def monthly_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the median of each continuous measure per station-month."""
    return summaries.compute_measure_statistics(
        hourly_series(Dataset(spark, data_dir).readings())
    )


def clipped_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics after sigma clipping until no outliers remain."""
    return summaries.compute_sigma_clipped_statistics(
        temperature_series(Dataset(spark, data_dir).readings())
    )


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide monthly percentiles of the main measures, for setting plausibility limits."""
    return summaries.estimate_network_percentiles(Dataset(spark, data_dir).readings())


def monthly_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest and ten coldest stations for each month."""
    return summaries.rank_extreme_stations(
        temperature_series(Dataset(spark, data_dir).readings())
    )


def region_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperature statistics to district, region and network level."""
    dataset = Dataset(spark, data_dir)
    return summaries.rollup_by_area(
        temperature_series(dataset.readings()), dataset.stations()
    )


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing seven-day and month-to-date precipitation totals per station."""
    return summaries.compute_precipitation_totals(
        hourly_series(Dataset(spark, data_dir).readings())
    )


def monthly_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind readings by compass sector for each station-month."""
    return summaries.compute_wind_rose(
        hourly_series(Dataset(spark, data_dir).readings())
    )
