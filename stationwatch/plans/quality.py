"""Data quality and imputation plans for stored readings, per station and across neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch.operators import quality, spatial
from stationwatch.operators.geography import Neighbourhoods
from stationwatch.operators.series import fill_gaps, temperature_series
from stationwatch.sources.datasets import Dataset


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and data quality metrics for each station-month."""
    return quality.compute_completeness(Dataset(spark, data_dir).readings())


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically implausible stored values, since parsing does not validate ranges."""
    return quality.find_implausible_values(Dataset(spark, data_dir).readings())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than each station's most common reporting interval."""
    return quality.find_gaps(Dataset(spark, data_dir).readings())


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each station's temperatures across gaps of up to six hours."""
    return fill_gaps(_load_temperature_series(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor reported the same temperature for six hours or more."""
    return quality.find_stuck_runs(_load_temperature_series(spark, data_dir))


def rolling_median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes using a rolling median, which is robust to outliers."""
    return quality.find_median_outliers(_load_temperature_series(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than five degrees from the median of the stations within 50 km."""
    outliers = spatial.find_neighbour_outliers(
        _load_temperature_series(spark, data_dir), _near(spark, data_dir)
    )
    return outliers.select(
        "wsid",
        "reading_time",
        "temperature",
        "neighbour_count",
        "neighbour_median",
        "deviation",
    )


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time and magnitude of persistent sensor level shifts relative to neighbouring stations."""
    return spatial.detect_level_shifts(
        _load_temperature_series(spark, data_dir), _near(spark, data_dir)
    )


def frost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional frost events with their date range, extent and minimum temperature."""
    return spatial.find_frost_events(
        _load_temperature_series(spark, data_dir), _near(spark, data_dir)
    )


def infill_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures, imputing missing values from neighbouring stations."""
    return spatial.impute_daily_means(
        _load_temperature_series(spark, data_dir), _near(spark, data_dir)
    )


def _load_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_series(Dataset(spark, data_dir).readings())


def _near(spark: SparkSession, data_dir: str) -> Neighbourhoods:
    return Neighbourhoods.of(Dataset(spark, data_dir).stations())
