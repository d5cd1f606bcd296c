"""Streaming plans that process readings per station, regardless of message key."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch.plans.replay import replay_log
from stationwatch.streaming import hourly, ingest, lateness, learned, sequences


def stream_store_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the readings store and return the store's contents."""
    return replay_log(spark, data_dir, ingest.StoreReadings)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station across the store and the log."""
    return replay_log(spark, data_dir, ingest.CurrentConditions)


def stream_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics from the log, with corrections replacing earlier values."""
    return replay_log(spark, data_dir, hourly.MonthlyStatistics)


def stream_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean temperature over a 24-hour event-time window that slides hourly."""
    return replay_log(spark, data_dir, hourly.DailyMovingAverage)


def stream_event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against each station's average over a three-hour event-time window."""
    return replay_log(spark, data_dir, hourly.EventTimeAlerts)


def stream_pressure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pressure drops of more than 5 hPa in three hours."""
    return replay_log(spark, data_dir, hourly.PressureDropAlerts)


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived after a newer reading from the same station."""
    return replay_log(spark, data_dir, lateness.LateReadings)


def stream_average_with_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-hour moving averages, dropping readings that are more than six hours late."""
    return replay_log(spark, data_dir, lateness.AverageWithCutoff)


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's inactivity gaps longer than 10 seconds and when reporting resumed."""
    return replay_log(spark, data_dir, sequences.SilentStations)


def stream_record_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new record highs and lows per station, using the stored extremes as initial state."""
    return replay_log(spark, data_dir, sequences.RecordTemperatures)


def stream_climate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures over three standard deviations from the station's monthly mean a year earlier."""
    return replay_log(spark, data_dir, learned.ClimateAlerts)


def stream_daily_cycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature anomalies using a daily-cycle model fitted to each station's stored readings."""
    return replay_log(spark, data_dir, learned.DailyCycleAlerts)


def stream_adaptive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature anomalies using an online model seeded from the store and updated from the log."""
    return replay_log(spark, data_dir, learned.AdaptiveAlerts)
