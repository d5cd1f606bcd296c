"""Streaming and batch plans for arrival-time moving averages and the alerts derived from them."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.bands import alert_text
from stationwatch.functions.clock import SlidingWindow, slot_end
from stationwatch.operators import alerts
from stationwatch.operators.parsing import on_topics
from stationwatch.operators.windows import compute_moving_averages, compute_slot_totals
from stationwatch.plans.replay import (
    create_backlog_source,
    create_log_source,
    replay_log,
)
from stationwatch.settings import AnalyzerSettings
from stationwatch.sources.datasets import Dataset
from stationwatch.streaming import alerting, windowed
from stationwatch.streaming.analyzer import Analyzer, LiveAnalyzer
from stationwatch.streaming.runner import Schedule
from stationwatch.streaming.sequences import SmoothedTemperature

DEFAULTS = AnalyzerSettings()
THREE_HOURS = SlidingWindow(length=timedelta(hours=3), slide=timedelta(hours=1))


def stream_analyzer(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Replay the log through the full analyzer and return counts for each output."""
    return replay_log(spark, data_dir, Analyzer, settings.topics, settings=settings)


def stream_analyzer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the analyzer after its first batch, resume with a new instance, and count output by slot."""
    work_dir = scratch.create_temp_dir(spark, Analyzer.name)
    for schedule in (Schedule(max_segments=1), Schedule()):
        analyzer = Analyzer(spark, work_dir)
        analyzer.run(create_log_source(analyzer, data_dir, min_batches=2), schedule)
    return analyzer.output_by_slot()


def stream_analyzer_wall_clock(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Run the analyzer on wall-clock time with its ingest rate limit, and return its averages."""
    analyzer = LiveAnalyzer(
        spark, scratch.create_temp_dir(spark, LiveAnalyzer.name), settings
    )
    analyzer.run(create_backlog_source(analyzer, data_dir, settings))
    return analyzer.averages.read()


def stream_analyzer_backlog(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Run the live analyzer over the backlog in rate-limited batches, and report windows and alerts per batch."""
    work_dir = scratch.create_temp_dir(spark, LiveAnalyzer.name)
    analyzer = LiveAnalyzer(spark, work_dir, settings, started_at=datetime.now(UTC))
    analyzer.run(create_backlog_source(analyzer, data_dir, settings))
    return analyzer.output_by_batch()


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's mean temperature over a 6-second window that slides every 2 seconds."""
    return replay_log(spark, data_dir, windowed.MovingAverage)


def stream_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's temperature count, sum and mean per 2-second slot."""
    return replay_log(spark, data_dir, windowed.SlotMeans)


def stream_metric_averages(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[int] = windowed.MONITORED_FIELDS,
) -> DataFrame:
    """Compute moving averages for multiple fields, excluding missing measurements."""
    return replay_log(spark, data_dir, windowed.MetricAverages, fields=fields)


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    window: SlidingWindow = windowed.LAST_MINUTE_WINDOW,
) -> DataFrame:
    """Compute each key's five temperature statistics over the given sliding window."""
    return replay_log(spark, data_dir, windowed.WindowStatistics, window=window)


def stream_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its key's exponentially weighted moving average temperature."""
    return replay_log(spark, data_dir, SmoothedTemperature)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Return the alerts published for temperatures more than 30% from their key's moving average."""
    return replay_log(
        spark, data_dir, alerting.OutlierAlerts, settings.topics, settings=settings
    )


def stream_absolute_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using a band that also works below freezing, ignoring missing-value codes."""
    return replay_log(spark, data_dir, alerting.AbsoluteBandAlerts)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's alerts into episodes separated by gaps of more than 6 seconds."""
    return replay_log(spark, data_dir, alerting.AlertEpisodes)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent under a 10-second per-key cooldown, with the number each one suppressed."""
    return replay_log(spark, data_dir, alerting.AlertCooldown)


def moving_average(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Rebuild the moving-average table from the log in one batch job, without streaming state."""
    window = settings.sliding_window
    totals = compute_slot_totals(
        _load_keyed_temperatures(spark, data_dir, settings), ["msg_key"], "temperature"
    )
    averages = compute_moving_averages(totals, "msg_key", window.slots)
    return alerts.average_rows(averages, slot_end("slot", window.slide))


def reading_vs_average(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Return each keyed reading with the moving average it is compared against, to explain alerts."""
    return alerts.compare_with_average(
        _load_keyed_temperatures(spark, data_dir, settings), settings
    ).select(
        "msg_partition",
        "msg_offset",
        "msg_key",
        slot_end("slot", settings.sliding_window.slide).alias("slot_end"),
        "temperature",
        "window_count",
        "average",
        F.expr("temperature - average AS deviation"),
        "is_outlier",
    )


def outlier_alerts(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings = DEFAULTS
) -> DataFrame:
    """Return the alerts the log would trigger, including their text, without publishing them."""
    outliers = reading_vs_average(spark, data_dir, settings).filter("is_outlier")
    return outliers.select(
        "msg_partition",
        "msg_offset",
        "msg_key",
        "slot_end",
        "temperature",
        "average",
        alert_text("msg_key", "average", "temperature").alias("alert_text"),
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    window_slots: Sequence[int] = (1, 3, 6, 12),
    threshold_percents: Sequence[int] = (10, 20, 30, 50, 100),
) -> DataFrame:
    """Count alerts for each combination of window length and threshold, to tune the analyzer."""
    temperatures = _load_keyed_temperatures(spark, data_dir, DEFAULTS)
    return alerts.threshold_sweep(temperatures, window_slots, threshold_percents)


def keyed_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    time: str = "ts",
    metric: str = "value",
    window: SlidingWindow = THREE_HOURS,
    threshold: float = DEFAULTS.threshold,
) -> DataFrame:
    """Apply the moving-average alert rule to the events table."""
    events = Dataset(spark, data_dir).events().select("event_id", key, time, metric)
    outliers = alerts.metric_alerts(events, key, time, metric, window, threshold)
    return outliers.select(
        "event_id", key, "window_end", metric, "average", "window_count"
    )


def _load_keyed_temperatures(
    spark: SparkSession, data_dir: str, settings: AnalyzerSettings
) -> DataFrame:
    messages = on_topics(Dataset(spark, data_dir).messages(), settings.topics)
    return alerts.keyed_temperatures(messages, settings)
