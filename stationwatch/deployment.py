"""Wire jobs to the topics and tables configured in the settings."""

from pyspark.sql import SparkSession

from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.jobs.feeder import Feeder
from stationwatch.jobs.repair import Repairer
from stationwatch.settings import Settings
from stationwatch.sources.database import create_database_stores
from stationwatch.sources.stores import Stores, create_parquet_stores
from stationwatch.sources.streams import StreamSource
from stationwatch.sources.topics import (
    IngestRateLimit,
    KafkaTopics,
    Topics,
    create_folder_topics,
)
from stationwatch.streaming import (
    alerting,
    hourly,
    ingest,
    lateness,
    learned,
    sequences,
    windowed,
)
from stationwatch.streaming.analyzer import Analyzer, LiveAnalyzer
from stationwatch.streaming.job import StreamJob

# Streaming jobs that can run alongside the analyzer. Each maintains its own tables.
MONITORS: dict[str, type[StreamJob]] = {
    job_class.name: job_class
    for job_class in (
        alerting.AbsoluteBandAlerts,
        alerting.AlertCooldown,
        alerting.AlertEpisodes,
        hourly.DailyMovingAverage,
        hourly.EventTimeAlerts,
        hourly.MonthlyStatistics,
        hourly.PressureDropAlerts,
        ingest.BatchLedger,
        ingest.CurrentConditions,
        ingest.Deliveries,
        lateness.AverageWithCutoff,
        lateness.LateReadings,
        learned.AdaptiveAlerts,
        learned.ClimateAlerts,
        learned.DailyCycleAlerts,
        sequences.DeduplicateMessages,
        sequences.RecordTemperatures,
        sequences.SilentStations,
        sequences.SmoothedTemperature,
        windowed.MetricAverages,
        windowed.ReportingStations,
        windowed.SlotMeans,
        windowed.Throughput,
        windowed.WindowStatistics,
    )
}


class Deployment:
    """Holds a deployment's `topics` and `stores` and creates the jobs that share them."""

    def __init__(self, spark: SparkSession, settings: Settings):
        if not settings.home:
            raise ValueError("the settings must name a home folder")
        self.spark = spark
        self.settings = settings
        self.home = settings.home
        self.topics = self._open_topics()
        self.stores = self._open_stores()

    def messages(self, job: StreamJob) -> StreamSource:
        """Return a rate-limited stream source over the analyzer's topics for a job.

        Folder topics can't be rate-limited for a job that aggregates in Spark's state store; its batches
        are limited in bytes instead.
        """
        analyzer_settings = self.settings.analyzer
        rate_limit = IngestRateLimit(analyzer_settings.batch_cap, job.path("source"))
        supports_rate_limit = self.settings.brokers or job.output_mode == "append"
        return self.topics.subscribe(
            analyzer_settings.topics, rate_limit if supports_rate_limit else None
        )

    def feeder(self) -> Feeder:
        return Feeder(self.spark, self.home, self.settings.feeder, self.topics)

    def folder_feeder(self) -> ingest.FeedFolder:
        return ingest.FeedFolder(
            self.spark, self.home, self.settings.feeder, self.topics
        )

    def analyzer(self, wall_clock: bool = True) -> Analyzer:
        """Create the analyzer, windowed by processing time or by message arrival time."""
        analyzer_class = LiveAnalyzer if wall_clock else Analyzer
        return analyzer_class(
            self.spark, self.home, self.settings.analyzer, self.topics, self.stores
        )

    def aggregator(self) -> MonthlyAggregator:
        return MonthlyAggregator(self.spark, self.home, stores=self.stores)

    def repairer(self) -> Repairer:
        return Repairer(self.spark, self.home, self.topics)

    def monitor(self, name: str) -> StreamJob:
        """Create the named job from `MONITORS`. Outlier jobs use the analyzer's window and band."""
        job_class = MONITORS[name]
        if issubclass(job_class, alerting.OutlierJob):
            return job_class(self.spark, self.home, self.settings.analyzer, self.topics)
        return job_class(self.spark, self.home)

    def prime(self, job: StreamJob) -> None:
        """Bootstrap a job from its historical table, if it uses one."""
        if job.history == "readings":
            job.start_from(self.stores.readings.readings())
        elif job.history == "monthly":
            job.start_from(self.stores.monthly.read())

    def _open_topics(self) -> Topics:
        settings = self.settings
        if not settings.brokers:
            return create_folder_topics(
                self.spark, self.home, settings.topic_partitions
            )
        return KafkaTopics(
            self.spark,
            settings.brokers,
            settings.topic_partitions,
            settings.kafka_options,
        )

    def _open_stores(self) -> Stores:
        if not self.settings.database:
            return create_parquet_stores(self.spark, self.home)
        return create_database_stores(self.spark, self.settings.database)
