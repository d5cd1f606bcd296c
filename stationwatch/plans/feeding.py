"""Plans that publish station files as messages and run the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch import schemas, scratch
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.jobs.feeder import Feeder
from stationwatch.metrics import build_throughput_table
from stationwatch.operators import feed
from stationwatch.operators.monthly import compute_monthly_statistics
from stationwatch.operators.ordering import with_row_number
from stationwatch.plans.replay import create_log_source
from stationwatch.settings import MAIN_TOPIC, FeederSettings
from stationwatch.sources.datasets import FEED_FILES, Dataset
from stationwatch.sources.streams import replay_by_time
from stationwatch.streaming.analyzer import Analyzer
from stationwatch.streaming.ingest import FeedFolder, StoreReadings
from stationwatch.streaming.runner import Schedule


def feed_files_to_messages(
    spark: SparkSession, data_dir: str, settings: FeederSettings = FeederSettings()
) -> DataFrame:
    """Publish each file's lines keyed by station. `key_seq` is the per-key order in the output topic."""
    feeder = Feeder(spark, scratch.create_temp_dir(spark, "feed"), settings)
    feeder.send(Dataset(spark, data_dir).files())
    numbered = with_row_number(
        feeder.published(), ["msg_key"], ["msg_offset"], "key_seq"
    )
    return numbered.select(
        "file_name", "line_no", "topic", "msg_key", "msg_value", "key_seq"
    )


def feed_with_constant_key(
    spark: SparkSession,
    data_dir: str,
    topic: str = "weather.backfill",
    key: str = "bulk-1",
) -> DataFrame:
    """Publish all files under one key, as a single ordered sequence."""
    return feed_files_to_messages(spark, data_dir, FeederSettings(topic=topic, key=key))


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's ingestion status (hidden, empty, stopped or complete) and line counts."""
    return feed.build_file_report(Dataset(spark, data_dir).files())


def stream_feed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the oldest files, restart the stream to ingest the rest, and return a summary per key."""
    work_dir = scratch.create_temp_dir(spark, "feed")
    source_path = Dataset(spark, data_dir).path(FEED_FILES)
    for schedule in (Schedule(max_segments=1), Schedule()):
        files = replay_by_time(
            spark,
            source_path,
            f"{work_dir}/replay",
            schema=schemas.FILES_SCHEMA,
            time="modified_at",
            min_batches=2,
        )
        job = FeedFolder(spark, work_dir)
        job.run(files, schedule)
    return job.result()


def files_to_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files, stream the topic into an empty store and compute statistics for every month."""
    work_dir = scratch.create_temp_dir(spark, "chain")
    feeder = Feeder(spark, work_dir)
    feeder.send(Dataset(spark, data_dir).files())
    ingest_job = StoreReadings(spark, work_dir)
    ingest_job.run(feeder.topics.subscribe(MAIN_TOPIC))
    return MonthlyAggregator(spark, work_dir).keep(
        compute_monthly_statistics(ingest_job.result())
    )


def run_speed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feeder, analyzer and aggregator, and report each run's record count and throughput."""
    dataset = Dataset(spark, data_dir)
    work_dir = scratch.create_temp_dir(spark, "speed")
    analyzer = Analyzer(spark, work_dir)
    run_metrics = [
        Feeder(spark, work_dir).send(dataset.files()),
        *analyzer.run(create_log_source(analyzer, data_dir)),
        MonthlyAggregator(spark, work_dir).aggregate(dataset.readings()),
    ]
    return build_throughput_table(spark, run_metrics)
