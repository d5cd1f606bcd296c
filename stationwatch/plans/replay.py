"""Run a streaming job over a dataset's archived message log."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch import scratch
from stationwatch.settings import MAIN_TOPIC, AnalyzerSettings
from stationwatch.sources.capped import replay_by_offset
from stationwatch.sources.datasets import MESSAGE_LOG, Dataset
from stationwatch.sources.streams import StreamSource, replay_by_time, stream_archive
from stationwatch.streaming.job import StreamJob

ALL_TOPICS = None


def create_log_source(
    job: StreamJob, data_dir: str, topics: str | None = MAIN_TOPIC, min_batches: int = 1
) -> StreamSource:
    """Stream the log in arrival order if the job requires it, otherwise in cheaper storage order."""
    archive_path = Dataset(job.spark, data_dir).path(MESSAGE_LOG)
    if job.needs_arrival_order:
        replay_dir = f"{job.home}/replay"
        source = replay_by_time(
            job.spark, archive_path, replay_dir, slot=job.slot, min_batches=min_batches
        )
    else:
        source = stream_archive(job.spark, archive_path)
    return source if topics is ALL_TOPICS else source.on_topics(topics)


def create_backlog_source(
    job: StreamJob, data_dir: str, settings: AnalyzerSettings
) -> StreamSource:
    """Stream the full log as a backlog from the earliest offsets, applying the ingest rate limit."""
    archive_path = Dataset(job.spark, data_dir).path(MESSAGE_LOG)
    return replay_by_offset(
        job.spark, archive_path, job.path("source"), settings.topics, settings.batch_cap
    )


def replay_log(
    spark: SparkSession,
    data_dir: str,
    job_type: type[StreamJob],
    topics: str | None = MAIN_TOPIC,
    **settings,
) -> DataFrame:
    """Bootstrap a new job from the dataset's tables and replay the full log for the given topics."""
    dataset = Dataset(spark, data_dir)
    job = job_type(spark, scratch.create_temp_dir(spark, job_type.name), **settings)
    if job.history:
        job.start_from(
            dataset.readings() if job.history == "readings" else dataset.monthly()
        )
    job.run(create_log_source(job, data_dir, topics))
    return job.result()
