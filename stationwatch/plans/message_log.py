"""Plans for parsing, auditing and repairing the message log."""

from pyspark.sql import DataFrame, SparkSession

from stationwatch import schemas, scratch
from stationwatch.jobs.repair import Repairer
from stationwatch.operators import consumers, message_log, parsing
from stationwatch.operators.ordering import with_row_number
from stationwatch.plans.replay import ALL_TOPICS, create_backlog_source, replay_log
from stationwatch.settings import AnalyzerSettings
from stationwatch.sources.datasets import Dataset
from stationwatch.sources.stores import get_quarantine_table
from stationwatch.sources.topics import create_folder_topics
from stationwatch.streaming import ingest, sequences, windowed


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed messages from all topics into typed readings with source metadata."""
    return parsing.parse(Dataset(spark, data_dir).messages()).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_key",
        *schemas.parse_column_types(schemas.READINGS_SCHEMA),
        "reading_time",
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine malformed messages with their rejection reasons. In strict mode, fail if any exist."""
    quarantine_table = get_quarantine_table(
        spark, scratch.create_temp_dir(spark, "quarantine")
    )
    quarantine_table.write(
        parsing.get_rejected_messages(Dataset(spark, data_dir).messages(), strict)
    )
    return quarantine_table.read().drop("arrived_at")


def replay_repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish malformed messages where possible, and report each message's status."""
    repairer = Repairer(spark, scratch.create_temp_dir(spark, "repair"))
    repairer.work_off(
        parsing.validate(Dataset(spark, data_dir).messages()).filter("NOT well_formed")
    )
    return repairer.report()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer and partition over time, in offsets, messages and seconds."""
    dataset = Dataset(spark, data_dir)
    return consumers.compute_consumer_lag(
        dataset.consumer_offsets(), dataset.messages()
    )


def consumer_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's commit latency and counts of uncommitted and redelivered messages."""
    dataset = Dataset(spark, data_dir)
    return consumers.build_delivery_report(
        dataset.consumer_offsets(), dataset.messages()
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's message count, most frequent key and offset gaps."""
    return message_log.compute_partition_load(
        Dataset(spark, data_dir).messages()
    ).select(
        "topic",
        "msg_partition",
        "message_count",
        "topic_share",
        "first_offset",
        "last_offset",
        "hole_count",
        "key_count",
        "top_key",
        "top_key_count",
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters per topic and minute: all keys with at least 2% of messages, none below 1%."""
    return message_log.find_heavy_hitters(Dataset(spark, data_dir).messages())


def scattered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose messages span multiple partitions of a topic, so ordering is not guaranteed."""
    return message_log.find_multi_partition_stations(
        parsing.parse(Dataset(spark, data_dir).messages())
    )


def rekey_messages_by_station(
    spark: SparkSession, data_dir: str, target: str = "weather.bystation"
) -> DataFrame:
    """Republish the main topic keyed by station. `key_seq` is the per-key order in the output topic."""
    topics = create_folder_topics(spark, scratch.create_temp_dir(spark, "rekey"))
    messages = parsing.on_topics(Dataset(spark, data_dir).messages())
    topics.publish(
        target, message_log.rekey_by_station(messages), message_log.REKEY_ORDER
    )
    published = topics.read(target, *message_log.REKEY_HEADERS)
    return with_row_number(
        published, ["msg_key"], ["msg_offset"], "key_seq"
    ).selectExpr(
        "source_partition AS msg_partition",
        "source_offset AS msg_offset",
        "topic",
        "msg_key",
        "msg_value",
        "old_key",
        "NOT old_key <=> msg_key AS rekeyed",
        "key_seq",
    )


def reconcile_log_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which readings a log replay would insert, update, rewrite unchanged or leave untouched."""
    dataset = Dataset(spark, data_dir)
    log_readings = parsing.parse(parsing.on_topics(dataset.messages()))
    return message_log.reconcile(log_readings, dataset.readings())


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected reading, including those overwritten by upserts."""
    messages = parsing.on_topics(Dataset(spark, data_dir).messages())
    return message_log.build_revision_history(parsing.parse(messages))


def stream_topic_union(
    spark: SparkSession,
    data_dir: str,
    topics: str = "weather.rawdata,weather.backfill,weather.rawdata,weather.spare",
) -> DataFrame:
    """Read multiple topics as one stream and summarize the delivered messages per station."""
    return replay_log(spark, data_dir, ingest.Deliveries, topics)


def stream_rate_capped_catch_up(
    spark: SparkSession, data_dir: str, max_rate: int = AnalyzerSettings.max_rate
) -> DataFrame:
    """Consume the main topic backlog under the analyzer's rate limit and report each batch's offsets."""
    job = ingest.BatchLedger(spark, scratch.create_temp_dir(spark, "catch-up"))
    job.run(create_backlog_source(job, data_dir, AnalyzerSettings(max_rate=max_rate)))
    return job.result().drop("topic")


def stream_message_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed messages and bytes per topic and slot, with rate and running total."""
    return replay_log(spark, data_dir, windowed.Throughput, ALL_TOPICS)


def stream_approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of reporting stations per topic and sliding window."""
    return replay_log(spark, data_dir, windowed.ReportingStations, ALL_TOPICS)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the main topic, dropping messages already seen in the previous 60 seconds."""
    return replay_log(spark, data_dir, sequences.DeduplicateMessages)
