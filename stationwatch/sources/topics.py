"""Publish/subscribe topics backed by the file system or Kafka.

A message is a row with a nullable msg_key and a msg_value. Any other columns are sent as message
headers.
"""

import hashlib
import itertools
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationwatch import schemas, scratch
from stationwatch.session import persisted, get_shuffle_partition_count
from stationwatch.settings import (
    TOPIC_PARTITIONS,
    is_valid_topic_name,
    validate_topic_name,
    parse_topic_names,
)
from stationwatch.sources.capped import RateLimitedLog, partition_lane
from stationwatch.sources.streams import StreamSource, get_max_bytes_per_batch
from stationwatch.sources.tables import WRITE, TableLayout, LogTable

# The low bits of monotonically_increasing_id, which hold the row index within a Spark partition.
_ROW_INDEX_MASK = 2**33 - 1


class IngestRateLimit(NamedTuple):
    """The maximum messages per partition per batch, and the reader's checkpoint directory."""

    messages: int
    folder: str


class Topics(Protocol):
    """The message log interface used by jobs."""

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> int:
        """Publish messages, sorted by `order_by` within each key, and return the number sent.

        `label` is an idempotency key: backends that track labels use it to skip duplicate deliveries.
        """

    def subscribe(
        self, topics: str, rate_limit: IngestRateLimit | None = None
    ) -> StreamSource:
        """Subscribe to a comma-separated list of topics as one stream, from the earliest offsets."""

    def read(self, topic: str, *headers: str) -> DataFrame:
        """Read all messages currently in a topic, including the headers specified as "name TYPE"."""


class FolderTopics:
    """Topics stored as Parquet tables under one directory, with exactly-once delivery.

    Offsets are topic-wide rather than per partition. Each topic supports one publisher at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int):
        self.spark = spark
        self.folder = folder
        self.partitions = partitions

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> int:
        headers = [
            f"{name} {dtype}"
            for name, dtype in messages.dtypes
            if name in _get_header_columns(messages)
        ]
        table = self._table(topic, *headers)
        if table.has(label):
            return 0
        if order_by:
            # Range partitioning spreads even a single key across tasks and keeps its files in order.
            sort_columns = ["msg_key", *order_by]
            partitioned_df = messages.repartitionByRange(
                get_shuffle_partition_count(self.spark, messages.count()), *sort_columns
            )
            # Range bounds are resampled if a cache is dropped, so checkpoint to keep the partitions stable.
            messages = scratch.checkpoint(
                partitioned_df.sortWithinPartitions(*sort_columns)
            )
        with nullcontext() if order_by else persisted(messages):
            counts = dict(messages.groupBy(F.spark_partition_id()).count().collect())
            if not counts:
                return 0
            sizes = [
                counts.get(partition_id, 0) for partition_id in range(max(counts) + 1)
            ]
            *start_offsets, end_offset = itertools.accumulate(sizes, initial=table.end)
            start_expr = f"array({', '.join(f'{offset}L' for offset in start_offsets)})[spark_partition_id()]"
            records = messages.withColumn("topic", F.lit(topic)).selectExpr(
                "*",
                f"pmod(hash(msg_key), {self.partitions}) AS msg_partition",
                f"{start_expr} + (monotonically_increasing_id() & {_ROW_INDEX_MASK}) AS msg_offset",
                "current_timestamp() AS arrived_at",
            )
            return table.write(records, label, end_offset)

    def subscribe(
        self, topics: str, rate_limit: IngestRateLimit | None = None
    ) -> StreamSource:
        names = [validate_topic_name(topic) for topic in parse_topic_names(topics)]
        # One lane per topic: writes are read oldest first, and all messages in a write arrive together.
        lanes = tuple(f"topic = '{name}'" for name in names)
        if rate_limit:
            limited_log = RateLimitedLog(
                self.spark,
                rate_limit.folder,
                topics,
                self._read_from,
                rate_limit.messages,
            )
            return StreamSource.polling(self.spark, limited_log, lanes)
        reader = self.spark.readStream.schema(schemas.MESSAGES_SCHEMA)
        reader = reader.option(
            "maxBytesPerTrigger", get_max_bytes_per_batch(self.spark)
        )
        return StreamSource(
            reader.parquet(f"{self.folder}/{{{','.join(names)}}}/{WRITE}=*"),
            lanes=lanes,
        )

    def read(self, topic: str, *headers: str) -> DataFrame:
        return self._table(topic, *headers).read()

    def _read_from(self, spark: SparkSession, topic: str, offset: int) -> DataFrame:
        table = self._table(topic)
        return LogTable(spark, table.path, table.layout).read_from(offset)

    def _table(self, topic: str, *headers: str) -> LogTable:
        # Topic names can come from untrusted data, so hash invalid ones to prevent path traversal.
        name = (
            topic
            if is_valid_topic_name(topic)
            else f"+{hashlib.sha256(topic.encode()).hexdigest()}"
        )
        return LogTable(
            self.spark,
            f"{self.folder}/{name}",
            TableLayout(", ".join([schemas.MESSAGES_SCHEMA, *headers])),
        )


class KafkaTopics:
    """Kafka topics with at-least-once delivery. Requires Spark's Kafka connector.

    `partitions` is the partition count per topic. The connector only supports a total rate limit, which
    it splits across partitions in proportion to their lag. Large partitions are read by multiple tasks.
    """

    connector = "kafka"
    _MESSAGE_COLUMNS = (
        "offset AS msg_offset",
        "topic",
        "bigint(partition) AS msg_partition",
        "timestamp AS arrived_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        partitions: int = TOPIC_PARTITIONS,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        order_by: Sequence[str] = (),
        label: str | None = None,
    ) -> int:
        columns = ["msg_key AS key", "msg_value AS value"]
        if headers := _get_header_columns(messages):
            pairs = [
                f"struct('{name}' AS key, binary(string({name})) AS value)"
                for name in headers
            ]
            columns.append(f"array({', '.join(pairs)}) AS headers")
        if order_by:
            # Kafka preserves per-key ordering only if a single producer sends all of a key's messages.
            messages = messages.repartition("msg_key").sortWithinPartitions(
                "msg_key", *order_by
            )
        observation = Observation()
        records = messages.selectExpr(*columns).observe(
            observation, F.expr("count(*) AS count")
        )
        records.write.format(self.connector).mode("append").options(
            topic=topic, **self.options
        ).save()
        return observation.get["count"]

    def subscribe(
        self, topics: str, rate_limit: IngestRateLimit | None = None
    ) -> StreamSource:
        names = [validate_topic_name(topic) for topic in parse_topic_names(topics)]
        lanes = tuple(
            itertools.starmap(
                partition_lane, itertools.product(names, range(self.partitions))
            )
        )
        options = {"subscribe": ",".join(names), "startingOffsets": "earliest"}
        if rate_limit:
            options["maxOffsetsPerTrigger"] = str(rate_limit.messages * len(lanes))
        records = self._load(self.spark.readStream, options)
        return StreamSource(records.selectExpr(*self._MESSAGE_COLUMNS), lanes=lanes)

    def read(self, topic: str, *headers: str) -> DataFrame:
        records = self._load(
            self.spark.read, {"subscribe": topic, "includeHeaders": "true"}
        )
        header_columns = [
            f"CAST(string(map_from_entries(headers)['{name}']) AS {dtype}) AS {name}"
            for name, dtype in map(str.split, headers)
        ]
        return records.selectExpr(*self._MESSAGE_COLUMNS, *header_columns)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, options: dict[str, str]
    ) -> DataFrame:
        defaults = {"minPartitions": str(get_shuffle_partition_count(self.spark))}
        return (
            reader.format(self.connector)
            .options(**defaults | options | self.options)
            .load()
        )


def create_folder_topics(
    spark: SparkSession, base_dir: str, partitions: int = TOPIC_PARTITIONS
) -> FolderTopics:
    """Create the file-backed topics that jobs use by default."""
    return FolderTopics(spark, f"{base_dir}/topics", partitions)


def _get_header_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name not in ("msg_key", "msg_value")]
