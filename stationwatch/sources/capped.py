"""Rate-limited reads of table-backed topics. Spark's file streams have no per-partition rate limit."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationwatch import schemas
from stationwatch.operators.ordering import with_row_number
from stationwatch.operators.parsing import on_topics
from stationwatch.operators.skew import get_hot_key_threshold
from stationwatch.session import clone_session, get_shuffle_partition_count
from stationwatch.settings import parse_topic_names
from stationwatch.sources.streams import PolledBatch, Poller, StreamSource
from stationwatch.sources.tables import (
    TableLayout,
    StateTable,
    AppendOnlyTable,
    create_empty_df,
)

# Reads a topic from a start offset in the given session. The result may include earlier messages.
TopicReader = Callable[[SparkSession, str, int], DataFrame]

_PARTITION_KEY = ("topic", "msg_partition")
_OFFSET_RANGES_SCHEMA = (
    "batch BIGINT, topic STRING, msg_partition BIGINT, first_offset BIGINT, last_offset BIGINT, "
    "message_count BIGINT"
)
_START_OFFSET_SENTINEL = -(2**63) - 1
_MAX_CACHED_BATCHES = 256
# Each batch has different offset literals in its query plans. For small batches, whole-stage codegen,
# adaptive query execution and cache compression all cost more than they save.
_SMALL_BATCH_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class RateLimitedLog(Poller):
    """Assigns each batch the next offset range of every partition, up to `max_per_partition` messages.

    Only the range bounds are computed and stored; batches read their messages in place. The limit counts
    messages, so offset gaps do not count towards it. A topic may grow, provided that new messages have
    higher offsets than all of its existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: str,
        reader: TopicReader,
        max_per_partition: int,
    ):
        self._spark = spark
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark))
        }
        self._small_batches = clone_session(spark, _SMALL_BATCH_CONF | shuffle_conf)
        self._topics = parse_topic_names(topics)
        self._read = reader
        self._cap = max_per_partition
        # Rows with a null batch carry forward each topic's last previously assigned offset.
        self._ranges = StateTable(
            spark, f"{folder}/offset_ranges", TableLayout(_OFFSET_RANGES_SCHEMA)
        )
        self._last_offsets: dict[str, int] = {}
        self._at_hand: dict[int, list[Row]] = {}
        self._known = range(0)

    def look(self, batch_id: int) -> bool:
        if self._ranges.has(str(batch_id)):
            return False
        start_offsets = {
            topic: self._last_offsets.get(topic, _START_OFFSET_SENTINEL) + 1
            for topic in self._topics
        }
        unread_df = self._messages(self._spark, start_offsets).select(
            *_PARTITION_KEY, "msg_offset"
        )
        prior_offsets = [
            {"topic": topic, "last_offset": offset}
            for topic, offset in self._last_offsets.items()
        ]
        unread_ranges = _runs(unread_df, str(batch_id)).collect()
        if all(row.message_count <= self._cap for row in unread_ranges):
            ranges_df = self._as_table(
                [*prior_offsets, *(row.asDict() for row in unread_ranges)]
            )
            self._at_hand, self._known = {batch_id: unread_ranges}, range(
                batch_id, batch_id + _MAX_CACHED_BATCHES
            )
            for row in sorted(unread_ranges, key=lambda row: row.last_offset):
                self._last_offsets[row.topic] = row.last_offset
        else:
            numbered_df = with_row_number(
                unread_df, _PARTITION_KEY, ["msg_offset"], "place"
            )
            ranges_df = _runs(
                numbered_df, f"{batch_id} + (place - 1) div {self._cap}"
            ).union(self._as_table(prior_offsets))
            self._known = range(0)
        self._ranges.write(ranges_df, str(batch_id))
        return True

    def batch(self, batch_id: int) -> PolledBatch:
        if batch_id not in self._known:
            self._fetch(range(batch_id, batch_id + _MAX_CACHED_BATCHES))
        offset_ranges = sorted(
            self._at_hand.get(batch_id, []), key=lambda row: -row.first_offset
        )
        predicates_by_topic = defaultdict(list)
        for row in offset_ranges:
            offset_predicate = (
                f"msg_offset >= {row.first_offset} AND msg_offset <= {row.last_offset}"
            )
            predicates_by_topic[row.topic].append(
                f"(msg_partition = {row.msg_partition} AND {offset_predicate})"
            )
        capped_ranges = (row for row in offset_ranges if row.message_count == self._cap)
        self.lagging = tuple(
            partition_lane(row.topic, row.msg_partition) for row in capped_ranges
        )
        start_offsets = {row.topic: row.first_offset for row in offset_ranges}
        filters = {
            topic: " OR ".join(predicates)
            for topic, predicates in predicates_by_topic.items()
        }
        message_count = sum(row.message_count for row in offset_ranges)
        spark = (
            self._small_batches
            if message_count <= get_hot_key_threshold(self._spark)
            else self._spark
        )
        return PolledBatch(self._messages(spark, start_offsets, filters), message_count)

    def _messages(
        self,
        spark: SparkSession,
        start_offsets: Mapping[str, int],
        filters: Mapping[str, str] | None = None,
    ) -> DataFrame:
        filters = filters or {
            topic: f"msg_offset >= {offset}" for topic, offset in start_offsets.items()
        }
        dfs = [
            self._read(spark, topic, offset).where(filters[topic])
            for topic, offset in start_offsets.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(spark, schemas.MESSAGES_SCHEMA)
        )

    def _as_table(self, offset_ranges: list[dict]) -> DataFrame:
        arrow_table = pa.Table.from_pylist(
            offset_ranges, to_arrow_schema(StructType.fromDDL(_OFFSET_RANGES_SCHEMA))
        )
        return self._spark.createDataFrame(arrow_table).coalesce(1)

    def _fetch(self, batch_ids: range) -> None:
        """Collect the offset ranges of a bounded set of batches and each topic's last assigned offset."""
        ranges_df = self._ranges.read()
        self._last_offsets = dict(
            ranges_df.groupBy("topic").agg(F.max("last_offset")).collect()
        )
        self._at_hand, self._known = defaultdict(list), batch_ids
        for row in ranges_df.where(
            F.col("batch").between(batch_ids[0], batch_ids[-1])
        ).collect():
            self._at_hand[row.batch].append(row)


def _runs(messages_df: DataFrame, batch_id_expr: str) -> DataFrame:
    return messages_df.groupBy(
        F.expr(f"bigint({batch_id_expr}) AS batch"), *_PARTITION_KEY
    ).agg(
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("count(*) AS message_count"),
    )


def partition_lane(topic: str, partition: int) -> str:
    """Return a SQL predicate that matches the messages of one topic partition."""
    return f"topic = '{topic}' AND msg_partition = {partition}"


def replay_by_offset(
    spark: SparkSession, path: str, folder: str, topics: str, max_per_partition: int
) -> StreamSource:
    """Replay topics from their earliest offsets, up to `max_per_partition` messages per partition per batch.

    Unlike a topic, an archive is unordered, so every batch would need a full scan. To avoid that, it is
    first sorted by offset and written to `folder`.
    """
    sort_columns = (*_PARTITION_KEY, "msg_offset")
    sorted_log = AppendOnlyTable(
        spark,
        f"{folder}/log",
        TableLayout(schemas.MESSAGES_SCHEMA, sort_by=sort_columns),
    )
    archive_df = on_topics(
        spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(path), topics
    )
    sorted_log.write(archive_df.repartitionByRange(*sort_columns), "archive")

    @cache
    def read_topic(session: SparkSession, topic: str) -> DataFrame:
        return on_topics(
            AppendOnlyTable(session, sorted_log.path, sorted_log.layout).read(), topic
        )

    poller = RateLimitedLog(
        spark,
        folder,
        topics,
        lambda session, topic, _: read_topic(session, topic),
        max_per_partition,
    )
    return StreamSource.polling(spark, poller)
