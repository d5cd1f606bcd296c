"""Audit and repair operators for a message log."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.lines import field_text
from stationwatch.operators.ordering import OrderedRows, keep_max_per_key
from stationwatch.schemas import LOG_ORDER, NUMERIC_MEASURES, READING_KEY

# Headers that record a republished message's original key and log position.
REKEY_HEADERS = ("old_key STRING", "source_partition BIGINT", "source_offset BIGINT")
REKEY_ORDER = ("source_arrived_at", "source_topic", "source_partition", "source_offset")

_PARTITION_KEY = ["topic", "msg_partition"]
# A frequent-items sketch with n entries has a count error below _SKETCH_ERROR / n of its input size.
_SKETCH_ERROR = 3.5


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, share of its topic, offset range and most frequent key."""
    key_stats = messages.groupBy(*_PARTITION_KEY, "msg_key").agg(
        F.expr("count(*) AS messages"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
    )
    non_null_key_filter = "FILTER (WHERE msg_key IS NOT NULL)"
    partition_stats = key_stats.groupBy(*_PARTITION_KEY).agg(
        F.expr("sum(messages) AS message_count"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("count(msg_key) AS key_count"),
        F.expr(
            f"min_by(msg_key, struct(-messages, msg_key)) {non_null_key_filter} AS top_key"
        ),
        F.expr(f"coalesce(max(messages) {non_null_key_filter}, 0) AS top_key_count"),
    )
    topic_size = F.sum("message_count").over(Window.partitionBy("topic"))
    partition_load = partition_stats.withColumn(
        "topic_share", F.col("message_count") / topic_size
    )
    return partition_load.join(count_offset_gaps(messages), _PARTITION_KEY)


def count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the gaps in each partition's offsets as hole_count.

    To avoid a sort, offsets are packed into a bitmap of 64-bit words. Except for the first offset,
    each offset whose preceding bit is unset marks the end of a gap.
    """
    bitmaps = messages.groupBy(
        *_PARTITION_KEY, F.expr("shiftright(msg_offset, 6) AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS present"))
    shifted_bitmaps = bitmaps.selectExpr(
        *_PARTITION_KEY,
        """inline(array(
            struct(word, present, shiftleft(present, 1) AS preceded),
            struct(word + 1 AS word, 0L AS present, shiftrightunsigned(present, 63) AS preceded)))""",
    )
    range_start_counts = shifted_bitmaps.groupBy(*_PARTITION_KEY, "word").agg(
        F.expr("bit_count(bit_or(present) & ~bit_or(preceded)) AS starts")
    )
    return range_start_counts.groupBy(*_PARTITION_KEY).agg(
        F.expr("sum(starts) - 1 AS hole_count")
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.015, max_error: float = 0.002
) -> DataFrame:
    """Find keys with approximately `min_share` or more of a topic's keyed messages in a minute.

    Counts are estimated with a fixed-size sketch and are accurate to within `max_error` of the group size.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    sketch_size = max(top_k, math.ceil(_SKETCH_ERROR / max_error))
    top_keys_by_minute = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("topic", F.window("arrived_at", "1 minute"))
        .agg(
            F.expr("count(*) AS group_count"),
            F.expr(f"approx_top_k(msg_key, {top_k}, {sketch_size}) AS leaders"),
        )
    )
    return (
        top_keys_by_minute.selectExpr(
            "topic", "window.start AS minute_start", "group_count", "inline(leaders)"
        )
        .filter(f"count >= {min_share}D * group_count")
        .selectExpr(
            "topic",
            "minute_start",
            "item AS msg_key",
            "group_count",
            "count AS count_estimate",
        )
    )


def find_multi_partition_stations(parsed_messages: DataFrame) -> DataFrame:
    """Find stations whose readings span multiple partitions of a topic, which breaks ordering.

    home_partition has the most messages, and stray_count counts those in other partitions.
    miskeyed_count counts messages not keyed by station, showing whether rekeying would help.
    """
    partition_counts = parsed_messages.groupBy("wsid", *_PARTITION_KEY).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(NOT msg_key <=> wsid) AS miskeyed"),
    )
    return (
        partition_counts.groupBy("topic", "wsid")
        .agg(
            F.expr("count(*) AS partition_count"),
            F.expr(
                "min_by(msg_partition, struct(-messages, msg_partition)) AS home_partition"
            ),
            F.expr("sum(messages) AS message_count"),
            F.expr("sum(messages) - max(messages) AS stray_count"),
            F.expr("sum(miskeyed) AS miskeyed_count"),
        )
        .filter("partition_count > 1")
    )


def rekey_by_station(messages: DataFrame) -> DataFrame:
    """Rekey non-null messages by their first field, keeping the original key and position as headers."""
    return messages.filter("msg_value IS NOT NULL").select(
        field_text("msg_value", 0).alias("msg_key"),
        "msg_value",
        F.col("msg_key").alias("old_key"),
        *[
            F.col(column).alias(header)
            for column, header in zip(LOG_ORDER, REKEY_ORDER)
        ],
    )


def reconcile(parsed_messages: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Compare the latest message for each reading key with the stored reading.

    status is log_only, store_only, same or changed. For keys on both sides, changed_count is the
    number of numeric measures that differ, where NaN equals NaN.
    """

    def pack_measures(readings: DataFrame, alias: str) -> DataFrame:
        return readings.select(*READING_KEY, F.struct(*NUMERIC_MEASURES).alias(alias))

    log_readings = pack_measures(
        keep_max_per_key(parsed_messages, READING_KEY, LOG_ORDER), "logged"
    )
    changed_count_sql = " + ".join(
        f"int(NOT logged.{name} <=> kept.{name})" for name in NUMERIC_MEASURES
    )
    return (
        log_readings.join(
            pack_measures(stored_readings, "kept"), list(READING_KEY), "full"
        )
        .selectExpr(
            "*",
            f"IF(logged IS NULL OR kept IS NULL, NULL, {changed_count_sql}) AS changed_count",
        )
        .selectExpr(
            *READING_KEY,
            """CASE WHEN kept IS NULL THEN 'log_only'
                    WHEN logged IS NULL THEN 'store_only'
                    WHEN changed_count = 0 THEN 'same'
                    ELSE 'changed' END AS status""",
            "changed_count",
            "kept.temperature AS stored_temperature",
            "logged.temperature AS log_temperature",
        )
    )


def build_revision_history(parsed_messages: DataFrame) -> DataFrame:
    """Return every version of each corrected reading with its validity interval (SCD Type 2).

    A message starts a new version if any numeric measure differs from the previous message. Parsed
    messages are materialized so that hot key detection doesn't parse them again.
    """
    messages = parsed_messages.select(
        *READING_KEY, *LOG_ORDER, F.struct(*NUMERIC_MEASURES).alias("sent")
    )
    versioned = (
        OrderedRows.of(scratch.materialize(messages), READING_KEY, LOG_ORDER)
        .with_earlier(previous=("max", f"struct({', '.join(LOG_ORDER)}, sent)"))
        .with_columns(starts_version="int(NOT sent <=> previous.sent)")
        .with_earlier(versions_before=("sum", "starts_version"))
        .rows()
        .withColumn(
            "version_no", F.expr("coalesce(versions_before, 0) + starts_version")
        )
    )
    # A message that starts a version also closes the previous one, so emit a row for each.
    version_events = versioned.withColumn(
        "ends",
        F.expr(
            "explode(IF(starts_version = 1 AND version_no > 1, array(0, 1), array(0)))"
        ),
    )
    return (
        version_events.groupBy(*READING_KEY, F.expr("version_no - ends AS version_no"))
        .agg(
            F.expr("max(sent.temperature) FILTER (WHERE ends = 0) AS temperature"),
            F.expr("count_if(ends = 0) AS message_count"),
            F.expr("min(arrived_at) AS valid_from"),
            F.expr("max(arrived_at) FILTER (WHERE ends = 1) AS valid_to"),
        )
        .filter("version_no > 1 OR valid_to IS NOT NULL")
    )
