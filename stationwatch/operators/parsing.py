"""Parsing of messages into typed readings, with rejection reasons for malformed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.functions import lines
from stationwatch.functions.clock import hour_start, reading_hour
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.settings import MAIN_TOPIC, parse_topic_names


def on_topics(messages: DataFrame, topics: str = MAIN_TOPIC) -> DataFrame:
    """Filter messages to a comma-separated list of topics."""
    return messages.filter(F.col("topic").isin(parse_topic_names(topics)))


def validate(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add the well_formed column if it is not already present.

    In strict mode, a malformed message fails the job with its topic, partition and offset in the error.
    """
    if "well_formed" in messages.columns:
        return messages
    well_formed = lines.is_well_formed("msg_value")
    if strict:
        error_message = F.format_string(
            "malformed message in %s, partition %s, offset %s",
            "topic",
            "msg_partition",
            "msg_offset",
        )
        well_formed = F.when(well_formed, True).otherwise(F.raise_error(error_message))
    return messages.withColumn("well_formed", well_formed)


def parse(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return well-formed messages with their parsed reading columns.

    hour_no and reading_time identify the reading's hour, and are null if its date or hour is invalid.
    """
    valid_messages = (
        validate(messages, strict).filter("well_formed").drop("well_formed")
    )
    return (
        valid_messages.withColumn(
            "fields", with_pushdown_barrier(lines.split_fields("msg_value"))
        )
        .selectExpr(*valid_messages.columns, *lines.reading_columns("fields"))
        .withColumn("hour_no", reading_hour())
        .withColumn("reading_time", hour_start("hour_no"))
    )


def get_rejected_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return malformed messages with a rejection reason and the index of the first invalid field.

    The reason is null_value, too_few_fields, bad_integer or bad_number. field_no is null for the
    first two. Trailing empty fields are treated as missing.
    """
    int_field_indexes = [
        index for index, (_, data_type) in enumerate(lines.FIELDS) if data_type == "INT"
    ]
    has_all_fields = F.expr(f"size(fields) >= {len(lines.FIELDS)}")
    reason = F.expr(f"""CASE WHEN msg_value IS NULL THEN 'null_value'
                 WHEN field_no IS NULL THEN 'too_few_fields'
                 WHEN field_no IN {tuple(int_field_indexes)} THEN 'bad_integer'
                 ELSE 'bad_number' END""")
    return (
        validate(messages, strict)
        .filter("NOT well_formed")
        .withColumn("fields", lines.split_fields("trim(TRAILING ',' FROM msg_value)"))
        .withColumn(
            "field_no", F.when(has_all_fields, lines.first_invalid_field("fields"))
        )
        .withColumn("reason", reason)
        .drop("well_formed", "fields")
    )


def filter_keyed_messages(messages: DataFrame) -> DataFrame:
    """Keep well-formed messages with a non-null key. An empty string counts as a key."""
    return validate(messages).filter("msg_key IS NOT NULL AND well_formed")


def drop_future_readings(readings: DataFrame) -> DataFrame:
    """Drop parsed messages whose reading time is invalid or later than their arrival time."""
    return readings.filter("reading_time <= arrived_at")
