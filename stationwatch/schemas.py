"""Schemas and keys of the tables that the jobs read and write."""

MESSAGES_SCHEMA = (
    "msg_offset BIGINT, topic STRING, msg_partition BIGINT, arrived_at TIMESTAMP, "
    "msg_key STRING, msg_value STRING"
)
READINGS_SCHEMA = (
    "wsid STRING, date STRING, year INT, month INT, day INT, hour INT, "
    "temperature DOUBLE, dewpoint DOUBLE, pressure DOUBLE, wind_direction INT, wind_speed DOUBLE, "
    "sky_condition INT, sky_condition_text STRING, one_hour_precip DOUBLE, six_hour_precip DOUBLE"
)
STATISTICS_SCHEMA = (
    "high DOUBLE, low DOUBLE, mean DOUBLE, variance DOUBLE, stdev DOUBLE"
)
MONTHLY_SCHEMA = (
    f"wsid STRING, year INT, month INT, {STATISTICS_SCHEMA}, update_time TIMESTAMP"
)
AVERAGES_SCHEMA = "wsid STRING, event_time TIMESTAMP, temperature_moving_avg DOUBLE"
FILES_SCHEMA = "file_name STRING, modified_at TIMESTAMP, content BINARY"
STATIONS_SCHEMA = (
    "wsid STRING, station_name STRING, region_name STRING, district STRING, "
    "latitude DOUBLE, longitude DOUBLE, elevation DOUBLE"
)
REVIEWS_SCHEMA = "review_id BIGINT, wsid STRING, reading_time TIMESTAMP, faulty BOOLEAN"
CONSUMER_OFFSETS_SCHEMA = (
    "commit_id BIGINT, consumer STRING, topic STRING, msg_partition BIGINT, msg_offset BIGINT, "
    "committed_at TIMESTAMP"
)
ARCHIVED_TEMPERATURES_SCHEMA = "wsid STRING, date STRING, year INT, month INT, day INT, hour INT, temperature DOUBLE"
REQUESTS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, args ARRAY<STRING>"

# A message's position in the log. Sorting by these columns gives "log order".
LOG_POSITION_SCHEMA = (
    "arrived_at TIMESTAMP, topic STRING, msg_partition BIGINT, msg_offset BIGINT"
)
LOG_ORDER = ("arrived_at", "topic", "msg_partition", "msg_offset")

# `date` is a string, so '2008-3-1' and '2008-03-01' produce different keys.
READING_KEY = ("wsid", "date", "year", "month", "day", "hour")
STATION_MONTH_KEY = ("wsid", "year", "month")
NUMERIC_MEASURES = (
    "temperature",
    "dewpoint",
    "pressure",
    "wind_direction",
    "wind_speed",
    "sky_condition",
    "one_hour_precip",
    "six_hour_precip",
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
