"""Shared SQL fragments for the DuckDB reference queries that define the plans' expected results.

The queries favour readability over scalability and share no code with the Spark implementation.
"""

import re

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[dDfF]?)"
)

READING_KEY = "wsid, date, year, month, day, hour"
READING_COLUMNS = f"""{READING_KEY}, temperature, dewpoint, pressure, wind_direction, wind_speed,
    sky_condition, sky_condition_text, one_hour_precip, six_hour_precip"""
MEASURES = """[temperature, dewpoint, pressure, wind_direction, wind_speed, sky_condition,
    one_hour_precip, six_hour_precip]"""


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_INTEGER_PATTERN}') THEN try_cast({expr} AS INTEGER) END"


def _parse_number_sql(expr: str) -> str:
    integer_part, fraction, exponent = (
        rf"regexp_extract({expr}, '[xX]([^.pP]*)\.?([^pP]*)[pP]([+-]?[0-9]+)', {group})"
        for group in (1, 2, 3)
    )
    hex_expr = f"""if({expr} LIKE '-%', -1, 1) * try_cast('0x' || {integer_part} || {fraction} AS BIGINT)
        * pow(2, try_cast({exponent} AS DOUBLE) - 4 * length({fraction}))"""
    return f"""CASE WHEN NOT regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN NULL
        WHEN {expr} ILIKE '%0x%' THEN {hex_expr}
        ELSE try_cast(rtrim({expr}, 'dDfF') AS DOUBLE) END"""


def parse_messages_sql(source: str) -> str:
    """Return SQL that parses msg_value and reports the index of the first invalid field as bad_field."""
    return rf"""
    SELECT *, coalesce(len(fields) >= 13 AND bad_field IS NULL, false) AS well_formed,
        {_READING_TIME} AS reading_time
    FROM (
        SELECT *, fields[1] AS wsid, concat_ws('-', fields[2], fields[3], fields[4]) AS date,
            ints[2] AS year, ints[3] AS month, ints[4] AS day, ints[5] AS hour,
            numbers[6] AS temperature, numbers[7] AS dewpoint, numbers[8] AS pressure,
            ints[9] AS wind_direction, numbers[10] AS wind_speed, ints[11] AS sky_condition,
            fields[12] AS sky_condition_text, numbers[12] AS one_hour_precip,
            numbers[13] AS six_hour_precip,
            [n FOR n IN range(1, 13)
               IF if(n IN (1, 2, 3, 4, 8, 10), ints[n + 1], numbers[n + 1]) IS NULL][1] AS bad_field
        FROM (
            SELECT *, [{parse_integer_sql("f")} FOR f IN fields] AS ints,
                [{_parse_number_sql("f")} FOR f IN trimmed] AS numbers
            FROM (
                SELECT *, string_split(msg_value, ',') AS fields,
                    string_split_regex(msg_value, '[\x00-\x20]*,[\x00-\x20]*|[\x00-\x20]+$') AS trimmed
                FROM {source})))"""


def measured(*columns: str) -> str:
    """Return a SQL predicate that checks every column is finite and not the missing-value sentinel."""
    return " AND ".join(
        f"isfinite({column}) AND {column} <> -9999" for column in columns
    )


def statistics_sql(column: str = "temperature") -> str:
    """Return SQL for high, low, mean, variance and stdev, with IEEE semantics for NaN and infinities."""
    variance = f"""if(bool_and(isfinite({column})),
        var_pop({column}) FILTER (isfinite({column})), 'NaN'::DOUBLE)"""
    return f"""max({column}) AS high, if(isnan(max({column})), 'NaN'::DOUBLE, min({column})) AS low,
        sum({column}) / count({column}) AS mean, {variance} AS variance, sqrt({variance}) AS stdev"""


def outside_band_sql(column: str = "temperature", threshold: str = "0.3") -> str:
    """Return a SQL predicate for values outside the relative band around the `average` column."""
    return f"""(NOT isnan({column}) AND NOT isnan(average)
        AND ({column} > average * (1 + {threshold}) + 1e-9
             OR {column} < average * (1 - {threshold}) - 1e-9))"""


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


_READING_TIME = """CASE WHEN year BETWEEN 1900 AND 2100 AND hour BETWEEN 0 AND 23
    THEN try(make_timestamp(year, month, day, hour, 0, 0)) END"""

# CTEs in dependency order: each references only base tables and earlier CTEs.
_SHARED_CTES = {
    "message_log": f"""
        SELECT * REPLACE ({to_utc_sql("arrived_at")} AS arrived_at),
            time_bucket(INTERVAL 2 SECOND, {to_utc_sql("arrived_at")}) + INTERVAL 2 SECOND AS slot_end,
            row_number() OVER (ORDER BY arrived_at, topic, msg_partition, msg_offset) AS log_place
        FROM weather_messages""",
    "all_messages": parse_messages_sql("message_log"),
    "main_messages": "SELECT * FROM all_messages WHERE topic = 'weather.rawdata'",
    "main_readings": "SELECT * FROM main_messages WHERE well_formed",
    "keyed_readings": "SELECT * FROM main_readings WHERE msg_key IS NOT NULL",
    "winning_readings": f"""
        SELECT * FROM main_readings QUALIFY log_place = max(log_place) OVER (PARTITION BY {READING_KEY})""",
    "upserted_store": f"""
        SELECT {READING_COLUMNS} FROM winning_readings UNION ALL
        SELECT {READING_COLUMNS} FROM stored_readings ANTI JOIN winning_readings USING ({READING_KEY})""",
    "logged_series": """
        SELECT * FROM main_readings WHERE reading_time IS NOT NULL
        QUALIFY log_place = max(log_place) OVER (PARTITION BY wsid, reading_time)""",
    "window_means": """
        SELECT msg_key AS wsid, slot_end + to_seconds(step) AS event_time,
            sum(temperature) / count(*) AS temperature_moving_avg, count(*) AS reading_count
        FROM (SELECT *, unnest([0, 2, 4]) AS step FROM keyed_readings) GROUP BY ALL""",
    "judged_readings": """
        SELECT *, count(*) OVER recent AS window_count,
            sum(temperature) OVER recent / count(*) OVER recent AS average
        FROM keyed_readings
        WINDOW recent AS (PARTITION BY msg_key ORDER BY slot_end RANGE INTERVAL 4 SECOND PRECEDING)""",
    "alerting_readings": f"SELECT * FROM judged_readings WHERE {outside_band_sql()}",
    "timed_store": f"SELECT *, {_READING_TIME} AS reading_time FROM stored_readings",
    "hourly_series": """
        SELECT * FROM timed_store WHERE reading_time IS NOT NULL
        QUALIFY date = min(date) OVER (PARTITION BY wsid, reading_time)""",
    "temperature_series": f"SELECT * FROM hourly_series WHERE {measured('temperature')}",
    "sound_months": f"""
        SELECT * FROM monthly_temperature
        WHERE year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12 AND variance >= 0
            AND {measured("high", "low", "mean", "variance", "stdev")}""",
    "placed_stations": """
        SELECT wsid, radians(latitude) AS lat, radians(longitude) AS lon FROM weather_stations
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180""",
    "neighbour_pairs": """
        SELECT a.wsid, b.wsid AS neighbour FROM placed_stations a JOIN placed_stations b
        ON a.wsid <> b.wsid AND 50 >= 2 * 6371 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)))""",
    # Split the content as hex-encoded bytes. msg_value is null for lines that are not valid UTF-8.
    "file_lines": r"""
        SELECT file_name, modified_at, line_no, try(decode(unhex(replace(piece, ' ', '')))) AS msg_value
        FROM (
            SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
            FROM (
                SELECT file_name, modified_at, string_split_regex(
                    regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0D 0A |0D |0A ') AS pieces
                FROM feed_files))
        WHERE line_no < len(pieces) OR piece <> ''""",
    "sent_lines": """
        SELECT *, split_part(msg_value, ',', 1) AS msg_key FROM file_lines
        WHERE NOT starts_with(file_name, '.')
        QUALIFY NOT bool_or(msg_value IS NULL OR regexp_full_match(msg_value, ',+'))
            OVER (PARTITION BY file_name ORDER BY line_no)""",
}


def build_query(select: str, **local_ctes: str) -> str:
    """Build a complete query from a SELECT, its local CTEs and the shared CTEs they depend on."""
    ctes = dict(local_ctes)
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *ctes.values()])):
            ctes = {name: definition, **ctes}
    definitions = ",\n".join(
        f"{name} AS ({definition})" for name, definition in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\n{select}" if ctes else select
