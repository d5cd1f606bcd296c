"""DuckDB reference queries for the `message_log` plans, with exact counts for the approximate plans."""

from stationwatch.plans.shared_sql import (
    MEASURES,
    READING_COLUMNS,
    READING_KEY,
    parse_messages_sql,
    build_query,
    to_utc_sql,
)

PARSE_MESSAGES = build_query(f"""
    SELECT topic, msg_partition, msg_offset, msg_key, {READING_COLUMNS}, reading_time
    FROM all_messages WHERE well_formed""")

QUARANTINE_MESSAGES = build_query("""
    SELECT topic, msg_partition, msg_offset, msg_key, msg_value,
        CASE WHEN msg_value IS NULL THEN 'null_value'
             WHEN len(string_split(rtrim(msg_value, ','), ',')) < 13 THEN 'too_few_fields'
             WHEN bad_field IN (1, 2, 3, 4, 8, 10) THEN 'bad_integer'
             ELSE 'bad_number' END AS reason,
        if(reason LIKE 'bad%', bad_field, NULL)::INTEGER AS field_no
    FROM all_messages WHERE NOT well_formed""")

REPLAY_REPAIRED_MESSAGES = build_query(
    f"""
    SELECT topic, msg_partition, msg_offset, msg_key, if(well_formed, 'repaired', 'unrepairable') AS status,
        if(well_formed, msg_value, NULL) AS repaired_value, if(well_formed, wsid, NULL) AS wsid,
        if(well_formed, temperature, NULL) AS temperature
    FROM ({parse_messages_sql("mended")})""",
    unquoted=r"""
    SELECT topic, msg_partition, msg_offset, msg_key, [
        regexp_replace(f, '(?s)^"(.*)"$', '\1')
        FOR f IN string_split(msg_value, if(contains(msg_value, ','), ',', ';'))] AS parts
    FROM all_messages WHERE NOT well_formed""",
    mended=r"""
    SELECT * EXCLUDE (parts), array_to_string([
        if(n BETWEEN 2 AND 13,
           regexp_replace(replace(regexp_replace(trim(parts[n], ' '), '°C$', ''), chr(8722), '-'),
                          if(n IN (2, 3, 4, 5, 9, 11), '\.0$', '^$'), ''),
           parts[n])
        FOR n IN range(1, len(parts) + 1)], ',') AS msg_value
    FROM unquoted""",
)

_COMMITS = f"""
    SELECT DISTINCT * REPLACE ({to_utc_sql("committed_at")} AS committed_at) FROM consumer_offsets
    WHERE consumer IS NOT NULL AND committed_at IS NOT NULL"""
_SUBSCRIPTIONS = "SELECT DISTINCT consumer, topic, msg_partition FROM commits"

CONSUMER_LAG = build_query(
    """
    SELECT p.*, if(end_offset < committed_offset, 0, end_offset - committed_offset) AS lag_offsets,
        count(m.msg_offset) AS lag_messages,
        coalesce((epoch_us(p.slot_end) - epoch_us(arg_min(arrived_at, m.msg_offset))) / 1e6, 0) AS lag_seconds
    FROM positions p LEFT JOIN message_log m ON m.topic = p.topic AND m.msg_partition = p.msg_partition
        AND m.msg_offset < end_offset AND m.msg_offset >= coalesce(committed_offset, -9223372036854775807)
    GROUP BY consumer, p.topic, p.msg_partition, p.slot_end, committed_offset, end_offset""",
    commits=_COMMITS,
    subscriptions=_SUBSCRIPTIONS,
    moments="""
    SELECT consumer, topic, msg_partition,
        time_bucket(INTERVAL 2 SECOND, committed_at) + INTERVAL 2 SECOND AS slot_end
    FROM commits
    UNION SELECT consumer, topic, msg_partition, slot_end
    FROM subscriptions JOIN message_log USING (topic, msg_partition)""",
    positions="""
    SELECT *,
        (SELECT arg_max(msg_offset, (committed_at, commit_id)) FROM commits c
         WHERE c.consumer = s.consumer AND c.topic = s.topic AND c.msg_partition = s.msg_partition
             AND committed_at < s.slot_end) AS committed_offset,
        (SELECT max(msg_offset) + 1 FROM message_log m
         WHERE m.topic = s.topic AND m.msg_partition = s.msg_partition
             AND arrived_at < s.slot_end) AS end_offset
    FROM moments s""",
)

CONSUMER_DELIVERY_REPORT = build_query(
    """
    SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
        delays[(99 * len(delays) + 99) // 100] AS p99_delay, delays[-1] AS max_delay
    FROM by_minute""",
    commits=_COMMITS,
    subscriptions=_SUBSCRIPTIONS,
    stretches="""
    SELECT *, lag(msg_offset, 1, -9223372036854775807) OVER (
        PARTITION BY consumer, topic, msg_partition ORDER BY committed_at, commit_id) AS previous
    FROM commits""",
    covered="""
    SELECT consumer, m.topic, m.msg_partition, m.msg_offset, count(*) AS coverings,
        (epoch_us(min(committed_at)) - epoch_us(min(arrived_at))) / 1e6 AS delay
    FROM message_log m JOIN stretches c ON m.topic = c.topic AND m.msg_partition = c.msg_partition
        AND m.msg_offset >= previous AND m.msg_offset < c.msg_offset
    GROUP BY ALL""",
    by_minute="""
    SELECT consumer, topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS message_count,
        count(*) - count(delay) AS pending_count, count(*) FILTER (coverings > 1) AS repeated_count,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM subscriptions JOIN message_log USING (topic, msg_partition)
    LEFT JOIN covered USING (consumer, topic, msg_partition, msg_offset)
    GROUP BY ALL""",
)

PARTITION_LOAD = build_query(
    """
    SELECT topic, msg_partition, count(*) AS message_count,
        count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) FILTER (step > 1) AS hole_count, count(DISTINCT msg_key) AS key_count,
        first(msg_key ORDER BY key_size DESC, msg_key) AS top_key, max(key_size) AS top_key_count
    FROM stepped GROUP BY topic, msg_partition""",
    stepped="""
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_size,
        msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS step
    FROM weather_messages""",
)

SCATTERED_STATIONS = build_query(
    """
    SELECT topic, wsid, count(DISTINCT msg_partition) AS partition_count,
        first(msg_partition ORDER BY held DESC, msg_partition) AS home_partition,
        count(*) AS message_count, count(*) - max(held) AS stray_count,
        count(*) FILTER (msg_key IS DISTINCT FROM wsid) AS miskeyed_count
    FROM placed GROUP BY topic, wsid HAVING partition_count > 1""",
    placed="""
    SELECT *, count(*) OVER (PARTITION BY topic, wsid, msg_partition) AS held
    FROM all_messages WHERE well_formed""",
)

REKEY_MESSAGES_BY_STATION = build_query(
    """
    SELECT msg_partition, msg_offset, 'weather.bystation' AS topic, station AS msg_key, msg_value,
        old_key, old_key IS DISTINCT FROM station AS rekeyed,
        row_number() OVER (PARTITION BY station ORDER BY log_place) AS key_seq
    FROM originals""",
    originals="""
    SELECT *, msg_key AS old_key, split_part(msg_value, ',', 1) AS station
    FROM message_log WHERE topic = 'weather.rawdata' AND msg_value IS NOT NULL""",
)

RECONCILE_LOG_WITH_STORE = build_query(
    f"""
    SELECT {READING_KEY},
        CASE WHEN kept IS NULL THEN 'log_only' WHEN sent IS NULL THEN 'store_only'
             WHEN differing = 0 THEN 'same' ELSE 'changed' END AS status,
        if(status LIKE '%only', NULL, differing)::INTEGER AS changed_count,
        kept[1] AS stored_temperature, sent[1] AS log_temperature
    FROM paired""",
    paired=f"""
    SELECT *, len([n FOR n IN range(1, 9) IF sent[n] IS DISTINCT FROM kept[n]]) AS differing
    FROM (SELECT {READING_KEY}, {MEASURES} AS sent FROM winning_readings)
    FULL JOIN (SELECT {READING_KEY}, {MEASURES} AS kept FROM stored_readings) USING ({READING_KEY})""",
)

READING_REVISIONS = build_query(
    f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY {READING_KEY} ORDER BY version_no) AS valid_to
    FROM versions QUALIFY count(*) OVER (PARTITION BY {READING_KEY}) > 1""",
    compared=f"""
    SELECT *, {MEASURES} IS DISTINCT FROM
        lag({MEASURES}) OVER (PARTITION BY {READING_KEY} ORDER BY log_place) AS differs
    FROM main_readings""",
    numbered=f"""
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY {READING_KEY} ORDER BY log_place) AS version_no
    FROM compared""",
    versions=f"""
    SELECT {READING_KEY}, version_no, min(temperature) AS temperature, count(*) AS message_count,
        min(arrived_at) AS valid_from
    FROM numbered GROUP BY ALL""",
)

STREAM_TOPIC_UNION = build_query(f"""
    SELECT wsid, string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics, count(*) AS message_count,
        count(DISTINCT ({READING_KEY})) AS reading_count,
        min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM all_messages
    WHERE well_formed AND topic IN ('weather.rawdata', 'weather.backfill', 'weather.spare')
    GROUP BY wsid""")

STREAM_RATE_CAPPED_CATCH_UP = build_query(
    """
    SELECT (place - 1) // 10000 + 1 AS round_no, msg_partition, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) AS message_count,
        count(*) FILTER (NOT well_formed) AS malformed_count
    FROM backlog GROUP BY ALL""",
    backlog="""
    SELECT *, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS place
    FROM main_messages""",
)

STREAM_MESSAGE_THROUGHPUT = build_query("""
    SELECT topic, slot_end, count(*) AS message_count,
        count(*) FILTER (NOT well_formed) AS malformed_count,
        count(*) FILTER (msg_key IS NULL) AS unkeyed_count,
        coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes, count(*) / 2 AS per_second,
        (sum(count(*)) OVER (PARTITION BY topic ORDER BY slot_end))::BIGINT AS running_count
    FROM all_messages GROUP BY topic, slot_end""")

STREAM_DROP_RESENDS = build_query(
    """
    SELECT msg_partition, msg_offset, arrived_at, msg_key, msg_value FROM sent m
    WHERE NOT EXISTS (
        SELECT 1 FROM sent earlier
        WHERE earlier.msg_key IS NOT DISTINCT FROM m.msg_key
            AND earlier.msg_value IS NOT DISTINCT FROM m.msg_value
            AND earlier.log_place < m.log_place
            AND earlier.arrived_at >= m.arrived_at - INTERVAL 60 SECOND)""",
    sent="SELECT * FROM message_log WHERE topic = 'weather.rawdata'",
)

EXACT_KEY_COUNTS = build_query(
    "SELECT *, sum(key_count) OVER (PARTITION BY topic, minute_start)::BIGINT AS total FROM counts",
    counts="""
    SELECT topic, date_trunc('minute', arrived_at) AS minute_start, msg_key, count(*) AS key_count
    FROM message_log WHERE msg_key IS NOT NULL GROUP BY ALL""",
)

EXACT_REPORTING_STATIONS = build_query(
    """
    SELECT topic, slot_end + to_seconds(step) AS window_end, count(*) AS message_count,
        count(DISTINCT wsid) AS stations
    FROM (SELECT *, unnest([0, 2, 4]) AS step FROM all_messages WHERE well_formed) GROUP BY ALL"""
)
