"""DuckDB reference queries for the expected output of the `feeding` plans."""

from stationwatch.plans.shared_sql import (
    READING_KEY,
    parse_messages_sql,
    build_query,
    statistics_sql,
)

FEED_FILES_TO_MESSAGES = build_query("""
    SELECT file_name, line_no, 'weather.rawdata' AS topic, msg_key, msg_value,
        row_number() OVER (PARTITION BY msg_key ORDER BY file_name, line_no) AS key_seq
    FROM sent_lines""")

FEED_WITH_CONSTANT_KEY = build_query(
    """
    SELECT file_name, line_no, 'weather.backfill' AS topic, 'bulk-1' AS msg_key, msg_value,
        row_number() OVER (ORDER BY file_name, line_no) AS key_seq
    FROM readable""",
    readable="""
    SELECT * FROM file_lines WHERE NOT starts_with(file_name, '.')
    QUALIFY bool_and(msg_value IS NOT NULL) OVER (PARTITION BY file_name ORDER BY line_no)""",
)

FEED_FILE_REPORT = build_query(
    """
    SELECT file_name,
        CASE WHEN starts_with(file_name, '.') THEN 'hidden' WHEN byte_count = 0 THEN 'empty'
             WHEN sent_count < line_count THEN 'stopped' ELSE 'complete' END AS status,
        byte_count, line_count, if(status = 'stopped', sent_count + 1, NULL) AS stop_line,
        sent_count, malformed_count
    FROM counted""",
    checked=parse_messages_sql("sent_lines"),
    counted="""
    SELECT file_name, length(hex(content)) // 2 AS byte_count,
        (SELECT count(*) FROM file_lines WHERE file_name = f.file_name) AS line_count,
        (SELECT count(*) FROM checked WHERE file_name = f.file_name) AS sent_count,
        (SELECT count(*) FROM checked WHERE file_name = f.file_name AND NOT well_formed)
            AS malformed_count
    FROM feed_files f""",
)

STREAM_FEED_FOLDER = build_query("""
    SELECT msg_key, count(*) AS message_count, count(DISTINCT file_name) AS file_count,
        last(file_name ORDER BY modified_at, file_name, line_no) AS last_file,
        last(msg_value ORDER BY modified_at, file_name, line_no) AS last_line
    FROM sent_lines GROUP BY msg_key""")

FILES_TO_MONTHLY_STATS = build_query(
    f"SELECT wsid, year, month, count(*) AS reading_count, {statistics_sql()} FROM kept GROUP BY ALL",
    kept=f"""
    SELECT * FROM ({parse_messages_sql("sent_lines")}) WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY {READING_KEY} ORDER BY file_name DESC, line_no DESC) = 1""",
)

# Expected record counts for the throughput metrics. Timings are nondeterministic, so they are excluded.
RECORDS_BY_JOB = build_query("""
    SELECT (SELECT count(*) FROM sent_lines) AS feeder, (SELECT count(*) FROM main_messages) AS analyzer,
        (SELECT count(temperature) FROM stored_readings) AS aggregator""")
