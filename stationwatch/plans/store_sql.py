"""What the plans in `store` return, in DuckDB SQL."""

from stationwatch.plans.shared_sql import MEASURES, build_query

_NEWEST_FIRST = "ORDER BY year DESC, month DESC, day DESC, hour DESC, date"

STATION_LOOKUP = f"""
    SELECT *, row_number() OVER ({_NEWEST_FIRST}) AS recency
    FROM stored_readings WHERE wsid = '104242:70707'"""

WRITE_READINGS_NEWEST_FIRST = f"""
    SELECT *, row_number() OVER (PARTITION BY wsid, date {_NEWEST_FIRST}) AS recency
    FROM stored_readings"""

COMPACT_READINGS = build_query(
    """
    SELECT h.* REPLACE (strftime(reading_time, '%Y-%m-%d') AS date), merged_count
    FROM hourly_series h JOIN spellings USING (wsid, reading_time)""",
    spellings="SELECT wsid, reading_time, count(*) AS merged_count FROM timed_store GROUP BY ALL",
)

# The line itself is left out, because engines spell the same number in different ways.
EXPORT_MONTH_AS_FEED = build_query(rf"""
    SELECT wsid, reading_time, row_number() OVER (PARTITION BY wsid ORDER BY reading_time) AS station_seq,
        temperature, pressure
    FROM hourly_series
    WHERE year = 2008 AND month = 3 AND list_count({MEASURES}) = 8
        AND NOT regexp_matches(wsid, '[,\r\n]')""")
