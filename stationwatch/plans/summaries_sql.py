"""DuckDB reference queries for the plans in `summaries`, plus exact values to check their estimates."""

from stationwatch.plans.shared_sql import measured, build_query, statistics_sql

DAILY_TEMPERATURE_STATS = build_query(f"""
    SELECT wsid, reading_time::DATE AS reading_date, count(*) AS reading_count, {statistics_sql()},
        first(hour ORDER BY temperature DESC, hour) AS high_hour,
        first(hour ORDER BY temperature, hour) AS low_hour
    FROM temperature_series GROUP BY ALL""")

MONTHLY_MEASURE_STATS = build_query(
    f"""
    SELECT wsid, year, month, measure, count(*) AS value_count, {statistics_sql("value")},
        median(value) AS median
    FROM by_measure WHERE {measured("value")} GROUP BY ALL""",
    by_measure="""
    SELECT * FROM hourly_series UNPIVOT (value FOR measure IN (
        temperature, dewpoint, pressure, wind_speed, one_hour_precip, six_hour_precip))""",
)

CLIPPED_MONTHLY_STATS = build_query(
    f"""
    SELECT wsid, year, month, rounds, count(*) AS kept_count, given - count(*) AS dropped_count,
        {statistics_sql("value")}
    FROM (SELECT *, unnest(kept) AS value FROM last_passes)
    GROUP BY wsid, year, month, rounds, given""",
    passes="""
    SELECT wsid, year, month, count(*) AS given, 0 AS rounds, list(temperature) AS kept
    FROM temperature_series GROUP BY ALL
    UNION ALL
    SELECT wsid, year, month, given, rounds + 1,
        [t FOR t IN kept IF abs(t - mean) <= 3 * stdev + 1e-9] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS stdev FROM passes)
    WHERE len(remaining) < len(kept)""",
    last_passes="SELECT * FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY wsid, year, month)",
)

SORTED_MONTHLY_VALUES = f"""
    SELECT year, month, measure, list(value ORDER BY value) AS sorted_values
    FROM stored_readings UNPIVOT (value FOR measure IN (temperature, dewpoint, pressure, wind_speed))
    WHERE {measured("value")} GROUP BY ALL"""

MONTHLY_EXTREME_STATIONS = build_query(
    """
    SELECT year, month, list_name,
        row_number() OVER (PARTITION BY year, month, list_name ORDER BY sort_key, wsid)::INTEGER AS place,
        wsid, temperature, reading_time
    FROM peaks QUALIFY place <= 10""",
    listed="""
    SELECT *, unnest(['warmest', 'coldest']) AS list_name, unnest([-temperature, temperature]) AS sort_key
    FROM temperature_series""",
    peaks="""
    SELECT * FROM listed
    QUALIFY 1 = row_number()
        OVER (PARTITION BY year, month, list_name, wsid ORDER BY sort_key, reading_time)""",
)

REGION_TEMPERATURE_ROLLUP = build_query(
    f"""
    SELECT year, month, area_level, region_name, district, count(DISTINCT wsid) AS station_count,
        count(*) AS reading_count, {statistics_sql()}
    FROM levels GROUP BY ALL""",
    levels="""
    SELECT wsid, year, month, temperature, unnest(['district', 'region', 'network']) AS area_level,
        coalesce(unnest([region_name, region_name, '(all)']), '(unknown)') AS region_name,
        coalesce(unnest([district, '(all)', '(all)']), '(unknown)') AS district
    FROM temperature_series LEFT JOIN weather_stations USING (wsid)""",
)

DAILY_PRECIPITATION = build_query(
    """
    SELECT *,
        sum(day_mm) OVER (PARTITION BY wsid ORDER BY reading_date RANGE INTERVAL 6 DAY PRECEDING) AS week_mm,
        sum(day_mm) OVER (PARTITION BY wsid, last_day(reading_date) ORDER BY reading_date) AS month_mm
    FROM daily""",
    daily=f"""
    SELECT wsid, reading_time::DATE AS reading_date, count(*) AS reading_count,
        count(*) FILTER (one_hour_precip > 0) AS wet_hours, sum(one_hour_precip) AS day_mm
    FROM hourly_series WHERE {measured("one_hour_precip")} AND one_hour_precip >= 0 GROUP BY ALL""",
)

MONTHLY_WIND_ROSE = build_query(
    """
    SELECT wsid, year, month, sector, count(*) AS reading_count,
        count(*) / sum(count(*)) OVER (PARTITION BY wsid, year, month) AS share,
        avg(wind_speed) AS mean_speed, max(wind_speed) AS top_speed
    FROM winds WHERE sector IS NOT NULL GROUP BY wsid, year, month, sector""",
    winds=f"""
    SELECT *, CASE WHEN wind_speed = 0 THEN 'calm' WHEN wind_direction BETWEEN 0 AND 359
        THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_direction / 45)::INTEGER + 1]
        END AS sector
    FROM hourly_series WHERE {measured("wind_speed")} AND wind_speed >= 0""",
)
