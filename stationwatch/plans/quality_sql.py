"""DuckDB reference queries for the expected output of the `quality` plans."""

from stationwatch.plans.shared_sql import measured, build_query

_READING_INTERVALS = """
    SELECT wsid, temperature, reading_time, lead(reading_time) OVER in_time AS next_time,
        lead(temperature) OVER in_time AS next_temperature,
        date_diff('hour', reading_time, lead(reading_time) OVER in_time) AS step_hours
    FROM {series} WINDOW in_time AS (PARTITION BY wsid ORDER BY reading_time)"""

_NEIGHBOUR_DEVIATIONS = """
    SELECT own.wsid, own.reading_time, own.temperature, count(*) AS neighbour_count,
        median(other.temperature) AS neighbour_median,
        own.temperature - median(other.temperature) AS deviation
    FROM temperature_series own JOIN neighbour_pairs USING (wsid)
    JOIN temperature_series other ON other.wsid = neighbour AND other.reading_time = own.reading_time
    GROUP BY own.wsid, own.reading_time, own.temperature"""

MONTHLY_COMPLETENESS = build_query(
    """
    SELECT wsid, year, month, count(*) AS row_count,
        count(*) FILTER (kind = 'bad_time') AS bad_time_count,
        count(*) FILTER (kind = 'duplicate') AS duplicate_count,
        count(*) FILTER (kind = 'null') AS null_count,
        count(*) FILTER (kind = 'coded') AS coded_count,
        count(*) FILTER (kind = 'nonfinite') AS nonfinite_count,
        count(*) FILTER (kind = 'measured') AS measured_count,
        CASE WHEN year BETWEEN 1900 AND 2100
             THEN measured_count / (24 * day(last_day(try(make_date(year, month, 1))))) END AS coverage
    FROM kinds GROUP BY wsid, year, month""",
    kinds="""
    SELECT wsid, year, month,
        CASE WHEN reading_time IS NULL THEN 'bad_time'
             WHEN date > min(date) OVER (PARTITION BY wsid, reading_time) THEN 'duplicate'
             WHEN temperature IS NULL THEN 'null' WHEN temperature = -9999 THEN 'coded'
             WHEN NOT isfinite(temperature) THEN 'nonfinite' ELSE 'measured' END AS kind
    FROM timed_store""",
)

IMPLAUSIBLE_VALUES = build_query(
    f"""
    SELECT wsid, date, year, month, day, hour, measure, value,
        CASE WHEN value < lowest THEN 'too_low' WHEN value > highest THEN 'too_high'
             WHEN measure = 'dewpoint' AND {measured("temperature")} AND value > temperature + 1e-9
             THEN 'above_temperature' END AS reason
    FROM limited WHERE {measured("value")} AND reason IS NOT NULL""",
    limited="""
    SELECT *, unnest(['temperature', 'dewpoint', 'pressure', 'wind_direction', 'wind_speed',
            'one_hour_precip', 'six_hour_precip']) AS measure,
        unnest([temperature, dewpoint, pressure, wind_direction, wind_speed,
            one_hour_precip, six_hour_precip]) AS value,
        unnest([-90, -100, 860, 0, 0, 0, 0]) AS lowest, unnest([60, 40, 1090, 359, 115, 410, 850]) AS highest
    FROM stored_readings""",
)

READING_GAPS = build_query(
    """
    SELECT wsid, reading_time AS last_before, next_time AS first_after, step_hours, usual_step
    FROM steps JOIN usual USING (wsid) WHERE step_hours > usual_step""",
    steps=_READING_INTERVALS.format(series="hourly_series"),
    usual="""
    SELECT wsid, first(step_hours ORDER BY frequency DESC, step_hours) AS usual_step
    FROM (SELECT wsid, step_hours, count(step_hours) AS frequency FROM steps GROUP BY ALL)
    GROUP BY wsid""",
)

FILL_SHORT_GAPS = build_query(
    """
    SELECT wsid, reading_time, temperature, false AS interpolated FROM temperature_series
    UNION ALL
    SELECT wsid, reading_time + to_hours(n),
        (temperature * (step_hours - n) + next_temperature * n) / step_hours, true
    FROM (SELECT *, unnest(range(1, step_hours)) AS n FROM steps WHERE step_hours <= 6)""",
    steps=_READING_INTERVALS.format(series="temperature_series"),
)

STUCK_SENSOR_RUNS = build_query(
    """
    SELECT wsid, min(reading_time) AS first_time, max(reading_time) AS last_time,
        count(*) AS reading_count, min(temperature) AS temperature
    FROM runs GROUP BY wsid, run HAVING count(*) >= 6""",
    steps=_READING_INTERVALS.format(series="temperature_series"),
    runs="""
    SELECT *, count(*) FILTER (step_hours > 1 OR next_temperature <> temperature)
        OVER (PARTITION BY wsid ORDER BY reading_time DESC) AS run
    FROM steps""",
)

ROLLING_MEDIAN_OUTLIERS = build_query(
    """
    SELECT wsid, reading_time, temperature, len(around) AS window_count, median,
        list_median([abs(t - median) FOR t IN around]) AS spread
    FROM surrounded
    WHERE window_count >= 5 AND abs(temperature - median) > greatest(3, 4.5 * spread) + 1e-9""",
    surrounded="""
    SELECT *, list(temperature) OVER nearby AS around, median(temperature) OVER nearby AS median
    FROM temperature_series
    WINDOW nearby AS (PARTITION BY wsid ORDER BY reading_time
                      RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)""",
)

NEIGHBOUR_OUTLIERS = build_query(
    "SELECT * FROM compared WHERE neighbour_count >= 3 AND abs(deviation) > 5 + 1e-9",
    compared=_NEIGHBOUR_DEVIATIONS,
)

SENSOR_LEVEL_SHIFTS = build_query(
    """
    SELECT * FROM best
    QUALIFY shifted_at = min(shifted_at) OVER (PARTITION BY wsid) AND abs(shift) > 1 + 1e-9""",
    compared=_NEIGHBOUR_DEVIATIONS,
    splits="""
    SELECT wsid, reading_time AS shifted_at, count(*) OVER earlier AS count_before,
        count(*) OVER later AS count_after,
        avg(deviation) OVER later - avg(deviation) OVER earlier AS shift
    FROM compared WHERE neighbour_count >= 2
    WINDOW earlier AS (PARTITION BY wsid ORDER BY reading_time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY wsid ORDER BY reading_time DESC)""",
    best="""
    SELECT *, abs(shift) * sqrt(count_before * count_after / (count_before + count_after)) AS score
    FROM splits WHERE count_before >= 48 AND count_after >= 48
    QUALIFY score >= max(score) OVER (PARTITION BY wsid) - 1e-9""",
)

FROST_EVENTS = build_query(
    """
    SELECT min(frost_date) AS first_date, arg_min(wsid, id) AS first_wsid,
        max(frost_date) AS last_date, count(DISTINCT wsid) AS station_count,
        count(*) AS frost_days, min(low) AS low
    FROM frosts JOIN (SELECT id, min(root) AS root FROM reached GROUP BY id) USING (id)
    GROUP BY root""",
    frosts="""
    SELECT wsid, reading_time::DATE AS frost_date, min(temperature) AS low,
        row_number() OVER (ORDER BY frost_date, wsid) AS id
    FROM temperature_series WHERE temperature < 0 GROUP BY wsid, frost_date""",
    links="""
    SELECT a.id, b.id AS linked FROM frosts a JOIN frosts b
        ON a.wsid = b.wsid AND abs(a.frost_date - b.frost_date) = 1
    UNION ALL
    SELECT a.id, b.id FROM frosts a JOIN neighbour_pairs USING (wsid)
    JOIN frosts b ON b.wsid = neighbour AND b.frost_date = a.frost_date""",
    reached="""
    SELECT id, id AS root FROM frosts
    UNION SELECT linked, root FROM reached JOIN links USING (id) WHERE linked > root""",
)

INFILL_DAILY_MEANS = build_query(
    "SELECT * FROM filled",
    reported="""
    SELECT wsid, reading_time::DATE AS reading_date, avg(temperature) AS mean
    FROM temperature_series GROUP BY ALL""",
    rings="""
    SELECT reading_date, 0 AS fill_round, list(wsid) AS ring, list(wsid) AS valued
    FROM reported GROUP BY ALL
    UNION ALL
    SELECT reading_date, fill_round + 1, list(DISTINCT neighbour), valued || list(DISTINCT neighbour)
    FROM (SELECT *, unnest(ring) AS wsid FROM rings) JOIN neighbour_pairs USING (wsid)
    WHERE NOT list_contains(valued, neighbour) GROUP BY reading_date, fill_round, valued""",
    filled="""
    SELECT *, 0 AS fill_round, 0::BIGINT AS source_count FROM reported
    UNION ALL
    SELECT due.wsid, due.reading_date, avg(f.mean), due.fill_round, count(*)
    FROM filled f JOIN neighbour_pairs USING (wsid)
    JOIN (SELECT reading_date, fill_round, unnest(ring) AS wsid FROM rings) due
        ON due.wsid = neighbour AND due.reading_date = f.reading_date AND due.fill_round = f.fill_round + 1
    GROUP BY ALL""",
)
