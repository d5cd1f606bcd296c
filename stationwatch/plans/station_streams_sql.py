"""DuckDB reference queries for the plans in `station_streams`."""

from stationwatch.plans.shared_sql import (
    measured,
    outside_band_sql,
    build_query,
    statistics_sql,
)

_CONDITION_COLUMNS = (
    "wsid, reading_time, temperature, dewpoint, pressure, wind_direction, wind_speed"
)
_ARRIVALS = """
    SELECT *, max(reading_time) OVER (PARTITION BY wsid ORDER BY log_place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
        log_place > min(log_place) OVER (PARTITION BY wsid, reading_time) AS seen_before
    FROM main_readings WHERE reading_time <= arrived_at"""

STREAM_STORE_READINGS = build_query("SELECT * FROM upserted_store")

STREAM_CURRENT_CONDITIONS = build_query(
    f"""
    SELECT {_CONDITION_COLUMNS}, origin FROM candidates
    QUALIFY row_number() OVER (PARTITION BY wsid ORDER BY reading_time DESC, log_place DESC) = 1""",
    candidates=f"""
    SELECT {_CONDITION_COLUMNS}, 'log' AS origin, log_place FROM main_readings WHERE reading_time <= arrived_at
    UNION ALL SELECT {_CONDITION_COLUMNS}, 'store', 0 FROM hourly_series""",
)

STREAM_MONTHLY_STATS = build_query(f"""
    SELECT wsid, year, month, count(*) AS reading_count, {statistics_sql()}
    FROM logged_series WHERE {measured("temperature")} GROUP BY ALL""")

STREAM_DAILY_MOVING_AVERAGE = build_query(f"""
    SELECT wsid, reading_time + to_hours(step) AS window_end, count(*) AS reading_count,
        avg(temperature) AS temperature_moving_avg
    FROM (SELECT *, unnest(range(1, 25)) AS step FROM logged_series)
    WHERE {measured("temperature")} GROUP BY ALL""")

STREAM_EVENT_TIME_ALERTS = build_query(
    f"SELECT * FROM averaged WHERE {outside_band_sql()}",
    averaged=f"""
    SELECT wsid, reading_time, temperature, avg(temperature) OVER recent AS average,
        count(*) OVER recent AS window_count
    FROM logged_series WHERE {measured("temperature")}
    WINDOW recent AS (PARTITION BY wsid ORDER BY reading_time RANGE INTERVAL 2 HOUR PRECEDING)""",
)

STREAM_PRESSURE_DROPS = build_query(f"""
    SELECT a.wsid, a.reading_time, a.pressure, b.pressure AS earlier_pressure,
        b.pressure - a.pressure AS drop_hpa
    FROM logged_series a JOIN logged_series b
        ON a.wsid = b.wsid AND b.reading_time = a.reading_time - INTERVAL 3 HOUR
    WHERE {measured("a.pressure", "b.pressure")} AND drop_hpa > 5 + 1e-9""")

STREAM_LATE_READINGS = build_query(
    """
    SELECT msg_partition, msg_offset, wsid, reading_time, newest_before,
        date_diff('hour', reading_time, newest_before) AS hours_late, seen_before
    FROM arrivals WHERE reading_time < newest_before""",
    arrivals=_ARRIVALS,
)

STREAM_AVERAGE_WITH_LATE_CUTOFF = build_query(
    f"""
    SELECT wsid, reading_time + to_hours(step) AS window_end, count(*) AS reading_count,
        avg(temperature) AS temperature_moving_avg
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM accepted)
    WHERE {measured("temperature")} GROUP BY ALL""",
    arrivals=_ARRIVALS,
    accepted="""
    SELECT * FROM arrivals WHERE newest_before IS NULL OR reading_time >= newest_before - INTERVAL 6 HOUR
    QUALIFY log_place = max(log_place) OVER (PARTITION BY wsid, reading_time)""",
)

STREAM_SILENT_STATIONS = build_query(
    """
    SELECT wsid, last_heard, heard_again,
        (epoch_us(coalesce(heard_again, log_end)) - epoch_us(last_heard)) / 1e6 AS silent_seconds
    FROM steps WHERE silent_seconds > 10""",
    steps="""
    SELECT wsid, arrived_at AS last_heard, max(arrived_at) OVER () AS log_end,
        lead(arrived_at) OVER (PARTITION BY wsid ORDER BY log_place) AS heard_again
    FROM main_readings""",
)

STREAM_RECORD_TEMPERATURES = build_query(
    """
    SELECT msg_partition, msg_offset, wsid, if(temperature > high, 'high', 'low') AS record_kind,
        temperature, if(temperature > high, high, low) AS previous_record
    FROM compared WHERE temperature > high OR temperature < low""",
    first_records=f"""
    SELECT wsid, max(temperature) AS first_high, min(temperature) AS first_low
    FROM stored_readings WHERE {measured("temperature")} GROUP BY wsid""",
    compared=f"""
    SELECT *, greatest(first_high, max(temperature) OVER earlier) AS high,
        least(first_low, min(temperature) OVER earlier) AS low
    FROM main_readings LEFT JOIN first_records USING (wsid) WHERE {measured("temperature")}
    WINDOW earlier AS (PARTITION BY wsid ORDER BY log_place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)

STREAM_CLIMATE_ALERTS = build_query(f"""
    SELECT msg_partition, msg_offset, r.wsid, reading_time, temperature,
        mean AS baseline_mean, stdev AS baseline_stdev
    FROM main_readings r JOIN sound_months s
        ON s.wsid = r.wsid AND s.month = r.month AND s.year::BIGINT + 1 = r.year
    WHERE reading_time IS NOT NULL AND {measured("temperature")}
        AND abs(temperature - mean) > 3 * stdev + 1e-9""")

STREAM_DAILY_CYCLE_ALERTS = build_query(
    f"""
    SELECT msg_partition, msg_offset, wsid, reading_time, temperature,
        a + b * sin(pi() * hour / 12) + c * cos(pi() * hour / 12) AS expected, fit_error
    FROM main_readings JOIN models USING (wsid)
    WHERE reading_time IS NOT NULL AND {measured("temperature")}
        AND abs(temperature - expected) > 3 * fit_error + 1e-6""",
    points="""
    SELECT wsid, hour, temperature AS t, sin(pi() * hour / 12) AS x, cos(pi() * hour / 12) AS y
    FROM temperature_series""",
    fits="""
    SELECT wsid, var_pop(x) * var_pop(y) - covar_pop(x, y) ^ 2 AS determinant,
        (covar_pop(x, t) * var_pop(y) - covar_pop(y, t) * covar_pop(x, y)) / determinant AS b,
        (covar_pop(y, t) * var_pop(x) - covar_pop(x, t) * covar_pop(x, y)) / determinant AS c,
        avg(t) - b * avg(x) - c * avg(y) AS a
    FROM points GROUP BY wsid HAVING count(*) >= 48 AND count(DISTINCT hour) >= 4""",
    models="""
    SELECT wsid, a, b, c, sqrt(avg((t - a - b * x - c * y) ^ 2)) AS fit_error
    FROM points JOIN fits USING (wsid) GROUP BY ALL""",
)
