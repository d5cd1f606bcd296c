"""DuckDB reference queries for the rows that the `learning` plans must score, excluding the scores."""

from stationwatch.plans.shared_sql import (
    measured,
    outside_band_sql,
    build_query,
    to_utc_sql,
)

_LATEST_REVIEW_LABELS = f"""
    SELECT wsid, {to_utc_sql("reading_time")} AS reading_time, last(faulty ORDER BY review_id) AS faulty
    FROM reading_reviews WHERE faulty IS NOT NULL GROUP BY ALL"""

FORECAST_NEXT_HOUR = build_query("""
    SELECT a.wsid, a.reading_time, a.temperature, b.temperature AS previous_temperature
    FROM temperature_series a JOIN temperature_series b
        ON a.wsid = b.wsid AND b.reading_time = a.reading_time - INTERVAL 1 HOUR
    WHERE a.reading_time >= TIMESTAMP '2008-03-12'""")

FORECAST_RAIN = build_query(f"""
    SELECT a.wsid, a.reading_time, bool_or(b.one_hour_precip > 0) AS rained
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM hourly_series) a JOIN hourly_series b
        ON a.wsid = b.wsid AND b.reading_time = a.reading_time + to_hours(step)
    WHERE a.reading_time >= TIMESTAMP '2008-03-12' AND {measured("b.one_hour_precip")}
    GROUP BY ALL HAVING count(*) = 3""")

CLASSIFY_FAULTY_READINGS = build_query(
    """
    SELECT wsid, reading_time, temperature, faulty AS label
    FROM temperature_series LEFT JOIN verdicts USING (wsid, reading_time)
    WHERE reading_time >= TIMESTAMP '2008-03-12'""",
    verdicts=_LATEST_REVIEW_LABELS,
)

ALERT_RULE_ACCURACY = build_query(
    """
    SELECT band, threshold_pct, count(*) FILTER (faulty) AS faulty_count,
        count(*) FILTER (NOT faulty) AS sound_count, avg(alerts::INT) FILTER (faulty) AS detection_rate,
        avg(alerts::INT) FILTER (NOT faulty) AS false_alarm_rate
    FROM trials GROUP BY ALL""",
    verdicts=_LATEST_REVIEW_LABELS,
    averaged="""
    SELECT *, unnest([10, 20, 30, 50, 100]) AS threshold_pct, avg(temperature)
        OVER (PARTITION BY wsid ORDER BY reading_time RANGE INTERVAL 2 HOUR PRECEDING) AS average
    FROM temperature_series""",
    trials=f"""
    SELECT threshold_pct, faulty, unnest(['relative', 'absolute']) AS band,
        unnest([{outside_band_sql(threshold="threshold_pct / 100")},
            abs(temperature - average) > threshold_pct / 100 * abs(average) + 1e-9]) AS alerts
    FROM averaged JOIN verdicts USING (wsid, reading_time)""",
)

CLUSTER_WEATHER_DAYS = build_query(f"""
    SELECT wsid, reading_time::DATE AS reading_date, avg(temperature) AS mean_temperature,
        max(temperature) - min(temperature) AS temperature_range,
        avg(temperature - dewpoint) AS mean_dryness, avg(wind_speed) AS mean_wind
    FROM hourly_series WHERE {measured("temperature", "dewpoint", "wind_speed")}
    GROUP BY ALL HAVING count(*) >= 18""")

FULLY_MEASURED_HOURS = build_query(
    f"""
    SELECT wsid, reading_time, temperature, dewpoint, pressure, wind_speed
    FROM hourly_series WHERE {measured("temperature", "dewpoint", "pressure", "wind_speed")}"""
)
