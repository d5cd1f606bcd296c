"""DuckDB reference queries for the expected output of the `analysis` plans.

Alert message text is excluded because number formatting differs between engines.
"""

from stationwatch.plans.shared_sql import (
    measured,
    outside_band_sql,
    build_query,
    statistics_sql,
)

STREAM_ANALYZER = build_query(
    """
    SELECT output_name, subject, count(*) AS row_count,
        avg(value) FILTER (isfinite(value)) AS finite_mean
    FROM outputs GROUP BY ALL""",
    outputs="""
    SELECT 'reading' AS output_name, wsid AS subject, temperature AS value FROM winning_readings
    UNION ALL SELECT 'rejected', topic, NULL FROM main_messages WHERE NOT well_formed
    UNION ALL SELECT 'average', wsid, temperature_moving_avg FROM window_means
    UNION ALL SELECT 'alert', msg_key, temperature FROM alerting_readings""",
)

STREAM_ANALYZER_RESTART = build_query(
    """
    SELECT slot_end, sum(kept)::BIGINT AS stored_count, sum(averaged)::BIGINT AS average_count,
        sum(windowed)::BIGINT AS windowed_count, sum(alerted)::BIGINT AS alert_count
    FROM outputs GROUP BY ALL""",
    outputs="""
    SELECT slot_end, 1 AS kept, 0 AS averaged, 0 AS windowed, 0 AS alerted FROM winning_readings
    UNION ALL SELECT event_time, 0, 1, reading_count, 0 FROM window_means
    UNION ALL SELECT slot_end, 0, 0, 0, 1 FROM alerting_readings""",
)

STREAM_ANALYZER_BACKLOG = build_query(
    f"""
    SELECT batch_no, msg_key, window_count, average, count(*) FILTER ({outside_band_sql()}) AS alert_count
    FROM batch_windows LEFT JOIN batched USING (batch_no, msg_key) GROUP BY ALL""",
    batched="""
    SELECT * FROM (
        SELECT *, (row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 9999) // 10000
            AS batch_no
        FROM main_messages)
    WHERE well_formed AND msg_key IS NOT NULL""",
    batch_windows="""
    SELECT batch_no + step AS batch_no, msg_key, count(*) AS window_count,
        sum(temperature) / count(*) AS average
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM batched) GROUP BY batch_no + step, msg_key""",
)

MOVING_AVERAGE = build_query("SELECT * FROM window_means")
STREAM_MOVING_AVERAGE = MOVING_AVERAGE

STREAM_SLOT_MEANS = build_query("""
    SELECT msg_key, slot_end, count(*) AS reading_count, sum(temperature) AS temperature_sum,
        sum(temperature) / count(*) AS temperature_mean
    FROM keyed_readings GROUP BY ALL""")

STREAM_METRIC_AVERAGES = build_query(
    f"""
    SELECT msg_key, field_no, slot_end + to_seconds(step) AS window_end,
        count(*) AS value_count, avg(value) AS moving_avg
    FROM (SELECT *, unnest([0, 2, 4]) AS step FROM watched) WHERE {measured("value")} GROUP BY ALL""",
    watched="""
    SELECT msg_key, slot_end, unnest([5, 7, 12]) AS field_no,
        unnest([temperature, pressure, six_hour_precip]) AS value
    FROM keyed_readings""",
)

STREAM_WINDOW_STATS = build_query(f"""
    SELECT msg_key, time_bucket(INTERVAL 10 SECOND, arrived_at) + to_seconds(step) AS window_end,
        count(*) AS reading_count, {statistics_sql()}
    FROM (SELECT *, unnest(range(10, 70, 10)) AS step FROM keyed_readings)
    WHERE {measured("temperature")} GROUP BY ALL""")

STREAM_SMOOTHED_TEMPERATURE = build_query(
    """
    SELECT msg_partition, msg_offset, msg_key, temperature, smoothed
    FROM numbered JOIN levels USING (msg_key, place)""",
    numbered=f"""
    SELECT msg_partition, msg_offset, msg_key, temperature,
        row_number() OVER (PARTITION BY msg_key ORDER BY log_place) AS place
    FROM keyed_readings WHERE {measured("temperature")}""",
    levels="""
    SELECT msg_key, place, temperature AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.msg_key, n.place, 0.25 * n.temperature + 0.75 * l.smoothed
    FROM levels l JOIN numbered n ON n.msg_key = l.msg_key AND n.place = l.place + 1""",
)

STREAM_OUTLIER_ALERTS = build_query("""
    SELECT msg_partition, msg_offset, msg_key AS source_key, average, temperature,
        'weather.abnormal' AS topic
    FROM alerting_readings""")

OUTLIER_ALERTS = build_query("""
    SELECT msg_partition, msg_offset, msg_key, slot_end, temperature, average
    FROM alerting_readings""")

STREAM_ABSOLUTE_BAND_ALERTS = build_query(
    """
    SELECT *, if(temperature > average, 'above', 'below') AS side FROM averaged
    WHERE abs(temperature - average) > 0.3 * abs(average) + 1e-9""",
    averaged=f"""
    SELECT msg_partition, msg_offset, msg_key, temperature, avg(temperature)
        OVER (PARTITION BY msg_key ORDER BY slot_end RANGE INTERVAL 4 SECOND PRECEDING) AS average
    FROM keyed_readings WHERE {measured("temperature")}""",
)

STREAM_ALERT_EPISODES = build_query(
    """
    SELECT msg_key, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
        count(*) AS alert_count, count(DISTINCT wsid) AS station_count,
        max(temperature) AS high, min(temperature) AS low
    FROM numbered GROUP BY msg_key, episode""",
    paused="""
    SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY msg_key ORDER BY log_place) AS pause
    FROM alerting_readings""",
    numbered="""
    SELECT *, count(*) FILTER (pause > INTERVAL 6 SECOND)
        OVER (PARTITION BY msg_key ORDER BY log_place) AS episode
    FROM paused""",
)

STREAM_ALERT_COOLDOWN = build_query(
    """
    SELECT msg_partition, msg_offset, msg_key, arrived_at, temperature, covered - 1 AS suppressed_count
    FROM numbered JOIN sent USING (msg_key, place)""",
    numbered="""
    SELECT msg_partition, msg_offset, msg_key, arrived_at, temperature,
        row_number() OVER (PARTITION BY msg_key ORDER BY log_place) AS place,
        count(*) OVER (PARTITION BY msg_key ORDER BY epoch_us(arrived_at)
                       RANGE BETWEEN CURRENT ROW AND 9999999 FOLLOWING) AS covered
    FROM alerting_readings""",
    sent="""
    SELECT msg_key, place FROM numbered WHERE place = 1
    UNION ALL SELECT msg_key, place + covered FROM sent JOIN numbered USING (msg_key, place)""",
)

READING_VS_AVERAGE = build_query(f"""
    SELECT msg_partition, msg_offset, msg_key, slot_end, temperature, window_count, average,
        temperature - average AS deviation, {outside_band_sql()} AS is_outlier
    FROM judged_readings""")

ALERT_THRESHOLD_SWEEP = build_query(
    f"""
    SELECT window_slots, threshold_pct, count(msg_key) AS message_count,
        count(*) FILTER ({outside_band_sql(threshold="threshold_pct / 100")}) AS alert_count,
        count(DISTINCT msg_key) FILTER ({outside_band_sql(threshold="threshold_pct / 100")}) AS key_count
    FROM trials LEFT JOIN averaged USING (window_slots) GROUP BY ALL""",
    trials="""
    SELECT *, unnest([10, 20, 30, 50, 100]) AS threshold_pct
    FROM (SELECT unnest([1, 3, 6, 12]) AS window_slots)""",
    averaged="""
    SELECT window_slots, msg_key, temperature,
        sum(temperature) OVER recent / count(*) OVER recent AS average
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS window_slots FROM keyed_readings)
    WINDOW recent AS (PARTITION BY window_slots, msg_key ORDER BY slot_end
                      RANGE to_seconds(2 * window_slots - 2) PRECEDING)""",
)

KEYED_METRIC_ALERTS = build_query(
    f"SELECT * FROM averaged WHERE {outside_band_sql('value')}",
    usable="""
    SELECT event_id, user_id, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL""",
    averaged="""
    SELECT *, sum(value) OVER recent / count(*) OVER recent AS average,
        count(*) OVER recent AS window_count
    FROM usable
    WINDOW recent AS (PARTITION BY user_id ORDER BY window_end RANGE INTERVAL 2 HOUR PRECEDING)""",
)
