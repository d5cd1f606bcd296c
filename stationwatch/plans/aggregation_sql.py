"""DuckDB reference queries that define the expected results of the plans in `aggregation`."""

from stationwatch.plans.shared_sql import (
    parse_integer_sql,
    build_query,
    statistics_sql,
    to_utc_sql,
)

MONTHLY_TEMPERATURE_STATS = f"""
    SELECT wsid, year, month, {statistics_sql()}, TIMESTAMP '2024-06-01' AS update_time
    FROM stored_readings WHERE year = 2008 AND month = 3 AND temperature IS NOT NULL GROUP BY ALL"""

MONTHLY_STATS_UPSERT = build_query(
    f"""
    SELECT * FROM computed UNION ALL
    SELECT * REPLACE ({to_utc_sql("update_time")} AS update_time)
    FROM monthly_temperature ANTI JOIN computed USING (wsid, year, month)""",
    computed=MONTHLY_TEMPERATURE_STATS,
)

MONTHLY_STATS_ON_REQUEST = build_query(
    f"""
    SELECT wsid, year, month, count(*) AS reading_count, {statistics_sql()}, request_count
    FROM stored_readings JOIN asked USING (year, month) WHERE temperature IS NOT NULL GROUP BY ALL""",
    asked=f"""
    SELECT {parse_integer_sql("args[1]")} AS year, {parse_integer_sql("args[2]")} AS month,
        count(DISTINCT request_id) AS request_count
    FROM month_requests GROUP BY ALL""",
)

REFRESH_TOUCHED_MONTHS = build_query(
    """
    SELECT r.*, if(m.wsid IS NULL, 'insert', 'update') AS change_kind
    FROM refreshed r LEFT JOIN monthly_temperature m
        ON m.wsid = r.wsid AND m.year = r.year AND m.month = r.month""",
    refreshed=f"""
    SELECT wsid, year, month, count(*) AS reading_count, {statistics_sql()}
    FROM upserted_store SEMI JOIN main_readings USING (wsid, year, month)
    WHERE temperature IS NOT NULL GROUP BY ALL""",
)

_AUDIT = """
    SELECT wsid, year, month,
        CASE WHEN kept.wsid IS NULL THEN 'missing' WHEN fresh.wsid IS NULL THEN 'expired'
             WHEN list_bool_and([
                 coalesce(a[n] = b[n] OR abs(a[n] - b[n]) / (1 + abs(b[n])) <= 1e-9, false)
                 FOR n IN range(1, 6)]) THEN 'current'
             ELSE 'stale' END AS status,
        coalesce(readings, 0) AS reading_count, kept.mean AS stored_mean, fresh.mean AS fresh_mean
    FROM (SELECT *, [high, low, mean, variance, stdev] AS a FROM monthly_temperature) kept
    FULL JOIN (SELECT *, [high, low, mean, variance, stdev] AS b FROM recomputed) fresh
        USING (wsid, year, month)"""
_RECOMPUTED = f"""
    SELECT wsid, year, month, count(*) AS readings, {statistics_sql()}
    FROM {{}} WHERE temperature IS NOT NULL GROUP BY ALL"""

AUDIT_MONTHLY_TABLE = build_query(
    _AUDIT, recomputed=_RECOMPUTED.format("stored_readings")
)

AUDIT_ARCHIVED_MONTHS = build_query(
    f"{_AUDIT} WHERE readings > 0",
    recomputed=_RECOMPUTED.format("archived_temperatures"),
)

EXPIRE_OLD_READINGS = build_query(
    """
    SELECT * FROM counted
    LEFT JOIN (FROM existing UNION ALL FROM summaries ANTI JOIN existing USING (wsid, year, month))
        USING (wsid, year, month)""",
    marked="SELECT *, year < 2008 OR (year = 2008 AND month < 3) AS expires FROM stored_readings",
    counted="""
    SELECT wsid, year, month, count(*) FILTER (NOT expires) AS kept_count,
        count(*) FILTER (expires) AS moved_count
    FROM marked GROUP BY ALL""",
    existing=f"SELECT * REPLACE ({to_utc_sql('update_time')} AS update_time) FROM monthly_temperature",
    summaries=f"""
    SELECT wsid, year, month, {statistics_sql()}, TIMESTAMP '2024-06-01' AS update_time
    FROM marked WHERE expires AND temperature IS NOT NULL GROUP BY wsid, year, month""",
)

YEARLY_TEMPERATURE_STATS = build_query(
    "SELECT *, sqrt(variance) AS stdev FROM pooled",
    weighed="SELECT *, day(last_day(try(make_date(year, month, 1)))) AS weight FROM sound_months",
    centred="""
    SELECT *, sum(weight * mean) OVER same_year / sum(weight) OVER same_year AS year_mean
    FROM weighed WINDOW same_year AS (PARTITION BY wsid, year)""",
    pooled="""
    SELECT wsid, year, count(*) AS month_count, max(high) AS high, min(low) AS low,
        max(year_mean) AS mean,
        sum(weight * (variance + (mean - year_mean) ^ 2)) / sum(weight) AS variance
    FROM centred GROUP BY wsid, year""",
)

MONTHLY_ANOMALIES = build_query(
    """
    SELECT p.*, count(s.mean) AS history_years, avg(s.mean) AS normal, p.mean - avg(s.mean) AS anomaly
    FROM present p LEFT JOIN sound_months s ON s.wsid = p.wsid AND s.month = p.month AND s.year < p.year
    GROUP BY p.wsid, p.year, p.month, p.reading_count, p.mean""",
    present="""
    SELECT wsid, year, month, count(*) AS reading_count, avg(temperature) AS mean
    FROM temperature_series GROUP BY ALL""",
)

STATION_TEMPERATURE_TREND = build_query(
    """
    SELECT wsid, count(*) AS month_count, min(year) AS first_year, max(year) AS last_year,
        regr_slope(y, x) AS slope, var_pop(y) - slope * covar_pop(x, y) AS residual_variance
    FROM centred GROUP BY wsid HAVING count(*) > count(DISTINCT month)""",
    centred="""
    SELECT *, year - avg(year) OVER season AS x, mean - avg(mean) OVER season AS y
    FROM sound_months WINDOW season AS (PARTITION BY wsid, month)""",
)
