"""Deduplicated hourly time series per station, built from the stored readings.

The series has at most one row per station and hour. Regardless of skew in the store, a
station-day therefore has at most 24 rows and a station-month at most 744.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import hour_start, reading_hour
from stationwatch.functions.statistics import is_valid_measurement
from stationwatch.operators.ordering import keep_top_n_per_key, with_row_number
from stationwatch.operators.skew import HotKeys
from stationwatch.operators.windows import TimeBlocks
from stationwatch.schemas import STATION_MONTH_KEY
from stationwatch.session import shuffled

_CALENDAR_COLUMNS = ("year", "month", "day", "hour")


def with_reading_hour(readings: DataFrame) -> DataFrame:
    """Add hour_no and drop readings with an invalid date or hour."""
    return readings.withColumn("hour_no", reading_hour()).filter("hour_no IS NOT NULL")


def repartition_by_station_month(readings: DataFrame) -> DataFrame:
    """Repartition by station-month so that hourly, daily and monthly operations share one shuffle.

    A date can have any number of string representations. If a station-month is too large for one task,
    the input is returned unchanged, and each downstream step reduces it before its own shuffle.
    """
    hot_keys = HotKeys.find(readings, STATION_MONTH_KEY)
    return (
        readings if hot_keys else shuffled(readings, STATION_MONTH_KEY, hot_keys.size)
    )


def hourly_series(readings: DataFrame) -> DataFrame:
    """Return one reading per station and valid hour, with hour_no, preferring the smallest date string."""
    return with_reading_hour(
        keep_top_n_per_key(
            repartition_by_station_month(readings),
            ["wsid", *_CALENDAR_COLUMNS],
            ["date"],
        )
    )


def temperature_series(readings: DataFrame) -> DataFrame:
    """Return the hourly series filtered to valid temperature measurements."""
    valid_readings = hourly_series(readings).filter(is_valid_measurement("temperature"))
    return valid_readings.select(
        "wsid", "year", "month", "hour", "hour_no", "temperature"
    )


def deduplicate_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the hourly series with yyyy-mm-dd dates and merged_count, the number of input rows per hour."""
    payload_cols = [
        name for name in readings.columns if name not in (*STATION_MONTH_KEY, "date")
    ]
    return (
        with_reading_hour(repartition_by_station_month(readings))
        .groupBy(*STATION_MONTH_KEY, "hour_no")
        .agg(
            F.min_by(F.struct(*payload_cols), "date").alias("kept"),
            F.expr("count(*) AS merged_count"),
        )
        .select(
            *STATION_MONTH_KEY,
            "kept.*",
            hour_start("hour_no").alias("reading_time"),
            "merged_count",
        )
        .withColumn("date", F.expr("string(make_date(year, month, day))"))
    )


def find_invalid_time_readings(readings: DataFrame) -> DataFrame:
    """Find readings with an invalid date or hour, such as 30 February or hour 24."""
    return readings.filter(reading_hour().isNull())


def with_recency_rank(
    readings: DataFrame, *group_cols: str, at_most: float = math.inf
) -> DataFrame:
    """Rank each group's readings from newest to oldest, breaking ties by the smallest date string."""
    return with_row_number(
        readings,
        group_cols,
        [*map(F.desc, _CALENDAR_COLUMNS), "date"],
        "recency",
        at_most,
    )


def get_station_history(readings: DataFrame, wsid: str) -> DataFrame:
    """Return a station's readings with their recency rank. Scans the store once, with predicate pushdown."""
    station_readings, row_count = scratch.materialize_counted(
        filter_by_station(readings, wsid)
    )
    return with_recency_rank(station_readings, "wsid", at_most=row_count)


def filter_by_station(readings: DataFrame, wsid: str) -> DataFrame:
    """Filter readings to one station. On the store, this skips most other stations' files."""
    return readings.filter(F.col("wsid") == wsid)


def fill_gaps(temperatures: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Linearly interpolate missing hours between readings at most `max_step_hours` apart."""
    blocks = TimeBlocks("wsid", "hour_no", look_ahead=max_step_hours)
    with_next_reading = blocks.overlap(temperatures).withColumns(
        {
            "step": F.lead("hour_no").over(blocks.window()) - F.col("hour_no"),
            "next_temperature": F.lead("temperature").over(blocks.window()),
        }
    )
    hour_offsets = F.expr(
        f"explode(sequence(0L, IF(step <= {max_step_hours}, step - 1, 0L)))"
    )
    interpolation_sql = (
        "temperature + (next_temperature - temperature) * hours_on / step"
    )
    return (
        blocks.trim(with_next_reading)
        .withColumn("hours_on", hour_offsets)
        .select(
            "wsid",
            hour_start("hour_no + hours_on").alias("reading_time"),
            F.expr(
                f"IF(hours_on = 0, temperature, {interpolation_sql}) AS temperature"
            ),
            F.expr("hours_on > 0 AS interpolated"),
        )
    )
