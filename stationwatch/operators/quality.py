"""Per-station data quality checks: gaps, implausible values, stuck sensors and spikes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.clock import (
    HOURS_PER_DAY,
    days_in_month,
    floor_div,
    hour_start,
    reading_hour,
)
from stationwatch.functions.statistics import (
    MISSING_VALUE_SENTINEL,
    TIE_TOLERANCE,
    is_finite,
    is_valid_measurement,
    measured,
    median_of_sorted,
    sorted_absolute_deviations,
)
from stationwatch.functions.tuning import with_pushdown_barrier
from stationwatch.operators.series import (
    repartition_by_station_month,
    with_reading_hour,
)
from stationwatch.operators.windows import TimeBlocks
from stationwatch.schemas import READING_KEY, STATION_MONTH_KEY

# Physically plausible (min, max) range for each measure, with a safety margin.
PHYSICAL_LIMITS = {
    "temperature": (-90, 60),
    "dewpoint": (-100, 40),
    "pressure": (860, 1090),
    "wind_direction": (0, 359),
    "wind_speed": (0, 115),
    "one_hour_precip": (0, 410),
    "six_hour_precip": (0, 850),
}

# Long histories are processed in blocks of this many hours, then only the per-block results are merged.
_BLOCK_HOURS = 1024


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Return each station-month's row counts in six quality categories and its fraction of measured hours."""
    hourly = (
        repartition_by_station_month(readings)
        .groupBy(*STATION_MONTH_KEY, reading_hour().alias("hour_no"))
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min_by(temperature, date) AS temperature"),
        )
    )
    is_valid_hour = F.col("hour_no").isNotNull()
    monthly_counts = hourly.groupBy(*STATION_MONTH_KEY).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(hour_no IS NULL, copies, 0)) AS bad_time_count"),
        F.expr("sum(IF(hour_no IS NULL, 0, copies - 1)) AS duplicate_count"),
        F.count_if(is_valid_hour & F.col("temperature").isNull()).alias("null_count"),
        F.count_if(
            is_valid_hour & (F.col("temperature") == MISSING_VALUE_SENTINEL)
        ).alias("coded_count"),
        F.count_if(is_valid_hour & ~is_finite("temperature")).alias("nonfinite_count"),
        F.count_if(is_valid_hour & is_valid_measurement("temperature")).alias(
            "measured_count"
        ),
    )
    return monthly_counts.withColumn(
        "coverage", F.col("measured_count") / (days_in_month() * HOURS_PER_DAY)
    )


def find_implausible_values(
    readings: DataFrame, limits: Mapping[str, tuple[float, float]] = PHYSICAL_LIMITS
) -> DataFrame:
    """Return one row per implausible measurement, with its reading key and a reason.

    The reason is too_low, too_high, or above_temperature (the dewpoint exceeds the air temperature).
    """
    checks = []
    for name, (lower_bound, upper_bound) in limits.items():
        value = F.col(name).cast("double")
        reason = F.when(value < lower_bound, "too_low").when(
            value > upper_bound, "too_high"
        )
        if name == "dewpoint":
            reason = reason.when(
                value > measured("temperature") + TIE_TOLERANCE, "above_temperature"
            )
        reason = F.when(is_valid_measurement(name), reason)
        checks.append(
            F.struct(
                F.lit(name).alias("measure"),
                value.alias("value"),
                reason.alias("reason"),
            )
        )
    return readings.select(*READING_KEY, F.inline(F.array(*checks))).filter(
        "reason IS NOT NULL"
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find intervals between consecutive readings that exceed the station's most frequent interval."""
    blocks = (
        with_reading_hour(readings)
        .groupBy("wsid", floor_div("hour_no", _BLOCK_HOURS).alias("block"))
        .agg(F.expr("sort_array(collect_set(hour_no)) AS hours"))
    )
    within_blocks = blocks.selectExpr(
        "*", "posexplode(hours) AS (place, first_after)"
    ).selectExpr("wsid", "get(hours, place - 1) AS last_before", "first_after")
    previous_block_end = F.lag(F.array_max("hours")).over(
        Window.partitionBy("wsid").orderBy("block")
    )
    across_blocks = blocks.select("wsid", previous_block_end, F.array_min("hours"))
    intervals = within_blocks.union(across_blocks).withColumn(
        "step_hours", F.expr("first_after - last_before")
    )
    modal_intervals = intervals.groupBy("wsid").agg(
        F.mode("step_hours", deterministic=True).alias("usual_step")
    )
    return (
        intervals.filter("step_hours > 1")
        .join(modal_intervals, "wsid")
        .filter("step_hours > usual_step")
        .withColumns(
            {name: hour_start(name) for name in ("last_before", "first_after")}
        )
    )


def find_stuck_runs(temperatures: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with the same temperature."""
    bucketed = temperatures.withColumn("block", floor_div("hour_no", _BLOCK_HOURS))
    # Gaps and islands: for a given temperature, hour minus rank is constant only across consecutive hours.
    rank = F.row_number().over(
        Window.partitionBy("wsid", "temperature", "block").orderBy("hour_no")
    )
    at_block_boundary = f"pmod(first_hour, {_BLOCK_HOURS}) = 0 OR pmod(first_hour + hours, {_BLOCK_HOURS}) = 0"
    partial_runs = (
        bucketed.withColumn("anchor", F.col("hour_no") - rank)
        .groupBy("wsid", "temperature", "block", "anchor")
        .agg(F.expr("min(hour_no) AS first_hour"), F.expr("count(*) AS hours"))
        .filter(f"hours >= {min_hours} OR {at_block_boundary}")
    )
    cumulative_hours = F.sum("hours").over(
        Window.partitionBy("wsid", "temperature").orderBy("first_hour")
    )
    return (
        partial_runs.withColumn(
            "anchor", F.expr("first_hour + hours") - cumulative_hours
        )
        .groupBy("wsid", "temperature", "anchor")
        .agg(
            F.expr("min(first_hour) AS first_hour"),
            F.expr("sum(hours) AS reading_count"),
        )
        .filter(F.col("reading_count") >= min_hours)
        .select(
            "wsid",
            hour_start("first_hour").alias("first_time"),
            hour_start("first_hour + reading_count - 1").alias("last_time"),
            "reading_count",
            "temperature",
        )
    )


def find_median_outliers(
    temperatures: DataFrame,
    radius_hours: int = 3,
    min_count: int = 5,
    min_degrees: float = 3.0,
    mad_multiplier: float = 4.5,
) -> DataFrame:
    """Find temperature spikes using a rolling median over `radius_hours` on either side.

    A spike deviates from the median by more than both `min_degrees` and `mad_multiplier` times the
    window's median absolute deviation (MAD). Windows with fewer than `min_count` readings are skipped.
    """
    blocks = TimeBlocks(
        "wsid", "hour_no", look_back=radius_hours, look_ahead=radius_hours
    )
    window_values = F.collect_list("temperature").over(
        blocks.window().rangeBetween(-radius_hours, radius_hours)
    )
    abs_deviation = F.expr("abs(temperature - median)")
    return (
        blocks.trim(blocks.overlap(temperatures).withColumn("around", window_values))
        .withColumn("around", with_pushdown_barrier(F.sort_array("around")))
        .withColumn("median", median_of_sorted("around"))
        .filter(
            (F.size("around") >= min_count)
            & (abs_deviation > min_degrees + TIE_TOLERANCE)
        )
        .withColumn("deviations", sorted_absolute_deviations("around", "median"))
        .withColumn("spread", median_of_sorted("deviations"))
        .filter(abs_deviation > mad_multiplier * F.col("spread") + TIE_TOLERANCE)
        .select(
            "wsid",
            hour_start("hour_no").alias("reading_time"),
            "temperature",
            F.expr("bigint(size(around)) AS window_count"),
            "median",
            "spread",
        )
    )
