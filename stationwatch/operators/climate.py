"""Yearly statistics, climate normals and trends derived from the monthly table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.clock import days_in_month
from stationwatch.functions.statistics import (
    STATISTIC_NAMES,
    TIE_TOLERANCE,
    is_valid_measurement,
    pooled_statistics,
)
from stationwatch.operators.skew import salted_lookup_join
from stationwatch.schemas import STATION_MONTH_KEY


def sound_months(monthly: DataFrame) -> DataFrame:
    """Filter to valid calendar months with no missing-value code, NaN or null in their statistics."""
    is_valid = days_in_month().isNotNull() & is_valid_measurement(*STATISTIC_NAMES)
    return monthly.filter(is_valid).filter("variance >= 0")


def compute_yearly_statistics(monthly: DataFrame) -> DataFrame:
    """Aggregate by station and year. Months are weighted by day count, as the table has no reading counts."""
    return (
        sound_months(monthly)
        .withColumn("days", days_in_month())
        .groupBy("wsid", "year")
        .agg(F.expr("count(*) AS month_count"), *pooled_statistics("days"))
    )


def compute_anomalies(temperatures: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compare each station-month's mean with its normal, the mean of the same month in earlier years."""
    current = temperatures.groupBy(*STATION_MONTH_KEY).agg(
        F.expr("count(*) AS reading_count"), F.expr("avg(temperature) AS mean")
    )
    history = sound_months(monthly).selectExpr(*STATION_MONTH_KEY, "mean AS past_mean")
    prior_years_window = (
        Window.partitionBy("wsid", "month")
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        current.unionByName(history, allowMissingColumns=True)
        .select(
            *current.columns,
            F.count("past_mean").over(prior_years_window).alias("history_years"),
            F.avg("past_mean").over(prior_years_window).alias("normal"),
        )
        .filter("reading_count IS NOT NULL")
        .withColumn("anomaly", F.expr("mean - normal"))
    )


def compute_trends(monthly: DataFrame) -> DataFrame:
    """Estimate each station's warming per year by least squares, with calendar-month fixed effects.

    Centring years and means within each calendar month removes the fixed effects, leaving a regression
    through the origin. Stations with no calendar month present in at least two years are omitted.
    """
    station_window = Window.partitionBy("wsid")
    month_window = Window.partitionBy("wsid", "month")
    # A station has at most 2,412 valid months, so a single shuffle by station is enough for all steps.
    valid_months = sound_months(monthly).repartition("wsid")
    centred = valid_months.withColumns(
        {
            "x": F.col("year") - F.avg("year").over(month_window),
            "y": F.col("mean") - F.avg("mean").over(month_window),
        }
    )
    slope = F.try_divide(
        F.expr("sum(x * y)").over(station_window),
        F.expr("sum(x * x)").over(station_window),
    )
    return (
        centred.withColumn("slope", slope)
        .filter("slope IS NOT NULL")
        .groupBy("wsid")
        .agg(
            F.expr("count(*) AS month_count"),
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("max(slope) AS slope"),
            F.expr("avg(pow(y - slope * x, 2)) AS residual_variance"),
        )
    )


def build_next_year_baselines(monthly: DataFrame) -> DataFrame:
    """Return each valid month as the baseline for the same month of the following year."""
    return sound_months(monthly).selectExpr(
        "wsid",
        "try_add(year, 1) AS year",
        "month",
        "mean AS baseline_mean",
        "stdev AS baseline_stdev",
    )


def find_baseline_outliers(
    readings: DataFrame, baselines: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Return readings more than `sigmas` standard deviations from their month's baseline mean."""
    threshold = f"{float(sigmas)}D * baseline_stdev + {TIE_TOLERANCE}D"
    joined = salted_lookup_join(readings, baselines, STATION_MONTH_KEY)
    return joined.filter(f"abs(temperature - baseline_mean) > {threshold}")
