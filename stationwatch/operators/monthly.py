"""Monthly temperature statistics, as defined by the aggregator, and validation of requests for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.functions.lines import is_valid_literal
from stationwatch.functions.statistics import (
    STATISTIC_NAMES,
    TIE_TOLERANCE,
    summary_statistics,
)
from stationwatch.operators.ordering import keep_max_per_key
from stationwatch.operators.skew import salted_lookup_join
from stationwatch.schemas import LOG_ORDER, READING_KEY, STATION_MONTH_KEY

# Maximum number of months in a partition pruning filter; beyond this, pruning has little benefit.
_MAX_LISTED_MONTHS = 120


def filter_by_month(readings: DataFrame, year: int, month: int) -> DataFrame:
    """Filter readings to one month. On the store, partition pruning skips all other months."""
    return readings.filter((F.col("year") == year) & (F.col("month") == month))


def prune_to_months(readings: DataFrame, months: DataFrame) -> DataFrame:
    """Prune readings to `months` if there are few enough to list in a partition filter.

    This is only an I/O optimization. Callers must still join to `months` for the exact selection.
    """
    distinct_months = (
        months.select("year", "month").distinct().take(_MAX_LISTED_MONTHS + 1)
    )
    if len(distinct_months) > _MAX_LISTED_MONTHS:
        return readings
    predicates = [
        f"(year = {year} AND month = {month})" for year, month in distinct_months
    ]
    return readings.filter(" OR ".join(predicates) or "false")


def compute_monthly_statistics(
    readings: DataFrame, metric: str = "temperature"
) -> DataFrame:
    """Compute reading_count and the five summary statistics for each station-month.

    All non-null values count, including date-format duplicates, invalid hours and missing-value sentinels.
    """
    return (
        readings.filter(F.col(metric).isNotNull())
        .groupBy(*STATION_MONTH_KEY)
        .agg(F.expr("count(*) AS reading_count"), *summary_statistics(metric))
    )


def recompute_affected_months(
    changes: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Recompute statistics for affected station-months as if the parsed messages had been upserted."""
    affected_months = changes.select(*STATION_MONTH_KEY).distinct()
    candidates = prune_to_months(stored_readings, affected_months).select(
        *READING_KEY, "temperature"
    )
    affected_readings = salted_lookup_join(
        candidates, affected_months, STATION_MONTH_KEY
    )
    versions = changes.unionByName(affected_readings, allowMissingColumns=True)
    return compute_monthly_statistics(
        keep_max_per_key(versions, READING_KEY, LOG_ORDER)
    )


def audit_monthly_statistics(
    monthly_stats: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each station-month's stored statistics with those recomputed from the readings.

    status is current, stale, missing (readings but no row) or expired (a row but no readings).
    """

    def pack_stats(stats: DataFrame, alias: str) -> DataFrame:
        return stats.select(*STATION_MONTH_KEY, F.struct("*").alias(alias))

    # Compare with a tolerance because floating-point sums depend on summation order.
    stats_match_sql = " AND ".join(
        f"(kept.{name} = fresh.{name} OR abs(kept.{name} - fresh.{name}) / (1 + abs(fresh.{name}))"
        f" <= {TIE_TOLERANCE}D)"
        for name in STATISTIC_NAMES
    )
    joined = pack_stats(monthly_stats, "kept").join(
        pack_stats(compute_monthly_statistics(readings), "fresh"),
        [*STATION_MONTH_KEY],
        "full",
    )
    return joined.selectExpr(
        *STATION_MONTH_KEY,
        f"""CASE WHEN kept IS NULL THEN 'missing'
                 WHEN fresh IS NULL THEN 'expired'
                 WHEN {stats_match_sql} THEN 'current'
                 ELSE 'stale' END AS status""",
        "coalesce(fresh.reading_count, 0) AS reading_count",
        "kept.mean AS stored_mean",
        "fresh.mean AS fresh_mean",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add either the parsed year and month or a rejection reason.

    The first two arguments must be integers. Extra arguments are ignored, and ranges are not checked.
    """
    arguments = {"year": F.get("args", 0), "month": F.get("args", 1)}
    validation_errors = [
        F.when(arg.isNull(), f"missing_{name}").when(
            ~is_valid_literal(arg, "INT"), f"bad_{name}"
        )
        for name, arg in arguments.items()
    ]
    is_valid = F.col("refusal").isNull()
    return (
        requests.distinct()
        .withColumn("refusal", F.coalesce(*validation_errors))
        .withColumns(
            {
                name: F.when(is_valid, arg.try_cast("int"))
                for name, arg in arguments.items()
            }
        )
    )


def get_requested_months(validated_requests: DataFrame) -> DataFrame:
    """Count the valid requests for each requested month as request_count."""
    valid_requests = validated_requests.filter("refusal IS NULL")
    return valid_requests.groupBy("year", "month").agg(
        F.expr("count(*) AS request_count")
    )
