"""Per-station summary statistics and measurement validity checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_VALUE_SENTINEL = -9999
# Added to thresholds so that floating-point error never decides an exact tie.
TIE_TOLERANCE = 1e-9
STATISTIC_NAMES = ("high", "low", "mean", "variance", "stdev")

_NOT_FINITE = "double('NaN'), double('Infinity'), double('-Infinity')"


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.expr(f"{column} NOT IN ({_NOT_FINITE})")


def is_valid_measurement(*columns: str) -> Column:
    """Check that all values are finite and not the missing-value sentinel. Never true for null input."""
    conditions = [
        f"{column} NOT IN ({_NOT_FINITE}, {MISSING_VALUE_SENTINEL}D)"
        for column in columns
    ]
    return F.expr(" AND ".join(conditions))


def measured(column: str) -> Column:
    """Return the value if it is a valid measurement, otherwise null."""
    return F.when(is_valid_measurement(column), F.col(column))


def summary_statistics(column: str) -> list[Column]:
    """Return aggregate expressions for high, low, mean, and population variance and stdev.

    Any NaN makes all five NaN. Spark sorts NaN above every number, so only low needs explicit handling.
    """
    return [
        F.expr(f"max({column}) AS high"),
        F.expr(f"if(isnan(max({column})), max({column}), min({column})) AS low"),
        F.expr(f"avg({column}) AS mean"),
        F.expr(f"var_pop({column}) AS variance"),
        F.expr(f"sqrt(var_pop({column})) AS stdev"),
    ]


def pooled_statistics(weight: str) -> list[Column]:
    """Return aggregate expressions that merge rows of finite statistics, each covering `weight` values.

    Between-group variance is computed from covariances, which are numerically stable in Spark.
    The naive sum-of-squares formula suffers catastrophic cancellation when the means are close.
    """
    mean = f"sum({weight} * mean) / sum({weight})"
    within_variance = f"sum({weight} * variance) / sum({weight})"
    between_variance = f"(covar_pop({weight} * mean, mean) - {mean} * covar_pop({weight}, mean)) / avg({weight})"
    variance = f"{within_variance} + greatest({between_variance}, 0D)"
    return [
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr(f"{mean} AS mean"),
        F.expr(f"{variance} AS variance"),
        F.expr(f"sqrt({variance}) AS stdev"),
    ]


def median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower_index = f"shiftright(size({array_col}) - 1, 1)"
    upper_index = f"shiftright(size({array_col}), 1)"
    return F.expr(
        f"get({array_col}, {lower_index}) / 2 + get({array_col}, {upper_index}) / 2"
    )


def sorted_absolute_deviations(array_col: str, centre: str) -> Column:
    """Return each array element's absolute deviation from `centre`, sorted ascending."""
    return F.expr(f"sort_array(transform({array_col}, value -> abs(value - {centre})))")


def clamp(value: str, limit: float) -> Column:
    """Clamp a value to [-limit, limit], replacing null with 0."""
    return F.expr(f"greatest(-{limit}D, least({limit}D, coalesce({value}, 0D)))")
