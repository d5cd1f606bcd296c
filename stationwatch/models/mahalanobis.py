"""Per-station multivariate outlier detection using the Mahalanobis distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import hour_start
from stationwatch.functions.statistics import is_valid_measurement
from stationwatch.operators.skew import salted_lookup_join
from stationwatch.operators.summaries import MAIN_MEASURES

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47
# Measures are treated as collinear if the determinant of their correlation matrix is below this.
_MIN_DETERMINANT = 1e-6


def compute_outlier_scores(
    series: DataFrame,
    measures: Sequence[str] = MAIN_MEASURES,
    min_readings: int = 48,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Score each complete reading by its squared Mahalanobis distance from the station mean.

    Stations with too few readings, a constant measure or collinear measures are not scored.
    """
    measure_exprs = [f"{name} AS x{i}" for i, name in enumerate(measures)]
    readings = scratch.materialize(
        series.filter(is_valid_measurement(*measures)).selectExpr(
            "wsid", "hour_no", *measure_exprs
        )
    )
    measure_count = len(measures)

    scored = salted_lookup_join(
        readings,
        _decompose_covariance(
            _compute_moments(readings, measure_count, min_readings), measure_count
        ),
        ["wsid"],
    )
    for i in range(measure_count):
        regression_terms = "".join(f" - slope{i}_{j} * residual{j}" for j in range(i))
        scored = scored.withColumn(
            f"residual{i}", F.expr(f"x{i} - mean{i}{regression_terms}")
        )
    score = F.expr(
        " + ".join(f"pow(residual{i}, 2) / cov{i}_{i}" for i in range(measure_count))
    )
    scores = scored.select(
        "wsid", hour_start("hour_no").alias("reading_time"), score.alias("score")
    )
    return scores.withColumn("is_outlier", F.col("score") > threshold)


def _compute_moments(
    readings: DataFrame, measure_count: int, min_readings: int
) -> DataFrame:
    """Compute each station's means and the lower triangle of its covariance matrix."""
    means = [f"avg(x{i}) AS mean{i}" for i in range(measure_count)]
    covariances = [
        f"covar_pop(x{i}, x{j}) AS cov{i}_{j}"
        for i in range(measure_count)
        for j in range(i + 1)
    ]
    has_variance = " AND ".join(f"min(x{i}) < max(x{i})" for i in range(measure_count))
    is_usable = f"count(*) >= {min_readings} AND {has_variance} AS usable"
    return (
        readings.groupBy("wsid")
        .agg(*map(F.expr, [*means, *covariances, is_usable]))
        .filter("usable")
    )


def _decompose_covariance(models: DataFrame, measure_count: int) -> DataFrame:
    """Regress each measure on the preceding ones, using Gaussian elimination in column expressions.

    In the result, slope<i>_<j> is the coefficient of residual j in measure i, and cov<i>_<i> is the
    variance of residual i. The residuals are uncorrelated, so the distance reduces to a sum of squares.
    """
    diagonal_product = " * ".join(f"cov{i}_{i}" for i in range(measure_count))
    models = models.withColumn("variances", F.expr(diagonal_product))
    for pivot in range(measure_count - 1):
        updates = {}
        for i in range(pivot + 1, measure_count):
            slope = f"try_divide(cov{i}_{pivot}, cov{pivot}_{pivot})"
            updates[f"slope{i}_{pivot}"] = F.expr(slope)
            for j in range(pivot + 1, i + 1):
                updates[f"cov{i}_{j}"] = F.expr(
                    f"cov{i}_{j} - {slope} * cov{j}_{pivot}"
                )
        models = models.withColumns(updates)
    return models.filter(
        f"nanvl(try_divide({diagonal_product}, variances), 0D) >= {_MIN_DETERMINANT}D"
    )
