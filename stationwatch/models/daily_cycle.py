"""Per-station daily cycle model: temperature = level + sine * sin(x) + cosine * cos(x)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.operators.skew import salted_lookup_join

_SIN = "sin(2 * pi() * hour / 24)"
_COS = "cos(2 * pi() * hour / 24)"
# Keeps a perfect fit, whose error is only rounding noise, from flagging every reading.
_FIT_TOLERANCE = 1e-6


def fit_daily_cycles(
    temperatures: DataFrame, min_readings: int = 48, min_hours: int = 4
) -> DataFrame:
    """Fit a least-squares cycle for each station with enough readings, returning coefficients and RMSE.

    Readings at the same hour of the day have the same sine and cosine, so the fit needs only each hour's
    count, mean and variance: at most 24 rows per station.
    """
    station_window = Window.partitionBy("wsid")

    def with_weighted_means(df: DataFrame, **terms: str) -> DataFrame:
        means = {
            name: F.expr(f"sum(share * {term})").over(station_window)
            for name, term in terms.items()
        }
        return df.withColumns(means)

    hourly_stats = (
        temperatures.groupBy("wsid", "hour")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(temperature) AS t"),
            F.expr("var_pop(temperature) AS v"),
        )
        .withColumns(
            {
                "readings": F.sum("n").over(station_window),
                "hours": F.count("*").over(station_window),
            }
        )
        .filter(f"readings >= {min_readings} AND hours >= {min_hours}")
        .selectExpr(
            "wsid", "n / readings AS share", "t", "v", f"{_SIN} AS s", f"{_COS} AS c"
        )
    )
    centred_df = with_weighted_means(
        hourly_stats, mean_t="t", mean_s="s", mean_c="c"
    ).withColumns({name: F.expr(f"{name} - mean_{name}") for name in "tsc"})
    fitted_df = with_weighted_means(
        centred_df, ss="s * s", cc="c * c", sc="s * c", st="s * t", ct="c * t"
    ).selectExpr(
        "*",
        "try_divide(st * cc - ct * sc, ss * cc - sc * sc) AS sine",
        "try_divide(ct * ss - st * sc, ss * cc - sc * sc) AS cosine",
    )
    return fitted_df.groupBy("wsid").agg(
        F.expr("max(mean_t - sine * mean_s - cosine * mean_c) AS level"),
        F.expr("max(sine) AS sine"),
        F.expr("max(cosine) AS cosine"),
        F.expr(
            "sqrt(sum(share * (v + pow(t - sine * s - cosine * c, 2)))) AS fit_error"
        ),
    )


def find_cycle_outliers(
    readings: DataFrame, cycles: DataFrame, rmse_multiplier: float = 3.0
) -> DataFrame:
    """Return readings that deviate from their station's cycle by more than `rmse_multiplier` times its RMSE."""
    return (
        salted_lookup_join(readings, cycles, ["wsid"])
        .withColumn("expected", F.expr(f"level + sine * {_SIN} + cosine * {_COS}"))
        .filter(
            F.expr("abs(temperature - expected)")
            > rmse_multiplier * F.col("fit_error") + _FIT_TOLERANCE
        )
    )
