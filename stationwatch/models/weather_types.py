"""Clustering of station-days into weather types."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.clock import hour_date
from stationwatch.functions.statistics import clamp, is_valid_measurement
from stationwatch.schemas import STATION_MONTH_KEY

_DAY_FEATURES = {
    "mean_temperature": "avg(temperature)",
    "temperature_range": "max(temperature) - min(temperature)",
    "mean_dryness": "avg(temperature - dewpoint)",
    "mean_wind": "avg(wind_speed)",
}
# Far above any real reading, but small enough to be squared without overflow.
_FEATURE_LIMIT = 1e100


def cluster_weather_types(
    series: DataFrame, types: int = 6, min_hours: int = 18, seed: int = 1
) -> DataFrame:
    """Cluster station-days with at least `min_hours` valid hours, using k-means on standardized features."""
    daily_features, day_count = scratch.materialize_counted(
        series.filter(is_valid_measurement("temperature", "dewpoint", "wind_speed"))
        .groupBy(*STATION_MONTH_KEY, hour_date("hour_no").alias("reading_date"))
        .agg(
            F.count("*").alias("hours"),
            *[F.expr(agg_expr).alias(name) for name, agg_expr in _DAY_FEATURES.items()],
        )
        .filter(F.col("hours") >= min_hours)
        .drop("year", "month", "hours")
    )
    if not day_count:
        return daily_features.withColumn("weather_type", F.lit(0))
    clamped_features = {
        f"clamped_{name}": clamp(name, _FEATURE_LIMIT) for name in _DAY_FEATURES
    }
    dataset = daily_features.withColumns(clamped_features)
    stages = [
        VectorAssembler(inputCols=list(clamped_features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=types, seed=seed, predictionCol="weather_type"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(dataset)
        .transform(dataset)
        .select(*daily_features.columns, "weather_type")
    )
