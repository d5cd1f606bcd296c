"""Daily and monthly summaries of the measured values in the hourly series."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.clock import hour_date, hour_start
from stationwatch.functions.statistics import (
    STATISTIC_NAMES,
    TIE_TOLERANCE,
    is_valid_measurement,
    measured,
    pooled_statistics,
    summary_statistics,
)
from stationwatch.schemas import STATION_MONTH_KEY

CONTINUOUS_MEASURES = (
    "temperature",
    "dewpoint",
    "pressure",
    "wind_speed",
    "one_hour_precip",
    "six_hour_precip",
)
MAIN_MEASURES = CONTINUOUS_MEASURES[:4]
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def compute_daily_statistics(temperatures: DataFrame) -> DataFrame:
    """Compute statistics per station-day, including the earliest hours of the high and the low."""
    daily_stats = temperatures.groupBy(
        *STATION_MONTH_KEY, hour_date("hour_no").alias("reading_date")
    ).agg(
        F.expr("count(*) AS reading_count"),
        *summary_statistics("temperature"),
        F.expr("min_by(hour, struct(-temperature, hour)) AS high_hour"),
        F.expr("min_by(hour, struct(temperature, hour)) AS low_hour"),
    )
    return daily_stats.drop("year", "month")


def compute_measure_statistics(
    series: DataFrame, measures: Sequence[str] = CONTINUOUS_MEASURES
) -> DataFrame:
    """Compute summary statistics and the exact median of each measure per station-month.

    Exact medians gain nothing from map-side aggregation, so repartition by key first (at most 744 rows each).
    """
    values = series.select(
        *STATION_MONTH_KEY,
        *[measured(name).cast("double").alias(name) for name in measures],
    )
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            *summary_statistics(name),
            F.median(name).alias("median"),
        )
        for name in measures
    ]
    return (
        values.repartition(*STATION_MONTH_KEY)
        .groupBy(*STATION_MONTH_KEY)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*STATION_MONTH_KEY, F.inline("summaries"))
        .filter("value_count > 0")
    )


def estimate_network_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = MAIN_MEASURES,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate monthly percentiles of each measure across all stations.

    Each task reduces its rows to one small sketch per month and measure before the shuffle.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(measured(name)).alias("value_count"),
            F.percentile_approx(measured(name), quantiles, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    monthly_sketches = readings.groupBy("year", "month").agg(
        F.array(*sketches).alias("sketches")
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        monthly_sketches.select("year", "month", F.inline("sketches"))
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("year", "month", "measure", "percentile", "value_count", "estimate")
    )


def rank_extreme_stations(temperatures: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's `top_n` warmest and coldest stations, with the time each extreme first occurred."""
    extremes = temperatures.groupBy(*STATION_MONTH_KEY).agg(
        F.expr(
            "min(struct(-temperature AS sort_key, hour_no, temperature)) AS warmest"
        ),
        F.expr("min(struct(temperature AS sort_key, hour_no, temperature)) AS coldest"),
    )
    rank_window = Window.partitionBy("year", "month", "list_name").orderBy(
        "peak.sort_key", "wsid"
    )
    return (
        extremes.unpivot(
            list(STATION_MONTH_KEY), ["warmest", "coldest"], "list_name", "peak"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "year",
            "month",
            "list_name",
            "place",
            "wsid",
            "peak.temperature",
            hour_start("peak.hour_no").alias("reading_time"),
        )
    )


def rollup_by_area(temperatures: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up monthly statistics to district, region and network level.

    Readings are pre-aggregated to station-months to reduce the input to the join and the rollup.
    """
    monthly_stats = temperatures.groupBy(*STATION_MONTH_KEY).agg(
        F.expr("count(*) AS readings"), *summary_statistics("temperature")
    )
    areas = stations.select("wsid", "region_name", "district")
    stats_with_area = monthly_stats.join(areas, "wsid", "left").fillna(
        "(unknown)", ["region_name", "district"]
    )
    group_cols = ["year", "month", "region_name", "district"]
    return (
        stats_with_area.groupingSets(
            [group_cols, group_cols[:3], group_cols[:2]], *group_cols
        )
        .agg(
            F.expr("""CASE WHEN grouping(region_name) = 1 THEN 'network'
                        WHEN grouping(district) = 1 THEN 'region'
                        ELSE 'district' END AS area_level"""),
            F.expr("count(*) AS station_count"),
            F.expr("sum(readings) AS reading_count"),
            *pooled_statistics("readings"),
        )
        .fillna("(all)", ["region_name", "district"])
        .select(
            *group_cols[:2],
            "area_level",
            *group_cols[2:],
            "station_count",
            "reading_count",
            *STATISTIC_NAMES,
        )
    )


def compute_precipitation_totals(series: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date precipitation per station."""
    daily_totals = (
        series.filter(is_valid_measurement("one_hour_precip"))
        .filter("one_hour_precip >= 0")
        .groupBy(*STATION_MONTH_KEY, hour_date("hour_no").alias("reading_date"))
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("count_if(one_hour_precip > 0) AS wet_hours"),
            F.expr("sum(one_hour_precip) AS day_mm"),
        )
    )
    week_window = (
        Window.partitionBy("wsid")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy(*STATION_MONTH_KEY).orderBy("reading_date")
    totals = {
        "week_mm": F.sum("day_mm").over(week_window),
        "month_mm": F.sum("day_mm").over(month_window),
    }
    return daily_totals.withColumns(totals).drop("year", "month")


def compute_wind_rose(series: DataFrame) -> DataFrame:
    """Compute wind frequency and speed by compass sector for each station-month."""
    sector_width = 360 / len(COMPASS_SECTORS)
    sector_index_sql = f"int((wind_direction + {sector_width / 2}D) / {sector_width}D) % {len(COMPASS_SECTORS)}"
    sector = F.expr(f"""CASE WHEN wind_speed = 0 THEN 'calm'
                 WHEN wind_speed > 0 AND wind_direction BETWEEN 0 AND 359
                 THEN get(array{COMPASS_SECTORS}, {sector_index_sql}) END""")
    sector_stats = (
        series.filter(is_valid_measurement("wind_speed"))
        .withColumn("sector", sector)
        .filter("sector IS NOT NULL")
        .groupBy(*STATION_MONTH_KEY, "sector")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr("avg(wind_speed) AS mean_speed"),
            F.expr("max(wind_speed) AS top_speed"),
        )
    )
    month_total = F.sum("reading_count").over(Window.partitionBy(*STATION_MONTH_KEY))
    share = (F.col("reading_count") / month_total).alias("share")
    return sector_stats.select(
        *STATION_MONTH_KEY, "sector", "reading_count", share, "mean_speed", "top_speed"
    )


def compute_sigma_clipped_statistics(
    temperatures: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute monthly statistics after sigma clipping at `sigmas` standard deviations until convergence.

    A station-month has at most 744 values, so it is collected into one row and all its iterations run in
    one task, vectorised over a batch of such rows. Extra iterations need no further shuffle.
    """

    def sigma_clip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["temperatures"].flatten().to_numpy()
            counts = initial_counts = (
                batch["temperatures"].value_lengths().to_numpy().astype(np.int64)
            )
            rounds = np.zeros(len(batch), np.int32)
            while True:
                offsets = np.cumsum(counts) - counts
                mean = np.add.reduceat(values, offsets) / counts
                deviations = np.abs(values - np.repeat(mean, counts))
                variance = np.add.reduceat(deviations**2, offsets) / counts
                is_outlier = deviations > np.repeat(
                    sigmas * np.sqrt(variance) + TIE_TOLERANCE, counts
                )
                if not is_outlier.any():
                    break
                outlier_counts = np.add.reduceat(is_outlier.astype(np.int64), offsets)
                values = values[~is_outlier]
                counts = counts - outlier_counts
                rounds = rounds + (outlier_counts > 0)
            results = {
                "rounds": rounds,
                "kept_count": counts,
                "dropped_count": initial_counts - counts,
                "high": np.maximum.reduceat(values, offsets),
                "low": np.minimum.reduceat(values, offsets),
                "mean": mean,
                "variance": variance,
                "stdev": np.sqrt(variance),
            }
            yield pa.record_batch(
                {name: batch[name] for name in STATION_MONTH_KEY} | results
            )

    if sigmas <= 1:
        raise ValueError("sigmas must be above 1, or a pass could discard every value")
    monthly_values = temperatures.groupBy(*STATION_MONTH_KEY).agg(
        F.collect_list("temperature").alias("temperatures")
    )
    return monthly_values.mapInArrow(
        sigma_clip_batches,
        "wsid STRING, year INT, month INT, rounds INT, kept_count BIGINT, dropped_count BIGINT, "
        "high DOUBLE, low DOUBLE, mean DOUBLE, variance DOUBLE, stdev DOUBLE",
    )
