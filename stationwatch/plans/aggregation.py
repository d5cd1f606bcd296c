"""Plans that run the monthly aggregator and analyze its output table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.functions.statistics import STATISTIC_NAMES
from stationwatch.jobs import upkeep
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.operators import climate, monthly, parsing
from stationwatch.operators.series import temperature_series
from stationwatch.schemas import STATION_MONTH_KEY
from stationwatch.sources.datasets import Dataset
from stationwatch.sources.stores import ReadingStore, get_cold_table

# A fixed timestamp makes runs reproducible. The CLI uses the current time instead.
RUN_TIME = datetime(2024, 6, 1, tzinfo=UTC)


def monthly_temperature_stats(
    spark: SparkSession, data_dir: str, year: int = 2008, month: int = 3
) -> DataFrame:
    """Write each station's statistics for one month to a new monthly table, and return it."""
    aggregator = _create_aggregator(spark)
    aggregator.aggregate_month(Dataset(spark, data_dir).readings(), year, month)
    return aggregator.table.read()


def monthly_stats_upsert(
    spark: SparkSession, data_dir: str, year: int = 2008, month: int = 3
) -> DataFrame:
    """Recompute one month, upsert it into a copy of the monthly table, and return the copy."""
    dataset = Dataset(spark, data_dir)
    aggregator = _create_aggregator(spark)
    aggregator.table.write(dataset.monthly())
    aggregator.aggregate_month(dataset.readings(), year, month)
    return aggregator.table.read()


def monthly_stats_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every month with a valid request in the queue."""
    dataset = Dataset(spark, data_dir)
    requested_stats = _create_aggregator(spark).serve(
        dataset.requests(), dataset.readings()
    )
    return requested_stats.select(
        *STATION_MONTH_KEY, "reading_count", *STATISTIC_NAMES, "request_count"
    )


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station-months affected by the message log into a copy of the table, and return them."""
    dataset = Dataset(spark, data_dir)
    aggregator = _create_aggregator(spark)
    aggregator.table.write(dataset.monthly())
    changes = parsing.parse(parsing.on_topics(dataset.messages()))
    return aggregator.refresh(changes, dataset.readings())


def audit_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify station-months as current, stale, missing or expired (not recomputable), to plan reruns."""
    dataset = Dataset(spark, data_dir)
    return monthly.audit_monthly_statistics(dataset.monthly(), dataset.readings())


def audit_archived_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored statistics of archived station-months with their restored temperatures."""
    dataset = Dataset(spark, data_dir)
    return monthly.audit_monthly_statistics(
        dataset.monthly(), dataset.archived_temperatures()
    ).filter("reading_count > 0")


def expire_old_readings(
    spark: SparkSession, data_dir: str, year: int = 2008, month: int = 3
) -> DataFrame:
    """Expire months before the cutoff from a copy of the store, and report retained and archived counts."""
    dataset = Dataset(spark, data_dir)
    work_dir = scratch.create_temp_dir(spark, "expire")
    store = ReadingStore(spark, work_dir)
    cold_table = get_cold_table(spark, work_dir)
    aggregator = _create_aggregator(spark)
    store.load(dataset.readings())
    aggregator.table.write(dataset.monthly())
    upkeep.expire_readings(store, cold_table, aggregator, year, month)

    retained = store.read().withColumn("moved", F.lit(False))
    archived = cold_table.read().withColumn("moved", F.lit(True))
    counts = retained.union(archived).groupBy(*STATION_MONTH_KEY)
    counts = counts.agg(
        F.expr("count_if(NOT moved) AS kept_count"),
        F.expr("count_if(moved) AS moved_count"),
    )
    return counts.join(aggregator.table.read(), list(STATION_MONTH_KEY), "left")


def yearly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's yearly statistics by pooling its stored monthly statistics."""
    return climate.compute_yearly_statistics(Dataset(spark, data_dir).monthly())


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's current monthly means with the same months of earlier years."""
    dataset = Dataset(spark, data_dir)
    return climate.compute_anomalies(
        temperature_series(dataset.readings()), dataset.monthly()
    )


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted temperature trend in degrees per year."""
    return climate.compute_trends(Dataset(spark, data_dir).monthly())


def _create_aggregator(spark: SparkSession) -> MonthlyAggregator:
    return MonthlyAggregator(
        spark, scratch.create_temp_dir(spark, "aggregate"), RUN_TIME
    )
