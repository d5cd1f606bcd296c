"""Tables shared by the feeder, the analyzer and the aggregator."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import HOURS_PER_DAY, floor_div
from stationwatch.operators.ordering import keep_max_per_key
from stationwatch.schemas import LOG_ORDER, READING_KEY, STATION_MONTH_KEY
from stationwatch.sources.tables import UpsertTable, TableLayout, AppendOnlyTable


class SharedTable(Protocol):
    """Storage-independent interface for a table shared between jobs."""

    def write(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert rows with unique keys and return the number of rows written."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""


class SharedReadings(SharedTable, Protocol):
    """Interface for the readings store."""

    def upsert(self, parsed_messages: DataFrame, label: str | None = None) -> None:
        """Upsert parsed messages, which may contain duplicate reading keys."""

    def readings(self) -> DataFrame:
        """Return the current readings with the fifteen reading columns."""


@dataclass(frozen=True)
class Stores:
    """The readings store, the moving-average table and the monthly table."""

    readings: SharedReadings
    averages: SharedTable
    monthly: SharedTable


def create_parquet_stores(spark: SparkSession, home: str) -> Stores:
    """Create the default stores, backed by Parquet tables under `home`."""
    return Stores(
        ReadingStore(spark, home),
        moving_average_table(spark, home),
        monthly_table(spark, home),
    )


class ReadingStore(UpsertTable):
    """Raw readings, deduplicated by reading key to the latest message in log order.

    Each row stores its message's log position, so the result does not depend on the order in which
    batches are written. The table is partitioned by month, and files are sorted by station and then
    newest first, so that queries by month or by station can skip most of the data.
    """

    LAYOUT = TableLayout(
        f"{schemas.READINGS_SCHEMA}, {schemas.LOG_POSITION_SCHEMA}",
        partition_by=("year", "month"),
        sort_by=("wsid", "date DESC", "day DESC", "hour DESC"),
    )

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, f"{home}/readings", self.LAYOUT, READING_KEY, LOG_ORDER)

    def load(self, readings_df: DataFrame) -> None:
        """Bulk-load readings with unique keys. Any message takes precedence over them."""
        null_position_df = readings_df.withColumns(
            dict.fromkeys(LOG_ORDER, F.lit(None))
        )
        self.write(self._cluster(null_position_df))

    def upsert(self, parsed_messages: DataFrame, label: str | None = None) -> None:
        self.write(keep_max_per_key(parsed_messages, READING_KEY, LOG_ORDER), label)

    def readings(self) -> DataFrame:
        return self.read().drop(*LOG_ORDER)

    def _cluster(self, df: DataFrame) -> DataFrame:
        # Range-partition on 24-hour buckets: a normal day is never split, but an oversized one can be.
        hour_bucket = floor_div("bigint(hour)", HOURS_PER_DAY)
        return df.repartitionByRange(*self.layout.file_order[:-1], hour_bucket.desc())


def get_cold_table(spark: SparkSession, home: str) -> UpsertTable:
    """Return the cold storage table for expired readings, with the same layout as the readings store."""
    return UpsertTable(
        spark, f"{home}/cold_readings", ReadingStore.LAYOUT, READING_KEY, LOG_ORDER
    )


def monthly_table(spark: SparkSession, home: str) -> UpsertTable:
    """Return the table of monthly temperature statistics, sorted by station and then newest month first."""
    layout = TableLayout(
        schemas.MONTHLY_SCHEMA, sort_by=("wsid", "year DESC", "month DESC")
    )
    return UpsertTable(spark, f"{home}/monthly_temperature", layout, STATION_MONTH_KEY)


def moving_average_table(spark: SparkSession, home: str) -> UpsertTable:
    """Return the table of moving averages by key and window end, sorted oldest first.

    A window's reading count never decreases, so the row with the highest count is the latest.
    """
    key_columns = ("wsid", "event_time")
    layout = TableLayout(
        f"{schemas.AVERAGES_SCHEMA}, reading_count BIGINT", sort_by=key_columns
    )
    return UpsertTable(
        spark, f"{home}/moving_average", layout, key_columns, ("reading_count",)
    )


def get_quarantine_table(spark: SparkSession, home: str) -> AppendOnlyTable:
    """Return the table of malformed messages, stored unchanged with their rejection reasons."""
    layout = TableLayout(
        "topic STRING, msg_partition BIGINT, msg_offset BIGINT, msg_key STRING, msg_value STRING, "
        "reason STRING, field_no INT, arrived_at TIMESTAMP"
    )
    return AppendOnlyTable(spark, f"{home}/quarantine", layout)
