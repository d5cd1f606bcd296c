"""Table maintenance: compaction, retention, deduplicated hourly copies and exports for re-ingestion."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.lines import format_line
from stationwatch.jobs.aggregator import MonthlyAggregator
from stationwatch.operators import monthly, series
from stationwatch.schemas import NUMERIC_MEASURES, STATION_MONTH_KEY
from stationwatch.session import cached, run_concurrently, get_shuffle_partition_count
from stationwatch.sources.stores import (
    ReadingStore,
    monthly_table,
    moving_average_table,
)
from stationwatch.sources.tables import UpsertTable, TableLayout, AppendOnlyTable

log = logging.getLogger(__name__)

_LINES_PER_FILE = 500_000


@dataclass(frozen=True)
class ExportCounts:
    """Counts of hourly rows exported and of rows skipped because they can't be serialized."""

    written: int
    left_out: int


def compact_stores(spark: SparkSession, home: str) -> list[UpsertTable]:
    """Compact the shared upsert tables under a home folder. Safe to run while streams are active."""
    tables = [
        open_table(spark, home)
        for open_table in (ReadingStore, moving_average_table, monthly_table)
    ]
    for table in tables:
        table.compact()
    return tables


def expire_readings(
    store: ReadingStore,
    cold_table: UpsertTable,
    aggregator: MonthlyAggregator,
    cutoff_year: int,
    cutoff_month: int,
) -> None:
    """Archive months before the cutoff to a cold table, backfilling any missing monthly statistics.

    Partitions are dropped last and the other two steps are upserts, so an interrupted run is safe to retry.
    Retained months are neither read nor rewritten.
    """
    expired_df = store.read().filter(
        f"year < {cutoff_year} OR (year = {cutoff_year} AND month < {cutoff_month})"
    )
    if expired_df.isEmpty():
        return
    statistics = monthly.compute_monthly_statistics(expired_df)
    missing_statistics = statistics.join(
        aggregator.table.read(), list(STATION_MONTH_KEY), "left_anti"
    )
    archived_count, _ = run_concurrently(
        store.spark,
        lambda: cold_table.write(expired_df),
        lambda: aggregator.keep(missing_statistics),
    )
    store.drop_partitions(
        lambda year, month: (int(year), int(month)) < (cutoff_year, cutoff_month)
    )
    log.info("moved %d readings to %s", archived_count, cold_table.path)


def write_hourly_copy(
    readings: DataFrame, output_dir: str
) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Write two new tables: readings deduplicated by station and hour, and readings with invalid times."""
    spark = readings.sparkSession
    layout = TableLayout(
        f"{schemas.READINGS_SCHEMA}, reading_time TIMESTAMP, merged_count BIGINT",
        partition_by=("year", "month"),
        sort_by=("wsid", "reading_time DESC"),
    )
    hourly_table = AppendOnlyTable(spark, f"{output_dir}/hourly_readings", layout)
    invalid_time_table = AppendOnlyTable(
        spark, f"{output_dir}/untimed_readings", TableLayout(schemas.READINGS_SCHEMA)
    )
    if not (hourly_table.is_new() and invalid_time_table.is_new()):
        raise FileExistsError(f"{output_dir} already holds a copy")
    run_concurrently(
        spark,
        lambda: hourly_table.write(
            series.deduplicate_hourly_readings(readings).repartition(*STATION_MONTH_KEY)
        ),
        lambda: invalid_time_table.write(series.find_invalid_time_readings(readings)),
    )
    return hourly_table, invalid_time_table


def export_month(
    readings: DataFrame, year: int, month: int, output_dir: str
) -> ExportCounts:
    """Export a month's hourly series to a new folder of station files.

    Each station's lines (at most 744) are written to a single file, oldest first. A row is skipped if
    any measure is null or its station ID contains a comma or a line break.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_MEASURES)
    is_exportable = F.expr(is_complete) & ~F.col("wsid").rlike("[,\r\n]")
    hourly_df = series.hourly_series(monthly.filter_by_month(readings, year, month))
    lines = hourly_df.select(
        "wsid", "hour_no", F.when(is_exportable, format_line()).alias("line")
    )
    with cached(lines):
        written_count, total_count = lines.agg(F.count("line"), F.count("*")).first()
        num_files = max(
            get_shuffle_partition_count(readings.sparkSession),
            math.ceil(written_count / _LINES_PER_FILE),
        )
        partitioned_lines = lines.filter("line IS NOT NULL").repartition(
            num_files, "wsid"
        )
        sorted_lines = partitioned_lines.sortWithinPartitions("wsid", "hour_no").select(
            "line"
        )
        sorted_lines.write.text(output_dir, compression="none")
    counts = ExportCounts(written_count, total_count - written_count)
    log.info(
        "exported %d lines to %s and left out %d rows",
        written_count,
        output_dir,
        counts.left_out,
    )
    return counts
