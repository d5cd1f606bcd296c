"""Load, query, compact and export the readings store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.jobs import upkeep
from stationwatch.operators import feed, parsing, series
from stationwatch.sources.datasets import Dataset
from stationwatch.sources.folders import read_folder
from stationwatch.sources.stores import ReadingStore


def station_lookup(
    spark: SparkSession, data_dir: str, wsid: str = "104242:70707"
) -> DataFrame:
    """Return a station's full history, ranked from newest to oldest."""
    return series.get_station_history(Dataset(spark, data_dir).readings(), wsid)


def write_readings_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a new store and read them back, ranked by recency per station-day."""
    store = ReadingStore(spark, scratch.create_temp_dir(spark, "store"))
    store.load(Dataset(spark, data_dir).readings())
    return series.with_recency_rank(store.readings(), "wsid", "date")


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the store, deduplicated to one row per station and valid hour."""
    readings_df = Dataset(spark, data_dir).readings()
    hourly_table, _ = upkeep.write_hourly_copy(
        readings_df, scratch.create_temp_dir(spark, "hourly")
    )
    return hourly_table.read()


def export_month_as_feed(
    spark: SparkSession, data_dir: str, year: int = 2008, month: int = 3
) -> DataFrame:
    """Export a month as station files, and return their lines as the feeder reads them."""
    export_dir = f"{scratch.create_temp_dir(spark, 'export')}/files"
    upkeep.export_month(Dataset(spark, data_dir).readings(), year, month, export_dir)
    messages_df = feed.to_messages(feed.split_files(read_folder(spark, export_dir)))
    station_seq = F.row_number().over(
        Window.partitionBy("wsid").orderBy("file_name", "line_no")
    )
    return parsing.parse(messages_df).select(
        "wsid",
        "reading_time",
        station_seq.cast("bigint").alias("station_seq"),
        F.col("msg_value").alias("line"),
        "temperature",
        "pressure",
    )
