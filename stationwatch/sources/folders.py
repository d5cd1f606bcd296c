"""Directory listings of station files, as rows of file_name, modified_at, byte_count and uri.

Spark's file sources are unsuitable here: they skip names that start with '_', the text source replaces
invalid UTF-8, strips byte-order marks and loses line numbers, and the binary source loads each file as one
value. Directories are therefore only listed, and tasks read byte ranges through Arrow's file systems.
"""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch.operators.ordering import OrderedRows
from stationwatch.session import get_shuffle_partition_count
from stationwatch.sources.filesystem import HadoopPath
from stationwatch.sources.streams import (
    PolledBatch,
    Poller,
    StreamSource,
    get_max_bytes_per_batch,
)
from stationwatch.sources.tables import TableLayout, AppendOnlyTable

_LISTING_SCHEMA = (
    "file_name STRING, modified_at TIMESTAMP, byte_count BIGINT, uri STRING"
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files currently in `folder`, excluding dotfiles."""
    uri = re.sub("^s3[an]:", "s3:", HadoopPath(spark, folder).uri()).rstrip("/")
    file_system, path = fs.FileSystem.from_uri(uri)
    entries = file_system.get_file_info(fs.FileSelector(path))
    files = [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith(".")
    ]
    listing = {
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "modified_at": pa.array(
            [file.mtime for file in files], pa.timestamp("us", "UTC")
        ),
        "byte_count": pa.array([file.size for file in files], pa.int64()),
        "uri": pa.array(
            [f"{uri}/{quote(file.base_name)}" for file in files], pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(listing), _LISTING_SCHEMA)


def watch_folder(
    spark: SparkSession, folder: str, checkpoint_folder: str
) -> StreamSource:
    """Stream files as they arrive in `folder`, oldest first, in batches sized for the cluster."""
    return StreamSource.polling(
        spark, _NewFileTracker(spark, folder, checkpoint_folder)
    )


class _NewFileTracker(Poller):
    """Assigns each file name to exactly one batch and persists the assignment."""

    def __init__(self, spark: SparkSession, folder: str, checkpoint_folder: str):
        self._spark = spark
        self._folder = folder
        self._taken = AppendOnlyTable(
            spark,
            f"{checkpoint_folder}/taken_files",
            TableLayout(f"{_LISTING_SCHEMA}, batch BIGINT"),
        )

    def look(self, batch_id: int) -> bool:
        if self._taken.has(str(batch_id)):
            return False
        new_files_df = read_folder(self._spark, self._folder).join(
            self._taken.read(), "uri", "left_anti"
        )
        pending_df = new_files_df.withColumn(
            "first", F.expr(f"explode(array({batch_id}))")
        )
        ordered_files = OrderedRows.of(
            pending_df, ["first"], ["modified_at", "file_name"]
        )
        # Count an oversized file as one full batch so that it does not leave the following batches empty.
        max_bytes = get_max_bytes_per_batch(self._spark)
        cumulative_df = ordered_files.with_earlier(
            bytes_before=("sum", f"least(byte_count, {max_bytes})")
        ).rows()
        batch_id_col = F.expr(f"first + coalesce(bytes_before, 0) div {max_bytes}")
        self._taken.write(
            cumulative_df.withColumn("batch", batch_id_col), str(batch_id)
        )
        return True

    def batch(self, batch_id: int) -> PolledBatch:
        files_df = self._taken.read().filter(F.col("batch") == batch_id).drop("batch")
        return PolledBatch(
            files_df.repartition(get_shuffle_partition_count(self._spark), "file_name"),
            files_df.count(),
        )
