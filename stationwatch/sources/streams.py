"""Micro-batch sources, including streams over Parquet archives in batches sized for the cluster.

Archives are unordered. `stream_archive` streams their rows as stored, which is sufficient for jobs
that don't depend on order. A replay first splits the archive into segments and then publishes them
to the running stream one at a time, so that each segment is one micro-batch of any number of files.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple, Protocol

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import slot_number
from stationwatch.operators.parsing import on_topics
from stationwatch.session import clone_session, task_rows
from stationwatch.settings import SLOT
from stationwatch.sources.filesystem import HadoopPath

BATCH_BYTES_SETTING = "spark.stationwatch.batchBytes"
CONSUMED = "consumed"

_BATCH_BYTES_PER_CORE = 32 * 2**20
# Slight overestimate of the size of one message in a Parquet file.
_ROW_BYTES = 48
_SEGMENT_COLUMN = "segment"
# Keeping one writer open per segment lets a task skip sorting its rows by segment.
_MAX_OPEN_SEGMENTS = 32


class ReplaySegments:
    """Numbered archive segments, staged in a directory until they are published to a stream.

    The directory layout records which segments have been published, so a replay resumes after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._hidden = HadoopPath(spark, f"{folder}/_hidden")

    def source(
        self, schema: str, assign_segments: Callable[[SparkSession], DataFrame]
    ) -> "StreamSource":
        """Stream the segments, writing them first if they do not exist.

        `assign_segments` reads the rows in the given session and adds their segment IDs. Files are kept
        small so that a batch is spread across all tasks, even if only a few tasks wrote it.
        """
        if not self._hidden.exists():
            staging_dir = HadoopPath(
                self.spark, f"{self.folder}/_staged-{uuid.uuid4().hex}"
            )
            conf = {
                "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_SEGMENTS),
                "spark.sql.files.maxRecordsPerFile": str(task_rows(self.spark)),
            }
            assign_segments(clone_session(self.spark, conf)).write.partitionBy(
                _SEGMENT_COLUMN
            ).parquet(staging_dir.path)
            staging_dir.rename(self._hidden.path)
        stream_df = _stream_files(
            self.spark, f"{self.folder}/{_SEGMENT_COLUMN}-*", schema
        )
        return StreamSource(stream_df, segments=self)

    def deliver(self) -> Iterator[int]:
        """Publish one segment to the stream per iteration and yield its ID.

        Advance only after the stream has written the latest segment. The segment before it is then
        committed, and is moved out of the source path to keep the stream's file listings short.
        """
        partition_dirs = self._hidden.names(f"{_SEGMENT_COLUMN}=")
        published_ids = []
        for segment_id in sorted(
            int(name.partition("=")[2]) for name in partition_dirs
        ):
            if len(published_ids) > 1:
                self._rename(
                    f"{_SEGMENT_COLUMN}-{published_ids[-2]}",
                    f"_hidden/done-{published_ids[-2]}",
                )
            self._rename(
                f"_hidden/{_SEGMENT_COLUMN}={segment_id}",
                f"{_SEGMENT_COLUMN}-{segment_id}",
            )
            published_ids.append(segment_id)
            yield segment_id

    def _rename(self, old_path: str, new_path: str) -> None:
        HadoopPath(self.spark, f"{self.folder}/{old_path}").rename(
            f"{self.folder}/{new_path}"
        )


class PolledBatch(NamedTuple):
    """The rows and row count that a poller returns for one micro-batch."""

    rows: DataFrame
    size: int


class Poller(Protocol):
    """Input that Spark's streaming sources do not support, read as a static table in each micro-batch."""

    # SQL predicates for the messages that lag behind the rest of their lane after the latest batch.
    lagging: tuple[str, ...] = ()

    def look(self, batch_id: int) -> bool:
        """Durably assign new input to batches starting at `batch_id`. Return False if already done."""

    def batch(self, batch_id: int) -> PolledBatch:
        """Return the input assigned to a batch, which may be empty."""


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame and the guarantees about its micro-batches.

    `single_batch` means there is only one batch. `cut_on` means batches are in time order, with
    boundaries aligned to multiples of that duration. `lanes` are SQL predicates that together cover all
    messages; within a lane, no batch contains a message older than those of the previous batch. With a
    `poller`, `rows` only serves to trigger batches.
    """

    rows: DataFrame
    single_batch: bool = False
    cut_on: timedelta | None = None
    lanes: tuple[str, ...] = ()
    segments: ReplaySegments | None = None
    poller: Poller | None = None

    @classmethod
    def polling(
        cls, spark: SparkSession, poller: Poller, lanes: tuple[str, ...] = ()
    ) -> "StreamSource":
        return cls(_create_heartbeat_stream(spark), lanes=lanes, poller=poller)

    def on_topics(self, topics: str) -> "StreamSource":
        """Filter the stream to a comma-separated list of topics."""
        return replace(self, rows=on_topics(self.rows, topics))

    def counted(self) -> "StreamSource":
        """Report each batch's row count as `CONSUMED`. Spark's metric includes an archive's other topics."""
        return replace(
            self, rows=self.rows.observe(CONSUMED, F.expr("count(*) AS records"))
        )

    def with_idle_batches(self) -> "StreamSource":
        """Run a micro-batch on every trigger, even when there is no input."""
        if self.poller or self.segments:
            return self
        empty_df = (
            _create_heartbeat_stream(self.rows.sparkSession)
            .filter("value < 0")
            .select()
        )
        return replace(
            self, rows=self.rows.unionByName(empty_df, allowMissingColumns=True)
        )

    def current_lanes(self) -> tuple[str, ...]:
        """Return the lanes that must all advance past a timestamp to guarantee no older messages arrive."""
        return (
            self.lanes + self.poller.lagging
            if self.lanes and self.poller
            else self.lanes
        )

    def keeps_slots_whole(self, slot: timedelta) -> bool:
        """Return whether time slots of this duration arrive in order and never span batches."""
        return self.single_batch or (self.cut_on is not None and not self.cut_on % slot)


def get_max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input file bytes per micro-batch. The default scales with the cluster."""
    default = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def stream_archive(
    spark: SparkSession, path: str, schema: str = schemas.MESSAGES_SCHEMA
) -> StreamSource:
    """Stream an archive's files in place, in no particular order."""
    if HadoopPath(spark, path).is_file():
        # The file stream source accepts a single file only as a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return StreamSource(
        _stream_files(
            spark, path, schema, maxBytesPerTrigger=get_max_bytes_per_batch(spark)
        )
    )


def replay_by_time(
    spark: SparkSession,
    path: str,
    folder: str,
    *,
    schema: str = schemas.MESSAGES_SCHEMA,
    time: str = "arrived_at",
    slot: timedelta = SLOT,
    min_batches: int = 1,
) -> StreamSource:
    """Replay a static archive in time order, in roughly equal batches aligned to slot boundaries.

    Segments are stored in `folder`. An archive that fits in one batch is read in place.
    """
    num_batches = max(
        min_batches,
        math.ceil(HadoopPath(spark, path).size() / get_max_bytes_per_batch(spark)),
    )
    if num_batches == 1:
        return replace(stream_archive(spark, path, schema), single_batch=True)

    def assign_segments(session: SparkSession) -> DataFrame:
        df = (
            session.read.schema(schema)
            .parquet(path)
            .withColumn("slot", slot_number(time, slot))
        )
        probabilities = [i / num_batches for i in range(1, num_batches + 1)]
        quantiles = df.approxQuantile("slot", probabilities, 0.1 / num_batches)
        boundaries = sorted(
            {min(quantile + 1, quantiles[-1]) for quantile in quantiles[:-1]}
        ) or [0.0]
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf], inputCol="slot", outputCol="part"
        )
        return bucketizer.transform(df).selectExpr(
            *schemas.parse_column_types(schema), f"int(part) AS {_SEGMENT_COLUMN}"
        )

    return replace(
        ReplaySegments(spark, folder).source(schema, assign_segments), cut_on=slot
    )


def _stream_files(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Stream Parquet files with about `task_rows` rows per task, instead of Spark's one task per core.

    File splitting follows the reading session's configuration, so a cloned session does the read. The
    stream is returned through a global temp view so that the caller's session still lists and reports
    its query.
    """
    reader_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(task_rows(spark) * _ROW_BYTES)}
    )
    view_name = f"stream_{uuid.uuid4().hex}"
    reader_session.readStream.schema(schema).options(**options).parquet(
        path
    ).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
