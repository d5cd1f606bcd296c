"""Streaming query lifecycle: startup, replay delivery and graceful shutdown."""

import itertools
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from stationwatch.functions.clock import to_interval_string
from stationwatch.metrics import RunMetrics
from stationwatch.session import get_shuffle_partition_count
from stationwatch.sources.filesystem import HadoopPath
from stationwatch.sources.streams import CONSUMED, Poller, ReplaySegments, StreamSource

log = logging.getLogger(__name__)

# Writes one micro-batch. The label stays the same when Spark replays the batch after a failure.
BatchWriter = Callable[[DataFrame, str], None]

_POLL_INTERVAL_SECONDS = 0.02
_RETAINED_BATCHES = 100
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark's default file manager spawns several shell commands for every checkpoint file on a local path.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_REQUIRED_CONF = {
    # No job emits output just because its watermark has advanced.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # No job chains stateful operators. Disabling this lets a stream define several watermarks and use the minimum.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger and termination settings for a streaming run.

    By default a job processes all available input and returns. With `follow` it runs until `stop` is
    set, letting the in-flight batch finish. `every` is the trigger interval when following, polling or
    replaying. `max_segments` ends a replay early. `input_ends` declares that the source will receive
    no more data, so its final slots can be processed without waiting.
    """

    every: timedelta = timedelta(0)
    follow: bool = False
    max_segments: int | None = None
    input_ends: bool = False
    stop: threading.Event = field(default_factory=threading.Event)


class StreamRun:
    """Manages a single run of a streaming query from start to stop."""

    def __init__(
        self,
        name: str,
        source: StreamSource,
        batch_writer: BatchWriter,
        schedule: Schedule,
    ):
        self._name = name
        self._source = source
        self._write = batch_writer
        self._schedule = schedule
        self._last_started = self._last_written = self._last_committed = -1
        self._finished: dict[int, RunMetrics] = {}
        self._has_looked = self._is_drained = False

    def complete(
        self,
        writer: DataStreamWriter,
        checkpoint: str,
        tuning: Mapping[str, str] | None = None,
    ) -> list[RunMetrics]:
        """Run until the schedule ends and return per-batch metrics (only recent batches in follow mode)."""
        if self._schedule.follow or self._source.segments or self._source.poller:
            writer = writer.trigger(
                processingTime=to_interval_string(self._schedule.every)
            )
        else:
            writer = writer.trigger(availableNow=True)
        with _stream_conf(self._source.rows.sparkSession, checkpoint, tuning or {}):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .foreachBatch(self._write_batch)
                .start()
            )
        try:
            if self._source.segments:
                self._replay(query, self._source.segments)
            else:
                self._wait(
                    query, lambda: self._is_drained or self._schedule.stop.is_set()
                )
            in_flight_batch_id = self._last_started
            self._wait(query, lambda: self._last_committed >= in_flight_batch_id)
        finally:
            query.stop()
        if not self._source.poller:
            for progress in filter(_has_executed_batch, query.recentProgress):
                self._finished[progress.batchId] = self._metrics(progress)
        return [self._finished[batch_id] for batch_id in sorted(self._finished)]

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._last_started = batch_id
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not self._source.poller:
            self._write(batch, f"{query_id}-{batch_id}")
        elif not self._is_drained:
            self._poll(self._source.poller, batch_id, f"{query_id}-{batch_id}")
        self._last_written = batch_id

    def _poll(self, poller: Poller, batch_id: int, label: str) -> None:
        """Write the poller's data for a batch. Outside follow mode, check for new input only once."""
        start_time = time.monotonic()
        batch = poller.batch(batch_id)
        if not batch.size and (self._schedule.follow or not self._has_looked):
            self._has_looked = poller.look(batch_id)
            batch = poller.batch(batch_id)
        if batch.size or self._schedule.follow or not self._has_looked:
            self._write(batch.rows, label)
            elapsed_seconds = time.monotonic() - start_time
            self._report(
                batch_id,
                RunMetrics(
                    self._name, f"batch {batch_id}", batch.size, elapsed_seconds
                ),
            )
        else:
            self._is_drained = True

    def _replay(self, query: StreamingQuery, segments: ReplaySegments) -> None:
        # A failed run may have left a segment delivered but not processed.
        query.processAllAvailable()
        last_written_id = self._last_written
        for _ in itertools.islice(segments.deliver(), self._schedule.max_segments):
            self._wait(
                query,
                lambda previous_id=last_written_id: self._last_written > previous_id,
            )
            last_written_id = self._last_written
            if self._schedule.stop.is_set() or not query.isActive:
                break

    def _wait(self, query: StreamingQuery, condition: Callable[[], bool]) -> None:
        """Block until the condition holds or the query terminates, propagating any query failure."""
        terminated = False
        while not terminated and not condition():
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            if self._last_written > self._last_committed and (
                progress := query.lastProgress
            ):
                self._note(progress)

    def _note(self, progress: StreamingQueryProgress) -> None:
        if (
            _has_executed_batch(progress)
            and progress.batchId > self._last_committed
            and not self._source.poller
        ):
            self._report(progress.batchId, self._metrics(progress))
            for name in progress.observedMetrics.keys() - {CONSUMED}:
                log.info(
                    "%s %s: %s",
                    self._name,
                    name,
                    progress.observedMetrics[name].asDict(),
                )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "%s: a lane went back in time, and %d window updates were lost",
                    self._name,
                    dropped_count,
                )
        # An idle query reports the ID of the batch that it is waiting for.
        self._last_committed = (
            progress.batchId if _has_executed_batch(progress) else progress.batchId - 1
        )

    def _report(self, batch_id: int, metrics: RunMetrics) -> None:
        log.info("%s", metrics)
        self._finished[batch_id] = metrics
        if self._schedule.follow and len(self._finished) > _RETAINED_BATCHES:
            del self._finished[min(self._finished)]

    def _metrics(self, progress: StreamingQueryProgress) -> RunMetrics:
        elapsed_seconds = progress.durationMs["triggerExecution"] / 1000
        consumed = progress.observedMetrics.get(CONSUMED)
        record_count = consumed.records if consumed else progress.numInputRows
        return RunMetrics(
            self._name, f"batch {progress.batchId}", record_count, elapsed_seconds
        )


def parse_batch_id(label: str) -> int:
    """Extract the zero-based batch ID from a batch label."""
    return int(label.rpartition("-")[2])


def _has_executed_batch(progress: StreamingQueryProgress) -> bool:
    return "addBatch" in progress.durationMs


@contextmanager
def _stream_conf(
    spark: SparkSession, checkpoint: str, tuning: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply streaming settings to the session. A query started in this block copies them.

    Unless the user overrides it, state is stored off-heap with one partition per core. Cache compression
    is off because batches are cached too briefly to benefit. `tuning` adds query-specific defaults.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark)),
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        **_ROCKSDB_STATE_CONF,
        **tuning,
    }
    if HadoopPath(spark, checkpoint).is_local():
        defaults |= _LOCAL_CHECKPOINT_CONF
    with _query_start_lock:
        conf = {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        } | _REQUIRED_CONF
        original_conf = {key: spark.conf.get(key, None) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
