"""Base classes for streaming jobs, with and without arrival-order guarantees."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwatch import schemas
from stationwatch.functions.clock import slot_number
from stationwatch.metrics import RunMetrics
from stationwatch.session import persisted, sized_shuffles
from stationwatch.settings import SLOT
from stationwatch.sources.streams import StreamSource
from stationwatch.sources.tables import (
    UpsertTable,
    TableLayout,
    LogTable,
    StateTable,
    AppendOnlyTable,
)
from stationwatch.streaming.runner import BatchWriter, Schedule, StreamRun

# State keys stored alongside per-lane progress: the latest slot of any message, and the first open slot.
_ANY_LANE, _FIRST_OPEN = "true", "first open"
_SENTINEL_POSITION = -(2**62)


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to tables under `home`.

    Rerunning a job with the same `home` resumes from its checkpoint, and replaying a batch after a
    failure is idempotent. A job processes all of its input, so topic selection is up to the source.
    """

    name: str
    # The historical table that `start_from` expects, if the job uses one.
    history: Literal["readings", "monthly"] | None = None
    output_mode = "append"
    needs_arrival_order = False
    slot: timedelta = SLOT

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return df

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Process one transformed micro-batch and write it under the given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current results from its tables."""

    def start_from(self, history: DataFrame) -> None:
        """Bootstrap the job's state from historical data."""
        raise TypeError(f"{self.name} does not start from a table")

    def run(
        self, source: StreamSource, schedule: Schedule | None = None
    ) -> list[RunMetrics]:
        """Process the source and return per-batch metrics."""
        return self._run(source, self.transform, self.write, schedule)

    def tuning(self) -> dict[str, str]:
        """Return default Spark settings for this job's query. User settings take precedence."""
        return {}

    def path(self, name: str) -> str:
        """Return a path under this job's directory."""
        return f"{self.home}/jobs/{self.name}/{name}"

    def _run(
        self,
        source: StreamSource,
        transform: Callable[[DataFrame], DataFrame],
        write: BatchWriter,
        schedule: Schedule | None,
    ) -> list[RunMetrics]:
        if not source.poller:
            stream_df = transform(source.rows)
            write_batch = write
        elif self.output_mode == "append":
            stream_df = source.rows
            write_batch = lambda batch_df, label: write(transform(batch_df), label)
        else:
            raise TypeError(
                f"{self.name} keeps its state in Spark, and so needs a source that Spark streams"
            )
        run = StreamRun(self.name, source, write_batch, schedule or Schedule())
        writer = stream_df.writeStream.outputMode(self.output_mode)
        return run.complete(writer, self.path("checkpoint"), self.tuning())

    def _table(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), TableLayout(schema))

    def _keyed_table(self, name: str, schema: str, *key: str) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path(name), TableLayout(schema, sort_by=key), key
        )

    def _state_table(self, name: str, schema: str) -> StateTable:
        return StateTable(self.spark, self.path(name), TableLayout(schema))


class BatchBounds(NamedTuple):
    """A batch's row count and its earliest and latest arrival times, in epoch microseconds."""

    rows: int
    first: int
    last: int


class OrderedStreamJob(StreamJob):
    """A job that receives messages in chronological order, as cached batches of complete time slots.

    These jobs store their state in tables. Spark's stateful operators would route all of a key's
    messages to one task, whereas a hot key can be split across tasks within a batch.

    Replay sources align batches to slot boundaries. Live sources don't, so their messages are buffered in
    a table until every lane (an ordered topic or partition) has advanced past their slot, or until the
    input ends. A lagging lane delays results but never changes them.
    """

    needs_arrival_order = True
    # Bounds of the batch currently being written.
    bounds: BatchBounds

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self._waiting = LogTable(
            spark, self.path("open_slots"), TableLayout(schemas.MESSAGES_SCHEMA)
        )
        self._reached = self._state_table("lanes", "lane STRING, slot BIGINT")

    def run(
        self, source: StreamSource, schedule: Schedule | None = None
    ) -> list[RunMetrics]:
        if source.keeps_slots_whole(self.slot):
            return self._run(source, self.transform, self._write_cached, schedule)
        write = partial(self._write_closed_slots, source)
        metrics = self._run(source, lambda df: df, write, schedule)
        if schedule and schedule.input_ends and not schedule.stop.is_set():
            self._write_open_slots()
        return metrics

    def write_idle(self, label: str) -> None:
        """Handle an empty micro-batch."""

    def _write_cached(self, batch_df: DataFrame, label: str) -> None:
        with persisted(batch_df):
            bound_exprs = [f"unix_micros({agg}(arrived_at))" for agg in ("min", "max")]
            self.bounds = BatchBounds(
                *batch_df.selectExpr("count(*)", *bound_exprs).collect()[0]
            )
            if self.bounds.rows:
                with sized_shuffles(batch_df.sparkSession, self.bounds.rows):
                    self.write(batch_df, label)
            else:
                self.write_idle(label)

    def _write_closed_slots(
        self, source: StreamSource, messages: DataFrame, label: str
    ) -> None:
        slot = slot_number("arrived_at", self.slot)
        lanes = source.current_lanes()
        progress = dict(self._reached.read(before=label).collect())
        prev_first_open = progress.get(_FIRST_OPEN, _SENTINEL_POSITION)
        with persisted(messages):
            tracked_lanes = (_ANY_LANE, *lanes)
            max_slots = messages.agg(
                *[F.max(F.when(F.expr(lane), slot)) for lane in tracked_lanes]
            ).first()
            if max_slots[0] is None:
                return
            for lane, slot_no in zip(tracked_lanes, max_slots):
                progress[lane] = max(
                    progress.get(lane, _SENTINEL_POSITION),
                    _SENTINEL_POSITION if slot_no is None else slot_no,
                )
            first_open = max(
                prev_first_open,
                min((progress[lane] for lane in lanes), default=_SENTINEL_POSITION),
            )

            buffered_df = self._waiting.read_from(prev_first_open, before=label).filter(
                slot >= prev_first_open
            )
            pending_df = (
                messages.unionByName(buffered_df)
                if first_open > prev_first_open
                else messages
            )
            self._write_cached(
                self.transform(pending_df.filter(slot < first_open)), label
            )
            self._waiting.write(
                messages.filter(slot >= first_open), label, end=max_slots[0] + 1
            )
        self._save(progress | {_FIRST_OPEN: first_open}, label)
        self._waiting.forget(prev_first_open)

    def _write_open_slots(self) -> None:
        progress = dict(self._reached.read().collect())
        if progress and (first_open := progress[_FIRST_OPEN]) <= progress[_ANY_LANE]:
            label = f"{self.name}-end{self._reached.version()}"
            buffered_df = self._waiting.read_from(first_open).filter(
                slot_number("arrived_at", self.slot) >= first_open
            )
            self._write_cached(self.transform(buffered_df), label)
            self._save(progress | {_FIRST_OPEN: progress[_ANY_LANE] + 1}, label)

    def _save(self, progress: dict[str, int], label: str) -> None:
        slots = F.create_map(
            *[F.lit(value) for entry in progress.items() for value in entry]
        )
        self._reached.write(
            self.spark.range(0, 1, 1, 1).select(F.explode(slots)).toDF("lane", "slot"),
            label,
        )


def get_batch_max(batch_df: DataFrame, column: str) -> Column:
    """Return the maximum of a column in a batch as a scalar subquery."""
    return batch_df.select(F.max(column)).scalar()
