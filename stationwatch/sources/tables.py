"""Parquet tables with idempotent writes, so retrying after a failure never duplicates rows.

Each write adds a directory, ``write=<number>.<first>-<label>``. It is staged under a hidden name and
committed by rename, so readers never see partial data, and a write whose label already exists is
skipped. Streams label their writes by micro-batch, which makes batch replays safe. Within the
partitions it contains, a write supersedes earlier writes numbered `first` or higher; this is how small
writes are compacted. A table requires a single writer and a file system with atomic directory renames.
"""

import re
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationwatch.operators.ordering import keep_max_per_key
from stationwatch.schemas import parse_column_types
from stationwatch.session import (
    needs_more_partitions,
    shuffled,
    get_shuffle_partition_count,
)
from stationwatch.sources.filesystem import HadoopPath

WRITE = "write"
_MERGE_EVERY = 8
_SMALL_BYTES = 8 * 2**20
# Small upserts up to this fraction of the base data's size are applied with a join instead of a full sort.
_FEW_UPSERT_SHARE = 1 / 8


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and sort order within files.

    Each `sort_by` entry is a column name, followed by " DESC" for descending order.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(parse_column_types(self.schema))

    @property
    def file_order(self) -> list[Column]:
        return [
            (
                F.desc(entry.removesuffix(" DESC"))
                if entry.endswith(" DESC")
                else F.asc(entry)
            )
            for entry in self.partition_by + self.sort_by
        ]


class _Write(NamedTuple):
    number: int
    first: int
    label: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        number, first, label = re.fullmatch(
            rf"{WRITE}=(\d+)\.(\d+)-(.+)", name
        ).groups()
        return cls(int(number), int(first), label)

    @property
    def name(self) -> str:
        return f"{WRITE}={self.number:019d}.{self.first}-{self.label}"


# Maps each partition directory to its writes, oldest first. Unpartitioned tables use the key "".
_WritesByPartition = dict[str, list[_Write]]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*null_columns).filter("false")


class AppendOnlyTable:
    """A table that retains every row written to it.

    Every few writes, partitions with many writes have their newest ones compacted with older ones of
    similar size (size-tiered compaction). Read and write amplification therefore grow logarithmically
    with the number of writes. An instance only deletes superseded directories that it wrote itself.
    """

    # Retention period for superseded directories, to protect readers that have already listed them.
    grace_seconds = 600.0

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._made_at: dict[_Write, float] = {}
        self._numbers: dict[str, int] = {}
        self._last_number = 0
        self._numbering = threading.Lock()
        self._start_merge: Callable[[], Future] | None = None
        self._merging: Future | None = None

    def write(self, rows: DataFrame, label: str | None = None) -> int:
        """Append rows unless a write with this label exists. Return the number of rows written."""
        if self.has(label):
            return 0
        number = self._last_number + 1
        row_count = self._add(rows, number, number, label)
        if not number % _MERGE_EVERY and not self._is_merging():
            self._remove_replaced()
            if self._start_merge:
                self._merging = self._start_merge()
            else:
                self._merge(self._newest_of_like_size)
        return row_count

    @contextmanager
    def merging_aside(self) -> Iterator[None]:
        """Run compaction in the background so it doesn't block writes, and wait for it on exit.

        Data written during a compaction is left for the next one. A failure is raised when the next
        compaction is due, or on exit.
        """
        # Inherit the caller's job group, so that stopping a stream also cancels its compaction jobs.
        merge = inheritable_thread_target(self.spark)(self._merge)
        with ThreadPoolExecutor(1) as pool:
            self._start_merge = lambda: pool.submit(merge, self._newest_of_like_size)
            try:
                yield
            finally:
                future, self._merging, self._start_merge = self._merging, None, None
        if future:
            future.result()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table. If `before` is the latest write's label, read the snapshot preceding that write."""
        return self._combine(self._needed(self._writes(before)))

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label exists."""
        # A stream lists the directory only once, then tracks its own writes in memory.
        if not (label and self._numbers):
            for write in self._writes():
                self._remember(write)
        return label in self._numbers

    def is_new(self) -> bool:
        """Return whether the table has no writes yet."""
        return not self._writes()

    def replaced_folders(self) -> list[str]:
        """List the superseded directories that reads no longer need."""
        return [
            f"{self.path}/{write.name}/{name}"
            for write, name in self._replaced(self._writes())
        ]

    def drop_partitions(self, predicate: Callable[..., bool]) -> None:
        """Drop partitions whose values, passed as strings, match `predicate`. No rows are rewritten."""
        writes = self._writes()
        to_drop = [
            name
            for name in self._needed(writes)
            if predicate(*re.findall("=([^/]*)", name))
        ]
        if to_drop:
            staging_dir = self._staging_folder()
            for name in to_drop:
                HadoopPath(self.spark, f"{staging_dir.path}/{name}").make()
            self._publish(staging_dir, writes[-1].number + 1, 0)
            self._remove_replaced(through=self._last_number)

    def _combine(self, pieces: _WritesByPartition) -> DataFrame:
        return self._scan(pieces).drop(WRITE)

    def _clustered(self, pieces: _WritesByPartition) -> DataFrame:
        return self._combine(pieces)

    def _writes(self, before: str | None = None) -> list[_Write]:
        writes = [
            _Write.named(name)
            for name in HadoopPath(self.spark, self.path).names(f"{WRITE}=")
        ]
        cutoffs = [write.number for write in writes if write.label == before]
        earlier = (
            write for write in writes if not cutoffs or write.number < cutoffs[0]
        )
        return sorted(earlier, key=lambda write: (write.number, -write.first))

    def _pieces(self, writes: list[_Write]) -> _WritesByPartition:
        if not self.layout.partition_by:
            return {"": writes} if writes else {}
        write_names = defaultdict(set)
        for path in HadoopPath(self.spark, self.path).names(
            f"{WRITE}=", len(self.layout.partition_by)
        ):
            name, _, partition = path.partition("/")
            write_names[partition].add(name)
        pieces = {
            key: [write for write in writes if write.name in names]
            for key, names in write_names.items()
        }
        return {
            partition: partition_writes
            for partition, partition_writes in pieces.items()
            if partition_writes
        }

    def _needed(self, writes: list[_Write]) -> _WritesByPartition:
        active_by_partition: _WritesByPartition = {}
        for partition, partition_writes in self._pieces(writes).items():
            active_writes = active_by_partition[partition] = partition_writes[-1:]
            for write in reversed(partition_writes):
                if write.first < active_writes[0].first:
                    active_writes.insert(0, write)
        return active_by_partition

    def _paths(self, pieces: _WritesByPartition) -> list[str]:
        return [
            f"{self.path}/{write.name}/{name}"
            for name, writes in pieces.items()
            for write in writes
        ]

    def _bytes(self, pieces: _WritesByPartition) -> int:
        return sum(HadoopPath(self.spark, path).size() for path in self._paths(pieces))

    def _scan(
        self, pieces: _WritesByPartition, spark: SparkSession | None = None
    ) -> DataFrame:
        spark = spark or self.spark
        schema = f"{self.layout.schema}, {WRITE} STRING"
        if not pieces:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._paths(pieces)).selectExpr(
            *self.layout.columns, WRITE
        )

    def _add(
        self, rows: DataFrame, number: int, first: int, label: str | None = None
    ) -> int:
        types = parse_column_types(self.layout.schema)
        rows = rows.selectExpr(
            *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()]
        )
        observation = Observation()
        rows = rows.observe(observation, F.expr("count(*) AS rows"))
        if self.layout.sort_by:
            rows = rows.sortWithinPartitions(*self.layout.file_order)
        staging_dir = self._staging_folder()
        rows.write.partitionBy(*self.layout.partition_by).parquet(staging_dir.path)
        self._publish(staging_dir, number, first, label)
        return observation.get["rows"]

    def _staging_folder(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_staged-{uuid.uuid4().hex}")

    def _publish(
        self, staging_dir: HadoopPath, number: int, first: int, label: str | None = None
    ) -> None:
        write = _Write(number, first, label or uuid.uuid4().hex)
        staging_dir.rename(f"{self.path}/{write.name}")
        self._made_at[write] = time.monotonic()
        self._remember(write)

    def _remember(self, write: _Write) -> None:
        with self._numbering:
            self._numbers[write.label] = write.number
            self._last_number = max(self._last_number, write.number)

    def _is_merging(self) -> bool:
        """Return whether a background compaction is running. Re-raise its exception if it failed."""
        if self._merging and self._merging.done():
            future, self._merging = self._merging, None
            future.result()
        return self._merging is not None

    def _merge(
        self, select_writes: Callable[[str, list[_Write]], list[_Write]]
    ) -> None:
        """Compact each partition's newest writes, as chosen by `select_writes`, into a single write."""
        writes = self._writes()
        by_first: dict[int, _WritesByPartition] = defaultdict(dict)
        for partition, partition_writes in self._needed(writes).items():
            if len(selected := select_writes(partition, partition_writes)) > 1:
                by_first[selected[0].first][partition] = selected
        for first, pieces in by_first.items():
            is_small = self._bytes(pieces) <= _SMALL_BYTES
            rows = self._combine(pieces) if is_small else self._clustered(pieces)
            self._add(rows, writes[-1].number, first)

    def _newest_of_like_size(
        self, partition: str, writes: list[_Write]
    ) -> list[_Write]:
        if len(writes) < _MERGE_EVERY:
            return []
        sizes = [self._bytes({partition: [write]}) for write in writes]
        start = len(writes) - _MERGE_EVERY + 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return writes[start:]

    def _remove_replaced(self, through: int | None = None) -> None:
        """Delete data written by this instance and superseded by writes numbered up to `through`.

        The default retains data needed by readers within the grace period or by a replay of the latest write.
        """
        if through is None:
            cutoff = time.monotonic() - self.grace_seconds
            past_grace = (
                write.number
                for write, created_at in self._made_at.items()
                if created_at <= cutoff
            )
            through = min(max(past_grace, default=0), self._last_number - 1)
        for write, partition in self._replaced(
            [w for w in self._writes() if w.number <= through]
        ):
            self._remove(write, partition)

    def _replaced(self, writes: list[_Write]) -> list[tuple[_Write, str]]:
        """Return the superseded (write, partition) pairs. A partition of "" means the entire write."""
        active = self._needed(writes)
        obsolete = set(writes).difference(*active.values())
        pairs = [
            (write, name)
            for name, group in self._pieces(writes).items()
            for write in set(group) - obsolete
        ]
        return [(write, "") for write in sorted(obsolete)] + [
            p for p in pairs if p[0] not in active[p[1]]
        ]

    def _remove(self, write: _Write, partition: str = "") -> None:
        if write in self._made_at:
            HadoopPath(self.spark, f"{self.path}/{write.name}/{partition}").remove()
            if not partition:
                del self._made_at[write], self._numbers[write.label]


class LogTable(AppendOnlyTable):
    """A table of rows that have a position, such as an offset or a timestamp.

    A write's number is an exclusive upper bound on its positions, so readers of recent rows can prune
    directories by name. Writes are never compacted.
    """

    def write(self, rows: DataFrame, label: str | None = None, end: int = 0) -> int:
        """Append rows whose positions are all less than `end`."""
        if self.has(label):
            return 0
        number = max(end, self._last_number + 1)
        return self._add(rows, number, number, label)

    @property
    def end(self) -> int:
        """An exclusive upper bound on the stored positions, as of the last `has` or `write` call."""
        return self._last_number

    def read_from(self, position: int, before: str | None = None) -> DataFrame:
        """Read the writes that may contain `position` or later. The result can include earlier rows."""
        writes = [write for write in self._writes(before) if write.number > position]
        return self._combine(self._needed(writes))

    def forget(self, position: int) -> None:
        """Delete this instance's writes that are not needed to read from `position` onwards."""
        for write in [write for write in self._made_at if write.number <= position]:
            self._remove(write)


class StateTable(AppendOnlyTable):
    """A small table of state persisted between micro-batches. Each write overwrites the previous one."""

    grace_seconds = 0.0

    def write(self, rows: DataFrame, label: str | None = None) -> int:
        if self.has(label):
            return 0
        row_count = self._add(rows, self._last_number + 1, 0, label)
        self._remove_replaced()
        return row_count

    def version(self, label: str | None = None) -> int:
        """Return the 1-based version of the write with this label, or the next version if there is none."""
        return self._numbers[label] if self.has(label) else self._last_number + 1


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table in which each write upserts rows by key.

    The row with the greatest `precedence` values is kept, with ties broken by the latest write. The cost
    of an upsert depends only on its own size. Reads deduplicate only partitions with multiple writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        key: tuple[str, ...],
        precedence: tuple[str, ...] = (),
    ):
        super().__init__(spark, path, layout)
        self.key = key
        self.precedence = precedence

    def read_keys(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like `read`, but filter to the keys in `keys_df` before deduplicating."""
        pieces = self._needed(self._writes(before))
        # Use the batch's session, which has enough shuffle partitions for a join with its keys.
        versions = self._scan(pieces, keys_df.sparkSession)
        matched_df = self._matching(
            versions, keys_df.select(*self.key).distinct(), "left_semi"
        )
        is_large = self._bytes(pieces) > _SMALL_BYTES and needs_more_partitions(
            self.spark, versions.count()
        )
        return self._winners(matched_df, matched_df.count() if is_large else 0)

    def compact(self) -> None:
        """Compact partitions that have multiple writes, so they can be read without a shuffle."""
        self._merge(lambda partition, writes: writes)

    def _clustered(self, pieces: _WritesByPartition) -> DataFrame:
        num_partitions = get_shuffle_partition_count(
            self.spark, self._scan(pieces).count()
        )
        partition_args = (
            [num_partitions]
            if num_partitions > get_shuffle_partition_count(self.spark)
            else []
        )
        return self._combine(pieces).repartitionByRange(
            *partition_args, *self.layout.file_order, *self.key
        )

    def _combine(self, pieces: _WritesByPartition) -> DataFrame:
        deltas = {
            name: writes[1:] for name, writes in pieces.items() if len(writes) > 1
        }
        compacted_df = super()._combine(
            {name: pieces[name] for name in pieces if name not in deltas}
        )
        if not deltas:
            return compacted_df
        bases = {name: pieces[name][:1] for name in deltas}
        delta_bytes = self._bytes(deltas)
        base_bytes = self._bytes(bases)
        if delta_bytes > min(_SMALL_BYTES, _FEW_UPSERT_SHARE * base_bytes):
            versions = self._scan({name: pieces[name] for name in deltas})
            size = versions.count() if delta_bytes + base_bytes > _SMALL_BYTES else 0
            return compacted_df.union(self._winners(versions, size))
        base_df = self._scan(bases)
        upserts_df = self._scan(deltas)
        merged_df = self._winners(
            self._matching(base_df, upserts_df, "left_semi").union(upserts_df)
        )
        return compacted_df.union(
            self._matching(base_df, upserts_df, "left_anti").drop(WRITE)
        ).union(merged_df)

    def _matching(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.selectExpr(*[f"{name} AS other_{name}" for name in self.key])
        return rows.join(
            keys_df,
            F.expr(" AND ".join(f"{name} <=> other_{name}" for name in self.key)),
            how,
        )

    def _winners(self, versions: DataFrame, size: int = 0) -> DataFrame:
        # Keys are unique within a write, so sorting to deduplicate before the shuffle would drop few rows.
        shuffled_df = shuffled(versions, self.key, size)
        return keep_max_per_key(
            shuffled_df, self.key, (*self.precedence, WRITE), keep_ties=True
        ).drop(WRITE)
