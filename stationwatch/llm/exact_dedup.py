"""Exact deduplication using Grace hashing.

Records are spilled to the shared directory and partitioned by content hash. Each bucket is loaded into
a size-bounded open-addressing hash table. Overflow records are spilled and repartitioned with a new seed
until none remain. Hashes only select buckets and slots: records are duplicates only if their full
contents are equal.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm.batches import map_rows
from stationwatch.llm.tables import Workspace, broadcast_if_small, exclude_documents
from stationwatch.llm.words import SPACE_PATTERN, WHITESPACE, select_texts
from stationwatch.session import get_shuffle_partition_count

# Python memory overhead per group (excluding its content) and per group member.
_GROUP_BYTES, _MEMBER_BYTES = 256, 128

_RECORD_SCHEMA = (
    "doc_id long, n_chars long, doc_ids array<long>, fingerprint long, content binary"
)
_PENDING_COLUMNS = ("record", "doc_id", "n_chars", "copies", "fingerprint", "content")
_OUTCOME_SCHEMA = """record long, doc_id long, n_chars long, copies long, fingerprint long, content binary,
               leads boolean, text_sha256 string"""


def content_hash(content: bytes) -> int:
    """Return a 63-bit hash of the content, which fits in a bigint."""
    return xxhash.xxh3_64_intdigest(content) >> 1


def find_exact_duplicates(
    docs: DataFrame,
    table_bytes: int = 64 << 20,
    fingerprint: Callable[[bytes], int] = content_hash,
) -> DataFrame:
    """Return one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are duplicates if they are identical after removing ASCII whitespace; `text_sha256` is the digest
    of that normalised form. Each group keeps the text with the most code points, then the lowest doc_id.

    Null, empty and blank texts are duplicates of each other. Null doc_ids sort last in ties. Duplicate
    input rows are all counted and returned, and exactly one row per group is `kept`. Each hash table holds
    about `table_bytes` but always accepts at least one text of any size. Empty input gives an empty result.
    """
    texts = select_texts(docs).select(
        "doc_id", F.length("text"), F.col("text").cast("binary")
    )
    with Workspace(docs.sparkSession, "spill") as workspace:
        combined = map_rows(
            texts, partial(_combine, table_bytes, fingerprint), _RECORD_SCHEMA
        )
        records, nbytes = _spill_records(
            workspace, combined.withColumn("record", F.monotonically_increasing_id())
        )
        resolved = _resolve_duplicates(
            records.withColumn("copies", F.size("doc_ids")),
            nbytes,
            workspace,
            table_bytes,
        )
        members = records.select("record", "doc_ids").join(resolved, "record")
        results = members.select(
            "*", F.posexplode("doc_ids").alias("place", "doc_id")
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "leads AND place = 0 AS kept",
            "text_sha256",
        )
        return scratch.materialize(results)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns. Rows with a null doc_id are dropped."""
    docs = docs.filter("doc_id IS NOT NULL")
    results = find_exact_duplicates(docs)
    duplicates = results.filter("NOT kept")
    ambiguous_ids = results.filter("kept").join(duplicates, "doc_id", "left_semi")
    ambiguous_ids, ambiguous_count = scratch.materialize_counted(
        ambiguous_ids.select("doc_id", "text_sha256")
    )
    if not ambiguous_count:
        return exclude_documents(docs, duplicates)

    # A doc_id that is both kept and dropped appears on several rows, so disambiguate them by text.
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(ambiguous_ids, ambiguous_count), "doc_id")
    text = F.coalesce("row.text", F.lit(""))
    matched = rows.filter(
        F.sha2(F.regexp_replace(text, SPACE_PATTERN, ""), 256) == F.col("text_sha256")
    )
    survivors = matched.groupBy("doc_id", "text_sha256").agg(
        F.max_by("row", F.length(text)).alias("row")
    )
    return exclude_documents(docs, duplicates).union(survivors.select("row.*"))


@dataclass(slots=True)
class _DuplicateGroup:
    fingerprint: int
    content: bytes
    members: list[tuple] = field(default_factory=list)


class _ContentHashTable:
    """A linear-probing hash table that groups records by content. It rejects new content once full."""

    def __init__(self, capacity: int):
        self.groups: list[_DuplicateGroup] = []
        self._free = capacity
        self._slots: list[_DuplicateGroup | None] = [None] * (
            2 * (capacity // _GROUP_BYTES) + 3
        )

    @property
    def full(self) -> bool:
        return self._free <= 0 and bool(self.groups)

    def add(self, fingerprint: int, content: bytes, member: tuple) -> bool:
        """Add a member to the group for its content. Return False if the content is new and the table is full."""
        slot = fingerprint % len(self._slots)
        while (group := self._slots[slot]) and (group.fingerprint, group.content) != (
            fingerprint,
            content,
        ):
            slot = (slot + 1) % len(self._slots)
        if group is None:
            if self.full:
                return False
            group = self._slots[slot] = _DuplicateGroup(fingerprint, content)
            self.groups.append(group)
            self._free -= len(content) + _GROUP_BYTES
        group.members.append(member)
        self._free -= _MEMBER_BYTES
        return True


def _survivor_sort_key(member: tuple) -> tuple:
    doc_id, n_chars = member[:2]
    return -n_chars, math.inf if doc_id is None else doc_id


def _combine(
    capacity: int, fingerprint: Callable[[bytes], int], rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Combine duplicates map-side within a partition, so that a large group is never shuffled in full."""
    while True:
        table = _ContentHashTable(capacity)
        for doc_id, n_chars, text in rows:
            content = text.translate(None, WHITESPACE)
            table.add(fingerprint(content), content, (doc_id, n_chars))
            if table.full:
                break
        if not table.groups:
            return
        for group in table.groups:
            members = sorted(group.members, key=_survivor_sort_key)
            yield *members[0], [
                doc_id for doc_id, _ in members
            ], group.fingerprint, group.content


def _resolve_duplicates(
    records: DataFrame, nbytes: int, workspace: Workspace, capacity: int, depth: int = 0
) -> DataFrame:
    """Recursively deduplicate records totalling `nbytes`. Return record, keep_id, group_size, leads, text_sha256."""
    num_buckets = max(
        get_shuffle_partition_count(records.sparkSession), math.ceil(nbytes / capacity)
    )
    partitioned = records.select(*_PENDING_COLUMNS).repartition(
        num_buckets, F.xxhash64("fingerprint", F.lit(depth))
    )
    results, overflow_bytes = _spill_records(
        workspace,
        map_rows(partitioned, partial(_deduplicate_bucket, capacity), _OUTCOME_SCHEMA),
    )
    resolved = results.filter("leads IS NOT NULL").selectExpr(
        "record", "doc_id AS keep_id", "copies AS group_size", "leads", "text_sha256"
    )
    if not overflow_bytes:
        return resolved
    return resolved.union(
        _resolve_duplicates(
            results.filter("leads IS NULL"),
            overflow_bytes,
            workspace,
            capacity,
            depth + 1,
        )
    )


def _deduplicate_bucket(capacity: int, records: Iterator[tuple]) -> Iterator[tuple]:
    """Deduplicate records whose content fits in the hash table, and pass overflow records through unchanged."""
    table = _ContentHashTable(capacity)
    for record_id, doc_id, n_chars, n_copies, fingerprint, content in records:
        if not table.add(fingerprint, content, (doc_id, n_chars, n_copies, record_id)):
            yield record_id, doc_id, n_chars, n_copies, fingerprint, content, None, None
    for group in table.groups:
        keep_id, n_chars, _, keep_record_id = min(group.members, key=_survivor_sort_key)
        group_size = sum(n_copies for _, _, n_copies, _ in group.members)
        digest = hashlib.sha256(group.content).hexdigest()
        for *_, record_id in group.members:
            yield record_id, keep_id, n_chars, group_size, None, None, record_id == keep_record_id, digest


def _spill_records(workspace: Workspace, records: DataFrame) -> tuple[DataFrame, int]:
    """Spill records and estimate the hash table memory needed for those with non-null content."""
    return workspace.measured(
        records, F.sum(F.length("content").cast("long") + _GROUP_BYTES + _MEMBER_BYTES)
    )
