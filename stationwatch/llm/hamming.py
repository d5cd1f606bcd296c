"""Multi-index hashing for joining signatures by Hamming distance (Norouzi, Punjani and Fleet, 2012).

Each signature is split into m chunks. If two signatures differ in fewer than m * (e + 1) symbols, then by
the pigeonhole principle some chunk has at most e mismatches. Each chunk is indexed once per combination
of e omitted symbols, so every such pair is guaranteed to share a key.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwatch.operators.skew import salted_lookup_join


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of `chunks` * `chunk_symbols` symbols, allowing `chunk_errors` mismatches per chunk.

    Signature DataFrames have the columns id and signature (an array).
    """

    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("a chunk must have more symbols than errors")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return candidate groups (pivot, id) such that any two signatures within the radius share a group.

        Ids that share a key are grouped under their minimum id, the pivot. Similar signatures share many
        keys but few pivots, so this represents the index's candidates in far fewer rows.
        """
        keys = self._keys(signatures)
        buckets = keys.groupBy("key").agg(
            F.min("id").alias("pivot"), F.max("id").alias("last")
        )
        shared_buckets = buckets.filter("pivot < last").drop("last")
        return (
            salted_lookup_join(keys, shared_buckets, ["key"])
            .select("pivot", "id")
            .distinct()
        )

    def pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Return the pivot-member pairs (a, b) within the radius, given neighbourhoods with their signatures."""
        pivots = members.filter("id = pivot").selectExpr(
            "pivot", "signature AS other_signature"
        )
        matches = salted_lookup_join(
            members.filter("id != pivot"), pivots, ["pivot"]
        ).filter(self._is_close())
        return matches.selectExpr("pivot AS a", "id AS b")

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all pairs (a, b) within the radius whose labels differ.

        `members` holds neighbourhoods with their signatures and a `label`. The self-join is quadratic in
        neighbourhood size, so large neighbourhoods should be handled separately.
        """
        other_columns = [
            f"{name} AS other_{name}" for name in ("id", "label", "signature")
        ]
        pairs = members.join(
            members.selectExpr("pivot", *other_columns), "pivot"
        ).filter("label < other_label")
        matches = pairs.filter(self._is_close())
        return matches.selectExpr(
            "least(id, other_id) AS a", "greatest(id, other_id) AS b"
        ).distinct()

    def _keys(self, signatures: DataFrame) -> DataFrame:
        patterns = itertools.combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        keys = [
            F.xxhash64(
                "chunk",
                F.lit(i),
                *[F.get("signature", F.col("chunk") + offset) for offset in offsets],
            )
            for i, offsets in enumerate(patterns)
        ]
        chunk_starts = F.expr(
            f"explode(sequence(0, {self.length - 1}, {self.chunk_symbols}))"
        )
        return signatures.withColumn("chunk", chunk_starts).select(
            "id", F.explode(F.array(*keys)).alias("key")
        )

    def _is_close(self) -> Column:
        mismatches = (
            "array_remove(zip_with(signature, other_signature, (a, b) -> a = b), true)"
        )
        return F.expr(f"size({mismatches}) <= {self.radius}")
