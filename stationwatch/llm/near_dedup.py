"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

Two documents share an edge if the Jaccard similarity of their word shingle sets meets a threshold.
Signatures only generate candidate pairs; every edge is verified on the full sets. Since only the connected
components are needed, most pairs in a large cluster are never generated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are verified against the pivots of their index neighbourhoods. This takes only a few
   pairs per document and already connects most of a cluster.
3. All remaining candidate pairs across components are verified, so that no edge is missed. In a large
   neighbourhood nearly all pairs are within the radius, so an exact prefix filter selects them instead.

Before steps 2 and 3, a document is pruned if too many of its MinHash values are unique to its component for
any match to be within the radius. This removes the hot keys caused by shared boilerplate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm import prefix_filter
from stationwatch.llm.batches import slice_batches, map_rows
from stationwatch.llm.hamming import HammingIndex
from stationwatch.llm.tables import (
    Workspace,
    join_lookup,
    broadcast_if_small,
    exclude_documents,
)
from stationwatch.llm.words import Words, mix_hashes, select_texts
from stationwatch.operators.graph import connected_components
from stationwatch.operators.skew import salted_lookup_join

_SLICE_BYTES = 1 << 19
_SKETCH_SCHEMA = "id long, n_shingles long, fingerprint binary, minima array<long>"
_MAX_MISS_PROBABILITY = 1e-3
# Above this neighbourhood size, prefix filtering is cheaper than verifying every pair.
_LARGE_GROUP_SIZE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and signature settings. A signature uses `bits` bits per MinHash value.

    With the defaults, a pair exactly at the threshold falls outside the Hamming radius with probability
    2e-5, and a pair at 0.8 with about 1e-8. Settings with a miss probability above 1e-3 are rejected.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    bits: int = 16
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 31:
            raise ValueError("bits must be from 1 to 31")
        if self.miss_probability > _MAX_MISS_PROBABILITY:
            raise ValueError(
                "the index's radius is too small for this threshold: use shorter chunks"
            )

    @property
    def miss_probability(self) -> float:
        """Probability that a pair at the threshold differs in more MinHash values than the radius allows."""
        length = self.index.length
        p_match = float(self.threshold)
        missed_distances = range(self.index.radius + 1, length + 1)
        return sum(
            math.comb(length, n) * (1 - p_match) ** n * p_match ** (length - n)
            for n in missed_distances
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row with a non-null doc_id.

    `component_id` is the smallest doc_id in the connected component, and that document is marked `kept`.
    Words are ASCII-lowercased. A text shorter than one shingle is treated as a single shingle. Null or
    blank texts have no shingles and match nothing. Texts are never truncated. Duplicate rows count as
    one document and get the same result. Empty input produces empty output.
    """
    texts = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumnRenamed("doc_id", "id")
    )
    with Workspace(docs.sparkSession, "sketches") as workspace:
        compute_sketches = partial(
            _compute_minhash_sketches, config.shingle_words, config.index.length
        )
        sketches = workspace.table(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
        non_empty = sketches.filter("n_shingles > 0")
        duplicates, duplicate_count = workspace.counted(
            _find_identical_shingle_sets(non_empty)
        )
        duplicates = broadcast_if_small(duplicates, duplicate_count)
        representatives = non_empty.select("id", "minima").join(
            duplicates, "id", "left_anti"
        )

        candidate_ids = broadcast_if_small(
            *workspace.counted(_find_candidate_ids(representatives, config.index))
        )
        candidates = workspace.table(
            representatives.join(candidate_ids, "id", "left_semi")
        )
        candidate_texts = workspace.table(texts.join(candidate_ids, "id", "left_semi"))
        labels = _find_components(candidates, candidate_texts, config, workspace)

        result = sketches.join(duplicates, "id", "left")
        result = result.selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(original, id) AS id"
        )
        result = join_lookup(result, labels, ["id"]).withColumn(
            "component_id", F.coalesce("label", "id")
        )
        is_kept = F.expr("doc_id = component_id AS kept")
        return scratch.materialize(
            result.select("doc_id", "n_shingles", "component_id", is_kept)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns. Null doc_ids are dropped."""
    return exclude_documents(
        docs, find_near_duplicates(docs, config).filter("NOT kept")
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's `id` to `original`, the smallest id with the same shingle set."""
    fingerprints = sketches.select("id", "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicates = join_lookup(
        fingerprints,
        groups.filter("original < last").drop("last"),
        ["fingerprint"],
        "inner",
    )
    return duplicates.filter("id != original").select("id", "original").distinct()


def _find_candidate_ids(sketches: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ids with at most `index.radius` unshared MinHash values, without joining on those values."""
    minhashes = sketches.select("id", F.explode("minima").alias("minimum"))
    minhash_counts = minhashes.groupBy("minimum").agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    )
    pruned_ids = (
        minhash_counts.filter("holders = 1")
        .groupBy("id")
        .count()
        .filter(F.col("count") > index.radius)
    )
    return sketches.select("id").join(pruned_ids, "id", "left_anti")


def _find_cross_component_candidates(
    labelled: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return the id and label of documents with at most `index.radius` MinHash values unique to their label."""
    minhashes = labelled.select("id", "label", F.explode("minima").alias("minimum"))
    shared_flags = minhashes.groupBy("minimum").agg(
        F.expr("min(label) < max(label) AS shared")
    )
    shared = salted_lookup_join(
        minhashes, shared_flags.filter("shared").select("minimum"), ["minimum"]
    )
    return (
        shared.groupBy("id", "label")
        .count()
        .filter(F.col("count") >= index.length - index.radius)
    )


def _find_components(
    candidates: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return (id, label) for each document with an edge, where `label` is its component's smallest id."""
    index = config.index
    signature = F.expr(
        f"transform(minima, minimum -> hash(minimum) & {(1 << config.bits) - 1})"
    )
    signatures = workspace.table(candidates.select("id", signature.alias("signature")))
    members = workspace.table(index.neighbourhoods(signatures).join(signatures, "id"))
    labels = workspace.table(
        _label_components_by_min_id(
            _verify_pairs(index.pivot_pairs(members), texts, config, workspace)
        )
    )

    labelled = candidates.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    merge_candidates = workspace.table(
        _find_cross_component_candidates(labelled, index).select("id", "label")
    )
    remaining = workspace.table(members.join(merge_candidates, "id"))
    edges = _verify_pairs(
        _find_remaining_pairs(remaining, texts, config, workspace),
        texts,
        config,
        workspace,
    )
    return _label_components_by_min_id(
        edges.union(labels.selectExpr("label AS a", "id AS b"))
    )


def _find_remaining_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs (a, b) of neighbourhood members that could still merge two components."""
    group_flags = members.groupBy("pivot").agg(
        F.expr(f"count(*) > {_LARGE_GROUP_SIZE} AS crowded"),
        F.expr("min(label) < max(label) AS mixed"),
    )
    candidates = join_lookup(
        members, group_flags.filter("mixed").drop("mixed"), ["pivot"], "inner"
    )
    large_groups = texts.join(
        candidates.filter("crowded").select("id", "label").distinct(), "id"
    ).dropDuplicates(["id"])
    add_shingles = partial(_with_shingles, config.shingle_words)
    shingle_sets = workspace.table(
        large_groups.mapInArrow(
            add_shingles, "id long, label long, elements array<long>"
        )
    )
    small_group_pairs = config.index.pairs_across(candidates.filter("NOT crowded"))
    return small_group_pairs.union(
        prefix_filter.pairs_across(shingle_sets, config.threshold, workspace)
    )


def _label_components_by_min_id(edges: DataFrame) -> DataFrame:
    components = scratch.materialize(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("label"))
    return join_lookup(components, min_ids, ["component"]).selectExpr(
        "node AS id", "label"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the pairs (a, b) whose exact Jaccard similarity on unhashed shingles meets the threshold."""
    left, right = (
        texts.selectExpr(f"id AS {side}", f"binary(text) AS text_{side}")
        for side in "ab"
    )
    text_pairs = salted_lookup_join(workspace.table(pairs), left, ["a"]).join(
        right, "b"
    )
    verify = partial(_verify_partition, config.shingle_words, config.threshold)
    return map_rows(
        text_pairs.select("a", "b", "text_a", "text_b"), verify, "a long, b long"
    )


def _verify_partition(
    shingle_words: int, threshold: Fraction, pairs: Iterator[tuple]
) -> Iterator[tuple]:
    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
            tuple(words)
        }

    # The join emits pairs with the same b consecutively, so cache its shingles.
    previous_text_b, shingles_b = None, set()
    for a, b, text_a, text_b in pairs:
        if text_b != previous_text_b:
            previous_text_b = text_b
            shingles_b = extract_shingles(text_b)
        shingles_a = extract_shingles(text_a)
        overlap = len(shingles_a & shingles_b)
        if overlap >= threshold * (len(shingles_a) + len(shingles_b) - overlap):
            yield a, b


def _compute_minhash_sketches(
    shingle_words: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct shingle count, 128-bit shingle set fingerprint and MinHash values."""
    multipliers = mix_hashes(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = _hash_shingle_sets(batch["text"], shingle_words)
        sizes, shingles = np.array(
            [len(hashes) for hashes in shingle_sets]
        ), np.concatenate(shingle_sets)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        offsets = np.append(0, np.cumsum(sizes > 0) * len(multipliers)).astype(np.int32)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "minima": pa.ListArray.from_arrays(
                    offsets, minhashes.T.ravel().view(np.int64)
                ),
            }
        )


def _with_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = [
            hashes.view(np.int64)
            for hashes in _hash_shingle_sets(batch["text"], shingle_words)
        ]
        yield batch.select(["id", "label"]).append_column(
            "elements", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts)
    shingle_hashes = words.run_hashes(shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(words.bounds, counts)
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
