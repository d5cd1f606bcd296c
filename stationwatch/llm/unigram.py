"""A word unigram model with add-one smoothing, used as the baseline for other language models.

Words are identified by 64-bit hashes, and the full vocabulary is counted. The most frequent tokens, up to
the broadcast limit, are looked up map-side, which removes all hot keys from the join for the rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch import scratch
from stationwatch.llm.batches import slice_batches
from stationwatch.llm.tables import Workspace, get_broadcast_row_limit
from stationwatch.llm.words import Words, hash_texts, select_texts

_SLICE_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>"
)


def compute_unigram_scores(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Score documents, returning one row per doc_id: doc_id, n_tokens, n_known, train_tokens, base_score.

    Each text is tokenised into ASCII-lowercased words plus an end-of-text token. Given N training tokens
    and vocabulary size V, a token with count c adds ``log10((c + 1) / (N + V + 1))`` to the score.

    A null or empty text has only the end-of-text token, and texts are never truncated. Every training row
    is counted. Rows with the same doc_id, including null, are aggregated. Empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "unigram") as workspace:
        partial_counts = (
            select_texts(training_docs)
            .select("text")
            .mapInArrow(_count_tokens, "token long, times long")
        )
        counts = workspace.table(
            partial_counts.groupBy("token").agg(F.sum("times").alias("times"))
        )
        count_buckets = counts.groupBy(F.length(F.bin("times")))
        count_buckets = count_buckets.agg(
            F.min("times").alias("least"), F.count("*"), F.sum("times")
        )

        total_tokens = vocab_size = 0
        is_frequent = F.lit(False)
        for _, min_count, bucket_vocab_size, bucket_tokens in sorted(
            count_buckets.collect(), reverse=True
        ):
            total_tokens, vocab_size = (
                total_tokens + bucket_tokens,
                vocab_size + bucket_vocab_size,
            )
            if vocab_size <= get_broadcast_row_limit(docs.sparkSession):
                is_frequent = F.col("times") >= min_count
        top_counts = counts.filter(is_frequent).toArrow().sort_by("token")
        score_batches = partial(
            _score_frequent_tokens,
            top_counts["token"].to_numpy(),
            top_counts["times"].to_numpy(),
        )

        partial_scores = workspace.table(
            select_texts(docs).mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
        )
        rare_df = partial_scores.select(
            "doc_id", F.explode("rare").alias("token")
        ).join(counts.filter(~is_frequent), "token")
        rare_df = rare_df.selectExpr(
            "doc_id",
            "0L AS n_tokens",
            "1L AS n_known",
            "log10(times + 1) AS log_counts",
        )
        scores = (
            rare_df.unionByName(partial_scores.drop("rare"))
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                F.expr(
                    f"sum(log_counts) - sum(n_tokens) * log10({total_tokens + vocab_size + 1}) AS base_score"
                ),
            )
        )
        return scratch.materialize(scores)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, each token's index into them, and the token offsets of each text."""
    words = Words.of(texts)
    # Words are never empty, so the empty string can represent the end-of-text token.
    hashes = np.append(hash_texts(words.vocabulary), hash_texts(pa.array([""]))).view(
        np.int64
    )
    codes = np.insert(words.codes, words.bounds[1:], len(hashes) - 1)
    return hashes, codes, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        hashes, codes, _ = _tokenise(batch["text"])
        yield pa.record_batch({"token": hashes, "times": np.bincount(codes)})


def _score_frequent_tokens(
    head: np.ndarray, times: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the log counts of each text's frequent tokens and list its remaining tokens.

    `head` holds the sorted hashes of the frequent tokens, and `times` holds their training counts.
    """
    frequent_log_counts = np.log10(times + 1)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        hashes, codes, offsets = _tokenise(batch["text"])
        log_counts = np.zeros(len(hashes))
        if len(head):
            order = np.argsort(hashes)
            indices = np.searchsorted(head, hashes[order]).clip(max=len(head) - 1)
            log_counts[order] = np.where(
                head[indices] == hashes[order], frequent_log_counts[indices], 0
            )
        log_counts = log_counts[codes]
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32), hashes[codes[rare_indices]]
                ),
            }
        )
