"""Document-level feature hashing: word frequencies, word shapes, and length and repetition heuristics."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationwatch.llm.words import Words, hash_texts, mix_hashes

_SHAPE = np.uint64(1 << 62)
_TRAIT = np.uint64(1 << 63)
# Relative frequency at which a word's feature value saturates at 1.
_FULL_WORD_SHARE = 0.01
_UNIT_SHAPE_SHARE = 0.25
_HEURISTIC_LEVELS = 10


class SparseFeatures(NamedTuple):
    """A sparse COO matrix with one row per text. Entries with the same row and bucket are summed."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.rows, weights[self.buckets] * self.values, self.size)


def extract_hashed_features(texts: pa.Array, n_buckets: int) -> SparseFeatures:
    """Extract hashed features from non-null texts. The features are independent of batching."""
    words = Words.of(texts, lower=False)
    stripped = pc.ascii_trim(words.vocabulary, string.punctuation)

    word_rows, word_buckets, word_freqs = _bucket_frequencies(
        words, hash_texts(pc.ascii_lower(stripped)), n_buckets
    )
    shape_rows, shape_buckets, shape_freqs = _bucket_frequencies(
        words, _hash_word_shapes(words.vocabulary, stripped), n_buckets
    )
    heuristic_rows, heuristic_ids = np.nonzero(_heuristic_features(words))
    heuristic_buckets = _hash_to_bucket(
        mix_hashes(heuristic_ids.astype(np.uint64) | _TRAIT), n_buckets
    )
    word_values = np.sqrt(np.minimum(word_freqs / _FULL_WORD_SHARE, 1))
    return SparseFeatures(
        len(texts),
        np.concatenate([word_rows, shape_rows, heuristic_rows]),
        np.concatenate([word_buckets, shape_buckets, heuristic_buckets]),
        np.concatenate(
            [word_values, shape_freqs / _UNIT_SHAPE_SHARE, np.ones(len(heuristic_ids))]
        ),
    )


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _bucket_frequencies(
    words: Words, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, bucket, relative frequency) arrays for the texts, given one hash per distinct word."""
    flat_indices = (
        words.owners * n_buckets + _hash_to_bucket(hashes, n_buckets)[words.codes]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices // n_buckets
    return rows, flat_indices - rows * n_buckets, counts / words.counts[rows]


def _hash_word_shapes(vocabulary: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Hash each word's shape: its case, whether it is numeric or very long, and its outer punctuation count."""
    lengths = pc.binary_length(stripped).to_numpy()
    shapes = np.minimum(pc.binary_length(vocabulary).to_numpy() - lengths, 3)
    masks = (
        predicate(stripped)
        for predicate in (pc.ascii_is_upper, pc.ascii_is_lower, pc.ascii_is_decimal)
    )
    for flag in (
        lengths == 0,
        lengths > 24,
        *(mask.to_numpy(zero_copy_only=False) for mask in masks),
    ):
        shapes = 2 * shapes + flag
    return mix_hashes(shapes.astype(np.uint64) | _SHAPE)


def _heuristic_features(words: Words) -> np.ndarray:
    """Return per-text threshold indicators for short length, consecutive word repeats and duplicate trigrams."""
    n_texts = len(words.counts)
    rows = words.owners
    counts = np.maximum(words.counts, 1)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    word_repeats = np.bincount(rows[1:][is_repeat], minlength=n_texts)

    row_bits = np.uint64(n_texts.bit_length())
    trigram_keys = np.sort(words.run_hashes(3) << row_bits | rows.astype(np.uint64))
    repeat_rows = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] % (
        np.uint64(1) << row_bits
    )
    trigram_repeats = np.bincount(repeat_rows.astype(np.int64), minlength=n_texts)

    metrics = np.stack(
        [1 - np.log2(counts) / 8, word_repeats / counts, trigram_repeats / counts],
        axis=1,
    )
    return (
        metrics[:, :, None] > np.arange(1, _HEURISTIC_LEVELS) / _HEURISTIC_LEVELS
    ).reshape(n_texts, -1)
