"""Word tokenisation helpers, as Spark expressions and as array operations on batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The two multipliers of the SplitMix64 generator.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def null_to_empty(column: str) -> Column:
    """Replace nulls with the empty string, keeping the column name."""
    return F.coalesce(column, F.lit("")).alias(column)


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select doc_id as a bigint, text with nulls replaced by the empty string, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text"), *extra_columns
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch. Text i has ``codes[bounds[i]:bounds[i + 1]]``.

    Each code is an index into `vocabulary`, so string operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split non-null texts on ASCII whitespace, lowercasing ASCII letters by default."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        offsets = tokens.offsets.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        bounds = offsets - np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
        encoded = tokens.values.filter(pa.array(is_non_empty)).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spelled_as(
        self, pieces: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word with code c into ``pieces[piece_offsets[c]:piece_offsets[c + 1]]``.

        Also return each word's start offset in the result, followed by the total length.
        """
        lengths = np.diff(piece_offsets)[self.codes]
        word_offsets = np.concatenate([[0], np.cumsum(lengths)])
        indices = np.repeat(piece_offsets[self.codes] - word_offsets[:-1], lengths)
        indices += np.arange(len(indices))
        return pieces[indices], word_offsets

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        word_hashes = hash_texts(self.vocabulary)[self.codes]
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        ngram_hashes = word_hashes
        for offset in range(1, ngram_size):
            ngram_hashes = mix_hashes(ngram_hashes) + np.roll(word_hashes, -offset) * (
                remaining_words > offset
            )
        return mix_hashes(ngram_hashes)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(texts))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values. ``mix_hashes(a) + b`` hashes the sequence a, b."""
    for multiplier in _SPLITMIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier
    return hashes ^ (hashes >> np.uint64(31))
