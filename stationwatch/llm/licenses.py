"""Detect licence statements using the Dice coefficient over word bigrams.

A statement is usually a small part of a document, so every span of whole sentences and lines is a
candidate passage. A passage with a bigrams and a template with b bigrams can reach a coefficient of t
only if ``b * t / (2 - t) <= a <= b * (2 - t) / t`` and their overlap is at least that lower bound.
These bounds prune most templates at the document level, and most passages for the remaining templates.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.batches import slice_batches
from stationwatch.llm.license_templates import (
    CANONICAL_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from stationwatch.llm.words import Words, select_texts

_SLICE_BYTES = 4 << 20
_ROUNDING_TOLERANCE = 1e-9
_RESULT_SCHEMA = "doc_id long, matches array<struct<license: string, dice: double, start: long, end: long>>"
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return doc_id and `matches` (license, dice, start, end) for each input row, best match first.

    Texts are tokenised into lower-case alphanumeric words with spelling variants normalised, and bigrams
    are compared as multisets. `start` and `end` are zero-based word offsets. Each licence is reported
    once, with its best passage, unless a better match overlaps it. Ties are broken by longest passage,
    then earliest start, then licence name.

    Null and empty texts have no matches, and long texts are never truncated. Duplicate rows and null
    ids are preserved, and empty input returns no rows. No shuffle is required.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        partial(_scan, _TemplateIndex(templates, threshold)), _RESULT_SCHEMA
    )


class _Match(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


def _normalise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the normalised words and the word offsets of all text, line and sentence boundaries."""
    raw_words = Words.of(pc.replace_substring(texts, "\n", " . "), lower=False)
    subtokens = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pN]+", " "
        )
    )
    codes, starts = raw_words.spelled_as(subtokens.codes, subtokens.bounds)
    ends_sentence = pc.match_substring_regex(
        raw_words.vocabulary, r"""[.!?;]["')\]]*$"""
    ).to_numpy(zero_copy_only=False)
    boundaries = np.concatenate(
        [raw_words.bounds, np.flatnonzero(ends_sentence[raw_words.codes]) + 1]
    )
    return (
        Words(subtokens.vocabulary, codes, starts[raw_words.bounds]),
        starts[np.sort(boundaries)],
    )


class _TemplateIndex:
    """Index that assigns an id to each template bigram and stores its frequency per template."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._licenses = [template.license for template in templates]
        self._threshold = threshold - _ROUNDING_TOLERANCE
        words, _ = _normalise(
            pa.array([template.text for template in templates], pa.string())
        )
        vocabulary = sorted(
            {*words.vocabulary.to_pylist(), *CANONICAL_WORDS, *CANONICAL_WORDS.values()}
        )
        self._spellings = pa.array(vocabulary)
        self._word_ids = np.searchsorted(
            vocabulary, [CANONICAL_WORDS.get(word, word) for word in vocabulary]
        )

        positions, bigrams = self._known_word_pairs(words)
        self._bigrams, bigram_ids = np.unique(bigrams, return_inverse=True)
        self._counts = np.zeros((len(self._bigrams), len(templates)), np.uint16)
        np.add.at(self._counts, (bigram_ids, words.owners[positions]), 1)
        self._sizes = self._counts.sum(axis=0, dtype=np.int64)
        self._least = np.maximum(
            self._sizes * self._threshold / (2 - self._threshold), 1
        )
        self._most = self._sizes * (2 - self._threshold) / self._threshold

    def search(self, texts: pa.Array) -> list[list[_Match]]:
        """Return the licence matches for each text."""
        words, boundaries = _normalise(texts)
        positions, bigrams = self._known_word_pairs(words)
        is_indexed = np.isin(bigrams, self._bigrams)
        positions = positions[is_indexed]
        bigram_ids = np.searchsorted(self._bigrams, bigrams[is_indexed])
        # Passages run from the sentence of an indexed bigram's first word to the sentence of a bigram's second word.
        starts = boundaries[np.searchsorted(boundaries, positions, "right") - 1]
        ends = boundaries[np.searchsorted(boundaries, positions + 1, "right")]

        results = []
        bigram_bounds = np.searchsorted(positions, words.bounds)
        for doc_start, low, high in zip(words.bounds, bigram_bounds, bigram_bounds[1:]):
            doc_bigram_ids = bigram_ids[low:high]
            matches = [
                self._best_passage(
                    template_id,
                    doc_bigram_ids,
                    starts[low:high] - doc_start,
                    ends[low:high] - doc_start,
                )
                for template_id in self._candidates(doc_bigram_ids)
            ]
            results.append(_select_non_overlapping(filter(None, matches)))
        return results

    def _known_word_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and codes of adjacent in-vocabulary word pairs within each text."""
        vocabulary = self._spellings.cast(words.vocabulary.type)
        vocab_indices = (
            pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = np.append(self._word_ids, -1)[vocab_indices][words.codes]
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        positions = positions[~np.isin(positions + 1, words.bounds)]
        return (
            positions,
            word_ids[positions] * len(vocabulary) + word_ids[positions + 1],
        )

    def _candidates(self, bigram_ids: np.ndarray) -> Sequence[int]:
        """Return the ids of templates that share enough bigrams with the whole text for a passage to match."""
        if not len(bigram_ids):
            return ()
        unique_ids, counts = np.unique(bigram_ids, return_counts=True)
        overlap = np.minimum(self._counts[unique_ids], counts[:, None]).sum(axis=0)
        return np.flatnonzero(overlap >= self._least)

    def _best_passage(
        self,
        template_id: int,
        bigram_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> _Match | None:
        max_counts = self._counts[bigram_ids, template_id]
        bigram_ids, starts, ends, max_counts = (
            arr[max_counts > 0] for arr in (bigram_ids, starts, ends, max_counts)
        )
        template_size = int(self._sizes[template_id])
        best = None
        for start, first_index in zip(*np.unique(starts, return_index=True)):
            window = slice(
                first_index,
                np.searchsorted(ends, start + self._most[template_id] + 1, "right"),
            )
            max_overlap = min(window.stop - first_index, template_size)
            if max_overlap < self._least[template_id] or (
                best and 2 * max_overlap / (max_overlap + template_size) <= best.dice
            ):
                continue
            passage_counts, overlap = Counter(), 0
            for bigram_id, max_count, end in zip(
                *(arr[window].tolist() for arr in (bigram_ids, max_counts, ends))
            ):
                passage_counts[bigram_id] += 1
                overlap += passage_counts[bigram_id] <= max_count
                dice = 2 * overlap / (end - int(start) - 1 + template_size)
                if dice > (best.dice if best else self._threshold):
                    best = _Match(self._licenses[template_id], dice, int(start), end)
        return best


def _select_non_overlapping(matches: Iterator[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches, at most one per licence."""
    selected: list[_Match] = []
    for match in sorted(
        matches, key=lambda m: (-m.dice, m.start - m.end, m.start, m.license)
    ):
        overlaps = any(
            other.start < match.end and match.start < other.end for other in selected
        )
        if not overlaps and all(other.license != match.license for other in selected):
            selected.append(match)
    return selected


def _scan(
    index: _TemplateIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        matches = pa.array(index.search(batch["text"]), pa.list_(_MATCH_TYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})
