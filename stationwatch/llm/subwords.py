"""Subword tokenisation using a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.batches import slice_batches
from stationwatch.llm.words import Words, select_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merging is quadratic in word length, so very long words are split into chunks.
_PRETOKEN_PATTERN = " ?[^ ]{1,48}"
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to BPE rank. The id after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file, defaulting to DEFAULT_VOCABULARY in $TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = (
            line.rpartition(b" ") for line in file.read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    @property
    def end(self) -> int:
        return max(self.ranks.values()) + 1

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and packed token `ids`. Each word is ASCII-lowercased and prefixed with a space."""
        texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
        return texts.mapInArrow(self._encode, "doc_id long, ids binary")

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each slice's distinct words in a single call, then assemble the token ids of each text."""
        # Words never contain a newline. With no special token defined, the search for one would stop at every byte.
        special_tokens = {"\n": self.end}
        encoding = tiktoken.Encoding(
            "own",
            pat_str=_PRETOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )
        is_word_start = np.zeros(self.end, bool)
        is_word_start[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True
        id_type = np.min_scalar_type(len(is_word_start))
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words = Words.of(batch["text"])
            joined_words = " ".join(
                ["", *words.vocabulary.to_numpy(zero_copy_only=False)]
            )
            tokens = encoding.encode_to_numpy(
                joined_words, disallowed_special=()
            ).astype(id_type)
            ids, starts = words.spelled_as(
                tokens, np.append(np.flatnonzero(is_word_start[tokens]), len(tokens))
            )
            packed = [
                text_tokens.tobytes()
                for text_tokens in np.split(ids, starts[words.bounds[1:-1]])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(packed, pa.binary())}
            )


def unpack_token_ids(
    packed: pa.Array, end_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the encoded texts and the token count of each text."""
    id_type = np.min_scalar_type(end_token_id)
    ids = np.frombuffer(b"".join(packed.to_pylist()), id_type)
    return ids, pc.binary_length(packed).to_numpy().astype(np.int64) // id_type.itemsize
