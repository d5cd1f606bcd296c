"""Score texts with a causal self-attention language model trained on the full corpus.

The model uses a class-based softmax: P(subword | context) = P(class | context) * P(subword | class), where
the network predicts the class. This gives a normalised distribution over the full vocabulary at the cost
of a small softmax. Subwords are clustered into classes by their predecessor counts over all training texts.

Training runs for one epoch, split into a few phases. In each phase, every task trains on its partition
from the same starting parameters, and Spark averages the results. Only model-sized tables are collected
to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.attention import Architecture, AttentionNetwork, RmsProp
from stationwatch.llm.batches import slice_batches
from stationwatch.llm.subwords import unpack_token_ids

_SLICE_BYTES = 4 << 20
_BATCH_WINDOWS = 128
# Number of groups that preceding subwords are bucketed into. Subwords are clustered by their counts per group.
_PREDECESSOR_GROUPS = 61
_CLUSTERING_PASSES = 20
_SMOOTHING = 0.1


class TrainingPhase(NamedTuple):
    """One phase of the training epoch: its relative share of the texts and its learning rate."""

    share: int
    rate: float


# A short first phase gives all tasks a shared warm start; without it their parameters would average poorly.
TRAINING_PHASES = (
    TrainingPhase(1, 0.02),
    TrainingPhase(3, 0.01),
    TrainingPhase(12, 0.005),
)


@dataclass(frozen=True)
class LanguageModel:
    """A network plus the embedding index, class and log10 in-class probability of each token id, including EOS."""

    architecture: Architecture
    parameters: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @property
    def end(self) -> int:
        return len(self.rows) - 1


def train(
    encoded: DataFrame,
    end: int,
    architecture: Architecture = Architecture(),
    phases: Sequence[TrainingPhase] = TRAINING_PHASES,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of the encoded texts (doc_id, ids). `end` is the vocabulary's EOS token id.

    The input is scanned once up front and once per phase, so it should be materialized. Duplicate rows
    all count, and empty input leaves the model at its random initialisation. The result depends on the
    seed and on the input partitioning.
    """
    pair_counts = encoded.select("ids").mapInArrow(
        partial(_count_pairs, end), "place long, amount double"
    )
    counts = _sum_sparse_vectors(pair_counts, (end + 1) * _PREDECESSOR_GROUPS).reshape(
        end + 1, -1
    )
    model = _init_model(counts, architecture, seed)

    bucket = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.lit(sum(phase.share for phase in phases))
    )
    start = 0
    for share, rate in phases:
        texts = encoded.filter(bucket.between(start, start + share - 1)).select("ids")
        deltas = texts.mapInArrow(
            partial(_train_partition, model, rate, seed), "place long, amount double"
        )
        totals = _sum_sparse_vectors(deltas, len(model.parameters) + 1)
        mean_delta = (totals[:-1] / max(totals[-1], 1)).astype(np.float32)
        model = replace(model, parameters=model.parameters + mean_delta)
        start = start + share
    return model


def score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per encoded text: doc_id, n_subwords and `score`, its log10 probability.

    Both values include the EOS token, which is the only token in a null or empty text. Texts are never
    truncated, and each token is scored once. Duplicate rows and null ids are passed through, and empty
    input gives an empty result.
    """
    texts = encoded.select("doc_id", "ids")
    return texts.mapInArrow(
        partial(_score_batches, model), "doc_id long, n_subwords long, score double"
    )


def _sum_sparse_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vector entries (place, amount) in Spark and return a dense vector of length `size`."""
    sums = entries.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["amount"].to_numpy(), size)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"place": indices, "amount": vector[indices].astype(np.float64)}
    )


def _count_pairs(
    end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((end + 1) * _PREDECESSOR_GROUPS, np.int64)
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        ids, lengths = unpack_token_ids(batch["ids"], end)
        tokens = np.insert(ids, np.cumsum(lengths), end).astype(np.int32)
        np.add.at(
            counts,
            tokens * _PREDECESSOR_GROUPS + np.roll(tokens, 1) % _PREDECESSOR_GROUPS,
            1,
        )
    yield _to_sparse_batch(counts)


def _init_model(
    counts: np.ndarray, architecture: Architecture, seed: int
) -> LanguageModel:
    frequencies = counts.sum(axis=1)
    ids_by_frequency = np.argsort(-frequencies, kind="stable")
    ranks = np.argsort(ids_by_frequency)
    seen_ids = ids_by_frequency[: np.count_nonzero(frequencies)]
    classes = ranks % architecture.classes
    classes[seen_ids] = _clustered(counts[seen_ids], architecture.classes)

    smoothed = frequencies + _SMOOTHING
    log_probs = np.log10(smoothed / np.bincount(classes, smoothed)[classes])
    embedding_idx = np.where(
        ranks < architecture.embedded, ranks, architecture.embedded + classes
    )
    return LanguageModel(
        architecture,
        architecture.initial_parameters(seed),
        embedding_idx,
        classes,
        log_probs,
    )


def _clustered(counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster rows of predecessor counts, ordered most frequent first, using likelihood-based k-means."""
    classes = np.arange(len(counts)) % num_classes
    for _ in range(_CLUSTERING_PASSES):
        centroids = np.eye(num_classes)[:, classes] @ counts + _SMOOTHING
        classes = (
            counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        # Reseed each empty class with the most frequent subword that is not the top member of its own class.
        used, first_idx = np.unique(classes, return_index=True)
        empty = np.setdiff1d(np.arange(num_classes), used)
        candidates = np.delete(np.arange(len(counts)), first_idx)
        classes[candidates[: len(empty)]] = empty[: len(candidates)]
    return classes


def _train_partition(
    model: LanguageModel, rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition. Yield the parameter delta weighted by the step count, with that count appended."""
    parameters, steps = model.parameters.copy(), 0
    network = AttentionNetwork(model.architecture, parameters)
    optimiser = RmsProp(parameters, rate)
    rng = np.random.default_rng(seed)
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        ids, lengths = unpack_token_ids(batch["ids"], model.end)
        for windows in model.architecture.windows(
            ids, lengths, model.end, _BATCH_WINDOWS, rng
        ):
            input_ids = model.rows.take(windows.inputs)
            classes = model.classes.take(windows.targets)
            optimiser.step(network.gradient(input_ids, classes, windows.real))
            steps += 1
    yield _to_sparse_batch(np.append(parameters - model.parameters, 1) * steps)


def _score_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    network = AttentionNetwork(model.architecture, model.parameters)
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        ids, lengths = unpack_token_ids(batch["ids"], model.end)
        scores = np.zeros(len(lengths))
        for windows in model.architecture.windows(
            ids, lengths, model.end, _BATCH_WINDOWS
        ):
            input_ids = model.rows.take(windows.inputs)
            classes = model.classes.take(windows.targets)
            log_probs = np.log10(
                network.probabilities(input_ids, classes)
            ) + model.log_shares.take(windows.targets)
            np.add.at(scores, windows.texts, (log_probs * windows.real).sum(axis=1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_subwords": lengths + 1, "score": scores}
        )
