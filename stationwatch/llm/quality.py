"""Document quality classifier: ordinal regression on hashed text features, trained on graded ratings.

Spark extracts features from a bounded sample of the rated documents, a single task fits the model,
and the whole corpus is then scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwatch.llm.batches import slice_batches
from stationwatch.llm.ordinal import OrdinalModel, fit_ordinal
from stationwatch.llm.tables import broadcast_if_small
from stationwatch.llm.text_features import SparseFeatures, extract_hashed_features
from stationwatch.llm.words import select_texts

_SLICE_BYTES = 2 << 20
_EXAMPLE_SCHEMA = "doc_id long, grade int, buckets array<int>, values array<float>"
_MODEL_SCHEMA = "buckets array<long>, weights array<double>, thresholds array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` rated documents are sampled by a hash of their id.

    `sparsity` is the L1 penalty, scaled by each feature's norm. It prevents the model from overfitting
    to label noise through the many uninformative words.
    """

    max_examples: int = 10_000
    buckets: int = 1 << 20
    sweeps: int = 20
    sparsity: float = 0.3


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    training: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Fit a quality model on `ratings` (doc_id, grade), with grades from 0 to ``grades - 1``.

    Ratings with a null, an out-of-range grade or no matching document are ignored. Each document counts
    once, with its lowest rating. If there are no valid ratings, the model always predicts the top grade.
    """
    valid_ratings = ratings.filter(F.col("grade").between(0, grades - 1))
    min_ratings = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    matched_ratings = min_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training.max_examples
    )
    texts = select_texts(docs).join(
        broadcast_if_small(sample, training.max_examples), "doc_id"
    )
    examples = texts.mapInArrow(
        partial(_build_examples, training.buckets), _EXAMPLE_SCHEMA
    ).dropDuplicates(["doc_id"])

    weights = np.zeros(training.buckets)
    thresholds = [-np.inf] * (grades - 1)
    for fitted in (
        examples.repartition(1)
        .mapInArrow(partial(_fit_partition, grades, training), _MODEL_SCHEMA)
        .collect()
    ):
        weights[fitted.buckets], thresholds = fitted.weights, fitted.thresholds
    return OrdinalModel(weights, tuple(thresholds))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, cutoff: float = 0.5
) -> DataFrame:
    """Return (doc_id, score, expected_grade, tail_probability, kept) for each input row.

    A document is kept if its probability of `min_grade` or higher is at least `cutoff`. Null text is
    treated as empty, and texts are never truncated. Identical texts get identical scores. Duplicate rows
    and null ids are preserved, and empty input produces empty output. No shuffle is required.
    """
    scores = select_texts(docs).mapInArrow(
        partial(_score_batches, model.weights), "doc_id long, score double"
    )
    is_kept = F.col("score") >= model.least_score(min_grade, cutoff)
    expected_grade = model.expected_grade(F.col("score"))
    tail_probability = model.tail(F.col("score"), min_grade)
    return scores.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_probability,
            "kept": is_kept,
        }
    )


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` keeps, with all columns. Null doc_ids are dropped."""
    filter_batches = partial(
        _filter_by_score, model.weights, model.least_score(min_grade, cutoff)
    )
    # mapInArrow can't handle arbitrary column names, so use positional aliases for all columns but `text`.
    aliases = [
        name if name == "text" else f"column_{position}"
        for position, name in enumerate(docs.columns)
    ]
    aliased_docs = docs.filter("doc_id IS NOT NULL").toDF(*aliases)
    return aliased_docs.mapInArrow(filter_batches, aliased_docs.schema).toDF(
        *docs.columns
    )


def _build_examples(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        features = extract_hashed_features(batch["text"], buckets)
        order = np.argsort(features.rows, kind="stable")
        offsets = np.searchsorted(
            features.rows[order], np.arange(features.size + 1)
        ).astype(np.int32)
        columns = {
            "buckets": features.buckets.astype(np.int32),
            "values": features.values.astype(np.float32),
        }
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, column[order])
            for name, column in columns.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "grade": batch["grade"], **list_arrays}
        )


def _fit_partition(
    grades: int, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield its nonzero weights and thresholds as one row, or nothing for empty input."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    sample = pa.Table.from_batches(batches).sort_by("doc_id")
    entries = (
        pc.list_flatten(sample[column]).to_numpy() for column in ("buckets", "values")
    )
    features = SparseFeatures(
        len(sample), pc.list_parent_indices(sample["buckets"]).to_numpy(), *entries
    )
    labels = sample["grade"].to_numpy()
    model = fit_ordinal(
        features, labels, grades, training.buckets, training.sparsity, training.sweeps
    )
    nonzero = np.flatnonzero(model.weights)
    columns = {
        "buckets": nonzero,
        "weights": model.weights[nonzero],
        "thresholds": np.array(model.thresholds),
    }
    yield pa.record_batch({name: [values] for name, values in columns.items()})


def _compute_scores(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return extract_hashed_features(batch["text"].fill_null(""), len(weights)).times(
        weights
    )


def _score_batches(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": _compute_scores(weights, batch)}
        )


def _filter_by_score(
    weights: np.ndarray, least_score: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield batch.filter(_compute_scores(weights, batch) >= least_score)
