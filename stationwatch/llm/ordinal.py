"""Ordinal regression with a cumulative logit link, fitted on a sample of sparse feature rows.

A single weight vector scores each row, and ordered thresholds divide the score range into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``. Every rating therefore informs every decision
boundary, and the grade probabilities are always consistent.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationwatch.llm.text_features import SparseFeatures

_MIN_CURVATURE = 1e-2
_MAX_STEP = 1.0
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class OrdinalModel:
    """Weights per feature bucket and increasing thresholds between consecutive zero-based grades."""

    weights: np.ndarray
    thresholds: tuple[float, ...]

    def tail(self, score: Column, grade: int) -> Column:
        """Return the probability of `grade` or higher."""
        return (
            1 / (1 + F.exp(self.thresholds[grade - 1] - score)) if grade else F.lit(1.0)
        )

    def least_score(self, grade: int, probability: float) -> float:
        """Return the minimum score at which the tail probability of `grade` reaches `probability`."""
        if not (0 <= grade <= len(self.thresholds) and 0 < probability < 1):
            raise ValueError(
                "name one of the model's grades, and a probability between 0 and 1"
            )
        return (
            self.thresholds[grade - 1] + math.log(probability / (1 - probability))
            if grade
            else -math.inf
        )

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade."""
        return sum(
            (self.tail(score, k + 1) for k in range(len(self.thresholds))), F.lit(0.0)
        )


def fit_ordinal(
    features: SparseFeatures,
    labels: np.ndarray,
    grades: int,
    buckets: int,
    sparsity: float,
    sweeps: int,
) -> OrdinalModel:
    """Maximise the L1-penalised likelihood using coordinate descent with Newton steps.

    Each sweep updates buckets with a nonzero weight or a gradient above their penalty, steepest first.
    """
    weights = np.zeros(buckets)
    scores = np.zeros(features.size)
    order = np.argsort(features.buckets, kind="stable")
    rows = features.rows[order]
    columns = features.buckets[order]
    values = features.values[order]
    offsets = np.searchsorted(columns, np.arange(buckets + 1))
    norms = np.sqrt(np.bincount(columns, values**2, buckets) + 1)

    # A pseudocount of 0.5 per grade keeps the initial thresholds finite and distinct.
    cum_counts = np.cumsum(np.bincount(labels, minlength=grades) + 0.5)
    cutpoints = np.concatenate(
        [
            [-np.inf],
            np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
            [np.inf],
        ]
    )
    for _ in range(sweeps):
        low, high = _cumulative_probabilities(cutpoints, labels, scores)
        scaled_gradient = (
            np.abs(np.bincount(columns, (1 - low - high)[rows] * values, buckets))
            / norms
        )
        active_set = np.flatnonzero((weights != 0) | (scaled_gradient > sparsity))
        for bucket in active_set[
            np.argsort(-scaled_gradient[active_set], kind="stable")
        ]:
            bucket_rows, bucket_values = (
                entries[offsets[bucket] : offsets[bucket + 1]]
                for entries in (rows, values)
            )
            low, high = _cumulative_probabilities(
                cutpoints, labels[bucket_rows], scores[bucket_rows]
            )
            curvature = (
                low * (1 - low) + high * (1 - high)
            ) @ bucket_values**2 + _MIN_CURVATURE
            unpenalised = weights[bucket] - (1 - low - high) @ bucket_values / curvature
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - sparsity * norms[bucket] / curvature, 0
            )
            step = np.clip(soft_thresholded - weights[bucket], -_MAX_STEP, _MAX_STEP)
            weights[bucket] += step
            np.add.at(scores, bucket_rows, step * bucket_values)
        cutpoints[1:-1] = _update_thresholds(cutpoints, labels, scores)
    return OrdinalModel(weights, tuple(cutpoints[1:-1].tolist()))


def _cumulative_probabilities(
    cutpoints: np.ndarray, grades: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return P(Y < grade) and P(Y <= grade) for each row's observed grade."""
    return [
        0.5 + 0.5 * np.tanh((cutpoints[indices] - scores) / 2)
        for indices in (grades, grades + 1)
    ]


def _update_thresholds(
    cutpoints: np.ndarray, grades: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the thresholds after one joint Newton step, preserving their order."""
    low, high = _cumulative_probabilities(cutpoints, grades, scores)
    size = len(cutpoints)
    gradient = np.bincount(grades, low, size) + np.bincount(grades + 1, high - 1, size)
    curvatures = np.bincount(grades, low * (1 - low), size) + np.bincount(
        grades + 1, high * (1 - high), size
    )

    # Each row's likelihood also has a factor 1 - exp(-gap), which keeps its grade's cutpoints apart.
    diff_matrix = np.diff(np.eye(size), axis=0)
    counts = np.bincount(grades, minlength=size - 1)
    gap_grad = 1 / np.expm1(np.diff(cutpoints))
    gradient -= diff_matrix.T @ (counts * gap_grad)
    hessian = (
        np.diag(curvatures + _MIN_CURVATURE)
        + diff_matrix.T * (counts * gap_grad * (1 + gap_grad)) @ diff_matrix
    )
    step = np.linalg.solve(hessian[1:-1, 1:-1], gradient[1:-1])
    updated = cutpoints[1:-1] - np.clip(step, -_MAX_STEP, _MAX_STEP)
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(updated))
    return np.maximum.accumulate(updated - spacing) + spacing
