"""A single causal self-attention block in NumPy: context windowing, forward pass and backward pass."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.random import Generator

# Logits are base 2. Clip them to this bound, because subtracting the maximum would need a slow reduction.
_MAX_LOGIT = 30.0
_LN_2 = math.log(2)
# At this block size BLAS multiplies narrow matrices without packing them first, which is twice as fast.
_BLOCK_ROWS = 1536


class WindowBatch(NamedTuple):
    """A batch of context windows. The last `stride` inputs of each predict its targets; `real` masks out padding."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The defaults are small enough to train on a full corpus using CPUs.

    Each window has `context` tokens and shares `overlap` tokens with the previous window, so every token
    is predicted once, from more than `overlap` preceding tokens. The `embedded` most frequent subwords
    get their own embedding; the rest share one embedding per output class.
    """

    context: int = 32
    overlap: int = 8
    width: int = 16
    classes: int = 32
    embedded: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.overlap < self.context:
            raise ValueError("overlap must be at least 1 and less than context")
        if self.width % 2:
            raise ValueError("width must be even")

    @property
    def stride(self) -> int:
        return self.context - self.overlap

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embeddings": (self.embedded + self.classes, self.width),
            "distances": (self.context - 1,),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
            "output_bias": (self.classes,),
        }

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return a flat parameter vector with small random weights and an attention bias that decays with distance."""
        size = sum(map(math.prod, self.shapes.values()))
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        weights = self.named(parameters)
        weights["embeddings"] *= 5
        weights["distances"][:] = -np.arange(self.context - 1) / 2
        return parameters

    def named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into views keyed by parameter name."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def windows(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        eos_id: int,
        at_once: int,
        rng: Generator | None = None,
    ) -> Iterator[WindowBatch]:
        """Yield window batches covering every token and each text's EOS. Texts are left-padded with EOS."""
        window_counts = lengths // self.stride + 1
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = (
            np.arange(len(text_idx))
            - (np.cumsum(window_counts) - window_counts)[text_idx]
        ) * self.stride
        # Separate texts with a full window of EOS padding so that no window spans two texts.
        pad_length = self.context + 1
        bounds = np.append(0, np.cumsum(lengths))
        spans = sliding_window_view(
            np.insert(ids, np.repeat(bounds, pad_length), eos_id), pad_length
        )
        starts = (
            bounds[text_idx] + pad_length * (text_idx + 1) + offsets - self.overlap - 1
        )
        remaining = lengths[text_idx] - offsets

        order = rng.permutation(len(text_idx)) if rng else np.arange(len(text_idx))
        for batch_idx in np.split(order, range(at_once, len(order), at_once)):
            tokens = spans[starts[batch_idx]].astype(np.intp)
            target_mask = np.arange(self.stride) <= remaining[batch_idx, None]
            yield WindowBatch(
                text_idx[batch_idx],
                tokens[:, :-1],
                tokens[:, -self.stride :],
                target_mask,
            )


class AttentionNetwork:
    """An embedding layer, one attention head with a residual connection, and a softmax over classes.

    Each token attends to earlier tokens with a learned relative position bias; its own embedding reaches
    the output through the residual connection. The key matrix is folded into `query`, and the head's
    output projection into `value`.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self._overlap = architecture.overlap
        self._scale = 1 / architecture.width
        self._weights = architecture.named(parameters)
        self._gradient = np.zeros_like(parameters)
        self._slopes = architecture.named(self._gradient)
        positions = np.arange(architecture.context)
        self._distances = positions[architecture.overlap :, None] - positions - 1
        self._visible = self._distances >= 0
        embeddings = self._weights["embeddings"]
        self._pair_places = np.arange(embeddings.size // 2).reshape(len(embeddings), -1)
        self._saved: tuple[np.ndarray, ...] = ()

    def probabilities(self, input_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the probability of each target's class, given windows of embedding indices."""
        odds, priors = self._class_odds(input_ids)
        return (odds.take(_flat_indices(odds, classes)) / (odds @ priors)).reshape(
            classes.shape
        ) * priors[classes]

    def gradient(
        self, input_ids: np.ndarray, classes: np.ndarray, target_mask: np.ndarray
    ) -> np.ndarray:
        """Return the base-2 cross-entropy gradient over non-padding targets. The next call overwrites the result."""
        weights, grads = self._weights, self._slopes
        d_logits, priors = self._class_odds(input_ids)
        inputs, keys, residual, queries, attention, attended, hidden = self._saved
        # Store the logit gradients divided by the priors to save a pass over the array.
        d_logits *= _reshape_for_broadcast(
            target_mask.ravel() / (d_logits @ priors), d_logits
        )
        d_logits.ravel()[_flat_indices(d_logits, classes)] -= (
            target_mask / priors[classes]
        ).ravel()
        grads["output"][:] = _blocked_transpose_matmul(hidden, d_logits) * priors
        grads["output_bias"][:] = _row_sums(d_logits.T) * priors
        d_hidden = _blocked_matmul(d_logits, (weights["output"] * priors).T.copy())
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_attended = d_hidden @ weights["value"].T.copy()
        grads["value"][:] = _blocked_transpose_matmul(attended, d_hidden)

        keys *= _LN_2
        d_scores = d_attended.reshape(queries.shape) @ keys
        d_scores -= _reshape_for_broadcast(
            _LN_2 * _row_sums(np.multiply(attended, d_attended, out=attended)), d_scores
        )
        d_scores *= attention
        d_queries = _flatten_leading_dims(d_scores @ inputs)
        d_position_bias = _row_sums(d_scores.reshape(len(input_ids), -1).T).reshape(
            self._visible.shape
        )
        grads["distances"][:] = np.bincount(
            self._distances[self._visible], d_position_bias[self._visible]
        )
        grads["query"][:] = self._scale * _blocked_transpose_matmul(residual, d_queries)

        d_inputs = attention.mT @ d_attended.reshape(queries.shape)
        d_inputs += d_scores.mT @ queries
        d_hidden += d_queries @ (self._scale * weights["query"]).T.copy()
        d_inputs[:, self._overlap :] += d_hidden.reshape(queries.shape)
        self._sum_by_embedding(input_ids, d_inputs)
        return self._gradient

    def _class_odds(self, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass. Return the class odds as two factors: per-target odds and output bias priors."""
        weights = self._weights
        inputs = weights["embeddings"].take(input_ids, axis=0)
        keys = inputs.mT.copy()
        residual = _flatten_leading_dims(inputs[:, self._overlap :])
        queries = (residual @ (self._scale * weights["query"])).reshape(
            len(input_ids), len(self._visible), -1
        )
        attention = _clipped_exp2(queries @ keys)
        attention *= (
            _clipped_exp2(weights["distances"][self._distances]) * self._visible
        )
        attention *= _reshape_for_broadcast(
            1 / _row_sums(_flatten_leading_dims(attention)), attention
        )
        attended = _flatten_leading_dims(attention @ inputs)

        hidden = attended @ weights["value"]
        hidden += residual
        np.tanh(hidden, out=hidden)
        self._saved = inputs, keys, residual, queries, attention, attended, hidden
        return _clipped_exp2(_blocked_matmul(hidden, weights["output"])), _clipped_exp2(
            weights["output_bias"].copy()
        )

    def _sum_by_embedding(self, input_ids: np.ndarray, d_inputs: np.ndarray) -> None:
        """Scatter-add input gradients per embedding. Viewing float pairs as complex numbers halves the steps."""
        grads = self._slopes["embeddings"]
        complex_dtype = np.result_type(d_inputs, np.complex64)
        grads[:] = 0
        indices = self._pair_places.take(input_ids, axis=0)
        np.add.at(
            grads.view(complex_dtype).ravel(),
            indices.ravel(),
            d_inputs.view(complex_dtype).ravel(),
        )


class RmsProp:
    """RMSProp optimiser. Updates parameters in place, scaling each step by the RMS of recent gradients."""

    _MEMORY, _FLOOR = 0.99, 0.01

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._squares = np.zeros_like(parameters)
        self._remembered = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self._remembered = self._remembered * self._MEMORY + 1
        self._squares *= self._MEMORY
        self._squares += gradient * gradient + self._FLOOR
        self._parameters -= (
            gradient
            * (self._rate * math.sqrt(self._remembered))
            / np.sqrt(self._squares)
        )


def _flatten_leading_dims(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1])


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is many times faster than a reduction for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _reshape_for_broadcast(row_values: np.ndarray, like: np.ndarray) -> np.ndarray:
    return row_values.reshape(*like.shape[:-1], 1)


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns.ravel()


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in row blocks, for a tall `left` and a small `right`."""
    product = np.empty((len(left), right.shape[1]), left.dtype)
    for i in range(0, len(left), _BLOCK_ROWS):
        np.matmul(left[i : i + _BLOCK_ROWS], right, out=product[i : i + _BLOCK_ROWS])
    return product


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return sum(
        left[i : i + _BLOCK_ROWS].T @ right[i : i + _BLOCK_ROWS]
        for i in range(0, len(left), _BLOCK_ROWS)
    )
