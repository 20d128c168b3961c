"""A small causal self-attention language model in NumPy.

Each symbol attends to those before it in a window, with a learned relative position bias. A
two-level hierarchical softmax predicts the next symbol's class and then its index within the class,
at about the square root of the cost of a full softmax.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from tillstream.llm.optimizer import Adam, Weights, sum_by_row

BOUNDARY = 0
# Logits are clipped to this magnitude so that their exponentials are finite and positive in float32.
_LOGIT_LIMIT = 40
_WINDOWS_PER_BATCH = 512
# At the full learning rate, attention collapses onto one position before the other weights adapt.
_LEARNING_RATE_MULTIPLIERS = {"query": 0.1, "key": 0.1}


@dataclass(frozen=True)
class AttentionSettings:
    """Model hyperparameters. Windows of `context` symbols start every `stride` symbols."""

    symbols: int = 4096
    classes: int = 48
    dimensions: int = 32
    key_dimensions: int = 8
    context: int = 24
    stride: int = 16
    windows_per_step: int = 128
    learning_rate: float = 0.03

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError(
                "The stride must be positive and no longer than the context"
            )

    @property
    def overlap(self) -> int:
        """The number of leading symbols used only as context; the previous window scores them."""
        return self.context - self.stride


class ContextWindows(NamedTuple):
    """Rows of `context + 1` symbols. The last `stride` are targets, masked by `scored`."""

    symbols: np.ndarray
    scored: np.ndarray
    texts: np.ndarray


def build_context_windows(
    symbols: np.ndarray, lengths: np.ndarray, settings: AttentionSettings
) -> ContextWindows:
    """Build overlapping windows in which each symbol and end of text is a target exactly once.

    `lengths` gives the number of symbols per text. Texts are padded with `BOUNDARY` on both sides.
    """
    stride = settings.stride
    left_padding = settings.overlap + 1
    window_counts = lengths // stride + 1
    starts = sizes_to_offsets(left_padding + window_counts * stride)
    padded = np.full(starts[-1], BOUNDARY, np.int32)
    padded[concat_ranges(starts[:-1] + left_padding, lengths)] = symbols
    text_ids = segment_ids(window_counts)
    offsets = stride * concat_ranges(0, window_counts)
    rows = sliding_window_view(padded, settings.context + 1)[starts[text_ids] + offsets]
    return ContextWindows(
        rows, np.arange(stride) <= (lengths[text_ids] - offsets)[:, None], text_ids
    )


class _AttentionOutput(NamedTuple):
    inputs: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _SoftmaxOutput(NamedTuple):
    """A softmax over `options` of a `layer`. `right` holds the labels' flat indices in `_odds`."""

    layer: str
    options: slice
    targets: slice
    right: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """The language model. Class `c` contains the symbols in `[bounds[c], bounds[c + 1])`."""

    settings: AttentionSettings
    bounds: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, settings: AttentionSettings
    ) -> "AttentionModel":
        """Initialise a model to the unigram distribution of `counts`, which must be positive."""
        mass = np.cumsum(np.sqrt(counts))
        starts = np.searchsorted(
            mass, np.linspace(0, mass[-1], settings.classes, endpoint=False)
        )
        bounds = np.append(np.unique(starts), len(counts))
        class_counts = np.add.reduceat(counts, bounds[:-1])
        rng = np.random.default_rng(0)
        dim = settings.dimensions
        weights = {
            "embeddings": rng.normal(0, 0.3, (len(counts), dim)),
            "query": rng.normal(0, 0.1, (dim, settings.key_dimensions)),
            "key": rng.normal(0, 0.1, (dim, settings.key_dimensions)),
            "value": rng.normal(0, dim**-0.5, (dim, dim)),
            "distance_bias": -0.5 * np.abs(np.arange(settings.context) - 1),
            "class": np.zeros((len(class_counts), dim)),
            "class_bias": np.log(class_counts / counts.sum()),
            "member": np.zeros((len(counts), dim)),
            "member_bias": np.log(counts / np.repeat(class_counts, np.diff(bounds))),
        }
        return cls(
            settings,
            bounds,
            {name: np.float32(array) for name, array in weights.items()},
        )

    def flat_weights(self) -> np.ndarray:
        """Return all weights as one flat array."""
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_flat_weights(self, flat: np.ndarray) -> "AttentionModel":
        """Return a model of the same shape with new weights, given in `flat_weights` layout."""
        sizes = [array.size for array in self.weights.values()]
        parts = zip(self.weights.items(), np.split(flat, np.cumsum(sizes)))
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in parts}
        )

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for unscored targets."""
        result = np.zeros(windows.scored.shape)
        for start in range(0, len(result), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            rows, softmaxes = self._choices(
                windows.symbols[batch], windows.scored[batch]
            )
            states = self._attend(windows.symbols[batch]).hidden.take(rows, axis=0)
            probabilities = np.ones(len(rows))
            for layer, options, targets, label_indices in softmaxes:
                exp_logits = self._odds(layer, options, states[targets])
                probabilities[targets] *= exp_logits.take(
                    label_indices
                ) / exp_logits.sum(axis=0)
            result[batch].put(rows, np.log(probabilities))
        return result

    def trained(
        self, windows: ContextWindows, learning_rate: float, batch_size: int, seed: int
    ) -> "AttentionModel":
        """Return a copy trained for one epoch with linear learning rate decay."""
        model = self.with_flat_weights(self.flat_weights())
        optimizer = Adam(model.weights, _LEARNING_RATE_MULTIPLIERS)
        order = np.random.default_rng(seed).permutation(len(windows.symbols))
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            gradients = model.gradients(windows.symbols[batch], windows.scored[batch])
            optimizer.step(gradients, learning_rate * (1 - start / len(order)))
        return model

    def gradients(self, symbols: np.ndarray, target_mask: np.ndarray) -> Weights:
        """Compute the gradients of the mean negative log-likelihood of the scored targets."""
        weights = self.weights
        overlap = self.settings.overlap
        inputs, queries, keys, attention, attended, hidden = self._attend(symbols)
        grads = {name: np.zeros_like(array) for name, array in weights.items()}
        rows, softmaxes = self._choices(symbols, target_mask)
        states = hidden.take(rows, axis=0)
        grad_states = np.zeros_like(states)
        for layer, options, targets, label_indices in softmaxes:
            error = self._odds(layer, options, states[targets])
            error *= 1 / len(rows) / error.sum(axis=0)
            error.reshape(-1)[label_indices] -= 1 / len(rows)
            grads[layer][options] = error @ states[targets]
            grads[f"{layer}_bias"][options] = error.sum(axis=1)
            grad_states[targets] += error.T @ weights[layer][options]

        # Reuse buffers, since allocating arrays of this size costs more than the arithmetic.
        grad_states *= np.subtract(1, np.square(states, out=states), out=states)
        hidden[~target_mask.ravel()], hidden[rows] = 0, grad_states
        grad_residual = hidden.reshape(attended.shape)
        grad_attended = _project(grad_residual, weights["value"].T)
        grad_logits = grad_attended @ inputs.mT
        grad_logits -= np.einsum("wqk,wqk->wq", grad_logits, attention)[:, :, None]
        grad_logits *= attention
        grad_queries = grad_logits @ keys
        grad_keys = grad_logits.mT @ queries
        grads["value"] = _sum_outer_products(attended, grad_residual)
        grads["query"] = _sum_outer_products(inputs[:, overlap:], grad_queries)
        grads["key"] = _sum_outer_products(inputs, grad_keys)
        grad_residual += _project(grad_queries, weights["query"].T)
        grad_inputs = attention.mT @ grad_attended
        grad_inputs += _project(grad_keys, weights["key"].T)
        grad_inputs[:, overlap:] += grad_residual
        np.add.at(grads["distance_bias"], self._distances(), grad_logits.sum(axis=0))
        grads["embeddings"] = sum_by_row(
            symbols[:, :-1], grad_inputs, len(weights["embeddings"])
        )
        return grads

    def _distances(self) -> np.ndarray:
        """Return each query position minus each key position; negative for future keys."""
        positions = np.arange(self.settings.context)
        return positions[self.settings.overlap :, None] - positions

    def _attend(self, symbols: np.ndarray) -> _AttentionOutput:
        weights = self.weights
        distances = self._distances()
        inputs = weights["embeddings"].take(symbols[:, :-1], axis=0)
        query_inputs = inputs[:, self.settings.overlap :]
        queries = _project(query_inputs, weights["query"])
        keys = _project(inputs, weights["key"])
        attention = _clipped_exp(queries @ keys.mT, weights["distance_bias"][distances])
        attention *= (distances >= 0).astype(attention.dtype)
        attention /= _project(
            attention, np.ones((self.settings.context, 1), attention.dtype)
        )
        attended = attention @ inputs
        hidden = _project(attended, weights["value"])
        hidden += query_inputs
        hidden = np.tanh(hidden, out=hidden).reshape(-1, self.settings.dimensions)
        return _AttentionOutput(inputs, queries, keys, attention, attended, hidden)

    def _choices(
        self, symbols: np.ndarray, target_mask: np.ndarray
    ) -> tuple[np.ndarray, list[_SoftmaxOutput]]:
        """Return the scored positions sorted by target class, and the softmaxes to evaluate."""
        rows = np.flatnonzero(target_mask)
        targets = symbols[:, -self.settings.stride :].ravel()[rows]
        classes = segment_ids(np.diff(self.bounds))[targets]
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        classes, sizes, positions = (
            classes[order],
            np.bincount(classes),
            np.arange(len(rows)),
        )
        offsets = sizes_to_offsets(sizes)
        label_indices = (
            (targets[order] - self.bounds[classes]) * sizes[classes]
            + positions
            - offsets[classes]
        )
        ranges = zip(pairwise(self.bounds.tolist()), pairwise(offsets.tolist()))
        return rows[order], [
            _SoftmaxOutput(
                "class", slice(None), slice(None), classes * len(rows) + positions
            ),
            *(
                _SoftmaxOutput(
                    "member",
                    slice(first, last),
                    slice(start, end),
                    label_indices[start:end],
                )
                for (first, last), (start, end) in ranges
                if start < end and last - first > 1
            ),
        ]

    def _odds(self, layer: str, options: slice, states: np.ndarray) -> np.ndarray:
        """Return unnormalised probabilities, with one row per option and one column per state."""
        bias = self.weights[f"{layer}_bias"][options, None]
        return _clipped_exp(self.weights[layer][options] @ states.T, bias)


def _clipped_exp(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits += bias
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `vectors @ matrix`. Window-sized products are fastest on a contiguous matrix."""
    return vectors @ np.ascontiguousarray(matrix)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of `left` and `right` over all positions and windows."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
