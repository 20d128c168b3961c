"""A convolutional text classifier over hashed word embeddings, based on Kim (2014).

A word's vector is the sum of the embeddings of the word and its byte prefixes, so unseen forms of
a known stem are still represented. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    distinct,
    sizes_to_offsets,
    chunk_batches,
    concat_ranges,
)
from tillstream.llm.optimizer import Adam, Weights, sum_by_row
from tillstream.llm.words import Words, split_alphanumeric

_COMMON_WORD_DOC_FREQ = 200


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    hash_buckets: int = 1 << 15
    stem_bytes: tuple[int, ...] = (4, 5, 6)
    dimensions: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A trained classifier.

    `owners` stores the single hash assigned to each bucket. Other hashes map to the zero padding
    row after the buckets, so a hash collision never gives a benign word another word's embedding.
    """

    settings: CnnSettings
    owners: np.ndarray
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        input_ids, offsets = self.encode(texts)
        feature_maps = self._responses(self._embed(input_ids))
        pooled = np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T
        return self._output(np.maximum(pooled, 0))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of all words, and each text's offset into them.

        Texts are padded on both sides so that no filter spans two texts.
        """
        words = split_alphanumeric(texts)
        pad_id = self.settings.hash_buckets
        padding = max(self.settings.filter_widths)
        offsets = sizes_to_offsets(words.counts + 2 * padding)
        positions = concat_ranges(offsets[:-1] + padding, words.counts)
        input_ids = np.full(
            (1 + len(self.settings.stem_bytes), offsets[-1]), pad_id, np.int32
        )
        for i, hashes in enumerate(_word_hashes(words, self.settings)):
            buckets = _bucket(hashes, pad_id)
            input_ids[i, positions] = np.where(
                self.owners[buckets] == hashes, buckets, pad_id
            )
        return input_ids, offsets

    def gradients(
        self, input_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the mean log loss gradients. They flow only to words at each filter's argmax."""
        vectors = self._embed(input_ids)
        feature_maps = self._responses(vectors)
        argmax = np.array(
            [a + feature_maps[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        pooled = np.maximum(feature_maps[np.arange(len(feature_maps)), argmax], 0)
        grad_logits = ((self._output(pooled) - labels) / len(labels)).astype(
            vectors.dtype
        )
        grad_pooled = np.outer(grad_logits, self.weights["output"]) * (pooled > 0)
        mask = _filter_mask(self.settings)
        positions = np.minimum(
            argmax + np.arange(len(mask))[:, None, None], len(vectors) - 1
        )
        grad_vectors = grad_pooled[None, :, :, None] * self.weights["filters"][:, None]
        grad_lookups = np.broadcast_to(
            grad_vectors, (len(input_ids), *grad_vectors.shape)
        )
        grad_embeddings = sum_by_row(
            input_ids[:, positions], grad_lookups, len(self.weights["embeddings"])
        )
        grad_embeddings[-1] = 0
        return {
            "embeddings": grad_embeddings,
            "filters": np.einsum("tf,otfd->ofd", grad_pooled, vectors[positions])
            * mask[:, :, None],
            "filter_bias": grad_pooled.sum(axis=0),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _embed(self, input_ids: np.ndarray) -> np.ndarray:
        return sum(self.weights["embeddings"].take(ids, axis=0) for ids in input_ids)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output of each filter for the window starting at each word."""
        first, *rest = self.weights["filters"] * _filter_mask(self.settings)[:, :, None]
        feature_maps = first @ vectors.T + self.weights["filter_bias"][:, None]
        for offset, filters in enumerate(rest, 1):
            feature_maps[:, :-offset] += filters @ vectors[offset:].T
        return feature_maps

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        logits = (
            pooled.astype(float) @ self.weights["output"] + self.weights["output_bias"]
        )
        return np.exp(-np.logaddexp(0, -logits))


def train_cnn(examples: pa.Table, settings: CnnSettings = CnnSettings()) -> TextCnn:
    """Fit a classifier to a table of `text` and `label` (0 or 1).

    Unless both classes are present, the model always predicts the smoothed prior of label 1.
    """
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(settings.seed)
    model = _init_network(examples, settings, rng)
    if not 0 < labels.sum() < len(labels):
        model.weights["output"][:] = 0
        return model
    encoded_texts = []
    for chunk in chunk_batches(examples.to_batches()):
        input_ids, offsets = model.encode(chunk["text"])
        encoded_texts += np.split(input_ids, offsets[1:-1], axis=1)
    optimizer = Adam(model.weights)
    for step in range(settings.steps):
        batch_indices = rng.integers(len(encoded_texts), size=settings.texts_per_step)
        input_ids = [encoded_texts[i] for i in batch_indices]
        offsets = sizes_to_offsets([ids.shape[1] for ids in input_ids])
        gradients = model.gradients(
            np.hstack(input_ids), offsets, labels[batch_indices]
        )
        # Use plain SGD for embeddings: adaptive steps would overfit a rare word to a single text.
        model.weights["embeddings"] -= settings.embedding_rate * gradients.pop(
            "embeddings"
        )
        optimizer.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return model


def _init_network(
    examples: pa.Table, settings: CnnSettings, rng: np.random.Generator
) -> TextCnn:
    """Initialize a network with word log odds in the first embedding dimension.

    The first filter of each width starts out reading that dimension. Max pooling backpropagates to
    one position per text. With random initialization that is rarely an informative word, and the
    network would overfit. The other dimensions are therefore randomized only for frequent words,
    which lets the wider filters learn phrases made of them.
    """
    hashes, log_odds, doc_freq = _compute_log_odds(examples, settings)
    by_magnitude = np.argsort(-np.abs(log_odds), kind="stable")
    buckets = _bucket(hashes[by_magnitude], settings.hash_buckets)
    buckets, first_indices = np.unique(buckets, return_index=True)
    selected = by_magnitude[first_indices]
    owners = np.zeros(settings.hash_buckets, np.uint64)
    owners[buckets] = hashes[selected]
    embeddings = np.zeros((settings.hash_buckets + 1, settings.dimensions))
    init_scale = doc_freq[selected, None] / (
        doc_freq[selected, None] + _COMMON_WORD_DOC_FREQ
    )
    embeddings[buckets] = rng.normal(
        0, init_scale / 2, (len(selected), settings.dimensions)
    )
    embeddings[buckets, 0] = np.maximum(log_odds[selected], 0)
    mask = _filter_mask(settings)
    filters = rng.normal(0, 0.1, (*mask.shape, settings.dimensions)) * mask[:, :, None]
    filters[0, :: settings.filters_per_width, 0] = 1
    num_positives = int(examples["label"].to_numpy().sum())
    weights = {
        "embeddings": embeddings,
        "filters": filters,
        "filter_bias": np.zeros(mask.shape[1]),
        "output": np.full(mask.shape[1], 0.1),
        "output_bias": np.log(
            [(num_positives + 1) / (len(examples) - num_positives + 1)]
        ),
    }
    return TextCnn(
        settings, owners, {name: np.float32(array) for name, array in weights.items()}
    )


def _compute_log_odds(
    examples: pa.Table, settings: CnnSettings
) -> tuple[np.ndarray, ...]:
    """Return hashes with their smoothed log odds ratios and document frequencies.

    Only hashes that occur in at least three texts of the same class are included.
    """
    by_label = [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
    for chunk in chunk_batches(examples.to_batches()):
        words = split_alphanumeric(chunk["text"])
        hashes = np.stack(_word_hashes(words, settings))
        for label, (start, end) in zip(
            chunk["label"].to_pylist(), pairwise(words.offsets)
        ):
            by_label[label].append(distinct(hashes[:, start:end].ravel()))
    for label in (0, 1):
        by_label[label] = np.concatenate(by_label[label])
        by_label[label].sort()
    hashes = distinct(
        np.concatenate([distinct(arr[2:][arr[2:] == arr[:-2]]) for arr in by_label])
    )
    neg_freq, pos_freq = (
        arr.searchsorted(hashes, "right") - arr.searchsorted(hashes) for arr in by_label
    )
    pos_prior = (len(by_label[1]) + 1) / (len(by_label[0]) + len(by_label[1]) + 2)
    log_odds = np.log((pos_freq / pos_prior + 2) / (neg_freq / (1 - pos_prior) + 2))
    doc_freq = neg_freq + pos_freq
    return hashes, log_odds * doc_freq / (doc_freq + 5), doc_freq


def _word_hashes(words: Words, settings: CnnSettings) -> list[np.ndarray]:
    return [
        words.hashes(),
        *(words.prefix_hashes(size) for size in settings.stem_bytes),
    ]


def _bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _filter_mask(settings: CnnSettings) -> np.ndarray:
    """Return an (offset, filter) mask that is true where the offset is within the filter width."""
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    return np.arange(widths.max())[:, None] < widths
