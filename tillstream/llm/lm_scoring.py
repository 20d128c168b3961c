"""Scoring texts with a causal self-attention model over subword ids.

Each text is split into words, ASCII-lowercased, tokenized with a published BPE vocabulary, and
terminated with an end-of-text token. The symbols, their classes and the output biases come from
exact counts over the full training set. The network is then trained on the same data, on the
executors, using parameter averaging.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    chunk_batches,
    concat_ranges,
)
from tillstream.llm.attention import (
    AttentionModel,
    AttentionSettings,
    ContextWindows,
    build_context_windows,
)
from tillstream.llm.frames import doc_id, broadcast_model, store, text_or_empty
from tillstream.llm.subwords import BpeVocabulary
from tillstream.llm.word_counts import FREQUENT_STATS_SCHEMA, FrequentWords, WordCounts
from tillstream.llm.words import split_on_whitespace
from tillstream.plans.parallel import shuffle_partition_count

# Weights are shuffled in parts, serialized as float32 bytes. A row per weight would cost far more.
_WEIGHT_PARTS = "part bigint, weights binary"
_WEIGHTS_PER_PART = 1024


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for splitting one epoch of gradient descent into shards and stages.

    Whole texts are hash-partitioned into shards of about `lesson_subwords` subwords. The model
    trains on the first shard alone, then on the rest in parallel in up to `stages` stages, with the
    weights averaged after each stage. These stages only refine the model, so their batch size is
    multiplied by `batch_growth`, as in Smith et al., "Don't Decay the Learning Rate, Increase the
    Batch Size".
    """

    lesson_subwords: int = 1_000_000
    stages: int = 3
    batch_growth: int = 4

    def __post_init__(self) -> None:
        if min(self.lesson_subwords, self.stages, self.batch_growth) < 1:
            raise ValueError("All numbers of a schedule must be positive")


class _WordEncoding(NamedTuple):
    subwords: np.ndarray
    counts: np.ndarray
    frequent_part: dict[str, np.ndarray]


@dataclass(frozen=True)
class _SymbolEncoder:
    """Encodes texts as the network's input symbols.

    Frequent words are tokenized in advance. Each frequent subword has its own symbol; all others
    share the last symbol and split its probability according to `log_shares`.
    """

    vocabulary: BpeVocabulary
    frequent: FrequentWords
    frequent_subwords: np.ndarray
    frequent_offsets: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    def spell(self, texts: pa.Array) -> _WordEncoding:
        words = split_on_whitespace(texts)
        hashes = words.hashes().view(np.int64)
        word_indices = self.frequent.places(hashes)
        starts = self.frequent_offsets[word_indices]
        sizes = self.frequent_offsets[word_indices + 1] - starts
        is_rare = word_indices < 0
        rare_subwords, sizes[is_rare] = self.vocabulary.split(words.strings(is_rare))
        offsets = sizes_to_offsets(sizes)
        subwords = self.frequent_subwords.take(
            concat_ranges(starts, sizes), mode="clip"
        )
        subwords[concat_ranges(offsets[:-1][is_rare], sizes[is_rare])] = rare_subwords
        counts = np.diff(offsets[words.offsets])
        return _WordEncoding(
            subwords, counts, self.frequent.tally(words, hashes, word_indices)
        )

    def windows(
        self, encoding: _WordEncoding, settings: AttentionSettings
    ) -> ContextWindows:
        return build_context_windows(
            self.symbols[encoding.subwords], encoding.counts, settings
        )


class LanguageModel:
    """A language model trained on `training_docs`. `vocabulary_path` is a file of BPE ranks.

    Duplicate rows are counted each time. Without training texts, all subwords are equally likely.
    """

    def __init__(
        self,
        training_docs: DataFrame,
        vocabulary_path: str | Path,
        settings: AttentionSettings = AttentionSettings(),
        schedule: TrainingSchedule = TrainingSchedule(),
        max_frequent_words: int = 1 << 19,
    ):
        self._spark = training_docs.sparkSession
        self._words = WordCounts(training_docs, max_frequent_words)
        vocabulary = broadcast_model(self._spark, BpeVocabulary(vocabulary_path))
        counts = _count_subwords(self._words, vocabulary)
        symbols, symbol_counts = _build_symbol_table(
            counts + 1, self._words.texts + 1, settings.symbols
        )
        log_shares = np.log((counts + 1) / symbol_counts[symbols])
        token_cache = _tokenize_frequent_words(self._words, vocabulary)
        self._alphabet = broadcast_model(
            self._spark,
            _SymbolEncoder(vocabulary.value, *token_cache, symbols, log_shares),
        )
        self._network = AttentionModel.from_counts(symbol_counts, settings)
        self._train(training_docs, int(counts.sum()) + self._words.texts, schedule)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the log10 probability of its text as `score`.

        `n_subwords` counts predicted tokens, including end-of-text, and `perplexity` is per
        subword. An empty or null text is scored on the end-of-text token alone. As a baseline,
        `n_tokens`, `n_known`, `train_tokens` and `base_score` describe the text under a word-level
        model with add-one smoothing.
        """
        scored = docs.select(doc_id(), text_or_empty()).mapInArrow(
            partial(
                _score_batches,
                self._alphabet,
                broadcast_model(self._spark, self._network),
            ),
            f"doc_id bigint, score double, n_subwords bigint, {FREQUENT_STATS_SCHEMA}",
        )
        return self._words.with_base_scores(scored).select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(self._words.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "n_subwords",
            F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
        )

    def _train(
        self, docs: DataFrame, num_subwords: int, schedule: TrainingSchedule
    ) -> None:
        num_shards = math.ceil(num_subwords / schedule.lesson_subwords)
        if not num_shards:
            return
        shard_id = F.pmod(
            F.xxhash64(doc_id(), text_or_empty()), F.lit(num_shards)
        ).cast("int")
        sharded_docs = docs.select(shard_id.alias("lesson"), text_or_empty())
        settings = self._network.settings
        stage_ends = np.unique(
            np.linspace(1, num_shards, schedule.stages + 1).astype(int)
        ).tolist()
        for stage, (start, end) in enumerate(pairwise([0, *stage_ends]), 1):
            learning_rate = settings.learning_rate / math.sqrt(stage)
            batch_size = settings.windows_per_step * (
                schedule.batch_growth if start else 1
            )
            train_shard = partial(
                _learn,
                self._alphabet,
                broadcast_model(self._spark, self._network),
                learning_rate,
                batch_size,
            )
            mean_weights = store(
                sharded_docs.filter(F.col("lesson").between(start, end - 1))
                .repartitionById(
                    min(end - start, shuffle_partition_count(self._spark)), "lesson"
                )
                .groupBy("lesson")
                .applyInArrow(lambda texts: train_shard(texts), _WEIGHT_PARTS)
                .groupBy("part")
                .applyInArrow(_average_weights, _WEIGHT_PARTS)
            ).toArrow()
            if len(mean_weights):
                weight_bytes = b"".join(
                    mean_weights.sort_by("part")["weights"].to_pylist()
                )
                self._network = self._network.with_flat_weights(
                    np.frombuffer(weight_bytes, np.float32)
                )


def _count_subwords(words: WordCounts, vocabulary: Broadcast) -> np.ndarray:
    """Count each subword across all training texts, tokenizing each distinct word only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            subwords, sizes = vocabulary.value.split(batch["word"])
            np.add.at(totals, subwords, np.repeat(batch["count"].to_numpy(), sizes))
        yield pa.record_batch(
            {"subword": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = words.table.mapInArrow(
        count_partition, "subword bigint, count bigint"
    )
    merged_counts = (
        partial_counts.groupBy("subword").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(len(vocabulary.value), np.int64)
    counts[merged_counts["subword"].to_numpy()] = merged_counts["count"].to_numpy()
    return counts


def _build_symbol_table(
    counts: np.ndarray, boundary_count: int, max_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's symbol and each symbol's count.

    Symbol 0 is the text boundary; the rest are assigned by descending frequency.
    """
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    symbols = np.minimum(ranks + 1, max_symbols - 1).astype(np.int32)
    return symbols, np.append(boundary_count, np.bincount(symbols, counts)[1:])


def _tokenize_frequent_words(
    words: WordCounts, vocabulary: Broadcast
) -> tuple[FrequentWords, np.ndarray, np.ndarray]:
    """Return the frequent words, their flattened subwords padded by one, and the word offsets."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subwords, sizes = vocabulary.value.split(batch["word"])
            subword_lists = to_list_array(subwords, sizes_to_offsets(sizes))
            yield batch.drop_columns("word").append_column("subwords", subword_lists)

    tokenized = words.frequent().mapInArrow(
        tokenize, "hash bigint, count bigint, subwords array<int>"
    )
    # Sort by frequency to improve cache locality for the most common lookups.
    columns = tokenized.toArrow().sort_by([("count", "descending")]).columns
    hashes, counts, subword_lists = (column.combine_chunks() for column in columns)
    return (
        FrequentWords(hashes.to_numpy(), counts.to_numpy()),
        np.append(subword_lists.flatten().to_numpy(), np.int32(0)),
        sizes_to_offsets(subword_lists.value_lengths().to_numpy()),
    )


def _learn(
    encoder: Broadcast,
    network: Broadcast,
    learning_rate: float,
    batch_size: int,
    lesson: pa.Table,
) -> pa.Table:
    """Train on one shard and return the weights. Sorting keeps task retries deterministic."""
    parts = [
        encoder.value.windows(
            encoder.value.spell(chunk["text"]), network.value.settings
        )
        for chunk in chunk_batches(lesson.sort_by("text").to_batches())
    ]
    windows = ContextWindows(*map(np.concatenate, zip(*parts)))
    seed = lesson["lesson"][0].as_py()
    weights = network.value.trained(
        windows, learning_rate, batch_size, seed
    ).flat_weights()
    parts = np.split(weights, range(_WEIGHTS_PER_PART, len(weights), _WEIGHTS_PER_PART))
    return pa.table(
        {"part": np.arange(len(parts)), "weights": [part.tobytes() for part in parts]}
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one part of the weights across shards in a single streaming pass."""
    total, num_shards = 0.0, 0
    for batch in batches:
        weights = np.frombuffer(b"".join(batch["weights"].to_pylist()), np.float32)
        total += weights.reshape(len(batch), -1).sum(axis=0, dtype=float)
        num_shards += len(batch)
    mean = (total / num_shards).astype(np.float32)
    yield pa.record_batch({"part": batch["part"][:1], "weights": [mean.tobytes()]})


def _score_batches(
    encoder: Broadcast, network: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        encoding = encoder.value.spell(chunk["text"])
        windows = encoder.value.windows(encoding, network.value.settings)
        log_probs = np.bincount(
            windows.texts, network.value.log_probabilities(windows).sum(axis=1)
        )
        log_shares = encoder.value.log_shares[encoding.subwords]
        log_probs += np.bincount(segment_ids(encoding.counts), log_shares, len(chunk))
        scores = {"score": log_probs / math.log(10), "n_subwords": encoding.counts + 1}
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **scores, **encoding.frequent_part}
        )
