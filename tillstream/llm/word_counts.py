"""Exact word counts for a training corpus, and unigram scores with add-one smoothing.

A bounded set of the most frequent words is broadcast. The rest are looked up with a join, and are
too rare to be hot keys. The combined result is exact for any vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, segment_ids, chunk_batches
from tillstream.llm.frames import store, text_or_empty
from tillstream.llm.words import Words, split_on_whitespace

FREQUENT_STATS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>"
)
_BYTES_PER_CHUNK = 8 << 20


@dataclass(frozen=True)
class FrequentWords:
    """Broadcast lookup table of frequent word hashes and their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the lookup table, or -1 if it is absent."""
        return self._index.get_indexer(hashes)

    def tally(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each text's frequent-word statistics and rare-word hashes (`FREQUENT_STATS_SCHEMA`)."""
        counts = words.counts
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        log_counts = np.bincount(
            segment_ids(counts), self._log_counts[indices], len(counts)
        )
        return {
            "n_tokens": counts + 1,
            "n_known": counts - np.diff(rare_offsets),
            "log_counts": log_counts.astype(float),
            "rare": to_list_array(hashes[rare_positions], rare_offsets),
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _log_counts(self) -> np.ndarray:
        return np.log10(np.append(self.counts, 0) + 1)


class WordCounts:
    """Word counts over all texts in `docs`. Each text also contributes one end-of-text token.

    `table` has one row per distinct `word`, with its 64-bit `hash` and its `count`.
    """

    def __init__(self, docs: DataFrame, max_frequent: int = 1 << 19):
        texts = docs.select(text_or_empty())
        self.table = store(
            texts.mapInArrow(_count_words, "hash bigint, word string, count bigint")
            .groupBy("hash", "word")
            .agg(F.sum("count").alias("count"))
        )
        self.texts = texts.count()
        self.tokens, self.distinct = self.texts, min(self.texts, 1)
        log2_bin = F.length(F.bin("count")).alias("octave")
        histogram = self.table.groupBy(log2_bin).agg(
            F.count("*"), F.sum("count"), F.min("count")
        )
        frequency_threshold = math.inf
        for _, n_words, n_tokens, min_count in sorted(
            histogram.collect(), reverse=True
        ):
            self.tokens, self.distinct = self.tokens + n_tokens, self.distinct + n_words
            if self.distinct <= max_frequent:
                frequency_threshold = min_count
        # Long words also go through the join, which bounds the broadcast size.
        self._is_frequent = (F.col("count") >= frequency_threshold) & (
            F.octet_length("word") <= 32
        )

    def frequent(self) -> DataFrame:
        """Return the rows of `table` eligible for broadcast, at most `max_frequent`."""
        return self.table.where(self._is_frequent)

    def with_base_scores(self, frequent_stats: DataFrame) -> DataFrame:
        """Replace the `FREQUENT_STATS_SCHEMA` columns with `n_tokens`, `n_known` and `base_score`.

        The score sums log10((c + 1) / (N + V + 1)) over a text's tokens, where c is the token's
        count, N is the total token count and V is the vocabulary size.
        """
        frequent_stats = store(
            frequent_stats.withColumn("row", F.monotonically_increasing_id())
        )
        rare_stats = (
            frequent_stats.select("row", F.explode("rare").alias("hash"))
            .join(self.table.where(~self._is_frequent), "hash")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_numerator = F.col("log_counts") + F.col("logs") + math.log10(self.texts + 1)
        log_denominator = F.col("n_tokens") * math.log10(
            self.tokens + self.distinct + 1
        )
        n_known = F.col("n_known") + F.col("known") + min(self.texts, 1)
        return (
            frequent_stats.join(rare_stats, "row", "left")
            .fillna({"known": 0, "logs": 0.0})
            .withColumns(
                {"n_known": n_known, "base_score": log_numerator - log_denominator}
            )
            .drop("row", "rare", "log_counts", "known", "logs")
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _BYTES_PER_CHUNK):
        words = split_on_whitespace(chunk["text"])
        codes, hashes = pd.factorize(words.hashes().view(np.int64))
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        yield pa.record_batch(
            {
                "hash": hashes,
                "word": words.strings(word_indices),
                "count": np.bincount(codes),
            }
        )
