"""Detect exact and edited copies of benchmark items in training documents.

The items' word n-grams are used as seeds. Where two seeds of an item occur close together in a
document, the surrounding passage is aligned with the item using Smith-Waterman, unless it has too
few of the item's words to match. Word comparison ignores case and punctuation. The benchmark is
joined rather than collected to the driver, so it can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    LocalAlignment,
    smith_waterman,
)
from tillstream.llm.arrays import (
    to_hash_list_array,
    sizes_to_offsets,
    chunk_batches,
    to_numpy_rows,
)
from tillstream.llm.frames import (
    doc_key,
    semi_join_documents,
    store,
    text_or_empty,
    anti_join_documents,
)
from tillstream.llm.words import ngram_hashes, split_alphanumeric
from tillstream.plans.joins import skew_safe_join

_FILTER_BITS = 1 << 26
_DOC_KEY_SCHEMA = "key struct<doc_id: bigint, digest: bigint>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a passage to a benchmark item.

    Every n-gram of `seed_words` words is a seed regardless of its corpus frequency, so a
    document's matches do not depend on other documents.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A match
    must reach the fraction `min_score` of the item's maximum score. That threshold is capped at the
    score of `enough_words` words, with a floor of `min_words` words (or the whole item if shorter).
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 25

    def points_needed(self, item_length: Column) -> Column:
        """Return the minimum alignment score to match an item of `item_length` words."""
        required_words = F.least(self.min_score * item_length, F.lit(self.enough_words))
        return MATCH * F.greatest(
            required_words, F.least(item_length, F.lit(self.min_words))
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `item_id`, `score` (a fraction of
    the item's maximum score), the best span from `start_word` (zero-based) to `end_word`
    (exclusive), and the document's `key`. Ties go to the earliest span.

    Items with the same words are deduplicated, keeping the smallest ID. Items and documents that
    are null or shorter than a seed never match. Duplicate rows are reported once.
    """
    items = _prepare_benchmark_items(benchmark, rule)
    seeds = _explode_seed_ngrams(items)
    texts = docs.select(doc_key().alias("key"), "doc_id", text_or_empty())
    hits = store(
        texts.mapInArrow(
            partial(_find_ngrams, _build_ngram_filter(seeds), rule.seed_words),
            f"{_DOC_KEY_SCHEMA}, position bigint, ngram bigint",
        )
    )
    seed_matches = store(
        skew_safe_join(hits, seeds, "ngram")
        .groupBy("key", "item", "hits_needed")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        .filter(F.size("positions") >= F.col("hits_needed"))
    )
    points_needed = rule.points_needed(F.size("words")).alias("points_needed")
    candidate = F.struct("item", "words", "positions", "hits_needed", points_needed)
    candidates = (
        seed_matches.join(items, "item")
        .groupBy("key")
        .agg(F.collect_list(candidate).alias("leads"))
    )
    aligned = (
        semi_join_documents(texts, seed_matches)
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .mapInArrow(
            _align_candidates,
            f"{_DOC_KEY_SCHEMA}, item bigint, points bigint, start_word bigint, end_word bigint",
        )
    )
    score = F.col("points") / (MATCH * F.col("length"))
    return store(
        aligned.join(
            items.select("item", "item_id", F.size("words").alias("length")), "item"
        )
        .filter(F.col("points") >= rule.points_needed(F.col("length")))
        .select(
            "key.doc_id",
            "item_id",
            score.alias("score"),
            "start_word",
            "end_word",
            "key",
        )
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_items` and best match.

    The match columns are those of `find_leaks`; ties go to the smallest `item_id`. Uncontaminated
    documents have a score of 0 and a null `item_id`.
    """
    match = F.struct(
        (-F.col("score")).alias("lack"), "item_id", "start_word", "end_word"
    )
    leaks = find_leaks(docs, benchmark, rule).groupBy("key")
    leaks = leaks.agg(F.count("*").alias("n_items"), F.min(match).alias("best"))
    return (
        skew_safe_join(docs.select(doc_key().alias("key")), leaks, "key", "left")
        .withColumns(
            {"contaminated": F.col("best").isNotNull(), "score": -F.col("best.lack")}
        )
        .select("key.doc_id", "contaminated", "n_items", "score", "best.*")
        .drop("lack")
        .fillna({"n_items": 0, "score": 0.0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, rule))


def _prepare_benchmark_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return deduplicated items with hashed `words` and `ngrams` and the surrogate key `item`."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_alphanumeric(chunk["text"])
            items = np.split(words.hashes(), words.offsets[1:-1])
            ngrams = [ngram_hashes(item, rule.seed_words) for item in items]
            columns = [
                chunk["item_id"],
                to_hash_list_array(items),
                to_hash_list_array(ngrams),
            ]
            yield pa.record_batch(columns, names=["item_id", "words", "ngrams"])

    texts = benchmark.select("item_id", text_or_empty())
    schema = f"item_id {texts.dtypes[0][1]}, words array<bigint>, ngrams array<bigint>"
    return store(
        texts.mapInArrow(hash_words, schema)
        .groupBy("words", "ngrams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_ngram_filter(ngrams: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap to prefilter the join: few false positives, no false negatives."""
    bit_index = f"(ngram & {_FILTER_BITS - 1})"
    nonzero_blocks = (
        ngrams.groupBy(F.expr(f"{bit_index} div 64").alias("place"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap)


def _find_ngrams(
    bitmap: Broadcast, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = split_alphanumeric(chunk["text"])
        ngrams = ngram_hashes(words.hashes(), n).view(np.int64)
        bit_indices = ngrams & (_FILTER_BITS - 1)
        positions = np.flatnonzero(
            bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        within_text = positions + n <= words.offsets[rows + 1]
        positions = positions[within_text]
        rows = rows[within_text]
        columns = [
            chunk["key"].take(rows),
            positions - words.offsets[rows],
            ngrams[positions],
        ]
        yield pa.record_batch(columns, names=["key", "position", "ngram"])


def _explode_seed_ngrams(items: DataFrame) -> DataFrame:
    ngrams = F.array_distinct("ngrams")
    hits_needed = F.least(F.size(ngrams), F.lit(2)).alias("hits_needed")
    item_ngrams = items.select("item", hits_needed, ngrams.alias("ngrams"))
    return item_ngrams.select("item", "hits_needed", F.explode("ngrams").alias("ngram"))


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = split_alphanumeric(chunk["text"])
        texts = np.split(words.hashes().view(np.int64), words.offsets[1:-1])
        candidates, rows = (
            chunk["leads"].flatten(),
            chunk["leads"].value_parent_indices(),
        )
        alignments = map(
            _find_best_alignment,
            (texts[row] for row in rows.to_pylist()),
            to_numpy_rows(candidates.field("words")),
            to_numpy_rows(candidates.field("positions")),
            candidates.field("hits_needed").to_pylist(),
            candidates.field("points_needed").to_pylist(),
        )
        columns = [
            chunk["key"].take(rows),
            candidates.field("item"),
            *map(list, zip(*alignments)),
        ]
        yield pa.record_batch(
            columns, names=["key", "item", "points", "start_word", "end_word"]
        )


def _find_best_alignment(
    text: np.ndarray,
    item: np.ndarray,
    positions: np.ndarray,
    hits_needed: int,
    points_needed: float,
) -> LocalAlignment:
    """Return the best alignment around any seed cluster, within the margin gap penalties allow."""
    margin = (MATCH + 1) * len(item)
    best = LocalAlignment(0, 0, 0)
    for cluster in np.split(positions, 1 + np.flatnonzero(np.diff(positions) > margin)):
        start = max(int(cluster[0]) - margin, 0)
        passage = text[start : cluster[-1] + margin]
        if (
            len(cluster) >= hits_needed
            and _score_upper_bound(item, passage) >= points_needed
        ):
            alignment = smith_waterman(item, passage)
            if alignment.points > best.points:
                best = LocalAlignment(
                    alignment.points, start + alignment.start, start + alignment.end
                )
    return best


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score, ignoring word order."""
    prefix_sums = sizes_to_offsets(
        np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
