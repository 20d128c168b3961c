"""Line-level deduplication: removing blocks of lines that appear in an earlier document.

Documents that share a passage are aligned with patience diff. Moved or repeated passages that the
diff misses are aligned in a second pass, and all common blocks are removed from the later document.
Documents are ordered by id, nulls first. Lines are trimmed and compared by hash. Blank lines are
not compared and do not split a block; they are removed only when they fall inside a removed block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.alignment import patience_diff
from tillstream.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    to_numpy_rows,
    splitmix64,
)
from tillstream.llm.frames import doc_key, unique_column_name, store, text_or_empty
from tillstream.plans.joins import skew_safe_join

_WHITE_SPACE = " \t\r\x0b\x0c"
_DOC_KEY_SCHEMA = "key struct<doc_id: bigint, digest: bigint>"


def find_repeated_blocks(
    docs: DataFrame, rare_count: int = 64, min_chars: int = 20
) -> DataFrame:
    """Return duplicate blocks: `doc_id`, `earlier_id`, 0-based `first_line` and `last_line`, `key`.

    A block is a run of lines that also appears in an earlier document. It qualifies if it has at
    least `min_chars` characters or is the whole document. The returned blocks may overlap, and
    together they cover every qualifying block. Lines repeated only within one document, or only
    across its duplicate rows, produce no block.

    A shared passage pairs a document with the first document that contains it. A passage that
    occurs at most `rare_count` times also pairs it with the previous occurrence, which tracks a
    text across revisions. This reports more sources but never changes which lines are covered.
    """
    lines = store(
        docs.select(doc_key().alias("key"), _non_blank_lines().alias("lines"))
        .dropDuplicates(["key"])
        .select("key", "lines.hash", "lines.number", "lines.chars")
    )
    earlier_lines = lines.select(
        F.col("key").alias("earlier"), F.col("hash").alias("earlier_hash")
    )
    # An early document can be a hot key, so join its lines last to avoid shuffling them per pair.
    pairs = store(_find_candidate_pairs(lines, rare_count, min_chars))
    pairs = pairs.join(lines, "key").join(earlier_lines, "earlier")
    blocks = pairs.mapInArrow(
        partial(_align_candidates, min_chars),
        f"{_DOC_KEY_SCHEMA}, earlier_id bigint, first_line int, last_line int",
    )
    return blocks.select("key.doc_id", "earlier_id", "first_line", "last_line", "key")


def drop_repeated_lines(
    docs: DataFrame, rare_count: int = 64, min_chars: int = 20
) -> DataFrame:
    """Remove duplicate blocks from each row's `text`, and add `n_lines` and `removed_lines`.

    Blocks come from `find_repeated_blocks`. Text with nothing to remove is unchanged, including
    null. A fully duplicated text becomes empty; no rows are dropped.
    """
    removals_col = unique_column_name(docs, "deleted")
    lines_col = unique_column_name(docs, "lines")
    removals = store(
        find_repeated_blocks(docs, rare_count, min_chars)
        .select("key", F.explode(F.sequence("first_line", "last_line")).alias("line"))
        .groupBy("key")
        .agg(F.collect_set("line").alias("lines"))
        .select(F.struct("key", "lines").alias(removals_col))
    )
    removed_indices = F.col(removals_col).lines
    line_count = F.size(lines_col)
    retained_indices = F.array_except(
        F.sequence(F.lit(0), line_count - 1), removed_indices
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(deduped_text),
        "n_lines": F.when(text_or_empty() == "", 0).otherwise(line_count),
        "removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)),
    }
    return (
        docs.join(removals, doc_key() == F.col(removals_col).key, "left")
        .withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(removals_col, lines_col)
    )


def _non_blank_lines() -> Column:
    """Return the `hash`, `number` and length in `chars` of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        fields = {
            "hash": F.xxhash64(line),
            "number": line_number,
            "chars": F.length(line),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    lines = F.split(text_or_empty(), "\n")
    trimmed = F.transform(lines, lambda line: F.trim(line, F.lit(_WHITE_SPACE)))
    return F.filter(F.transform(trimmed, to_line_struct), lambda line: line.chars > 0)


def _find_candidate_pairs(
    lines: DataFrame, rare_count: int, min_chars: int
) -> DataFrame:
    """Return the document pairs to align, as `key` and `earlier`.

    `leads` is a flat array of alignment seeds, with three values per shared passage: its start, its
    end, and its start in the earlier document.
    """
    passages = lines.select("key", "hash", "chars").mapInArrow(
        partial(_extract_passages, min_chars),
        f"{_DOC_KEY_SCHEMA}, passage bigint, start bigint, end bigint, counts boolean",
    )
    location = F.struct("key", "start")
    passage_stats = passages.groupBy("passage").agg(
        F.count("*").alias("copies"), F.min(location).alias("source")
    )
    shared_passages = store(
        skew_safe_join(
            passages.filter("counts"), passage_stats.filter("copies > 1"), "passage"
        )
    )
    prev_location = F.lag(location).over(
        Window.partitionBy("passage").orderBy("key", "start")
    )
    revisions = shared_passages.filter(F.col("copies") <= rare_count).withColumn(
        "source", prev_location
    )
    seeds = F.sort_array(F.collect_set(F.array("start", "end", "source.start")))
    return (
        shared_passages.union(revisions)
        .filter("source.key < key")
        .groupBy("key", F.col("source.key").alias("earlier"))
        .agg(F.flatten(seeds).alias("leads"))
    )


def _extract_passages(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every run of lines with under `min_chars` characters between its first and last line.

    In a qualifying block, every line and every adjacent pair of lines lies in such a passage that
    also qualifies (flagged by `counts`). Longer runs therefore need no comparison, and long lines
    start only two passages each.
    """
    for batch in batches:
        hashes = batch["hash"].flatten().to_numpy().view(np.uint64)
        char_offsets = sizes_to_offsets(batch["chars"].flatten().to_numpy())
        sizes = batch["hash"].value_lengths().to_numpy()
        offsets = sizes_to_offsets(sizes)
        line_to_row = segment_ids(sizes)
        starts, digests = np.arange(len(hashes)), hashes
        ends = starts + 1
        while len(starts):
            rows = line_to_row[starts]
            qualifies = (char_offsets[ends] - char_offsets[starts] >= min_chars) | (
                ends - starts == sizes[rows]
            )
            bounds = starts - offsets[rows], ends - offsets[rows]
            yield pa.record_batch(
                [batch["key"].take(rows), digests.view(np.int64), *bounds, qualifies],
                names=["key", "passage", "start", "end", "counts"],
            )
            inner_chars = char_offsets[ends] - char_offsets[starts + 1]
            can_extend = (ends < offsets[rows + 1]) & (inner_chars < max(min_chars, 1))
            digests = splitmix64(digests[can_extend]) + hashes[ends[can_extend]]
            starts = starts[can_extend]
            ends = ends[can_extend] + 1


def _align_candidates(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = "earlier_hash", "hash", "number", "chars", "leads"
    for batch in batches:
        columns = (to_numpy_rows(batch[name]) for name in column_names)
        blocks = [
            (row, line_numbers[start], line_numbers[end - 1])
            for row, (old, new, line_numbers, line_lengths, seeds) in enumerate(
                zip(*columns)
            )
            for start, end in _find_removable_blocks(
                old, new, line_lengths, seeds, min_chars
            )
        ]
        rows, first_lines, last_lines = np.array(blocks, np.int32).reshape(-1, 3).T
        yield pa.record_batch(
            [
                batch["key"].take(rows),
                batch["earlier"].field("doc_id").take(rows),
                first_lines,
                last_lines,
            ],
            names=["key", "earlier_id", "first_line", "last_line"],
        )


def _find_removable_blocks(
    old: np.ndarray,
    new: np.ndarray,
    line_lengths: np.ndarray,
    seeds: np.ndarray,
    min_chars: int,
) -> Iterator[tuple[int, int]]:
    """Yield ranges of `new` to remove: diff blocks, then extensions of seeds not yet in a range."""
    covered_until = np.zeros(len(new), np.int64)
    for start, end in _find_common_blocks(old, new):
        if end - start == len(new) or line_lengths[start:end].sum() >= min_chars:
            covered_until[start:end] = end
            yield start, end
    for start, end, old_start in seeds.reshape(-1, 3).tolist():
        if covered_until[start] < end:
            shift = old_start - start
            while (
                end < min(len(new), len(old) - shift) and new[end] == old[end + shift]
            ):
                end += 1
            covered_until[start:end] = np.maximum(covered_until[start:end], end)
            yield start, end


def _find_common_blocks(old: np.ndarray, new: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ranges of `new` whose matched lines are contiguous in both documents."""
    matches = patience_diff(old.tolist(), new.tolist())
    keyed_matches = ((i - index, j - index, j) for index, (i, j) in enumerate(matches))
    for _, block in groupby(keyed_matches, key=lambda match: match[:2]):
        positions = [match[2] for match in block]
        yield positions[0], positions[-1] + 1
