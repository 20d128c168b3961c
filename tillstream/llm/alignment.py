"""Alignment algorithms for sequences of hashes."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class LocalAlignment(NamedTuple):
    """The score of the best local alignment and its span in the passage."""

    points: int
    start: int
    end: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Return the best local alignment. Its start is found by aligning backwards from its end."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return LocalAlignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the score matrix's first maximum, storing only one row."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # A running maximum handles horizontal gaps of any length.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = (int(row[column_index]), row_index, column_index)
    return best


def patience_diff(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Return the sorted (old, new) index pairs that a patience diff leaves unchanged.

    Common prefixes and suffixes are matched first. The longest common subsequence of values that
    occur once on each side provides anchors, and the ranges between them are aligned the same way.
    """
    matches = []
    pending_ranges = [(0, len(old), 0, len(new))]
    while pending_ranges:
        i, old_end, j, new_end = pending_ranges.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if i == old_end or j == new_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _positions_by_value(old, i, old_end),
                _positions_by_value(new, j, new_end),
            )
        )
        for old_index, new_index in anchors:
            pending_ranges.append((i, old_index, j, new_index))
            i, j = old_index + 1, new_index + 1
        if anchors:
            pending_ranges.append((i, old_end, j, new_end))
        matches += anchors
    return sorted(matches)


def _positions_by_value(
    values: Sequence[int], start: int, end: int
) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for index in range(start, end):
        positions[values[index]].append(index)
    return positions


def _find_anchors(
    old: dict[int, list[int]], new: dict[int, list[int]]
) -> list[tuple[int, int]]:
    """Pair the positions of values unique on both sides, or else of repeated values in order."""
    common = [
        (old[value], positions) for value, positions in new.items() if value in old
    ]
    unique = [(a[0], b[0]) for a, b in common if len(a) == len(b) == 1]
    return sorted(unique or (pair for a, b in common for pair in zip(a, b)))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of sorted pairs with increasing second index (patience sort)."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
