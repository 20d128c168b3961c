"""Test that line deduplication removes only repeated blocks, and only from later documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus,
    random_text,
)
from tillstream.llm import queries, tables
from tillstream.llm.alignment import patience_diff
from tillstream.llm.line_dedup import drop_repeated_lines, find_repeated_blocks

SEQUENCES = st.lists(st.integers(0, 6), max_size=16)
A, B, C, D, E = (random_text(name, 6) for name in "ABCDE")


def lcs_length(old, new):
    row = [0] * (len(new) + 1)
    for old_value in old:
        prev_row, row = row, [0]
        for j, new_value in enumerate(new):
            row.append(
                prev_row[j] + 1
                if old_value == new_value
                else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def run_line_dedup(spark, *documents, **options):
    docs = make_corpus(spark, ["\n".join(lines) for lines in documents])
    return [
        row.text.split("\n")
        for row in sorted(drop_repeated_lines(docs, **options).collect())
    ]


def brute_force_line_dedup(documents, min_chars=20):
    seen, results = set(), []
    for lines in documents:
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        doc_blocks, removed = set(), set()
        for start, end in combinations(range(len(non_blank) + 1), 2):
            line_numbers, block = zip(*non_blank[start:end])
            doc_blocks.add(block)
            if block in seen and (
                len(block) == len(non_blank) or sum(map(len, block)) >= min_chars
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        seen |= doc_blocks
        results.append(
            [line for line_no, line in enumerate(lines) if line_no not in removed]
            or [""]
        )
    return results


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_diff_returns_common_subsequence(old, new):
    matches = patience_diff(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert bool(matches) == bool(set(old) & set(new))


def test_patience_diff_returns_lcs_when_values_are_unique():
    rng = random.Random(0)
    for _ in range(200):
        old = rng.sample(range(20), 12)
        new = rng.sample(range(20), 12)
        assert len(patience_diff(old, new)) == lcs_length(old, new)


def test_patience_diff_anchors_on_unique_lines_first():
    assert patience_diff([1, 0, 0, 0], [0, 0, 0, 1]) == [(0, 3)]


def test_removes_blocks_from_later_document_only(spark):
    result = run_line_dedup(
        spark, [A, B, "}", C], [D, f"  {B}\r", "", "}", "", E, E], ["}", "x"], [A, B]
    )
    assert result == [[A, B, "}", C], [D, "", E, E], ["}", "x"], [""]]


def test_removes_reordered_and_duplicated_lines(spark):
    assert run_line_dedup(spark, [A, B, C], [C, A, B], [A, D, A])[1:] == [[""], [D]]


def test_rare_line_also_matches_most_recent_document(spark):
    documents = [A], [A, "ok"], [D, A, "ok"]
    assert run_line_dedup(spark, ["ok"], *documents)[3] == [D]
    assert run_line_dedup(spark, ["ok"], *documents, rare_count=2)[3] == [D]
    blocks = find_repeated_blocks(make_corpus(spark, [A, A, A])).collect()
    assert sorted(row[:2] for row in blocks) == [(1, 0), (2, 0), (2, 1)]


@pytest.mark.parametrize(
    "rare_count, min_chars", [(0, 20), (3, 20), (10**6, 20), (64, 70)]
)
def test_removes_all_repeated_blocks_regardless_of_rare_count(
    spark, rare_count, min_chars
):
    rng = random.Random(0)
    lines = [A, B, C, D, E, "", " ", "}", "ok", "else:", "return x", "a short line"]
    documents = [rng.choices(lines, k=rng.randint(1, 12)) for _ in range(300)]
    result = run_line_dedup(
        spark, *documents, rare_count=rare_count, min_chars=min_chars
    )
    assert result == brute_force_line_dedup(documents, min_chars)


def test_frequent_lines_produce_one_pair_per_document(spark):
    docs = make_corpus(spark, [f"{random_text(n, 9)}\n{A}\n{B}" for n in range(500)])
    blocks = sorted(row[:4] for row in find_repeated_blocks(docs).collect())
    assert blocks == [(n, 0, 1, 2) for n in range(1, 500)]


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    result = drop_repeated_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_lines", "removed_lines"]
    assert sorted((row[:4] for row in result.collect()), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    assert drop_repeated_lines(no_docs).isEmpty()


def test_query_keeps_first_occurrences_and_removes_duplicates(spark, data_dir):
    result = collect_by_doc_id(queries.deduplicated_lines(spark, data_dir))
    seen = set()
    duplicates_before = 0
    duplicates_after = 0
    for doc in sorted(tables.documents(spark, data_dir).collect()):
        before, after = (
            text.split("\n") for text in (doc.text, result[doc.doc_id].text)
        )
        unseen_lines = [
            line for line in before if line.strip() and line.strip() not in seen
        ]
        assert unseen_lines == [
            line for line in after if line.strip() and line.strip() not in seen
        ]
        duplicates_before += len({line for line in before if len(line) >= 20} & seen)
        duplicates_after += len({line for line in after if len(line) >= 20} & seen)
        seen.update(line.strip() for line in before)
    assert duplicates_before > 500 and duplicates_after == 0
