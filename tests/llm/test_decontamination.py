"""Test that decontamination flags only documents with exact or edited copies of benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus,
    random_text,
    table,
    random_words,
)
from tillstream.llm import queries, tables
from tillstream.llm.alignment import smith_waterman
from tillstream.llm.decontamination import (
    score_contamination,
    drop_contaminated,
    find_leaks,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def reference_smith_waterman(a, b):
    scores = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if x == y else -1)
            gap = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(0, diagonal, gap)
    return max(scores.values(), default=0)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    alignment = smith_waterman(np.array(item), np.array(passage))
    assert alignment.points == reference_smith_waterman(item, passage)
    assert alignment.points == reference_smith_waterman(
        item, passage[alignment.start : alignment.end]
    )


def test_scores_edited_copies_and_ignores_short_fragments(spark):
    item = random_words("item", 24)
    passages = [
        item,
        [f"{word.upper()}," for word in item],
        [f"other{n}" if n % 4 == 3 else word for n, word in enumerate(item)],
        [*item[:8], "an", "aside", *item[8:15], *item[16:]],
        item[:12],
        item[:11],
        item[::-1],
    ]
    texts = [
        f"{random_text(n, 10)} {' '.join(passage)} {random_text(-n, 500)}"
        for n, passage in enumerate(passages)
    ]
    result = collect_by_doc_id(
        score_contamination(
            make_corpus(spark, texts), make_benchmark(spark, [(7, " ".join(item))])
        )
    )
    assert [round(48 * result[n].score) for n in range(7)] == [48, 48, 31, 43, 24, 0, 0]
    assert [result[n].contaminated for n in range(7)] == [True] * 5 + [False] * 2
    assert (result[0].item_id, result[0].start_word, result[0].end_word) == (7, 10, 34)


def test_detects_widely_leaked_item_and_ignores_boilerplate(spark):
    phrase = "which of the following is true"
    items = [
        (1, f"{phrase} {random_text('one', 20)}"),
        (2, f"{phrase} {random_text('two', 20)}"),
    ]
    texts = [
        f"{random_text(n, 20)} {items[0][1] if n % 3 == 0 else phrase}"
        for n in range(600)
    ]
    leaks = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert sorted(row[:2] for row in leaks) == [(n, 1) for n in range(0, 600, 3)]


def test_detects_excerpts_of_long_item_regardless_of_frequency(spark):
    item = random_words("long", 400)
    edited = ["other" if n % 4 == 3 else word for n, word in enumerate(item[200:243])]
    passages = [item[50:75], edited, item[300:324]]
    texts = [f"{random_text(n, 10)} {' '.join(passages[n % 3])}" for n in range(90)]
    leaks = find_leaks(
        make_corpus(spark, texts), make_benchmark(spark, [(1, " ".join(item))])
    ).collect()
    alignment_scores = {row.doc_id: round(800 * row.score) for row in leaks}
    assert alignment_scores == {n: (50, 56)[n % 3] for n in range(90) if n % 3 < 2}


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    suffix = " ".join(random_words(8, 30_000)[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (9, suffix),
        (4, suffix.upper()),
        (None, random_text(5, 3)),
    ]
    result = score_contamination(odd_docs, make_benchmark(spark, items)).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    leaks = sorted(
        (r.doc_id, r.n_items, r.item_id, r.end_word) for r in result if r.contaminated
    )
    assert leaks == [(5, 1, None, 3), (5, 1, None, 3), (8, 1, 4, 30_000)]


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert score_contamination(
        no_docs, make_benchmark(spark, [(1, random_text(1, 20))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_query_flags_all_exact_copies_and_few_other_documents(spark, data_dir):
    items = [row.text for row in tables.read_benchmark(spark, data_dir).collect()]
    docs = tables.documents(spark, data_dir).collect()
    exact_ids = {doc.doc_id for doc in docs if any(item in doc.text for item in items)}
    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_contamination(spark, data_dir).filter("contaminated")
        )
    )
    assert (
        exact_ids
        and exact_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_ids)
    )
