"""Test that the Jaccard join returns exactly the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    split_words,
    random_words,
)
from tillstream.llm import frames, queries, statements
from tillstream.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tillstream.llm.jaccard_screen import screen_candidates
from tillstream.llm.parity_sketch import (
    COARSE,
    FINE,
    SimilaritySettings,
    occupied_cell_keys,
    parity_bits,
)


def brute_force_jaccard_join(texts, similarity):
    """Return the shingle sets, similar pairs and smallest id in each text's connected component."""
    n = similarity.shingle_words
    shingle_sets = [
        frozenset(
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, min(len(words), 1)))
        )
        for words in map(split_words, texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    component_ids = list(range(len(texts)))
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return shingle_sets, edges, component_ids


def make_near_duplicate_texts(seed):
    """Generate texts near the similarity threshold and the size band boundaries."""
    rng, texts = random.Random(seed), []
    for length in (1, 4, 5, 7, 8, 20, 55, 68, 80, 200, 260, 330):
        variants = [random_words(f"{seed} {length}", length)]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            span = rng.randint(0, length // 4 + 1)
            inserted_words = random_words(rng.random(), rng.randint(0, span))
            words[start : start + rng.choice([0, span])] = inserted_words
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("aB", k=rng.randint(5, 70))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "resolution"),
    [
        (SimilaritySettings(), FINE),
        (SimilaritySettings(shingle_words=2, percent=60), COARSE),
    ],
)
def test_components_and_pairs_match_brute_force(
    spark, monkeypatch, similarity, resolution
):
    monkeypatch.setattr("tillstream.llm.jaccard_join.FINE", resolution)
    texts = make_near_duplicate_texts(similarity.percent)
    shingle_sets, edges, component_ids = brute_force_jaccard_join(texts, similarity)
    join = JaccardJoin(make_corpus(spark, texts), similarity)
    result = sorted(
        join.components().select("doc_id", "n_shingles", "component_id").collect()
    )
    assert result == [
        (n, len(shingle_sets[n]), component_ids[n]) for n in range(len(texts))
    ]
    class_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert [row.class_id for row in sorted(join.membership().collect())] == class_ids
    expected = {
        tuple(sorted((class_ids[i], class_ids[j])))
        for i, j in edges
        if shingle_sets[i] != shingle_sets[j]
    }
    assert sorted(row[:2] for row in join.pairs().collect()) == sorted(expected)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = [
        "a b c d e f g",
        "A b\tc d\ne f g h",
        "p q r s t u",
        "p q r s t u v",
        "É",
        "é",
    ]
    result = sorted(JaccardJoin(make_corpus(spark, texts)).components().collect())
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 5]


def test_sketches_never_overestimate_set_difference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        all_hashes = np.sort(rng.integers(2**64, size=60, dtype=np.uint64))
        a, b = all_hashes[rng.random(60) < 0.9], all_hashes[rng.random(60) < 0.9]
        symmetric_diff_size = len(np.setxor1d(a, b))
        assert (
            np.bitwise_count(parity_bits(a, 3) ^ parity_bits(b, 3)).sum()
            <= symmetric_diff_size
        )
        for resolution in (COARSE, FINE):
            cells = [occupied_cell_keys(hashes, 3, resolution) for hashes in (a, b)]
            assert len(np.setdiff1d(*cells)) <= symmetric_diff_size
            collisions = len(a) + len(b) - sum(map(len, cells))
            assert len(np.setdiff1d(*cells)) - collisions <= len(np.setdiff1d(a, b))


def test_screening_excludes_documents_sharing_only_a_common_line(spark):
    texts = [f"{random_text('line', 15)}\n{random_text(n, 100)}" for n in range(200)]
    assert (
        screen_candidates(make_corpus(spark, texts), SimilaritySettings())
        .filter("fingerprint is not null")
        .isEmpty()
    )


def test_comparisons_stay_linear_with_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def verified_spy(self, candidates):
        pair_counts.append(candidates.select("a.set_id", "b.set_id").distinct().count())
        return original_verified(self, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    base = random_words("base", 150)
    near_duplicates = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1000)
    ]
    unrelated = [
        f"{random_text('passage', 100)} {random_text(n, 30)}" for n in range(1000)
    ]
    result = (
        JaccardJoin(make_corpus(spark, near_duplicates + unrelated))
        .components()
        .collect()
    )
    assert all(
        row.component_id == (0 if row.doc_id < 1000 else row.doc_id) for row in result
    )
    assert sum(pair_counts) < 10 * len(result)


def test_handles_edge_case_rows(odd_docs):
    result = JaccardJoin(odd_docs).components().collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(row.component_id == row.doc_id for row in result)
    shingle_counts = {row.doc_id: row.n_shingles for row in result}
    assert shingle_counts == {
        1: 0,
        2: 0,
        3: 0,
        4: 1,
        5: 26,
        6: 26,
        None: 26,
        8: 29_996,
        9: 1,
    }


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = random_text(0, 60)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, text + " more"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 7]


def test_handles_empty_corpus(no_docs):
    join = JaccardJoin(no_docs)
    assert join.components().isEmpty() and join.pairs().isEmpty()


def test_query_matches_reference_sql(spark, data_dir, sql):
    result = queries.near_duplicate_components(spark, data_dir).collect()
    assert sorted(result) == sorted(sql(statements.NEAR_DUPLICATE_COMPONENTS))
