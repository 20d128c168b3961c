"""Test that multi-index search meets its recall targets and scores and ranks results exactly."""

import math

import numpy as np
import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tillstream.llm import queries, tables
from tillstream.llm.multi_index import IndexSettings, MultiIndex
from tillstream.llm.quantizer import Quantizer


def make_embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (
            (-math.fsum(vectors[query_id] * vec), vec_id)
            for vec_id, vec in vectors.items()
        )
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        for rank, (neg_score, vec_id) in enumerate(top_k, 1):
            yield query_id, rank, vec_id, pytest.approx(-neg_score, rel=1e-12)


def recall(actual, expected):
    expected = {(row[0], row[2]) for row in expected}
    return len({(row.query_id, row.vec_id) for row in actual} & expected) / len(
        expected
    )


def test_traverse_visits_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    quantizer = Quantizer.fit(rng.normal(size=(200, 7)), 6)
    query = rng.normal(size=7)
    distances = -np.add.outer(quantizer.first @ query[:4], quantizer.second @ query[4:])
    assert list(quantizer.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_full_budget_search_is_exact_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 9)) * rng.uniform(0.2, 3, (900, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points))
    df = make_embeddings(spark, [(n, point.tolist()) for n, point in vectors.items()])
    result_df = MultiIndex(df, IndexSettings(block_size=100)).search(df, 5, budget=900)
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(900), 5)
    )


def test_small_budget_meets_recall_target_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[np.arange(4000) % 40] + rng.normal(
        0, 0.2, (4000, 16)
    )
    vectors = dict(enumerate(points))
    df = make_embeddings(spark, [(n, point.tolist()) for n, point in vectors.items()])
    actual = MultiIndex(df).search(df.filter("vec_id < 40"), 10, budget=400).collect()
    assert recall(actual, brute_force_top_k(vectors, range(40), 10)) >= 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings(spark, [*rows, *enumerate(invalid, 10)])
    )
    index = MultiIndex(df)
    vectors = {n: np.array(vector) for n, vector in rows[:-1]}
    assert sorted(index.search(df, 20).collect()) == list(
        brute_force_top_k(vectors, [1, 2, 3], 20)
    )
    assert index.search(df.filter("vec_id >= 10"), 20).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_neighbours(spark, rows):
    result_df = MultiIndex(make_embeddings(spark, rows)).search(
        make_embeddings(spark, rows), 3
    )
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_query_meets_recall_target(spark, large_data_dir):
    rows = tables.read_embeddings(spark, large_data_dir).collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = list(brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20))
    actual = queries.nearest_neighbours(spark, large_data_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.93
