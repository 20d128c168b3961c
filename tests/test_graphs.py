"""Tests comparing the iterative algorithms with dense linear algebra and brute-force references."""

import random
from collections import Counter
from itertools import groupby, pairwise, takewhile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, make_event, make_df
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from tillstream.operators import also_viewed, baskets
from tillstream.operators.also_viewed import also_viewed_products
from tillstream.operators.baskets import frequent_baskets
from tillstream.plans import fixed_point
from tillstream.plans.components import connected_components
from tillstream.plans.fixed_point import solve
from tillstream.queries import behaviour
from tillstream.queries.statements import statement
from tillstream.schema import EVENT_SCHEMA
from tillstream.sources.tables import shop_events


def write_events_table(folder, events):
    pq.write_table(
        make_arrow_table(events, EVENT_SCHEMA), folder / "shop_events.parquet"
    )
    return str(folder)


@pytest.fixture
def robot_dir(tmp_path):
    """Write events that stall naive iteration: a bot alternating between two products, and a crawler."""
    bot_events = [
        make_event(second=n, product_id="ab"[n % 2], user_session="robot")
        for n in range(40_000)
    ]
    user_events = [
        make_event(event_type, second, product_id=product, user_session=f"s{n}")
        for n in range(9)
        for second, (event_type, product) in enumerate(
            [("view", "c"), ("view", "ab"[n % 2]), ("cart", "c"), ("purchase", "c")][
                : 2 + n % 3
            ]
        )
    ]
    crawl_path = [*map(str, range(3000)), "c"]
    crawler_events = [
        make_event(second=n, product_id=p, user_session="crawler")
        for n, p in enumerate(crawl_path)
    ]
    return write_events_table(tmp_path, bot_events + crawler_events + user_events)


@pytest.fixture(params=["data_dir", "awkward_dir", "robot_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_sessions(folder):
    """Return each session's funnel events as an ordered list of (event_type, product_id)."""
    with connect_duckdb(folder) as connection:
        rows = connection.sql("""
            SELECT user_session, event_type, product_id,
                   list_position(['view', 'cart', 'purchase'], event_type) AS step
            FROM history
            WHERE user_session <> '' AND product_id <> '' AND ts NOT NULL AND step NOT NULL
            ORDER BY user_session, ts, step, product_id
            """).fetchall()
    return [
        [row[1:3] for row in session]
        for _, session in groupby(rows, lambda row: row[0])
    ]


def test_navigation_rank_matches_stationary_distribution(spark, folder):
    paths = [
        [p for event_type, p in steps if event_type == "view"]
        for steps in read_sessions(folder)
    ]
    index = {
        product: n for n, product in enumerate({p for path in paths for p in path})
    }
    size = len(index)
    transition_counts = np.zeros((size, size))
    for path in paths:
        for source, target in pairwise(path):
            transition_counts[index[source], index[target]] += source != target
    out_degree = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, transition_counts / np.maximum(out_degree, 1), 1 / size
    )
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    expected = zip(
        index,
        map(int, transition_counts.sum(axis=0)),
        map(int, out_degree[:, 0]),
        scores.tolist(),
    )
    assert_rows(
        behaviour.product_navigation_rank(spark, folder), expected, tolerance=1e-3
    )


def test_purchase_probability_matches_absorbing_markov_chain(spark, folder):
    transitions = Counter()
    for steps in read_sessions(folder):
        pre_purchase = list(takewhile(lambda step: step[0] != "purchase", steps))
        transitions.update(
            pairwise(
                [*pre_purchase, "bought" if len(pre_purchase) < len(steps) else "left"]
            )
        )
    index = {state: n for n, state in enumerate({source for source, _ in transitions})}
    size = len(index)
    transition_counts = np.zeros((size, size))
    purchases = np.zeros(size)
    visits = np.zeros(size)
    for (source, target), count in transitions.items():
        visits[index[source]] += count
        purchases[index[source]] += count * (target == "bought")
        if target in index:
            transition_counts[index[source], index[target]] += count
    probabilities = np.linalg.solve(np.diag(visits) - transition_counts, purchases)

    expected = [
        (*state, int(visits[n]), float(probabilities[n])) for state, n in index.items()
    ]
    assert_rows(
        behaviour.journey_purchase_probability(spark, folder), expected, tolerance=1e-3
    )


def test_solver_without_broadcasts(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.2) / 5
    nodes = make_df(
        spark, "node int, x double, x_base double", [(n, 0.0, 1.0) for n in range(30)]
    )
    edge_rows = [
        (int(s), int(t), float(weights[t, s])) for t, s in zip(*weights.nonzero())
    ]
    edges = make_df(spark, "source int, target int, weight double", edge_rows)
    result_df = solve(nodes, edges, ["x"], F.max("x_change") < 1e-5, broadcast_limit=0)
    expected = np.linalg.solve(np.eye(30) - weights, np.ones(30)).tolist()
    assert_rows(result_df.select("node", "x"), enumerate(expected), tolerance=1e-5)


def test_solver_converges_on_weakly_damped_cycle(spark):
    num_nodes, damping_factor = 9, 0.9999
    node_rows = [(n, 0.0, float(n == 0)) for n in range(num_nodes)]
    nodes = make_df(spark, "node int, x double, x_base double", node_rows)
    cycle = [(n, (n + 1) % num_nodes, damping_factor) for n in range(num_nodes)]
    cycle_with_self_loops = [
        (s, t, w / 2) for s, successor, w in cycle for t in (s, successor)
    ]
    edges = make_df(
        spark, "source int, target int, weight double", cycle_with_self_loops
    )
    result_df = solve(nodes, edges, ["x"], F.max("x_change") < 1e-7)
    assert result_df.agg(F.sum("x")).first()[0] == pytest.approx(
        1 / (1 - damping_factor), rel=1e-5
    )


def test_solver_propagates_values_through_long_chain(spark):
    nodes = make_df(
        spark, "node int, x double, x_base double", [(n, 0.0, 1.0) for n in range(36)]
    )
    chain = [(n, n + 1, 1.0) for n in range(35)]
    edges = make_df(spark, "source int, target int, weight double", chain)
    result_df = solve(nodes, edges, ["x"], F.max("x_change") < 1e-9)
    assert_rows(result_df.select("node", "x"), [(n, n + 1.0) for n in range(36)])


def test_solver_raises_when_not_converged(spark):
    nodes = make_df(spark, "node string, x double, x_base double", [("a", 0.0, 1.0)])
    edges = make_df(
        spark, "source string, target string, weight double", [("a", "a", 1.0)]
    )
    with pytest.raises(ArithmeticError):
        solve(nodes, edges, ["x"], F.max("x_change") < 1e-6, max_cycles=1)


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    expected = [(n, 0) for n in range(1, 500)] + [
        (n, 1000) for n in (*range(1001, 1100), 2000)
    ]
    assert_rows(
        connected_components(make_df(spark, "node int, parent int", edges)), expected
    )


def make_session_events(event_type, products_per_session):
    return [
        make_event(
            event_type, product_id=str(product), user_session=f"s{session_index}"
        )
        for session_index, products in enumerate(products_per_session)
        for product in products
    ]


@pytest.mark.parametrize("further", [0, 1100])
def test_also_viewed_is_exact_with_wide_sessions(spark, tmp_path, further):
    rng = random.Random(5)
    crawler_sessions = [
        range(120),
        range(120),
        range(40, 140),
        *(rng.sample(range(150), 45) for _ in "ab"),
    ]
    crawler_sessions += [rng.sample(range(100, 200), 17) for _ in range(further)]
    user_sessions = [rng.sample(range(0, 150, 2), rng.randint(1, 9)) for _ in range(60)]
    folder = write_events_table(
        tmp_path, make_session_events("view", crawler_sessions + user_sessions)
    )
    result_df = also_viewed_products(shop_events(spark, folder), tile_size=4)
    assert_matches_sql(result_df, statement("also_viewed_products"), folder)


def test_also_viewed_avoids_pair_explosion_on_full_catalogue_crawls(spark):
    crawler_events = spark.range(300_000).selectExpr(
        "'view' AS event_type",
        "string(id % 3) AS user_session",
        "string(id DIV 3) AS product_id",
    )
    result_df = also_viewed_products(crawler_events)
    assert result_df.groupBy("shared_sessions", "similarity").count().collect() == [
        (3, 1.0, 500_000)
    ]


def test_frequent_baskets_is_exact_with_large_baskets(spark, tmp_path):
    rng = random.Random(5)
    large_baskets = [range(60), range(5, 70), rng.sample(range(80), 7)]
    small_baskets = [rng.sample(range(0, 80, 4), rng.randint(1, 4)) for _ in range(50)]
    folder = write_events_table(
        tmp_path, make_session_events("cart", large_baskets + small_baskets)
    )
    result_df = frequent_baskets(shop_events(spark, folder), tile_size=3)
    assert_matches_sql(result_df, statement("frequent_baskets"), folder)


@pytest.fixture
def results_of(monkeypatch):
    """Spy on an internal function's return values so tests can measure intermediate result sizes."""

    def spy_on(module, name):
        original, results = getattr(module, name), []

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


def test_also_viewed_prunes_most_pairs_from_partially_overlapping_crawls(
    spark, tmp_path, results_of
):
    rng = random.Random(6)
    candidates = results_of(also_viewed, "_wide_companions")
    crawler_sessions = [rng.sample(range(400), 200) for _ in range(30)]
    folder = write_events_table(tmp_path, make_session_events("view", crawler_sessions))
    result_df = also_viewed_products(shop_events(spark, folder), tile_size=40)
    assert_matches_sql(result_df, statement("also_viewed_products"), folder)
    assert candidates[0].count() < 0.03 * 30 * 200 * 199


def test_bot_baskets_below_min_support_generate_no_candidate_pairs(
    spark, tmp_path, results_of
):
    candidates = results_of(baskets, "_candidates")
    basket_items = [*[range(100)] * 200, [1, 2], *([n] for n in range(100))]
    events = shop_events(
        spark, write_events_table(tmp_path, make_session_events("cart", basket_items))
    )
    result_df = frequent_baskets(events, min_baskets=201, tile_size=10)
    assert_rows(result_df.select("products", "baskets"), [(["1", "2"], 201)])
    assert [level.count() for level in candidates] == [1]


def test_solver_salts_skewed_source_node(spark, results_of):
    arrange_results = results_of(fixed_point, "_arrange")
    num_nodes = 40_000
    nodes = spark.range(num_nodes).selectExpr("id AS node", "0D AS x", "1D AS x_base")
    endpoint_exprs = [
        "explode(array(0, 1 + id % 50, 51 + id % 49)) AS source",
        "id AS target",
    ]
    edges = spark.range(100, num_nodes).selectExpr(*endpoint_exprs, "0.5D AS weight")
    result_df = solve(nodes, edges, ["x"], F.max("x_change") < 1e-9, broadcast_limit=0)
    assert dict(result_df.groupBy("x").count().collect()) == {
        1.0: 100,
        2.5: num_nodes - 100,
    }
    salted_edges, _ = arrange_results[0]
    assert (
        salted_edges.groupBy("source", "salt").count().agg(F.max("count")).first()[0]
        < num_nodes / 15
    )
