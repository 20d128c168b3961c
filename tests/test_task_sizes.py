"""Test on synthetic events that partition and shuffle sizes stay bounded and results stay exact."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, make_event, make_events_df
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tillstream.jobs import archive
from tillstream.jobs.layered_funnel import LayeredFunnel
from tillstream.jobs.live_recommendations import refresh_recommendations
from tillstream.models.recommendations import get_user_products
from tillstream.operators import cleaning, funnel, graphs
from tillstream.plans import fixed_point, slices
from tillstream.queries.statements import load_sql_statements
from tillstream.sources.files import save_table

TASK_ROWS = 200


@pytest.fixture
def small_tasks(monkeypatch, setting):
    setting("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(slices, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def events(spark, tmp_path):
    """Write one file with 600 events recorded twice each and one bot event repeated 300 times."""
    event_types = ["view", "view", "cart", "view", "purchase", "view", "cart"]
    user_events = [
        make_event(
            event_types[n % 7],
            n // 2 * 1000,
            product_id=str(n % 23),
            brand=["acme", "", None][n % 3],
            user_id=f"u{n // 5}",
            user_session=f"s{n // 5}",
        )
        for n in range(600)
    ]
    bot_events = [make_event(user_id="robot", user_session="robot")] * 300
    return save_table(
        make_events_df(spark, user_events * 2 + bot_events).coalesce(1),
        str(tmp_path),
        "events",
    )


@pytest.fixture
def inputs_of(monkeypatch):
    """Spy on an internal function, recording the first argument of each call."""

    def spy_on(module, name):
        original, inputs = getattr(module, name), []

        def wrapper(first_arg, *args, **kwargs):
            inputs.append(first_arg)
            return original(first_arg, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return inputs

    return spy_on


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def test_only_skewed_sessions_are_split_by_hour(events, request, inputs_of):
    def summarize_transitions():
        out_edges = F.when(
            ~F.col("source").eqNullSafe(F.col("target")), F.struct("target", "count")
        )
        per_state = graphs._journey_transitions(events).groupBy("source", "bought")
        return per_state.agg(F.sum("visits"), F.sort_array(F.collect_list(out_edges)))

    expected = collect_rows(summarize_transitions())
    request.getfixturevalue("small_tasks")
    hourly_inputs = inputs_of(graphs, "with_next")
    assert_rows(summarize_transitions(), expected)
    assert_rows(hourly_inputs[0].select("user_session", "count"), [("robot", 300)])


def test_solver_sweep_shuffles_only_latest_iterate(spark, inputs_of):
    sweep_inputs = inputs_of(fixed_point, "_sweep")
    nodes = spark.range(4).selectExpr("id AS node", "0D AS x", "1D AS x_base")
    edges = spark.range(3).selectExpr(
        "id AS source", "id + 1 AS target", "1D AS weight"
    )
    solution = fixed_point.solve(
        nodes, edges, ["x"], F.max("x_change") == 0, broadcast_limit=0
    )
    assert_rows(solution.select("node", "x"), [(n, n + 1.0) for n in range(4)])
    assert {sum(name[2:].isdigit() for name in df.columns) for df in sweep_inputs} == {
        1
    }


def test_duplicates_are_counted_in_bounded_partitions(events, small_tasks):
    actual = cleaning.duplicate_events(events)
    assert_rows(actual, collect_rows(events.groupBy(events.columns).count()))
    assert max_partition_rows(actual) <= TASK_ROWS


def test_recommendation_partition_count_scales_with_history(
    events, topic, send, output, small_tasks
):
    assert max_partition_rows(get_user_products(events)) <= TASK_ROWS
    send(make_event(user_id="u0", product_id="5"))
    actual = refresh_recommendations(events, topic, output, k=40)
    assert_rows(
        actual.select("user_id", "product_id"), [("u0", str(n)) for n in range(6, 23)]
    )
    state_dir = Path(output, "live_recommendations/_progress/state/0")
    assert len(list(state_dir.glob("[0-9]*"))) > 600 / TASK_ROWS


def test_archive_is_cleaned_in_bounded_partitions(
    events, output, small_tasks, inputs_of
):
    write_inputs = inputs_of(archive, "write_partitioned")
    assert archive.build_clean_archive(events, output)[1:] == (1500, 899, 0, 601)
    assert max_partition_rows(write_inputs[0]) <= TASK_ROWS


def test_dedupe_colocates_equal_prices_in_bounded_partitions(
    spark, events, small_tasks
):
    prices = [0.0, -0.0, NAN, -NAN, None, None]
    edge_cases = [
        make_event(user_id=f"odd{n}", price=price) for n in range(9) for price in prices
    ]
    actual = cleaning.dedupe_events(events.union(make_events_df(spark, edge_cases)))
    assert_rows(
        actual,
        [*set(collect_rows(events)), *(tuple(row.values()) for row in edge_cases[::2])],
    )
    assert max_partition_rows(actual) <= TASK_ROWS


def test_cube_avoids_per_cell_shuffle_for_non_skewed_users(
    events, output, small_tasks, capsys
):
    events.write.parquet(f"{output}/shop_events.parquet")
    sql = load_sql_statements()["dashboard_filter_cube"]
    assert_matches_sql(funnel.filter_cube(events), sql, output)
    funnel.filter_cube(events.filter("user_id != 'robot'")).explain()
    assert not re.search(
        r"Exchange hashpartitioning\(.*user_id", capsys.readouterr().out
    )


def test_batch_layer_does_not_sort_entire_input_file(spark, events, output, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    LayeredFunnel(spark, output).load_history(events)
    batch_events = spark.read.parquet(f"{output}/layers/batch_events")
    rows_per_file = [
        count
        for _, count in batch_events.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 1500 and max(rows_per_file) < 1000
