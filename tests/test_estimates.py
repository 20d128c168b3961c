"""Test that sketch and sample estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import connect_duckdb, collect_rows
from tillstream.operators import sketches
from tillstream.operators.events import bernoulli_sample
from tillstream.queries import behaviour, profiling, reports, streams
from tillstream.queries.statements import statement


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sql(folder):
    with connect_duckdb(folder) as connection:
        yield lambda query: connection.sql(query).fetchall()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_within_rank_error(sorted_values, value, quantile, error):
    """Return whether `value` occurs in `sorted_values` within the rank error of `quantile`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    n = len(sorted_values)
    return (
        min_rank <= max_rank
        and min_rank - error * n - 1 <= quantile * n <= max_rank + error * n + 1
    )


def test_approximate_price_quartiles_are_within_rank_error(spark, folder, sql):
    prices = sorted(
        price for (price,) in sql("SELECT amount FROM history WHERE amount NOT NULL")
    )
    [(count, mean, stddev, min_price, *_, max_price)] = sql(
        statement("price_stats_exact")
    )
    stats = profiling.price_stats_approx(spark, folder).first()
    assert (*stats[:4], stats.max_price) == pytest.approx(
        (count, mean, stddev, min_price, max_price)
    )
    summary = dict(profiling.price_summary(spark, folder).collect())
    assert list(summary) == [
        "count",
        "mean",
        "stddev",
        "min",
        "25%",
        "50%",
        "75%",
        "max",
    ]
    assert (summary["count"], summary["mean"]) == pytest.approx((count, mean))
    for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert is_within_rank_error(prices, stats[name], quantile, 0.0002)
        assert is_within_rank_error(
            prices, summary[f"{quantile:.0%}"], quantile, 0.0002
        )


def test_cardinality_estimates(spark, folder, sql):
    exact = {name: count for name, count, _ in sql(statement("cardinality"))}
    estimates = profiling.approx_cardinality(spark, folder).collect()
    assert {row.column_name for row in estimates} == set(exact)
    assert all(
        is_close(row.distinct_estimate, exact[row.column_name]) for row in estimates
    )


def test_active_users_per_rolling_window(spark, folder, sql):
    exact = sql("""
        WITH used AS (
            SELECT ts::DATE AS day, user_id FROM history WHERE user_id <> '' AND ts NOT NULL
        )
        SELECT today, events, count(DISTINCT user_id) FILTER (today = day),
               count(DISTINCT user_id) FILTER (today - day < 7), count(DISTINCT user_id)
        FROM (SELECT day AS today, count(*) AS events FROM used GROUP BY day)
        JOIN (SELECT DISTINCT * FROM used) ON day BETWEEN today - 27 AND today
        GROUP BY ALL ORDER BY today
        """)
    actual = sorted(collect_rows(behaviour.approx_active_users(spark, folder)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for actual_row, exact_row in zip(actual, exact):
        assert all(map(is_close, actual_row[2:], exact_row[2:]))


def test_audience_overlap(spark, folder, sql):
    audiences = {
        category: set(users)
        for category, users in sql(
            "SELECT top_category, list(user_id) FROM history "
            "WHERE user_id <> '' AND top_category NOT NULL GROUP BY 1"
        )
    }
    actual = collect_rows(behaviour.approx_audience_overlap(spark, folder))
    expected_pairs = [(a, b) for a in audiences for b in audiences if a < b]
    assert sorted(row[:2] for row in actual) == sorted(expected_pairs)
    for a, b, users_a, users_b, overlap in actual:
        a, b = audiences[a], audiences[b]
        assert is_close(users_a, len(a)) and is_close(users_b, len(b))
        assert abs(overlap - len(a & b)) <= 2 + 0.05 * len(a | b)
        assert 0 <= overlap <= min(users_a, users_b)


def test_audience_overlap_above_sketch_capacity(spark):
    def make_audience(category_code, start, end):
        user_id = F.col("id").cast("string").alias("user_id")
        return spark.range(start, end).select(
            user_id, F.lit(category_code).alias("category_code")
        )

    events = make_audience("a", 0, 300_000).union(make_audience("b", 200_000, 400_000))
    [(_, _, *estimates)] = collect_rows(sketches.audience_overlap(events))
    assert all(map(is_close, estimates, (300_000, 200_000, 100_000)))


def test_detects_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    value = F.when(F.col("id") % 100 == 0, "edge").when(F.col("id") % 101 == 1, "below")
    events = spark.range(200_000).select(
        F.coalesce(value, F.col("id").cast("string")).alias("v")
    )
    assert collect_rows(sketches.heavy_hitters(events, ["v"])) == [
        ("v", "edge", 2000, 200_000)
    ]


def test_sample_is_deterministic_subset_of_input(spark, folder, sql):
    source_counts = Counter(map(repr, sql("SELECT * FROM shop_events")))
    n = source_counts.total()
    preview_rows = collect_rows(profiling.sample_records(spark, folder))
    [sample_size] = {row[-1] for row in preview_rows}
    assert abs(sample_size - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert len(preview_rows) == min(sample_size, 5)
    assert Counter(repr(row[:-1]) for row in preview_rows) <= source_counts
    assert repr(collect_rows(profiling.sample_records(spark, folder))) == repr(
        preview_rows
    )
    assert repr(collect_rows(profiling.sample_records(spark, folder, seed=99))) != repr(
        preview_rows
    )


def test_samples_do_not_depend_on_split_size(spark, data_dir, tmp_path, setting):
    events = pq.read_table(f"{data_dir}/shop_events.parquet")
    pq.write_table(events, tmp_path / "shop_events.parquet", row_group_size=1000)
    samples = []
    for split_size in ("20k", "128m"):
        setting("spark.sql.files.maxPartitionBytes", split_size)
        queries = profiling.sample_records, reports.sampled_brand_report
        samples.append(
            [
                sorted(map(repr, collect_rows(query(spark, str(tmp_path)))))
                for query in queries
            ]
        )
    assert samples[0] == samples[1]


def test_duplicate_rows_are_sampled_independently(spark, output):
    spark.range(10_000).selectExpr("'same' AS value").write.parquet(output)
    assert (
        850 < bernoulli_sample(spark.read.parquet(output), 0.1, seed=1).count() < 1150
    )


def test_sampled_brand_report(spark, folder, sql):
    exact = {row[0]: row[1:4] for row in sql(statement("brand_report"))}
    actual = {
        row[0]: row for row in collect_rows(reports.sampled_brand_report(spark, folder))
    }
    frequent_brands = sql(
        "SELECT brand FROM history GROUP BY brand HAVING count(*) >= 300"
    )
    assert {brand for (brand,) in frequent_brands} <= set(actual)
    for brand, row in actual.items():
        for estimate, margin, exact_count in zip(row[2:5], row[5:], exact[brand]):
            assert abs(estimate - exact_count) <= 18 * math.sqrt(exact_count) + 60
            assert margin == pytest.approx(1.96 * math.sqrt(9 * estimate))


def test_latency_monitor(spark, folder, sql):
    exact = sql(f"""
        SELECT date_trunc('minute', appended_at), count(*),
               list(epoch_us(appended_at) - epoch_us(sent)) FILTER (sent NOT NULL)
        FROM ({statement("shared/decoded_messages")}) GROUP BY 1 ORDER BY 1
        """)
    actual = sorted(collect_rows(streams.stream_latency_monitor(spark, folder)))
    for row, (minute, message_count, latencies) in zip(actual, exact, strict=True):
        latencies = sorted(latencies or [])
        slow_count = sum(latency > 2_000_000 for latency in latencies)
        assert row[:4] == (minute, message_count, len(latencies), slow_count)
        assert row[7] == max(latencies, default=None)
        for value, quantile in zip(row[4:7], (0.5, 0.95, 0.99)):
            assert (
                is_within_rank_error(latencies, value, quantile, 0.01)
                if latencies
                else value is None
            )
