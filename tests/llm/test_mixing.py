"""Test that source mixing approximates each target, as if sampling a prefix in hash order."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, table
from tillstream.llm import frames, queries, statements
from tillstream.llm.mixing import SourceMix, cycled_weights


def weights(spark, **source_weights):
    return table(spark, source_weights.items(), "source string, weight double")


def assert_near_targets(ledger, max_epochs=2):
    groups = defaultdict(list)
    for row in ledger:
        assert row.taken == row.copies * row.size <= max_epochs * row.size
        groups[row.source, row.budget].append(row)
    for rows in groups.values():
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2 + 1e-6


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 50, "c": 140, "unweighted": 20}
    rows = [
        (n, "word", "en", source) for source, size in sizes.items() for n in range(size)
    ]
    mix = SourceMix(
        make_corpus(spark, rows), weights(spark, a=5, b=2, c=1), budgets=[1.5, 9]
    )
    ledger = mix.ledger().collect()
    # Of 330 words, a's share of 206 is capped at 20. Then b's new share of 207 is capped at 100.
    targets = {(row.budget, row.source): row.target for row in ledger}
    assert [targets[1.5, source] for source in sizes] == pytest.approx(
        [20, 100, 210, 0]
    )
    assert [targets[9, source] for source in sizes] == [20, 100, 280, 0]
    assert_near_targets(ledger)


def test_samples_are_nested_and_hit_exact_budgets_with_large_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'hot' AS source"
    )
    budgets = [0, 0.123, 0.5, 1.777]
    mix = SourceMix(docs, weights(spark, hot=1), budgets)
    samples = [
        Counter(mix.documents(budget).toArrow()["doc_id"].to_pylist())
        for budget in budgets
    ]
    assert [sample.total() for sample in samples] == [0, 4920, 20_000, 71_080]
    assert samples[1] <= samples[2] <= samples[3]
    copies = mix.ledger().filter("budget = 1.777").select("doc_id", "copies")
    assert dict(copies.collect()) == samples[3]


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_corpus(
        spark, [(0, "", "en", name) for name in ("b", None, "é", "B", "b10", "b2", "b")]
    )
    expected = {"B": 5, "b": 2, "b10": 1, "b2": 5, "é": 2, None: 1}
    assert dict(cycled_weights(docs, (5, 2, 1)).collect()) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = queries.standard_mix(odd_docs)
    ledger = mix.ledger().collect()
    assert len(ledger) == len(EDGE_CASE_ROWS)
    sizes = {row.source: row.source_size for row in ledger}
    assert sizes == {None: 60, "": 0, "books": 90, "web": 30_004}
    assert_near_targets(ledger)
    assert mix.documents(1.5).columns == odd_docs.columns
    assert mix.documents(1.5).count() == sum(row.copies for row in ledger)
    assert queries.standard_mix(no_docs).ledger().isEmpty()


def test_query_allocates_full_budget_and_is_deterministic(
    spark, data_dir, sql, setting
):
    ledger = sorted(
        queries.source_mix(spark, data_dir).selectExpr("*", "1 AS budget").collect()
    )
    assert [row[:3] for row in ledger] == sorted(
        sql(statements.DOCUMENT_AND_SOURCE_SIZES)
    )
    targets = {row.source: row.target for row in ledger}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in ledger))
    assert_near_targets(ledger)
    setting("spark.sql.shuffle.partitions", "3")
    rerun_ledger = sorted(queries.source_mix(spark, data_dir).collect())
    assert [row.taken for row in rerun_ledger] == [row.taken for row in ledger]
