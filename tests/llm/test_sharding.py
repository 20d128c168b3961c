"""Test shard balance, slot contiguity and co-location of linked rows by label propagation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, table
from tillstream.llm import queries, tables
from tillstream.llm.sharding import assign_shards, shard_rows


def shard_sizes(rows, num_shards):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    return list(map(len, slots))


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    cliques = [range(start, start + 4) for start in range(0, 240, 4)]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    nodes = table(spark, [(n, 1) for n in range(240)], "node bigint, weight bigint")
    edges = table(
        spark, [*clique_edges, (0, 0), (1, 0), (2, 999)], "a bigint, b bigint"
    )
    cut_sizes = []
    for sweeps in (0, 6):
        shard_by_node = dict(
            assign_shards(nodes, edges, 3, sweeps).select("node", "shard").collect()
        )
        assert Counter(shard_by_node.values()) == {0: 80, 1: 80, 2: 80}
        cut_sizes.append(
            sum(shard_by_node[a] != shard_by_node[b] for a, b in clique_edges)
        )
    assert cut_sizes[1] < 0.15 * cut_sizes[0]


def test_skewed_key_fills_a_shard_without_exceeding_capacity(spark):
    docs = make_corpus(
        spark, ["same" if n % 3 == 0 else f"text {n}" for n in range(1003)]
    )
    rows = shard_rows(docs, 8, F.col("text")).collect()
    assert set(shard_sizes(rows, 8)) == {125, 126}
    assert max(Counter(row.shard for row in rows if row.text == "same").values()) >= 125
    assert sorted(
        shard_rows(docs.repartition(5), 8, F.col("text")).collect()
    ) == sorted(rows)


def test_shard_weights_are_balanced_to_within_one_row(spark):
    rng = random.Random(0)
    texts = [f"{n}" + "x" * rng.randrange(200) for n in range(500)]
    docs = make_corpus(spark, texts + texts[:60])
    rows = shard_rows(docs, 7, F.col("text"), F.length("text")).collect()
    shard_sizes(rows, 7)
    loads = [
        sum(len(row.text) for row in rows if row.shard == shard) for shard in range(7)
    ]
    assert loads == pytest.approx([sum(loads) / 7] * 7, abs=205)
    assert len({(row.text, row.shard) for row in rows}) == 500


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = shard_rows(odd_docs, 40, F.xxhash64("text")).collect()
    assert sorted((row[:4] for row in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    assert set(shard_sizes(rows, 40)) == {0, 1}
    assert shard_rows(no_docs, 40, F.col("text")).isEmpty()
    with pytest.raises(ValueError):
        shard_rows(no_docs, 0, F.col("text"))


def test_query_balances_shards_and_colocates_duplicate_texts(spark, data_dir):
    texts = dict(tables.documents(spark, data_dir).select("doc_id", "text").collect())
    rows = queries.document_shards(spark, data_dir).collect()
    sizes = shard_sizes(rows, 40)
    assert max(sizes) - min(sizes) <= 1 and {row.doc_id for row in rows} == set(texts)
    shards_by_text = defaultdict(set)
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shards_by_text[content].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
