"""Test that every pipeline stage is applied and handles edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_corpus, random_text, table
from tillstream.llm.frames import store

BENCHMARK_ITEM = random_text("item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    """Write the input tables. Documents 100 to 299 are clean; toxic ones use a made-up insult."""
    rows = [(n, random_text(n, 40)) for n in range(100, 300)]
    rows += [(n, f"{random_text(n, 40)} blorgish") for n in range(300, 360)]
    rows += [
        (400, random_text(100, 40)),
        (401, random_text(101, 41)),
        (402, f"{random_text(402, 40)} {BENCHMARK_ITEM}"),
    ]
    labels = [(n, int(n >= 300)) for n in range(200, 340)]
    input_dfs = {
        "documents": make_corpus(
            spark, [(*row, "en", f"source {row[0] % 2}") for row in rows]
        ),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, df in input_dfs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_mixes_and_shards_only_clean_deduplicated_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    # The source with weight 5 is capped at two epochs, which leaves one epoch for the other.
    assert Counter(row.doc_id for row in rows) == {
        n: 2 - n % 2 for n in range(100, 300)
    }
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(40))


def test_all_stages_handle_edge_cases_and_preserve_columns(spark, folder, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, folder))
        assert set(docs.columns) - {"slot"} == set(odd_docs.columns)
        if name == "decontamination":
            assert Counter(row.doc_id for row in docs.collect()) == Counter(
                [1, 2, 3, 4, 5, 6, 6, None, 8, 9]
            )
    assert not docs.isEmpty()


def test_all_stages_handle_empty_input(spark, folder, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).isEmpty()
