"""Corpus fixtures shared by all operator tests."""

import duckdb
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(autouse=True)
def few_partitions(setting):
    """Use few partitions, since task overhead dominates these operators' many small stages."""
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.leafNodeDefaultParallelism", "2")


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_corpus(spark, [])


@pytest.fixture
def sql(data_dir):
    """Return a function that runs a DuckDB query on the sample corpus and fetches all rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return lambda statement: connection.sql(statement).fetchall()
