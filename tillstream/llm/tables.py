"""Readers for the corpus tables, each stored as `<data_dir>/<name>.parquet` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels for a subset of documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings for vector search: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
