"""Pipeline that turns a raw corpus into sharded training data.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the directory of the corpus tables. Each result is materialized as Parquet before the
next stage starts, so losing an executor recomputes at most part of one stage. Null and empty texts,
null ids and extra columns pass through, as documented by each operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import tables
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.frames import store
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.queries import MIX_BUDGET, NUM_SHARDS, standard_mix
from tillstream.llm.sharding import shard_rows
from tillstream.llm.toxicity import drop_toxic
from tillstream.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset of `docs`."""
    return drop_toxic(docs, tables.read_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero, one or two times."""
    return standard_mix(docs).documents(MIX_BUDGET)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot`, balancing shards by byte size and co-locating identical texts."""
    return shard_rows(
        docs, NUM_SHARDS, group=F.xxhash64("text"), weight=F.octet_length("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the result."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write `<output>/shards`, partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(
        description="From a raw corpus to sharded training data."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not hold shards yet")
    args = parser.parse_args()
    shards = run(build_session("corpus pipeline"), args.data_dir).orderBy(
        "shard", "slot"
    )
    shards.write.partitionBy("shard").parquet(f"{args.output}/shards")


if __name__ == "__main__":
    main()
