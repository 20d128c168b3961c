"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import tables
from tillstream.llm.decontamination import score_contamination
from tillstream.llm.jaccard_join import JaccardJoin
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.lm_scoring import LanguageModel
from tillstream.llm.mixing import SourceMix, cycled_weights
from tillstream.llm.multi_index import MultiIndex
from tillstream.llm.sharding import shard_rows
from tillstream.llm.subwords import read_unigram_vocabulary, tokenizer_file
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.toxicity import DEFAULT_THRESHOLD, rate_toxicity

NUM_SHARDS = 40
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability, with one fold in seven `held_out` from training."""
    docs = tables.documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = LanguageModel(
        docs.filter(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    scores = model.score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    return score_contamination(
        tables.documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (5-word shingles, Jaccard similarity >= 0.75)."""
    components = JaccardJoin(tables.documents(spark, data_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts."""
    doc_metadata = tables.documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return shard_rows(doc_metadata, NUM_SHARDS, group=F.col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduplicated = drop_repeated_lines(tables.documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "removed_lines", "text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each text's best segmentation under a pretrained 32k vocabulary."""
    vocabulary = read_unigram_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(tables.documents(spark, data_dir), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for source weights 5, 2, 1, ... and a 150% budget."""
    return standard_mix(tables.documents(spark, data_dir)).ledger().drop("budget")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for each vector with an ID divisible by 20."""
    vectors = tables.read_embeddings(spark, data_dir)
    return MultiIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity, with a third of the labels `held_out` from training.

    `predicted` uses the default threshold for all languages; `rejected` uses per-language ones.
    """
    held_out = _in_fold(1, of=3)
    train_labels = tables.read_labels(spark, data_dir).filter(~held_out)
    return rate_toxicity(tables.documents(spark, data_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def standard_mix(docs: DataFrame) -> SourceMix:
    """Build the source mix of `docs` with the default weights, budget and epoch limit."""
    return SourceMix(
        docs, cycled_weights(docs, MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of the ID string, so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
