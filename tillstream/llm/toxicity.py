"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import chunk_batches
from tillstream.llm.frames import (
    broadcast_if_small,
    doc_id,
    doc_key,
    sample_by_hash,
    broadcast_model,
    store,
    text_or_empty,
    anti_join_documents,
)
from tillstream.llm.text_cnn import CnnSettings, TextCnn, train_cnn

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 16 << 20,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train on up to `max_examples` untruncated labelled texts, totalling at most `max_bytes`.

    `labels` has the columns `doc_id` and `toxic`. Sampling is hash-based and stratified, with each
    class limited to half of `max_examples`.
    """
    valid_labels = _clean_labels(labels).join(docs.select(doc_id()), "doc_id", "semi")
    valid_labels = store(
        valid_labels.withColumn("lot", F.xxhash64("doc_id", F.lit(settings.seed)))
    )
    clean_sample, toxic_sample = (
        sample_by_hash(
            valid_labels.filter(F.col("label") == label),
            max_examples // 2,
            F.col("lot"),
        )
        for label in (0, 1)
    )
    rank_in_class = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    sampled_labels = clean_sample.union(toxic_sample).withColumn("turn", rank_in_class)
    texts = docs.select(doc_id(), doc_key().alias("key"), text_or_empty())
    texts = store(
        texts.join(F.broadcast(sampled_labels), "doc_id").dropDuplicates(["key"])
    )
    # Interleave the classes so that they stay balanced when the byte limit is applied.
    keys_within_budget = (
        texts.select("turn", "key", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= max_bytes // 2)
        .orderBy("turn", "key")
        .limit(max_examples)
        .withColumn("total", F.sum("bytes").over(Window.orderBy("turn", "key")))
        .filter(F.col("total") <= max_bytes)
    )
    examples = texts.join(F.broadcast(keys_within_budget), "key", "semi").select(
        "key.*", "text", "label"
    )
    sorted_examples = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("digest", "ascending")]
    )
    return train_cnn(sorted_examples, settings)


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return `key`, `lang` and `score` per row. The score depends only on the text."""
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            scores = pa.array(model_broadcast.value.probabilities(chunk["text"]))
            yield chunk.drop_columns("text").append_column("score", scores)

    texts = docs.select(
        doc_key().alias("key"), F.col("lang").cast("string"), text_or_empty()
    )
    return texts.mapInArrow(
        score_batches, texts.drop("text").schema.add("score", "double")
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` per `lang` that misclassifies the fewest labelled documents.

    Thresholds are multiples of 0.01, and ties go to the one nearest the default. Languages with
    fewer than `min_examples` in either class are omitted. Null is treated as its own language.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histograms = (
        scores.select("key.doc_id", "lang", score_bin)
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("step", "toxic", "clean")).alias("steps"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .filter(F.col("examples") >= min_examples)
    )
    threshold_bin = F.col("cut")
    error_count = F.aggregate(
        "steps",
        F.lit(0).cast("long"),
        lambda acc, x: acc
        + F.when(x.step >= threshold_bin, x.clean).otherwise(x.toxic),
    )
    threshold = threshold_bin / _THRESHOLD_STEPS
    sort_key = F.struct(
        error_count, F.abs(threshold - DEFAULT_THRESHOLD), threshold_bin
    )
    return (
        histograms.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang")
        .agg(F.min_by(threshold, sort_key).alias("threshold"))
    )


def rate_toxicity(docs: DataFrame, labels: DataFrame, num_splits: int = 5) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `lang`, `threshold`, `rejected` and `key` per row.

    One in `num_splits` labels is held out from training, and the entire holdout set is used to
    calibrate the thresholds. Labels other than 0 and 1 are ignored, and conflicting labels resolve
    to toxic. Texts without words all get the same score. With no labels, every text scores 0.5 and
    nothing is rejected. Scores at or above the language's threshold are rejected.
    """
    is_holdout = F.pmod(F.hash(doc_id()), F.lit(num_splits)) == 0
    scores = store(score_texts(docs, fit_classifier(docs, labels.filter(~is_holdout))))
    thresholds = store(
        calibrate_thresholds(scores, labels.filter(is_holdout))
    ).withColumnRenamed("lang", "of")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scores.join(
        broadcast_if_small(thresholds), F.expr("lang <=> of"), "left"
    ).select(
        "key.doc_id",
        "score",
        "lang",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
        "key",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the rows rejected by `rate_toxicity`, preserving all columns."""
    return anti_join_documents(
        docs, store(rate_toxicity(docs, labels).filter("rejected"))
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    label = F.col("toxic").try_cast("int")
    valid_labels = labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
    return valid_labels.groupBy(doc_id()).agg(F.max(label).alias("label"))
