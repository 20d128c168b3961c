"""Test that the attention model is causal and normalized, learns, and scores each token once."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus,
    split_words,
)
from tillstream.llm import lm_scoring, queries, tables
from tillstream.llm.attention import (
    BOUNDARY,
    AttentionModel,
    AttentionSettings,
    build_context_windows,
)
from tillstream.llm.lm_scoring import LanguageModel, TrainingSchedule
from tillstream.llm.subwords import BpeVocabulary, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TINY_SETTINGS = AttentionSettings(
    symbols=12, classes=4, dimensions=6, key_dimensions=3, context=5, stride=3
)


@pytest.fixture
def network():
    untrained = AttentionModel.from_counts(np.arange(12, 0, -1.0) ** 3, TINY_SETTINGS)
    num_weights = len(untrained.flat_weights())
    return untrained.with_flat_weights(
        np.random.default_rng(1).normal(0, 0.5, num_weights)
    )


def next_symbol_probabilities(network, context):
    """Compute a reference forward pass for one position, without windowing, batching or masking."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    w = network.weights
    x = w["embeddings"][context]
    attention = softmax(
        x @ w["key"] @ (x[-1] @ w["query"]) + w["distance_bias"][: len(x)][::-1]
    )
    hidden = np.tanh(x[-1] + attention @ x @ w["value"])
    member_logits = np.split(
        w["member"] @ hidden + w["member_bias"], network.bounds[1:-1]
    )
    class_probs = softmax(w["class"] @ hidden + w["class_bias"])
    return np.concatenate(
        [prob * softmax(logits) for prob, logits in zip(class_probs, member_logits)]
    )


def reference_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = sum(counts.values())
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, pytest.approx(score)


def test_windows_score_each_symbol_once_and_match_reference(network):
    rng = np.random.default_rng(2)
    sequences = [rng.integers(1, 12, size).tolist() for size in (0, 1, 2, 3, 4, 17)]
    flat_symbols = np.array([symbol for sequence in sequences for symbol in sequence])
    windows = build_context_windows(
        flat_symbols, np.array(list(map(len, sequences))), TINY_SETTINGS
    )
    expected = []
    for sequence in sequences:
        padded = [BOUNDARY] * (TINY_SETTINGS.overlap + 1) + sequence
        for pos, target in enumerate([*sequence, BOUNDARY]):
            context = padded[
                pos - pos % TINY_SETTINGS.stride : pos + TINY_SETTINGS.overlap + 1
            ]
            probabilities = next_symbol_probabilities(network, context)
            assert probabilities.sum() == pytest.approx(1)
            expected.append(math.log(probabilities[target]))
    assert network.log_probabilities(windows)[windows.scored] == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    windows = build_context_windows(
        np.random.default_rng(3).integers(1, 12, 20), np.array([13, 7]), TINY_SETTINGS
    )

    def loss(weights):
        log_likelihood = (
            network.with_flat_weights(weights).log_probabilities(windows).sum()
        )
        return -log_likelihood / windows.scored.sum()

    weights = network.flat_weights()
    numeric = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    gradients = network.gradients(windows.symbols, windows.scored).values()
    assert np.concatenate([grad.ravel() for grad in gradients]) == pytest.approx(
        numeric, abs=1e-6
    )


def test_training_shard_emits_all_weights_in_few_rows(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    byte_count = spark.sparkContext.accumulator(0)
    original_learn = lm_scoring._learn
    settings = AttentionSettings()

    def learn_spy(*args):
        result = original_learn(*args)
        row_count.add(len(result))
        byte_count.add(result.nbytes)
        return result

    monkeypatch.setattr(lm_scoring, "_learn", learn_spy)
    LanguageModel(
        make_corpus(spark, ["one two", "two three"]),
        tokenizer_file(VOCABULARY),
        settings,
    )
    num_weights = 2 * settings.symbols * settings.dimensions
    assert row_count.value < num_weights / 500
    assert 4 * num_weights < byte_count.value < 5 * num_weights


def test_averaging_weights_shards_equally_regardless_of_batching():
    shard_weights = np.random.default_rng(7).normal(size=(5, 9)).astype(np.float32)
    batches = [
        pa.record_batch(
            {
                "part": [3] * len(chunk),
                "weights": [weights.tobytes() for weights in chunk],
            }
        )
        for chunk in (shard_weights[:1], shard_weights[1:])
    ]
    [mean] = lm_scoring._average_weights(iter(batches))
    expected = shard_weights.mean(axis=0, dtype=float).astype(np.float32)
    assert mean.to_pylist() == [{"part": 3, "weights": expected.tobytes()}]


def test_batch_tokenization_matches_per_word_tokenization():
    vocabulary = BpeVocabulary(tokenizer_file(VOCABULARY))
    words = ["the", "größenwahn", "<|endoftext|>", "漢" * 300, "a\xa0b"]
    ids, sizes = vocabulary.split(pa.array(words))
    ids_per_word = [vocabulary.split(pa.array([word]))[0].tolist() for word in words]
    assert sizes.tolist() == list(map(len, ids_per_word)) and sizes[0] == 1
    assert ids.tolist() == [
        subword_id for word_ids in ids_per_word for subword_id in word_ids
    ]


def test_averaged_model_learns_dependency_that_requires_attention(spark):
    rng = random.Random(0)
    colours = ["red", "green", "blue", "black"]

    def make_text(pick_second_colour):
        return " ".join(
            f"{c} is as {pick_second_colour(c)} ." for c in rng.choices(colours, k=40)
        )

    model = LanguageModel(
        make_corpus(spark, [make_text(lambda colour: colour) for _ in range(600)]),
        tokenizer_file(VOCABULARY),
        AttentionSettings(symbols=16, windows_per_step=8),
        TrainingSchedule(lesson_subwords=25_000, stages=2),
    )
    mismatched_text = make_text(
        lambda colour: rng.choice([other for other in colours if other != colour])
    )
    scores = collect_by_doc_id(
        model.score(
            make_corpus(spark, [make_text(lambda colour: colour), mismatched_text])
        )
    )
    # Only the first colour in each sentence is random (1 in 4). A bigram model must guess both.
    assert scores[0].score > 1.5 * 40 * math.log10(1 / 4)
    assert scores[1].score < 3 * scores[0].score


@pytest.mark.parametrize("lesson_subwords", [50, 1_000_000])
def test_trains_on_each_full_text_exactly_once(spark, monkeypatch, lesson_subwords):
    checksum = spark.sparkContext.accumulator(0)
    original_learn = lm_scoring._learn

    def learn_spy(*args):
        checksum.add(
            sum(zlib.crc32(text.encode()) for text in args[-1]["text"].to_pylist())
        )
        return original_learn(*args)

    monkeypatch.setattr(lm_scoring, "_learn", learn_spy)
    texts = [f"text number {n} " * (n % 7) for n in range(60)]
    LanguageModel(
        make_corpus(spark, texts),
        tokenizer_file(VOCABULARY),
        TINY_SETTINGS,
        TrainingSchedule(lesson_subwords),
    )
    assert checksum.value == sum(zlib.crc32(text.encode()) for text in texts)


def test_edge_case_scores_match_for_broadcast_and_joined_words(odd_docs):
    results = []
    for max_frequent_words in (3, 1 << 19):
        model = LanguageModel(
            odd_docs.filter("doc_id < 8"),
            tokenizer_file(VOCABULARY),
            max_frequent_words=max_frequent_words,
        )
        results.append(model.score(odd_docs).orderBy("score").collect())
    assert [row.score for row in results[0]] == pytest.approx(
        [row.score for row in results[1]]
    )
    train_texts = [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id and doc_id < 8]
    expected = reference_unigram_scores(train_texts, [row[1] for row in EDGE_CASE_ROWS])
    expected = [(row[0], *metrics) for row, metrics in zip(EDGE_CASE_ROWS, expected)]
    for rows in results:
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(row[:5] in expected and -math.inf < row.score < 0 for row in rows)


def test_empty_training_set_gives_uniform_subword_distribution(spark, no_docs):
    model = LanguageModel(no_docs, tokenizer_file(VOCABULARY))
    assert model.score(no_docs).isEmpty()
    row = model.score(make_corpus(spark, ["one two"])).first()
    assert row[1:5] == (3, 0, 0, 0.0)
    assert row.perplexity == pytest.approx(50_257, rel=1e-3)


def test_query_returns_exact_baseline_and_comparable_model_scores(spark, data_dir):
    texts = dict(tables.documents(spark, data_dir).select("doc_id", "text").collect())
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    result = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    for doc_id, expected in zip(
        texts, reference_unigram_scores(train_texts, texts.values())
    ):
        assert result[doc_id][1:6] == (doc_id in held_out, *expected)
    # The unigram baseline is hard to match here: it never predicts the subwords of unknown words.
    model_score, base_score = (
        sum(result[n][name] for n in held_out) for name in ("score", "base_score")
    )
    assert 1.05 * base_score < model_score < 0
