"""Test toxicity classifier training, scoring of untruncated texts and per-language calibration."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_corpus,
    random_text,
    table,
)
from tillstream.llm import queries, tables, toxicity
from tillstream.llm.text_cnn import CnnSettings, train_cnn
from tillstream.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    rate_toxicity,
)

# A made-up word used in place of a real insult.
TOXIC_WORD = "blorgish"


def make_labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def make_training_examples(count):
    texts = [
        f"{random_text(n, 10)} {TOXIC_WORD * (n % 2)} {random_text(-n, 10)}"
        for n in range(count)
    ]
    return pa.table({"text": texts, "label": np.arange(count) % 2})


def test_gradients_match_finite_differences():
    examples = make_training_examples(8)
    model = train_cnn(
        examples,
        CnnSettings(hash_buckets=8, dimensions=2, filters_per_width=2, steps=0),
    )
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, param.shape) for name, param in model.weights.items()
    }
    weights["embeddings"][-1] = 0
    model = replace(model, weights=weights)
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()

    def compute_loss(param, index, delta):
        param[index] += delta
        likelihoods = np.abs(1 - labels - model.probabilities(texts))
        param[index] -= delta
        return -np.log(likelihoods).mean()

    for name, gradient in model.gradients(*model.encode(texts), labels).items():
        trainable = weights[name][:-1] if name == "embeddings" else weights[name]
        for index in np.ndindex(trainable.shape):
            numeric_grad = (
                compute_loss(trainable, index, 1e-6)
                - compute_loss(trainable, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numeric_grad, abs=1e-5)


def test_wide_filters_learn_word_order():
    phrases = ["zarf the quib and", "and quib the zarf"]
    texts = [
        f"{random_text(n, 5)} {phrases[n % 2]} {random_text(-n, 5)}" for n in range(240)
    ]
    model = train_cnn(pa.table({"text": texts[:200], "label": np.arange(200) % 2}))
    assert (model.probabilities(pa.array(texts[200:])) >= 0.7).tolist() == [
        False,
        True,
    ] * 20


def test_batch_scores_match_individual_scores():
    model = train_cnn(make_training_examples(100))
    texts = [
        TOXIC_WORD,
        "",
        f"{random_text(0, 50_000)} {TOXIC_WORD.upper()}!",
        random_text("x", 20),
        None,
    ]
    batch_scores = model.probabilities(pa.array(texts))
    individual_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-4)
    assert (batch_scores >= 0.7).tolist() == [True, False, True, False, False]


def test_training_sample_respects_size_limits_and_balances_classes(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train_cnn", lambda sample, settings: sample)
    docs = make_corpus(spark, [f"{n:010}" for n in range(1000)])
    labels = make_labels(spark, [(n, int(n % 10 == 0)) for n in range(2000)])
    assert (
        sorted(fit_classifier(docs, labels, 40)["label"].to_pylist())
        == [0] * 20 + [1] * 20
    )
    assert (
        sorted(fit_classifier(docs, labels, 40, 100)["label"].to_pylist())
        == [0] * 5 + [1] * 5
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.405),
        None: (0.805, 0.95),
        "clear": (0.0, 1.0),
        "few": (0.1, 0.2),
    }
    cases = [
        (lang, label, class_scores[label])
        for lang, class_scores in scores_by_lang.items()
        for label in [0, 1] * (3 if lang == "few" else 10)
    ]
    rows = [({"doc_id": n}, lang, score) for n, (lang, _, score) in enumerate(cases)]
    scores = table(spark, rows, "key struct<doc_id: bigint>, lang string, score double")
    labels = make_labels(spark, [(n, case[1]) for n, case in enumerate(cases)])
    assert dict(calibrate_thresholds(scores, labels).collect()) == {
        "low": 0.4,
        None: 0.81,
        "clear": 0.7,
    }


def test_drops_toxic_documents_and_ignores_invalid_labels(spark):
    docs = make_corpus(spark, make_training_examples(300)["text"].to_pylist())
    labels = make_labels(
        spark, [*((n, n % 2) for n in range(200)), (None, 1), (2, None), (4, 7), (1, 0)]
    )
    assert sorted(collect_by_doc_id(drop_toxic(docs, labels))) == list(range(0, 300, 2))


def test_handles_unlabelled_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    scored_rows = rate_toxicity(odd_docs, make_labels(spark, [])).collect()
    assert [(row.score, row.rejected) for row in scored_rows] == [(0.5, False)] * len(
        EDGE_CASE_ROWS
    )
    assert rate_toxicity(no_docs, make_labels(spark, [(1, 1)])).isEmpty()


def test_query_meets_precision_and_recall_targets_on_held_out_labels(
    spark, large_data_dir
):
    results = collect_by_doc_id(queries.toxicity_scores(spark, large_data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in results.items()
    )
    labels = tables.read_labels(spark, large_data_dir).collect()
    held_out = [row for row in labels if results[row.doc_id].held_out]
    pairs = [(row.toxic, results[row.doc_id].predicted) for row in held_out]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
    assert true_positives >= 0.75 * (true_positives + pairs.count((1, 0)))
