"""Test secret candidate offsets and the random forest that filters out false positives.

All credentials in this file are fake.
"""

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from tests.llm.corpora import make_corpus, random_text, table
from tillstream.llm.forest import fit_forest
from tillstream.llm.secret_scan import (
    SecretModel,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
WORDS = "account manager window service factory builder request handler storage default".split()


def make_synthetic_findings(seed, count):
    """Yield labelled findings. Each negative differs from a secret in value, context or path only."""
    rng = random.Random(seed)
    for i in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        prefix = "token = "
        path = "app/settings.py"
        variant = i % 6
        if variant == 0:
            value = "".join(rng.choices(WORDS, k=4))
        elif variant == 1:
            prefix = "checksum "
        elif variant == 2:
            path = "tests/fixtures.py"
        yield value, f"{rng.choice(WORDS)} {prefix}", f" {rng.choice(WORDS)}", path, variant > 2


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, None, None, False), ("x", "", "", "", None)]
    return fit_secret_model(
        table(spark, [*make_synthetic_findings(0, 900), *invalid_rows], FINDINGS_SCHEMA)
    )


def test_candidates_have_exact_offsets_and_contexts(spark):
    values = [
        "hunter2!x",
        "s3cr3t",
        "A1" * 12,
        "-----BEGIN RSA PRIVATE KEY-----",
        "short-one",
    ]
    text = (
        f"🙂 é PASSWORD: '{values[0]}' at db://me:{values[1]}@host {values[2]}\n{values[3]} "
        f"a_rather_long_secret_name={values[4]}"
    )
    candidates = (
        find_candidates(make_corpus(spark, [(1, text), (1, text)]))
        .orderBy("start")
        .collect()
    )
    assert [(row.value, row.start) for row in candidates] == [
        (v, text.index(v)) for v in values
    ]
    assert (candidates[0].before, candidates[0].after) == (
        "🙂 é PASSWORD: '",
        "' at db",
    )


def test_sql_forest_votes_match_mllib(spark):
    rng = random.Random(0)
    points = [
        [rng.gauss(0, 1e-5), rng.random(), rng.randrange(3) * 1.0] for _ in range(60)
    ]
    rows = [(point, int(rng.random() < point[1])) for point in points]
    examples = table(spark, rows, "features array<double>, label int")
    vectors = examples.withColumn("features", array_to_vector("features"))
    trees = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0).fit(vectors).trees
    expected = [
        sum(tree.predict(Vectors.dense(point)) for tree in trees) / 5
        for point in points
    ]
    vote_shares = examples.select(
        fit_forest(examples, trees=5, depth=4).vote_share("features")
    )
    assert [row[0] for row in vote_shares.collect()] == expected


def test_detects_held_out_secrets_and_filters_false_positives(spark, model):
    findings = list(make_synthetic_findings(1, 300))
    rows = [
        (n, b + value + a, "en", path)
        for n, (value, b, a, path, _) in enumerate(findings)
    ]
    flagged_ids = {
        row.doc_id for row in scan_secrets(make_corpus(spark, rows), model).collect()
    }
    assert (
        len(flagged_ids ^ {n for n, finding in enumerate(findings) if finding[-1]}) <= 3
    )


def test_detects_secret_at_end_of_long_text_without_leaking_it(spark, model):
    secret = "q7Xv2LmZ9pRt4KbW8sNc3YhD"
    text = f"{random_text(0, 30_000)} {'storage' * 5000} token = {secret}"
    (finding,) = scan_secrets(
        make_corpus(spark, [(None, text, None, "a/settings.py")]), model
    ).collect()
    assert (finding.start, finding.length) == (text.index(secret), len(secret))
    assert (
        finding.digest == hashlib.sha256(secret.encode()).hexdigest()
        and secret not in finding
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, model):
    assert (
        scan_secrets(odd_docs, model).isEmpty()
        and scan_secrets(no_docs, model).isEmpty()
    )
    untrained_model = fit_secret_model(table(spark, [], FINDINGS_SCHEMA))
    assert untrained_model == SecretModel()
    assert (
        scan_secrets(
            make_corpus(spark, [(1, "key=abcdef", None, None)]), untrained_model
        ).count()
        == 1
    )


def test_scan_plan_has_no_udfs(odd_docs, model, capsys):
    scan_secrets(odd_docs, model).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "UDF"))
