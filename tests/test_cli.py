"""Smoke-test every CLI subcommand in the order an operator would run them."""

import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import tillstream
from tests.builders import HEADER, csv_line, make_event
from tillstream.cli import main


@pytest.mark.parametrize("command", ["reports", "profile", "startup"])
def test_missing_dataset_argument_prints_usage(command):
    root = Path(tillstream.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "tillstream", command],
        cwd=root,
        capture_output=True,
        text=True,
    )
    assert result.returncode != 0
    assert (
        f"usage: tillstream {command}" in result.stderr and "dataset" in result.stderr
    )


@pytest.fixture
def run(spark, tmp_path, awkward_dir, capsys, monkeypatch):
    monkeypatch.setattr("tillstream.cli.build_session", lambda name: spark)
    dataset = tmp_path / "events.csv"
    dataset.write_text(
        "\n".join([HEADER, csv_line(make_event()), csv_line(make_event("purchase", 1))])
    )

    def run_command(command):
        paths = {"csv": dataset, "tmp": tmp_path, "tables": awkward_dir}
        main([*shlex.split(command.format(**paths)), "--output", str(tmp_path / "out")])
        return capsys.readouterr().out

    yield run_command
    spark.sparkContext.setLogLevel("OFF")


def test_batch_commands(run):
    assert "records_loaded" in run("startup {csv}")
    assert "Loaded 2 records" in run("reports {csv}")
    assert "bigint" in run("infer {csv}")
    assert "ok" in run("load {csv}")
    assert "20.0" in run(
        "sql {tmp}/out/events 'SELECT sum(price) FROM ecommerce_events'"
    )
    assert "inserted" in run("serve-brands {csv} --csv")
    assert "acme" in run("refresh {tmp}/out/events {csv}")
    assert "acme" in run("query brand_chart {tables}")
    assert "median" in run("describe {tables}/lineitem.parquet")
    assert "trial" in run("experiment {csv} 2024-03-01 trial --csv")


def test_archive_commands(run):
    assert "archived 2" in run("clean {csv} --csv")
    assert "orc" in run("export {csv} --csv --formats orc")
    run("store {csv} --csv")
    assert "2024-03-01" in run("backfill {tables}/backfill_events.parquet")
    assert "2024-03-01" in run("erase {tables}/erasure_requests.parquet")
    assert "export_orc" in run("erase-derived {tables}/erasure_requests.parquet")


def test_stream_commands(run):
    assert "Sent 2 events" in run("publish {csv} {tmp}/topic --key user_id")
    assert "category_metrics" in run("stream {tmp}/topic --window-seconds 60")
    run("serve-counts {tmp}/topic")
    run("publish-metrics {tmp}/topic {tmp}/metrics")
    run("watch dashboard {tmp}/topic")
    assert "total_purchases" in run("show dashboard")
    assert "acme" in run("reconcile {csv}")
    assert "raised" in run("watch health {tmp}/topic")
    assert "acme" in run("serve-funnel {csv} {tmp}/topic --csv")
    assert "acme" in run("take-over {tmp}/topic 2100-01-01T00:00Z")
    assert "u1" in run("recommend {tables}/shop_events.parquet {tmp}/topic")


def test_model_commands(run):
    assert "churn_probability" in run("predict churn {csv} 2024-03-02 --csv")
    assert "users_28d" in run("study active-users {csv} --csv")
    for source_args in ("{csv} --csv", "{tables}/shop_events.parquet"):
        assert "views_margin" in run(f"study sampled-brands {source_args}")
