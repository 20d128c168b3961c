"""Tests for batch job outputs and idempotency."""

import gzip
from datetime import UTC, date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import HEADER, START, csv_line, make_event, make_events_df, make_df
from tests.compare import assert_rows, collect_rows
from tillstream.jobs import archive, erasure, export, reconcile
from tillstream.jobs.batch_reports import run_reports
from tillstream.jobs.csv_load import validate_and_load
from tillstream.jobs.daily_brands import DailyBrandSummary
from tillstream.jobs.profile import SECTIONS, profile, run_profile
from tillstream.jobs.publishing import publish_export
from tillstream.jobs.results import ReconciliationError
from tillstream.jobs.serving import upsert_brand_analytics
from tillstream.jobs.startup import run_startup
from tillstream.jobs.stream_events import archive_messages
from tillstream.jobs.summaries import report_from_sample
from tillstream.models.recommendations import recommend_as_of
from tillstream.operators import brands, funnel, prices, profiling
from tillstream.queries import exports
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources import stores
from tillstream.sources.csv_export import read_events_csv
from tillstream.sources.files import save_table
from tillstream.sources.serving import AppendTable
from tillstream.sources.tables import export_path
from tillstream.sources.topics import FolderTopic

DAY, NEXT_DAY = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def write_csv(tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()

    def write(*events, name="a.csv"):
        (folder / name).write_text("\n".join([HEADER, *map(csv_line, events)]) + "\n")
        return str(folder)

    return write


def test_reports_are_printed_in_order_and_overwritten_on_rerun(
    spark, write_csv, output, capsys
):
    run_reports(
        spark,
        write_csv(make_event(), make_event(brand="zeta"), make_event(brand="zeta")),
        output,
    )
    stdout = capsys.readouterr().out
    assert "Loaded 3 records" in stdout and stdout.index("zeta") < stdout.index("acme")
    run_reports(spark, write_csv(make_event(brand="new")), output)
    assert_rows(
        spark.read.parquet(f"{output}/views_per_brand"), [("new", 1, 10.0, 10.0)]
    )


def test_profile_saves_and_prints_every_section(spark, write_csv, output, capsys):
    run_profile(spark, write_csv(*(make_event(second=n) for n in range(9))), output)
    stdout = capsys.readouterr().out
    for name in [*SECTIONS, "first_records"]:
        assert f"\n{name}" in stdout
        assert spark.read.parquet(f"{output}/{name}").columns
    first_records_df = spark.read.parquet(f"{output}/first_records")
    assert_rows(first_records_df.select("line_no"), [(n,) for n in range(2, 7)])


def test_report_prints_all_rows_unless_limited(spark, write_csv, output, capsys):
    dataset = write_csv(
        *(make_event("cart", brand=f"brand {n} {'x' * 200}") for n in range(50))
    )
    for limit, expected_count in [(None, 50), (3, 3)]:
        run_reports(spark, dataset, output, limit)
        assert capsys.readouterr().out.count("x" * 200) == 2 * expected_count


def test_derived_profile_sections_match_standalone_operators(
    spark, awkward_dir, output
):
    events = read_events_csv(spark, export_path(awkward_dir))
    sections = run_profile(spark, export_path(awkward_dir), output, limit=0).tables
    operators = {
        "dataset_overview": profiling.dataset_overview,
        "exact_statistics": profiling.describe_table,
        "value_distributions": profiling.value_distributions,
        "price_distribution": prices.price_distribution,
        "type_brand_counts": brands.type_brand_counts,
        "conversion_rates": funnel.conversion_rates,
        "quality_score": profiling.quality_score,
    }
    for name, operator in operators.items():
        assert sections[name].dtypes == operator(events).dtypes
        assert_rows(sections[name], collect_rows(operator(events)))


def test_profile_sample_is_independent_of_split_size(spark, write_csv, output, setting):
    dataset = write_csv(*(make_event(second=n) for n in range(1500)))
    samples = []
    for split_size in ("9k", "128m"):
        setting("spark.sql.files.maxPartitionBytes", split_size)
        samples.append(
            sorted(
                collect_rows(profile(spark, dataset, output).tables["sample_records"])
            )
        )
    assert samples[0] == samples[1] and len(samples[0]) == 5


@pytest.mark.parametrize("tables_at", ["data_dir", "awkward_dir"])
def test_table_statistics_match_pandas_describe(spark, request, tables_at):
    folder = request.getfixturevalue(tables_at)
    result_df = exports.describe_tables_job(spark, folder)
    expected = []
    for table_name in (
        "event_messages",
        "stored_brand_analytics",
        "orders",
        "lineitem",
    ):
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        for position, (field, column) in enumerate(zip(table.schema, table.columns), 1):
            series = column.to_pandas()
            numeric_stats = [None] * 7
            strings = []
            if pa.types.is_integer(field.type) or pa.types.is_floating(field.type):
                summary = series[np.isfinite(series)].describe().iloc[1:]
                numeric_stats = [
                    None if np.isnan(value) else value for value in summary
                ]
            elif pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
                strings = series.dropna().tolist()
            counts = len(series), int(series.isna().sum())
            string_bounds = min(strings, default=None), max(strings, default=None)
            expected.append(
                (
                    table_name,
                    field.name,
                    position,
                    *counts,
                    *numeric_stats,
                    *string_bounds,
                )
            )
    assert_rows(result_df.where("table_name != 'csv_events'"), expected)


def test_profile_failure_aborts_startup(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_startup(spark, str(tmp_path / "absent.csv"), str(tmp_path))
    assert not (tmp_path / "reports").exists()


def test_csv_load_is_idempotent(spark, write_csv, output):
    dataset = write_csv(make_event(), make_event(price="n/a"))
    for _ in range(2):
        validate_and_load(spark, dataset, output)
    assert_rows(
        spark.read.parquet(f"{output}/events"), [(*make_event().values(), START)]
    )
    quarantine = spark.read.parquet(f"{output}/quarantine").drop("file_id")
    assert_rows(quarantine, [(3, csv_line(make_event(price="n/a")), "bad_price")])


def test_publisher_quarantines_rejected_events(spark, write_csv, output):
    dataset = write_csv(
        make_event(), make_event(), make_event(price="NaN", brand="unpriced")
    )
    topic = FolderTopic(f"{output}/topic")
    assert publish_export(spark, dataset, topic, output) == (2, 1)
    assert topic.read(spark).count() == 2
    assert spark.read.parquet(f"{output}/rejected").first().brand == "unpriced"


def test_reconciliation_detects_lost_message(spark, write_csv, output, monkeypatch):
    original_publish = FolderTopic.publish
    monkeypatch.setattr(
        FolderTopic, "publish", lambda topic, df: original_publish(topic, df.limit(1))
    )
    with pytest.raises(ReconciliationError):
        reconcile.reconcile_paths(spark, write_csv(make_event(), make_event()), output)


def test_export_fails_on_altered_values_despite_equal_totals(
    spark, output, monkeypatch
):
    original_read = export.read_format
    monkeypatch.setattr(
        export,
        "read_format",
        lambda *args: original_read(*args).replace("acme", "emca"),
    )
    with pytest.raises(ReconciliationError, match="orc"):
        export.export_events(make_events_df(spark, [make_event()]), output, ["orc"])


@pytest.mark.parametrize(
    ("file_format", "start"), [("json", '{"event_time"'), ("csv", HEADER)]
)
def test_text_exports_are_compressed(spark, output, file_format, start):
    events = make_events_df(spark, [make_event(second=n) for n in range(500)]).coalesce(
        1
    )
    export.export_events(events, output, [file_format])
    (path,) = Path(output).rglob("part-*")
    text = gzip.decompress(path.read_bytes()).decode()
    assert text.startswith(start) and path.stat().st_size < len(text) / 5


def test_brand_analytics_upsert_is_idempotent(spark, output):
    events = make_events_df(spark, [make_event(), make_event("purchase")])
    for outcome in ("inserted", "replaced"):
        expected = [("acme", 1, 0, 1, 10.0, 0.0, 100.0, outcome)]
        assert_rows(upsert_brand_analytics(events, output), expected)


def test_clean_archive_reconciles_row_counts_and_is_overwritten_on_rerun(spark, output):
    rows = [
        make_event(),
        make_event(),
        make_event(second=86400),
        *[make_event(event_time="soon")] * 3,
    ]
    assert archive.build_clean_archive(make_events_df(spark, rows), output)[1:] == (
        6,
        3,
        1,
        2,
    )
    assert (
        spark.read.parquet(f"{output}/clean_events/event_date={NEXT_DAY}").count() == 1
    )
    rebuilt = archive.build_clean_archive(make_events_df(spark, [make_event()]), output)
    assert_rows(rebuilt.archive.select("event_date"), [(DAY,)])


def test_backfill_merge_is_idempotent(spark, output):
    archive.write_history(make_events_df(spark, [make_event(brand=None)] * 2), output)
    duplicate = make_event(brand=None, event_time="01/03/2024 10:00:00")
    backfill_df = make_events_df(
        spark,
        [duplicate, make_event(), make_event(), make_event(event_time="2024-03-01")],
    )
    assert_rows(archive.merge_backfill(backfill_df, output), [(DAY, 2, 3, 1, 3)])
    assert_rows(archive.merge_backfill(backfill_df, output), [(DAY, 3, 3, 0, 3)])
    assert spark.read.parquet(f"{output}/backfill_quarantine/backfill").count() == 1


def test_date_filter_prunes_partitions(spark, output):
    archive.write_history(
        make_events_df(spark, [make_event(), make_event(second=86400), {}]), output
    )
    # This deliberately corrupt file fails the scan unless its partition is pruned.
    Path(output, f"history/event_date={NEXT_DAY}/damaged.parquet").write_text(
        "not Parquet"
    )
    history = archive.read_history(spark, output)
    assert (
        len(history.where(archive.date_partition_filter([str(DAY), None])).collect())
        == 2
    )


def test_erasure_is_complete_idempotent_and_preserves_other_data(spark, output):
    retained = [
        make_event(user_id="stays"),
        make_event(user_id="stays", second=2 * 86400),
    ]
    erased = [make_event(), make_event(second=86400), make_event(event_time=None)]
    archive.write_history(make_events_df(spark, retained + erased), output)
    unaffected_files = {
        f for f in archive.read_history(spark, output).inputFiles() if "-03-03/" in f
    }
    request_rows = [
        (n, user, START.replace(tzinfo=UTC))
        for n, user in enumerate(["u1", "u1", "stays "])
    ]
    requests = make_df(
        spark, "request_id bigint, user_id string, requested_at timestamp", request_rows
    )

    for expected_total in (3, 0):
        report = erasure.erase_users(requests, output)
        assert report.agg(F.sum("erased")).first()[0] == expected_total
        stored_df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{output}/history"
        )
        assert_rows(
            stored_df.select(*EVENT_COLUMNS), [tuple(row.values()) for row in retained]
        )
        assert unaffected_files and unaffected_files <= set(stored_df.inputFiles())
        receipts = AppendTable(spark, f"{output}/{erasure.RECEIPTS}").read()
        assert_rows(
            receipts.select("request_id", "events_erased"), [(0, 3), (1, 3), (2, 0)]
        )


def test_erasure_recovers_from_interrupted_overwrite_without_data_loss(
    spark, output, monkeypatch
):
    retained = [
        make_event(user_id="stays"),
        make_event(user_id="stays", event_time=None),
    ]
    archive.write_history(
        make_events_df(spark, [*retained, make_event(), make_event(event_time=None)]),
        output,
    )
    requests = make_df(spark, "request_id bigint, user_id string", [(1, "u1")])
    original_write = stores.write_partitioned

    def fail_after_delete(df, root, name, column, replace):
        original_write(df.limit(0), root, name, column, replace="all")
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(stores, "write_partitioned", fail_after_delete)
        erasure.erase_users(requests, output)
    erasure.erase_users(requests, output)
    history = archive.read_history(spark, output).select(*EVENT_COLUMNS)
    assert_rows(history, [tuple(row.values()) for row in retained])


def test_erasure_removes_user_from_all_derived_store_files(spark, topic, send, output):
    def read_as_text(path):
        if path.suffix == ".gz":
            return gzip.decompress(path.read_bytes()).decode()
        reader = {".parquet": pq.read_table, ".orc": orc.read_table}.get(path.suffix)
        return str(reader(path).to_pylist()) if reader else path.read_text()

    def count_occurrences(user):
        return sum(
            read_as_text(path).count(user) for path in Path(output).rglob("part-*")
        )

    users = ["first-to-go", "next-to-go", "stays"]
    overrides = [{}, {"event_time": None}]
    rows = [
        make_event(user_id=user, product_id=user[0], **override)
        for user in users
        for override in overrides
    ]
    events = save_table(make_events_df(spark, rows), f"{output}-input", "events")
    archive.build_clean_archive(events, output)
    export.export_events(events, output)
    report_from_sample(events, output, one_in=1)
    recommend_as_of(events, NEXT_DAY, output)
    for batch in (rows[:2], rows[2:]):
        send(*batch)
        archive_messages(spark, topic, output)

    retained_count = count_occurrences("stays")
    for user, expected_store_count in [
        ("first-to-go", 10),
        ("next-to-go", 10),
        ("next-to-go", 0),
    ]:
        report = erasure.erase_from_stores(
            make_df(spark, "user_id string", [(user,)]), output
        )
        assert report.where("erased > 0").count() == expected_store_count
        assert report.where("rows_after != rows_before - erased").isEmpty()
        assert (count_occurrences(user), count_occurrences("stays")) == (
            0,
            retained_count,
        )


@pytest.mark.parametrize(
    ("codec", "suffix"), [(None, ".gz"), ("bzip2", ".bz2"), ("none", ".csv")]
)
def test_erasure_preserves_export_compression(spark, output, codec, suffix):
    events = make_events_df(spark, [make_event(), make_event(user_id="stays")])
    export.export_events(events, output, ["csv"], codec)
    report = erasure.erase_from_stores(
        make_df(spark, "user_id string", [("u1",)]), output
    )
    assert_rows(report.where("rows_before > 0"), [("export_csv", 2, 1, 1, 1)])
    assert {path.suffix for path in Path(output, "events_as_csv").glob("part-*")} == {
        suffix
    }


def test_erasure_can_delete_all_rows_from_store(spark, output):
    archive.build_clean_archive(
        make_events_df(spark, [make_event(), make_event(second=86400)]), output
    )
    report = erasure.erase_from_stores(
        make_df(spark, "user_id string", [("u1",)]), output
    )
    assert_rows(report.where("rows_before > 0"), [("clean_archive", 2, 2, 1, 0)])


def test_daily_summary_ingests_each_file_once(spark, write_csv, output):
    def refresh_summary(dataset):
        summary = DailyBrandSummary(spark, output)
        summary.add_history(make_events_df(spark, [make_event()]))
        summary.add_new_files(dataset)
        return collect_rows(summary.read())

    write_csv(name="only a header.csv")
    assert refresh_summary(write_csv(make_event("purchase"))) == [
        (DAY, "acme", 2, 1, 0, 1, 10.0, 100.0)
    ]
    write_csv(make_event(brand="never read again"))
    updated_dataset = write_csv(make_event(), name="b 100% ü.csv")
    assert refresh_summary(updated_dataset) == [(DAY, "acme", 3, 2, 0, 1, 10.0, 50.0)]
    assert DailyBrandSummary(spark, output).add_next_files(write_csv(), 10) == 0
