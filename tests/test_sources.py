"""Tests for readers, writers and serving tables."""

import json
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import HEADER, csv_line, make_event, make_events_df, make_df
from tests.compare import assert_rows, collect_rows
from tillstream.functions.prices import is_finite
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources import tables
from tillstream.sources.csv_export import (
    first_records,
    list_files,
    read_events_csv,
    read_lines,
)
from tillstream.sources.files import save_table
from tillstream.sources.formats import FILE_FORMATS, read_format, write_export
from tillstream.sources.messages import MESSAGE_FIELDS, decode_events, encode_events
from tillstream.sources.serving import AppendTable, CounterTable, UpsertTable
from tillstream.sources.topics import FolderTopic


@pytest.mark.parametrize("tables_at", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_files_and_line_table_yield_same_events(
    spark, request, tmp_path, tables_at, ending
):
    line_table = tables.export_path(request.getfixturevalue(tables_at))
    for file_id, lines in groupby(
        sorted(collect_rows(read_lines(spark, line_table))), lambda r: r[0]
    ):
        (tmp_path / f"{file_id}.csv").write_bytes(
            "".join(r[2] + ending for r in lines).encode()
        )
    assert_rows(
        read_events_csv(spark, str(tmp_path)),
        collect_rows(read_events_csv(spark, line_table)),
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "700")
    setting("spark.sql.files.openCostInBytes", "1")
    line_counts = {"a b.csv": 500, "c.csv": 3, "d.csv": 4}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    lines = read_lines(spark, str(tmp_path))
    expected = [
        (n, f"{name} {n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    assert_rows(lines.drop("file_id"), expected)
    assert_rows(
        lines.filter("line_text = 'a b.csv 77'").drop("file_id"), [(77, "a b.csv 77")]
    )
    assert_rows(
        lines.select("file_id").distinct(),
        collect_rows(list_files(spark, str(tmp_path))),
    )


def test_read_first_records_spans_multiple_files(spark, tmp_path):
    line = csv_line(make_event())
    for name, text in {"a": "", "b": f"\n{line}\n", "c": f"{line}\n" * 9}.items():
        (tmp_path / f"100% {name}").write_text(f"{HEADER}\n{text}")
    actual = first_records(spark, str(tmp_path), 3).selectExpr(
        "right(file_id, 1)", "line_no"
    )
    assert_rows(actual, [("b", 3), ("c", 2), ("c", 3)])


def test_csv_fields_are_mapped_by_position_not_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"x,y\n{csv_line(make_event())},extra\n \n{HEADER}\n"
    )
    second_header = tuple(None if name == "price" else name for name in EVENT_COLUMNS)
    assert_rows(
        read_events_csv(spark, str(tmp_path)),
        [tuple(make_event().values()), second_header],
    )


def test_blank_first_line_is_treated_as_header(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "300")
    events = [make_event(second=n) for n in range(20)]
    lines = "\n".join(map(csv_line, events))
    for name, header in {"blank": " \n", "usual": HEADER}.items():
        (tmp_path / name).write_text(f"{header}\n{lines}")
    assert_rows(
        read_events_csv(spark, str(tmp_path)),
        [tuple(row.values()) for row in events] * 2,
    )


def test_each_message_is_timestamped_at_send_time(spark, data_dir, output):
    topic = FolderTopic(output)
    topic.publish(encode_events(tables.shop_events(spark, data_dir)))
    distinct_counts = map(F.count_distinct, ("produced_at", "appended_at"))
    assert min(decode_events(topic.read(spark)).agg(*distinct_counts).first()) > 10


def test_messages_are_json_keyed_by_event_type(spark):
    events = make_events_df(spark, [make_event(category_code=None), make_event(None)])
    view_msg, null_type_msg = encode_events(events).collect()
    body = json.loads(view_msg.msg_value)
    assert (view_msg.msg_key, null_type_msg.msg_key, tuple(body)) == (
        b"view",
        None,
        MESSAGE_FIELDS,
    )
    produced_at = datetime.fromisoformat(body.pop("produced_at"))
    assert abs(datetime.now(UTC).replace(tzinfo=None) - produced_at) < timedelta(
        minutes=5
    )
    assert body == make_event(category_code="")


def test_events_round_trip_with_unique_offsets_across_publishes(
    spark, awkward_dir, output
):
    events = tables.shop_events(spark, awkward_dir).filter(is_finite())
    topic = FolderTopic(output + "[1],{a}")
    for _ in range(2):
        topic.publish(encode_events(events, key="user_id"))
    decoded = decode_events(topic.read(spark))
    assert_rows(decoded.select(*EVENT_COLUMNS), collect_rows(events.fillna("")) * 2)
    assert (
        decoded.select("partition_id", "msg_offset").distinct().count()
        == decoded.count()
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_formats_are_lossless(spark, awkward_dir, output, file_format):
    events = tables.shop_events(spark, awkward_dir)
    write_export(events, output, file_format)
    assert_rows(
        read_format(spark, output, file_format), collect_rows(events), tolerance=0
    )


@pytest.mark.parametrize("name", ["", "..", "../history", "a/b"])
def test_save_table_rejects_path_traversal(spark, output, name):
    with pytest.raises(ValueError, match="plain table name"):
        save_table(spark.range(1), output, name)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, n bigint", list(rows))


def test_upsert_replaces_whole_rows_and_ignores_duplicate_delivery(
    spark, output, pairs
):
    table = UpsertTable(spark, output, ["key"])
    table.write(pairs(("a", 1), ("b", 2), (None, 3)), "first")
    snapshot = table.read()
    table.write(pairs(("a", None), (None, 4)), "second")
    UpsertTable(spark, output, ["key"]).write(pairs(("a", 1)), "first")
    assert_rows(table.read(), [("a", None), ("b", 2), (None, 4)])
    assert_rows(snapshot, [("a", 1), ("b", 2), (None, 3)])


def test_failed_write_leaves_table_unchanged(spark, output, pairs):
    table = UpsertTable(spark, output, ["key"])
    table.write(pairs(("a", 1)))
    with pytest.raises(Exception, match="on purpose"):
        table.write(
            pairs(("a", 2)).filter(F.raise_error("on purpose").isNull()), "next"
        )
    assert_rows(table.read(), [("a", 1)])
    table.write(pairs(("a", 2)), "next")
    assert_rows(table.read(), [("a", 2)])


def test_read_ignores_uncommitted_files(spark, output, pairs):
    AppendTable(spark, output).write(pairs(("a", 1)))
    writer = pairs(("b", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{output}/revision=000000000001_0_stopped")
    assert_rows(AppendTable(spark, output).read(), [("a", 1)])


@pytest.mark.parametrize(("kind", "hot"), [(UpsertTable, 6), (CounterTable, 21)])
def test_compaction_preserves_rows(spark, output, pairs, kind, hot):
    for n in range(7):
        kind(spark, output, ["key"], fold_after=2).write(
            pairs(("hot", n), (str(n), 1)), f"d{n}"
        )
    table = kind(spark, output, ["key"])
    assert_rows(table.read(), [("hot", hot), *((str(n), 1) for n in range(7))])
    active_revisions = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_revisions = {Path(path).name for path in table.superseded()}
    assert len(active_revisions) == 3
    assert (
        superseded_revisions
        == {path.name for path in Path(output).iterdir()} - active_revisions
    )


def test_writer_deletes_only_its_own_compacted_revisions(
    spark, output, pairs, monkeypatch
):
    CounterTable(spark, output, ["key"]).write(pairs(("hot", 100)), "earlier")
    table = CounterTable(spark, output, ["key"], fold_after=2)
    for n in range(9):
        table.write(pairs(("hot", 1)), f"d{n}")
        table.release()
    assert len(table.deliveries()) == 10
    monkeypatch.setattr("tillstream.sources.serving.READER_GRACE_SECONDS", 0)
    table.release()
    assert table.deliveries() == CounterTable(spark, output, ["key"]).deliveries()
    assert table.deliveries() == ["earlier", "d7", "d8"]
    assert_rows(table.read(), [("hot", 109)])
