"""Multi-batch streaming tests: late data, updates, restarts and failures."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import timestamp_at, make_event, make_events_df
from tests.compare import assert_rows, collect_rows
from tillstream.jobs import monitors, publishing, stream_events
from tillstream.jobs.live_recommendations import refresh_recommendations
from tillstream.jobs.serving import upsert_event_counts
from tillstream.jobs.stream_metrics import run_metrics
from tillstream.queries import streams
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import live
from tillstream.streaming.runner import run_streams, start_stream
from tillstream.streaming.sinks import batch_sink, callback_sink, console_sink
from tillstream.streaming.windows import WindowConfig, windowed_event_counts


@pytest.fixture
def counts(spark, topic):
    stream = windowed_event_counts(decode_events(topic.read_stream(spark)))
    return stream.select("window_start", "event_count")


def views(*seconds):
    return [make_event(second=second) for second in seconds]


def read_printed_rows(output, name, batch_id):
    files = sorted(
        Path(output, f"metrics/{name}_printout/batch-{batch_id}").glob("part-*")
    )
    return [
        line.split(" | ") for file in files for line in file.read_text().splitlines()
    ]


def test_micro_batches_emit_updates_and_drop_late_events(spark, send, counts, output):
    emitted = []
    sink = callback_sink(
        counts, lambda df, _: emitted.append(sorted(collect_rows(df))), output
    )
    for seconds in [(0, 1), (1, 30), (31,), (1, 25)]:
        send(*views(*seconds))
        run_streams(spark, sink)
    assert emitted == [
        [(timestamp_at(0), 2)],
        [(timestamp_at(0), 3), (timestamp_at(30), 1)],
        [(timestamp_at(30), 2)],
        [(timestamp_at(24), 1)],
    ]


def test_window_closes_exactly_at_watermark(spark, topic, send, output):
    for seconds in [(30,), (19, 20)]:
        send(*views(*seconds), b"not JSON")
        tables = run_metrics(spark, topic, output)
    for table in tables.values():
        assert_rows(
            table.read().select("window_start"),
            [(timestamp_at(20),), (timestamp_at(30),)],
        )


def test_closed_windows_are_evicted_from_state(spark, send, counts, output):
    sink = batch_sink(counts, UpsertTable(spark, output, ["window_start"]))
    for seconds in [range(0, 200, 2), (200,)]:
        send(*views(*seconds))
        query = start_stream(spark, sink)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 7


def test_replay_after_failure_between_write_and_commit_is_idempotent(
    spark, send, counts, output
):
    class FailAfterWriteTable(UpsertTable):
        def write(self, df, batch_id=None):
            super().write(df, batch_id)
            raise OSError("stopped on purpose")

    send(*views(0, 1))
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_streams(
            spark,
            batch_sink(counts, FailAfterWriteTable(spark, output, ["window_start"])),
        )
    send(*views(1))
    table = UpsertTable(spark, output, ["window_start"])
    run_streams(spark, batch_sink(counts, table))
    assert_rows(table.read(), [(timestamp_at(0), 3)])


def test_executors_print_every_updated_row(spark, topic, send, output, monkeypatch):
    monkeypatch.setattr(streams, "event_topic", lambda _: topic)
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: output)
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    send(*views(*range(0, 2400, 2)))
    assert streams.stream_metrics_job(spark, "unused").count() == 3600
    for name in ("event_counts", "brand_metrics", "category_metrics"):
        header, *lines = read_printed_rows(output, name, 0)
        assert (
            len({line[header.index("window_start")] for line in lines})
            == len(lines)
            == 1200
        )


def test_micro_batch_is_printed_once_across_restart(
    spark, topic, send, output, monkeypatch
):
    send(*views(0, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Division"
    ):
        patch.setattr(UpsertTable, "write", lambda *_: 1 / 0)
        run_metrics(spark, topic, output, ["event_counts"], printout=True)
    send(*views(1))
    run_metrics(spark, topic, output, ["event_counts"], printout=True)
    for batch_id, count in enumerate(["2", "3"]):
        header, *lines = read_printed_rows(output, "event_counts", batch_id)
        assert [line[header.index("event_count")] for line in lines] == [count]


def test_rejects_table_with_missing_micro_batches(spark, topic, send, output):
    send(make_event())
    run_metrics(spark, topic, output, ["event_counts"])
    send(make_event())
    with pytest.raises(StreamingQueryException, match="out of step"):
        run_metrics(spark, topic, output, ["event_counts", "brand_metrics"])


def test_sink_failure_stops_all_queries(spark, send, counts, output):
    send(*views(0))
    healthy_sink = console_sink(counts, "healthy", f"{output}/a")
    failing_sink = callback_sink(counts, lambda df, batch_id: 1 / 0, f"{output}/b")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_streams(spark, healthy_sink, failing_sink, every="1 second")
    assert not spark.streams.active


def test_streams_preserve_session_config(spark, send, counts, output, capsys):
    original_conf = spark.conf.getAll
    send(*views(0))
    run_streams(spark, console_sink(counts, "printed_counts", output))
    assert spark.conf.getAll == original_conf
    assert "printed_counts" in capsys.readouterr().out


def test_table_is_readable_while_stream_runs(spark, send, counts, output):
    table = UpsertTable(spark, output, ["window_start"])
    query = start_stream(spark, batch_sink(counts, table), every="100 milliseconds")
    try:
        for sent_count in (1, 2):
            send(*views(0))
            time.sleep(0.2)
            query.processAllAvailable()
            assert_rows(
                UpsertTable(spark, output, table.key).read(),
                [(timestamp_at(0), sent_count)],
            )
    finally:
        query.stop()


def test_live_counts_are_independent_of_batch_boundaries(spark, topic, send, output):
    send(make_event("cart"), make_event("wishlist"), arrival=9000)
    send(make_event(), b"{", arrival=0.5)
    send(make_event(), arrival=0.9)
    send({}, arrival=3)
    rate_limited_topic = FolderTopic(topic.path, files_per_delivery=1)
    monitors.DASHBOARD.run(spark, rate_limited_topic, output)
    buckets = monitors.DASHBOARD.table(spark, output).read()
    assert_rows(
        buckets,
        [
            (timestamp_at(0), 2, 0, 0),
            (timestamp_at(3), 0, 0, 0),
            (timestamp_at(9000), 0, 1, 0),
        ],
    )
    assert live.live_totals(buckets, n=2).first() == (0, 1, 0)
    assert live.live_totals(buckets, n=None).first() == (2, 1, 0)


def test_topic_without_files_returns_empty_results(spark, topic, output):
    assert monitors.DASHBOARD.run(spark, topic, output).count() == 0
    assert run_metrics(spark, topic, output)["brand_metrics"].read().count() == 0
    assert stream_events.link_purchases(spark, topic, output).count() == 0
    with pytest.raises(FileNotFoundError):
        monitors.TRENDS.table(spark, output).read()


def test_serving_upsert_overwrites_counts_instead_of_incrementing(
    spark, topic, send, output
):
    stale_df = spark.sql(
        "SELECT '20240301_100000' row_key, 9L views, 9L carts, 9L purchases, 9D total_value"
    )
    for _ in range(2):
        send(make_event())
        table = upsert_event_counts(spark, topic, output, stale_df)
    assert_rows(table.read(), [("20240301_100000", 2, 0, 0, 20.0)])


def test_consumer_gets_latest_metric_revision(spark, topic, send, output):
    metrics_topic = FolderTopic(f"{output}/metrics")
    for events in ([make_event(), make_event(None), make_event("")], [make_event()]):
        send(*events)
        publishing.publish_metrics(spark, topic, metrics_topic, output)
    assert metrics_topic.read(spark).count() == 4
    latest = publishing.get_latest_metrics(metrics_topic.read(spark))
    assert_rows(
        latest.select("event_type", "event_count"), [("view", 2), (None, 1), ("", 1)]
    )


def test_archive_stores_each_message_once_and_keeps_invalid_payloads(
    spark, topic, send, output
):
    for payloads in ([make_event(), b"\xff"], [{}], []):
        send(*payloads)
        archived = stream_events.archive_messages(spark, topic, output)
    expected = [(0, "ok", None), (1, "undecodable", b"\xff"), (2, "bad_time", b"{}")]
    assert_rows(archived.select("msg_offset", "status", "msg_value"), expected)


def test_deduplicates_across_restarts_and_state_eviction(spark, topic, send, output):
    for seconds in [(0, 0), (0, 1), (100,), (0, 100)]:
        send(*views(*seconds))
        deduplicated = monitors.DISTINCT_EVENTS.run(spark, topic, output)
    assert_rows(deduplicated, [tuple(view.values()) for view in views(0, 1, 100)])


def test_visit_extends_across_micro_batches(spark, topic, send, output):
    for seconds in [(100,), (1900, 3701)]:
        send(*views(*seconds))
        visits = monitors.VISITS.run(spark, topic, output)
    actual = visits.select("visit_start", "visit_end", "event_count")
    assert_rows(
        actual,
        [
            (timestamp_at(100), timestamp_at(1900), 2),
            (timestamp_at(3701), timestamp_at(3701), 1),
        ],
    )


def test_only_abandoned_carts_alert_once_as_any_event_advances_watermark(
    spark, topic, send, output
):
    def send_and_collect_alerts(*events):
        send(*events)
        return collect_rows(stream_events.alert_abandoned_carts(spark, topic, output))

    carts = [
        make_event("cart", price=5.0),
        make_event("cart", price=7.0),
        make_event("cart", product_id="2"),
    ]
    assert send_and_collect_alerts(*carts, make_event("wishlist", 20)) == []
    assert (
        send_and_collect_alerts(
            make_event("purchase", 1800, product_id="2"), make_event("purchase", 1810)
        )
        == []
    )
    alert = ("u1", "1", timestamp_at(0), timestamp_at(1800), 7.0)
    assert send_and_collect_alerts(make_event("view", 1811, user_id=None)) == [alert]
    assert send_and_collect_alerts(make_event("view", 9000), *carts) == [alert]


def test_purchase_joins_views_from_earlier_and_later_batches(
    spark, topic, send, output
):
    for events in (views(0, 1), [make_event("purchase", 1801)], views(1801, 1802)):
        send(*events)
        links = stream_events.link_purchases(spark, topic, output)
    assert_rows(links.select("view_offset", "lag_seconds"), [(1, 1800), (3, 0)])


def test_recommendations_update_with_user_interactions(spark, topic, send, output):
    users_by_product = {"1": "abc", "2": "ab", "3": "a"}
    history = [
        make_event(product_id=p, user_id=u)
        for p, users in users_by_product.items()
        for u in users
    ]

    def send_and_recommend(*events):
        send(*events)
        recommendations = refresh_recommendations(
            make_events_df(spark, history), topic, output, k=1
        )
        return sorted(collect_rows(recommendations.select("user_id", "product_id")))

    other_user_event = make_event(user_id="u2", product_id="new")
    assert send_and_recommend(make_event(product_id="1"), other_user_event) == [
        ("u1", "2"),
        ("u2", "1"),
    ]
    assert send_and_recommend(make_event(product_id="2")) == [("u1", "3"), ("u2", "1")]
    assert send_and_recommend(make_event(product_id="3")) == [("u2", "1")]


def test_latency_includes_partition_lagging_by_two_hours(spark, topic, send, output):
    for arrival, produced_second in [(10, 9), (7210, 7210), (20, 17)]:
        send(
            {"produced_at": timestamp_at(produced_second).isoformat()}, arrival=arrival
        )
        latency_by_minute = monitors.LATENCY.run(spark, topic, output)
    first_minute = (
        timestamp_at(0),
        2,
        2,
        1,
        1_000_000,
        3_000_000,
        3_000_000,
        3_000_000,
    )
    assert_rows(
        latency_by_minute, [first_minute, (timestamp_at(7200), 1, 1, 0, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize(("max_lead", "counted"), [(None, 0), (60, 50)])
def test_future_event_causes_late_row_warning_unless_filtered(
    spark, topic, send, output, caplog, capsys, max_lead, counted
):
    window_config = WindowConfig(max_lead_seconds=max_lead)
    for events in (
        [make_event(event_time="2037-01-01 00:00:00 UTC")],
        views(*range(-100, 0, 2)),
    ):
        send(*events)
        tables = run_metrics(spark, topic, output, ["event_counts"], window_config)
    assert (
        tables["event_counts"].read().filter("year(window_start) = 2024").count()
        == counted
    )
    assert capsys.readouterr().out.count("event_counts | 1 ") == counted
    assert ("dropped 50 late rows" in caplog.text) == (max_lead is None)


def test_join_keeps_initial_shard_count_across_restarts(spark, topic, send, output):
    for events, shards in [(views(*range(20)), 7), ([make_event("purchase", 20)], 2)]:
        send(*events)
        links = stream_events.link_purchases(spark, topic, output, shards=shards)
    assert links.count() == 20
