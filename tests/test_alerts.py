"""Test alerts, signals and the layered funnel on hand-computed cases across batches and restarts."""

from datetime import UTC, date

import pytest

from tests.builders import timestamp_at, make_event, make_events_df, make_df
from tests.compare import assert_rows, collect_rows
from tillstream.jobs.fraud_alerts import FraudRules, alert_fraud
from tillstream.jobs.health_alerts import watch_health
from tillstream.jobs.layered_funnel import LayeredFunnel
from tillstream.jobs.stock_signals import (
    PROMOTION_FEED_SCHEMA,
    STOCK_FEED_SCHEMA,
    run_stock_signals,
)
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import CounterTable


def test_alerts_are_raised_once_and_cleared_across_restarts(spark, topic, send, output):
    for batch, (num_malformed, num_valid) in enumerate(
        [(1, 19), (1, 1), (0, 0), (1, 20), (0, 1)]
    ):
        send(*[b"{"] * num_malformed, *[make_event()] * num_valid, arrival=1800 * batch)
        health_df = watch_health(spark, topic, output)
    states = health_df.filter("rule = 'undecodable'").select("delivery_start", "state")
    batch_starts = [timestamp_at(1800 * batch) for batch in (0, 1, 3, 4)]
    assert_rows(states, zip(batch_starts, ["raised", "firing", "cleared", "ok"]))


def test_health_rules_at_boundary_values(spark, topic, send, output):
    send(make_event(second=30))
    watch_health(spark, topic, output)
    messages = [
        {"produced_at": timestamp_at(second).isoformat()}
        for second in (1798, 1797.999999)
    ]
    send(
        *(make_event(second=second) for second in (19, 20, 1810, 1811)),
        *messages,
        None,
        arrival=1800,
    )
    latest_df = watch_health(spark, topic, output).filter(
        "checked = 7 OR rule = 'idle'"
    )
    expected = {
        "undecodable": 1,
        "untimed": 2,
        "dropped": 1,
        "future": 1,
        "slow": 1,
        "idle": 29,
    }
    assert dict(collect_rows(latest_df.select("rule", "failed"))) == expected


def test_blind_buying_alert_spans_batches_and_is_retracted_by_late_event(
    spark, topic, send, output
):
    def send_and_get_alerts(*events):
        send(*events)
        return collect_rows(alert_fraud(spark, topic, output))

    purchases = [
        make_event("purchase", s, product_id=str(s))
        for s in (3550, 3551, 3580, 3590, 3610)
    ]
    expired_view = make_event("view", 3610 - 1801, product_id="3610")
    assert send_and_get_alerts(*purchases[:3], purchases[0], expired_view) == []
    assert send_and_get_alerts(*purchases[3:]) == [
        ("u1", "blind_buying", timestamp_at(3590), timestamp_at(3610), 2)
    ]
    assert send_and_get_alerts(make_event("cart", 3580 - 1800, product_id="3580")) == []


def test_late_match_merges_two_alert_sessions(spark, topic, send, output):
    def send_and_get_alerts(*seconds):
        send(
            *(
                make_event(second=second, product_id=p)
                for second in seconds
                for p in "12"
            )
        )
        return sorted(
            collect_rows(alert_fraud(spark, topic, output, rules=FraudRules(views=2)))
        )

    sessions = [row[2:] for row in send_and_get_alerts(0, 60, 121)]
    assert sessions == [
        (timestamp_at(0), timestamp_at(60), 2),
        (timestamp_at(121), timestamp_at(121), 1),
    ]
    assert send_and_get_alerts(90) == [
        ("u1", "scraping", timestamp_at(0), timestamp_at(121), 4)
    ]


def test_late_arriving_feeds_update_stock_signals(spark, topic, send, output):
    def append_to_feed(name, schema, rows):
        make_df(spark, schema, rows).write.mode("append").parquet(f"{output}/{name}")
        return spark.readStream.schema(schema).parquet(f"{output}/{name}")

    def send_and_get_signals(seconds, stock, promotions):
        send(*(make_event("purchase", second) for second in seconds))
        feeds = append_to_feed("levels", STOCK_FEED_SCHEMA, stock), append_to_feed(
            "offers", PROMOTION_FEED_SCHEMA, promotions
        )
        signals_df = run_stock_signals(
            decode_events(topic.read_stream(spark)), *feeds, output
        )
        return signals_df.select(
            "msg_offset", "stock_left", "signal", "promotion_start"
        )

    assert_rows(
        send_and_get_signals([3700, 3700], [], []),
        [(n, None, None, None) for n in (0, 1)],
    )
    stock = [
        ("1", timestamp_at(0).replace(tzinfo=UTC), 9),
        ("1", timestamp_at(3600).replace(tzinfo=UTC), 2),
    ]
    updated_df = send_and_get_signals(
        [3699, 3100], stock, [("1", timestamp_at(3100).replace(tzinfo=UTC))]
    )
    promotion_rows = [
        (3, 8, "ok", timestamp_at(3100)),
        (2, 1, "ok", timestamp_at(3100)),
    ]
    assert_rows(
        updated_df,
        [*promotion_rows, (0, 0, "sold_out", None), (1, -1, "oversold", None)],
    )


def test_take_over_is_atomic_and_idempotent(spark, topic, send, output, monkeypatch):
    funnel = LayeredFunnel(spark, output)
    day = date(2024, 3, 1)
    funnel.load_history(make_events_df(spark, [make_event(brand=None)] * 2))
    duplicate_event = make_event(brand="", event_time="2024-03-01 11:00:00 +01:00")
    send(duplicate_event, *[make_event("purchase", brand="")] * 2, arrival=59.9)
    send(duplicate_event, arrival=60)
    funnel.stream(topic)

    cutoff = timestamp_at(60).replace(tzinfo=UTC)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CounterTable, "write", lambda *args: 1 / 0)
        funnel.take_over(topic, cutoff)
    assert_rows(funnel.view(), [(day, None, 2, 4, 4, 0, 2, 20.0)])
    for _ in range(2):
        LayeredFunnel(spark, output).take_over(topic, cutoff)
        assert_rows(funnel.view(), [(day, None, 3, 1, 3, 0, 1, 10.0)])
