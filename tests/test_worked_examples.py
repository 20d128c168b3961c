"""Small edge-case tests for each query, with hand-computed expected results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    make_arrow_table,
    timestamp_at,
    make_event,
    make_events_df,
    make_df,
    message,
)
from tests.compare import assert_rows
from tillstream.jobs.experiments import build_experiment_report
from tillstream.operators.profiling import describe_columns, describe_table
from tillstream.queries.catalog import get_query_registry
from tillstream.schema import EVENT_SCHEMA, MESSAGE_SCHEMA

DAY = 86400
FRIDAY = date(2024, 3, 1)
MIDNIGHT_OFFSET_SECONDS = 14 * 3600


@pytest.fixture
def query(spark, tmp_path, setting):
    """Run a registered query on the given historical events, backfill events and topic messages."""
    setting("spark.sql.shuffle.partitions", "2")

    def run(name, events=(), backfill=(), messages=()):
        for table, rows, schema in [
            ("shop_events", events, EVENT_SCHEMA),
            ("backfill_events", backfill, EVENT_SCHEMA),
            ("event_messages", messages, MESSAGE_SCHEMA),
        ]:
            pq.write_table(
                make_arrow_table(list(rows), schema), tmp_path / f"{table}.parquet"
            )
        return get_query_registry()[name](spark, str(tmp_path))

    return run


def session(session_id, *steps, **fields):
    return [
        make_event(event_type, second, user_session=session_id, **fields)
        for event_type, second in steps
    ]


def test_session_metrics(query):
    events = [
        *[make_event("purchase")] * 2,
        make_event(user_id="u2"),
        make_event("PURCHASE", user_id="", user_session="s2"),
        make_event(user_id="u3", user_session=""),
    ]
    assert_rows(query("session_metrics", events), [(3, 2, 0.67, 2.0, 1, 50.0)])


def test_session_durations(query):
    events = session("a", ("purchase", 0), ("view", 5), ("purchase", 5), ("cart", 7200))
    events += session("b", ("purchase", 0), ("view", 1))
    expected = [
        ("a", 4, timestamp_at(0), timestamp_at(7200), 7200, True, 0),
        ("b", 2, timestamp_at(0), timestamp_at(1), 1, True, None),
    ]
    assert_rows(
        query("session_durations", [*events, make_event(event_time="")]), expected
    )


def test_ordered_session_funnel(query):
    events = session("same second", ("purchase", 0), ("cart", 0), ("view", 0))
    events += session(
        "bought before the cart",
        ("view", 0),
        ("purchase", 1),
        ("cart", MIDNIGHT_OFFSET_SECONDS),
    )
    events += session("other product", ("view", 0))
    events += session("other product", ("cart", 1), product_id="2")
    events += session("no view", ("cart", 0))
    assert_rows(
        query("ordered_session_funnel", events), [(FRIDAY, 4, 3, 2, 1, 66.67, 50.0)]
    )


def test_session_paths(query):
    events = session("a", ("purchase", 0), ("view", 0), ("view", 3599), ("view", 3600))
    events += session("b", ("cart", 0), ("wishlist", 1), ("cart", 2)) + session(
        "c", ("other", 0)
    )
    expected = [("view>purchase>view", 3, 1, 50.0), ("cart", 1, 1, 50.0)]
    assert_rows(query("session_paths", events), expected)


def test_view_to_purchase_lag(query):
    events = session("a", ("purchase", 0), ("view", 1), ("view", 1))
    events += session(
        "b", ("view", DAY), ("purchase", DAY), ("purchase", DAY), ("view", DAY + 1)
    )
    expected = [
        ("u1", "1", timestamp_at(0), 1, 0, None, None),
        ("u1", "1", timestamp_at(DAY), 2, 3, DAY - 1, 0),
    ]
    assert_rows(query("view_to_purchase_lag", events), expected)


def test_cohort_retention(query):
    monday = 2 * DAY + MIDNIGHT_OFFSET_SECONDS
    events = [make_event(second=monday - 1, user_id=user) for user in "abc"]
    events += [make_event("purchase", monday, user_id=user) for user in "aad"]
    week1, week2 = date(2024, 2, 26), date(2024, 3, 4)
    expected = [
        (week1, 0, 3, 3, 0, 100.0),
        (week1, 1, 3, 1, 1, 33.33),
        (week2, 0, 1, 1, 1, 100.0),
    ]
    assert_rows(query("cohort_retention", events), expected)


def test_user_value_segments(query):
    sales = [
        ("a", 0, 0.1),
        ("a", 0, 0.2),
        ("b", 0, 0.3),
        ("c", DAY, NAN),
        ("c", 31 * DAY, 9.0),
    ]
    events = [
        make_event("purchase", second, user_id=user, price=price)
        for user, second, price in sales
    ]
    actual = query("user_value_segments", events).select(
        "user_id", "recency_days", "segment"
    )
    assert_rows(actual, [("a", 31, "142"), ("b", 31, "112"), ("c", 30, "411")])


def test_brand_stats(query):
    events = [
        make_event(price=1.0),
        make_event(None, price=1.01),
        make_event(brand=None),
    ]
    expected = [("acme", 1, 1.01, 2.01), ("", 1, None, 0.0)]
    assert_rows(
        query("brand_stats", [*events, make_event(brand="", price=NAN)]), expected
    )


def test_brand_leaders(query):
    events = [make_event(brand=brand) for brand in ("b", "a", "Z", "c")] * 50
    events += [
        *[make_event(brand="small", price=999.0)] * 49,
        make_event("purchase", brand="c"),
    ]
    top_brands = query("brand_leaders", events).filter(
        "measure IN ('avg_price', 'total_value')"
    )
    by_price = [("avg_price", rank, brand, 10.0) for rank, brand in enumerate("Zab", 1)]
    by_value = [(1, "c", 510.0), (2, "Z", 500.0), (3, "a", 500.0)]
    assert_rows(top_brands, [*by_price, *(("total_value", *row) for row in by_value)])


def test_category_conversion(query):
    events = [
        *[make_event()] * 3,
        make_event("cart"),
        make_event("purchase", category_code=".x"),
    ]
    expected = [
        ("home", 4, 3, 1, 0, 66.67, 33.33, 0.0),
        ("", 1, 0, 0, 1, 16.67, None, None),
    ]
    assert_rows(
        query("category_conversion", [*events, make_event(category_code="")]), expected
    )


def test_category_drilldown(query):
    events = [make_event("purchase", category_code=".x"), make_event(category_code=".")]
    expected = [
        ("", None, 1, 2, 1, 0, 1, 10.0, 1),
        (".x", "", 2, 1, 0, 0, 1, 10.0, 1),
        (".", "", 2, 1, 1, 0, 0, 0.0, 1),
        ("uncategorized", None, 1, 1, 0, 0, 0, 0.0, 0),
    ]
    assert_rows(query("category_drilldown", [*events, {}]), expected)


def test_top_products_per_category(query):
    events = [
        make_event("purchase", product_id=p)
        for p in ("7", "7", "9", "10", "2", "3", "4", "8")
    ]
    events += [make_event(product_id="9"), make_event(product_id="0")]
    top_products = query("top_products_per_category", events)
    actual = top_products.select("place", "product_id", "purchase_share")
    assert_rows(
        actual, [(1, "7", 0.25), *zip(range(2, 6), ("9", "10", "2", "3"), [0.125] * 4)]
    )


def test_price_band_conversion(query):
    events = [
        make_event(price=-1.0),
        make_event("purchase", price=49.99),
        make_event("cart", price=50.0),
    ]
    expected = [
        ("0-50", 2, 1, 0, 1, 50.0, 0.0, 100.0, 49.99, 49.99),
        ("50-100", 1, 0, 1, 0, 25.0, None, None, 0.0, None),
        ("unknown", 1, 0, 0, 1, 25.0, None, None, 0.0, None),
    ]
    assert_rows(
        query("price_band_conversion", [*events, make_event("purchase", price=NAN)]),
        expected,
    )


def test_daily_trends(query):
    events = [make_event("purchase", day * DAY) for day in (0, 0, 6, 7)]
    actual = query("daily_trends", events).selectExpr(
        "day(event_date)", "revenue", "revenue_7d", "purchases_vs_last_week"
    )
    assert_rows(
        actual, [(1, 20.0, 20.0, None), (7, 10.0, 30.0, None), (8, 10.0, 20.0, 0.5)]
    )


def test_dashboard_filter_cube(query):
    cube = query(
        "dashboard_filter_cube", [make_event(brand=None), make_event(brand=""), {}]
    )
    assert cube.count() == 4 * 2 + 4
    by_brand = cube.filter("NOT by_date AND NOT by_category")
    actual = by_brand.select("by_brand", "brand", "event_count", "unique_users")
    assert_rows(actual, [(False, None, 2, 1), (True, None, 1, 1), (True, "", 1, 1)])


def test_product_price_history(query):
    prices = [(0, 5.0), (0, 9.0), (3600, 5.0), (7200, 0.0), (7201, 6.0), (DAY, 5.0)]
    actual = query(
        "product_price_history",
        [make_event(second=s, price=price) for s, price in prices],
    )
    closed_intervals = [
        (timestamp_at(0), timestamp_at(7201), 5.0, None),
        (timestamp_at(7201), timestamp_at(DAY), 6.0, 5.0),
    ]
    assert_rows(
        actual.drop("product_id"),
        [*closed_intervals, (timestamp_at(DAY), None, 5.0, 6.0)],
    )


def test_price_outliers_among_tiny_prices(query):
    actual = query(
        "price_outliers_by_category",
        [*[make_event(price=0.0)] * 8, make_event(price=1e-20)],
    )
    assert_rows(actual.selectExpr("price = 1e-20", "side"), [(True, "high")])


def test_price_sensitivity(query):
    events = [
        *[make_event()] * 2,
        make_event("cart"),
        *[make_event(price=20.0)] * 4,
        make_event("cart", price=20.0),
    ]
    events += [make_event("cart", price=5.0), make_event(category_code="garden")]
    expected = [
        ("home", 2, 6, 1, (1 / 4 - 1 / 2) / math.log(2)),
        ("garden", 1, 1, 0, None),
    ]
    assert_rows(query("price_sensitivity_model", events), expected)


def test_profile_drift(query):
    baseline = [make_event(brand=brand) for brand in ("a", "a", "b", None)]
    drift = query(
        "profile_drift", baseline, [make_event(brand=""), make_event(brand="c")]
    )
    assert_rows(drift.filter("distance > 0"), [("brand", 0.75, 0.25, 0.5, 1, 2)])


def test_daily_quality_checks(query):
    events = [
        *[make_event()] * 8,
        make_event(category_code=None),
        make_event(brand="", category_code=""),
    ]
    violated_rules = query("daily_quality_checks", events).filter("violations > 0")
    expected = [("has_brand", 10.0, True), ("has_category", 20.0, False)]
    assert_rows(violated_rules.select("rule", "violation_pct", "passed"), expected)


def test_topic_offset_audit(query):
    messages = [
        message(5, b"{}"),
        message(7, None),
        message(11, b"[1]"),
        message(9, b"{}", 0, 1),
    ]
    expected = [(0, 3, 0.75, 5, 11, 4, 2, 3, 2, 5), (1, 1, 0.25, 9, 9, 0, 0, 0, 0, 2)]
    assert_rows(query("topic_offset_audit", messages=messages), expected)


def test_message_lateness_profile(query):
    event_arrivals = [
        (make_event(second=100), 0),
        (make_event(), 0),
        (make_event(second=90), 1),
        (make_event("purchase", 89), 1),
    ]
    messages = [
        message(n, value, arrival, partition=n)
        for n, (value, arrival) in enumerate(event_arrivals)
    ]
    expected = [(0, 2, 1, 50.0), (2, 2, 1, 50.0), (10, 1, 1, 25.0)]
    expected += [(allowed_lateness, 0, 0, 0.0) for allowed_lateness in (60, 600, 3600)]
    assert_rows(query("message_lateness_profile", messages=messages), expected)


def test_live_rolling_totals(query):
    messages = [
        message(n, make_event("cart" if n == 0 else "view"), 60 * n) for n in range(101)
    ]
    latest = query("live_rolling_totals", messages=messages).filter(
        "cumulative_views >= 99"
    )
    actual = latest.select("bucket", "total_views", "total_carts", "cumulative_carts")
    assert_rows(
        actual, [(timestamp_at(5940), 99, 1, 1), (timestamp_at(6000), 100, 0, 1)]
    )


def test_traffic_spikes(query):
    minutes = [0] * 30 + [9] * 10 + [10] * 12 + [11] * 9
    messages = [message(n, {}, 60 * minute) for n, minute in enumerate(minutes)]
    expected = [(30, None, False), (10, None, False), (12, 4.0, True), (9, 2.2, False)]
    assert_rows(
        query("stream_traffic_spikes", messages=messages).drop("minute_start"), expected
    )


def test_trending_products(query):
    events = [
        make_event("cart", 299, product_id="9"),
        make_event("purchase", 300, product_id="10"),
        make_event(),
    ]
    actual = query("stream_trending_products", messages=map(message, range(3), events))
    expected = [
        (timestamp_at(-300), 1, "9"),
        (timestamp_at(0), 1, "10"),
        (timestamp_at(0), 2, "9"),
        (timestamp_at(300), 1, "10"),
    ]
    assert_rows(actual.select("window_start", "place", "product_id"), expected)


def test_experiment_report_from_given_assignments(spark):
    variants = {
        "a": "control",
        "b": "control",
        "c": "new",
        "d": "new",
        "e": "lonely",
        "f": "new",
    }
    rows = [("trial", *assignment) for assignment in variants.items()]
    assignments = make_df(
        spark, "experiment string, user_id string, variant string", rows
    )
    sales = [("a", -1), ("c", 0), ("d", 28 * DAY), ("f", 0)]
    events = [make_event(user_id=user) for user in "abcde"]
    events += [make_event("purchase", second, user_id=user) for user, second in sales]
    report = build_experiment_report(make_events_df(spark, events), assignments, FRIDAY)
    expected = [
        ("control", 2, 0, 0.0, 0.0, None, None),
        ("new", 2, 1, 0.5, 5.0, 1.0, 1.0),
        ("lonely", 1, 0, 0.0, 0.0, None, None),
    ]
    assert_rows(report.drop("experiment"), expected)


def test_describe_supports_arbitrary_schemas(spark):
    rows = [(1, "10", [1]), (3, "9", None), (None, "x", [])]
    df = make_df(spark, "`a.b` int, code string, tags array<int>", rows)
    expected = [
        ("a.b", 2, 2, 2.0, math.sqrt(2), None, None, 1.0, 3.0),
        ("code", 3, 2, 9.5, math.sqrt(0.5), "10", "x", None, None),
        ("tags", 2, 0, *[None] * 6),
    ]
    assert_rows(describe_columns(df), expected)
    assert_rows(
        describe_table(df.select("code")), [("code", 1, 3, 0, *[None] * 7, "10", "x")]
    )
