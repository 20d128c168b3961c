"""Test report and profiling operators against hand-computed results for ten events."""

import pytest
from pyspark.sql import functions as F

from tests.builders import HEADER, make_event, make_events_df, make_df
from tests.compare import assert_rows, collect_rows
from tillstream.operators import (
    brands,
    cleaning,
    funnel,
    prices,
    profiling,
    reports,
    users,
)
from tillstream.operators.events import events_sql, filter_by_type
from tillstream.sources.csv_export import read_csv_inferred, read_events_csv
from tillstream.streaming import windows

# Synthetic data: price band boundaries, a duplicate, a purchase without a view, and a
# malformed timestamp.
EXPORT_CSV = f"""{HEADER}
2024-03-01 10:00:00 UTC,view,1,11,home.kitchen.kettle,acme,49.99,7000000000000000001,s1
2024-03-01 10:00:01 UTC,view,1,11,home.kitchen.kettle,acme,49.99,7000000000000000002,s2
2024-03-01 10:00:01 UTC,view,1,11,home.kitchen.kettle,acme,49.99,7000000000000000002,s2
2024-03-01 10:00:02 UTC,cart,2,12,home.lamp,acme,50.00,7000000000000000001,s1
2024-03-01 10:00:05 UTC,purchase,2,12,home.lamp,acme,50.00,7000000000000000001,s1
2024-03-01 10:00:06 UTC,purchase,3,13,garden,bolt,1000.00,7000000000000000003,s3
2024-03-01 10:00:07 UTC,view,4,14,,,200.00,,s4
2024-03-01 10:00:30 UTC,view,5,13,garden,cove,,7000000000000000003,s5
2024-03-01 10:00:31 UTC,wishlist,6,13,garden,cove,100.00,7000000000000000003,s5
not a time,view,7,12,home.lamp,cove,500.00,7000000000000000001,s6
"""


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "events.csv"
    path.write_text(EXPORT_CSV)
    return str(path)


@pytest.fixture
def events(spark, export):
    return read_events_csv(spark, export)


def test_brand_report_is_sorted_by_revenue_with_nulls_last(events):
    assert collect_rows(reports.brand_report(events)) == [
        ("bolt", 0, 0, 1, 1000.0, None, None),
        ("acme", 3, 1, 1, 50.0, 33.33, 33.33),
        ("cove", 2, 0, 0, 0.0, 0.0, 0.0),
        (None, 1, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_views_with_null_price_are_counted(events):
    assert collect_rows(reports.views_per_brand(events))[1:] == [
        ("cove", 2, 500.0, 500.0),
        (None, 1, 200.0, 200.0),
    ]


def test_reports_group_by_top_level_category(events):
    expected = [("home", 6, 4, 1, 1), ("garden", 3, 1, 0, 1)]
    assert collect_rows(reports.category_report(events)) == expected
    assert collect_rows(profiling.category_distribution(events, n=1)) == [("home", 6)]


def test_price_bands_are_sorted_by_lower_bound(events):
    actual = collect_rows(prices.price_distribution(events).drop("band_no"))
    other_bands = [
        (band, 1) for band in ("100-200", "200-500", "500-1000", "1000+", "unknown")
    ]
    assert actual == [("0-50", 3), ("50-100", 2), *other_bands]


def test_conversion_rates_and_quality_score(events):
    assert collect_rows(funnel.conversion_rates(events)) == [
        (6, 1, 2, 16.67, 33.33, 200.0)
    ]
    assert collect_rows(profiling.quality_score(events)) == [
        (10, 9, 90, 4, 95.56, 60.0, 30.0)
    ]
    assert funnel.conversion_rates(filter_by_type(events, "VIEW")).first() == (
        0,
        0,
        0,
        None,
        None,
        None,
    )


def test_exact_quartiles_interpolate_and_approx_quartiles_do_not(spark):
    events = make_events_df(
        spark, [make_event(price=price) for price in (1.0, 2.0, 3.0, 10.0)]
    )
    quartiles = ("q1", "median", "q3")
    assert prices.price_stats_exact(events).select(*quartiles).first() == (
        1.75,
        2.5,
        4.75,
    )
    assert prices.price_stats_approx(events).select(*quartiles).first() == (
        1.0,
        2.0,
        3.0,
    )


def test_profiling_handles_ids_beyond_double_precision(spark, export, events):
    expected_stddev = pytest.approx((62 / 72) ** 0.5)
    is_user_id = F.col("column_name") == "user_id"
    assert profiling.cardinality(events).filter(is_user_id).first().distinct_count == 3
    assert (
        profiling.describe_columns(events).filter(is_user_id).first().stddev
        == expected_stddev
    )

    inferred = read_csv_inferred(spark, export)
    assert dict(inferred.dtypes)["user_id"] == "bigint"
    assert (
        profiling.describe_numeric(inferred).filter(is_user_id).first().stddev
        == expected_stddev
    )


def test_column_profile_supports_arbitrary_schema(spark):
    df = make_df(spark, "`a.b` int, flag boolean", [(1, None), (1, True)])
    assert_rows(
        profiling.column_profile(df),
        [
            ("a.b", 1, "int", True, 2, 0, 0.0, None, 100.0, 1, 50.0),
            ("flag", 2, "boolean", True, 2, 1, 50.0, None, 50.0, 1, 50.0),
        ],
    )


def test_windows_skip_invalid_timestamps_and_support_custom_duration(events):
    counts = windows.windowed_event_counts(events).orderBy("window_start").collect()
    assert (
        len(counts),
        sum(row.event_count for row in counts),
        counts[0].event_count,
    ) == (7, 9, 3)
    hourly = windows.windowed_category_metrics(events, windows.WindowConfig(3600))
    assert_rows(
        hourly.drop("window_start", "window_end"),
        [("home", 5, 3, 1), ("garden", 3, 1, 1)],
    )


def test_events_sql_runs_ad_hoc_query(events):
    result = events_sql(
        events, "SELECT max(price) FROM ecommerce_events WHERE brand = 'cove'"
    )
    assert result.first()[0] == 500.0


def test_fill_category_does_not_refill_codes(events):
    filled = cleaning.fill_category(events)
    assert filled.filter("was_filled").count() == 1
    assert cleaning.fill_category(filled).filter("was_filled").count() == 0


def test_price_at_iqr_threshold_is_not_an_outlier(spark):
    # In double precision, 0.3 + 3 * (0.3 - 0.1) is just below 0.9.
    values = [0.1] * 4 + [0.3] * 4 + [0.9, 0.91]
    events = make_events_df(spark, [make_event(price=price) for price in values])
    assert_rows(
        prices.price_outliers_by_category(events),
        [("11", "1", 0.91, "high", 0.1, 0.3, 1)],
    )


def test_independent_brands_and_categories_have_no_association(spark):
    rows = [make_event(brand=b, category_code=c) for b in "aab" for c in "xyyyzzz"]
    actual = brands.brand_category_affinity(make_events_df(spark, rows))
    assert_rows(actual.select("lift", "cramers_v"), [(1.0, 0.0)] * 6)


def test_detects_burst_across_hour_boundary(spark):
    rows = [make_event(second=3570 + 3 * n) for n in range(21)]
    [(_, count, peak, start, _)] = collect_rows(
        users.burst_activity_users(make_events_df(spark, rows))
    )
    assert (count, peak, f"{start:%T}") == (21, 20, "10:59:30")
