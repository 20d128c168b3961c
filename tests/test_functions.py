"""Tests for column expressions using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tests.builders import INFINITY, NAN, make_df
from tests.compare import collect_rows
from tillstream.functions import measures, prices, text, time
from tillstream.functions.columns import floor_divide

TEN_AM = datetime(2024, 3, 1, 10)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, setting):
    """Return a helper asserting that a single-column expression maps each input to its expected value."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_cases(expression, data_type, cases):
        input_df = make_df(spark, f"v {data_type}", [(value,) for value in cases])
        assert [
            row[0] for row in collect_rows(input_df.select(expression("v")))
        ] == list(cases.values())

    return assert_cases


def test_parse_event_time(check):
    valid = [
        "2024-03-01 10:00:00 UTC",
        "2024-03-01 10:00:00 GMT",
        "2024-03-01 15:30:00 +05:30",
    ]
    invalid = [
        "2024-03-01 10:00:00",
        "2024-3-1 10:00:00 UTC",
        "2023-02-29 10:00:00 UTC",
        "2024-03-01 24:00:00 UTC",
        "2024-03-01 10:00:00 UTC\n",
        "0000-01-01 00:00:00 UTC",
        "٢٠٢٤-03-01 10:00:00 UTC",
        "",
        None,
    ]
    check(
        time.parse_event_time,
        "string",
        dict.fromkeys(valid, TEN_AM) | dict.fromkeys(invalid),
    )


def test_detects_and_parses_timestamp_formats(check):
    cases = {
        "2024-03-01 10:00:00 UTC": ("zoned", TEN_AM),
        "2024-03-01T12:00:00+02:00": ("iso", TEN_AM),
        "2024-03-01T10:00:00.25": ("iso", TEN_AM.replace(microsecond=250_000)),
        "2024-03-10 02:30:00": ("plain", datetime(2024, 3, 10, 2, 30)),
        "01/03/2024 10:00:00": ("day_first", TEN_AM),
        "1709287200": ("epoch", TEN_AM),
        "30/02/2024 10:00:00": ("unreadable", None),
        "2024-03-01": ("unreadable", None),
    }
    check(
        time.time_format_of,
        "string",
        {raw: format_name for raw, (format_name, _) in cases.items()},
    )
    check(
        time.parse_time_any,
        "string",
        {raw: timestamp for raw, (_, timestamp) in cases.items()},
    )


@pytest.mark.parametrize(
    ("function", "spring", "before_1970"),
    [
        (time.utc_date, date(2024, 3, 10), date(1969, 12, 31)),
        (time.utc_week, date(2024, 3, 4), date(1969, 12, 29)),
        (time.time_label, "02:30:01", "23:59:59"),
        (time.window_key, "20240310_023001", "19691231_235959"),
        (time.send_time_text, "2024-03-10T02:30:01", "1969-12-31T23:59:59"),
    ],
)
def test_date_and_time_functions_use_utc(check, function, spring, before_1970):
    # 02:30 on 2024-03-10 falls in the session time zone's DST gap.
    cases = {"2024-03-10 02:30:01 UTC": spring, "1969-12-31 23:59:59 UTC": before_1970}
    check(lambda column: function(time.parse_event_time(column)), "string", cases)


def test_top_category(check):
    cases = {"a.b.c": "a", "garden": "garden", ".x": "", " ": " ", "": None, None: None}
    check(text.top_category, "string", cases)


def test_detects_missing_and_blank_values(check):
    check(
        lambda v: text.is_missing(v, DoubleType()),
        "double",
        {NAN: True, None: True, 0.0: False},
    )
    check(
        lambda v: text.is_missing(v, StringType()), "string", {"NaN": False, None: True}
    )
    check(text.is_blank, "string", {"": True, None: True, " ": False})


def test_parses_numeric_strings(check):
    invalid_cases = dict.fromkeys(
        [" 1", "1 ", "1d", "0x10", "9,50", "Infinity", "nan", ".", "1e", ""]
    )
    check(
        text.parse_number,
        "string",
        {"1e2": 100.0, "+.5": 0.5, "-5.": -5.0} | invalid_cases,
    )
    integer_cases = {
        "+007": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1.0": None,
    }
    check(text.parse_whole_number, "string", integer_cases)


def test_price_bands_include_lower_bound(check):
    cases = {
        -1.0: "0-50",
        49.99: "0-50",
        50.0: "50-100",
        1000.0: "1000+",
        INFINITY: "1000+",
    }
    check(prices.price_band, "double", cases | {NAN: "unknown", None: "unknown"})
    check(lambda v: prices.price_band(v, [9.5]), "double", {1.0: "0-9.5", 9.5: "9.5+"})


def test_price_flag_bounds_are_inclusive(check):
    cases = {
        0.01: "ok",
        5000.0: "ok",
        0.0: "too_low",
        INFINITY: "too_high",
        NAN: "missing",
    }
    check(prices.price_flag, "double", cases)


def test_percentage_rounds_half_up(check):
    check(
        lambda v: measures.percentage(F.lit(201), v),
        "bigint",
        {20_000: 1.01, 603: 33.33, 0: None},
    )


def test_floor_divide_is_exact_beyond_double_precision(check):
    check(lambda v: floor_divide(v, 2), "bigint", {2**62 + 3: 2**61 + 1, -3: -2})


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.005], 1.01),
        ([-2.675], -2.68),
        ([0.1, 0.2, NAN, INFINITY, None], 0.3),
        ([1e15, 0.01, -1e15], 0.01),
        ([1e300, 1.0], 1e300),
        ([None], 0.0),
    ],
)
def test_exact_sums(spark, values, expected):
    total = prices.round_to_cents(prices.exact_sum(), F.sum(prices.finite_or_null()))
    assert (
        make_df(spark, "price double", [(v,) for v in values]).agg(total).first()[0]
        == expected
    )
