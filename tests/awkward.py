"""Small test tables covering the edge cases that the schemas allow.

All data is synthetic, and the malformed values are intentional. Users, products and timestamps are
sampled from small pools so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    HEADER,
    INFINITY,
    NAN,
    START,
    make_arrow_table,
    timestamp_at,
    csv_line,
    make_event,
    message,
)
from tillstream.schema import EVENT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA

_FIELD_VALUES = {
    "event_type": ["view"] * 9
    + ["cart"] * 4
    + ["purchase"] * 3
    + ["VIEW", "wishlist", "", None],
    "product_id": ["1", "1", "1", "2", "3", "10", "9", "007", "a:b", "", None],
    "category_id": [
        "3300000000000000001",
        "3300000000000000002",
        "3300000000000000004",
        "",
        None,
    ],
    "category_code": [
        *["home.kitchen.kettle", "home.lamp", "garden", "garden.tools"] * 2,
        *[".hidden", "a..b.", " ", "küche.😀", "￮", "uncategorized", "", None],
    ],
    "brand": [
        *["acme", "bolt", "cove"] * 4,
        *["Acme", " acme", "café", "café", 'a "b", c\\', "null", "NaN", "", None],
    ],
    "price": [
        *[49.99, 50.0, 60.0, 75.5, 100.0] * 3,
        *[
            1.005,
            0.01,
            0.004,
            0.0,
            -0.0,
            -2.675,
            200.0,
            500.0,
            1000.0,
            5000.0,
            250000.75,
        ],
        *[NAN, INFINITY, -INFINITY, None],
    ],
    "user_id": [f"700000000000000000{n}" for n in "111234567"] + ["guest", "", None],
    "user_session": ["robot"] * 20
    + [f"s{n}" for n in range(60)]
    + ["x" * 5000, "", None],
}
_EDGE_CASE_TIMESTAMPS = [
    "2024-03-01 15:30:00 +05:30",
    "2024-03-01 09:30:00 -00:30",
    "2024-03-10 02:30:00 GMT",
    "1970-01-01 00:00:00 UTC",
    "1969-12-31 23:59:59 UTC",
    "2024-02-30 10:00:00 UTC",
    "2024-03-01 24:00:00 UTC",
    "2024-03-01 10:00:60 UTC",
    "0000-00-00 00:00:00 UTC",
    " 2024-03-01 10:00:00 UTC",
    "2024-03-01 10:00:00",
    "pending",
    "",
    None,
]
_ALTERNATE_FORMAT_TIMESTAMPS = [
    "2024-03-01T10:00:00Z",
    "2024-03-01T12:00:00+02:00",
    "2024-03-01T10:00:00.000001",
    "2024-03-01T10:00:00.1234567",
    "01/03/2024 10:00:00",
    "30/02/2024 10:00:00",
    "1709287200",
    "170928720",
    "2024-03-01",
]
_EDGE_CASE_CSV_LINES = [
    "",
    " \t ",
    HEADER,
    ",,,,,,,,",
    "," * 30_000,
    '"","view"',
    "#,view",
    '"2024-03-01 10:00:00 UTC","cart","1","2","a.b","x ""y""","1e2","u","s"',
    "2024-03-01 10:00:00 UTC,cart,1,2,a.b,x,+.5,u,s,extra",
    "2024-03-01 10:00:00 UTC,cart,1,2,a.b,x,5.,u,s,",
    *(
        f"2024-03-01 10:00:00 UTC,view,1,2,a.b,x,{price},u,s"
        for price in (
            '"9,50"',
            " 9.5",
            "9.5d",
            "0x1p3",
            "$9",
            "Infinity",
            "1e999",
            "nan",
        )
    ),
]
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"{}",
    b" {} \n",
    b"null",
    b"[{}]",
    b"{} trailing",
    b"{},{}",
    b'{"event_type": "view"',
    b"{'event_type': 'view'}",
    b'{"brand": "\xff"}',
    {**make_event(), "price": "9.5"},
    {**make_event(), "price": "NaN"},
    {**make_event(), "price": True},
    {**make_event(), "price": 7, "user_id": 7000000000000000001},
    {"Brand": "x", "context": {"brand": "y"}, "produced_at": "2024-03-01T10:00:00Z"},
]
_HALF_HOUR_BOUNDARY_OFFSETS = [0, 0, 1, 2, 9, 10, 11, 59, 60, 1741, 1789, 1790, 1799]
_MIDNIGHT_OFFSET_SECONDS = int((datetime(2024, 4, 2) - START).total_seconds())


def _events(
    rng: random.Random, count: int, half_hours: list[int], edge_case_times: list
) -> list[dict]:
    rows = []
    for _ in range(count):
        second = rng.choice(half_hours) * 1800 + rng.choice(_HALF_HOUR_BOUNDARY_OFFSETS)
        row = make_event(
            second=second,
            **{name: rng.choice(values) for name, values in _FIELD_VALUES.items()},
        )
        if rng.random() < 0.15:
            row["event_time"] = rng.choice(edge_case_times)
        rows += [row] * rng.choice([1] * 8 + [2, 5])
    return rows


def _history(rng: random.Random) -> list[dict]:
    half_hours = [-1, 0, 0, 1, 2, *range(-55 * 48, 35 * 48, 7 * 48), 48, 3 * 48 - 20]
    linked_user_events = [
        make_event(user_id=f"c{(n + step) * 7 % 41:02}", user_session=f"link{n}")
        for n in range(40)
        for step in (0, 1)
    ]
    edge_case_times = [
        *_EDGE_CASE_TIMESTAMPS,
        "2037-06-01 12:00:00 UTC",
        "2024-03-01 10:00:00 UTC\n",
    ]
    special_char_events = [
        make_event(brand=text) for text in ("a\nb", "a\r\nb", "\r", '""', " ", "\t")
    ]
    return [
        *_events(rng, 900, half_hours, edge_case_times),
        *linked_user_events,
        *special_char_events,
        {},
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    files = {
        7: [
            HEADER,
            *_EDGE_CASE_CSV_LINES,
            *map(csv_line, _events(rng, 150, [0, 48], _EDGE_CASE_TIMESTAMPS)),
        ],
        3: [
            HEADER,
            "",
            csv_line(make_event()),
            csv_line(make_event(user_id="-5", price=NAN)),
        ],
        4: [HEADER],
        9: [
            'id,"a,b",',
            "9223372036854775807,9223372036854775808",
            "9223372036854775804,1",
        ],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return rng.sample(lines, len(lines))


def _generate_messages(rng: random.Random) -> list[dict]:
    half_hours = [_MIDNIGHT_OFFSET_SECONDS // 1800 + n for n in (-2, -1, -1, 0, 0)]
    messages = []
    offsets = {0: 5_000_000_000, 1: -70, 8: 0}
    for value in [
        *_events(rng, 500, half_hours, _EDGE_CASE_TIMESTAMPS),
        *_EDGE_CASE_PAYLOADS,
    ]:
        arrival = _MIDNIGHT_OFFSET_SECONDS + rng.choice(
            [0, 0.5, 1, 1.999999, rng.randrange(-2000, 1500)]
        )
        if isinstance(value, dict):
            value = {
                "produced_at": timestamp_at(
                    arrival - rng.choice([-1, 0.25, 2, 3])
                ).isoformat(),
                **value,
            }
        partition = rng.choice([0, 0, 0, 1, 8])
        offsets[partition] += rng.choice([1] * 20 + [2, 5, 64, 3_000_000])
        messages.append(message(offsets[partition], value, arrival, partition))
    return messages


def _build_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    history = _history(rng)
    replayed_events = [
        {**row, "event_time": rng.choice(_ALTERNATE_FORMAT_TIMESTAMPS)}
        for row in history
        if row.get("event_time") == make_event()["event_time"]
    ]
    backfill = [
        *replayed_events,
        *_events(
            rng,
            100,
            [0, 40 * 48],
            [*_EDGE_CASE_TIMESTAMPS, *_ALTERNATE_FORMAT_TIMESTAMPS],
        ),
    ]
    counts = {"views": [5, None], "carts": [1, None], "purchases": [0, 2]}
    rates = {"view_to_cart_rate": [20.0, None], "view_to_purchase_rate": [0.0, None]}
    window_keys = ["20240402_000000", "20200101_000000"]
    erasure_user_ids = [
        "7000000000000000001",
        "7000000000000000001",
        "guest ",
        "unknown",
        "",
        None,
    ]
    return {
        "shop_events": make_arrow_table(history, EVENT_SCHEMA),
        "backfill_events": make_arrow_table(backfill, EVENT_SCHEMA),
        "event_csv_lines": make_arrow_table(_generate_csv_lines(rng), LINE_SCHEMA),
        "event_messages": make_arrow_table(_generate_messages(rng), MESSAGE_SCHEMA),
        "stored_event_counts": pa.table(
            {"row_key": window_keys, **counts, "total_value": [1.5, None]}
        ),
        "stored_brand_analytics": pa.table(
            {"brand": ["acme", "retired"], **counts, "revenue": [1.5, None], **rates}
        ),
        "orders": pa.table(
            {"a.b": [None, "", "10", "9"], "day": [START.date(), None] * 2}
        ),
        "lineitem": pa.table(
            {"whole": [1, None, 4, 4], "real": [NAN, INFINITY, None, -0.5]}
        ),
        "erasure_requests": pa.table(
            {
                "request_id": range(len(erasure_user_ids)),
                "user_id": erasure_user_ids,
                "requested_at": [START.replace(tzinfo=UTC)] * len(erasure_user_ids),
            }
        ),
    }


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all shop tables to `output_dir` as Parquet, with no rows if `empty` is set."""
    for name, table in _build_tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
