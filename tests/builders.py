"""Helpers for building synthetic events, messages and tables in tests."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schema import EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA

START = datetime(2024, 3, 1, 10)
HEADER = ",".join(EVENT_COLUMNS)
NAN, INFINITY = float("nan"), float("inf")


def timestamp_at(seconds: float) -> datetime:
    """Return `START` plus `seconds` as a naive UTC datetime."""
    return START + timedelta(seconds=seconds)


def make_event(
    event_type: str | None = "view", second: int = 0, **overrides: object
) -> dict:
    """Build an event from valid defaults and optional field overrides."""
    return {
        "event_time": f"{timestamp_at(second)} UTC",
        "event_type": event_type,
        "product_id": "1",
        "category_id": "11",
        "category_code": "home.lamp",
        "brand": "acme",
        "price": 10.0,
        "user_id": "u1",
        "user_session": "s1",
        **overrides,
    }


def message(
    offset: int, value: dict | bytes | None, arrival: float = 0, partition: int = 0
) -> dict:
    """Build a topic message appended `arrival` seconds after `START`."""
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "appended_at": timestamp_at(arrival).replace(tzinfo=UTC),
        "msg_key": None,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(events, EVENT_SCHEMA))


def make_messages_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(messages, MESSAGE_SCHEMA))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, struct))


def csv_line(event: dict) -> str:
    """Serialize an event as a CSV export line, quoting fields only where required."""
    texts = (
        "" if value is None else str(value).replace("nan", "NaN")
        for value in event.values()
    )
    return ",".join(
        '"' + t.replace('"', '""') + '"' if set(t) & set(',"') else t for t in texts
    )
