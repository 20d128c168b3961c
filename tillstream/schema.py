"""Schemas for events, CSV export lines and topic messages."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Funnel event types, in order. Other event types occur but do not count towards any step.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
FUNNEL_STEPS = (VIEW, CART, PURCHASE)

# Event columns, in export order. IDs are strings because a double loses precision on 19 digits.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
TEXT_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "price")

EVENT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == "price" else StringType())
        for name in EVENT_COLUMNS
    ]
)

LINE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

MESSAGE_SCHEMA = (
    StructType()
    .add("partition_id", LongType())
    .add("msg_offset", LongType())
    .add("appended_at", TimestampType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)
