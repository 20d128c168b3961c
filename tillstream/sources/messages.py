"""JSON message serialization: the nine event fields plus `produced_at`, the UTC send time."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import send_time_text, processing_time
from tillstream.schema import EVENT_COLUMNS

MESSAGE_FIELDS = (*EVENT_COLUMNS, "produced_at")

# An unguessable key, so producers cannot use it to escape the wrapper in `_parse_wrapped_json`.
_SENTINEL_KEY = f"m{uuid.uuid4().hex}"


def encode_events(events: DataFrame, key: str = "event_type") -> DataFrame:
    """Serialize each event to `msg_key` and `msg_value`. Null strings are encoded as empty strings.

    Most events are views, so the default key causes topic partition skew. Keying by `user_id`
    balances the load and preserves per-user ordering.
    """
    fields = [
        F.col(name) if name == "price" else F.coalesce(name, F.lit("")).alias(name)
        for name in EVENT_COLUMNS
    ]
    payload = F.struct(*fields, send_time_text(processing_time()).alias("produced_at"))
    return events.select(
        empty_as_null(key).cast("binary").alias("msg_key"),
        to_json_bytes(payload).alias("msg_value"),
    )


def to_json_bytes(record: Column) -> Column:
    """Serialize a struct to UTF-8 JSON, with explicit nulls and UTC timestamps."""
    return F.to_json(record, {"ignoreNullFields": "false", "timeZone": "UTC"}).cast(
        "binary"
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add a `decodable` flag and the parsed `fields` to a batch or streaming DataFrame of messages.

    A message is decodable if its value is exactly one UTF-8 encoded JSON object; otherwise its
    fields are null. A price that is not a JSON number becomes null without affecting other fields.
    Requesting fewer fields makes decoding faster.
    """
    # Parse the price as a variant, which preserves whether the producer sent a number or a string.
    # Not all JSON can be represented as a variant, so fall back to a string price on failure.
    fallback = F.when(F.isnull("first_try"), _parse_wrapped_json(fields, "string"))
    values = (
        (
            _parse_json_number(F.col("first_try.price"))
            if name == "price"
            else F.coalesce(f"first_try.{name}", f"second_try.{name}")
        )
        for name in fields
    )
    return (
        messages.withColumn(
            "parsed", evaluate_once(_parse_wrapped_json(fields, "variant"))
        )
        .withColumn("first_try", evaluate_once(_extract_single_object(F.col("parsed"))))
        .withColumn("parsed", evaluate_once(fallback))
        .withColumn(
            "second_try", evaluate_once(_extract_single_object(F.col("parsed")))
        )
        .select(
            *messages.columns,
            (F.isnotnull("first_try") | F.isnotnull("second_try")).alias("decodable"),
            *(value.alias(name) for name, value in zip(fields, values)),
        )
    )


def _parse_wrapped_json(fields: Sequence[str], price_type: str) -> Column:
    """Parse the message value wrapped as `{"<sentinel>": [<value>, {"<sentinel>": true}]}`.

    `from_json` ignores anything after the first value. In the wrapper, trailing content causes a
    syntax error or displaces the sentinel. The outer object makes the parser report field-level
    errors, from which it would otherwise recover silently.
    """
    field_ddls = (
        f"{name} {price_type if name == 'price' else 'string'}" for name in fields
    )
    json_text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            json_text,
            F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
        ),
        f"{_SENTINEL_KEY} array<struct<{', '.join(field_ddls)}, {_SENTINEL_KEY} boolean>>, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )


def _extract_single_object(parsed: Column) -> Column:
    items = parsed[_SENTINEL_KEY]
    return F.when(
        F.get(items, 1)[_SENTINEL_KEY] & parsed["damage"].isNull(), F.get(items, 0)
    )


def _parse_json_number(variant: Column) -> Column:
    is_number = ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return F.when(is_number, variant.try_cast("double"))


def decode_events(
    messages: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode messages into events with their topic metadata, dropping malformed messages."""
    decoded = decode_messages(messages, fields)
    return decoded.filter("decodable").drop("decodable", "msg_key", "msg_value")
