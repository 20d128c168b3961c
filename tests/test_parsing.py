"""Fuzz the parsers with valid and malformed input, using Python's parsers as the reference."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import make_df, message, make_messages_df
from tests.compare import assert_rows
from tillstream.functions.time import parse_event_time
from tillstream.schema import TEXT_COLUMNS
from tillstream.sources.csv_export import parse_lines, split_fields
from tillstream.sources.messages import decode_messages

NUM_FUZZ_CASES = 3000


def mutate_text(rng, text, alphabet):
    """Return the text unchanged or with one random character inserted, replaced or removed."""
    index = rng.randrange(len(text) + 1)
    return (
        text[:index]
        + rng.choice(["", rng.choice(alphabet)])
        + text[index + rng.randrange(2) :]
    )


def test_fuzz_event_time_parsing(spark):
    def reference_parse(text):
        normalized = text.replace(" UTC", " +00:00").replace(" GMT", " +00:00")
        try:
            timestamp = datetime.strptime(normalized, "%Y-%m-%d %H:%M:%S %z")
        except ValueError:
            return None
        canonical = timestamp.isoformat(" ")
        is_canonical = (
            normalized.replace(" -00:00", " +00:00")
            == f"{canonical[:19]} {canonical[19:]}"
        )
        is_valid = is_canonical and abs(timestamp.utcoffset()) <= timedelta(hours=18)
        return timestamp.astimezone(UTC).replace(tzinfo=None) if is_valid else None

    rng, texts = random.Random(1), []
    for _ in range(NUM_FUZZ_CASES):
        timestamp = datetime(1890, 1, 1) + timedelta(seconds=rng.randrange(7 * 10**9))
        zone = rng.choice(["UTC", "GMT", "+05:45", "-00:30", "-11:00"])
        texts.append(mutate_text(rng, f"{timestamp} {zone}", "0123456789 :-+TZ."))
    df = make_df(spark, "event_time string", [(text,) for text in texts])
    assert_rows(
        df.select("*", parse_event_time()),
        [(text, reference_parse(text)) for text in texts],
    )


def test_fuzz_csv_line_parsing(spark):
    rng, lines, expected = random.Random(2), [], []
    for line_no in range(NUM_FUZZ_CASES):
        num_fields = rng.choice([2, 8, 9, 9, 9, 10])
        fields = [
            "".join(rng.choices('ab ,"\\\t#é😀', k=rng.randrange(4)))
            for _ in range(num_fields)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append((line_no, buffer.getvalue()))
        padded_fields = [field or None for field in [*fields, *[""] * 9][:9]]
        expected.append(
            (line_no, fields, num_fields == 9, *padded_fields[:6], *padded_fields[7:])
        )
    parsed = parse_lines(make_df(spark, "line_no bigint, line_text string", lines))
    columns = ("line_no", split_fields("line_text"), "has_nine_fields", *TEXT_COLUMNS)
    assert_rows(parsed.select(*columns), expected)


def test_fuzz_json_message_decoding(spark):
    def reference_parse(text):
        try:
            body = json.loads(text)
        except ValueError:
            return False, None, None
        price = body.get("price")
        return (
            True,
            body.get("brand"),
            float(price) if type(price) in (int, float) else None,
        )

    rng, texts = random.Random(3), []
    for _ in range(NUM_FUZZ_CASES):
        fields = [
            ("brand", "".join(rng.choices('ab"\\}],\né', k=3))),
            (
                "price",
                rng.choice([1.5, -20, 1e-7, "1.5", None, True, [1], float("nan")]),
            ),
            ("extra", rng.choice([{"price": 2}, ["\\", {}], "x\n"])),
        ]
        payload = json.dumps(
            dict(rng.sample(fields, rng.randrange(4))), ensure_ascii=False
        )
        texts.append(mutate_text(rng, payload, "{}[]\",:\\ 0x'"))
    messages = make_messages_df(
        spark, [message(n, text.encode()) for n, text in enumerate(texts)]
    )
    actual = decode_messages(messages).selectExpr(
        "string(msg_value)", "decodable", "brand", "price"
    )
    assert_rows(actual, [(text, *reference_parse(text)) for text in texts])


def test_decodable_flag_is_independent_of_requested_fields(spark):
    # Synthetic payloads: attempts to close the decoder's JSON wrapper early, and a price with
    # duplicate keys, which a VARIANT cannot represent.
    expected_types = {
        b'{"event_type":"view"},null]} junk': None,
        b'{"event_type":"view"}],"x":[1': None,
        b'{"event_type":"view"},{}': None,
        b'{"event_type":"view","price":{"a":1,"a":2}}': "view",
    }
    messages = make_messages_df(
        spark, [message(n, value) for n, value in enumerate(expected_types)]
    )
    for fields in (["event_type"], ["event_type", "price"]):
        actual = decode_messages(messages, fields).select(
            "msg_value", "decodable", "event_type"
        )
        assert_rows(
            actual,
            [
                (value, bool(event_type), event_type)
                for value, event_type in expected_types.items()
            ],
        )
