"""Timestamp parsing and truncation to UTC days, weeks and buckets.

Invalid input returns null and never raises. A regex validates the format of the whole string,
then a cast validates the calendar date.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"(?:\.\d{1,6})?"
_OFFSET = r"[+-]\d\d:[0-5]\d"


class TimeFormat(NamedTuple):
    """A timestamp format, defined by a full-match regex and a parser for matching strings."""

    name: str
    pattern: str
    read: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        """Return true if the whole string matches this format."""
        return text.rlike(rf"\A{self.pattern}\z")

    def parse(self, text: ColumnOrName) -> Column:
        """Parse a timestamp in this format, returning null if it is invalid."""
        text = as_column(text)
        return F.when(self.matches(text), self.read(text))


def _parse_zoned(text: Column) -> Column:
    return text.try_cast("timestamp")


def _parse_utc(text: Column) -> Column:
    return _parse_zoned(F.concat(text, F.lit("Z")))


def _parse_iso(text: Column) -> Column:
    return F.when(text.rlike(rf"(?:Z|{_OFFSET})\z"), _parse_zoned(text)).otherwise(
        _parse_utc(text)
    )


def _parse_day_first(text: Column) -> Column:
    return _parse_utc(F.regexp_replace(text, r"\A(..)/(..)/(....)", "$3-$2-$1"))


def _parse_epoch(text: Column) -> Column:
    return F.timestamp_seconds(text.try_cast("bigint"))


ZONED = TimeFormat("zoned", f"{_DATE} {_TIME} (?:UTC|GMT|{_OFFSET})", _parse_zoned)
ISO = TimeFormat("iso", f"{_DATE}T{_TIME}{_FRACTION}(?:Z|{_OFFSET})?", _parse_iso)
PLAIN = TimeFormat("plain", f"{_DATE} {_TIME}", _parse_utc)
DAY_FIRST = TimeFormat("day_first", rf"\d\d/\d\d/{_YEAR} {_TIME}", _parse_day_first)
EPOCH = TimeFormat("epoch", r"\d{10}", _parse_epoch)
EXPORT_FORMATS = (ZONED, ISO, PLAIN, DAY_FIRST, EPOCH)

_SEND_TIME = TimeFormat("send_time", f"{_DATE}T{_TIME}{_FRACTION}", _parse_utc)


def parse_event_time(text: ColumnOrName = "event_time") -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss zone`, where the zone is UTC, GMT or an offset."""
    return ZONED.parse(text)


def parse_send_time(text: ColumnOrName = "produced_at") -> Column:
    """Parse a UTC send time, `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds."""
    return _SEND_TIME.parse(text)


def parse_time_any(
    text: ColumnOrName, formats: Sequence[TimeFormat] = EXPORT_FORMATS
) -> Column:
    """Parse a timestamp using the first of `formats` that succeeds."""
    return F.coalesce(*(fmt.parse(text) for fmt in formats))


def time_format_of(
    text: ColumnOrName, formats: Sequence[TimeFormat] = EXPORT_FORMATS
) -> Column:
    """Return the name of the first of `formats` that parses the string, or 'unreadable'."""
    names = (F.when(fmt.parse(text).isNotNull(), fmt.name) for fmt in formats)
    return F.coalesce(*names, F.lit("unreadable"))


def processing_time() -> Column:
    """Return the per-row processing time, unlike `current_timestamp`, which is fixed per query."""
    milliseconds = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return F.timestamp_millis(milliseconds.cast("bigint"))


def day_start_epoch(day: date) -> int:
    """Return midnight UTC of `day` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def period_index(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains `epoch_seconds`."""
    return F.floor(as_column(epoch_seconds) / period_seconds)


def floor_time(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds` since the epoch."""
    return F.timestamp_seconds(
        period_index(F.unix_seconds(timestamp), period_seconds) * period_seconds
    )


def utc_date(timestamp: ColumnOrName = "event_timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_index(F.unix_seconds(timestamp), DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName = "event_timestamp") -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def _format_utc(timestamp: ColumnOrName) -> Column:
    """Format as UTC `yyyy-MM-dd HH:mm:ss[.fraction]`; `date_format` uses the session time zone."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def time_label(timestamp: ColumnOrName) -> Column:
    """Format the UTC time of day as `HH:mm:ss`."""
    return F.substring(_format_utc(timestamp), 12, 8)


def window_key(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC, the key of the per-window serving table."""
    return F.translate(F.substring(_format_utc(timestamp), 1, 19), " -:", "_")


def send_time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as UTC ISO 8601 without a zone suffix, as `parse_send_time` expects."""
    return F.translate(_format_utc(timestamp), " ", "T")
