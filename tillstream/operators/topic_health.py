"""Health checks for a recorded topic: lost messages, partition skew and late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    event_count,
    coalesce_zero,
    percent,
    step_counts,
    total,
    sum_columns,
)
from tillstream.functions.time import MINUTE, period_index
from tillstream.operators.events import timestamped_events
from tillstream.plans.ordered import with_previous, with_running
from tillstream.plans.reshape import aggregate_into_rows, scalar_row_count
from tillstream.plans.scratch import materialize
from tillstream.sources.messages import decode_events, decode_messages

ALLOWED_LATENESS_SECONDS = (0, 2, 10, 60, 600, 3600)

_WORD_BITS_LOG2 = 6
_BLOCK_WORDS_LOG2 = 14


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the load, undecodable messages and offset gaps of each topic partition.

    Offsets are packed into a bitmap of 64-bit words, one bit per message, before the shuffle.
    A gap is then a run of zero bits within a word, or the missing offsets between two words.
    """
    offset = F.col("msg_offset")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(offset, 64).cast("int")
    )
    bitmap_words = (
        decode_messages(messages, ["event_type"])
        .groupBy("partition_id", F.shiftright(offset, _WORD_BITS_LOG2).alias("word"))
        .agg(
            F.bit_or(bit).alias("bits"),
            F.count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count_if(~F.col("decodable")).alias("undecodable"),
            total(F.octet_length("msg_value")).alias("value_bytes"),
        )
    )
    block_id = F.shiftright("word", _BLOCK_WORDS_LOG2)
    inner_gaps = F.transform(
        F.split(F.btrim(F.bin("bits"), F.lit("0")), "1+"), F.length
    )
    leading_gap = F.col("first_offset") - F.col("previous.last_offset") - 1
    gaps = F.filter(
        F.concat(inner_gaps.cast("array<bigint>"), F.array(leading_gap)),
        lambda size: size > 0,
    )

    message_count = F.sum("messages")
    first = F.min("first_offset")
    last = F.max("last_offset")
    return (
        with_previous(bitmap_words, ["partition_id"], ["word"], block_id, "last_offset")
        .withColumn("gap_sizes", gaps)
        .groupBy("partition_id")
        .agg(
            message_count.alias("messages"),
            (message_count / scalar_row_count(messages)).alias("message_share"),
            first.alias("first_offset"),
            last.alias("last_offset"),
            (last - first + 1 - message_count).alias("lost_offsets"),
            F.sum(F.size("gap_sizes")).alias("gaps"),
            coalesce_zero(F.max(F.array_max("gap_sizes"))).alias("largest_gap"),
            *sum_columns("undecodable", "value_bytes"),
        )
    )


def lateness_profile(
    messages: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the events that exceed each allowed-lateness threshold, given in seconds.

    Lateness is how far an event's time lags the maximum event time appended before it.
    """
    arrivals = materialize(
        timestamped_events(decode_events(messages, ["event_time", "event_type"]))
        .groupBy(F.unix_micros("appended_at").alias("arrived"), "second")
        .agg(event_count(), *step_counts())
        .drop("views", "carts")
    )
    minute = period_index("arrived", MINUTE * 1_000_000)
    with_max_event_time = with_running(
        arrivals,
        [],
        "arrived",
        minute,
        {"latest": (F.max, "second")},
        strictly_before=True,
    )

    def count_late(threshold: int, count_col: str) -> Column:
        return total(
            F.when(F.col("latest") - F.col("second") > threshold, F.col(count_col))
        )

    records = (
        {
            "allowance_seconds": threshold,
            "late_events": count_late(threshold, "event_count"),
            "late_purchases": count_late(threshold, "purchases"),
            "late_pct": percent(
                count_late(threshold, "event_count"), F.sum("event_count")
            ),
        }
        for threshold in thresholds
    )
    return aggregate_into_rows(with_max_event_time, records)
