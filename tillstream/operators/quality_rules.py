"""Declarative data quality rules, evaluated per day.

A profile summarises a whole dataset. Rules identify the day a problem occurred, and whether it is
severe enough to act on.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import event_count, is_event_type, percentage
from tillstream.functions.prices import price_flag
from tillstream.functions.text import non_empty
from tillstream.functions.time import utc_date
from tillstream.operators.events import with_timestamp
from tillstream.plans.reshape import to_struct_array
from tillstream.schema import FUNNEL_STEPS


class Rule(NamedTuple):
    """A condition on events, and the maximum percentage of a day's events that may violate it."""

    name: str
    holds: Column
    tolerated_pct: float


def standard_rules() -> list[Rule]:
    """Return the rules the reports rely on. Even healthy feeds often lack brands and categories."""
    return [
        Rule("readable_time", F.isnotnull("event_timestamp"), 0),
        Rule("funnel_type", is_event_type(*FUNNEL_STEPS), 2),
        Rule("plausible_price", price_flag() == "ok", 1),
        Rule("has_product", non_empty("product_id"), 1),
        Rule("has_user", non_empty("user_id"), 1),
        Rule("has_session", non_empty("user_session"), 1),
        Rule("has_brand", non_empty("brand"), 10),
        Rule("has_category", non_empty("category_code"), 15),
    ]


def check_rules(events: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate all rules in one scan, returning `violations` and `passed` per UTC day and rule.

    A rule is violated where its condition is false or null. Conditions may use `event_timestamp`.
    Events without a parseable timestamp are grouped under a null date.
    """
    rule_results = to_struct_array(
        {
            "rule": rule.name,
            "violations": F.count("*") - F.count_if(rule.holds),
            "tolerated_pct": float(rule.tolerated_pct),
        }
        for rule in rules or standard_rules()
    )
    within_threshold = F.col("violations") * 100 <= F.col("tolerated_pct") * F.col(
        "event_count"
    )
    return (
        with_timestamp(events)
        .groupBy(utc_date().alias("event_date"))
        .agg(event_count(), rule_results.alias("findings"))
        .select("event_date", "event_count", F.inline("findings"))
        .withColumns(
            {
                "violation_pct": percentage("violations", "event_count"),
                "passed": within_threshold,
            }
        )
    )
