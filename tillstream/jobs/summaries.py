"""Jobs that store a compact summary of the history and answer queries from that summary alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstream.operators import sketches
from tillstream.operators.events import PARQUET_ROW_ID_COLUMNS, bernoulli_sample
from tillstream.operators.funnel import filter_cube
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources.files import save_table

SAMPLE_TABLE = "event_sample"


def write_filter_cube(events: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/filter_cube`, which serves all of the dashboard's filters."""
    return save_table(filter_cube(events), output, "filter_cube")


def report_active_users(events: DataFrame, output: str) -> DataFrame:
    """Overwrite the daily sketches in `<output>/user_sketches` and return active users by range."""
    daily_sketches = save_table(
        sketches.daily_user_sketches(events), output, "user_sketches"
    )
    return sketches.active_users(daily_sketches)


def report_from_sample(
    events: DataFrame,
    output: str,
    one_in: int = 10,
    seed: int = 1,
    identity: Sequence[str] = PARQUET_ROW_ID_COLUMNS,
) -> DataFrame:
    """Overwrite `<output>/event_sample` with a `bernoulli_sample` and return its brand funnel."""
    sample = bernoulli_sample(events, 1 / one_in, seed, identity).select(*EVENT_COLUMNS)
    return sketches.brand_funnel_from_sample(
        save_table(sample, output, SAMPLE_TABLE), one_in
    )
