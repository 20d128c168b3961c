"""Compare skew-safe operators with standard window functions and check physical query plans."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ordered import with_next, with_previous, with_running
from tillstream.plans.parallel import run_in_parallel
from tillstream.plans.ranking import with_cumulative_weight
from tillstream.plans.scratch import CHECKPOINT_SETTING, scratch_folder, shared_root
from tillstream.queries.catalog import get_query_registry


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    key_positions = {
        (rng.choice("aaaaaabcd"), rng.randrange(-200, 200)) for _ in range(400)
    }
    records = [(*pair, rng.choice([None, *range(9)])) for pair in sorted(key_positions)]
    return make_df(spark, "key string, position bigint, value bigint", records)


def key_window():
    return Window.partitionBy("key").orderBy("position")


def block_id():
    return F.floor(F.col("position") / 7)


def test_previous_and_next_match_lag_and_lead_across_blocks(rows):
    window_args = (["key"], ["position"], block_id(), "value")
    actual = with_next(with_previous(rows, *window_args), *window_args)
    payload = F.struct("value")
    expected = rows.select(
        "*", F.lag(payload).over(key_window()), F.lead(payload).over(key_window())
    )
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_aggregates_match_window_across_blocks(rows, strictly_before):
    aggregates = {
        "sum": (F.sum, "value"),
        "min": (F.min, "value"),
        "max": (F.max, "value"),
    }
    actual = with_running(
        rows, ["key"], "position", block_id(), aggregates, strictly_before
    )
    window = key_window().rowsBetween(Window.unboundedPreceding, -strictly_before)
    expected = rows.withColumns(
        {name: agg(col).over(window) for name, (agg, col) in aggregates.items()}
    )
    assert_rows(actual, collect_rows(expected.fillna({"sum": 0})))


def test_cumulative_weight_matches_window_across_range_partitions(rows, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weighted = rows.dropna()
    preceding_weight = F.sum("value").over(key_window()) - F.col("value")
    expected = weighted.select(
        "*", preceding_weight, F.sum("value").over(Window.partitionBy("key"))
    )
    assert_rows(
        with_cumulative_weight(weighted, ["key"], ["position"], "value"),
        collect_rows(expected),
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame with half its rows on one key, lowering thresholds so it counts as large."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    return spark.range(100_000, numPartitions=8).selectExpr(
        "id % 2 * id % 999 AS key", "id"
    )


def test_with_previous_splits_hot_key_across_partitions(skewed):
    lagged = with_previous(
        skewed.repartition("key"), ["key"], ["id"], F.expr("id DIV 500"), "id"
    )
    assert max_partition_fraction(lagged.filter("previous IS NOT NULL")) < 0.25


def test_skew_safe_join_splits_hot_key_across_partitions(skewed):
    joined = skew_safe_join(
        skewed, skewed.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    assert max_partition_fraction(joined.filter("id >= first")) < 0.25


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: spark.range(3).count(), lambda: 1 / 0)


def test_scratch_paths_are_unique_and_under_shared_root(spark):
    assert spark.conf.get(CHECKPOINT_SETTING, "tillstream-") in scratch_folder(
        spark, "a"
    )
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        result = get_query_registry()[name](spark, data_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("views_per_brand")
    assert "EqualTo(event_type,view)" in plan
    assert "ReadSchema: struct<event_type:string,brand:string,price:double>" in plan


@pytest.mark.parametrize("name", ["category_report", "brand_chart", "first_records"])
def test_top_k_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("windowed_brand_metrics", "from_json("),
        ("read_events_csv", "from_csv("),
        ("cohort_retention", "RLIKE("),
    ],
)
def test_text_is_parsed_once(plan_of, name, parser):
    # Exclude the fallback parse, which only runs for messages that fail the first attempt.
    plan = re.sub(
        r"CASE WHEN isnull\(first_try#\d+\) THEN from_json\(",
        "",
        plan_of(name),
        count=1,
    )
    assert plan.count(parser) == 1


@pytest.mark.parametrize(
    "name",
    [
        "null_counts",
        "quality_score",
        "session_durations",
        "column_profile",
        "describe_columns",
    ],
)
def test_aggregates_share_one_scan(plan_of, name):
    assert len(re.findall(r"\(\d+\) Scan parquet", plan_of(name))) == 1
