"""Refresh each active user's recommendations as their events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.models.recommendations import (
    fit_popularity_rankings,
    filter_interactions,
    recommend,
    get_user_products,
)
from tillstream.plans.scratch import materialize
from tillstream.plans.slices import task_count
from tillstream.sources.files import load_or_create_table, table_path
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import callback_sink, format_batch_name

_RECOMMENDATIONS_SCHEMA = (
    "user_id string, entries array<struct<place int, product_id string, score double>>"
)
_PAST_INTERACTIONS = "past_touches"
_NUM_SHARDS = 4


def refresh_recommendations(
    history: DataFrame, topic: Topic, output: str, k: int = 10, every: str | None = None
) -> DataFrame:
    """Fit the model on `history`, then keep `<output>/live_recommendations` up to date.

    A user's interests are all products they have interacted with, in the history or in the stream,
    and those products are never recommended. Each micro-batch rescores only the users it contains,
    and replaces their whole list. A restart loads the saved model and does not reread `history`.
    """
    spark = history.sparkSession
    past_interactions = load_or_create_table(
        spark,
        lambda: get_user_products(filter_interactions(history)),
        output,
        _PAST_INTERACTIONS,
    )
    rankings = load_or_create_table(
        spark,
        lambda: fit_popularity_rankings(past_interactions),
        output,
        "live_shelves",
    )
    table = UpsertTable(spark, f"{output}/live_recommendations", ["user_id"])
    table.schema = StructType.fromDDL(_RECOMMENDATIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_products = materialize(batch_df)
        entries = F.sort_array(F.collect_list(F.struct("place", "product_id", "score")))
        per_user = (
            recommend(rankings, user_products, k)
            .groupBy("user_id")
            .agg(entries.alias("entries"))
        )
        # Users with no recommendations still get a row, which clears their previous list.
        active_users = user_products.select("user_id").distinct()
        table.write(
            active_users.join(per_user, "user_id", "left"), format_batch_name(batch_id)
        )
        table.release()

    historical = spark.readStream.schema(past_interactions.schema).parquet(
        table_path(output, _PAST_INTERACTIONS)
    )
    incoming = filter_interactions(decode_events(topic.read_stream(spark)))
    interactions = _get_active_user_interactions(historical, incoming)
    sink = callback_sink(interactions, process_batch, f"{table.path}/_progress")
    # The state is seeded with the full history, and its partition count is fixed on the first run.
    run_streams(
        spark, sink, every=every, width=task_count(spark, past_interactions.count())
    )
    return table.read().select("user_id", F.inline("entries"))


def _get_active_user_interactions(
    historical: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return, from state, all products that each micro-batch's users have ever interacted with.

    The history is loaded into the state once. A user's products are sharded, and each incoming
    event triggers an update of all of its user's shards.
    """
    product_shard = F.pmod(F.hash("product_id"), F.lit(_NUM_SHARDS))
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SHARDS - 1)))
    historical = historical.select("user_id", "product_id", product_shard, F.lit(False))
    incoming = incoming.select("user_id", "product_id", all_shards, F.lit(True))
    products = F.collect_set(
        F.when(F.col("shard") == product_shard, F.col("product_id"))
    )
    return (
        historical.union(incoming)
        .toDF("user_id", "product_id", "shard", "is_live")
        .groupBy("user_id", "shard")
        .agg(products.alias("products"), F.bool_or("is_live").alias("is_live"))
        .filter("is_live")
        .select("user_id", F.explode("products").alias("product_id"))
    )
