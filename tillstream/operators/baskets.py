"""Frequent itemset mining over products carted or purchased in the same session.

Itemsets grow one product at a time, by joining two frequent itemsets that differ only in their last
product (Apriori; Agrawal and Srikant, 1994). Baskets are never collected into arrays.

A bot's basket could still generate nearly every combination. Fewer baskets than the support
threshold cannot make an itemset frequent on their own, so up to `threshold - 1` of the largest are
excluded from candidate generation. Instead, each itemset lists the excluded baskets that contain
it, and the length of that list is added to its support count.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.events import filter_non_empty, filter_by_type
from tillstream.plans.joins import TILE_SIZE, join_in_tiles, skew_safe_join, tile_count
from tillstream.plans.ranking import highest_first, top_k
from tillstream.plans.scratch import stage
from tillstream.schema import CART, PURCHASE

_ITEMSET_KEYS = ["prefix", "product_id"]


def frequent_baskets(
    events: DataFrame,
    one_in: int = 10_000,
    min_baskets: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find itemsets of two or more products in at least `min_baskets` baskets, with support >= `1 / one_in`."""
    items = stage(
        filter_by_type(
            filter_non_empty(events, "user_session", "product_id"), CART, PURCHASE
        )
        .select(F.col("user_session").alias("basket"), "product_id")
        .distinct()
    )
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count = basket_sizes.count()
    threshold = max(min_baskets, math.ceil(basket_count / one_in))

    frequent_items, occurrences = _find_frequent_items(
        items, basket_sizes, threshold, tile_size
    )
    levels = [frequent_items]
    while True:
        candidates = stage(_candidates(stage(occurrences)))
        levels.append(
            stage(
                _find_frequent_itemsets(
                    candidates, levels[-1], frequent_items, threshold
                )
            )
        )
        # A frequent itemset of size n + 1 requires at least n + 1 frequent itemsets of size n.
        if len(levels[-1].select("baskets").take(len(levels) + 1)) <= len(levels):
            break
        occurrences = candidates.join(levels[-1], _ITEMSET_KEYS, "semi")

    return reduce(DataFrame.union, levels[1:]).select(
        _itemset_products().alias("products"),
        (F.size("prefix") + 1).alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _itemset_products() -> Column:
    return F.array_append("prefix", F.col("product_id"))


def _find_frequent_items(
    items: DataFrame, basket_sizes: DataFrame, threshold: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items with their `large` baskets, and their occurrences in other baskets."""
    large_baskets = top_k(
        basket_sizes.filter(F.col("size") > tile_size), threshold - 1, "size", "basket"
    )
    size_rank = (
        F.row_number()
        .over(Window.orderBy(*highest_first("size", "basket")))
        .alias("number")
    )
    tagged_items = skew_safe_join(
        items, large_baskets.select("basket", size_rank), "basket", "left"
    )
    frequent_items = stage(
        tagged_items.groupBy(
            F.array().cast("array<string>").alias("prefix"), "product_id"
        )
        .agg(F.collect_list("number").alias("large"), F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= threshold)
    )
    eligible_items = skew_safe_join(
        tagged_items.filter(F.isnull("number")),
        basket_sizes.filter("size > 1"),
        "basket",
    )
    tiles = tile_count("size", tile_size)
    return frequent_items, eligible_items.join(frequent_items, "product_id").select(
        "basket", tiles, *_ITEMSET_KEYS
    )


def _candidates(occurrences: DataFrame) -> DataFrame:
    """Self-join occurrences of frequent n-itemsets to generate candidate occurrences of size n + 1."""
    prefix = F.array_append("prefix", F.col("a.product_id")).alias("prefix")
    return (
        join_in_tiles(occurrences, occurrences, ["basket", "prefix"], "product_id")
        .filter(F.col("a.product_id") < F.col("b.product_id"))
        .select("basket", "a.tiles", prefix, "b.product_id")
    )


def _find_frequent_itemsets(
    candidates: DataFrame,
    previous_level: DataFrame,
    frequent_items: DataFrame,
    threshold: int,
) -> DataFrame:
    """Filter candidates by support, counting large baskets that contain both prefix and last item."""
    prefixes = previous_level.select(
        _itemset_products().alias("prefix"), F.col("large").alias("of_prefix")
    )
    return (
        candidates.groupBy(*_ITEMSET_KEYS)
        .count()
        .join(frequent_items.select("product_id", "large"), "product_id")
        .filter(F.col("count") + F.size("large") >= threshold)
        .join(prefixes, "prefix")
        .withColumn("large", F.array_intersect("large", "of_prefix"))
        .select(
            *_ITEMSET_KEYS, "large", (F.col("count") + F.size("large")).alias("baskets")
        )
        .filter(F.col("baskets") >= threshold)
    )
