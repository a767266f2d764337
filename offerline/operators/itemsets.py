"""Frequent itemset mining with a total weight per itemset. MLlib's FP-growth only provides counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.joins import lookup_join
from offerline.scratch import materialize


def _aggregate_support(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("baskets").alias("baskets"), F.sum("weight").alias("weight")
    )


def _drop_infrequent_items(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Reduce each basket to its frequent items, stored in the sorted array ``rest``."""
    basket_items = baskets.select(
        "basket_id", "weight", F.explode("items").alias("item")
    )
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support_count)
    )
    by_basket = lookup_join(
        basket_items, frequent_items, ["item"], "left_semi"
    ).groupBy("basket_id", "weight")
    return by_basket.agg(
        F.sort_array(F.collect_list("item")).alias("rest"), F.lit(1).alias("baskets")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for every remaining item in its basket."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.array_append("combination", F.col("item")).alias("combination"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "baskets",
        "weight",
    )


def mine_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_support_count`` baskets.

    Each result has the sorted itemset as ``combination``, its support count and its total ``weight``.
    The input must have ``basket_id``, distinct ``items`` and ``weight``, and is read twice.

    Each iteration extends only the frequent itemsets, by one item. Baskets with the same itemset
    prefix and remaining items are aggregated to keep the row count low.
    """
    unique_baskets = _aggregate_support(
        _drop_infrequent_items(baskets, min_support_count), "rest"
    )
    prefixes = _extend_itemsets(
        unique_baskets.withColumn("combination", F.slice("rest", 1, 0))
    )
    frequent_itemsets = []
    while True:
        candidates = materialize(
            _aggregate_support(_extend_itemsets(prefixes), "combination", "rest")
        )
        frequent_itemsets.append(
            _aggregate_support(candidates, "combination").filter(
                F.col("baskets") >= min_support_count
            )
        )
        extensible = candidates.filter(F.size("rest") > 0)
        if extensible.isEmpty():
            return reduce(DataFrame.unionByName, frequent_itemsets)
        prefixes = lookup_join(
            extensible, frequent_itemsets[-1], ["combination"], "left_semi"
        )
