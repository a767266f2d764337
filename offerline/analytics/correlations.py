"""Pairwise correlations between metrics of the current offers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.joins import lookup_join
from offerline.operators.ordered import sum_after, sum_before, with_running_aggregates
from offerline.scratch import materialize

METRIC_COLUMNS = (
    "min_promotionprice",
    "reviews_averagestarrate",
    "reviews_count",
    "sales",
    "seller_storerating",
    "shippingoutdays",
    "wishcount",
)


def _compute_spearman(points: DataFrame) -> DataFrame:
    """Compute each pair's Spearman correlation from distinct point counts; null if either metric is constant."""
    weight = F.col("count")
    point_counts = materialize(points.groupBy("pair", "a", "b").count())
    unpivoted = point_counts.unpivot(["pair", "count"], ["a", "b"], "side", "value")
    value_counts = unpivoted.groupBy("pair", "side", "value").agg(
        F.sum(weight).alias("count")
    )
    cumulative = with_running_aggregates(
        value_counts,
        ["pair", "side"],
        ["value"],
        below=sum_before(weight),
        above=sum_after(weight),
    )
    # Mean-centred ranks, with ties assigned their average rank.
    ranks = materialize(
        cumulative.select(
            "pair",
            "side",
            "value",
            ((F.col("below") - F.col("above")) / 2).alias("rank"),
        )
    )
    ranked = point_counts
    for side in "ab":
        side_ranks = ranks.filter(F.col("side") == side).select(
            "pair", F.col("value").alias(side), F.col("rank").alias(f"rank_{side}")
        )
        ranked = lookup_join(ranked, side_ranks, ["pair", side], origin=point_counts)
    rank_a, rank_b = F.col("rank_a"), F.col("rank_b")
    denominator = F.sqrt(F.sum(weight * rank_a * rank_a)) * F.sqrt(
        F.sum(weight * rank_b * rank_b)
    )
    return ranked.groupBy("pair").agg(
        F.try_divide(F.sum(weight * rank_a * rank_b), denominator).alias("spearman")
    )


def compute_pairwise_correlations(
    offers: DataFrame, metric_cols: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of metrics, over offers where both are present.

    Non-positive values are treated as missing. All pairs are computed together in the same few passes.
    """
    pairs = list(combinations(metric_cols, 2))
    pair_values = F.array(
        *(
            F.struct(
                F.lit(index).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")
            )
            for index, (a, b) in enumerate(pairs)
        )
    )
    points = (
        materialize(offers.select(*metric_cols))
        .select(F.inline(pair_values))
        .filter("a > 0 AND b > 0")
    )
    pearson = points.groupBy("pair").agg(
        F.count("*").alias("item_count"),
        F.try_divide(
            F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
        ).alias("pearson"),
    )
    # Left join from the full list of pairs so each gets a row even if no offer has both metrics.
    all_pairs = offers.sparkSession.range(1).select(
        F.posexplode(F.lit([list(pair) for pair in pairs])).alias("pair", "names")
    )
    return (
        all_pairs.join(pearson, "pair", "left")
        .join(_compute_spearman(points), "pair", "left")
        .select(
            F.get("names", 0).alias("measure_a"),
            F.get("names", 1).alias("measure_b"),
            F.coalesce("item_count", F.lit(0)).alias("item_count"),
            F.when(F.isnotnull("spearman"), F.col("pearson")).alias("pearson"),
            "spearman",
        )
    )
