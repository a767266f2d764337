"""Anomaly scoring that ranks offers with possibly fabricated metrics for manual review."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.functions.numbers import positive
from offerline.models.fitting import safe_log
from offerline.operators.joins import lookup_join
from offerline.operators.offers import item_day_window
from offerline.operators.ordered import with_row_number
from offerline.scratch import materialize

# A metric scores one point per unit of robust z-score above this threshold.
Z_SCORE_THRESHOLD = 3.0
# Cap the points per finding so that a single finding cannot dominate the score.
MAX_POINTS = 3.0
# Categories with fewer values than this fall back to marketplace-wide statistics.
MIN_PEERS = 30
# Metrics are log-scaled, so this floor treats differences of about 20% as normal even when peers have zero variance.
MIN_DEVIATION = 0.2
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# With this many reviews, a mean of exactly five stars is unlikely.
HIGH_REVIEW_COUNT = 1000


def _summarize_item_history(snapshots: DataFrame) -> DataFrame:
    """Compute each item's median list price and sharpest rise and fall in cumulative sales, on a log scale."""
    window = item_day_window()
    log_sales = safe_log(F.col("sales"))
    change_from_peak = log_sales - F.max(log_sales).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.filter(log_sales.isNotNull())
        .withColumns(
            {
                "step": change_from_peak,
                "days": F.datediff(
                    "snapshot_date", F.lag("snapshot_date").over(window)
                ),
            }
        )
        .groupBy("itemid")
        .agg(
            F.median(safe_log(F.col("min_price"))).alias("usual_price"),
            F.max(F.col("step") / F.sqrt("days")).alias("sharpest_rise"),
            F.max(-F.col("step")).alias("sharpest_fall"),
        )
    )


def _build_peer_metrics() -> dict[str, Column]:
    """Build the peer comparison metrics, keyed by the finding that an unusually high value triggers."""
    log_price, log_promotion_price, log_sales, log_reviews, log_wishes = (
        safe_log(F.col(name))
        for name in (
            "min_price",
            "min_promotionprice",
            "sales",
            "reviews_count",
            "wishcount",
        )
    )
    return {
        "price_far_below_peers": -log_promotion_price,
        "price_far_above_peers": log_price,
        "extreme_discount": log_price - log_promotion_price,
        "list_price_raised": log_price - F.col("usual_price"),
        "sales_without_reviews": log_sales - log_reviews,
        "sales_without_wishes": log_sales - log_wishes,
        "sales_jumped": F.col("sharpest_rise"),
        "sales_fell": F.col("sharpest_fall"),
    }


def _build_rule_scores() -> dict[str, Column]:
    """Build the scores for rule-based findings, which need no peer comparison."""
    review_count = F.col("reviews_count")
    rating = F.col("reviews_averagestarrate")
    return {
        "more_reviews_than_sales": F.log2(
            positive(review_count) / positive(F.col("sales"))
        ),
        "flawless_rating": F.when(
            (rating == 5) & (review_count >= HIGH_REVIEW_COUNT), 0.5
        ),
        "impossible_rating": F.when((rating != 0) & ~rating.between(1, 5), MAX_POINTS),
        "reversed_price_range": F.when(
            F.col("min_price") > positive(F.col("max_price")), 0.5
        ),
    }


def _compute_robust_stats(metric_name: str, min_samples: int) -> Column:
    """Return a metric's median and robust standard deviation, or null with fewer than ``min_samples`` values."""
    quartiles = F.percentile_approx(metric_name, [0.25, 0.5, 0.75], 1000)
    robust_stddev = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(MIN_DEVIATION)
    )
    stats = F.struct(quartiles[1].alias("median"), robust_stddev.alias("deviation"))
    return F.when(F.count(metric_name) >= min_samples, stats).alias(metric_name)


def _compute_excess_z_scores(
    metrics_df: DataFrame, metric_names: Collection[str]
) -> DataFrame:
    """Replace each named metric with its robust z-score minus ``Z_SCORE_THRESHOLD``."""
    category_stats, market_stats = (
        F.struct(*(_compute_robust_stats(name, min_samples) for name in metric_names))
        for min_samples in (MIN_PEERS, 1)
    )
    category_stats_df = metrics_df.groupBy("catid").agg(
        category_stats.alias("category")
    )
    baseline_stats = F.struct(
        *(
            F.coalesce(f"category.{name}", f"market.{name}").alias(name)
            for name in metric_names
        )
    )
    baselines_df = category_stats_df.withColumn(
        "market", metrics_df.select(market_stats).scalar()
    ).select("catid", baseline_stats.alias("usual"))
    excess_z_scores = {
        name: (F.col(name) - F.col(f"usual.{name}.median"))
        / F.col(f"usual.{name}.deviation")
        - Z_SCORE_THRESHOLD
        for name in metric_names
    }
    return lookup_join(metrics_df, materialize(baselines_df), ["catid"]).withColumns(
        excess_z_scores
    )


def rank_suspicious(offers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank offers with at least one finding by descending suspicion score, and list their findings.

    Offers are compared with their own history and with their category's medians and quartiles,
    which are robust to the fabricated values themselves.
    """
    peer_metrics = _build_peer_metrics()
    rule_scores = _build_rule_scores()
    output_columns = (
        "itemid",
        "seller_sellerid",
        "catid",
        "title",
        "min_price",
        "min_promotionprice",
        "sales",
        "reviews_count",
    )
    metrics_df = materialize(
        offers.join(_summarize_item_history(snapshots), "itemid", "left")
        .withColumns({**peer_metrics, **rule_scores})
        .select(*output_columns, *peer_metrics, *rule_scores)
    )
    finding_names = (*rule_scores, *peer_metrics)
    clipped_scores = (
        F.least(F.greatest(name, F.lit(0.0)), F.lit(MAX_POINTS))
        for name in finding_names
    )
    scored = _compute_excess_z_scores(metrics_df, peer_metrics).select(
        *output_columns,
        with_pushdown_barrier(sum(clipped_scores)).alias("score"),
        F.concat_ws(
            ",", *(F.when(F.col(name) > 0, name) for name in finding_names)
        ).alias("findings"),
    )
    ranked = with_row_number(
        scored.filter("score > 0"), [F.desc("score"), "itemid"], "suspicion_rank"
    )
    return ranked.select("suspicion_rank", *scored.columns)
