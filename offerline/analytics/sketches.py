"""Approximate aggregations using fixed-size, mergeable sketches that each task builds independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.times import parse_load_time, utc_date, week_start
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.ordered import with_row_number
from offerline.scratch import materialize
from offerline.session import shuffle_partitions

# Sketches with 2^14 entries have a standard error of 0.8% and are nearly exact at low cardinality.
LOG_SKETCH_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PRICE_MEASURES = ("price_min", "total_price", "discount_percentage")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def _to_sketch_key(id_col: str) -> Column:
    """Hash non-null ids so that sketches count empty strings, which they would otherwise skip like nulls."""
    return F.when(F.isnotnull(id_col), F.xxhash64(F.col(id_col).cast("string")))


def build_daily_reach_sketches(staged: DataFrame) -> DataFrame:
    """Count staged rows and build HyperLogLog sketches of items and sellers per destination and day."""
    with_load_date = staged.withColumn(
        "load_date", utc_date(parse_load_time(F.col("current_datetime")))
    )
    daily_sketches = with_load_date.groupBy("shippingto", "load_date").agg(
        F.count("*").alias("staged_rows"),
        F.hll_sketch_agg(_to_sketch_key("itemid"), LOG_SKETCH_SIZE).alias("items"),
        F.hll_sketch_agg(_to_sketch_key("seller_sellerid"), LOG_SKETCH_SIZE).alias(
            "sellers"
        ),
    )
    return drop_missing_required(daily_sketches, ["shippingto", "load_date"])


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct items and sellers per destination by day, by week and overall."""
    load_date = F.col("load_date")
    periods = {
        "day": load_date,
        "week": week_start(load_date),
        "all": F.lit(None).cast("date"),
    }
    grains = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period"))
            for grain, start in periods.items()
        )
    )
    return (
        daily_sketches.select("*", F.inline(grains))
        .groupBy("shippingto", "grain", "period")
        .agg(
            F.coalesce("period", F.min(load_date)).alias("period_start"),
            F.sum("staged_rows").alias("staged_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("item_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("seller_estimate"),
        )
        .drop("period")
    )


def estimate_price_percentiles(
    enriched: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price, stock value and discount percentiles per category. Every estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        drop_missing_required(enriched, ["catid"])
        .groupBy("catid")
        .agg(
            F.count("*").alias("listing_rows"),
            *(
                F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
                for name in PRICE_MEASURES
            ),
        )
        .unpivot(
            ["catid", "listing_rows"], list(PRICE_MEASURES), "measure", "estimates"
        )
    )
    by_percentile = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "percent_level", "estimate"
    )
    return estimates.select("*", by_percentile).select(
        "catid", "measure", "percent_level", "listing_rows", "estimate"
    )


def estimate_assortment_overlap(cleaned: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the item sets for each pair of destinations.

    Listings are scanned once to build a Theta sketch per destination. Only the sketches are paired,
    so the pairwise cost depends on the number of destinations rather than the number of listings.
    """
    item_sketches = (
        drop_missing_required(cleaned, ["itemid"])
        .groupBy(F.col("shippingto").alias("destination"))
        .agg(
            F.theta_sketch_agg(_to_sketch_key("itemid"), LOG_SKETCH_SIZE).alias("items")
        )
    )
    numbered = materialize(with_row_number(item_sketches, ["destination"], "number"))
    left, right = (
        numbered.toDF(*(f"{name}_{side}" for name in numbered.columns)) for side in "ab"
    )
    preceding_number = F.explode(F.sequence(F.lit(1), F.col("number_b") - 1))
    pairs = right.filter("number_b > 1").select(
        "number_b", preceding_number.alias("number_a")
    )
    # The pairs are small but expensive to process, so repartition them before joining the sketches.
    repartitioned = pairs.repartition(
        shuffle_partitions(cleaned.sparkSession), "number_a", "number_b"
    )
    sketch_pairs = repartitioned.join(left, "number_a").join(right, "number_b")
    union_size = F.theta_sketch_estimate(
        F.theta_union("items_a", "items_b", LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("items_a", "items_b")
    )
    return sketch_pairs.select(
        "destination_a",
        "destination_b",
        union_size.alias("union_estimate"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("overlap_estimate"),
    )
