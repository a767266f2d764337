"""Reports on the star schema. The fact table has many rows per item, and its ``sales`` column is cumulative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import nan_to_null, null_to_zero, positive
from offerline.functions.pricing import delivery_days
from offerline.functions.text import list_entries
from offerline.operators.cleaning import map_numbers, drop_missing_required
from offerline.operators.joins import null_safe_join, lookup_join
from offerline.operators.ranks import medians, value_counts
from offerline.schemas import PACKAGE_MEASURES
from offerline.scratch import materialize


def _aggregate_item_metrics(fact: DataFrame, prefix: str) -> DataFrame:
    return (
        drop_missing_required(fact, ["itemid"])
        .groupBy("itemid")
        .agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.max(nan_to_null(F.col("sales"))).alias(f"{prefix}_sales"),
            F.min(positive(F.col("min_price"))).alias(f"{prefix}_price"),
        )
    )


def diff_fact_tables(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Compare each item's presence, units sold and price between two fact tables."""
    item_state = (
        F.when(F.isnull("old_rows"), "new")
        .when(F.isnull("new_rows"), "gone")
        .otherwise("kept")
    )
    return (
        _aggregate_item_metrics(old_fact, "old")
        .join(_aggregate_item_metrics(new_fact, "new"), "itemid", "full")
        .select(
            "itemid",
            item_state.alias("item_state"),
            *(
                null_to_zero(F.col(name)).alias(name)
                for name in ("old_rows", "new_rows")
            ),
            "old_sales",
            "new_sales",
            (F.col("new_sales") - F.col("old_sales")).alias("units_gained"),
            "old_price",
            "new_price",
        )
    )


def rank_sellers(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers by units sold, with item count, review score and dispatch time. Ties share a rank."""
    rating, review_count, dispatch_days = (
        positive(F.col(name))
        for name in ("reviews_averagestarrate", "reviews_count", "shippingoutdays")
    )
    item_metrics = (
        drop_missing_required(fact, ["seller_sellerid"])
        .groupBy("seller_sellerid", "itemid")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.when(F.isnotnull("itemid"), nan_to_null(F.col("sales")))).alias(
                "units"
            ),
            F.sum(rating * review_count).alias("stars"),
            F.sum(F.when(rating.isNotNull(), review_count)).alias("reviews"),
            F.sum(dispatch_days).alias("days"),
            F.count(dispatch_days).alias("dispatches"),
        )
    )
    metrics = materialize(
        item_metrics.groupBy("seller_sellerid").agg(
            F.sum("rows").alias("fact_rows"),
            F.count("itemid").alias("item_count"),
            null_to_zero(F.sum("units")).alias("units_sold"),
            F.try_divide(F.sum("stars"), F.sum("reviews")).alias("avg_stars"),
            F.try_divide(F.sum("days"), F.sum("dispatches")).alias("avg_dispatch_days"),
        )
    )
    ranks = value_counts(metrics, [], "units_sold").select(
        "units_sold", (F.col("above") + 1).alias("sales_rank")
    )
    ranked = lookup_join(metrics, ranks, ["units_sold"]).join(
        sellers, "seller_sellerid", "left"
    )
    return ranked.select(
        "seller_sellerid", "seller_storetitle", *metrics.columns[1:], "sales_rank"
    )


def summarize_routes(fact: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate delivery time and parcel size by route, with subtotals per origin and a grand total."""
    group_cols = ["grain", "shippingfrom", "shippingto"]
    grouping_sets = {"route": group_cols[1:], "origin": group_cols[1:2], "total": []}
    grains = (
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                (F.col(name) if name in keys else F.lit(None).cast("string")).alias(
                    name
                )
                for name in group_cols[1:]
            ),
        )
        for grain, keys in grouping_sets.items()
    )
    shipping_facts = fact.select(
        "shipping_id", "itemid", "shippingoutdays", *PACKAGE_MEASURES
    )
    parcels = (
        lookup_join(shipping_facts, routes, ["shipping_id"], "left")
        .transform(map_numbers, nan_to_null)
        .select(
            F.inline(F.array(*grains)),
            F.lit(True).alias("in_fact"),
            "itemid",
            "package_weight",
            delivery_days(F.col("shippingoutdays")).alias("days"),
            (
                F.col("package_length")
                * F.col("package_height")
                * F.col("package_width")
            ).alias("volume"),
        )
    )
    # The placeholder row affects no aggregates but guarantees a grand total even if the fact table is empty.
    placeholder = fact.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("grain")
    )
    metrics = (
        parcels.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("in_fact").alias("fact_rows"),
            F.count_distinct("itemid").alias("item_count"),
            F.avg("days").alias("avg_delivery_days"),
            F.avg("volume").alias("avg_volume"),
        )
    )
    joined = null_safe_join(
        metrics,
        medians(parcels, group_cols, "package_weight", "median_weight"),
        group_cols,
        "left",
    )
    return joined.select(
        *group_cols,
        "fact_rows",
        "item_count",
        "avg_delivery_days",
        "median_weight",
        "avg_volume",
    )


def aggregate_sales_by_service_term(
    fact: DataFrame, services: DataFrame, products: DataFrame
) -> DataFrame:
    """Count service plans, items, sellers and units sold per service term, such as returns or tracking."""
    terms = services.select(
        "service_id", F.explode(list_entries(F.col("service_title"))).alias("term")
    )
    plan_sales = materialize(
        drop_missing_required(fact, ["itemid"])
        .groupBy("service_id", "itemid", "seller_sellerid")
        .agg(F.max(null_to_zero(nan_to_null(F.col("sales")))).alias("sales"))
    )
    term_sales = lookup_join(plan_sales, terms, ["service_id"])
    distinct_counts = term_sales.groupBy("term").agg(
        F.count_distinct("service_id").alias("plan_count"),
        F.count_distinct("seller_sellerid").alias("seller_count"),
    )
    item_metrics = (
        term_sales.groupBy("term", "itemid")
        .agg(F.max("sales").alias("sales"))
        .join(products.select("itemid", "available"), "itemid", "left")
        .groupBy("term")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("available").alias("available_items"),
            F.sum("sales").alias("units_sold"),
        )
    )
    return distinct_counts.join(item_metrics, "term").select(
        "term",
        "plan_count",
        "item_count",
        "seller_count",
        "available_items",
        "units_sold",
    )
