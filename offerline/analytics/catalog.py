"""Reports on current offers, mostly by category. A null category is treated as a separate group."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero
from offerline.functions.pricing import discount_percent
from offerline.functions.text import properties
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.itemsets import mine_frequent_itemsets
from offerline.operators.joins import null_safe_join, lookup_join
from offerline.operators.merging import latest_per_key, top_per_key
from offerline.operators.ordered import sum_after, sum_before, with_running_aggregates
from offerline.operators.ranks import medians, quantiles
from offerline.scratch import materialize

# An offer gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked offers.
ABC_THRESHOLDS = {"A": 80, "B": 95}
# Exclusive upper bounds on the discount percentage; the first matching band applies.
DISCOUNT_THRESHOLDS = {"light": 20, "medium": 50}


def summarize_categories(offers: DataFrame) -> DataFrame:
    """Compute units sold, revenue and seller concentration (Herfindahl-Hirschman index) per category."""
    seller_totals = offers.groupBy("catid", "seller_sellerid").agg(
        F.count("*").alias("items"),
        F.sum("sales").alias("units"),
        F.sum(F.col("sales") * F.col("min_promotionprice")).alias("revenue"),
    )
    seller_units = F.when(F.isnotnull("seller_sellerid"), F.col("units"))
    seller_sort_key = F.when(
        seller_units > 0, F.struct(-seller_units, "seller_sellerid")
    )
    categories = materialize(
        seller_totals.groupBy("catid").agg(
            F.sum("items").alias("item_count"),
            F.count("seller_sellerid").alias("seller_count"),
            F.sum("units").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.try_divide(F.sum(seller_units**2), F.sum(seller_units) ** 2).alias(
                "concentration"
            ),
            F.min_by("seller_sellerid", seller_sort_key).alias("top_seller"),
        )
    )
    share = F.try_divide("units_sold", categories.select(F.sum("units_sold")).scalar())
    return categories.select(
        *categories.columns[:-2],
        share.alias("units_share"),
        "concentration",
        "top_seller",
    )


def get_top_selling_products(offers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best-selling available products in each category."""
    available_offers = drop_missing_required(offers, ["catid"]).filter("available")
    order_by = [F.desc("sales"), F.desc("reviews_count"), F.asc("itemid")]
    return top_per_key(
        available_offers, ["catid"], order_by, top_n, "sales_rank"
    ).select(
        "catid",
        "sales_rank",
        "itemid",
        "title",
        "seller_sellerid",
        "sales",
        "reviews_count",
        "min_promotionprice",
    )


def build_stock_value_cube(enriched: DataFrame) -> DataFrame:
    """Build a stock value cube over price tier, origin and bulk flag from each item's latest accepted listing."""
    latest_listings = latest_per_key(
        drop_missing_required(enriched, ["itemid"]), ["itemid"], ["row_seq"]
    )
    dimensions = ("price_category", "shippingfrom", "sku_isbulk")
    rebate = F.when(
        F.col("sku_isbulk"), F.col("total_price") * F.col("sku_bulk_discount") / 100
    )
    # Pre-aggregate at the finest grain so the cube expands aggregated rows rather than item rows.
    pre_aggregated = latest_listings.groupBy(*dimensions).agg(
        F.count("*").alias("item_count"),
        F.sum("sku_quantity").alias("stock_units"),
        F.sum("total_price").alias("stock_value"),
        F.sum(null_to_zero(rebate)).alias("bulk_rebate"),
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in pre_aggregated.columns
        if name not in dimensions
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *agg_exprs
    )
    return cube.select("rolled_up", *pre_aggregated.columns)


def aggregate_sales_by_discount(offers: DataFrame) -> DataFrame:
    """Aggregate sales and wishlist counts by category and discount band, with sales lift over the category mean."""
    discount = F.col("discount")
    band = F.when(discount < 0, "markup").when(discount == 0, "none")
    for name, threshold in DISCOUNT_THRESHOLDS.items():
        band = band.when(discount < threshold, name)
    price = F.col("max_price")
    promotion_price = F.col("max_promotionprice")
    banded = materialize(
        offers.filter((price > 0) & (promotion_price > 0)).select(
            "catid",
            "sales",
            "wishcount",
            discount_percent(price, promotion_price).alias("discount"),
        )
    ).withColumn("band", band.otherwise("deep"))

    group_cols = ["catid", "band"]
    metrics = banded.groupBy(*group_cols).agg(
        F.count("*").alias("item_count"),
        F.avg(discount).alias("avg_discount"),
        F.avg("wishcount").alias("avg_wishes"),
        F.sum("sales").alias("units_sold"),
    )
    category_window = Window.partitionBy("catid")
    category_mean = F.sum("units_sold").over(category_window) / F.sum(
        "item_count"
    ).over(category_window)
    lift = F.try_divide(F.col("units_sold") / F.col("item_count"), category_mean)
    return null_safe_join(
        metrics, medians(banded, group_cols, "sales", "median_sales"), group_cols
    ).withColumn("sales_lift", lift)


def assign_abc_classes(offers: DataFrame) -> DataFrame:
    """Compute the sales rank, cumulative share of units and ABC class of each item with positive sales."""
    sales = F.col("sales")
    preceding_sales = F.col("sales_ahead")
    ranked = with_running_aggregates(
        offers.select("itemid", sales).filter(sales > 0),
        [],
        [sales.desc(), "itemid"],
        offers_ahead=sum_before(F.lit(1)),
        sales_ahead=sum_before(sales),
        sales_behind=sum_after(sales),
    )
    total = preceding_sales + sales + F.col("sales_behind")
    class_exprs = (
        F.when(preceding_sales * 100 < total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "itemid",
        sales,
        (F.col("offers_ahead") + 1).alias("sales_rank"),
        ((preceding_sales + sales) / total).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def find_price_outliers(offers: DataFrame) -> DataFrame:
    """Find offers priced far outside their category's interquartile range.

    Prices vary multiplicatively, so the bounds are ``q1 / (q3 / q1)**2`` and ``q3 * (q3 / q1)**2``.
    """
    price = F.col("min_price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    prices = materialize(
        drop_missing_required(offers, ["catid"]).select("itemid", "catid", price)
    ).filter(price > 0)
    bound_factor = (q3 / q1) * (q3 / q1)
    side = F.when(price < q1 / bound_factor, "low").when(
        price > q3 * bound_factor, "high"
    )
    joined = lookup_join(
        prices,
        materialize(quantiles(prices, ["catid"], "min_price", q1=0.25, q3=0.75)),
        ["catid"],
    )
    return drop_missing_required(
        joined.select("itemid", "catid", price, q1, q3, side.alias("side")), ["side"]
    )


def count_facets(offers: DataFrame) -> DataFrame:
    """Count items and units sold per category and product property, such as brand or colour."""
    # Append a null sentinel property to every offer so the same aggregation also yields category totals.
    facets = F.array_append(
        F.coalesce(properties(F.col("properties_list")), F.array()),
        F.lit(None).cast("string"),
    )
    facet_counts = materialize(
        offers.select("catid", "sales", F.explode(facets).alias("property"))
        .groupBy("catid", "property")
        .agg(F.count("*").alias("item_count"), F.sum("sales").alias("units_sold"))
    )
    totals = facet_counts.filter(F.isnull("property")).select(
        "catid", F.col("item_count").alias("category_items")
    )
    facet_parts = F.split("property", ":", 2)
    return lookup_join(
        drop_missing_required(facet_counts, ["property"]), totals, ["catid"]
    ).select(
        "catid",
        F.get(facet_parts, 0).alias("facet_name"),
        F.get(facet_parts, 1).alias("facet_value"),
        "item_count",
        "units_sold",
        (F.col("item_count") / F.col("category_items")).alias("item_share"),
    )


def find_frequent_property_sets(
    offers: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find property sets that occur in at least ``min_support`` of all offers, and in at least two offers."""
    baskets = materialize(
        offers.select(
            F.col("row_seq").alias("basket_id"),
            properties(F.col("properties_list")).alias("items"),
            F.col("sales").alias("weight"),
        )
    )
    basket_count = baskets.count()
    return mine_frequent_itemsets(
        baskets, max(2, math.ceil(basket_count * min_support))
    ).select(
        F.array_join("combination", ",").alias("property_set"),
        F.size("combination").alias("set_size"),
        F.col("baskets").alias("item_count"),
        F.try_divide("baskets", F.lit(basket_count)).alias("item_share"),
        F.col("weight").alias("units_sold"),
    )
