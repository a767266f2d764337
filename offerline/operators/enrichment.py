"""Real-time validation and enrichment of listings for the serving layer.

These rules are stricter than batch cleaning: listings with unparseable prices or sales are rejected
rather than zero-filled. Every step is stateless and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.functions.identity import stable_uuid
from offerline.functions.numbers import finite, number_without_commas
from offerline.functions.pricing import (
    delivery_days,
    discount_percent,
    price_tier,
    parse_range_bounds,
    stock_value,
)
from offerline.functions.text import strip_punctuation
from offerline.operators.cleaning import ZERO_FILL_COLUMNS, fill_zero, map_numbers
from offerline.operators.messages import decode
from offerline.schemas import LISTING, MESSAGE_POSITION

# Rejection reasons in order of precedence, each mapped to the columns that must be non-null.
REJECTION_RULES = {
    "no_route": ("shippingfrom", "shippingto"),
    "bad_price": ("price_min", "price_max"),
    "bad_promotion": ("promotionprice_min", "promotionprice_max"),
    "bad_sales": ("sales",),
    "no_store_title": ("seller_storetitle",),
    "no_service_desc": ("service_desc",),
}
# Raw fields needed to validate a listing.
VALIDATION_FIELDS = (
    "shippingfrom",
    "shippingto",
    "sku_price",
    "sku_promotionprice",
    "sales",
    "seller_storetitle",
    "service_desc",
)

# Output columns for the two serving stores.
WIDE_ROW_COLUMNS = ("id", *(name for name in LISTING.names if name != "sku_unit"))
SEARCH_DOCUMENT_COLUMNS = (
    "id",
    "wishcount",
    "reviews_count",
    "reviews_averagestarrate",
    "sku_quantity",
    "sku_bulk_quantity",
    "sku_bulk_discount",
    "sales",
    "seller_storetitle",
    "service_desc",
    "price_min",
    "price_max",
    "promotionprice_min",
    "promotionprice_max",
    "total_price",
    "discount_percentage",
    "price_category",
    "shipping_duration",
)
SEARCH_TEXT_COLUMNS = ("seller_storetitle", "service_desc")


def _rejection_reason() -> Column:
    null_checks = (
        F.when(F.isnull(name), reason)
        for reason, columns in REJECTION_RULES.items()
        for name in columns
    )
    return F.coalesce(*null_checks)


def validate_listings(listings: DataFrame) -> DataFrame:
    """Parse sales and the four price bounds, and add a rejection ``reason`` (null for valid listings)."""
    price_min, price_max = parse_range_bounds(F.col("sku_price"))
    promotion_min, promotion_max = parse_range_bounds(F.col("sku_promotionprice"))
    parsed_numbers = F.struct(
        number_without_commas(F.col("sales_text")).alias("sales"),
        price_min.alias("price_min"),
        price_max.alias("price_max"),
        promotion_min.alias("promotionprice_min"),
        promotion_max.alias("promotionprice_max"),
    )
    return (
        listings.withColumnRenamed("sales", "sales_text")
        .withColumn("_numbers", parsed_numbers)
        .withColumn("_numbers", with_pushdown_barrier(F.col("_numbers")))
        .select("*", "_numbers.*")
        .drop("_numbers")
        .withColumn("reason", _rejection_reason())
    )


def enrich(listings: DataFrame) -> DataFrame:
    """Filter to valid listings and add stock value, discount, price tier and delivery days."""
    valid_listings = fill_zero(
        validate_listings(listings)
        .filter(F.isnull("reason"))
        .drop("reason", "sales_text")
    )
    total_price = stock_value(
        F.col("sku_quantity"), F.col("price_min"), F.col("price_max")
    )
    return valid_listings.withColumns(
        {
            "total_price": total_price,
            "discount_percentage": discount_percent(
                F.col("price_max"), F.col("promotionprice_max")
            ),
            "price_category": price_tier(total_price),
            "shipping_duration": delivery_days(F.col("shippingoutdays")),
        }
    )


def enrich_messages(
    messages: DataFrame, fields: Collection[str] = tuple(LISTING.names)
) -> DataFrame:
    """Decode messages and enrich the valid ones. Only ``fields`` and those the rules require are decoded."""
    return enrich(
        decode(messages, {*fields, *VALIDATION_FIELDS, *ZERO_FILL_COLUMNS})
    ).drop("readable")


def message_id(namespace: str = "") -> Column:
    """Derive a deterministic id from a message's topic and position, stable across stores and runs."""
    return stable_uuid(
        F.lit(namespace), *(F.col(name) for name in ("topic", *MESSAGE_POSITION))
    )


def enrich_extract(listings: DataFrame, namespace: str = "") -> DataFrame:
    """Enrich a historical extract as if it had been streamed, deriving each ``id`` from ``row_seq``."""
    row_id = stable_uuid(F.lit(namespace), F.lit("extract"), F.col("row_seq"))
    return enrich(map_numbers(listings, finite)).withColumn("id", row_id)


def to_wide_rows(enriched: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the wide-row columns, leaving text uncleaned."""
    return enriched.select(*leading_columns, *WIDE_ROW_COLUMNS)


def to_search_documents(enriched: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the search document columns, stripping punctuation from text."""
    cleaned_text = {
        name: strip_punctuation(F.col(name)) for name in SEARCH_TEXT_COLUMNS
    }
    return enriched.withColumns(cleaned_text).select(
        *leading_columns, *SEARCH_DOCUMENT_COLUMNS
    )
