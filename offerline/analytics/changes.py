"""Change detection across an item's consecutive listings. The input may be arbitrarily skewed by item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.cleaning import drop_missing_required
from offerline.operators.ordered import (
    following,
    min_before,
    last_non_null_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from offerline.schemas import PRODUCT


def build_product_versions(cleaned: DataFrame) -> DataFrame:
    """Collapse an item's consecutive listings with equal attributes into SCD Type 2 versions with sequence ranges."""
    listings = drop_missing_required(cleaned, ["itemid"]).select(
        "itemid", "row_seq", F.struct(*PRODUCT.attributes).alias("version")
    )
    version, one = F.col("version"), F.lit(1)
    lagged = with_running_aggregates(
        listings,
        ["itemid"],
        ["row_seq"],
        before=last_non_null_before(version),
        rows_after=sum_after(one),
    )
    changes = lagged.filter(~version.eqNullSafe(F.col("before"))).drop("before")
    versions = with_running_aggregates(
        changes,
        ["itemid"],
        ["row_seq"],
        earlier=sum_before(one),
        successor=following(F.struct("row_seq", "rows_after")),
    )
    return versions.select(
        "itemid",
        (F.col("earlier") + 1).alias("version_no"),
        "version.*",
        F.col("row_seq").alias("from_seq"),
        F.col("successor.row_seq").alias("to_seq"),
        (F.col("rows_after") - F.coalesce("successor.rows_after", F.lit(-1))).alias(
            "listing_rows"
        ),
    )


def detect_promotion_changes(cleaned: DataFrame) -> DataFrame:
    """Detect changes in each item's minimum promotion price and flag new lows."""
    old_price = F.col("before.new_price")
    new_price = F.col("new_price")
    prices = drop_missing_required(cleaned, ["itemid"]).select(
        "row_seq", "itemid", F.col("min_promotionprice").alias("new_price")
    )
    valid_price = F.when(new_price > 0, new_price)
    lagged = with_running_aggregates(
        prices,
        ["itemid"],
        ["row_seq"],
        before=last_non_null_before(
            F.when(new_price > 0, F.struct("row_seq", new_price))
        ),
        low=min_before(valid_price),
    )
    return lagged.filter(valid_price != old_price).select(
        "row_seq",
        "itemid",
        F.col("before.row_seq").alias("previous_seq"),
        old_price.alias("old_price"),
        new_price,
        ((new_price - old_price) / old_price * 100).alias("change_percent"),
        (new_price < F.col("low")).alias("new_low"),
    )
