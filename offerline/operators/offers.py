"""Latest offers and daily snapshots, the two item-level views used by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerline.functions.numbers import nan_to_null
from offerline.functions.times import parse_load_time, utc_date
from offerline.operators.cleaning import (
    clean,
    cast_ids_to_string,
    map_numbers,
    drop_missing_required,
)
from offerline.operators.merging import latest_per_key
from offerline.schemas import CLEANED

# Raw product description fields that are retained in offers but not stored in the warehouse.
DESCRIPTION_COLUMNS = ("catid", "images", "properties_list")
SNAPSHOT_COLUMNS = (
    "itemid",
    "snapshot_date",
    "loaded_at",
    "row_seq",
    "seller_sellerid",
    "available",
    "sales",
    "sku_quantity",
    "wishcount",
    "min_price",
    "min_promotionprice",
)


def get_latest_offers(listings: DataFrame) -> DataFrame:
    """Return the latest valid listing for each item, cleaned, with its category, images and properties.

    Deduplication runs before cleaning so that only the latest rows are parsed.
    """
    latest_listings = latest_per_key(
        drop_missing_required(drop_missing_required(listings), ["itemid"]),
        ["itemid"],
        ["row_seq"],
    )
    return clean(latest_listings, keep=DESCRIPTION_COLUMNS).select(
        "row_seq", *CLEANED.names, *DESCRIPTION_COLUMNS
    )


def build_daily_snapshots(staging_df: DataFrame) -> DataFrame:
    """Return the latest staging row per item and UTC date, after removing retries and duplicates.

    A row that was staged more than once is assigned to the date of its latest load.
    """
    timestamped = drop_missing_required(
        staging_df.withColumn("loaded_at", parse_load_time(F.col("current_datetime"))),
        ["loaded_at"],
    )
    deduplicated = drop_missing_required(
        latest_per_key(timestamped, ["row_seq"], ["loaded_at"]), ["itemid"]
    )
    dated = deduplicated.withColumn("snapshot_date", utc_date(F.col("loaded_at")))
    snapshots = latest_per_key(dated, ["itemid", "snapshot_date"], ["row_seq"])
    return map_numbers(
        cast_ids_to_string(snapshots.select(*SNAPSHOT_COLUMNS), ["itemid"]), nan_to_null
    )


def item_day_window() -> WindowSpec:
    """Return a window partitioned by item and ordered by snapshot date.

    Items have at most one snapshot per day, so partitions stay small even for frequently updated items.
    """
    return Window.partitionBy("itemid").orderBy("snapshot_date")
