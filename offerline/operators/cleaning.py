"""Batch cleaning rules that transform raw listings into warehouse rows.

The rules are lenient: a listing is dropped only if its shipping route or a price string is missing,
and unparseable values become 0 or null. Cleaning is one filter and one projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import finite, nan_to_null, number_from_digits
from offerline.functions.objects import package_dimensions
from offerline.functions.pricing import parse_range_bounds
from offerline.functions.text import strip_brackets
from offerline.schemas import (
    NUMBER,
    PACKAGE_MEASURES,
    PRICE_BOUNDS,
    PRUNED_FIELDS,
    SERVICE,
)

# Listings missing any of these fields cannot be loaded into the warehouse.
REQUIRED_FIELDS = ("shippingfrom", "shippingto", "sku_price", "sku_promotionprice")
# Numeric columns whose missing values are stored as 0.
ZERO_FILL_COLUMNS = (
    "wishcount",
    "reviews_count",
    "reviews_averagestarrate",
    "sku_quantity",
    "sku_bulk_quantity",
    "sku_bulk_discount",
    "shippingoutdays",
)
# Id columns that are integers in some data stores.
NUMERIC_IDS = ("itemid", "seller_storeid")


def map_numbers(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to every double column."""
    double_columns = [field.name for field in rows.schema if field.dataType == NUMBER]
    return rows.withColumns({name: change(F.col(name)) for name in double_columns})


def drop_missing_required(
    rows: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any of ``fields``. Empty strings count as present."""
    for name in fields:
        rows = rows.filter(F.col(name).isNotNull())
    return rows


def fill_zero(
    rows: DataFrame, measures: Sequence[str] = ZERO_FILL_COLUMNS
) -> DataFrame:
    """Replace null and NaN with 0 in the ``measures`` columns."""
    return rows.fillna(0.0, list(measures))


def cast_ids_to_string(
    rows: DataFrame, id_columns: Sequence[str] = NUMERIC_IDS
) -> DataFrame:
    """Cast integer ids to strings, since many would lose precision as doubles."""
    return rows.withColumns({name: F.col(name).cast("string") for name in id_columns})


def with_price_bounds(listings: DataFrame) -> DataFrame:
    """Add the minimum and maximum list and promotion prices, null where unparseable."""
    bounds = (
        *parse_range_bounds(F.col("sku_price")),
        *parse_range_bounds(F.col("sku_promotionprice")),
    )
    return listings.withColumns(dict(zip(PRICE_BOUNDS, bounds, strict=True)))


def with_package_measures(listings: DataFrame) -> DataFrame:
    """Add the four package measurements parsed from ``packagedetail``, null where missing."""
    measures = (
        finite(F.get("_package", index)) for index in range(len(PACKAGE_MEASURES))
    )
    return (
        listings.withColumn("_package", package_dimensions(F.col("packagedetail")))
        .withColumns(dict(zip(PACKAGE_MEASURES, measures, strict=True)))
        .drop("_package")
    )


def prune(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the raw fields that the warehouse does not store, except those in ``keep``."""
    return listings.drop(*(name for name in PRUNED_FIELDS if name not in keep))


def clean(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean a batch or streaming DataFrame of raw listings into the 30 warehouse columns.

    Columns outside the listing schema, such as ``row_seq``, pass through, as do the raw fields
    named in ``keep``.
    """
    return normalize_listings(drop_missing_required(listings), keep)


def normalize_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the projection from :func:`clean` without filtering out any rows."""
    normalized_columns = {
        name: strip_brackets(F.col(name)) for name in SERVICE.attributes
    }
    normalized_columns["sales"] = number_from_digits(F.col("sales"))
    normalized_columns["seller_storerating"] = nan_to_null(F.col("seller_storerating"))
    return (
        listings.withColumns(normalized_columns)
        .transform(with_price_bounds)
        .transform(fill_zero, (*ZERO_FILL_COLUMNS, *PRICE_BOUNDS, "sales"))
        .transform(with_package_measures)
        .transform(prune, keep)
    )
