"""Record schemas used by the jobs, and the star schema definition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
FLAG = BooleanType()

# The 32 listing fields, with the names and order used in JSON messages and CSV extracts.
SOURCE_FIELDS = {
    "available": FLAG,
    "catId": TEXT,
    "description_images": TEXT,
    "images": TEXT,
    "itemId": TEXT,
    "itemUrl": TEXT,
    "packageDetail": TEXT,
    "properties_list": TEXT,
    "reviews_averageStarRate": NUMBER,
    "reviews_count": NUMBER,
    "sales": TEXT,
    "seller_companyId": TEXT,
    "seller_sellerId": TEXT,
    "seller_storeId": TEXT,
    "seller_storeRating": NUMBER,
    "seller_storeTitle": TEXT,
    "service_desc": TEXT,
    "service_id": TEXT,
    "service_title": TEXT,
    "shippingFrom": TEXT,
    "shippingOutDays": NUMBER,
    "shippingTo": TEXT,
    "shipping_id": TEXT,
    "sku_bulk_discount": NUMBER,
    "sku_bulk_quantity": NUMBER,
    "sku_isBulk": FLAG,
    "sku_price": TEXT,
    "sku_promotionPrice": TEXT,
    "sku_quantity": NUMBER,
    "sku_unit": TEXT,
    "title": TEXT,
    "wishCount": NUMBER,
}

# All column names are lowercase within the library.
SOURCE_NAMES = {name.lower(): name for name in SOURCE_FIELDS}
LISTING = StructType(
    [StructField(name.lower(), data_type) for name, data_type in SOURCE_FIELDS.items()]
)

# Raw fields that are dropped during cleaning.
PRUNED_FIELDS = (
    "catid",
    "description_images",
    "images",
    "itemurl",
    "packagedetail",
    "properties_list",
    "seller_companyid",
    "sku_price",
    "sku_promotionprice",
    "sku_unit",
)
PRICE_BOUNDS = ("min_price", "max_price", "min_promotionprice", "max_promotionprice")
PACKAGE_KEYS = ("weight", "length", "height", "width")
PACKAGE_MEASURES = tuple(f"package_{key}" for key in PACKAGE_KEYS)

CLEANED = StructType(
    [
        StructField(field.name, NUMBER if field.name == "sales" else field.dataType)
        for field in LISTING
        if field.name not in PRUNED_FIELDS
    ]
    + [StructField(name, NUMBER) for name in PRICE_BOUNDS + PACKAGE_MEASURES]
)

# A row's sequence number in its source: unique and monotonically increasing.
ROW_SEQ = StructField("row_seq", LongType())

STAGED = StructType([ROW_SEQ, *CLEANED, StructField("current_datetime", TEXT)])
LAKE = StructType([ROW_SEQ, *CLEANED, StructField("current_datetime", TimestampType())])

CSV_RECORD = StructType(
    [
        StructField("file_name", TEXT),
        StructField("line_no", LongType()),
        StructField("line_text", TEXT),
    ]
)

MESSAGE = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", IntegerType()),
        StructField("topic", TEXT),
        StructField("sent_at", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)
# Deliveries with the same partition and offset are duplicates of one message.
MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("sent_at", *MESSAGE_POSITION)


def _cleaned_subschema(names: Iterable[str]) -> StructType:
    return StructType([CLEANED[name] for name in names])


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema: its key and the attributes that a load overwrites."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def schema(self) -> StructType:
        return _cleaned_subschema(self.columns)


PRODUCT = Dimension("product", "itemid", ("title", "available", "sku_isbulk"))
SHIPPING = Dimension("shipping", "shipping_id", ("shippingfrom", "shippingto"))
SERVICE = Dimension("service", "service_id", ("service_title", "service_desc"))
SELLER = Dimension("seller", "seller_sellerid", ("seller_storetitle",))
DIMENSIONS = (PRODUCT, SHIPPING, SERVICE, SELLER)

# The measure columns of the sales fact table, which follow its four dimension keys.
FACT_MEASURES = (
    "sales",
    "sku_quantity",
    "wishcount",
    "reviews_count",
    "reviews_averagestarrate",
    "sku_bulk_quantity",
    "sku_bulk_discount",
    *PRICE_BOUNDS,
    "shippingoutdays",
    *PACKAGE_MEASURES,
    "seller_storerating",
)
FACT = _cleaned_subschema(
    [*(dimension.key for dimension in DIMENSIONS), *FACT_MEASURES]
)
