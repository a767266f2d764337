"""JSON serialization and deserialization of listing messages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerline.functions.evaluation import with_pushdown_barrier
from offerline.functions.numbers import finite
from offerline.functions.objects import parse_json_object
from offerline.operators.cleaning import map_numbers
from offerline.schemas import LISTING, SOURCE_NAMES


def payload_text() -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def encode(listings: DataFrame) -> DataFrame:
    """Replace the 32 listing fields with UTF-8 encoded ``msg_key`` and ``msg_value`` columns.

    The key is the item id, so all messages for an item go to the same shard. Values that JSON
    cannot represent are written as null, and null fields are not omitted.
    """
    record = F.struct(
        *(F.col(name).alias(source_name) for name, source_name in SOURCE_NAMES.items())
    )
    return map_numbers(listings, finite).select(
        *(name for name in listings.columns if name not in SOURCE_NAMES),
        F.col("itemid").cast("binary").alias("msg_key"),
        F.to_json(record, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def decode(
    messages: DataFrame, fields: Collection[str] = tuple(SOURCE_NAMES)
) -> DataFrame:
    """Parse each message, adding a ``readable`` flag and the typed listing fields.

    A payload is readable if it is one complete JSON object; otherwise every field is null.
    Requesting fewer ``fields`` lets the parser skip the others.
    """
    selected_fields = [field for field in LISTING if field.name in fields]
    payload_schema = StructType(
        [
            StructField(SOURCE_NAMES[field.name], field.dataType)
            for field in selected_fields
        ]
    )
    parsed = messages.withColumn(
        "_listing",
        with_pushdown_barrier(parse_json_object(payload_text(), payload_schema)),
    )
    flattened = parsed.select(
        *messages.columns,
        F.col("_listing").isNotNull().alias("readable"),
        *(
            F.col(f"_listing.{SOURCE_NAMES[field.name]}").alias(field.name)
            for field in selected_fields
        ),
    )
    return map_numbers(flattened, finite)
