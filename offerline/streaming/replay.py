"""Repair rejected messages and replay them into the serving stores.

Most rejects are otherwise valid offers with a nonstandard price or sales format. A repair only
normalizes unambiguous values; it never imputes missing ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.pricing import RANGE_SEPARATOR
from offerline.operators.enrichment import enrich, to_search_documents, to_wide_rows
from offerline.operators.messages import decode
from offerline.parallel import run_in_parallel
from offerline.schemas import LISTING, MESSAGE, MESSAGE_POSITION, TEXT
from offerline.scratch import materialize
from offerline.sources.serving import ServingStore
from offerline.sources.tables import KeyedTable

# Matches an amount, allowing commas only as thousands separators.
_AMOUNT_PATTERN = r" *\$?((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?) *"
_LENIENT_RANGE_PATTERN = rf"\A{_AMOUNT_PATTERN}(?:[-–]{_AMOUNT_PATTERN})?\z"
_SUFFIXED_SALES_PATTERN = r"\A *([0-9,]++)(?:\+| sold) *\z"


def _normalize_price_range(text: Column) -> Column:
    low, high = (
        F.replace(F.regexp_extract(text, _LENIENT_RANGE_PATTERN, group), F.lit(","))
        for group in (1, 2)
    )
    normalized = F.concat_ws(
        RANGE_SEPARATOR, low, F.when(high == "", low).otherwise(high)
    )
    return F.when(low != "", normalized).otherwise(text)


def respell(listings: DataFrame) -> DataFrame:
    """Normalize prices and sales: '5.50' to '5.50 - 5.50', '$3-$1,004' to '3 - 1004' and '1,000+' to '1,000'."""
    prices = {
        name: _normalize_price_range(F.col(name))
        for name in ("sku_price", "sku_promotionprice")
    }
    return listings.withColumns(
        {**prices, "sales": F.regexp_replace("sales", _SUFFIXED_SALES_PATTERN, "$1")}
    )


def replay_rejects(
    rejects: KeyedTable,
    wide: ServingStore,
    search: ServingStore,
    repair: Callable[[DataFrame], DataFrame] = respell,
) -> None:
    """Upsert the rejected messages that pass validation after ``repair`` into the serving stores.

    Search documents and numeric fields use the repaired values; wide rows keep the original text.
    Messages keep their ids and are removed from quarantine only after both writes succeed, so an
    interrupted replay is safe to retry. Do not run this while the serving job writes to the same directories.
    """
    quarantined = rejects.read().select("id", *MESSAGE.names)
    text_cols = [
        field.name
        for field in LISTING
        if field.dataType == TEXT and field.name != "sales"
    ]
    decoded = decode(quarantined).withColumn("as_sent", F.struct(*text_cols))
    repaired = materialize(enrich(repair(decoded)).drop("msg_key", "msg_value"))
    with_raw_text = repaired.withColumns(
        {name: F.col("as_sent")[name] for name in text_cols}
    )

    def write_to_store(store: ServingStore, df: DataFrame) -> None:
        store.create(df.schema)
        store.upsert(df)

    run_in_parallel(
        repaired.sparkSession,
        lambda: write_to_store(wide, to_wide_rows(with_raw_text, *MESSAGE_POSITION)),
        lambda: write_to_store(
            search, to_search_documents(repaired, *MESSAGE_POSITION)
        ),
    )
    rejects.remove(repaired)
