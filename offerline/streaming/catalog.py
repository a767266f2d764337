"""Views that combine and compare live offers with historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.numbers import positive
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.enrichment import enrich_messages
from offerline.operators.joins import lookup_join
from offerline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from offerline.scratch import materialize
from offerline.streaming.live import AggregatedView, LiveView


class LiveCatalog(AggregatedView):
    """The current row for each item: its latest accepted message, falling back to its historical offer."""

    keys = ("itemid",)
    shown = ("title", "available", "seller_sellerid", "sales", "sku_quantity")

    def seed(self, offers: DataFrame) -> None:
        """Initialize the catalog from historical offers. Does nothing if the catalog already exists."""
        if not self.result.exists():
            self.result.upsert(
                offers.select(
                    "itemid",
                    F.lit("history").alias("origin"),
                    *self.shown,
                    F.col("min_promotionprice").alias("price"),
                    F.lit(None).cast("timestamp").alias("updated_at"),
                    F.lit(0).cast("bigint").alias("update_count"),
                )
            )

    def changes(self, messages: DataFrame) -> DataFrame:
        fields = ("itemid", *self.shown)
        updates = drop_missing_required(enrich_messages(messages, fields), ["itemid"])
        values = F.struct(
            *self.shown,
            F.col("promotionprice_min").alias("price"),
            F.col("sent_at").alias("updated_at"),
        )
        return (
            self.first_deliveries(updates, *fields, "promotionprice_min")
            .groupBy("itemid")
            .agg(
                F.max_by(values, F.struct(*MESSAGE_ORDER)).alias("latest"),
                F.count("*").alias("update_count"),
            )
            .select(
                "itemid", F.lit("stream").alias("origin"), "latest.*", "update_count"
            )
        )


class HistoryComparison(LiveView):
    """Accepted messages with known-item and known-seller flags, and their price against the item's historical range."""

    keys = MESSAGE_POSITION

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fact: DataFrame,
        products: DataFrame,
        sellers: DataFrame,
    ) -> None:
        super().__init__(spark, path)
        price = positive(F.col("min_promotionprice"))
        item_history = fact.select(
            "itemid", price.alias("price"), F.lit(False).alias("known")
        ).unionByName(
            products.select("itemid", F.lit(True).alias("known")),
            allowMissingColumns=True,
        )
        # Aggregate once to avoid rescanning the fact table in every batch.
        self.items = materialize(
            drop_missing_required(item_history, ["itemid"])
            .groupBy("itemid")
            .agg(
                F.bool_or("known").alias("known_item"),
                F.min("price").alias("history_low"),
                F.max("price").alias("history_high"),
            )
        )
        self.sellers = sellers.select(
            "seller_sellerid", F.lit(True).alias("known_seller")
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        id_cols = ("itemid", "seller_sellerid")
        return enrich_messages(messages, id_cols).select(
            *MESSAGE_POSITION, *id_cols, F.col("promotionprice_min").alias("live_price")
        )

    def apply(self, batch: DataFrame) -> None:
        offers = materialize(batch.distinct())
        enriched = lookup_join(
            lookup_join(offers, self.items, ["itemid"], "left"),
            self.sellers,
            ["seller_sellerid"],
            "left",
            offers,
        )
        price = F.col("live_price")
        low = F.col("history_low")
        high = F.col("history_high")
        price_status = (
            F.when(low.isNull(), "no_history")
            .when(price < low, "below")
            .when(price > high, "above")
        )
        flags = (
            F.coalesce(flag, F.lit(False)).alias(flag)
            for flag in ("known_item", "known_seller")
        )
        self.result.upsert(
            enriched.select(
                *offers.columns,
                *flags,
                low,
                high,
                price_status.otherwise("within").alias("verdict"),
            )
        )
