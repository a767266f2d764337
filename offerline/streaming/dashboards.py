"""Live dashboard metrics by hour and price tier, by category, by item and by seller."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.numbers import positive
from offerline.functions.times import add_duration, utc_date
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.enrichment import enrich_messages
from offerline.operators.joins import lookup_join
from offerline.operators.merging import top_per_key
from offerline.operators.messages import decode
from offerline.schemas import MESSAGE_ORDER
from offerline.scratch import materialize
from offerline.sources.tables import KeyedTable
from offerline.streaming.live import AggregatedView, LiveView, to_interval_string

HOUR = timedelta(hours=1)


def _tumbling_window(duration: timedelta) -> Column:
    """Return a UTC-aligned tumbling window over ``sent_at``, as the column ``window``."""
    return F.window("sent_at", to_interval_string(duration))


class TierWindows(AggregatedView):
    """Offer counts, stock value, discount and delivery time for each hour and price tier."""

    keys = ("window_start", "price_category")

    def changes(self, messages: DataFrame) -> DataFrame:
        input_cols = (
            "price_category",
            "total_price",
            "discount_percentage",
            "shipping_duration",
        )
        offers = self.first_deliveries(
            enrich_messages(messages, fields=()), *input_cols
        )
        hourly = offers.groupBy(_tumbling_window(HOUR), "price_category").agg(
            F.count("*").alias("messages"),
            F.avg("total_price").alias("avg_stock_value"),
            F.max("total_price").alias("max_stock_value"),
            F.avg("discount_percentage").alias("avg_discount"),
            F.avg("shipping_duration").alias("avg_delivery_days"),
        )
        return hourly.select(
            F.col("window.start").alias("window_start"), *hourly.columns[1:]
        )


class CategoryWindows(AggregatedView):
    """Active items, lowest price and out-of-stock rate per category, over six-hour windows that slide hourly.

    State is keyed by hour, category and item, which spreads a large category across all tasks and
    gives exact distinct item counts without collecting a category's items in one place.
    """

    keys = ("window_start", "catid")
    length = 6 * HOUR

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.item_hours = KeyedTable(
            spark, f"{path}/item_hours", ("hour", "catid", "itemid"), unique_input=True
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        fields = ("catid", "itemid", "available")
        offers = drop_missing_required(enrich_messages(messages, fields), ["catid"])
        hourly = (
            self.first_deliveries(offers, *fields, "promotionprice_min")
            .groupBy(_tumbling_window(HOUR), "catid", "itemid")
            .agg(
                F.count("*").alias("messages"),
                F.min(positive(F.col("promotionprice_min"))).alias("lowest_price"),
                F.count_if(~F.col("available")).alias("unavailable"),
                F.count("available").alias("stated"),
            )
        )
        return hourly.select(F.col("window.start").alias("hour"), *hourly.columns[1:])

    def apply(self, batch: DataFrame) -> None:
        self.item_hours.upsert(batch)
        changed = self.item_hours.last_upserted()
        affected_windows = materialize(
            self._in_windows(changed).select(*self.keys).distinct()
        )
        lookback_start = changed.select(
            add_duration(F.min("hour"), -self.length)
        ).scalar()
        windowed = self._in_windows(
            self.item_hours.read().filter(F.col("hour") > lookback_start)
        )
        self.result.upsert(
            lookup_join(windowed, affected_windows, self.keys, "left_semi")
            .groupBy(*self.keys)
            .agg(
                F.sum("messages").alias("messages"),
                F.count_distinct("itemid").alias("item_count"),
                F.min("lowest_price").alias("lowest_price"),
                F.try_divide(F.sum("unavailable"), F.sum("stated")).alias(
                    "unavailable_share"
                ),
            )
        )

    def _in_windows(self, hourly: DataFrame) -> DataFrame:
        """Explode each hourly row into one row per sliding window that contains it."""
        starts = (
            add_duration(F.col("hour"), -offset * HOUR)
            for offset in range(self.length // HOUR)
        )
        return hourly.withColumn("window_start", F.explode(F.array(*starts)))


class TrendingItems(AggregatedView):
    """The top ten items per UTC day, by increase in cumulative sales from their first to their last message."""

    keys = ("sent_date", "trend_rank")
    places = 10

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.gains = KeyedTable(
            spark, f"{path}/gains", ("sent_date", "itemid"), unique_input=True
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        offers = drop_missing_required(
            enrich_messages(messages, ["itemid"]), ["itemid"]
        )
        order = F.struct(*MESSAGE_ORDER)
        daily = (
            self.first_deliveries(offers, "itemid", "sales")
            .groupBy(_tumbling_window(timedelta(days=1)), "itemid")
            .agg(
                (F.max_by("sales", order) - F.min_by("sales", order)).alias(
                    "units_gained"
                ),
                F.count("*").alias("messages"),
            )
        )
        return daily.select(
            utc_date(F.col("window.start")).alias("sent_date"), *daily.columns[1:]
        )

    def apply(self, batch: DataFrame) -> None:
        # A late message can lower a gain as well as raise it, so the affected days are fully re-ranked.
        self.gains.upsert(batch)
        is_affected = (
            F.col("sent_date")
            >= self.gains.last_upserted().select(F.min("sent_date")).scalar()
        )
        positive_gains = self.gains.read().filter(
            is_affected & (F.col("units_gained") > 0)
        )
        order = [F.desc("units_gained"), F.asc("itemid")]
        top_items = top_per_key(
            positive_gains, ["sent_date"], order, self.places, "trend_rank"
        )
        stale = self.result.read().filter(is_affected) if self.result.exists() else None
        self.result.upsert(
            top_items.select(*self.keys, "itemid", "units_gained", "messages"),
            replacing=stale,
        )


class FrequentKeys(LiveView):
    """The most frequent items and sellers (heavy hitters) in the topic, counting redeliveries.

    The state is one fixed-size frequent-items sketch per key type. The count error is at
    most 3.5 / ``tracked`` of all rows, so every key with at least 0.5% of the rows is reported and none with
    less than 0.4%.
    """

    keys = ("key_kind",)
    kinds = {"item": "itemid", "seller": "seller_sellerid"}
    tracked = 8192
    reported_share = 0.0045

    def changes(self, messages: DataFrame) -> DataFrame:
        by_kind = decode(messages, self.kinds.values()).select(
            *(F.col(name).alias(kind) for kind, name in self.kinds.items())
        )
        unpivoted = drop_missing_required(
            by_kind.unpivot([], list(self.kinds), "key_kind", "key_value"),
            ["key_value"],
        )
        max_keys = math.ceil(1 / (self.reported_share - 3.5 / self.tracked))
        top_keys = F.call_function(
            "approx_top_k", F.col("key_value"), F.lit(max_keys), F.lit(self.tracked)
        )
        return unpivoted.groupBy("key_kind").agg(
            top_keys.alias("commonest"), F.count("*").alias("total_rows")
        )

    def read(self) -> DataFrame:
        key_counts = self.result.read().select(
            "key_kind",
            F.inline("commonest").alias("key_value", "row_estimate"),
            "total_rows",
        )
        return key_counts.filter(
            F.col("row_estimate") >= F.col("total_rows") * self.reported_share
        )
