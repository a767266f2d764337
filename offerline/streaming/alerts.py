"""Alerts that compare a message with earlier or later messages for the same item."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions.pricing import discount_percent
from offerline.functions.times import add_duration, seconds_between
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.enrichment import enrich_messages
from offerline.operators.joins import lookup_join
from offerline.operators.merging import latest_per_key
from offerline.operators.messages import decode
from offerline.operators.ordered import (
    following,
    last_non_null_before,
    with_running_aggregates,
)
from offerline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from offerline.scratch import materialize
from offerline.sources.tables import KeyedTable
from offerline.streaming.live import RecomputedView, deduplicate_messages
from offerline.streaming.scope import BUCKET_COLUMN, in_matching_buckets


class PriceDrops(RecomputedView):
    """Messages whose promotion price is at least 10% below that of the item's previous message.

    Late messages are placed in event-time order, so they may add, update or retract an alert. Each item's
    latest message is stored separately, so the log is read only for items with out-of-order messages.
    """

    keys = (BUCKET_COLUMN, *MESSAGE_ORDER)
    subject = "itemid"
    alert_ratio = 0.9

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.last_prices = KeyedTable(
            spark,
            f"{path}/last_prices",
            [BUCKET_COLUMN, "itemid"],
            version=MESSAGE_ORDER,
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        offers = drop_missing_required(
            enrich_messages(messages, ["itemid"]), ["itemid"]
        )
        prices = offers.select(
            *MESSAGE_ORDER, "itemid", F.col("promotionprice_min").alias("new_price")
        )
        return prices.filter(F.col("new_price") > 0)

    def revise(self, batch: DataFrame) -> None:
        prices, stale = (
            self._reopen(batch) if self.last_prices.exists() else (batch, None)
        )
        self.result.upsert(self._alerts(prices), replacing=stale)
        self.last_prices.upsert(batch)

    def _reopen(self, batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return each item's messages, starting just before its earliest new one, and any stale alerts."""
        earliest = batch.groupBy("itemid").agg(
            F.min(F.struct(*MESSAGE_ORDER)).alias("first")
        )
        latest = materialize(
            self.last_prices.read(in_matching_buckets(batch)).join(earliest, "itemid")
        )
        in_order = F.struct(*MESSAGE_ORDER) < F.col("first")
        prices = batch.unionByName(latest.filter(in_order).drop("first"))
        late_items = latest.filter(~in_order)
        if late_items.isEmpty():
            return prices, None

        # A late message's predecessor may be arbitrarily old, so the scan can only be pruned by bucket.
        scope = self.scope(late_items, F.col("first.sent_at"))
        history = lookup_join(
            self.log.read().filter(in_matching_buckets(late_items)),
            scope.starts,
            ["itemid"],
        )
        previous = latest_per_key(
            history.filter("sent_at < since"), ["itemid"], MESSAGE_ORDER
        ).drop("since")
        prices = deduplicate_messages(
            prices.unionByName(previous).unionByName(scope.of_log(self.log))
        )
        return materialize(prices), scope.of_table(self.result, "sent_at")

    def _alerts(self, messages: DataFrame) -> DataFrame:
        old_price = F.col("old_price")
        new_price = F.col("new_price")
        return (
            with_running_aggregates(
                messages,
                ["itemid"],
                MESSAGE_ORDER,
                old_price=last_non_null_before(new_price),
            )
            .filter(new_price <= self.alert_ratio * old_price)
            .select(
                BUCKET_COLUMN,
                *MESSAGE_POSITION,
                "itemid",
                "sent_at",
                old_price,
                new_price,
            )
            .withColumn("drop_percent", discount_percent(old_price, new_price))
        )


class RestockWaits(RecomputedView):
    """Out-of-stock messages, each matched to the item's next in-stock message within 24 hours, if any."""

    keys = (BUCKET_COLUMN, *MESSAGE_ORDER)
    subject = "itemid"
    patience = timedelta(hours=24)

    def changes(self, messages: DataFrame) -> DataFrame:
        fields = ("itemid", "available")
        return drop_missing_required(decode(messages, fields), fields).select(
            *MESSAGE_ORDER, *fields
        )

    def revise(self, batch: DataFrame) -> None:
        sent_at = F.col("sent_at")
        lookback_start = F.when(
            F.col("available"), add_duration(sent_at, -self.patience)
        ).otherwise(sent_at)
        self.result.upsert(
            self._waits(materialize(self.logged(self.scope(batch, lookback_start))))
        )

    def _waits(self, messages: DataFrame) -> DataFrame:
        sent_at = F.col("sent_at")
        available = F.col("available")
        next_in_stock_at = F.col("back_at")
        # Sort in-stock messages first on timestamp ties, so only a strictly later one counts as a restock.
        order = [sent_at, available.desc(), *MESSAGE_POSITION]
        restocked_at = F.when(
            next_in_stock_at <= add_duration(sent_at, self.patience), next_in_stock_at
        )
        return (
            with_running_aggregates(
                messages,
                ["itemid"],
                order,
                back_at=following(F.when(available, sent_at)),
            )
            .filter(~available)
            .select(
                BUCKET_COLUMN,
                *MESSAGE_POSITION,
                "itemid",
                sent_at,
                restocked_at.alias("restocked_at"),
                seconds_between(sent_at, restocked_at).alias("wait_seconds"),
            )
        )
