"""Sessionization of messages into bursts: consecutive messages for one subject, at most a given gap apart.

Time is divided into fixed slots as long as the gap. A subject's messages in one slot always belong to the same
burst, so each slot is pre-aggregated and stored. A batch reads messages only for the affected slots, and a burst
of any length is rebuilt from one row per slot.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline.functions.identity import sha256_digest
from offerline.functions.numbers import null_to_zero
from offerline.functions.times import add_duration, floor_timestamp
from offerline.operators.cleaning import drop_missing_required
from offerline.operators.joins import lookup_join
from offerline.operators.merging import latest_per_key
from offerline.operators.messages import decode
from offerline.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from offerline.scratch import materialize
from offerline.sources.tables import KeyedTable, AppendOnlyTable
from offerline.streaming.live import RecomputedView
from offerline.streaming.scope import BUCKET_COLUMN, Scope


class _AffectedBursts(NamedTuple):
    """The bursts affected by a batch: their scope, their slots with ``first_sent``, and their stale result rows."""

    scope: Scope
    slots: DataFrame
    stale: DataFrame | None


class _BurstView(RecomputedView):
    """A live view with one row per burst, including a ``first_sent`` column and a ``last_sent`` key column."""

    gap: timedelta

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.slots = KeyedTable(
            spark,
            f"{path}/slots",
            [BUCKET_COLUMN, "slot", self.subject],
            unique_input=True,
        )

    def with_slot(self, messages: DataFrame) -> DataFrame:
        """Add a ``slot`` column with the start time of each message's slot."""
        return messages.withColumn("slot", floor_timestamp(F.col("sent_at"), self.gap))

    def reopen(self, batch: DataFrame, *aggregates: Column) -> _AffectedBursts:
        """Re-aggregate the affected slots, including the extra ``aggregates``, and return the bursts to rebuild."""
        scope = self.scope(self.with_slot(batch), F.col("slot"))
        stale = None
        time_bounds = F.min("sent_at").alias("opened"), F.max("sent_at").alias(
            "last_sent"
        )
        by_slot = self.with_slot(self.logged(scope)).groupBy(*self.slots.keys)
        self.slots.upsert(
            by_slot.agg(*time_bounds, F.count("*").alias("messages"), *aggregates)
        )

        if self.result.exists():
            lookback_scope = self.scope(
                batch, add_duration(F.col("sent_at"), -self.gap)
            )
            stale = materialize(
                lookback_scope.of_table(self.result, "last_sent").drop("msg_value")
            )
            starts = stale.select(self.subject, "first_sent").union(
                batch.select(self.subject, "sent_at")
            )
            scope = self.scope(starts, floor_timestamp(F.col("first_sent"), self.gap))
        window_spec = Window.partitionBy(self.subject).orderBy("slot")
        within_gap = F.col("opened") <= add_duration(
            F.lag("last_sent").over(window_spec), self.gap
        )
        slots = (
            scope.of_table(self.slots, "slot")
            .withColumn(
                "burst_start", F.when(within_gap, None).otherwise(F.col("opened"))
            )
            .withColumn("first_sent", F.max("burst_start").over(window_spec))
        )
        return _AffectedBursts(scope, slots, stale)

    def bursts(self, slots: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate slots to one row per burst, with ``last_sent``, the ``messages`` count and ``aggregates``."""
        totals = F.max("last_sent").alias("last_sent"), F.sum("messages").alias(
            "messages"
        )
        return slots.groupBy(BUCKET_COLUMN, self.subject, "first_sent").agg(
            *totals, *aggregates
        )


class SellerSessions(_BurstView):
    """Sessions of catalog updates for each seller. A late message may merge two sessions.

    Distinct items are counted from one stored occurrence per item and session. Sessions only grow, so it stays valid.
    """

    keys = (BUCKET_COLUMN, "last_sent", "seller_sellerid")
    subject = "seller_sellerid"
    gap = timedelta(minutes=30)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.sightings = AppendOnlyTable(
            spark, f"{path}/sightings", [BUCKET_COLUMN, "sent_at"], time="sent_at"
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        fields = (self.subject, "itemid")
        return drop_missing_required(decode(messages, fields), [self.subject]).select(
            *MESSAGE_ORDER, *fields
        )

    def revise(self, batch: DataFrame) -> None:
        scope, slots, stale = self.reopen(batch)
        slots = materialize(slots)
        session_keys = [self.subject, "first_sent"]

        occurrence_cols = [BUCKET_COLUMN, self.subject, "itemid", "sent_at"]
        occurrences = drop_missing_required(batch, ["itemid"]).select(
            *occurrence_cols, F.lit(True).alias("is_new")
        )
        if self.sightings.exists():
            occurrences = occurrences.unionByName(
                scope.of_log(self.sightings).withColumn("is_new", F.lit(False))
            )
        items = materialize(
            lookup_join(
                self.with_slot(occurrences),
                slots.select(*session_keys, "slot"),
                [self.subject, "slot"],
            )
            .groupBy(BUCKET_COLUMN, *session_keys, "itemid")
            .agg(
                F.min("sent_at").alias("sent_at"), F.bool_and("is_new").alias("is_new")
            )
        )
        self.sightings.append(items.filter("is_new").select(*occurrence_cols))

        sessions = self.bursts(slots).join(
            items.groupBy(*session_keys).count(), session_keys, "left"
        )
        self.result.upsert(
            sessions.withColumn("item_count", null_to_zero(F.col("count"))).drop(
                "count"
            ),
            replacing=stale,
        )


class DeduplicatedMessages(_BurstView):
    """The topic's messages, deduplicated by payload when resent within five minutes.

    Keeps the first message in each burst of identical payloads, with its key, its payload and the
    number of ``retries``. The log stores only a digest of each payload.
    """

    keys = (BUCKET_COLUMN, "last_sent", "payload_digest")
    subject = "payload_digest"
    gap = timedelta(minutes=5)

    def changes(self, messages: DataFrame) -> DataFrame:
        valid = drop_missing_required(messages, ["msg_value"])
        return valid.select(
            sha256_digest(F.col("msg_value")).alias(self.subject),
            *MESSAGE_ORDER,
            "msg_key",
            "msg_value",
        )

    def revise(self, batch: DataFrame) -> None:
        _, slots, stale = self.reopen(
            batch, F.min(F.struct(*MESSAGE_ORDER, "msg_key")).alias("first")
        )
        first_messages = (
            self.bursts(slots, F.min("first").alias("first"))
            .select("*", "first.*")
            .drop("first")
        )
        # Every rebuilt burst shares its payload with a message in this batch.
        payloads = latest_per_key(batch, [self.subject], ["msg_offset"]).select(
            self.subject, "msg_value"
        )
        self.result.upsert(first_messages.join(payloads, self.subject), replacing=stale)

    def read(self) -> DataFrame:
        retries = (F.col("messages") - 1).alias("retries")
        return self.result.read().select(
            *MESSAGE_POSITION, "sent_at", retries, "msg_key", "msg_value"
        )
