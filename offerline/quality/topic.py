"""Topic checks for the schema drift and delivery problems that the real-time job silently tolerates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.objects import (
    to_json_skeleton,
    json_type,
    get_skeleton_entries,
)
from offerline.functions.times import add_duration, utc_date, seconds_between
from offerline.operators.joins import lookup_join
from offerline.operators.messages import decode, payload_text
from offerline.operators.ordered import max_before, with_running_aggregates
from offerline.schemas import MESSAGE_POSITION, SOURCE_FIELDS
from offerline.scratch import materialize

LATENESS_THRESHOLD = timedelta(minutes=10)


def _deduplicate_entries(entries: Column, keys: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed in parseable messages for each UTC day."""
    sent_date = utc_date(F.col("sent_at"))
    skeleton = to_json_skeleton(payload_text())
    skeletons_df = (
        decode(messages_df, fields=())
        .filter("readable")
        .select(
            *MESSAGE_POSITION, sent_date.alias("sent_date"), skeleton.alias("outline")
        )
        .distinct()
        .withColumn("entries", get_skeleton_entries(F.col("outline")))
    )
    fields_df = skeletons_df.select(
        "sent_date",
        F.posexplode_outer(
            _deduplicate_entries(F.col("entries"), F.col("entries.key"))
        ),
    )
    # For the daily totals, count each message once: at its first field, or at its null row if it has no fields.
    field_counts_df = materialize(
        fields_df.groupBy(
            "sent_date",
            F.col("col.key").alias("field_name"),
            json_type(F.col("col.value")).alias("json_type"),
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("pos") | (F.col("pos") == 0)).alias("opened"),
        )
    )
    daily_totals_df = field_counts_df.groupBy("sent_date").agg(
        F.sum("opened").alias("readable")
    )
    return lookup_join(
        field_counts_df.filter(F.isnotnull("field_name")),
        daily_totals_df,
        ["sent_date"],
    ).select(
        "sent_date",
        "field_name",
        "json_type",
        F.col("field_name").isin(list(SOURCE_FIELDS)).alias("known_field"),
        "messages",
        (F.col("messages") / F.col("readable")).alias("message_share"),
    )


def audit_offsets(
    messages_df: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count missing offsets, duplicate deliveries and late messages for each topic partition.

    A message's delay is how far its timestamp lags behind the latest timestamp at any lower offset.
    """
    offset = F.col("msg_offset")
    sent_at = F.col("sent_at")
    deduplicated_df = messages_df.groupBy(*MESSAGE_POSITION).agg(
        F.min(sent_at).alias("sent_at"), F.count("*").alias("deliveries")
    )
    running_max_df = with_running_aggregates(
        deduplicated_df,
        ["msg_partition"],
        [offset],
        offset_before=max_before(offset),
        latest_before=max_before(sent_at),
    )
    missing_offsets = offset - F.coalesce(F.col("offset_before") + 1, offset)
    latest_sent_at = F.greatest("latest_before", sent_at)
    return running_max_df.groupBy("msg_partition").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("extra_copies"),
        F.sum(missing_offsets).alias("missing_offsets"),
        F.count_if(missing_offsets > 0).alias("gaps"),
        F.count_if(latest_sent_at > add_duration(sent_at, lateness_threshold)).alias(
            "late_messages"
        ),
        F.max(seconds_between(sent_at, latest_sent_at)).alias("max_delay_seconds"),
    )
