"""Serving job that writes accepted messages to a wide-row table and a search index, and quarantines the rest.

The streaming queries are stateless. Every store is keyed by message, so duplicate deliveries and
replays are idempotent no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerline.operators.enrichment import (
    VALIDATION_FIELDS,
    validate_listings,
    enrich_messages,
    message_id,
    to_search_documents,
    to_wide_rows,
)
from offerline.operators.messages import decode
from offerline.schemas import LISTING, MESSAGE, MESSAGE_POSITION
from offerline.sources.serving import ServingStore
from offerline.sources.topic import Topic
from offerline.streaming.feeds import await_feeds, start_feed


def _wide_view(messages: DataFrame) -> DataFrame:
    return to_wide_rows(enrich_messages(messages), *MESSAGE_POSITION)


def _search_view(messages: DataFrame) -> DataFrame:
    return to_search_documents(enrich_messages(messages, fields=()), *MESSAGE_POSITION)


def _rejects_view(messages: DataFrame) -> DataFrame:
    validated = validate_listings(decode(messages, ("itemid", *VALIDATION_FIELDS)))
    reason = F.when(F.col("readable"), F.col("reason")).otherwise("unreadable")
    return validated.filter(F.isnotnull("reason")).select(
        "id", *MESSAGE.names, "itemid", reason.alias("reason")
    )


def _decoded_view(messages: DataFrame) -> DataFrame:
    return decode(messages).select(
        "id", *MESSAGE_POSITION, "sent_at", "readable", *LISTING.names
    )


def _enriched_view(messages: DataFrame) -> DataFrame:
    return enrich_messages(messages).drop("topic", "msg_key", "msg_value")


def _archive_view(messages: DataFrame) -> DataFrame:
    return messages


# What each kind of store receives:
#   wide      accepted messages as flat records with their raw text
#   search    accepted messages as cleaned and enriched documents
#   rejects   complete rejected messages with the rejection reason, for repair and replay
#   decoded   every message as typed fields, before validation
#   enriched  accepted messages with all source fields and derived metrics, for analysis
#   archive   every raw message, kept beyond the topic's retention period
VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "wide": _wide_view,
    "search": _search_view,
    "rejects": _rejects_view,
    "decoded": _decoded_view,
    "enriched": _enriched_view,
    "archive": _archive_view,
}


def start_serving(
    topic: Topic,
    stores: Mapping[str, ServingStore],
    checkpoint_dir: str,
    interval: timedelta | None = None,
    namespace: str = "",
) -> list[StreamingQuery]:
    """Create the stores, keyed by their kind in ``VIEWS``, and start a streaming query for each.

    Each query has its own checkpoint under ``checkpoint_dir``, so a store catches up independently
    after an outage. Recreating a topic resets its offsets; pass a new ``namespace`` to avoid
    collisions with existing message ids.
    """
    messages = topic.stream().withColumn("id", message_id(namespace))
    views = {kind: VIEWS[kind](messages) for kind in stores}
    for kind, store in stores.items():
        store.create(views[kind].schema)
    queries: list[StreamingQuery] = []
    try:
        for kind, store in stores.items():
            queries.append(
                start_feed(
                    views[kind], store.upsert, f"{checkpoint_dir}/{kind}", interval
                )
            )
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def serve(
    topic: Topic,
    stores: Mapping[str, ServingStore],
    checkpoint_dir: str,
    interval: timedelta | None = None,
    namespace: str = "",
) -> None:
    """Call :func:`start_serving` and await termination, propagating any query failure."""
    await_feeds(start_serving(topic, stores, checkpoint_dir, interval, namespace))
