"""Send a stored extract to the real-time pipeline, either through the topic or directly to the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.operators.enrichment import enrich_extract, to_search_documents
from offerline.operators.messages import encode
from offerline.sources.serving import ServingStore
from offerline.sources.topic import Topic


def publish(listings_df: DataFrame, topic: Topic, namespace: str = "") -> None:
    """Publish each raw listing as a JSON message keyed by item.

    A folder-backed topic treats the same rows in the same ``namespace`` as a retry rather than as new messages.
    """
    topic.publish(
        encode(
            listings_df.withColumn(
                "row_hash", F.xxhash64(F.lit(namespace), *listings_df.columns)
            )
        )
    )


def backfill_index(
    listings_df: DataFrame, index: ServingStore, namespace: str = ""
) -> None:
    """Index the listings that pass the real-time rules.

    Document ids are derived from ``namespace`` and row_seq, so reruns are idempotent. Extracts
    with overlapping row_seq values need separate namespaces.
    """
    documents_df = to_search_documents(
        enrich_extract(listings_df, namespace), "row_seq"
    )
    index.create(documents_df.schema)
    index.upsert(documents_df)
