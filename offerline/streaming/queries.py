"""Run the streaming jobs to completion against the archived topic in a data directory.

Each function streams ``listing_messages`` into new stores in scratch space and returns their
final contents. To persist the stores and consume a live topic, use the jobs directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.operators.enrichment import enrich_extract, to_wide_rows
from offerline.plans.publishing import publish
from offerline.plans.queries import read_listing_csv
from offerline.schemas import MESSAGE_POSITION
from offerline.scratch import create_scratch_folder
from offerline.sources.dataset import read_table, table_path
from offerline.sources.serving import FixedSchemaTable
from offerline.sources.tables import KeyedTable
from offerline.sources.topic import FolderTopic
from offerline.streaming.replay import replay_rejects
from offerline.streaming.serving import serve
from offerline.streaming.views import open_view


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "listing_messages"))


def _populate_stores(
    spark: SparkSession, data_dir: str, *kinds: str
) -> list[KeyedTable]:
    scratch_dir = create_scratch_folder(spark)
    stores = {
        kind: KeyedTable(spark, f"{scratch_dir}/{kind}", ["id"]) for kind in kinds
    }
    serve(_open_topic(spark, data_dir), stores, f"{scratch_dir}/progress")
    return list(stores.values())


def _serve_and_read(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    (store,) = _populate_stores(spark, data_dir, kind)
    return store.read()


def _run_live_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return open_view(
        spark, view, create_scratch_folder(spark), history=data_dir
    ).catch_up(_open_topic(spark, data_dir))


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's archive of deduplicated raw messages."""
    return _serve_and_read(spark, data_dir, "archive").drop("id")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into the 32 typed listing fields, flagging unreadable payloads."""
    return _serve_and_read(spark, data_dir, "decoded").drop("id")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message with all source fields and derived metrics."""
    return _serve_and_read(spark, data_dir, "enriched")


def stream_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide-row table: one flat record per accepted message, with its raw text."""
    return _serve_and_read(spark, data_dir, "wide")


def stream_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index: accepted messages with stock value, discount, price tier and delivery days."""
    return _serve_and_read(spark, data_dir, "search")


def stream_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate both serving stores and full outer join them on message position and id."""
    wide, search = (
        store.read() for store in _populate_stores(spark, data_dir, "wide", "search")
    )
    join_keys = [*MESSAGE_POSITION, "id"]
    raw = wide.select(
        *join_keys,
        "itemid",
        "title",
        "sku_price",
        F.col("seller_storetitle").alias("raw_storetitle"),
    )
    derived_cols = (
        "seller_storetitle",
        "total_price",
        "discount_percentage",
        "price_category",
        "shipping_duration",
    )
    return raw.join(search.select(*join_keys, *derived_cols), join_keys, "full")


def extract_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and serve two extracts in order into an existing wide-row table, and return it with price tiers."""
    scratch_dir = create_scratch_folder(spark)
    listings = read_table(spark, data_dir, "listings")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    wide, search = (
        KeyedTable(spark, f"{scratch_dir}/{kind}", ["id"])
        for kind in ("wide", "search")
    )
    wide.upsert(to_wide_rows(enrich_extract(listings)).limit(0))
    for name, extract in {
        "listings": listings,
        "listing_csv": read_listing_csv(spark, data_dir),
    }.items():
        publish(extract, topic, name)
        serve(
            topic,
            {"wide": FixedSchemaTable(wide), "search": search},
            f"{scratch_dir}/progress",
        )
    return wide.read(whole=True).join(
        search.read(whole=True).select("id", "price_category"), "id", "full"
    )


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail streaming validation, with their rejection reasons."""
    rejects = _serve_and_read(spark, data_dir, "rejects")
    payload_bytes = F.octet_length("msg_value").cast("bigint").alias("payload_bytes")
    return rejects.select(
        *MESSAGE_POSITION, "sent_at", "itemid", "reason", payload_bytes
    )


def stream_rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index after replaying rejected messages whose prices or sales could be normalized."""
    rejects, wide, search = _populate_stores(
        spark, data_dir, "rejects", "wide", "search"
    )
    replay_rejects(rejects, wide, search)
    return search.read()


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema after merging the stream into the existing dimensions and an empty fact table."""
    return _run_live_view(spark, data_dir, "warehouse")


def stream_live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each item, seeded from historical offers and updated by the stream."""
    return _run_live_view(spark, data_dir, "catalog")


def stream_history_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live offers with the warehouse to flag new items, new sellers and prices outside the past range."""
    return _run_live_view(spark, data_dir, "history-comparison")


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop retries of identical payloads and return the remaining messages with their retry counts."""
    return _run_live_view(spark, data_dir, "without-retries").drop(
        "msg_key", "msg_value"
    )


def stream_seller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each seller's catalog updates."""
    return _run_live_view(spark, data_dir, "seller-sessions")


def stream_tier_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly offer counts, stock value, discount and delivery time per price tier."""
    return _run_live_view(spark, data_dir, "tier-windows")


def stream_category_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active items, minimum price and unavailable share per category over six-hour sliding windows."""
    return _run_live_view(spark, data_dir, "category-windows")


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten items by sales increase."""
    return _run_live_view(spark, data_dir, "trending-items")


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and sellers that each account for roughly 0.5% or more of deliveries."""
    return _run_live_view(spark, data_dir, "frequent-keys")


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for promotion prices that dropped by at least 10% between consecutive messages."""
    return _run_live_view(spark, data_dir, "price-drops")


def stream_restock_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-stock message with its time to restock, if the item was restocked within a day."""
    return _run_live_view(spark, data_dir, "restock-waits")
