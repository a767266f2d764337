"""Test live views with out-of-order input, multiple runs and replayed batches."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from offerline.definitions import load_definition
from offerline.sources.topic import FolderTopic
from offerline.streaming.alerts import PriceDrops, RestockWaits
from offerline.streaming.bursts import DeduplicatedMessages, SellerSessions
from offerline.streaming.dashboards import FrequentKeys, TierWindows, TrendingItems
from offerline.streaming.queries import approx_frequent_keys
from offerline.streaming.views import open_view
from tests.builders import (
    make_edge_case_tables,
    append_stream_file,
    make_df,
    make_message,
    payload,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sql_records

VIEWS = {
    "stream_category_sliding": "category-windows",
    "stream_drop_retries": "without-retries",
    "stream_history_compare": "history-comparison",
    "stream_live_catalog": "catalog",
    "stream_price_drops": "price-drops",
    "stream_restock_waits": "restock-waits",
    "stream_seller_sessions": "seller-sessions",
    "stream_tier_windows": "tier-windows",
    "stream_trending_items": "trending-items",
    "stream_warehouse_load": "warehouse",
}


@pytest.fixture
def topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def feed(spark, tmp_path, topic):
    def publish_and_process(view_cls, *messages):
        append_stream_file(tmp_path / "topic", messages)
        return view_cls(spark, str(tmp_path / "view")).catch_up(topic)

    return publish_and_process


def stop_after_next_batch(view):
    original_apply = view.apply

    def apply_and_fail(batch_df):
        original_apply(batch_df)
        raise ConnectionError("stopped")

    view.apply = apply_and_fail
    return view


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_after_every_batch(spark, tmp_path, topic, name):
    tables = make_edge_case_tables(seed=2)
    messages = tables.pop("listing_messages")
    by_time = sorted(messages[:400], key=lambda row: row["sent_at"])
    batches = [
        by_time[100:250],
        by_time[250:],
        messages[400:403],
        by_time[:100] + messages[403:],
    ]
    published = []
    for batch_index, batch in enumerate(batches):
        published += batch
        data_dir = write_tables(
            tmp_path / f"data{batch_index}", **tables, listing_messages=published
        )
        append_stream_file(tmp_path / "topic", batch)
        if batch_index in (0, 3):
            with pytest.raises(StreamingQueryException, match="stopped"):
                stop_after_next_batch(
                    open_view(spark, VIEWS[name], str(tmp_path / "view"), data_dir)
                ).catch_up(topic)
        result_df = open_view(
            spark, VIEWS[name], str(tmp_path / "view"), data_dir
        ).catch_up(topic)
        assert_matches_sql(
            result_df.drop("msg_key", "msg_value"), data_dir, load_definition(name)
        )


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, tmp_path, topic):
    append_stream_file(tmp_path / "topic", [make_message(0, payload())])
    original_conf = spark.conf.getAll
    query = TierWindows(spark, str(tmp_path / "view")).start(topic)
    query.awaitTermination()
    assert spark.conf.getAll == original_conf
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )


def test_topic_without_files_produces_empty_view(spark, tmp_path, topic):
    assert SellerSessions(spark, str(tmp_path / "view")).catch_up(topic).isEmpty()


def test_late_message_retracts_one_alert_and_adds_another(feed):
    def make_price_message(offset, minute, price):
        return make_message(
            offset, payload(sku_promotionprice=f"{price} - 200"), minute
        )

    columns = ("msg_offset", "old_price", "new_price")
    assert feed(
        PriceDrops, make_price_message(0, 0, 100), make_price_message(1, 20, 90)
    ).select(*columns).collect() == [(1, 100, 90)]
    assert feed(PriceDrops, make_price_message(2, 10, 50)).select(
        *columns
    ).collect() == [(2, 100, 50)]


def test_late_message_merges_two_sessions(feed):
    columns = ("messages", "item_count")
    sessions_df = feed(
        SellerSessions, make_message(0, payload(), 0), make_message(1, payload(), 60)
    )
    assert sessions_df.select(*columns).collect() == [(1, 1)] * 2
    assert feed(SellerSessions, make_message(2, payload(itemid="other"), 30)).select(
        *columns
    ).collect() == [(3, 2)]


def test_late_original_reclassifies_retained_message_as_retry(feed):
    columns = ("msg_offset", "retries", "msg_key", "msg_value")
    deduped_df = feed(
        DeduplicatedMessages,
        make_message(0, b"same", 5),
        make_message(1, b"same", 10),
        make_message(2, b"same", 15.01),
    )
    assert sorted(deduped_df.select(*columns).collect()) == [
        (0, 1, b"key 0", b"same"),
        (2, 0, b"key 2", b"same"),
    ]
    deduped_df = feed(DeduplicatedMessages, make_message(3, b"same", 0))
    assert sorted(deduped_df.select(*columns).collect()) == [
        (2, 0, b"key 2", b"same"),
        (3, 2, b"key 3", b"same"),
    ]


def test_restock_must_be_strictly_after_stockout_and_within_one_day(feed):
    def make_stock_message(offset, minute, available):
        return make_message(offset, payload(available=available), minute)

    waits_df = feed(
        RestockWaits,
        make_stock_message(0, 0, False),
        make_stock_message(1, 0, True),
        make_stock_message(2, 1440.01, True),
    )
    assert waits_df.select("wait_seconds").collect() == [(None,)]
    assert feed(RestockWaits, make_stock_message(3, 1440, True)).select(
        "wait_seconds"
    ).collect() == [(86_400,)]


def test_item_leaves_top_ten_when_late_message_cancels_sales_gain(feed):
    assert (
        feed(
            TrendingItems,
            make_message(0, payload(sales="5"), 10),
            make_message(1, payload(sales="9"), 20),
        ).count()
        == 1
    )
    assert feed(TrendingItems, make_message(2, payload(sales="9"), 0)).isEmpty()


def test_counts_arbitrarily_late_messages(feed):
    feed(TierWindows, make_message(0, payload(), 0), make_message(1, payload(), 10**6))
    late_messages = [make_message(1, payload(), 10**6), make_message(2, payload(), 1)]
    assert sorted(
        row.messages for row in feed(TierWindows, *late_messages).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    "kind", [PriceDrops, RestockWaits, SellerSessions, DeduplicatedMessages]
)
def test_in_order_batch_does_not_read_old_log_partitions(spark, tmp_path, kind):
    def make_batch(minutes):
        # A continuous burst for a single item, where only the last message has a different payload.
        last_payload = payload(available=False, sku_promotionprice="1 - 2")
        messages = [
            make_message(minute, last_payload if minute == 4400 else payload(), minute)
            for minute in minutes
        ]
        return view.changes(make_df(spark, messages, "listing_messages"))

    view = kind(spark, f"{tmp_path}/view")
    single_batch_view = kind(spark, f"{tmp_path}/at once")
    view.apply(make_batch(range(0, 4395, 5)))
    old_files = list(tmp_path.glob("view/log/*/by_day=2025-04-2[12]/*.parquet"))
    assert len(old_files) == 2
    for path in old_files:
        path.write_text("unreadable")
    view.apply(make_batch([4395, 4400]))
    single_batch_view.apply(make_batch(range(0, 4405, 5)))
    assert not view.read().isEmpty()
    assert_same_rows(view.read(), single_batch_view.read())


def test_existing_fact_row_is_not_rewritten(spark, tmp_path):
    view = open_view(spark, "warehouse", str(tmp_path))
    for offset, wish_count in enumerate([0.0, -0.0, 5.0]):
        view.apply(
            view.changes(
                make_df(
                    spark,
                    [make_message(offset, payload(wishcount=wish_count))],
                    "listing_messages",
                )
            )
        )
    assert (
        spark.read.parquet(f"{tmp_path}/result/0*").count()
        == len(view.result.commits.live())
        == 2
    )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(
    feed, only_scalable_plans
):
    key_counts = {"flood": 9000, "just in": 300, "just out": 239, "": 500}
    items = [item for item, count in key_counts.items() for _ in range(count)]
    items += [f"rare {number}" for number in range(60_000 - len(items))]
    random.Random(1).shuffle(items)
    messages = [
        make_message(offset, f'{{"itemId": "{item}"}}'.encode())
        for offset, item in enumerate(items)
    ]
    feed(FrequentKeys, *messages[:40_000])
    estimates = feed(FrequentKeys, *messages[40_000:]).collect()

    exact_counts = Counter(items)
    assert {row.key_value for row in estimates} == {"flood", "just in", ""}
    assert all(
        row.total_rows == 60_000
        and abs(row.row_estimate - exact_counts[row.key_value]) <= 60
        for row in estimates
    )


def test_frequent_keys_on_sample_topic(spark, larger_data):
    estimates = approx_frequent_keys(spark, larger_data).collect()
    messages = collect_sql_records(
        larger_data,
        f"SELECT itemid, seller_sellerid FROM ({load_definition('json_decode')})",
    )
    for kind, field in FrequentKeys.kinds.items():
        exact_counts = Counter(row[field] for row in messages if row[field] is not None)
        rows_by_key = {row.key_value: row for row in estimates if row.key_kind == kind}
        total = exact_counts.total()
        assert rows_by_key
        assert rows_by_key.keys() >= {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        }
        for key, row in rows_by_key.items():
            assert row.total_rows == total
            assert exact_counts[key] >= 0.004 * total
            assert abs(row.row_estimate - exact_counts[key]) <= 0.001 * total
