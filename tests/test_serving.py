"""Tests for the serving job, the backfill, and external connector configuration."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from offerline.definitions import load_definition, expand_dependencies
from offerline.operators.enrichment import WIDE_ROW_COLUMNS
from offerline.plans.publishing import backfill_index, publish
from offerline.schemas import MESSAGE
from offerline.sources.dataset import read_table
from offerline.sources.locations import open_store, open_topic
from offerline.sources.serving import CassandraTable, align_to_table_schema
from offerline.sources.tables import KeyedTable
from offerline.sources.topic import KAFKA_COLUMNS, FolderTopic, from_kafka, to_kafka
from offerline.streaming.queries import extract_to_serving
from offerline.streaming.replay import replay_rejects
from offerline.streaming.serving import serve, start_serving
from tests.builders import append_stream_file, make_df, make_message, payload
from tests.compare import (
    assert_same_records,
    assert_same_rows,
    collect_records,
    collect_sql_records,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def stores(spark, tmp_path):
    return {
        name: KeyedTable(spark, str(tmp_path / name), ["id"])
        for name in ("wide", "search", "rejects")
    }


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def offsets(df):
    return sorted(row.msg_offset for row in df.collect())


def test_each_message_is_served_or_rejected_exactly_once(
    tmp_path, topic, stores, progress
):
    messages = [
        make_message(0, payload()),
        make_message(1, payload()),
        make_message(5, payload(sales="sold")),
        make_message(6, b"{"),
        make_message(9, None),
    ]
    for _ in range(2):
        append_stream_file(tmp_path / "topic", messages * 2)
        serve(topic, stores, progress)
    assert offsets(stores["wide"].read()) == [0, 1]
    assert_same_rows(
        *(stores[name].read().select("msg_offset", "id") for name in ("wide", "search"))
    )
    assert sorted(
        stores["rejects"]
        .read()
        .select("msg_offset", "reason", "msg_key", "msg_value")
        .collect()
    ) == [
        (5, "bad_sales", b"key 5", payload(sales="sold")),
        (6, "unreadable", b"key 6", b"{"),
        (9, "unreadable", b"key 9", None),
    ]


def test_failure_between_write_and_checkpoint_replays_without_duplicates(
    spark, tmp_path, topic, stores, progress
):
    def upsert_then_fail(df):
        stores["search"].upsert(df)
        raise ConnectionError("stopped")

    append_stream_file(tmp_path / "topic", [make_message(0, payload())])
    serve(topic, stores, progress)
    append_stream_file(tmp_path / "topic", [make_message(1, payload())])
    with pytest.raises(StreamingQueryException, match="stopped"):
        serve(
            topic,
            {**stores, "search": Mock(upsert=upsert_then_fail)},
            progress,
            interval=timedelta(seconds=1),
        )
    assert not spark.streams.active

    append_stream_file(
        tmp_path / "topic", [make_message(1, payload()), make_message(2, payload())]
    )
    search_spy = Mock(wraps=stores["search"])
    serve(topic, {**stores, "search": search_spy}, progress)
    assert [offsets(call.args[0]) for call in search_spy.upsert.call_args_list] == [
        [1],
        [1, 2],
    ]
    assert (
        offsets(stores["wide"].read()) == offsets(stores["search"].read()) == [0, 1, 2]
    )


def test_running_stream_processes_new_messages(tmp_path, topic, stores, progress):
    append_stream_file(tmp_path / "topic", [make_message(0, payload())])
    (query,) = start_serving(
        topic, {"wide": stores["wide"]}, progress, interval=timedelta(seconds=0.2)
    )
    try:
        query.processAllAvailable()
        append_stream_file(tmp_path / "topic", [make_message(1, payload())])
        query.processAllAvailable()
    finally:
        query.stop()
    assert offsets(stores["wide"].read()) == [0, 1]


def test_new_namespace_generates_new_ids_for_recreated_topic(tmp_path, topic, stores):
    append_stream_file(tmp_path / "topic", [make_message(0, payload())])
    for run, namespace in enumerate(["", "", "second"]):
        serve(
            topic,
            {"wide": stores["wide"]},
            str(tmp_path / f"progress {run}"),
            namespace=namespace,
        )
    assert offsets(stores["wide"].read()) == [0, 0]


def test_replay_serves_repairable_rejects_and_retains_the_rest(
    tmp_path, topic, stores, progress
):
    expected_bounds = {
        "5.50": (5.5, 5.5),
        "1-2": (1, 2),
        "$3 – $1,004.50": (3, 1004.5),
        "2e1 - 3e1": (20, 30),
    }
    unrepairable = [
        {"sku_price": price} for price in ("1,5 - 2,5", "ask - seller", "3 - ", None)
    ] + [{"sales": "1.2K"}]
    cases = [
        {"sku_price": price, "sales": "1,000+"} for price in expected_bounds
    ] + unrepairable
    append_stream_file(
        tmp_path / "topic",
        [
            make_message(offset, payload(**fields))
            for offset, fields in enumerate(cases)
        ],
    )
    serve(topic, stores, progress)
    expected_ids_df = (
        stores["rejects"].read().select("msg_offset", "id").filter("msg_offset < 4")
    )

    with pytest.raises(ConnectionError):
        replay_rejects(
            stores["rejects"],
            stores["wide"],
            Mock(**{"upsert.side_effect": ConnectionError}),
        )
    for _ in range(2):
        replay_rejects(stores["rejects"], stores["wide"], stores["search"])

    documents = (
        stores["search"]
        .read()
        .orderBy("msg_offset")
        .select("price_min", "price_max", "sales")
        .collect()
    )
    assert documents == [(*bounds, 1000) for bounds in expected_bounds.values()]
    assert_same_rows(stores["wide"].read().select("msg_offset", "id"), expected_ids_df)
    assert [
        row.sku_price for row in stores["wide"].read().orderBy("msg_offset").collect()
    ] == list(expected_bounds)
    assert offsets(stores["rejects"].read()) == [4, 5, 6, 7, 8]


def test_backfill_matches_publish_and_serve(
    spark, awkward_data, tmp_path, topic, stores, progress
):
    listings_df = read_table(spark, awkward_data, "listings")
    index = KeyedTable(spark, str(tmp_path / "index"), ["id"])
    for _ in range(2):
        backfill_index(listings_df, index)
        publish(listings_df, topic)
    serve(topic, {"search": stores["search"]}, progress)
    served_df = stores["search"].read().withColumnRenamed("msg_offset", "row_seq")
    assert_same_rows(index.read().drop("id"), served_df.drop("id", "msg_partition"))


def test_extracts_with_overlapping_row_positions_all_load_into_existing_table(
    spark, awkward_data
):
    csv_sql = expand_dependencies(
        "-- uses: enriched_listings with read_listing_csv as listings\nSELECT * FROM enriched_listings\n"
    )
    columns = ", ".join([*WIDE_ROW_COLUMNS[1:], "price_category"])
    union_sql = " UNION ALL ".join(
        f"SELECT {columns} FROM ({sql})"
        for sql in (load_definition("enriched_listings"), csv_sql)
    )
    served = collect_records(extract_to_serving(spark, awkward_data))
    assert len({row.pop("id") for row in served}) == len(served)
    # NaN is serialized as null in messages.
    expected_sql = f"SELECT * REPLACE (nullif(seller_storerating, 'NaN'::DOUBLE) AS seller_storerating) FROM ({union_sql})"
    assert_same_records(served, collect_sql_records(awkward_data, expected_sql))


def test_rows_are_aligned_to_existing_table_schema(spark):
    schema = make_df(spark, [], "id string, Sales float, note string").schema
    aligned_df = align_to_table_schema(
        make_df(spark, [(7, 1.5, "a")], "msg_offset bigint, sales double, id string"),
        schema,
    )
    assert (aligned_df.schema.simpleString(), aligned_df.collect()) == (
        schema.simpleString(),
        [("a", 1.5, None)],
    )


def test_kafka_record_conversion_and_reader_options(spark, configure):
    messages_df = make_df(spark, [make_message(3, payload())], MESSAGE)
    kafka_df = messages_df.withColumnsRenamed(
        {message_col: kafka_col for kafka_col, message_col in KAFKA_COLUMNS.items()}
    )
    assert_same_rows(from_kafka(kafka_df), messages_df)
    assert to_kafka(messages_df).dtypes == [("key", "binary"), ("value", "binary")]

    configure({"spark.offerline.topic.maxOffsetsPerTrigger": "10"})
    assert open_topic(
        spark, "kafka://a.example:9092,b.example:9092"
    ).reader_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "product",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
    }


def test_cassandra_ddl_is_valid_and_partitioned_by_id(spark):
    table = open_store(spark, "cassandra://main/shop/listings")
    assert table == CassandraTable(spark, "shop", "listings", catalog="main")
    keyspace_ddl, table_ddl = table.definitions(
        make_df(spark, [], "id string, sales double").schema
    )
    assert table_ddl.endswith(
        "`main`.`shop`.`listings` (`id` string, `sales` double) USING cassandra PARTITIONED BY (id)"
    )
    for statement in (keyspace_ddl, table_ddl):
        assert "IF NOT EXISTS" in statement
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)


def test_elasticsearch_uses_id_column_as_document_id(spark):
    options = open_store(
        spark, "elasticsearch://search.example:9200/product"
    ).writer_options()
    expected = {
        "es.nodes": "search.example:9200",
        "es.resource": "product",
        "es.mapping.id": "id",
    }
    assert expected.items() <= options.items()
    with pytest.raises(ValueError, match="exactly one"):
        open_store(spark, "elasticsearch://search.example:9200")
