"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from offerline.operators.cleaning import clean
from offerline.operators.enrichment import enrich_messages
from offerline.operators.increments import filter_after_cursor
from offerline.operators.offers import get_latest_offers
from offerline.operators.ordered import last_non_null_before, with_running_aggregates
from offerline.sources import csv
from offerline.sources.dataset import read_table
from offerline.sources.landing import parse_landed
from offerline.sources.tables import KeyedTable, AppendOnlyTable
from offerline.streaming.scope import BUCKET_COLUMN, Scope, with_bucket
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.debug.maxToStringFields": 1000,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )


@pytest.fixture
def listings(spark, sample_data):
    return read_table(spark, sample_data, "listings")


def test_cleaning_has_no_shuffle_and_pushes_down_filters(listings):
    plan = get_physical_plan(filter_after_cursor(clean(listings), 7))
    assert "Exchange" not in plan
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(sku_price\).*GreaterThan\(row_seq,7\)", plan
    )


def test_messages_are_parsed_once_despite_downstream_filters(spark, sample_data):
    plan = get_physical_plan(
        enrich_messages(read_table(spark, sample_data, "listing_messages")).filter(
            "available AND sales > 1"
        )
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_csv_records_are_parsed_once(spark, sample_data):
    parsed = parse_landed(read_table(spark, sample_data, "landing_csv"))
    assert get_physical_plan(csv.valid_records(parsed)).count("from_csv") == 1


def test_latest_offers_deduplicate_before_single_shuffle_and_prune_columns(listings):
    plan = get_physical_plan(get_latest_offers(listings).select("itemid", "sales"))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "regexp_replace" in after_shuffle
    assert not re.findall("title|images|packagedetail", plan)


def test_keyed_table_filter_is_pushed_down_to_full_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for _ in range(2):
        table.upsert(spark.range(9).selectExpr("id", "id * 2 AS twice"))
    assert re.search(
        r"full.*PushedFilters: \[.*GreaterThan\(twice,4\)",
        get_physical_plan(table.read().filter("twice > 4")),
    )


def test_scope_is_pushed_down_to_all_append_only_and_keyed_table_scans(spark, tmp_path):
    df = with_bucket(
        spark.range(9).selectExpr("id", "timestamp_seconds(id * 86400) AS at"), "id"
    )
    log_table = AppendOnlyTable(spark, f"{tmp_path}/log", [BUCKET_COLUMN], "at")
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", df.columns)
    for _ in range(2):
        log_table.append(df)
        keyed_table.upsert(df)
    scope = Scope(df.filter("id = 7"), "id", F.col("at"))
    for scoped_df, expected_count in [
        (scope.of_log(log_table), 2),
        (scope.of_table(keyed_table, "at"), 1),
    ]:
        scans = [
            line
            for line in get_physical_plan(scoped_df).splitlines()
            if str(tmp_path) in line
        ]
        assert scans
        assert all(
            re.search(r"PushedFilters: .*EqualTo\(bucket.*GreaterThanOrEqual\(at", scan)
            for scan in scans
        )
        assert [row.id for row in scoped_df.collect()] == [7] * expected_count
    assert not any(
        "1970-01-07" in path for path in scope.of_log(log_table).inputFiles()
    )


def test_running_aggregates_use_single_shuffle_for_small_groups(listings):
    plan = get_physical_plan(
        with_running_aggregates(
            listings,
            ["itemid"],
            ["row_seq"],
            before=last_non_null_before(F.col("sales")),
        )
    )
    assert plan.count("Exchange") == 1
    assert "listings.parquet" in plan
