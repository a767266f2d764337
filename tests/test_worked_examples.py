"""Tests for report and audit queries, using small synthetic inputs and hand-calculated expected results."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from offerline.registry import named_queries
from offerline.schemas import FACT
from tests.builders import (
    START,
    TABLE_SCHEMAS,
    make_listing,
    make_message,
    payload,
    make_staged_row,
    write_tables,
)
from tests.compare import assert_same_records, collect_records


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named query on the given tables. All other tables are empty."""

    def run_query(query_name, **tables):
        data_dir = write_tables(
            tmp_path, **{**dict.fromkeys(TABLE_SCHEMAS, ()), **tables}
        )
        return collect_records(named_queries()[query_name](spark, data_dir))

    return run_query


def assert_rows_match(rows, columns, *expected):
    names = columns.split()
    expected_records = [dict(zip(names, values, strict=True)) for values in expected]
    assert_same_records(
        [{name: row[name] for name in names} for row in rows], expected_records
    )


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def listings(columns, *rows):
    return [
        make_listing(row_seq, **row)
        for row_seq, row in enumerate(table(columns, *rows), 1)
    ]


def make_staged_rows(columns, *rows):
    return [
        make_staged_row(row_seq, **row)
        for row_seq, row in enumerate(table(columns, *rows), 1)
    ]


def make_fact_rows(columns, *rows):
    return [
        {name: row[name] for name in FACT.names}
        for row in make_staged_rows(columns, *rows)
    ]


def day(offset):
    """Return the date `offset` days after START. Day 0 is a Monday."""
    return START.date() + timedelta(offset)


def test_product_history_creates_new_version_when_value_reverts(result):
    rows = listings(
        "itemid title", ("x", "A"), ("x", "A"), ("x", "B"), ("x", "A"), (None, "A")
    )
    assert_rows_match(
        result("product_history", listings=rows),
        "version_no title from_seq to_seq listing_rows",
        (1, "A", 1, 3, 2),
        (2, "B", 3, 4, 1),
        (3, "A", 4, None, 1),
    )


def test_new_low_requires_price_below_all_previous_prices(result):
    rows = listings(
        "sku_promotionprice",
        *((price,) for price in ("10", "10", "0", "20", "10", "8")),
    )
    assert_rows_match(
        result("price_changes", listings=rows),
        "row_seq previous_seq change_percent new_low",
        (4, 2, 100.0, False),
        (5, 4, -50.0, False),
        (6, 5, -20.0, True),
    )


def test_refresh_diff_reports_added_removed_and_retained_items(result):
    old_facts = make_fact_rows(
        "itemid sales min_price",
        ("kept", 9.0, 0.0),
        ("kept", 12.0, 4.0),
        ("gone", 1.0, 0.0),
    )
    new_listings = listings(
        "itemid sales sku_price",
        ("kept", "10", "5"),
        ("kept", "10", "5"),
        ("new", "3", "7 - 9"),
    )
    assert_rows_match(
        result("fact_refresh_diff", wh_fact=old_facts, listings=new_listings),
        "item_state old_rows new_rows units_gained old_price new_price",
        ("kept", 2, 1, -2.0, 4.0, 5.0),
        ("gone", 1, 0, None, None, None),
        ("new", 0, 1, None, None, 7.0),
    )


def test_daily_units_are_not_double_counted_when_cumulative_sales_dip_and_recover(
    result,
):
    rows = make_staged_rows(
        "day sales min_promotionprice",
        (0, 10, 2),
        (1, 15, 2),
        (2, 12, 2),
        (7, 17, 3),
        (8, 18, None),
    )
    assert_rows_match(
        result("daily_units_sold", staging_rows=rows),
        "snapshot_date units_sold revenue units_7d",
        (day(0), 0.0, 0.0, 0.0),
        (day(1), 5.0, 10.0, 5.0),
        (day(2), 0.0, 0.0, 5.0),
        (day(7), 2.0, 6.0, 7.0),
        (day(8), 1.0, 0.0, 3.0),
    )


def test_missing_days_do_not_end_a_stockout(result):
    rows = make_staged_rows(
        "day available",
        (0, True),
        (1, False),
        (2, None),
        (5, False),
        (6, True),
        (9, False),
    )
    assert_rows_match(
        result("stockout_spells", staging_rows=rows),
        "start_date last_date snapshots back_date days_out",
        (day(1), day(5), 2, day(6), 5),
        (day(9), day(9), 1, None, None),
    )


def test_price_index_carries_forward_over_missing_week(result):
    prices = [
        (1, 0, 99),
        (1, 6, 10),
        (2, 0, 5),
        (1, 7, 80),
        (2, 8, 2.5),
        (3, 8, 1000),
        (1, 21, 1),
    ]
    assert_rows_match(
        result(
            "weekly_price_index",
            staging_rows=make_staged_rows("itemid day min_promotionprice", *prices),
        ),
        "week_start priced_items matched_items link_ratio price_index",
        (day(0), 2, 0, 1.0, 100.0),
        (day(7), 3, 2, 2.0, 200.0),
        (day(21), 1, 0, 1.0, 200.0),
    )


def test_retention_counts_item_returning_after_missing_week(result):
    rows = make_staged_rows(
        "itemid day available",
        (1, 0, True),
        (2, 0, True),
        (1, 14, True),
        (1, 15, False),
        (3, 14, True),
    )
    assert_rows_match(
        result("listing_retention", staging_rows=rows),
        "cohort_week weeks_after cohort_items seen_items available_items retention",
        (day(0), 0, 2, 2, 2, 1.0),
        (day(0), 1, 2, 0, 0, 0.0),
        (day(0), 2, 2, 1, 0, 0.5),
        (day(14), 0, 1, 1, 1, 1.0),
    )


def test_asof_join_uses_latest_priced_snapshot_at_or_before_message_time(result):
    rows = make_staged_rows(
        "day min_promotionprice sales", (0, 30, 40), (1, 5, 0), (2, 0, 45), (3, 99, 99)
    )
    messages = [
        make_message(offset, payload(itemid="1", sales="50"), minute)
        for offset, minute in enumerate([-1, 0, 1439, 4000])
    ]
    assert_rows_match(
        result("message_price_asof", staging_rows=rows, listing_messages=messages * 2),
        "msg_offset staged_price price_ratio units_since",
        (0, None, None, None),
        (1, 30.0, 0.5, 10.0),
        (2, 30.0, 0.5, 10.0),
        (3, 5.0, 3.0, None),
    )


def test_sellers_with_equal_sales_share_a_rank(result):
    rows = make_fact_rows(
        "seller_sellerid itemid sales reviews_averagestarrate reviews_count shippingoutdays",
        ("a", "1", 4, 5, 1, 2),
        ("a", "1", 6, 3, 3, 0),
        ("a", "2", 4, 0, 9, 4),
        ("b", "1", 10, 4, 0, 0),
        ("c", None, 99, 2, 1, 1),
    )
    assert_rows_match(
        result(
            "seller_scorecard",
            wh_fact=rows,
            wh_seller=table("seller_sellerid seller_storetitle", ("a", "Shop")),
        ),
        "seller_sellerid seller_storetitle item_count units_sold avg_stars avg_dispatch_days sales_rank",
        ("a", "Shop", 2, 10.0, 3.5, 3.0, 1),
        ("b", None, 1, 10.0, None, None, 1),
        ("c", None, 0, 0.0, 2.0, 1.0, 3),
    )


def test_route_rollup_distinguishes_unknown_route_from_subtotal(result):
    rows = make_fact_rows(
        "shipping_id itemid shippingoutdays package_weight package_length",
        ("1", "x", 1, 1, 2),
        ("1", "x", 3, 4, None),
        ("2", "y", 5, 10, 4),
        ("9", "y", 7, math.nan, 9),
    )
    routes = table(
        "shipping_id shippingfrom shippingto", ("1", "N", "S"), ("2", "N", "E")
    )
    assert_rows_match(
        result("route_rollup", wh_fact=rows, wh_shipping=routes),
        "grain shippingfrom shippingto fact_rows item_count avg_delivery_days median_weight avg_volume",
        ("route", "N", "S", 2, 1, 5.0, 2.5, 2.0),
        ("route", "N", "E", 1, 1, 8.0, 10.0, 4.0),
        ("route", None, None, 1, 1, 10.0, None, 9.0),
        ("origin", "N", None, 3, 2, 6.0, 4.0, 3.0),
        ("origin", None, None, 1, 1, 10.0, None, 9.0),
        ("total", None, None, 4, 2, 7.0, 4.0, 5.0),
    )


def test_service_term_sales_deduplicates_items_across_plans(result):
    rows = make_fact_rows(
        "service_id itemid sales",
        ("1", "x", 5),
        ("2", "x", 8),
        ("2", "y", 1),
        ("3", "y", 70),
    )
    plans = table(
        "service_id service_title",
        ("1", "'Returns', 'Tracking', 'Returns'"),
        ("2", " Returns ,"),
    )
    assert_rows_match(
        result(
            "service_term_sales",
            wh_fact=rows,
            wh_service=plans,
            wh_product=table("itemid available", ("y", True)),
        ),
        "term plan_count item_count seller_count available_items units_sold",
        ("Returns", 2, 2, 1, 1, 9.0),
        ("Tracking", 1, 1, 1, 0, 5.0),
    )


def test_concentration_excludes_sales_with_null_seller(result):
    offers = [
        ("1", "k", "b", "4"),
        ("2", "k", "a", "4"),
        ("3", "k", "c", "2"),
        ("4", "k", None, "6"),
    ]
    offers.append(("5", None, "a", "0"))
    assert_rows_match(
        result(
            "category_sales",
            listings=listings("itemid catid seller_sellerid sales", *offers),
        ),
        "catid item_count seller_count units_sold revenue units_share concentration top_seller",
        ("k", 4, 3, 16.0, 240.0, 1.0, 0.36, "a"),
        (None, 1, 1, 0.0, 0.0, 0.0, None, None),
    )


def test_top_products_breaks_ties_by_review_count_then_item_id(result):
    offers = [(str(item), "5", 1, True) for item in range(5, 16)]
    offers += [
        ("reviewed", "5", 2, True),
        ("best", "6", 0, True),
        ("out", "9", 9, False),
        ("unknown", "9", 9, None),
    ]
    expected_order = "best reviewed 10 11 12 13 14 15 5 6".split()
    rows = result(
        "top_products",
        listings=listings("itemid sales reviews_count available", *offers),
    )
    assert_rows_match(rows, "sales_rank itemid", *enumerate(expected_order, 1))


def test_stock_cube_uses_latest_valid_row_and_distinguishes_null_from_subtotal(result):
    offers = [
        ("x", 9, True, "20 - 30"),
        ("x", 2, True, "20 - 30"),
        ("x", 7, True, "5"),
        ("y", 8, None, "20 - 30"),
    ]
    rows = result(
        "stock_value_cube",
        listings=listings("itemid sku_quantity sku_isbulk sku_price", *offers),
    )
    assert Counter(row["rolled_up"] for row in rows) == {
        0: 2,
        1: 2,
        2: 2,
        3: 2,
        4: 2,
        5: 1,
        6: 2,
        7: 1,
    }
    assert_rows_match(
        [row for row in rows if row["rolled_up"] in (3, 6, 7)],
        "rolled_up price_category sku_isbulk stock_units stock_value bulk_rebate",
        (3, "Low", None, 2.0, 50.0, 2.5),
        (3, "Medium", None, 8.0, 200.0, 0.0),
        (6, None, True, 2.0, 50.0, 2.5),
        (6, None, None, 8.0, 200.0, 0.0),
        (7, None, None, 10.0, 250.0, 2.5),
    )


def test_discount_on_boundary_falls_in_higher_band(result):
    sales_by_price = {110: 0, 100: 10, 81: 20, 80: 10, 51: 30, 50: 50, 0: 900}
    offers = (
        (str(price), "1 - 100", f"1 - {price}", str(units_sold))
        for price, units_sold in sales_by_price.items()
    )
    assert_rows_match(
        result(
            "discount_bands",
            listings=listings("itemid sku_price sku_promotionprice sales", *offers),
        ),
        "band item_count avg_discount median_sales sales_lift",
        ("markup", 1, -10.0, 0.0, 0.0),
        ("none", 1, 0.0, 10.0, 0.5),
        ("light", 1, 19.0, 20.0, 1.0),
        ("medium", 2, 34.5, 20.0, 1.0),
        ("deep", 1, 50.0, 50.0, 2.5),
    )


def test_abc_class_uses_cumulative_share_of_preceding_items(result):
    rows = listings(
        "itemid sales", ("b", "40"), ("a", "40"), ("c", "15"), ("d", "5"), ("e", "0")
    )
    assert_rows_match(
        result("sales_pareto", listings=rows),
        "itemid sales_rank cumulative_share abc_class",
        ("a", 1, 0.4, "A"),
        ("b", 2, 0.8, "A"),
        ("c", 3, 0.95, "B"),
        ("d", 4, 1.0, "C"),
    )


def test_price_on_iqr_fence_is_not_an_outlier(result):
    # Q1 is 8 and Q3 is 16, so the log-scale IQR fences are at prices 2 and 64.
    prices = [1.5, 2, 8, 9, 10, 11, 12, 13, 16, 17, 64, 65]
    rows = result(
        "price_outliers",
        listings=listings("itemid sku_price", *((str(price),) * 2 for price in prices)),
    )
    assert_rows_match(
        rows, "itemid q1 q3 side", ("1.5", 8.0, 16.0, "low"), ("65", 8.0, 16.0, "high")
    )


def test_correlations_average_tied_ranks_and_treat_zeros_as_missing(result):
    offers = [
        ("a", "1", 1),
        ("b", "2", 4),
        ("c", "2", 2),
        ("d", "7", 5),
        ("e", "0", 99),
    ]
    rows = result(
        "measure_correlations", listings=listings("itemid sales wishcount", *offers)
    )
    assert_rows_match(
        [row for row in rows if row["measure_a"] == "sales"],
        "measure_b item_count pearson spearman",
        ("wishcount", 4, 12 / math.sqrt(22 * 10), 4.5 / math.sqrt(4.5 * 5)),
        ("shippingoutdays", 4, None, None),
        ("seller_storerating", 4, None, None),
    )


def test_property_facets_are_deduplicated_per_offer_ignoring_case(result):
    offers = [
        ("a", "3", "['Colour: Red', 'COLOUR :red', 'Fit: a:b']"),
        ("b", "4", "['colour:RED', 'bare', 'x: ']"),
    ]
    rows = listings(
        "itemid sales properties_list", *offers, ("c", "9", None), ("d", "9", "[]")
    )
    assert_rows_match(
        result("property_facets", listings=rows),
        "facet_name facet_value item_count units_sold item_share",
        ("colour", "red", 2, 7.0, 0.5),
        ("fit", "a:b", 1, 3.0, 0.25),
    )


def test_elasticity_is_minus_two_when_doubling_price_quarters_daily_sales(result):
    snapshots = [
        (1, 0, 5, 100),
        (1, 1, 10, 140),
        (1, 3, 77, 160),
        (2, 0, 1, 1),
        (2, 1, 1, 9),
    ]
    history = make_staged_rows("itemid day min_promotionprice sales", *snapshots)
    offers = listings("itemid", ("1",), ("2",))
    rows = result("price_elasticity", staging_rows=history, listings=offers)
    assert_rows_match(rows, "item_count intervals elasticity", (1, 2, -2.0))


def test_profile_distinguishes_missing_from_empty_values(result):
    values = [
        ("a", 1.0),
        ("a", 1.0),
        ("A", 1.0),
        ("", math.nan),
        ("é\U0001f600", None),
        (None, 2.0),
    ]
    rows = result("listing_profile", listings=listings("title wishcount", *values))
    assert_rows_match(
        [row for row in rows if row["column_name"] in ("title", "wishcount")],
        "total_rows missing_rows empty_rows distinct_values top_value_rows max_length",
        (6, 1, 1, 4, 2, 2),
        (6, 2, 0, 2, 3, None),
    )


def test_batch_stream_parity_assigns_one_outcome_per_listing(result):
    rows = listings(
        "sales shippingto",
        ("1,250", "S"),
        ("7", "S"),
        ("12.0", "S"),
        ("1,000+", "S"),
        ("5", None),
    )
    assert_rows_match(
        result("batch_stream_parity", listings=rows),
        "outcome listing_rows item_count row_share max_sales_gap",
        ("agree", 2, 1, 0.4, 0.0),
        ("sales_differ", 1, 1, 0.2, 108.0),
        ("batch_only", 1, 1, 0.2, None),
        ("neither", 1, 1, 0.2, None),
    )


def test_dimension_reuses_version_when_attributes_revert(result):
    rows = listings(
        "seller_sellerid seller_storetitle",
        ("s", "A"),
        ("s", None),
        ("s", "A"),
        (None, "A"),
    )
    assert_rows_match(
        [
            row
            for row in result("dimension_versions", listings=rows)
            if row["dimension"] == "seller"
        ],
        "dim_key attr_1 listing_rows first_seq last_seq versions",
        ("s", "A", 2, 1, 3, 2),
        ("s", None, 1, 2, 2, 2),
        (None, "A", 1, 4, 4, 1),
    )


def test_orphaned_null_and_unused_keys_are_reported(result):
    dimensions = {
        "wh_product": table("itemid", ("7",), ("spare",)),
        "wh_shipping": table("shipping_id", ("1",)),
        "wh_service": table("service_id", ("1",)),
    }
    assert_rows_match(
        result(
            "star_integrity",
            wh_fact=make_fact_rows("itemid", ("7",), ("07",), ("07",), (None,)),
            **dimensions,
        ),
        "dimension dim_key problem fact_rows",
        ("product", "07", "orphan", 2),
        ("product", None, "null_key", 1),
        ("product", "spare", "unused", 0),
        ("seller", "11", "orphan", 4),
    )
