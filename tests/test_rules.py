"""Test the batch cleaning rules and real-time enrichment rules on the same listings."""

import math

import pytest

from offerline.operators.cleaning import clean
from offerline.operators.enrichment import (
    validate_listings,
    enrich_extract,
    to_search_documents,
    to_wide_rows,
)
from offerline.schemas import CLEANED
from tests.builders import make_df, make_listing
from tests.compare import collect_records

DROPPED = None

# Each case is (overrides for a valid listing, expected batch-cleaned fields, expected search document fields).
CASES = [
    (
        {"sku_price": "7.50 - 16.25"},
        {"min_price": 7.5, "max_price": 16.25},
        {"price_min": 7.5, "price_max": 16.25},
    ),
    ({"sku_price": "5.50"}, {"min_price": 5.5, "max_price": 0}, DROPPED),
    ({"sku_price": "ask - seller"}, {"min_price": 0, "max_price": 0}, DROPPED),
    ({"sku_price": ""}, {"min_price": 0}, DROPPED),
    (
        {"sku_price": "0 - 0"},
        {"max_price": 0},
        {"discount_percentage": 0, "price_category": "Low"},
    ),
    ({"sku_price": None}, DROPPED, DROPPED),
    ({"sku_promotionprice": None}, DROPPED, DROPPED),
    (
        {"sku_promotionprice": "15 - 37.5"},
        {"max_promotionprice": 37.5},
        {"discount_percentage": -25},
    ),
    ({"shippingfrom": None}, DROPPED, DROPPED),
    ({"shippingto": None}, DROPPED, DROPPED),
    ({"shippingto": ""}, {"shippingto": ""}, {"sales": 1250}),
    ({"sales": "1,000+"}, {"sales": 1000}, DROPPED),
    ({"sales": "12.0"}, {"sales": 120}, {"sales": 12}),
    ({"sales": None}, {"sales": 0}, DROPPED),
    ({"wishcount": math.nan}, {"wishcount": 0}, {"wishcount": 0}),
    (
        {"seller_storerating": math.nan},
        {"seller_storerating": None},
        {"reviews_averagestarrate": 4.7},
    ),
    ({"service_desc": None}, {"service_desc": None}, DROPPED),
    (
        {"service_desc": "[\"a\", 'b']"},
        {"service_desc": "\"a\", 'b'"},
        {"service_desc": "a 'b'"},
    ),
    ({"seller_storetitle": None}, {"seller_storetitle": None}, DROPPED),
    (
        {"itemid": None},
        {"itemid": None, "sku_bulk_quantity": 10, "sku_bulk_discount": 5},
        {"sku_bulk_quantity": 10},
    ),
    (
        {"packagedetail": "{'weight': 'NaN', 'length': 3}"},
        {"package_weight": None, "package_length": 3},
        {},
    ),
    (
        {"sku_quantity": None},
        {"sku_quantity": 0},
        {"total_price": 0, "price_category": "Low"},
    ),
    ({"sku_quantity": 2.0}, {}, {"total_price": 50, "price_category": "Low"}),
    ({"sku_quantity": 8.0}, {}, {"total_price": 200, "price_category": "Medium"}),
    ({"sku_quantity": 9.0}, {}, {"total_price": 225, "price_category": "High"}),
    ({"shippingoutdays": None}, {"shippingoutdays": 0}, {"shipping_duration": 3}),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    listings = make_df(
        spark,
        [make_listing(row_seq, **case[0]) for row_seq, case in enumerate(CASES)],
        "listings",
    )
    results = clean(listings), to_search_documents(enrich_extract(listings), "row_seq")
    return [
        {row["row_seq"]: row for row in collect_records(result)} for result in results
    ]


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(case[0]) for case in CASES]
)
def test_batch_and_realtime_rules_produce_expected_output(outcomes, number):
    for rows_by_seq, expected in zip(outcomes, CASES[number][1:], strict=True):
        if expected is DROPPED:
            assert number not in rows_by_seq
        else:
            assert {name: rows_by_seq[number][name] for name in expected} == expected


def test_cleaning_returns_warehouse_and_passthrough_columns(spark):
    listings = make_df(spark, [make_listing()], "listings")
    assert clean(listings).columns == ["row_seq", *CLEANED.names]
    assert "catid" in clean(listings, keep=["catid"]).columns


def test_wide_rows_preserve_raw_text(spark):
    listings = make_df(spark, [make_listing(seller_storetitle='["A", B]')], "listings")
    (row,) = collect_records(to_wide_rows(enrich_extract(listings)))
    assert (row["seller_storetitle"], row["sku_price"], row["sales"]) == (
        '["A", B]',
        "20 - 30",
        1250,
    )
    assert "sku_unit" not in row


def test_validation_reports_first_failing_rule(spark):
    invalid_fields = [
        ("shippingto", None),
        ("sku_price", "5"),
        ("sku_promotionprice", "x"),
        ("sales", "1+"),
    ]
    invalid_fields += [("seller_storetitle", None), ("service_desc", None)]
    listings = make_df(
        spark,
        [
            make_listing(start, **dict(invalid_fields[start:]))
            for start in range(len(invalid_fields) + 1)
        ],
        "listings",
    )
    reasons = [
        row.reason for row in validate_listings(listings).orderBy("row_seq").collect()
    ]
    assert reasons == [
        "no_route",
        "bad_price",
        "bad_promotion",
        "bad_sales",
        "no_store_title",
        "no_service_desc",
        None,
    ]
