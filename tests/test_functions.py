"""Tests for the column functions against hand-computed results. Malformed inputs are synthetic."""

import math
import uuid
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from offerline.functions import identity, numbers, objects, pricing, text, times
from tests.builders import make_df
from tests.compare import collect_records


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, cases, data_type="string"):
        input_df = make_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        ).repartition(2)
        results = collect_records(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
        assert {row["value"]: row["result"] for row in results} == cases

    return assert_column_results


def test_to_number_accepts_only_finite_ascii_decimals(check):
    valid = {
        "5": 5,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "2E-2": 0.02,
        "007": 7,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "5d",
        "5f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "1 2",
        "１２",
        "5\n",
        "\t5",
        "1,5",
    ]
    cases = {**valid, **dict.fromkeys([*invalid, "1-2", "1.2.3", "9" * 400])}
    check(numbers.to_number, cases)
    check(lambda value: numbers.to_numbers([F.lit("1"), value])[1], cases)


def test_to_number_handles_very_long_strings(check):
    check(numbers.to_number, {"1" * 20_000 + "x": None, "0" * 20_000 + "1": 1})


def test_to_integer_accepts_only_64_bit_integers(check):
    check(
        numbers.to_integer,
        {
            "9223372036854775807": 2**63 - 1,
            "-4": -4,
            "9223372036854775808": None,
            "1.0": None,
            "": None,
        },
    )


def test_to_flag_accepts_only_case_insensitive_true_or_false(check):
    check(
        numbers.to_flag,
        {
            "True": True,
            "FALSE": False,
            "t": None,
            "1": None,
            "yes": None,
            " true": None,
        },
    )


def test_parses_sales_by_extracting_digits_or_removing_commas(check):
    check(
        numbers.number_from_digits,
        {
            "1,250": 1250,
            "1,000+": 1000,
            "12.0": 120,
            "1.2K": 12,
            "sold": None,
            "１２": None,
        },
    )
    check(
        numbers.number_without_commas,
        {"1,250": 1250, "1,000+": None, "12.0": 12, "1.2K": None, "sold": None},
    )


def test_finite_and_positive_return_null_for_invalid_values(check):
    check(
        numbers.finite,
        {1.5: 1.5, -1e308: -1e308, 5e-324: 5e-324, math.inf: None, -math.inf: None},
        "double",
    )
    check(numbers.positive, {1.5: 1.5, 0.0: None, -2.0: None, None: None}, "double")


def test_parse_range_bounds(check):
    cases = {
        "4.10 - 9.35": [4.1, 9.35],
        "5.50": [5.5, None],
        "1 - 2 - 3": [1, 2],
        " 3  -  4 ": [3, 4],
        "-2 - -1": [-2, -1],
        "1-2": [None, None],
        "ask - seller": [None, None],
        " - 2": [None, 2],
        None: [None, None],
    }
    check(lambda value: F.array(*pricing.parse_range_bounds(value)), cases)


def test_price_tier_upper_bounds_are_inclusive(check):
    check(
        pricing.price_tier,
        {-5.0: "Low", 50.0: "Low", 50.01: "Medium", 200.0: "Medium", 200.01: "High"},
        "double",
    )


def test_discount_percent(check):
    check(
        lambda price: pricing.discount_percent(price, F.lit(15.0)),
        {20.0: 25, 12.0: -25, 0.0: 0},
        "double",
    )


def test_package_dimensions_parses_dict_literals(check):
    weights = {
        "{'weight': 0.2, 'length': 13}": 0.2,
        ' {"weight":2} ': 2,
        "{'fragile': True, 'note': \"it's None, }\", 'weight': -1e2}": -100,
        "{'box': {'weight': 9}, 'sizes': (1, 2,), 'weight': .5,}": 0.5,
        "{'weight': +5.}": 5,
        "{'length': 'long', 'weight': 3}": 3,
        "{'weight': 1, 'weight': 4}": 4,
    }
    missing_or_invalid = [
        None,
        "",
        "{}",
        "see description",
        "{'weight': None}",
        "{'weight': True}",
        "{'weight': '3'}",
        "{'Weight': 3}",
        "{'weight': 3",
        "{'weight': 3, 'length': ",
        "{'weight': 3} and more",
        "{'weight': 3}, {'weight': 4}",
        "[{'weight': 3}]",
        "{'weight': 1 + 2}",
        "{'weight': 1+2}",
        "{'weight': len('abc')}",
    ]
    check(
        lambda value: objects.package_dimensions(value)[0],
        {**weights, **dict.fromkeys(missing_or_invalid)},
    )


def test_package_dimensions_match_across_formatting_variants(check):
    canonical = "{'weight': None, 'length': 13, 'height': 6.5, 'width': 0}"
    check(
        objects.package_dimensions,
        dict.fromkeys(
            [canonical, f" {canonical}", canonical.replace("'", '"')],
            [None, 13, 6.5, 0],
        ),
    )


def test_strips_brackets_and_punctuation(check):
    check(text.strip_brackets, {"[\"a\", 'b']": "\"a\", 'b'", "[]": "", None: None})
    check(text.strip_punctuation, {"[\"a\", 'b']": "a 'b'"})


def test_list_entries_and_properties(check):
    check(
        text.list_entries, {"['a', \"b\" ,, ' a ']": ["a", "b"], "[]": [], None: None}
    )
    raw_properties = "['Colour : RED', 'colour:red', 'Größe: XÄ', 'Time: 1:30', 'bare', ': x', 'y: ']"
    check(text.properties, {raw_properties: ["colour:red", "größe:xÄ", "time:1:30"]})


def test_words_returns_distinct_lowercase_tokens(check):
    check(
        text.words,
        {
            "Größe-XL, größe 2pcs\tНОВИНКА_x²": ["größe", "xl", "2pcs", "новинка", "x"],
            "--": [],
            None: None,
        },
    )


def test_load_times_use_strict_format_and_utc(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    invalid = [
        "2025-02-30 00:00:00",
        "2025-3-9 02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09T02:30:00",
        "2025-03-09",
        "",
    ]
    check(
        times.parse_load_time,
        {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30), **dict.fromkeys(invalid)},
    )
    assert (
        times.format_load_time(
            datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=2)))
        )
        == "2024-12-31 22:00:00"
    )


def test_utc_date_and_week_start(check, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected_dates = {
        "2025-04-27 23:59:59": date(2025, 4, 27),
        "1969-12-31 12:00:00": date(1969, 12, 31),
    }
    check(lambda value: times.utc_date(times.parse_load_time(value)), expected_dates)
    check(
        times.week_start,
        {date(2025, 4, 27): date(2025, 4, 21), date(2025, 4, 28): date(2025, 4, 28)},
        "date",
    )


def test_stable_uuids_are_valid_and_unique_per_key(spark):
    df = make_df(spark, [(1, 23), (12, 3), (1, 23)], "a int, b int")
    first_id, second_id, duplicate_id = (
        row.id
        for row in df.select(identity.stable_uuid(df.a, df.b).alias("id")).collect()
    )
    assert first_id == duplicate_id != second_id
    assert str(uuid.UUID(first_id)) == first_id
    assert uuid.UUID(first_id).version == 3
