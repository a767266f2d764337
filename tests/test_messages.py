"""Test message encoding and decoding against Python's JSON parser. The malformed payloads are synthetic."""

import json
import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from offerline.operators.messages import decode, encode
from offerline.plans.queries import publish_listings
from offerline.plans.steps import json_encode
from offerline.quality.topic import detect_schema_drift
from offerline.schemas import FLAG, LISTING, NUMBER, SOURCE_FIELDS, SOURCE_NAMES, TEXT
from offerline.sources.dataset import read_table
from tests.builders import make_df, make_message, payload
from tests.compare import assert_same_records, assert_same_rows, collect_records

BARE_NAN = object()


def parse_with_python(value):
    """Parse the payload into a dict, or return None if it is not exactly one JSON object."""

    def parse_constant(name):
        if name != "NaN":
            raise ValueError(name)
        return BARE_NAN

    try:
        parsed = json.loads((value or b"").decode(), parse_constant=parse_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def assert_decodes_like_python(spark, payloads):
    messages = make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(payloads)],
        "listing_messages",
    )
    for row in collect_records(decode(messages.repartition(2))):
        parsed = parse_with_python(row["msg_value"])
        assert row["readable"] == (parsed is not None), row["msg_value"]
        for source_field, data_type in SOURCE_FIELDS.items():
            expected = (parsed or {}).get(source_field)
            actual = row[source_field.lower()]
            if expected is None or expected is BARE_NAN:
                assert actual is None, row["msg_value"]
            elif data_type == NUMBER:
                assert actual == (
                    finite_or_none(float(expected))
                    if type(expected) in (int, float)
                    else None
                ), row["msg_value"]
            elif data_type == FLAG:
                assert actual == (
                    expected if isinstance(expected, bool) else None
                ), row["msg_value"]
            else:
                assert (
                    actual if isinstance(expected, str) else json.loads(actual)
                ) == expected, row["msg_value"]


def test_edge_case_payloads_decode_like_python(spark):
    payloads = [
        "",
        "{}",
        "null",
        '"text"',
        '[{"title": "a"}]',
        '{"title": "a"} x',
        '{"title": "a"}{"title": "b"}',
        '{"title": "a"}, {"title": "b"}',
        '{"title": "a"}]}',
        '{"title": "a"},{"end_mark": true}]}',
        '{"title": "a"}, "sales": "1"',
        '{"title": "a",}',
        "{'title': 'a'}",
        '{"title": "never closed\n}',
        '{"title": "a\\x"}',
        '{"title": "a", "wishCount": ',
        '{"wishCount": Infinity}',
        '{"wishCount": -NaN}',
        '{"wishCount": 01}',
        '﻿{"title": "a"}',
        ' \n{"title" :NaN,"wishCount":\tNaN, "available":NaN}\r\n',
        '{"title": "NaN", "sales": "\\"NaN\\"", "images": "a\\": NaN", "catId": ": NaN", "itemId": NaN}',
        '{"wishCount": "NaN", "sku_quantity": "3", "reviews_count": true, "title": "a"}',
        '{"available": "true", "sku_isBulk": 1, "title": "a"}',
        '{"wishCount": {"title": "inner"}, "available": [{"title": "inner"}], "reviews_count": 2}',
        '{"wishCount": 1e999, "reviews_count": 123456789012345678901234567890, "sku_quantity": ""}',
        '{"itemId": 123456789012345678901234567890123456789012345}',
        '{"sales": 12.5, "title": {"a": [1, "b"]}, "catId": true}',
        '{"Title": "other", "\\u0074itle": "caf\\u00e9 \\ud83d\\ude00", "extra": {"title": "inner"}}',
        '{"title": "first", "title": "last"}',
        json.dumps(
            {"title": '\\"' * 20_000 + "NaN", "sales": math.nan, "wishCount": "x"}
        ),
    ]
    assert_decodes_like_python(
        spark, [None, b'{"title": "\xff"}', *(text.encode() for text in payloads)]
    )


def test_fuzzed_payloads_decode_like_python(spark):
    rng, fuzzed_payloads = random.Random(7), []
    fragments = [
        b"",
        b'"',
        b"\\",
        b",",
        b":",
        b"{",
        b"}",
        b"[",
        b"]",
        b"NaN",
        b"\n",
        b" ",
        b"1",
        b"\xc3",
        b"null",
        b'\\"',
    ]
    for _ in range(5000):
        value = payload(
            title='a "b" NaN é',
            wishcount=math.nan,
            catid=math.nan,
            itemid=73000000100046638,
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(value))
            value = (
                value[:position]
                + rng.choice(fragments)
                + value[position + rng.choice([0, 1, 1, 5]) :]
            )
        fuzzed_payloads.append(value)
    assert_decodes_like_python(spark, fuzzed_payloads)


VALUE_STRATEGIES = {
    TEXT: st.text() | st.sampled_from(["NaN", '"NaN"', 'a": NaN']),
    NUMBER: st.floats(),
    FLAG: st.booleans(),
}
LISTING_STRATEGY = st.fixed_dictionaries(
    {field.name: st.none() | VALUE_STRATEGIES[field.dataType] for field in LISTING}
)


@given(st.lists(LISTING_STRATEGY, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, listings):
    decoded = decode(encode(make_df(spark, listings, LISTING))).select(*LISTING.names)
    assert collect_records(decoded) == [
        {name: finite_or_none(value) for name, value in row.items()} for row in listings
    ]


def test_published_messages_match_source_listings(
    spark, sample_data, only_scalable_plans
):
    published = publish_listings(spark, sample_data)
    published_records = []
    for row in collect_records(published):
        fields = parse_with_python(row["msg_value"].encode())
        assert list(fields) == list(SOURCE_FIELDS)
        assert (row["topic"], row["msg_key"]) == ("product", fields["itemId"])
        published_records.append(
            {
                "row_seq": row["row_seq"],
                **{
                    name: fields[source_field]
                    for name, source_field in SOURCE_NAMES.items()
                },
            }
        )
    listings = collect_records(read_table(spark, sample_data, "listings"))
    assert_same_records(
        published_records,
        [
            {name: finite_or_none(value) for name, value in row.items()}
            for row in listings
        ],
    )
    assert_same_rows(json_encode(spark, sample_data), published.drop("topic"))


def test_schema_drift_reports_type_of_last_value_per_field(spark):
    payloads = [
        '{"title": 1, "title": "NaN", "sales": NaN, "\\u0061": "\\"NaN\\"", '
        '"b" : {"c": 1}, "d": ["e"], "f": false, "": null}',
        '{"title": "\\":", "sales": 1e999, "a": "true", "b": "{", "f": -0.5}',
        "{}",
        '{"cut": ',
    ]
    duplicated_messages = [
        make_message(offset, text.encode()) for offset, text in enumerate(payloads)
    ] * 2
    rows = collect_records(
        detect_schema_drift(make_df(spark, duplicated_messages, "listing_messages"))
    )
    json_type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
        object: "nan",
    }
    expected = Counter(
        (name, json_type_names.get(type(value), "null"))
        for text in payloads
        for name, value in (parse_with_python(text.encode()) or {}).items()
    )
    assert {
        (row["field_name"], row["json_type"]): row["messages"] for row in rows
    } == expected
    assert all(row["message_share"] == row["messages"] / 3 for row in rows)
