"""Builders for small test inputs. All data is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from offerline.schemas import (
    CLEANED,
    CSV_RECORD,
    DIMENSIONS,
    FACT,
    LISTING,
    MESSAGE,
    NUMBER,
    ROW_SEQ,
    SOURCE_NAMES,
    STAGED,
    TEXT,
)

START = datetime(2025, 4, 21, tzinfo=UTC)

TABLE_SCHEMAS = {
    "listings": StructType([ROW_SEQ, *LISTING]),
    "listing_csv": StructType([ROW_SEQ, *CSV_RECORD]),
    "listing_messages": MESSAGE,
    "staging_rows": StructType(
        [
            (
                StructField(field.name, LongType())
                if field.name in ("itemid", "seller_storeid")
                else field
            )
            for field in STAGED
        ]
    ),
    "landing_csv": CSV_RECORD,
    "wh_fact": FACT,
    **{f"wh_{dimension.name}": dimension.schema for dimension in DIMENSIONS},
    "load_marks": StructType(
        [StructField("job_name", TEXT), StructField("last_seq", LongType())]
    ),
}

VALID_LISTING = {
    "available": True,
    "catid": "7",
    "description_images": "['d.jpg']",
    "images": "['a.jpg']",
    "itemid": "9007199254740993",
    "itemurl": "//shop.example/item",
    "packagedetail": "{'weight': 0.5, 'length': 10, 'height': 4, 'width': 6}",
    "properties_list": "['Colour: Red']",
    "reviews_averagestarrate": 4.7,
    "reviews_count": 12.0,
    "sales": "1,250",
    "seller_companyid": "31",
    "seller_sellerid": "11",
    "seller_storeid": "21",
    "seller_storerating": 4.5,
    "seller_storetitle": "Corner Shop",
    "service_desc": "['Returns in 7 days']",
    "service_id": "1",
    "service_title": "['Returns']",
    "shippingfrom": "North",
    "shippingoutdays": 7.0,
    "shippingto": "South",
    "shipping_id": "1",
    "sku_bulk_discount": 5.0,
    "sku_bulk_quantity": 10.0,
    "sku_isbulk": True,
    "sku_price": "20 - 30",
    "sku_promotionprice": "15 - 24",
    "sku_quantity": 2.0,
    "sku_unit": "piece",
    "title": "Steel kettle",
    "wishcount": 3.0,
}


def make_listing(row_seq: int = 1, **overrides: object) -> dict:
    """Build a raw listing from valid defaults and the given overrides."""
    return {"row_seq": row_seq, **VALID_LISTING, **overrides}


def payload(**overrides: object) -> bytes:
    """Serialize a listing as a JSON message payload."""
    fields = {**VALID_LISTING, **overrides}
    return json.dumps(
        {source: fields[name] for name, source in SOURCE_NAMES.items()}
    ).encode()


def make_message(
    offset: int, value: bytes | None, minute: float = 0, shard: int = 0
) -> dict:
    """Build a message sent ``minute`` minutes after ``START``."""
    return {
        "msg_offset": offset,
        "msg_partition": shard,
        "topic": "product",
        "sent_at": START + timedelta(minutes=minute),
        "msg_key": f"key {offset}".encode(),
        "msg_value": value,
    }


def make_staged_row(row_seq: int, day: float = 0, **overrides: object) -> dict:
    """Build a staging table row loaded ``day`` days after ``START``."""
    defaults = {
        field.name: 1.0 if field.dataType == NUMBER else VALID_LISTING[field.name]
        for field in CLEANED
    }
    load_ts = f"{START + timedelta(days=day):%Y-%m-%d %H:%M:%S}"
    return {
        "row_seq": row_seq,
        **defaults,
        "itemid": 1,
        "seller_storeid": 21,
        "current_datetime": load_ts,
        **overrides,
    }


def csv_line(values: Iterable[object]) -> str:
    """Format the values as one CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` may be the name of an input table or a DDL string."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each input table as a Parquet file in ``folder`` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(
    folder: Path, rows: Sequence[dict], schema: StructType = MESSAGE
) -> None:
    """Add a Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )


_HOT_ITEM = "9007199254740993"
_ITEMS = (
    [_HOT_ITEM] * 30
    + [str(number) for number in range(100, 156)]
    + ["", "é", "\U0001f600", "￮", None]
)
_EDGE_CASE_VALUES = {
    "available": [True, True, False, None],
    "catid": ["7", "7", "7", "8", "", "É", None],
    "itemid": _ITEMS,
    "packagedetail": [
        VALID_LISTING["packagedetail"],
        "{'weight': 2, 'width': None}",
        "{'weight': '3'}",
        "{'weight':",
        "{}",
        None,
    ],
    "reviews_averagestarrate": [5.0, 5.0, 4.5, 3.0, 0.0, math.nan, None],
    "reviews_count": [1.0, 12.0, 12.0, 4000.0, math.nan, None],
    "sales": [
        "0",
        "5",
        "5",
        "9",
        "40",
        "1,250",
        "2,000",
        " 7 ",
        "12.0",
        "1,000+",
        "sold",
        None,
    ],
    "seller_companyid": ["", "", "", None] * 20 + ["1", "2", "3"],
    "seller_sellerid": ["11"] * 15
    + [str(number) for number in range(12, 40)]
    + ["", None],
    "seller_storeid": ["", None] * 60 + ["1", "4"],
    "seller_storerating": [4.5, 4.9, 1.0, math.nan, None],
    "seller_storetitle": ["Corner Shop"] * 6 + ['["A", B]', " padded ", "", None],
    "service_desc": [VALID_LISTING["service_desc"]] * 7 + ["[]", "[\"a\", 'b']", None],
    "service_id": ["1", "1", "2", "03", "x", None],
    "service_title": [
        "['Returns']",
        "['Returns', 'Tracking', 'Returns']",
        "[ 'tracking' ,, ]",
        "[]",
        None,
    ],
    "shippingfrom": ["North"] * 7 + ["north ", "", None],
    "shippingoutdays": [1.0, 7.0, 0.0, math.nan, None],
    "shippingto": ["South"] * 5 + ["East", "West, Far", "Süd", "", None],
    "shipping_id": ["1", "1", "2", "7", "", None],
    "sku_isbulk": [True, False, None],
    "sku_price": ["20 - 30"] * 6
    + [
        "21 - 25",
        "19 - 20",
        "0.01 - 900",
        "9e3 - 1",
        "0 - 0",
        "1 - 2 - 3",
        "5.50",
        "5d - 9d",
        None,
    ],
    "sku_promotionprice": ["15 - 24"] * 3
    + [
        "10 - 15",
        "9 - 30",
        "8.1 - 29",
        "16 - 40",
        "0 - 1",
        "-1 - 2",
        "3 - ",
        None,
    ],
    "sku_quantity": [2.0, 3.0, 8.0, 9.0, -1.0, math.nan, None],
    "wishcount": [3.0, 3.0, 80.0, 0.0, math.nan, None],
}


def _make_edge_case_fields(rng: random.Random) -> dict:
    fields = {name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()}
    words = rng.sample(
        ["Steel", "KETTLE", "Größe", "2l", "red", "новый", 'tea,"pot"', "a\\b\r\nc"],
        rng.randint(5, 7),
    )
    properties = [
        "Colour: Red",
        "colour :RED",
        "Size: a:b",
        "Größe: XL",
        "Brand: X",
        "bare",
        "empty: ",
    ]
    return {
        **fields,
        "title": rng.choice(
            [" ".join(words)] * 5 + ["Steel kettle"] * 3 + ["", "--", None]
        ),
        "images": rng.choice(
            [str([f"{rng.randrange(90)}.jpg" for _ in range(2)])] * 4
            + ["['none.jpg']", "[]", None]
        ),
        "properties_list": rng.choice(
            [str(rng.sample(properties, rng.randint(0, 6)))] * 9 + [None]
        ),
    }


def _make_edge_case_staged_row(rng: random.Random, row_seq: int) -> dict:
    fields = _make_edge_case_fields(rng)
    shared = {
        name: value
        for name, value in fields.items()
        if name in CLEANED.names and name != "seller_storeid"
    }
    item_id = int(fields["itemid"]) if (fields["itemid"] or "").isdigit() else None
    numeric_fields = {
        "sales": rng.choice(
            [0.0, math.nan, None, *(row_seq + 50.0 + step for step in range(0, 90, 10))]
        ),
        "min_promotionprice": rng.choice([2.0, 2.5, 4.0, 9.0, 0.0, math.nan, None]),
        "package_weight": rng.choice([0.5, 0.5, 1.0, 7.0, math.nan, None]),
    }
    day = rng.choice(
        [-30, -29, -28, -14, -13, -9, -8, -7, -3, -2, -1, 0, 0, 1]
    ) + rng.choice([0, 0, 0.5, 0.99])
    return make_staged_row(
        row_seq, day, **{**shared, **numeric_fields, "itemid": item_id}
    )


def make_edge_case_messages(rng: random.Random, count: int = 500) -> list[dict]:
    """Generate out-of-order messages with duplicates, retries, offset gaps, timestamp ties and boundary intervals."""
    repeated_payloads = [payload(), payload(available=False), b"not json", b"", None]
    messages = []
    for offset in rng.sample(range(count * 2), count):
        minute = rng.choice([0, 600, 1410, 1440, 2880]) + rng.choice(
            [0, 5, 10, 15.001, 45.001, 76, 360, rng.random() * 99]
        )
        value = (
            rng.choice(repeated_payloads)
            if rng.random() < 0.25
            else payload(**_make_edge_case_fields(rng))
        )
        messages.append(
            make_message(
                offset // 2, value, minute, shard=offset % 2 * rng.choice([1, 2])
            )
        )
    deliveries = (
        messages + rng.choices(messages, k=count // 5) + messages[:1] * (count // 5)
    )
    rng.shuffle(deliveries)
    return deliveries


def _make_csv_records(lines: Sequence[str], files: int) -> list[dict]:
    malformed_lines = [
        "",
        "too,short",
        '"never closed',
        *(f"{line},one more" for line in lines[:1]),
    ]
    return [
        {
            "row_seq": index,
            "file_name": f"part {index % files}.csv",
            "line_no": index // files,
            "line_text": line,
        }
        for index, line in enumerate([*["header"] * files, *malformed_lines, *lines])
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, unusual text and a hot item in a third of the rows."""
    rng = random.Random(seed)
    listings = [
        make_listing(row_seq, **_make_edge_case_fields(rng))
        for row_seq in rng.sample(range(-50, 2000), 500)
    ]
    updates = [make_listing(**_make_edge_case_fields(rng)) for _ in range(120)]

    candidates = [
        _make_edge_case_staged_row(rng, rng.randrange(-5, 600)) for _ in range(500)
    ]
    candidates += [
        make_staged_row(row_seq, current_datetime=text)
        for row_seq in (7, 999)
        for text in ("soon", "2025-02-30 00:00:00")
    ]
    staged = list(
        {(row["row_seq"], row["current_datetime"]): row for row in candidates}.values()
    )
    landed = [
        *(_make_edge_case_staged_row(rng, rng.randrange(550, 650)) for _ in range(150)),
        *staged[:30],
        *staged[-2:],
    ]
    landed += [{**row, "title": "landed again"} for row in landed[:9]] + [
        {**staged[0], "row_seq": "1.5"}
    ]

    zero_fill_cols = FACT.names[4:16]
    fact = [
        {
            **row,
            **{name: row[name] or 0.0 for name in zero_fill_cols},
            "itemid": rng.choice(_ITEMS),
        }
        for row in staged[:200]
    ]
    dimensions = {
        f"wh_{dimension.name}": [
            *{
                row[dimension.key]: row
                for row in listings[:12]
                if row[dimension.key] not in (None, "2")
            }.values(),
            {dimension.key: "55"},
        ]
        for dimension in DIMENSIONS
    }
    return {
        "listings": listings
        + [{**row, "row_seq": 3000 + index} for index, row in enumerate(listings[:20])],
        "listing_csv": _make_csv_records(
            [csv_line(row[name] for name in LISTING.names) for row in updates], files=2
        ),
        "listing_messages": make_edge_case_messages(rng),
        "staging_rows": staged + staged[:40],
        "landing_csv": _make_csv_records(
            [csv_line(row[name] for name in STAGED.names) for row in landed], files=3
        ),
        "wh_fact": fact + fact[:20],
        **dimensions,
        "load_marks": [
            {"job_name": "stage_increment", "last_seq": -20},
            {"job_name": "db_to_lake", "last_seq": 6},
        ],
    }
