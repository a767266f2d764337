"""Test CSV record parsing and file I/O. The malformed records are synthetic."""

import csv as python_csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerline.schemas import FLAG, NUMBER, ROW_SEQ, TEXT
from offerline.sources import csv
from offerline.sources.lines import assemble_records, scan_lines
from tests.builders import csv_line, make_df
from tests.compare import assert_same_records, collect_records

TYPED_SCHEMA = StructType(
    [
        StructField("itemid", TEXT),
        StructField("price", NUMBER),
        StructField("available", FLAG),
    ]
)
TEXT_SCHEMA = StructType([StructField(name, TEXT) for name in "abc"])


def parse_lines(spark, lines, schema, **options):
    numbered_lines = [
        ("f.csv", line_no, line) for line_no, line in enumerate(["header", *lines])
    ]
    return csv.parse_records(
        make_df(spark, numbered_lines, "landing_csv"), schema, **options
    )


def make_edge_case_rows(count=3000):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "é",
        "\U0001f600",
        "a",
        "null",
    ]
    rows = [
        {name: "".join(rng.choices(tokens, k=rng.randint(0, 5))) for name in "abc"}
        for _ in range(count)
    ]
    return [*rows, {"a": '"' * 20_000, "b": "," * 30_000, "c": "x"}]


def with_empty_as_null(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def test_invalid_value_nulls_only_its_own_field(spark):
    parsed_df = parse_lines(
        spark, [" 007 , 1.5 ,TRUE", '"",5d,yes', '"a,""b""\nc\\",,false'], TYPED_SCHEMA
    )
    assert [
        tuple(row)
        for row in csv.valid_records(parsed_df)
        .orderBy("line_no")
        .select(*TYPED_SCHEMA.names)
        .collect()
    ] == [
        (" 007 ", 1.5, True),
        (None, None, None),
        ('a,"b"\nc\\', None, False),
    ]


def test_rejects_malformed_records_and_skips_blank_lines(spark):
    malformed = [
        "a,b",
        "a,b,c,d",
        '"a,b,c',
        'a,b,"c',
        '"a"b,c,d',
        'a"b,c,d',
        "a\nb,c,d",
        "," * 30_000,
    ]
    parsed_df = parse_lines(spark, [*malformed, "", "  "], TEXT_SCHEMA)
    assert csv.valid_records(parsed_df).isEmpty()
    assert [
        row.line_text
        for row in csv.rejected_records(parsed_df).orderBy("line_no").collect()
    ] == malformed


def test_rejects_record_missing_required_value(spark):
    parsed_df = parse_lines(
        spark, ["a,1,true", "b,one,true"], TYPED_SCHEMA, required=["price"]
    )
    assert [row.line_text for row in csv.rejected_records(parsed_df).collect()] == [
        "b,one,true"
    ]


def test_parsing_preserves_arbitrary_text(spark):
    rows = make_edge_case_rows()
    parsed_df = parse_lines(
        spark, [csv_line(row.values()) for row in rows], TEXT_SCHEMA
    )
    assert collect_records(
        parsed_df.orderBy("line_no").select(*"abc")
    ) == with_empty_as_null(rows)


def test_export_round_trips_arbitrary_text_with_own_and_stdlib_readers(spark, tmp_path):
    rows = [
        {"row_seq": row_seq, **row} for row_seq, row in enumerate(make_edge_case_rows())
    ]
    schema = StructType([ROW_SEQ, *TEXT_SCHEMA])
    export = csv.CsvExport(spark, str(tmp_path / "odd [name]"))
    export.replace(make_df(spark, rows, schema).repartition(3))
    assert_same_records(collect_records(export.read(schema)), with_empty_as_null(rows))

    stdlib_rows = []
    for path in (tmp_path / "odd [name]").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                {**row, "row_seq": int(row["row_seq"])}
                for row in python_csv.DictReader(file, strict=True)
            ]
    assert_same_records(stdlib_rows, rows)


def test_crlf_separates_records_without_altering_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "RECORDS_PER_FILE", 700)
    rows = [
        {"row_seq": str(row_seq), **row}
        for row_seq, row in enumerate(make_edge_case_rows())
    ]
    input_df = make_df(spark, rows, "row_seq string, a string, b string, c string")
    csv.write_csv(input_df.repartition(2), str(tmp_path), "\r\n")

    stdlib_rows = []
    for path in tmp_path.glob("part-*"):
        assert path.read_bytes().startswith(b"row_seq,a,b,c\r\n")
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += python_csv.DictReader(file, strict=True)
    assert_same_records(stdlib_rows, rows)


def test_export_overwrites_previous_output_and_uses_source_column_names(
    spark, tmp_path
):
    export = csv.CsvExport(spark, f"{tmp_path}/export")
    export.replace(make_df(spark, [("old", 1.0, True)], TYPED_SCHEMA))
    export.replace(make_df(spark, [("new", 1e21, None)], TYPED_SCHEMA))
    assert [tuple(row) for row in export.read(TYPED_SCHEMA).collect()] == [
        ("new", 1e21, None)
    ]
    (only_file,) = (tmp_path / "export").rglob("*.csv")
    assert only_file.read_text() == "itemId,price,available\nnew,1.0E21,\n"


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        csv.CsvExport(spark, str(tmp_path)).replace(spark.range(1))


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_read_extract_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path, configure, case_sensitive
):
    configure({"spark.sql.caseSensitive": case_sensitive})
    (tmp_path / "b.csv").write_bytes(
        b'Price,note,itemId\r\n3,x,third\r\nbroken\r\n\r\n4,x,"four\nth"\r\n'
    )
    (tmp_path / "a 1.csv").write_bytes(b"Price,note,itemId\n1,x,first\n2,x,second\n")
    parsed_df = csv.read_extract(spark, str(tmp_path), TYPED_SCHEMA)
    rows = (
        csv.valid_records(parsed_df)
        .orderBy("row_seq")
        .select("itemid", "price", "line_no")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        ("first", 1, 1),
        ("second", 2, 2),
        ("third", 3, 1),
        ("four\nth", 4, 3),
    ]
    assert [
        (row.line_no, row.line_text.strip())
        for row in csv.rejected_records(parsed_df).collect()
    ] == [(2, "broken")]
    assert not {"note", "available"} & set(parsed_df.columns)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_and_record_parsers_agree_on_valid_records(
    spark, tmp_path, configure, spread_out, line_end
):
    corrupt_lines = [
        '"ab"cd,x,y',
        '1,"never closed,3',
        "4,5,6",
        "7,8,9",
        'stray",x,y',
        "a,b",
        '"too\nshort",x',
        'x,y,"open',
    ]
    # The last line of the first record and the first line of the second could be misparsed as a third record.
    ambiguous_records = ['x,y,"\nb,c,"', '"\nx",y,z']
    lines = [
        "1,2,3",
        *corrupt_lines,
        '"sound",2,3',
        *ambiguous_records,
        *(csv_line(row.values()) for row in make_edge_case_rows(600)),
    ]
    (tmp_path / "f.csv").write_bytes(line_end.join(["a,b,c", *lines, ""]).encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )

    parsed_dfs = csv.read_extract(spark, str(tmp_path), TEXT_SCHEMA), parse_lines(
        spark, lines, TEXT_SCHEMA
    )
    from_file, from_records = (
        collect_records(df.orderBy("line_no").drop("row_seq", "file_name"))
        for df in parsed_dfs
    )
    assert from_file == from_records
    assert sum(row["rejected_text"] is not None for row in from_file) == 6


def test_row_numbering_is_independent_of_input_splits(spark, tmp_path, configure):
    (tmp_path / "a.csv").write_text(
        "itemId,price\n" + "".join(f"item,{number}\n" for number in range(1, 501))
    )
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    parsed_df = csv.read_extract(
        spark, str(tmp_path), TYPED_SCHEMA, multiline=False
    ).orderBy("row_seq")
    assert [(row.line_no, row.price) for row in parsed_df.collect()] == [
        (number, number) for number in range(1, 501)
    ]


def test_rejects_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("itemId,price\na,1\n")
    (tmp_path / "b.csv").write_text("price,itemId\n2,b\n")
    with pytest.raises(ValueError, match="different headers"):
        csv.read_extract(spark, str(tmp_path), TYPED_SCHEMA)


def test_only_first_record_of_file_is_parsed_as_header(spark, tmp_path, monkeypatch):
    (tmp_path / "f.csv").write_text('a,b,c\n1,2,3\n4,"5\n6",7\n')
    strict_header_expr = F.when(
        F.col("line_text") == "a,b,c", csv._header_names()
    ).otherwise(F.raise_error("This is no header."))
    monkeypatch.setattr(csv, "_header_names", lambda: strict_header_expr)
    parsed_df = csv.parse_files(
        assemble_records(scan_lines(spark.read, str(tmp_path))), TEXT_SCHEMA
    )
    assert sorted(parsed_df.select(*"abc").collect()) == [
        ("1", "2", "3"),
        ("4", "5\n6", "7"),
    ]
