"""Test WARC archives by round trip and by decoding the raw bytes without the library. The pages are synthetic."""

import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from offerline.llm.__main__ import main
from offerline.llm.queries import archived_pages
from offerline.llm.statements import ARCHIVED_PAGES
from offerline.llm.warc import read_archives, resolve_revisits, write_archives
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_records, collect_records
from tests.llm.corpus import generate_prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_archived_pages_matches_sql_on_sample_data(spark, sample_data):
    assert_matches_sql(archived_pages(spark, sample_data), sample_data, ARCHIVED_PAGES)


def test_cli_retains_archives(spark, sample_data, tmp_path):
    main(
        [
            "archived_pages",
            f"--data={sample_data}",
            f"--output={tmp_path}/result",
            f"--folder={tmp_path}/archives",
        ]
    )
    assert (
        read_archives(spark, f"{tmp_path}/archives").count()
        == spark.read.parquet(f"{tmp_path}/result").count()
        > 0
    )


def test_round_trip_preserves_edge_case_and_duplicate_pages(
    spark, tmp_path, spread_out
):
    at_threshold = "é" * 500
    below_threshold = "é" * 499 + "x"
    long_html = generate_prose(1, 300_000)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    # Each case is (page ID, URL, HTML, expected stored URL, expected revisit target).
    cases = [
        *(
            (
                page_id,
                f"http://a.example/{page_id}",
                at_threshold,
                f"http://a.example/{page_id}",
                99,
            )
            for page_id in range(60)
        ),
        *[(99, None, at_threshold, "about:blank", None)] * 2,
        (None, "", at_threshold, "about:blank", 99),
        *(
            (page_id, "http://b.example", below_threshold, "http://b.example", None)
            for page_id in (100, 101)
        ),
        (
            102,
            "http://c.example/é b\r\nWARC-Type: x",
            None,
            "http://c.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
            None,
        ),
        *(
            (page_id, "u", html, "u", None)
            for page_id, html in enumerate(["", fake_header, long_html], 103)
        ),
    ]
    pages_df = make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    archive_dir = f"{tmp_path}/odd [name] é"
    write_archives(with_clashing_columns(pages_df), archive_dir)

    actual_df = resolve_revisits(read_archives(spark, archive_dir), "payload").select(
        "page_id", "url", "payload", "refers_to"
    )
    expected = [
        {
            "page_id": page_id,
            "url": url,
            "payload": (html or "").encode(),
            "refers_to": original_id,
        }
        for page_id, _, html, url, original_id in cases
    ]
    assert_same_records(collect_records(actual_df), expected)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), str(tmp_path), ARCHIVED_PAGES
    )


def test_records_are_single_frames_compressed_with_embedded_dictionary(
    spark, sample_data, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_data}/pages.parquet").coalesce(1)
    index = write_archives(pages_df, str(tmp_path)).collect()
    html_by_id = dict(pages_df.select("page_id", "html").collect())
    (archive,) = tmp_path.iterdir()
    content = archive.read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + dict_size]))
    )

    size_without_dict = 0
    for entry in index:
        record = decompressor.decompress(
            content[entry.offset : entry.offset + entry.length], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(html_by_id[entry.page_id].encode() + b"\r\n\r\n")
        size_without_dict += len(zstandard.compress(record))
    assert len(index) == len(html_by_id)
    assert len(content) < 0.85 * size_without_dict

    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))
    Path(archive).write_bytes(content[:-9])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()


@pytest.mark.parametrize("rows", [[], [(1, "http://a.example", "<p>")]])
def test_archives_without_dictionary_when_too_few_pages(spark, tmp_path, rows):
    assert write_archives(
        make_df(spark, rows, PAGE_SCHEMA), str(tmp_path)
    ).count() == len(rows)
    assert [row.payload for row in read_archives(spark, str(tmp_path)).collect()] == [
        b"<p>"
    ] * len(rows)
