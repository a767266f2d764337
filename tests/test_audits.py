"""Test audit behavior that the SQL definitions do not cover."""

from offerline.plans.steps import require_fields
from offerline.quality import queries
from offerline.schemas import STAGED
from offerline.sources.dataset import read_table
from offerline.sources.tables import FolderTable
from tests.builders import csv_line, make_message, make_staged_row, write_tables
from tests.compare import assert_same_rows


def test_quarantine_contains_exactly_the_dropped_listings_with_all_columns(
    spark, awkward_data, tmp_path
):
    rejects_df = queries.listing_rejects(spark, awkward_data, quarantine=str(tmp_path))
    quarantined_df = FolderTable(spark, str(tmp_path)).read()
    assert_same_rows(
        quarantined_df.select("row_seq"),
        rejects_df.filter("dropped").select("row_seq").distinct(),
    )
    assert_same_rows(
        quarantined_df.unionByName(require_fields(spark, awkward_data)),
        read_table(spark, awkward_data, "listings"),
    )


def test_reconciliation_normalizes_empty_strings_and_signed_zero_but_detects_swapped_values(
    spark, tmp_path
):
    staged = [
        make_staged_row(1, title="", sales=-0.0),
        make_staged_row(2, title="x", service_desc=None),
    ]
    landed = [
        make_staged_row(1, title=None, sales=0.0),
        make_staged_row(2, title=None, service_desc="x"),
    ]
    records = [
        {
            "file_name": "a.csv",
            "line_no": row["row_seq"],
            "line_text": csv_line(row[name] for name in STAGED.names),
        }
        for row in landed
    ]
    duplicates_df = queries.staging_reconciliation(
        spark, write_tables(tmp_path, staging_rows=staged, landing_csv=records)
    )
    assert sorted(duplicates_df.select("row_seq", "versions").collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_message_is_late_only_when_delay_exceeds_ten_minutes(spark, tmp_path):
    messages = [
        make_message(0, None, 30),
        make_message(1, None, 20),
        make_message(1, None, 20),
        make_message(5, None, 19.99),
        make_message(7, None, 40),
    ]
    (shard,) = queries.topic_offset_audit(
        spark, write_tables(tmp_path, listing_messages=messages)
    ).collect()
    assert (shard.messages, shard.extra_copies, shard.missing_offsets, shard.gaps) == (
        4,
        1,
        4,
        2,
    )
    assert (shard.late_messages, shard.max_delay_seconds) == (1, 600)
