"""Test staging, lake imports and the export across repeated runs and failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from offerline.operators import merging
from offerline.operators.cleaning import clean
from offerline.plans.lake import (
    TABLE_IMPORT_JOB,
    Lake,
    cast_to_lake_schema,
    daily_load,
    export_lake,
    import_files,
)
from offerline.plans.staging import STAGING_JOB, StagingArea, stage_new_rows
from offerline.schemas import CSV_RECORD, STAGED
from offerline.sources.landing import LandedRecords
from offerline.sources.tables import RangePartitionedTable
from tests.builders import (
    START,
    csv_line,
    append_stream_file,
    make_df,
    make_listing,
    make_staged_row,
)
from tests.compare import assert_same_rows, collect_records
from tests.conditions import plans_written

TITLE = ' a "title",\r\nover two lines '


def make_cleaned_listings(spark, num_rows):
    return clean(
        make_df(
            spark,
            [make_listing(row_seq, title=TITLE) for row_seq in range(num_rows)],
            "listings",
        )
    )


@pytest.fixture
def area(spark, tmp_path):
    return StagingArea.in_folder(spark, str(tmp_path / "staging"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.in_folder(spark, str(tmp_path / "lake"))


@pytest.fixture
def target(spark, tmp_path):
    return RangePartitionedTable(spark, str(tmp_path / "warehouse"), range_rows=10)


def collect_exported_rows(target):
    rows = collect_records(target.read().orderBy("row_seq"))
    assert {row["title"] for row in rows} == {TITLE}
    return [
        (row["row_seq"], row["staged_in"], row["current_datetime"].day - START.day)
        for row in rows
    ]


def test_stages_each_row_once(spark, area):
    assert stage_new_rows(make_cleaned_listings(spark, 6), area, START) == 5
    assert (
        stage_new_rows(make_cleaned_listings(spark, 6), area, START + timedelta(days=1))
        is None
    )
    assert area.cursors.get(STAGING_JOB) == 5
    staged = area.read().orderBy("row_seq").collect()
    assert [row.staged_in for row in staged] == ["csv", "csv", "db", "db", "csv", "csv"]
    assert [path.name for path in Path(area.landing.folder.path).iterdir()] == [
        "data_csv_2025-04-21 00-00-00"
    ]


def test_stages_backlog_in_batches(spark, area):
    cursors = [
        stage_new_rows(
            make_cleaned_listings(spark, 7),
            area,
            START + timedelta(days=day),
            max_rows=3,
        )
        for day in range(4)
    ]
    assert cursors == [2, 5, 6, None]
    assert sorted(row.row_seq for row in area.read().collect()) == list(range(7))


@pytest.mark.parametrize(
    ("owner", "step", "staged_again", "extra_copies"),
    [
        ("area.table", "append", True, 2),
        ("area.cursors", "save", True, 4),
        ("lake.quarantine", "append_once", False, 0),
        ("lake.cursors", "save", False, 0),
        ("target", "merge", False, 0),
    ],
)
def test_recovers_from_failure_at_any_step_without_data_loss_or_duplicates(
    spark, area, lake, target, monkeypatch, owner, step, staged_again, extra_copies
):
    def fail(*_):
        raise ConnectionError("stopped")

    components = {
        "area.table": area.table,
        "area.cursors": area.cursors,
        "lake.quarantine": lake.quarantine,
        "lake.cursors": lake.cursors,
        "target": target,
    }
    daily_load(make_cleaned_listings(spark, 4), area, lake, target, START)
    initial_rows = collect_exported_rows(target)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(components[owner], step, fail)
        daily_load(
            make_cleaned_listings(spark, 8),
            area,
            lake,
            target,
            START + timedelta(days=1),
        )
    assert collect_exported_rows(target) == initial_rows

    daily_load(
        make_cleaned_listings(spark, 8), area, lake, target, START + timedelta(days=2)
    )
    day = 2 if staged_again else 1
    assert collect_exported_rows(target) == [
        *initial_rows,
        (4, "csv", day),
        (5, "csv", day),
        (6, "db", day),
        (7, "db", day),
    ]
    assert (
        lake.from_files.read().count() + lake.from_table.read().count()
        == 8 + extra_copies
    )
    assert lake.cursors.get(TABLE_IMPORT_JOB) == 7


def test_imports_landed_records_once_and_quarantines_invalid_ones(
    spark, tmp_path, lake
):
    def make_line(**overrides):
        return csv_line(
            {**make_staged_row(1), **overrides}[name] for name in STAGED.names
        )

    landing = LandedRecords(spark, str(tmp_path / "records"))
    invalid_lines = [
        make_line(row_seq="1.0"),
        make_line(current_datetime="yesterday"),
        "short",
    ]
    for name, lines in {
        "a.csv": [make_line(), "", *invalid_lines],
        "b.csv": [make_line(sales="many")],
    }.items():
        records = [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(["header", *lines])
        ]
        append_stream_file(tmp_path / "records", records, CSV_RECORD)
        import_files(landing, lake)
    import_files(landing, lake)

    assert sorted(lake.from_files.read().select("file_name", "sales").collect()) == [
        ("a.csv", 1),
        ("b.csv", None),
    ]
    assert [
        row.line_text for row in lake.quarantine.read().orderBy("line_no").collect()
    ] == invalid_lines


def test_external_files_are_imported_or_quarantined_without_blocking(area, lake):
    header = csv_line(STAGED.names)
    valid_line, invalid_line = (
        csv_line(make_staged_row(seq)[name] for name in STAGED.names)
        for seq in (1, "x")
    )
    files = {
        "a": f"{header}\n{invalid_line}\n{valid_line}",
        "b": f"other,header\n{valid_line}\n",
    }
    files["c"] = f"\ufeff{header.upper()}\r\n{valid_line}\r\n"
    area.landing.folder.create()
    for name, content in files.items():
        Path(area.landing.folder.child(f"data_csv_{name}")).write_bytes(
            content.encode()
        )
    import_files(area.landing, lake)

    def collect_with_source(table, column):
        return sorted(
            (row.file_name[-1], row.line_no, row[column])
            for row in table.read().collect()
        )

    assert collect_with_source(lake.from_files, "row_seq") == [("a", 2, 1), ("c", 1, 1)]
    assert collect_with_source(lake.quarantine, "line_text") == [
        ("a", 1, invalid_line),
        ("b", 0, "other,header"),
        ("b", 1, valid_line),
    ]


def test_incremental_export_rewrites_only_affected_partitions(
    spark, tmp_path, lake, target
):
    def append_and_export(day, row_seqs):
        lake.from_table.append(
            cast_to_lake_schema(
                make_df(
                    spark,
                    [make_staged_row(seq, day) for seq in row_seqs],
                    "staging_rows",
                )
            )
        )
        export_lake(lake, target)
        return target.commits.live()[-1].parts

    assert len(append_and_export(1, range(50))) == 5
    assert append_and_export(2, [12, 50, 2**40]) == [
        "by_range=1",
        f"by_range={2**40 // 10}",
        "by_range=5",
    ]
    assert append_and_export(0, [33]) == ["by_range=3"]
    export_lake(lake, target)
    assert len(target.commits.live()) == 3

    export_lake(
        lake, full_export := RangePartitionedTable(spark, str(tmp_path / "afresh"))
    )
    assert_same_rows(target.read(), full_export.read())


def import_copies(spark, lake, row_seqs, title):
    day = lake.from_table.commits.next_number()
    rows = [make_staged_row(row_seq, day, title=title) for row_seq in row_seqs]
    lake.from_table.append(cast_to_lake_schema(make_df(spark, rows, "staging_rows")))


def test_export_skips_window_ranking_for_unique_rows(spark, lake, target, spread_out):
    with plans_written() as plans:
        for row_seqs in (range(6), range(6, 12)):
            import_copies(spark, lake, row_seqs, "once")
            export_lake(lake, target)
    assert not any("Window" in plan for plan in plans)
    assert sorted(row.row_seq for row in target.read().collect()) == list(range(12))


@pytest.mark.parametrize("listed", [1, 2])
def test_export_keeps_latest_duplicate_regardless_of_key_list_limit(
    spark, lake, target, spread_out, monkeypatch, listed
):
    monkeypatch.setattr(merging, "_MAX_LISTED_KEYS", listed)
    for row_seqs, title in ((range(4), "old"), (range(2, 5), "new")):
        import_copies(spark, lake, row_seqs, title)
        export_lake(lake, target)
    assert [row.title for row in target.read().orderBy("row_seq").collect()] == [
        "old",
        "old",
        "new",
        "new",
        "new",
    ]
