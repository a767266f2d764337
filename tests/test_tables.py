"""Tests for the storage layer: file and database tables, cursors and scratch directories."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offerline.parallel import run_in_parallel
from offerline.scratch import materialize, create_scratch_folder, scratch_scope
from offerline.sources.cursors import CursorStore
from offerline.sources.files import Folder, Journal
from offerline.sources.tables import FolderTable, KeyedTable, AppendOnlyTable
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan

ROW_SCHEMA = "row_seq bigint, item string, title string, available boolean"
SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path)).read()


def test_small_upserts_do_not_list_commit_history_or_rewrite_large_table(
    spark, tmp_path, monkeypatch
):
    def make_batch(start, end, value):
        return spark.range(start, end, numPartitions=1).select(
            "id", F.md5(F.concat("id", F.lit(value))).alias("text")
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    listed_patterns = []
    original_find = Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: listed_patterns.append(pattern)
        or original_find(folder, pattern),
    )
    table.upsert(make_batch(0, 5000, "first"))
    table.remove(make_batch(10, 5000, "any").filter("id < 12"))
    for key in range(6):
        table.upsert(make_batch(key, key + 1, "second"))
    assert (table.commits.live()[0].number, len(table.commits.live()) <= 4) == (1, True)
    assert_same_rows(
        table.read(),
        make_batch(0, 6, "second").union(
            make_batch(6, 5000, "first").filter("id NOT IN (10, 11)")
        ),
    )
    assert not any("*" in pattern.split("/")[0] for pattern in listed_patterns)

    for value in ("third", "fourth", "fifth"):
        table.upsert(make_batch(0, 5000, value))
    assert table.commits.live()[0].number > 1


def test_journal_finds_latest_entry_in_few_probes_and_rejects_conflicting_write(
    spark, tmp_path, monkeypatch
):
    for number in range(1, 10_001):
        (tmp_path / f"{number:010d}.json").write_text(str(-number))
    probes, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: probes.append(name) or original_exists(folder, name),
    )
    assert Journal(spark, str(tmp_path)).latest() == (10_000, -10_000)
    assert len(probes) < 30
    with pytest.raises(OSError, match="another writer"):
        Journal(spark, str(tmp_path)).append(10_000, 0)


def test_append_only_table_compaction_preserves_all_rows(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), ["id"], time="at", compact_after=2)
    for day in range(5):
        table.append(
            spark.range(day, day + 2).selectExpr(
                "id", "timestamp_seconds(id * 86400) AS at"
            )
        )
    assert len(table.commits.live()) <= 3
    assert sorted(row.id for row in table.read(date(1970, 1, 2)).collect()) == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
    ]


def test_cursors_initialize_from_load_marks_and_return_last_saved_value(
    spark, tmp_path
):
    cursors = CursorStore(
        spark, str(tmp_path), make_df(spark, [("marked", 7)], "load_marks")
    )
    assert (cursors.get("marked"), cursors.get("other")) == (7, None)
    for row_seq in (100, 9, -3, 0):
        cursors.save("marked", row_seq)
        assert (cursors.get("marked"), cursors.get("other")) == (row_seq, None)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        (inner_dir,) = run_in_parallel(
            spark, lambda: Path(create_scratch_folder(spark))
        )
        assert materialize(spark.range(3)).count() == 3
        assert inner_dir.is_dir()
    assert outer_dir.is_dir()
    assert not inner_dir.exists()


def test_scratch_folder_requires_shared_directory_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(10).count())
        )
    assert results == [10]


def test_cursor_store_reads_legacy_filename_format(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    for name in ("0000000001_90", "0000000002_308"):
        (tmp_path / "daily" / name).touch()
    cursors = CursorStore(spark, str(tmp_path))
    assert cursors.get("daily") == 308
    cursors.save("daily", 400)
    assert cursors.get("daily") == 400


@pytest.mark.parametrize("version", [[], ["value"]])
def test_keyed_table_full_scan_avoids_shuffle_for_keys_written_once(
    spark, tmp_path, spread_out, version
):
    table = KeyedTable(spark, str(tmp_path), ["id"], version)
    schema = "id string, value bigint"
    for rows in ([("a", 5), (None, 5)], [("b", 5)], [("c", 5), ("d", 5)]):
        table.upsert(make_df(spark, rows, schema))
    assert "Exchange" not in get_physical_plan(table.read(whole=True))
    assert_same_rows(table.read(whole=True), table.read())

    table.upsert(make_df(spark, [(None, 6), ("b", 4)], schema))
    table.remove(make_df(spark, [("c", 5), ("absent", 5)], schema))
    expected_df = make_df(
        spark, [("a", 5), (None, 6), ("b", 5 if version else 4), ("d", 5)], schema
    )
    assert_same_rows(table.read(whole=True), expected_df)
    table.compact()
    assert_same_rows(table.read(), expected_df)
