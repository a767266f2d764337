"""End-to-end tests for each CLI workflow."""

import pytest

from offerline.cli import main
from offerline.plans.warehouse import Warehouse
from offerline.registry import named_queries
from offerline.schemas import LISTING
from offerline.sources.tables import KeyedTable, RangePartitionedTable
from offerline.streaming.views import open_view
from tests.builders import csv_line, make_listing, write_tables


@pytest.fixture
def listings(tmp_path):
    rows = [
        make_listing(1),
        make_listing(2, itemid="other"),
        make_listing(3, sku_price=None),
    ]
    return f"--listings={write_tables(tmp_path, listings=rows)}/listings.parquet"


def test_superseded_lists_old_version_after_warehouse_reload(
    spark, awkward_data, tmp_path, capsys
):
    output_args = [
        f"--{name}={tmp_path}/{name}" for name in ("warehouse", "export", "quarantine")
    ]
    for _ in range(2):
        main(
            [
                "load-warehouse",
                f"--extract={awkward_data}/listing_csv.parquet",
                *output_args,
            ]
        )
    assert not Warehouse.in_folder(spark, f"{tmp_path}/warehouse").sales().isEmpty()

    main(["superseded", f"{tmp_path}/warehouse/fact"])
    (line,) = capsys.readouterr().out.splitlines()
    assert line.startswith(f"{tmp_path}/warehouse/fact/0000000001.")


def test_daily_load(spark, listings, tmp_path):
    main(
        [
            "daily-load",
            listings,
            f"--root={tmp_path}/daily",
            "--load-time=2025-04-28T22:00:00",
        ]
    )
    assert (
        RangePartitionedTable(spark, f"{tmp_path}/daily/warehouse").read().count() == 2
    )


def make_csv_extract_args(tmp_path, *leading_columns):
    """Write two daily CSV extracts of the same 100 items and yield the CLI arguments for each."""
    columns = [*leading_columns, *LISTING.names]
    for day in range(2):
        rows = (
            make_listing(100 * day + item, itemid=str(item), sales=str(day))
            for item in range(100)
        )
        path = tmp_path / f"day{day}.csv"
        path.write_text(
            "\n".join(
                map(
                    csv_line,
                    [columns, *([row[name] for name in columns] for row in rows)],
                )
            )
        )
        yield [f"--listings={path}", "--format=csv"]


def test_csv_extracts_with_row_seq_are_fully_staged(spark, tmp_path):
    for extract_args in make_csv_extract_args(tmp_path, "row_seq"):
        main(
            [
                "daily-load",
                *extract_args,
                f"--root={tmp_path}/daily",
                f"--export={tmp_path}/export",
            ]
        )
    assert (
        RangePartitionedTable(spark, f"{tmp_path}/daily/warehouse").read().count()
        == 200
    )


def test_csv_extracts_without_row_seq_are_fully_served_or_rejected(spark, tmp_path):
    topic_arg = f"--topic={tmp_path}/topic"
    search_arg = f"--search={tmp_path}/search"
    first_args, second_args = make_csv_extract_args(tmp_path)
    for command in (
        ["daily-load", f"--root={tmp_path}/daily"],
        ["backfill", search_arg],
    ):
        with pytest.raises(ValueError, match="need a column row_seq"):
            main([*command, *first_args])
    for extract_args in (first_args, second_args, first_args):
        main(["publish", *extract_args, topic_arg])
    main(["serve", topic_arg, search_arg, f"--progress={tmp_path}/progress"])
    assert KeyedTable(spark, f"{tmp_path}/search", ["id"]).read().count() == 200


def test_publish_serve_replay_and_backfill(spark, listings, tmp_path):
    topic_arg = f"--topic={tmp_path}/topic"
    search_arg = f"--search={tmp_path}/search"
    main(["publish", listings, topic_arg])
    main(
        [
            "serve",
            topic_arg,
            search_arg,
            f"--rejects={tmp_path}/rejects",
            f"--progress={tmp_path}/progress",
        ]
    )
    main(
        [
            "replay",
            search_arg,
            f"--rejects={tmp_path}/rejects",
            f"--wide={tmp_path}/wide",
        ]
    )
    main(["backfill", listings, search_arg])
    assert [
        KeyedTable(spark, f"{tmp_path}/{name}", ["id"]).read().count()
        for name in ("search", "rejects")
    ] == [4, 1]


@pytest.mark.parametrize(
    "view", ["catalog", "history-comparison", "tier-windows", "warehouse"]
)
def test_follow(spark, awkward_data, tmp_path, view):
    main(
        [
            "follow",
            view,
            f"--topic={awkward_data}/listing_messages.parquet",
            f"--store={tmp_path}",
            f"--data={awkward_data}",
        ]
    )
    assert not open_view(spark, view, str(tmp_path), awkward_data).read().isEmpty()


def test_query(spark, awkward_data, tmp_path):
    main(
        [
            "query",
            "listing_profile",
            f"--data={awkward_data}",
            f"--output={tmp_path}/profile",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 32


def test_every_query_is_listed_with_a_description(spark, capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
