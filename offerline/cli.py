"""Run the listing jobs. Every command is safe to rerun after an interruption, so any scheduler may retry it."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from offerline.operators.cleaning import clean
from offerline.plans.lake import Lake, daily_load, daily_load_via_export
from offerline.plans.publishing import backfill_index, publish
from offerline.plans.staging import StagingArea
from offerline.plans.warehouse import (
    Warehouse,
    extract_listings,
    load_extract,
    parse_extract,
)
from offerline.registry import named_queries
from offerline.scratch import scratch_scope
from offerline.session import build_session
from offerline.sources.commits import CommitLog
from offerline.sources.jdbc import JdbcTable
from offerline.sources.locations import open_database, open_store, open_topic
from offerline.sources.tables import KeyedTable, RangePartitionedTable, Table
from offerline.streaming.feeds import await_feeds
from offerline.streaming.replay import replay_rejects
from offerline.streaming.serving import VIEWS, serve
from offerline.streaming.views import LIVE_VIEWS, open_view

Command = Callable[[SparkSession, argparse.Namespace], None]

STORE_HELP = "a cassandra:// or elasticsearch:// address, or a folder"


def _read_listings(
    spark: SparkSession, args: argparse.Namespace, may_number: bool
) -> DataFrame:
    if args.format == "csv":
        return extract_listings(
            parse_extract(spark, args.listings, may_number=may_number)
        )
    return spark.read.parquet(args.listings)


def _open_jdbc_table(
    spark: SparkSession, url: str | None, table_name: str
) -> Table | None:
    return JdbcTable(spark, open_database(spark, url), table_name) if url else None


def _load_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a CSV extract, export it, merge the four dimension tables and overwrite the sales fact table."""
    if args.warehouse.startswith("jdbc:"):
        warehouse = Warehouse.in_database(spark, open_database(spark, args.warehouse))
    else:
        warehouse = Warehouse.in_folder(spark, args.warehouse)
    load_extract(
        spark,
        args.extract,
        warehouse,
        args.export,
        args.quarantine,
        multiline=not args.single_line,
    )


def _daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage unprocessed listings, import both staging targets into the lake and export the lake."""
    staging = StagingArea.in_folder(
        spark,
        f"{args.root}/staging",
        _open_jdbc_table(spark, args.staging_url, args.staging_table),
    )
    target = _open_jdbc_table(
        spark, args.target_url, args.target_table
    ) or RangePartitionedTable(spark, f"{args.root}/warehouse")
    lake = Lake.in_folder(spark, f"{args.root}/lake")
    listings_df = _read_listings(spark, args, may_number=False)
    load_time = args.load_time or datetime.now(UTC)
    if args.export:
        daily_load_via_export(
            listings_df, args.export, staging, lake, target, load_time, args.max_rows
        )
    else:
        daily_load(clean(listings_df), staging, lake, target, load_time, args.max_rows)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each listing to the topic as a JSON message."""
    publish(
        _read_listings(spark, args, may_number=True),
        open_topic(spark, args.topic),
        args.namespace,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the search index from stored listings, using the same rules as the streaming job."""
    # Row numbers restart in every extract, so ids are unique only if each extract has its own namespace.
    listings_df = _read_listings(spark, args, may_number=bool(args.namespace))
    backfill_index(listings_df, open_store(spark, args.search), args.namespace)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the wide-row table, the search index and any other stores."""
    stores = {
        kind: open_store(spark, address)
        for kind in VIEWS
        if (address := getattr(args, kind))
    }
    if not stores:
        raise SystemExit("Name at least one store, such as --wide or --search.")
    serve(
        open_topic(spark, args.topic),
        stores,
        args.progress,
        args.interval,
        args.namespace,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalise the price and sales formats of rejected messages, and serve those that then pass validation."""
    replay_rejects(
        KeyedTable(spark, args.rejects, ["id"]),
        open_store(spark, args.wide),
        open_store(spark, args.search),
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one live view up to date from the topic."""
    view = open_view(spark, args.view, args.store, args.data)
    await_feeds([view.start(open_topic(spark, args.topic), args.interval)])


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job, audit, report or model on a folder of tables."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list_queries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every query with its description."""
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__}")


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the subfolders of a table that new readers no longer need."""
    for path in CommitLog(spark, args.table).superseded():
        print(path)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="offerline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    listings_parser, topic_parser, interval_parser, namespace_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    listings_parser.add_argument("--listings", required=True, help="raw listings")
    listings_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="their file format",
    )
    topic_parser.add_argument(
        "--topic", required=True, help="kafka://<servers>/<name>, or a folder"
    )
    interval_parser.add_argument(
        "--interval",
        type=_parse_seconds,
        help="seconds between batches; without it, catch up and end",
    )
    namespace_parser.add_argument(
        "--namespace",
        default="",
        help="sets the ids of this source apart from those of others",
    )

    command = add_command("load-warehouse", _load_warehouse)
    command.add_argument(
        "--extract", required=True, help="CSV files, or a .parquet table of CSV records"
    )
    command.add_argument(
        "--warehouse", required=True, help="a jdbc: address, or a folder"
    )
    command.add_argument("--export", required=True, help="folder for the cleaned CSV")
    command.add_argument(
        "--quarantine", required=True, help="folder for malformed records"
    )
    command.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, so files may be split",
    )

    command = add_command("daily-load", _daily_load, listings_parser)
    command.add_argument(
        "--root",
        required=True,
        help="folder for the staging area, the lake and their progress",
    )
    command.add_argument(
        "--export",
        help="folder for the cleaned CSV, from which the rows are then staged",
    )
    command.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="UTC unless it has a zone; now by default",
    )
    command.add_argument(
        "--max-rows",
        type=int,
        help="stage at most this many and leave the rest to later runs",
    )
    command.add_argument(
        "--staging-url",
        help="jdbc: address of the staging table; under --root by default",
    )
    command.add_argument("--staging-table", default="staged_listings")
    command.add_argument(
        "--target-url",
        help="jdbc: address of the warehouse table; under --root by default",
    )
    command.add_argument("--target-table", default="listings")

    add_command("publish", _publish, listings_parser, topic_parser, namespace_parser)

    command = add_command("backfill", _backfill, listings_parser, namespace_parser)
    command.add_argument(
        "--search", required=True, help="elasticsearch://<nodes>/<index>, or a folder"
    )

    command = add_command(
        "serve", _serve, topic_parser, interval_parser, namespace_parser
    )
    command.add_argument(
        "--progress", required=True, help="folder in which each feed saves its progress"
    )
    for kind in VIEWS:
        command.add_argument(f"--{kind}", metavar="STORE", help=STORE_HELP)

    command = add_command("replay", _replay)
    command.add_argument(
        "--rejects",
        required=True,
        help="the folder in which the serving job keeps them",
    )
    for kind in ("wide", "search"):
        command.add_argument(
            f"--{kind}", required=True, metavar="STORE", help=STORE_HELP
        )

    command = add_command("follow", _follow, topic_parser, interval_parser)
    command.add_argument("view", choices=LIVE_VIEWS)
    command.add_argument(
        "--store", required=True, help="folder for the view and its progress"
    )
    command.add_argument(
        "--data",
        help="folder of tables with the history to start from or to compare with",
    )

    command = add_command("query", _run_query)
    command.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="see the command list",
    )
    command.add_argument(
        "--data",
        required=True,
        help="folder with the input tables, each as <name>.parquet",
    )
    command.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )

    add_command("list", _list_queries)
    add_command("superseded", _list_superseded).add_argument(
        "table", help="the table's folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    with scratch_scope():
        args.run(build_session(), args)
