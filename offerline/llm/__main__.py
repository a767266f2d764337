"""Run one training-data operator on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from offerline.llm import queries
from offerline.scratch import scratch_scope
from offerline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="offerline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--data",
                required=True,
                help="folder with the input tables, each as <name>.parquet",
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            if query is queries.archived_pages:
                command.add_argument(
                    "--folder", required=True, help="folder for the archives"
                )
            command.set_defaults(query=query)

    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    with scratch_scope():
        query(build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
