"""Command-line entry point: ``python -m riskmart.llm QUERY FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from riskmart.llm import queries
from riskmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_queries = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="riskmart.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in available_queries.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "folder",
            help="holds documents, labels, conversations or embeddings, as <name>.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    available_queries[args.query](build_session(), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
