"""Command-line interface: ``python -m riskmart COMMAND``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from riskmart.cli import (
    lead_commands,
    load_commands,
    model_commands,
    report_commands,
    stream_commands,
)
from riskmart.domain import InsufficientDataError
from riskmart.session import build_session
from riskmart.sources.warehouse import WriteConflictError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskmart", description="A transaction-risk warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (
        load_commands,
        model_commands,
        report_commands,
        lead_commands,
        stream_commands,
    ):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on invalid settings, invalid or missing data, or a write conflict."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="riskmart: %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    try:
        spark_conf = dict(entry.split("=", 1) for entry in options.conf)
        options.run(build_session(options.master, spark_conf), options)
    except (
        ValueError,
        FileNotFoundError,
        InsufficientDataError,
        WriteConflictError,
    ) as error:
        print(f"riskmart: {error}", file=sys.stderr)
        return 1
    return 0
