"""Shared helpers for CLI commands."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict, fields

from pyspark.sql import Column, DataFrame, SparkSession

from riskmart.sources.exports import export_csv

MAX_DISPLAY_ROWS = 200


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *arg_names: str
) -> ArgumentParser:
    """Register a subcommand and its positional arguments, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for arg_name in arg_names:
        parser.add_argument(arg_name)
    return parser


def add_settings_arguments(parser: ArgumentParser, defaults) -> None:
    """Add an option for each field of a settings dataclass."""
    for name, default in asdict(defaults).items():
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def parse_settings(options: Namespace, settings_cls: type):
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def add_export_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export", metavar="FOLDER", help="write all rows as CSV to this new folder"
    )


def show_or_export(
    df: DataFrame, options: Namespace, *sort_columns: Column | str
) -> None:
    """Print or export a DataFrame, sorted by its first two columns by default."""
    sort_columns = sort_columns or df.columns[:2]
    if options.export:
        export_csv(df, options.export, sort_columns)
    else:
        show(df.orderBy(*sort_columns))


def print_json(value: object) -> None:
    print(json.dumps(value, indent=2))
