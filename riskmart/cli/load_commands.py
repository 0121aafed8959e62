"""Commands for initialising a warehouse and loading data."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from riskmart.cli.common import add_command, print_json, show
from riskmart.jobs import imports, startup
from riskmart.jobs.retraining import merge_and_retrain
from riskmart.operators import uploads
from riskmart.sources.extracts import read_extract, read_lines
from riskmart.sources.schemas import SCHEMAS
from riskmart.sources.warehouse import Warehouse

_INPUT_FORMATS = {
    "csv": "CSV with the feed's columns in order",
    "multiline-csv": "the same, with line breaks in names",
    "upload": "CSV files with upload headers, in file and line order",
    "parquet": "Parquet with the feed's columns",
}


def register(subparsers) -> None:
    add_command(subparsers, "start", _init_warehouse, "warehouse").add_argument(
        "--from",
        dest="stored",
        help="begin from this folder's tables, without copying or changing them",
    )
    add_command(subparsers, "import-csv", _import_csv, "source", "warehouse")
    bulk_parser = add_command(
        subparsers, "bulk-load", _bulk_load, "source", "warehouse"
    )
    merge_parser = add_command(subparsers, "merge", _merge, "source", "warehouse")
    merge_parser.add_argument(
        "--retrain",
        action="store_true",
        help="then train, and compare the old and new tree",
    )
    append_parser = add_command(subparsers, "append", _append, "source", "warehouse")
    append_parser.add_argument(
        "--batch-id", help="a batch id is loaded only once; by default the source path"
    )
    for parser in (bulk_parser, merge_parser, append_parser):
        layout_help = "; ".join(
            f"{name}: {description}" for name, description in _INPUT_FORMATS.items()
        )
        parser.add_argument(
            "--layout", choices=_INPUT_FORMATS, default="csv", help=layout_help
        )
    add_command(subparsers, "summarise", _build_summary, "warehouse")
    add_command(subparsers, "compact", _compact, "warehouse")


def _read_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.layout == "parquet":
        return spark.read.schema(SCHEMAS["tx_feed"]).parquet(options.source)
    if options.layout == "upload":
        return uploads.as_feed(read_lines(spark, options.source))
    return read_extract(
        spark, options.source, multiline=options.layout == "multiline-csv"
    )


def _init_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Create missing warehouse tables and repair the time dimension."""
    if options.stored:
        warehouse = Warehouse(spark, options.stored).branch(options.warehouse)
    else:
        warehouse = Warehouse(spark, options.warehouse)
    show(startup.start_up(warehouse).orderBy("table_name"))


def _import_csv(spark: SparkSession, options: Namespace) -> None:
    """Validate, score, load and log uploaded CSV files, importing each file only once."""
    lines_df = read_lines(spark, options.source)
    summary_df = imports.import_uploads(Warehouse(spark, options.warehouse), lines_df)
    show(summary_df.orderBy("file_name"))


def _bulk_load(spark: SparkSession, options: Namespace) -> None:
    """Build a warehouse from scratch using a single extract."""
    print_json(
        imports.bulk_load(
            Warehouse(spark, options.warehouse), _read_feed(spark, options)
        )._asdict()
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge an extract, inserting only transactions with a new signature."""
    merge_args = (
        Warehouse(spark, options.warehouse),
        _read_feed(spark, options),
        options.source,
    )
    result = (
        merge_and_retrain(*merge_args)
        if options.retrain
        else imports.merge_extract(*merge_args)[1]
    )
    print_json(result._asdict())


def _append(spark: SparkSession, options: Namespace) -> None:
    """Score and append all valid transactions from an extract, without deduplicating."""
    warehouse = Warehouse(spark, options.warehouse)
    facts_df = imports.append_batch(
        warehouse, _read_feed(spark, options), options.batch_id or options.source
    )
    print_json({"loaded_rows": facts_df.count()})


def _build_summary(spark: SparkSession, options: Namespace) -> None:
    """Pre-aggregate the fact table so that OLAP reports avoid scanning it."""
    startup.build_summary(Warehouse(spark, options.warehouse))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left by incremental loads."""
    print_json(startup.compact(Warehouse(spark, options.warehouse)))
