"""CSV report exports for spreadsheets, with a header row, all values double-quoted, and nulls written as empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Embedded quotes are escaped by doubling. Whitespace and line breaks in strings are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    report: DataFrame, export_dir: str, sort_columns: Sequence[Column | str]
) -> None:
    """Write a report to a new directory, sorted by ``sort_columns`` across part files in filename order."""
    report.orderBy(*sort_columns).write.csv(export_dir, quoteAll=True, **CSV_DIALECT)


def export_each(
    reports: DataFrame, export_dir: str, name_column: str, sort_columns: Sequence[str]
) -> None:
    """Write aggregated reports partitioned by ``name_column``, with one sorted file per report."""
    sorted_df = reports.repartition(name_column).sortWithinPartitions(
        name_column, *sort_columns
    )
    sorted_df.write.partitionBy(name_column).csv(
        export_dir, quoteAll=True, **CSV_DIALECT
    )


def read_export(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing on any value that does not match the schema."""
    return spark.read.csv(
        export_dir, schema, multiLine=True, mode="FAILFAST", **CSV_DIALECT
    )
