"""Read and write CSV extracts of raw transactions."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from riskmart.operators.ordering import order_by_value
from riskmart.sources.exports import CSV_DIALECT
from riskmart.sources.schemas import SCHEMAS
from riskmart.sources.workspace import materialize


def write_extract(feed: DataFrame, output_dir: str) -> None:
    """Write feed rows to CSV losslessly, encoding null as an empty field and the empty string as ``""``."""
    feed.write.csv(output_dir, **CSV_DIALECT)


def read_extract(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files whose header matches the feed's columns in order, materializing to parse them only once.

    Rows that are malformed or missing ``seq_no`` are returned with a null step, so validation rejects
    them. Set ``multiline`` if names may contain line breaks. Each file is then read by a single task, so
    such extracts should be split across many files.
    """
    options = CSV_DIALECT | {
        "lineSep": "\n" if multiline else None,
        "multiLine": multiline,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "unreadable",
        # Spark reads an unquoted empty field as nullValue. A random sentinel matches no real value, including "".
        "nullValue": uuid4().hex,
    }
    raw_df = spark.read.csv(path, f"{SCHEMAS['tx_feed']}, unreadable string", **options)
    step = expr("IF(unreadable IS NULL AND seq_no IS NOT NULL, step, NULL)")
    return materialize(raw_df.withColumn("step", step).drop("unreadable"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line_text``, with IDs increasing within each file.

    Large files are read in multiple input splits. Lines are numbered within each split and then offset
    using cumulative split sizes, so no file has to be processed by a single task.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "struct(_metadata.file_path AS file_name, _metadata.file_block_start AS start) AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    split_stats = lines.groupBy("split").agg(
        F.max("place").alias("last_place"), count("*").alias("lines")
    )
    offsets = materialize(
        order_by_value(split_stats, ["split"])
        .running_totals(last_id="lines")
        .selectExpr("split", "last_id - last_place AS shift")
    )
    lines_with_offsets = lines.join(offsets, "split")
    return lines_with_offsets.selectExpr(
        "place + shift AS line_id", "split.file_name", "line_text"
    )
