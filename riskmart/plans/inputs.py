"""Input helpers shared by the named queries, all reading from a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators.validation import to_valid_transactions
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import new_folder


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("tx_feed")


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_valid_transactions(read_feed(spark, data_dir))


def branch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a new warehouse branch so that a query can write without modifying its input."""
    return Warehouse(spark, data_dir).branch(new_folder(spark, "warehouse"))
