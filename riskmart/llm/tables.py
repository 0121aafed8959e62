"""Read tables from a corpus directory and train a classifier chain on its labels."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.llm.toxicity import ToxicityChain, train_chain


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_on_labels(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain on the ``documents`` and ``labels`` tables to predict low quality, then toxicity."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS low_quality", "toxic"
    )
    return train_chain(
        read_table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )
