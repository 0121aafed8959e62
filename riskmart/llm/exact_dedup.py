"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Each input partition becomes a sorted run of SHA-256 digests. Runs are merged in a binomial tree: each round zeroes
one more trailing digit of the run number, in base ``fan_in``, and merges the runs that then share a number. Every
merge is partitioned by digest across all tasks, so even the root runs in parallel, and a text with a billion
duplicates contributes at most ``fan_in`` entries to a merge.

Texts are never shuffled. To guard against hash collisions, entries with equal digests are merged only if their byte
length and an independent second hash (``witness``) also match. Each level keeps only the preferred ID per group.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from riskmart.llm.joins import join_annotations, skew_join_by_counts
from riskmart.llm.storage import store

_TEXT_KEY = ["digest", "n_bytes", "witness"]

Keep = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared without truncation or normalisation, and null is treated as an empty string. Exactly one row
    is kept per distinct text: the one with the smallest or largest ``doc_id``. Null IDs rank last, and only one of
    several identical rows is kept. Other columns are ignored. Empty input produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge at least two runs at a time"
        )
    runs = store(_build_sorted_runs(docs))
    doc_id = col("doc_id")
    rank = doc_id if keep == "smallest" else bitwise_not(doc_id)
    sort_key = struct(
        doc_id.isNull().alias("unnamed"), rank.alias("rank"), "row_no", "doc_id"
    )
    entries = runs.select(
        "run", *_TEXT_KEY, sort_key.alias("keeper"), lit(1).alias("group_size")
    )

    last_run = runs.agg(F.max("run")).first()[0] or 0
    duplicate_groups = store(
        _merge_sorted_runs(entries, last_run, fan_in)
        .filter("group_size > 1")
        .drop("run")
    )
    is_unique = col("keeper").isNull()
    return skew_join_by_counts(
        runs, duplicate_groups, _TEXT_KEY, size="group_size", spread_by="row_no"
    ).select(
        "doc_id",
        when(is_unique, doc_id).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.row_no") == col("row_no"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns.

    Rows with a null ID are deduplicated only against each other.
    """
    keep_flags = (
        find_exact_duplicates(docs, keep)
        .groupBy("doc_id", "text_sha256")
        .agg(F.max("kept").alias("kept"))
    )
    return (
        join_annotations(docs, keep_flags, text_sha256=_sha256(_text()))
        .filter("kept IS NOT false")
        .dropDuplicates(["doc_id", "text_sha256"])
        .select("doc.*")
    )


def _build_sorted_runs(docs: DataFrame) -> DataFrame:
    digests = docs.select(
        "doc_id",
        unhex(_sha256(_text())).alias("digest"),
        octet_length(_text()).alias("n_bytes"),
        xxhash64(_text()).alias("witness"),
    )
    return digests.sortWithinPartitions("digest").withColumns(
        {
            "run": spark_partition_id().cast("long"),
            "row_no": monotonically_increasing_id(),
        }
    )


def _merge_sorted_runs(entries: DataFrame, last_run: int, fan_in: int) -> DataFrame:
    """Merge runs until all entries are in run 0. Taking the minimum of a struct forces sort-based aggregation."""
    stride = 1
    while stride <= max(last_run, 1):
        stride *= fan_in
        target_run = col("run") - col("run") % stride
        entries = entries.groupBy(target_run.alias("run"), *_TEXT_KEY).agg(
            F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )
    return entries


def _text() -> Column:
    return coalesce("text", lit(""))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
