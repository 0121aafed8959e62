"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding.

Documents are split into sequences of at most ``max_length`` tokens, so the length histogram has at most that many
rows. Dynamic programming over the histogram finds the optimal boundaries. Each sequence is padded to its bucket's
upper boundary, and each bucket is split, in hash order, into batches that fill the token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from riskmart.llm.storage import store
from riskmart.llm.texts import sizes_to_offsets
from riskmart.operators.ordering import order_by_value
from riskmart.sources.workspace import create_small_df

_LENGTH_BUCKET_SCHEMA = (
    "n_tokens long, bucket int, padded_length long, batch_size long, first_batch long"
)


def pack(
    docs: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches without dropping any tokens.

    Returns one row per sequence: ``doc_id``, ``token_start`` within the document, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot`` within the batch. Batch ids are contiguous, and only a bucket's last
    batch can be partial. Sequences are numbered with a range-partitioned sort, so buckets may be arbitrarily skewed.

    Long documents are split into several sequences. A document with a null count or no tokens produces one row with
    0 tokens and a null bucket and batch. Duplicate rows and rows with a null id are each packed separately. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold the longest sequence"
        )
    total = greatest(col("n_tokens").cast("long"), lit(0))
    starts = F.sequence(lit(0), greatest(total - 1, lit(0)), lit(max_length))
    sequences = store(
        docs.select(
            "doc_id", total.alias("total"), explode(starts).alias("token_start")
        ).select(
            "doc_id",
            "token_start",
            least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
        )
    )
    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    buckets = create_small_df(
        docs.sparkSession,
        _bucket_rows(histogram, n_buckets, token_budget),
        _LENGTH_BUCKET_SCHEMA,
    )

    sort_keys = [xxhash64("doc_id", "token_start"), "doc_id", "token_start", "n_tokens"]
    ranked = order_by_value(
        sequences.join(broadcast(buckets), "n_tokens"), sort_keys, within=["bucket"]
    )
    assignments = ranked.row_numbers("rank", after=-1).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + rank div batch_size AS batch_id",
        "rank % batch_size AS slot",
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def build_padded_batches(
    docs: DataFrame, pad_id: int = 0, max_length: int = 2048, **pack_kwargs: int
) -> DataFrame:
    """Build padded training batches of token ids from documents (``doc_id``, ``piece_ids``) using ``pack``.

    Returns one row per batch: ``batch_id``, ``padded_length`` and the ordered ``sequences``, each with ``slot``,
    ``doc_id``, ``token_start``, ``n_tokens`` and the padded ``piece_ids``. A row never exceeds the token budget. Null
    and empty documents are dropped. Otherwise behaves like ``pack``, to which ``pack_kwargs`` are forwarded.
    """
    starts = F.sequence(lit(0), size("piece_ids") - 1, lit(max_length))
    sequences = store(
        docs.filter(size("piece_ids") > 0)
        .select("doc_id", "piece_ids", explode(starts).alias("token_start"))
        .withColumn(
            "piece_ids", F.slice("piece_ids", col("token_start") + 1, max_length)
        )
        .withColumns(
            {
                "n_tokens": size("piece_ids"),
                "sequence_id": monotonically_increasing_id(),
            }
        )
    )
    assignments = pack(
        sequences.selectExpr("sequence_id AS doc_id", "n_tokens"),
        max_length,
        **pack_kwargs,
    )
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    sequence = struct(
        "slot",
        "doc_id",
        "token_start",
        "n_tokens",
        concat("piece_ids", padding).alias("piece_ids"),
    )
    return (
        sequences.join(
            assignments.selectExpr(
                "doc_id AS sequence_id", "batch_id", "slot", "padded_length"
            ),
            "sequence_id",
        )
        .groupBy("batch_id", "padded_length")
        .agg(sort_array(collect_list(sequence)).alias("sequences"))
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket boundaries that minimise total padding. Ties go to lower boundaries."""
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # cost[k, end]: the minimum token count, including padding, of the first ``end`` lengths in at most k + 1 buckets.
    cost = np.tile(cumulative_counts * np.array([0, *lengths]), (n_buckets, 1))
    last_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        split_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        last_start[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = last_start[n_buckets - len(boundaries), end]
    return boundaries[::-1]


def _bucket_rows(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> list[tuple]:
    rows, first_batch, prev_boundary = [], 0, 0
    for bucket, boundary in enumerate(optimal_boundaries(histogram, n_buckets)):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = token_budget // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
        prev_boundary = boundary
    return rows
