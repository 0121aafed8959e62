"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most promising buckets. All candidates in a
bucket are scored exactly. Skewed buckets are split into tiles of bounded size, and every tile is scored. Identical
vectors have equal scores and ties are broken by id, so large groups of duplicates are pruned by id instead of being
scored pairwise.

The number of probes needed depends on the data, so it is calibrated: brute force gives the ground truth for a bounded
sample of the queries, and the search uses the fewest probes that reach the target recall on that sample.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from riskmart.llm.cross_polytope import CrossPolytopeTables
from riskmart.llm.joins import skew_join_by_counts, broadcast_or_salted_join
from riskmart.llm.storage import store, working_space
from riskmart.llm.texts import chunk_slices
from riskmart.operators.joins import union_by_name

_BUCKET_SIZE = 512
_TILE_VECTORS = 2048
_TILE_QUERIES = 512
_ELEMENTS_PER_CHUNK = 1 << 18
_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ["bucket", "vector_share", "query_share"]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, ties go to the smaller id,
    and a query gets fewer than ``k`` rows only if there are not enough vectors. Rows with a null id are dropped, as are
    vectors that are null, empty or all zero, or that contain a null or non-finite value. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored,
    and empty input produces empty output.
    """
    with working_space(vectors.sparkSession) as store_result:
        index = VectorIndex.build(vectors)
        return store_result(
            index.search(queries, k, index.probes_for(queries, k, recall))
        )


@dataclass(frozen=True)
class VectorIndex:
    """A materialised LSH index of valid vectors, each with its ``buckets`` (one per table) and a 128-bit ``digest``."""

    vectors: DataFrame
    tables: CrossPolytopeTables

    @classmethod
    def build(cls, vectors: DataFrame, n_tables: int = 4, seed: int = 0) -> VectorIndex:
        """Build the index, scaling the bucket count with the data to keep the average bucket size constant."""
        vectors = _filter_valid_vectors(vectors)
        count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
        tables = CrossPolytopeTables.draw(
            dimension or 1, n_tables, count // _BUCKET_SIZE, seed
        )
        digest = struct(
            xxhash64("embedding").alias("high"),
            xxhash64(lit(1), "embedding").alias("low"),
        )
        indexed = _deduplicate_by_id(vectors).withColumns(
            {"buckets": _probed_buckets(tables, 1), "digest": digest}
        )
        return cls(store(indexed), tables)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the fewest probes per table that reach ``recall`` against brute force on up to ``sample_size`` queries."""
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "Ask for at least one neighbour, and for a recall above 0 and up to 1"
            )
        sample = (
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"), "embedding")
            .limit(sample_size)
        )
        sample = _deduplicate_by_id(sample).orderBy("vec_id").toArrow()
        ids = sample["vec_id"].to_numpy()
        points = _to_matrix(sample["embedding"], self.tables.width)
        ground_truth = self._true_buckets(ids, points, k)
        if not len(ground_truth):
            return 1
        query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
        true_buckets = np.array(ground_truth["buckets"].to_pylist())

        probe_limit, required_probes = 1, np.inf
        while required_probes > probe_limit:
            probe_limit = min(4 * probe_limit, self.tables.n_buckets)
            first_hit = np.zeros(len(ground_truth))
            for i in range(len(ids)):
                probe_sequence = self.tables.probes(points[i : i + 1], probe_limit)
                hits = (probe_sequence == true_buckets[query_idx == i, :, None]).any(
                    axis=1
                )
                first_hit[query_idx == i] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, probe_limit + 1
                )
            required_probes = int(np.quantile(first_hit, recall, method="higher"))
        sample_recall = (first_hit <= required_probes).mean()
        logging.getLogger(__name__).info(
            "Recall %.3f with %d of %d buckets",
            sample_recall,
            required_probes,
            self.tables.n_buckets,
        )
        return required_probes

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """See ``nearest_neighbours``. Queries with fewer than ``k`` results are retried with more probes."""
        pending = _deduplicate_by_id(_filter_valid_vectors(queries))
        candidates = self.contenders(k)
        results = []
        while True:
            probes = min(probes, self.tables.n_buckets)
            bucketed_queries = store(
                pending.withColumn("buckets", _probed_buckets(self.tables, probes))
            )
            scored_tables = self._score_tables(candidates, bucketed_queries, k)
            per_table = [
                store(_top_k_per_query(scored, k)).drop("rank")
                for scored in scored_tables
            ]
            top_k = store(_top_k_per_query(union_by_name(*per_table), k))
            completed_ids = top_k.filter(col("rank") == k).select("query_id")
            pending = bucketed_queries.join(
                completed_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            if probes == self.tables.n_buckets or pending.isEmpty():
                return union_by_name(*results, top_k)
            results.append(top_k.join(completed_ids, "query_id", "left_semi"))
            probes *= 4

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate vectors, pruning duplicates that cannot be in any query's top ``k``.

        A pruned vector has at least ``k + 1`` duplicates with smaller ids in the same buckets. At most one of those
        is the query itself, and the rest win the tie-break.
        """
        duplicate_rank = row_number().over(
            Window.partitionBy("digest").orderBy("vec_id")
        )
        ranked = self.vectors.select(
            "digest", col("vec_id").alias("last_id"), duplicate_rank.alias("copy_no")
        )
        cutoffs = store(ranked.filter(col("copy_no") == k + 1).drop("copy_no"))
        joined = broadcast_or_salted_join(
            self.vectors, cutoffs, ["digest"], "left", spread_by="vec_id"
        )
        return joined.filter("last_id IS NULL OR vec_id <= last_id").drop("last_id")

    def _score_tables(
        self, vectors: DataFrame, queries: DataFrame, k: int
    ) -> Iterator[DataFrame]:
        """Yield the top ``k`` per tile and query. Each query-vector pair in a bucket is scored in exactly one tile.

        Tables are yielded one at a time so that only one shuffled copy of the vectors is on disk at once.
        """
        vectors, queries = (
            df.select(
                "vec_id",
                "embedding",
                explode("buckets").alias("bucket"),
                lit(query_flag).alias("is_query"),
            )
            for df, query_flag in ((vectors, False), (queries, True))
        )
        entries = vectors.unionByName(queries)
        is_query = col("is_query")
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("n"),
            ceil(count_if(~is_query) / _TILE_VECTORS).alias("vector_shares"),
            ceil(count_if(is_query) / _TILE_QUERIES).alias("query_shares"),
        )

        def assign_shards(count_col: str, is_hash_partitioned: Column) -> Column:
            hashed_shard = array(pmod(xxhash64("vec_id"), count_col))
            return explode(
                when(is_hash_partitioned, hashed_shard).otherwise(
                    sequence(lit(0), col(count_col) - 1)
                )
            )

        width = self.tables.width

        def score_tile(tile: pa.Table) -> pa.Table:
            ids = tile["vec_id"].to_numpy()
            points = _to_matrix(tile["embedding"], width)
            query_mask = tile["is_query"].to_numpy()
            query_idx, vec_idx, scores = _top_pairs(
                ids[query_mask],
                points[query_mask],
                ids[~query_mask],
                points[~query_mask],
                k,
            )
            return pa.table(
                {
                    "query_id": ids[query_mask][query_idx],
                    "vec_id": ids[~query_mask][vec_idx],
                    "score": scores,
                }
            )

        tiled = (
            skew_join_by_counts(
                entries, store(bucket_stats), ["bucket"], size="n", spread_by="vec_id"
            )
            .filter("vector_shares > 0 AND query_shares > 0")
            .withColumn("vector_share", assign_shards("vector_shares", ~is_query))
            .withColumn("query_share", assign_shards("query_shares", is_query))
            .select(*_TILE_KEYS, "vec_id", "embedding", "is_query")
        )
        for table in range(self.tables.n_tables):
            table_entries = tiled.filter(
                f"bucket div {self.tables.n_buckets} = {table}"
            )
            yield table_entries.groupBy(_TILE_KEYS).applyInArrow(
                score_tile, _SCORED_SCHEMA
            )

    def _true_buckets(self, ids: np.ndarray, points: np.ndarray, k: int) -> pa.Table:
        """Return the ``buckets`` of the exact neighbours of a small query sample, using one full scan of the vectors."""
        width = self.tables.width

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in (
                    batch[start : start + _TILE_VECTORS]
                    for start in range(0, len(batch), _TILE_VECTORS)
                ):
                    vec_ids = block["vec_id"].to_numpy()
                    query_idx, vec_idx, scores = _top_pairs(
                        ids, points, vec_ids, _to_matrix(block["embedding"], width), k
                    )
                    columns = [
                        ids[query_idx],
                        vec_ids[vec_idx],
                        scores,
                        block["buckets"].take(vec_idx),
                    ]
                    yield pa.record_batch(
                        columns, ["query_id", "vec_id", "score", "buckets"]
                    )

        return _top_k_per_query(
            self.vectors.mapInArrow(
                score_batches, f"{_SCORED_SCHEMA}, buckets array<long>"
            ),
            k,
        ).toArrow()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector that contains no nulls.

    Spark orders NaN above all other numbers, so checking a vector's minimum and maximum also catches NaN.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = array_contains("embedding", float("inf")).isNotNull()
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _probed_buckets(tables: CrossPolytopeTables, probes: int) -> Column:
    @arrow_udf("array<long>")
    def probe(embeddings: pa.Array) -> pa.Array:
        chunks = chunk_slices(
            np.full(len(embeddings), tables.n_tables * tables.width * probes),
            _ELEMENTS_PER_CHUNK,
        )
        buckets = [
            tables.probes(_to_matrix(embeddings[chunk], tables.width), probes)
            for chunk in chunks
        ]
        offsets = np.arange(len(embeddings) + 1) * tables.n_tables * probes
        return pa.ListArray.from_arrays(offsets, np.concatenate(buckets).ravel())

    return probe("embedding")


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches for each query.

    A pair found in several tables has the same score in each, and so the same dense rank. Each task shuffles only
    its local top ``k``.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), *scored.columns[1:])
        .filter(col("rank") <= k)
        .distinct()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a matrix of doubles, zero-padding or truncating each row to ``width``.

    Truncating a query is safe because its extra dimensions would only be multiplied by zero.
    """
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _top_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` matches.

    Floating-point rounding in a matrix product varies by position, so it is only used to shortlist candidates. Their
    scores are then summed in dimension order, so a pair gets the same score wherever it is computed.
    """
    approx_scores = np.where(
        query_ids[:, None] == vec_ids, -np.inf, queries @ vectors.T
    )
    kth = max(len(vectors) - k, 0)
    tolerance = (
        1e-12
        * np.abs(queries).sum(axis=1, keepdims=True)
        * np.abs(vectors).max(initial=0)
    )
    min_score = (
        np.partition(approx_scores, kth, axis=1)[:, kth : kth + 1] - tolerance
        if len(vectors)
        else 0
    )
    query_idx, vec_idx = np.nonzero(
        (approx_scores >= min_score) & (approx_scores > -np.inf)
    )

    scores = np.zeros(len(query_idx))
    for query_coords, vec_coords in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_coords[query_idx] * vec_coords[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], vec_idx[top_k], scores[top_k]
