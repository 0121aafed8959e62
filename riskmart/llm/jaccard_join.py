"""An exact Jaccard self-join on word shingles, with candidates from R-trees over count vectors.

A single tree over the whole corpus would compare nearly all pairs, because unrelated texts have similar count
vectors. Three lossless steps reduce the search space first:

1. Each text emits a prefix of its shingles in hash order, just under a third of them at a 75% threshold. A text is
   pruned if too many of these are exclusive to it to meet the threshold. This eliminates most of a corpus.
2. Identical sets are deduplicated and shingle frequencies are counted. Shingles that occur in exactly the same sets
   are merged into one weighted token, so a shared passage costs as much as a single shingle.
3. Prefix filtering indexes each set in the trees of its rarest tokens, at least one of which any match must contain
   (Chaudhuri, Ganti and Kaushik, 2006). Boilerplate sorts last in that order, so it generates no candidates.

The trees (``count_tree``) prune pairs using an upper bound on their overlap, and the remaining pairs are verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from riskmart.llm.components import connected_components
from riskmart.llm.count_tree import (
    NUM_TOKEN_GROUPS,
    CountTrees,
    meets_similarity_threshold,
)
from riskmart.llm.joins import (
    join_annotations,
    skew_join_by_counts,
    broadcast_or_salted_join,
)
from riskmart.llm.shingles import to_list_array, shingle_sets
from riskmart.llm.storage import store, working_space
from riskmart.llm.texts import map_texts

# The prefix length is the maximum number of exclusive shingles allowed, plus 1/N of the rest, where N is this value.
_EXTRA_PREFIX_SHINGLES = 12


class SimilarPairs(NamedTuple):
    """``members`` holds each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest ID with the same set.
    ``links`` holds all similar pairs of classes: ``left_id``, ``right_id``, ``overlap`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``
    (inclusive). One likely candidate per set is verified first. The full join then skips pairs that are already
    connected, which avoids pairwise comparison within large near-duplicate clusters without losing connectivity.

    Texts are never truncated. Null texts and texts without words have no shingles and no links. Rows with a null ID
    have no links and a null component. Duplicate rows each get a result. Other columns are ignored. Empty input
    produces empty output.
    """
    with working_space(docs.sparkSession) as persist_result:
        corpus = _Corpus.read(docs, percent, width)
        labels = corpus.component_labels().withColumnRenamed("node", "set_id")
        classes = store(
            corpus.classes.join(labels, "set_id", "left").withColumn(
                "label", coalesce("label", "set_id")
            )
        )
        components = store(
            classes.groupBy("label").agg(
                F.min("class_id").alias("component_id"), F.count("*").alias("n")
            )
        )
        classes = store(
            skew_join_by_counts(
                classes, components, ["label"], size="n", spread_by="set_id"
            )
        )
        return persist_result(corpus.per_row(classes, "component_id"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return the document with the smallest ID in each near-duplicate group, with all its columns.

    Repeated rows are deduplicated. Texts without words and rows with a null ID belong to no group and are kept.
    """
    groups = find_near_duplicate_groups(docs, percent, width)
    keep_flags = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays")
    )
    return (
        join_annotations(docs, keep_flags)
        .filter("stays IS NOT false")
        .withColumn("text_hash", xxhash64("doc.text"))
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, using the same rules as ``find_near_duplicate_groups``.

    Identical sets are not expanded into pairs, but ``n`` distinct near-duplicates produce ``n * (n - 1) / 2`` links.
    """
    with working_space(docs.sparkSession) as persist_result:
        corpus = _Corpus.read(docs, percent, width)
        links = corpus.verified(
            CountTrees.pack(corpus.unlabelled_points(), percent).possible_pairs()
        )
        for side, other_side in (("left", "right"), ("right", "left")):
            class_ids = corpus.classes.selectExpr(
                f"set_id AS {side}_id", f"class_id AS {side}_class"
            )
            links = broadcast_or_salted_join(
                links, class_ids, [f"{side}_id"], spread_by=f"{other_side}_id"
            )
        links = links.select(
            least("left_class", "right_class").alias("left_id"),
            greatest("left_class", "right_class").alias("right_id"),
            "overlap",
            "similarity",
        )
        return SimilarPairs(
            persist_result(corpus.per_row(corpus.classes, "class_id")),
            persist_result(links),
        )


@dataclass(frozen=True)
class _Corpus:
    """Materialised tables: ``rows`` for every input row, ``classes`` for each distinct set that may have a match, and
    ``profiles`` for each of those that shares enough shingles with other sets.
    """

    rows: DataFrame
    classes: DataFrame
    profiles: DataFrame
    percent: int

    @classmethod
    def read(cls, docs: DataFrame, percent: int, width: int) -> _Corpus:
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "The similarity is a percentage above 0, and a shingle has at least one word"
            )
        docs = docs.select("doc_id", "text")
        rows = store(
            _build_candidate_sets(
                docs, _count_exclusive_shingles(docs, percent, width), percent, width
            )
        )
        classes = store(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("set_id").alias("set_id"),
                F.min("doc_id").alias("class_id"),
                F.count("*").alias("copies"),
            )
        )
        distinct_rows = rows.filter("digest IS NOT NULL").join(
            classes.hint("shuffle_hash"), "set_id", "left_semi"
        )
        sets = store(
            distinct_rows.select("set_id", col("n_shingles").alias("size"), "shingles")
        )
        return cls(rows, classes, store(_build_profiles(sets, percent)), percent)

    def unlabelled_points(self) -> DataFrame:
        return _build_index_points(
            self.profiles.withColumn("label", lit(None).cast("long"))
        )

    def component_labels(self) -> DataFrame:
        """Return the connected component ``label`` of each set (``node``) that has at least one link."""
        likely_pairs = CountTrees.pack(
            self.unlabelled_points(), self.percent
        ).likeliest_pairs()
        labels = connected_components(self.verified(likely_pairs))

        points = _build_index_points(
            self.profiles.join(
                labels.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
        )
        component = coalesce("label", "set_id")
        bucket_stats = points.groupBy("bucket").agg(
            F.count("*").alias("n"),
            (F.min(component) != F.max(component)).alias("mixed"),
        )
        mixed_buckets = store(bucket_stats.filter("mixed"))
        if mixed_buckets.isEmpty():
            return labels
        points = skew_join_by_counts(
            points, mixed_buckets, ["bucket"], size="n", spread_by="set_id"
        ).filter("mixed")
        links = self.verified(
            CountTrees.pack(store(points), self.percent).possible_pairs()
        )
        if links.isEmpty():
            return labels
        return connected_components(
            links.select("left_id", "right_id").union(labels.select("node", "label"))
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``overlap`` and ``similarity``."""
        pairs = store(candidates)
        for side, other_side in (("right", "left"), ("left", "right")):
            sets = self.profiles.selectExpr(
                f"set_id AS {side}_id",
                f"size AS {side}_size",
                f"tokens AS {side}_tokens",
            )
            pairs = broadcast_or_salted_join(
                pairs, sets, [f"{side}_id"], spread_by=f"{other_side}_id"
            )
        shared_weights = map_zip_with(
            "left_tokens", "right_tokens", lambda _, x, y: when(x == y, x).otherwise(0)
        )
        overlap = col("overlap")
        total_size = col("left_size") + col("right_size")
        return store(
            pairs.withColumn(
                "overlap",
                aggregate(
                    map_values(shared_weights),
                    lit(0).cast("long"),
                    lambda acc, x: acc + x,
                ),
            )
            .filter(meets_similarity_threshold(overlap, total_size, self.percent))
            .select(
                "left_id",
                "right_id",
                "overlap",
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    def per_row(self, classes: DataFrame, id_column: str) -> DataFrame:
        """Return every input row with the ``id_column`` of its class, falling back to the row's ``doc_id``."""
        rows = self.rows.select("doc_id", "n_shingles", "set_id", "digest")
        id_lookup = classes.select("digest", "copies", id_column)
        return skew_join_by_counts(
            rows, id_lookup, ["digest"], size="copies", spread_by="set_id"
        ).select("doc_id", "n_shingles", coalesce(id_column, "doc_id").alias(id_column))


def _count_exclusive_shingles(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Count the shingles in each document's prefix that appear in no other document's prefix (``own``).

    For a set that needs an overlap of ``k`` shingles, the prefix omits the last ``k - ceil(k / 12)``. The first
    ``ceil(k / 12)`` shingles shared with any match are then in both prefixes, so at most ``size - k`` are exclusive.
    IDs that appear in multiple rows are excluded, since their counts would be combined.
    """

    def extract_prefixes(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        min_overlaps = [-(-len(shingles) * percent // 100) for shingles in sets]
        suffix_lengths = [
            count * (_EXTRA_PREFIX_SHINGLES - 1) // _EXTRA_PREFIX_SHINGLES
            for count in min_overlaps
        ]
        return to_list_array(
            [
                shingles[: len(shingles) - count]
                for shingles, count in zip(sets, suffix_lengths, strict=True)
            ]
        )

    docs_with_id = docs.filter("doc_id IS NOT NULL")
    exclusive_shingles = (
        docs_with_id.select(
            "doc_id",
            explode(map_texts(extract_prefixes, col("text"), "array<long>")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .filter("doc_id = last_id")
    )
    return (
        exclusive_shingles.selectExpr("doc_id", "true AS is_shingle")
        .union(docs_with_id.selectExpr("doc_id", "false"))
        .groupBy("doc_id")
        .agg(
            count_if("is_shingle").alias("own"),
            count_if(~col("is_shingle")).alias("n_rows"),
        )
        .filter("n_rows = 1")
        .drop("n_rows")
    )


def _build_candidate_sets(
    docs: DataFrame, exclusive_counts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return each row's ``n_shingles`` and unique ``set_id``, plus ``shingles`` and ``digest`` if it may match."""

    def shingle_and_hash(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [to_list_array(sets), digests], ["shingles", "digest"]
        )

    shingle_struct = map_texts(
        shingle_and_hash, col("doc.text"), "shingles array<long>, digest binary"
    )
    size = F.size("set.shingles").cast("long")
    may_meet_threshold = 100 * (size - coalesce("own", lit(0))) >= percent * size
    is_candidate = col("doc_id").isNotNull() & (size > 0) & may_meet_threshold
    return (
        join_annotations(docs, store(exclusive_counts))
        .select("doc_id", "own", shingle_struct.alias("set"))
        .select(
            "doc_id",
            monotonically_increasing_id().alias("set_id"),
            size.alias("n_shingles"),
            when(is_candidate, col("set.digest")).alias("digest"),
            when(is_candidate, col("set.shingles")).alias("shingles"),
        )
    )


def _build_profiles(sets: DataFrame, percent: int) -> DataFrame:
    """Build the weighted ``tokens``, per-group ``counts`` and ``buckets`` of each set with enough shared shingles."""
    shingles = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shared_shingles = store(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), bit_xor(xxhash64("set_id")).alias("token"))
        .filter("holders > 1")
    )
    tokens = (
        skew_join_by_counts(
            shingles, shared_shingles, ["shingle"], size="holders", spread_by="set_id"
        )
        .filter("holders > 1")
        .groupBy("set_id", "size", "holders", "token")
        .agg(F.count("*").alias("weight"))
    )
    # The overlap of two sets is at most the total weight of their rarest shared token and all more frequent tokens.
    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "token")
    tokens = tokens.withColumn("reach", F.sum("weight").over(frequency_window))
    bucket = when(
        100 * col("reach") >= percent * col("size"),
        struct(col("token").alias("bucket"), "reach"),
    )
    counts_sql = ", ".join(
        f"int(sum(if(pmod(token, {NUM_TOKEN_GROUPS}) = {group}, weight, 0)))"
        for group in range(NUM_TOKEN_GROUPS)
    )
    profiles = tokens.groupBy("set_id", "size").agg(
        (col("size") - F.sum("weight")).alias("own"),
        map_from_entries(collect_list(struct("token", "weight"))).alias("tokens"),
        expr(f"array({counts_sql})").alias("counts"),
        collect_list(bucket).alias("buckets"),
    )
    return profiles.filter(F.size("buckets") > 0)


def _build_index_points(profiles: DataFrame) -> DataFrame:
    return store(
        profiles.select(inline("buckets"), "set_id", "size", "own", "counts", "label")
    )
