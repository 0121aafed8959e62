"""Line-level deduplication of repeated runs using winnowing. Uses only built-in Spark functions.

A run of consecutive lines *qualifies* if it has at least ``min_lines`` lines or ``min_chars`` characters. A line is
removed if it belongs to a qualifying run that also occurs earlier: in a document with a smaller id, or earlier in the
same document. The first occurrence of a line is therefore always kept, as are short lines that repeat by chance.

1. The window at a line is the shortest qualifying run that starts there, and its minimum line hash is a fingerprint
   (Schleimer, Wilkerson and Aiken, 2003). Every qualifying run contains a window, so all its occurrences share a
   fingerprint.
2. Positions are joined on fingerprint, and those with no other match are filtered out.
3. Each match is extended backwards and forwards by up to one window. Positions with equal extensions are grouped
   rather than self-joined, so the row count is linear, not quadratic, in the number of occurrences.
4. All but the first occurrence in each group are merged into maximal runs, which are removed from the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lead,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskmart.llm.joins import join_annotations, skew_join_by_counts
from riskmart.llm.storage import store, working_space

# The text hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_MATCH_KEYS = ["fingerprint", "extension"]


@dataclass(frozen=True)
class _RunThreshold:
    min_lines: int
    min_chars: int

    def holds_for(self, lines: Sequence[Column]) -> Column:
        """Return whether consecutive lines meet the threshold, or null if any is outside the document."""
        return sum(line["chars"] for line in lines) >= (
            0 if len(lines) >= self.min_lines else self.min_chars
        )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 50
) -> DataFrame:
    """Remove repeated runs from each row's ``text``, adding a ``removed_lines`` count and the ``removed_runs``.

    Each run has a zero-based ``first_line`` and ``last_line``, and the ``source_id`` of the earliest document it
    duplicates. Lines are split on line feeds and compared without normalisation. Blank lines neither count towards
    nor break a run, and are removed only when inside one. Texts are never truncated. Null and empty texts, and rows
    with a null id, are returned unchanged. Duplicate rows are treated as one document and get the same result. Other
    columns pass through unless an added column has the same name. Empty input produces empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character")
    threshold = _RunThreshold(min_lines, min_chars)
    with working_space(docs.sparkSession) as store_result:
        fingerprints = store(_select_fingerprints(_explode_lines(docs), threshold))
        extensions = store(
            _extend_matches(_find_repeated_fingerprints(fingerprints), threshold)
        )
        duplicate_runs = store_result(
            _merge_overlapping_runs(_drop_first_occurrences(extensions))
        )

    runs = coalesce("runs", array())
    text = col("doc.text")
    n_removed = aggregate(
        runs,
        lit(0).cast("long"),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    cleaned = (
        col("doc")
        .withField(
            "text", when(col("runs").isNull(), text).otherwise(_remove_runs(text, runs))
        )
        .withField("removed_lines", n_removed)
        .withField("removed_runs", runs)
    )
    return (
        join_annotations(docs, duplicate_runs, text_hash=xxhash64("text"))
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``hash`` selects fingerprints; the independent ``check`` verifies matches."""
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(*_DOCUMENT_KEYS, exploded_lines)
        .filter(col("line").rlike(r"\S"))
        .withColumns(
            {
                "hash": xxhash64("line"),
                "check": xxhash64(lit(1), "line"),
                "chars": length("line"),
            }
        )
        .drop("line")
        .repartition(*_DOCUMENT_KEYS)
        .distinct()
    )


def _select_fingerprints(lines: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Select the minimum-hash line of each window, with its position (``place``) and context lines (``around``)."""
    max_offset = threshold.min_lines - 1
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("line_no")

    def context_array(first: int, last: int, *fields: str) -> Column:
        return array(
            *(
                lead(struct(*fields), offset).over(doc_window)
                for offset in range(first, last + 1)
            )
        )

    lines = lines.withColumns(
        {
            "place": row_number().over(doc_window),
            "ahead": context_array(0, max_offset, "hash", "line_no", "chars"),
            "around": context_array(
                -max_offset, max_offset, "check", "line_no", "chars"
            ),
        }
    )
    lookahead = [col("ahead")[offset] for offset in range(max_offset + 1)]
    window_length = coalesce(
        *(when(threshold.holds_for(lookahead[:n]), n) for n in range(1, max_offset + 2))
    )
    return (
        lines.withColumn(
            "minimum", array_min(F.slice("ahead", 1, window_length))["line_no"]
        )
        .withColumn("minima", context_array(-max_offset, 0, "minimum"))
        .filter(array_contains("minima.minimum", col("line_no")))
        .select(*_DOCUMENT_KEYS, col("hash").alias("fingerprint"), "place", "around")
    )


def _find_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    repeat_counts = store(
        fingerprints.groupBy("fingerprint").agg(count("*").alias("n")).filter("n > 1")
    )
    return skew_join_by_counts(
        fingerprints, repeat_counts, ["fingerprint"], size="n", spread_by="doc_id"
    ).filter("n > 1")


def _extend_matches(matches: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Expand each match into every qualifying run of at most ``min_lines`` lines that contains its fingerprint.

    Longer runs are unions of these.
    """
    max_offset = threshold.min_lines - 1

    def build_extension(before: int, after: int) -> Column:
        lines = [
            col("around")[max_offset + offset] for offset in range(-before, after + 1)
        ]
        run = struct(
            xxhash64(lit(before), *(line["check"] for line in lines)).alias(
                "extension"
            ),
            (col("place") - before).alias("first_place"),
            (col("place") + after).alias("last_place"),
            lines[0]["line_no"].alias("first_line"),
            lines[-1]["line_no"].alias("last_line"),
        )
        return when(threshold.holds_for(lines), run)

    runs = array(
        *(
            build_extension(before, after)
            for before in range(max_offset + 1)
            for after in range(max_offset + 1 - before)
        )
    )
    return matches.select(*_DOCUMENT_KEYS, "fingerprint", inline(runs)).filter(
        "extension IS NOT NULL"
    )


def _drop_first_occurrences(extensions: DataFrame) -> DataFrame:
    position = struct(*_DOCUMENT_KEYS, "first_place")
    groups = extensions.groupBy(_MATCH_KEYS).agg(
        F.min(position).alias("source"), count("*").alias("n")
    )
    sources = store(groups.filter("n > 1"))
    return skew_join_by_counts(
        extensions, sources, _MATCH_KEYS, size="n", spread_by="doc_id"
    ).filter(position > col("source"))


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs into a sorted ``runs`` array for each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("first_place")
    prev_max_end = F.max("last_place").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run = struct(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.min("source.doc_id").alias("source_id"),
    )
    return (
        duplicates.withColumn("after_gap", col("first_place") > prev_max_end + 1)
        .withColumn("run_no", count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "run_no")
        .agg(run.alias("run"))
        .groupBy(_DOCUMENT_KEYS)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def drop_run_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        ends = array_append(runs["first_line"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return array_join(transform(array(split(text, "\n")), drop_run_lines)[0], "\n")
