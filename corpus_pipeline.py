"""Build training batches from raw documents: filter by toxicity and language, deduplicate, and pack tokens.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
schema, and empty input produces empty output. See the operators in ``riskmart.llm`` for tie-breaking rules.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from riskmart.llm.jaccard_join import drop_near_duplicates
from riskmart.llm.language_id import filter_identified, train_language_model
from riskmart.llm.line_dedup import remove_repeated_runs
from riskmart.llm.packing import pack
from riskmart.llm.tables import read_table, train_on_labels
from riskmart.llm.token_counts import WordPieceCounter, count_tokens
from riskmart.llm.toxicity import drop_toxic
from riskmart.session import build_session
from riskmart.sources.files import Location
from riskmart.sources.workspace import new_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on ``labels``. Keep null or empty texts and duplicates."""
    return drop_toxic(docs, train_on_labels(spark, sf_dir))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no single corpus language. Keep duplicate rows."""
    return filter_identified(docs, train_language_model(docs))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, update ``n_chars``, and drop documents left blank.

    Null or empty texts and rows with a null id pass through unchanged. Duplicate rows get identical results.
    """
    deduped_df = remove_repeated_runs(
        docs.select(struct("*").alias("original"), "doc_id", "text")
    )
    has_removed_lines = col("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("original.n_chars"))
    return (
        deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(
            col("original")
            .withField("text", col("text"))
            .withField("n_chars", n_chars)
            .alias("doc")
        )
        .select("doc.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest id per group. Keep texts with no words."""
    return drop_near_duplicates(docs)


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens and pack them all into batches. A document with no tokens gets a row with no batch assigned."""
    return pack(count_tokens(docs, WordPieceCounter.from_file()))


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_languages),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("packing", in_batches),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed batches.

    Each stage writes Parquet under ``output`` (default: a new shared directory) for the next stage to read. The
    batches reference the texts in ``jaccard_join``. Stages are committed by renaming a staging directory, so an
    interrupted run can ``resume`` after its last completed stage. Without ``resume``, existing output raises
    ``FileExistsError``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = Location(spark, output or new_folder(spark, "corpus"))
    for name, stage in STAGES:
        final_dir = output_dir / name
        if not final_dir.exists():
            staging_dir = output_dir / f"draft-{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir))
            staging_dir.move_to(final_dir)
            # Recomputing this stage invalidates any downstream output from a previous run.
            resume = False
        elif not resume:
            raise FileExistsError(f"{final_dir} holds the result of an earlier run")
        docs = spark.read.parquet(str(final_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the result of every stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished there",
    )
    options = parser.parse_args()
    run(build_session(), options.folder, options.output, options.resume)


if __name__ == "__main__":
    main()
