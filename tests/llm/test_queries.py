"""Integration tests for the queries and the pipeline against a stored corpus."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit

import corpus_pipeline
from riskmart.llm import queries
from riskmart.llm.__main__ import main
from riskmart.llm.reference_sql import EXACT_DUPLICATES_SQL, NEAR_DUPLICATES_SQL
from riskmart.llm.storage import store
from riskmart.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_detection_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'"
        )
        assert_tables_equal(
            query(spark, small_dir).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    predictions_df = queries.predicted_languages(spark, small_dir).join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )

    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_embedding_neighbours_meet_recall_target(spark, small_dir):
    points = np.array(
        pq.read_table(f"{small_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, vec_id)
        for query in range(0, len(points), 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }

    actual = collect_multiset(
        queries.embedding_neighbours(spark, small_dir), "query_id", "vec_id"
    )

    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["sentence_pieces", tiny_dir, str(tmp_path / "pieces")])

    round_trip_df = spark.read.parquet(str(tmp_path / "pieces")).filter("round_trip")
    assert round_trip_df.count() == read_table(spark, tiny_dir, "documents").count()


def test_training_data_includes_all_chat_turns_and_tokens(spark, tiny_dir):
    n_turns = queries.formatted_chats(spark, tiny_dir).agg(F.sum("n_turns")).first()[0]
    n_tokens = (
        queries.encoded_batches(spark, tiny_dir)
        .select(inline("sequences"))
        .agg(F.sum("n_tokens"))
        .first()[0]
    )

    assert n_turns == read_table(spark, tiny_dir, "conversations").count()
    assert (
        n_tokens
        == queries.sentence_pieces(spark, tiny_dir).agg(F.sum("n_pieces")).first()[0]
    )


def test_each_pipeline_stage_drops_expected_edge_case_rows(spark, small_dir):
    # Synthetic test data: a toxic text, and a near-duplicate pair with no complete line in common.
    extra_rows = [
        (20, "you stupid worthless idiot " * 3),
        (21, generate_text("near", 90)),
        (22, generate_text("near", 91)),
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + extra_rows).withColumns(
        {"lang": lit("en"), "source": lit(None).cast("string")}
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )
    input_dtypes, dropped_ids = docs_df.dtypes, {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs_df = collect_multiset(docs_df, "doc_id"), store(
            stage(spark, docs_df, small_dir)
        )
        dropped_ids[name] = Counter(
            doc_id
            for (doc_id,) in (
                input_ids - collect_multiset(docs_df, "doc_id")
            ).elements()
        )
        assert docs_df.dtypes == input_dtypes
    batches_df = corpus_pipeline.in_batches(spark, docs_df, small_dir)

    assert dropped_ids == {
        "toxicity": Counter([20]),
        "language_id": Counter([1, 2, 3, 7, None]),
        "line_dedup": Counter([5]),
        "jaccard_join": Counter([4, 22]),
    }
    assert collect_multiset(
        batches_df.filter("token_start = 0 AND batch_id IS NOT NULL"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def run_pipeline(resume: bool, **stage_exprs: str):
        def make_stage(id_expr: str):
            return lambda spark, docs_df, data_dir: docs_df.selectExpr(
                f"bigint({id_expr}) AS doc_id"
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(expr)) for name, expr in stage_exprs.items()],
        )
        return corpus_pipeline.run(spark, tiny_dir, str(tmp_path), resume)

    failing_expr = "raise_error('stopped')"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(resume=False, first="2 * doc_id", second=failing_expr)
    with pytest.raises(FileExistsError):
        run_pipeline(resume=False, first="2 * doc_id", second="doc_id + 1")

    resumed_df = run_pipeline(resume=True, first=failing_expr, second="doc_id + 1")

    assert collect_multiset(resumed_df) == collect_multiset(
        read_table(spark, tiny_dir, "documents").selectExpr("2 * doc_id + 1")
    )
    with pytest.raises(FileExistsError):
        run_pipeline(
            resume=True, first=failing_expr, inserted="doc_id", second="doc_id + 1"
        )
