"""Tests that the language and toxicity classifiers generalise to held-out texts. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, upper

from riskmart.llm.language_id import (
    identify_languages,
    filter_identified,
    train_language_model,
)
from riskmart.llm.linear import (
    SparseMatrix,
    find_best_threshold,
    stratified_sample,
    fit_linear,
    logistic,
    squared_hinge,
)
from riskmart.llm.toxicity import drop_toxic, score_toxicity, train_chain
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Languages in the same family have overlapping alphabets.
ALPHABETS = {
    "en": "thewsa",
    "de": "thezch",
    "nl": "thejko",
    "fr": "ourlié",
    "es": "ourliñ",
    "xx": "абвгде",
}
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def multilingual(spark):
    rows = [
        (n, generate_text((lang, n), 25, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(60)
    ]
    return create_small_df(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def languages(multilingual):
    return train_language_model(
        multilingual.filter("doc_id < 40"), sample_per_language=30
    )


@pytest.fixture(scope="module")
def rude(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.1)
        words = (
            generate_text(doc_id, rng.randint(20, 200)).split()
            + ["Blorfhead!"] * 2 * insult
            + ["zunk"] * 2 * threat
        )
        rng.shuffle(words)
        rows.append((doc_id, insult, threat, insult | threat, " ".join(words)))
    return create_small_df(spark, rows, f"{LABELS_SCHEMA}, text string")


@pytest.fixture(scope="module")
def chain(rude):
    return train_chain(
        rude,
        rude.filter("doc_id < 400"),
        ["insult", "threat", "toxic"],
        sample_per_class=150,
    )


@pytest.mark.parametrize("loss", [logistic, squared_hinge])
def test_fit_linear_converges_to_zero_gradient(loss):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6))
    labels = np.sign(features @ rng.normal(size=6) + rng.normal(size=200))
    row_indices, col_indices = np.nonzero(features[:, :4])
    sparse_features = SparseMatrix(
        row_indices, col_indices, features[row_indices, col_indices], 200
    )

    weights = fit_linear(
        sparse_features, 4, features[:, 4:], labels > 0, np.ones(200), loss
    )

    assert (
        loss(labels * (features @ weights))[1] * labels
    ) @ features + weights == pytest.approx(0, abs=0.1)


@pytest.mark.parametrize("false_alarm_cost", [1, 20])
def test_best_threshold_minimises_cost(false_alarm_cost):
    rng = np.random.default_rng(0)
    positive = rng.random(500) < 0.2
    margins = np.round(rng.normal(3 * positive - 4), 1)

    def cost(threshold: float) -> float:
        return np.mean(margins[positive] < threshold) + false_alarm_cost * np.mean(
            margins[~positive] >= threshold
        )

    assert cost(
        find_best_threshold(margins, positive, false_alarm_cost)
    ) == pytest.approx(min(map(cost, margins)))


@pytest.mark.parametrize("positive", [[False, False, True], [False] * 3, [True] * 3])
def test_threshold_stays_zero_if_already_optimal_or_single_class(positive):
    assert find_best_threshold(np.array([-9.0, -8.0, 1.0]), np.array(positive), 20) == 0


def test_stratified_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    labelled_df = spark.range(9000).selectExpr("IF(id < 3000, id, id % 7) AS id")
    labelled_df = labelled_df.selectExpr(
        "IF(id < 7, 'repeated', 'varied') AS label", "id"
    )

    first, second = (
        collect_multiset(stratified_sample(df, "id", 100))
        for df in (labelled_df, labelled_df.repartition(3))
    )

    assert first == second and [
        sum(row[0] == label for row in first) for label in ("repeated", "varied")
    ] == [7, 100]


def test_classifies_languages_by_family_then_pairwise(multilingual, languages):
    predictions_df = identify_languages(
        multilingual.filter("doc_id >= 40").withColumn("text", upper("text")), languages
    )

    assert languages.families == [("de", "en", "nl"), ("es", "fr"), ("xx",)]
    assert len(languages.machines) == 3 + 3 + 1
    assert (
        predictions_df.filter("lang_pred = lang AND score BETWEEN 0.3 AND 1").count()
        == 120
    )


def test_texts_without_letters_have_undetermined_language(spark, odd_docs, languages):
    rows = identify_languages(odd_docs, languages).collect()

    has_letter = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    assert [row.lang_pred in ALPHABETS for row in rows] == has_letter
    assert {
        (row.lang_pred, row.score)
        for row, identified in zip(rows, has_letter)
        if not identified
    } == {("und", 0)}
    assert identify_languages(odd_docs.limit(0), languages).collect() == []
    texts = [
        generate_text("known", 30, ALPHABETS["fr"]),
        generate_text("unknown", 300, "αβγδεζ"),
        "42",
        None,
    ]
    assert [
        row.doc_id
        for row in filter_identified(
            create_documents_df(spark, enumerate(texts)), languages
        ).collect()
    ] == [0]


@pytest.mark.parametrize(
    ("lang", "prediction"), [(None, ("und", 0)), ("en", ("en", 1))]
)
def test_training_on_zero_or_one_language_gives_constant_prediction(
    odd_docs, lang, prediction
):
    model = train_language_model(odd_docs.withColumn("lang", lit(lang).cast("string")))

    assert set(
        collect_multiset(
            identify_languages(odd_docs.filter("doc_id = 5"), model),
            "lang_pred",
            "score",
        )
    ) == {prediction}
    assert filter_identified(odd_docs, model).count() == 8


def test_chain_learns_each_category_and_final_classifier_uses_earlier_predictions(
    rude, chain
):
    rows = score_toxicity(rude.filter("doc_id >= 400"), chain).collect()

    for category in chain.categories:
        assert (
            np.mean([(row[f"p_{category}"] >= 0.5) == row[category] for row in rows])
            > 0.98
        )
    assert min(chain.links[-1].weights[-3:-1]) > 1
    assert drop_toxic(rude.filter("doc_id >= 400"), chain).count() == sum(
        not row.is_toxic for row in rows
    )


def test_overfitted_category_gets_low_weight_in_chain(spark):
    rng = random.Random(1)
    labels = [rng.randint(0, 1) for _ in range(40)]
    rows = [
        (8 * n + copy, label, label, label, generate_text(n, 30))
        for n, label in enumerate(labels)
        for copy in range(8)
    ]
    labelled_df = create_small_df(spark, rows, f"{LABELS_SCHEMA}, text string")

    chain = train_chain(labelled_df, labelled_df, ["insult", "toxic"])

    assert chain.links[-1].weights[-2] < 0.5


def test_scores_edge_case_rows_without_flagging_long_clean_texts(odd_docs, chain):
    rows = score_toxicity(odd_docs, chain).collect()

    assert [row.is_toxic for row in rows] == [False] * len(EDGE_CASE_ROWS)
    assert [row.p_toxic > 0 for row in rows] == [
        any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS
    ]
    assert score_toxicity(odd_docs.limit(0), chain).collect() == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0, 0, 1)],
        [
            (4, 0, None, 0),
            (4, 1, None, 0),
            (None, 1, 1, 1),
            (6, None, None, None),
            (99, 1, 1, 1),
        ],
    ],
)
def test_missing_or_malformed_labels_flag_no_documents(spark, odd_docs, labels):
    labels = with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))

    chain = train_chain(odd_docs, labels, ["insult", "threat", "toxic"])

    assert drop_toxic(odd_docs, chain).count() == len(EDGE_CASE_ROWS)
