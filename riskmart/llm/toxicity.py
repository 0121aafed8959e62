"""Toxicity scoring with a classifier chain (Read et al., 2009): one logistic model per category, applied in order.

Each model uses a text's word features and the predicted probabilities of all previous categories. Training uses
out-of-fold probabilities, so later models weight them by how well they generalise to unseen texts. Models are
also overconfident on their training data, so the last model's 0.5 decision boundary is calibrated on its
out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, when, xxhash64

from riskmart.llm.linear import (
    SPARSE_VECTOR,
    SparseMatrix,
    balanced_weights,
    find_best_threshold,
    stratified_sample,
    fit_linear,
    logistic,
    sigmoid,
)
from riskmart.llm.storage import store, working_space
from riskmart.llm.texts import normalise_letters, map_texts

_FEATURE_BITS = 24
# Word prefixes of these lengths act as stems, so inflected and compound forms share features.
_STEM_LENGTHS = (4, 6)
_HASH_BASE = 0x9E3779B97F4A7C15
# Number of standard errors subtracted from each feature's log-count ratio.
_UNCERTAINTY_PENALTY = 1.5
_MAX_FEATURES = 20_000
_INVERSE_REGULARISATION = 10.0
# Cost of the false positive rate (clean texts dropped) relative to the false negative rate (toxic texts missed).
_FALSE_POSITIVE_COST = 20.0
_CHAIN_SCHEMA = "links array<struct<features: array<int>, weights: array<double>>>"


class CategoryClassifier(NamedTuple):
    """Logistic model for one category.

    ``features`` holds sorted feature hashes. ``weights`` holds their coefficients, followed by those of the previous
    categories and the intercept.
    """

    features: np.ndarray
    weights: np.ndarray

    def margins(
        self, matrix: SparseMatrix, prev_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the log odds for each text."""
        dense_margins = (
            _add_intercept(prev_probs, matrix.n_rows)
            @ self.weights[len(self.features) :]
        )
        return matrix.only(self.features).times(self.weights) + dense_margins


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain with one model per category. ``links`` is empty if there was no labelled data."""

    categories: Sequence[str]
    links: Sequence[CategoryClassifier]

    def predict(self, text: Column) -> Column:
        """Return a struct column with the probability of each category; see ``score_toxicity``."""
        return map_texts(
            self._predict,
            text,
            ", ".join(f"`{category}` double" for category in self.categories),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        matrix, probs = _word_features(texts), []
        for model in self.links:
            probs.append(sigmoid(model.margins(matrix, probs)))
        has_words = np.bincount(matrix.rows, minlength=len(texts)) > 0
        probs = probs or np.zeros((len(self.categories), len(texts)))
        return pa.StructArray.from_arrays(
            [column * has_words for column in probs], list(self.categories)
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_per_class: int = 2000,
    n_folds: int = 5,
) -> ToxicityChain:
    """Train a chain on the binary ``categories`` columns of ``labels``, in order, joining ``docs`` on ``doc_id``.

    At most ``sample_per_class`` documents are sampled per label combination, and each model uses balanced class
    weights. A null label is ignored for that category only. Conflicting labels for an id resolve to 1. Texts with
    no words are dropped, repeated examples are deduplicated, and identical texts are assigned to the same fold.
    """
    if not categories or n_folds < 2:
        raise ValueError("A chain needs a category and at least two folds")

    def fit(training_set: pa.Table) -> pa.Table:
        models = _fit_chain(
            training_set.sort_by([("text_hash", "ascending"), ("label", "ascending")]),
            n_folds,
        )
        return pa.table({"links": [[model._asdict() for model in models]]})

    with working_space(docs.sparkSession):
        fitted = (
            _build_training_set(docs, labels, categories, sample_per_class)
            .groupBy()
            .applyInArrow(fit, _CHAIN_SCHEMA)
            .collect()
        )
    models = [
        CategoryClassifier(np.array(features, np.int32), np.array(weights))
        for row in fitted
        for features, weights in row.links
    ]
    return ToxicityChain(tuple(categories), models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<category>`` probability per category and ``is_toxic``, true if the last is at least ``threshold``.

    Texts are scored in full, without a shuffle. Probabilities are 0 for texts that are null or have no words, and
    for all texts if there was no labelled data. Duplicate rows get the same result. Existing columns are preserved
    unless they share a name with an output column. Empty input yields empty output.
    """
    probs = chain.predict(col("text"))
    columns = {f"p_{category}": probs[category] for category in chain.categories}
    return docs.withColumns(
        columns | {"is_toxic": probs[chain.categories[-1]] >= threshold}
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, without adding columns."""
    return docs.filter(chain.predict(col("text"))[chain.categories[-1]] < threshold)


def _build_training_set(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], per_class: int
) -> DataFrame:
    """Return word features for a stratified sample. ``label`` has one character per category: 0, 1 or ``?``."""
    max_labels = [F.max(col(category).cast("boolean")) for category in categories]
    label_chars = [
        when(label, "1").when(~label, "0").otherwise("?") for label in max_labels
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(concat(*label_chars).alias("label"))
        .filter(col("label").rlike("[01]"))
    )
    sampled = stratified_sample(
        store(labelled.join(docs.select("doc_id"), "doc_id", "left_semi")),
        "doc_id",
        per_class,
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("label", "text")
    )
    texts = texts.filter(col("text").rlike(r"\p{L}")).distinct()
    vector = map_texts(_summed_word_features, col("text"), SPARSE_VECTOR)
    return texts.select(
        "label", xxhash64("text").alias("text_hash"), vector.alias("vector")
    )


def _fit_chain(training_set: pa.Table, n_folds: int) -> list[CategoryClassifier]:
    matrix = SparseMatrix.from_arrow(training_set["vector"])
    unique_features, doc_freq = np.unique(matrix.features, return_counts=True)
    vocabulary = unique_features[doc_freq > 1]
    matrix = matrix.only(vocabulary)
    fold_ids = training_set["text_hash"].to_numpy() % n_folds

    models, oof_probs = [], []
    for label_chars in np.array(
        [list(label) for label in training_set["label"].to_pylist()]
    ).T:
        is_labelled = label_chars != "?"
        is_positive = label_chars == "1"
        model = _fit_classifier(
            matrix, len(vocabulary), oof_probs, is_positive, is_labelled
        )
        models.append(CategoryClassifier(vocabulary[model.features], model.weights))
        oof_margins = np.zeros(len(training_set))
        for holdout_mask in (fold_ids == fold for fold in range(n_folds)):
            model = _fit_classifier(
                matrix,
                len(vocabulary),
                oof_probs,
                is_positive,
                is_labelled & ~holdout_mask,
            )
            oof_margins[holdout_mask] = model.margins(matrix, oof_probs)[holdout_mask]
        oof_probs.append(sigmoid(oof_margins))
    models[-1].weights[-1] -= find_best_threshold(
        oof_margins[is_labelled], is_positive[is_labelled], _FALSE_POSITIVE_COST
    )
    return models


def _fit_classifier(
    matrix: SparseMatrix,
    n_features: int,
    prev_probs: Sequence[np.ndarray],
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression on features scaled by their log-count ratios (Wang and Manning, 2012).

    Features without a positive ratio are dropped, so the many neutral words in a long text cannot inflate its score.
    """
    log_ratios = _log_count_ratios(matrix, n_features, is_positive, train_mask)
    top_features = np.argsort(-log_ratios, kind="stable")[:_MAX_FEATURES]
    features = np.sort(top_features[log_ratios[top_features] > 0])
    scale = log_ratios[features]
    selected = matrix.only(features)
    scaled = selected._replace(values=selected.values * scale[selected.features])
    dense = _add_intercept(prev_probs, matrix.n_rows)
    weights = fit_linear(
        scaled,
        len(features),
        dense,
        is_positive,
        _INVERSE_REGULARISATION * balanced_weights(is_positive, train_mask),
        logistic,
    )
    weights[: len(features)] *= scale
    return CategoryClassifier(features, weights)


def _log_count_ratios(
    matrix: SparseMatrix,
    n_features: int,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Return a lower confidence bound on each feature's log-count ratio between positive and negative texts."""
    class_masks = train_mask & is_positive, train_mask & ~is_positive
    doc_freqs = [
        np.bincount(matrix.features[mask[matrix.rows]], minlength=n_features)
        for mask in class_masks
    ]
    pos_counts, neg_counts = (counts + 0.5 for counts in doc_freqs)
    log_ratio = np.log(
        pos_counts / neg_counts * (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + 1)
    )
    return np.where(
        doc_freqs[0] > 1,
        log_ratio - _UNCERTAINTY_PENALTY * np.sqrt(1 / pos_counts + 1 / neg_counts),
        0,
    )


def _add_intercept(columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    return np.column_stack([*columns, np.ones(n_rows)])


def _word_features(texts: pa.Array) -> SparseMatrix:
    """Build hashed features with one entry per word or stem occurrence, weighted by ``1 / sqrt(n_words)``.

    This is a compromise between raw counts, which would make every long text look toxic, and relative frequencies,
    which would make none look toxic.
    """
    codes, offsets = normalise_letters(texts)
    boundaries = np.flatnonzero(np.diff(codes > 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_words = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)

    # Polynomial rolling hash: prefix sums of code * base**position give any substring's hash with one subtraction.
    prefix_sums = np.cumsum(
        codes * np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    )
    inv_powers = np.cumprod(
        np.full(len(codes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )[starts - 1]
    span_ends = [ends, *(np.minimum(starts + length, ends) for length in _STEM_LENGTHS)]
    hashes = np.concatenate(
        [
            (prefix_sums[end - 1] - prefix_sums[starts - 1]) * inv_powers + np.uint64(n)
            for n, end in enumerate(span_ends)
        ]
    )
    features = (hashes * np.uint64(_HASH_BASE) >> np.uint64(64 - _FEATURE_BITS)).astype(
        np.int32
    )
    rows = np.tile(rows, len(span_ends))
    return SparseMatrix(
        rows, features, (np.maximum(n_words, 1) ** -0.5)[rows], len(texts)
    )


def _summed_word_features(texts: pa.Array) -> pa.Array:
    matrix = _word_features(texts)
    keys, key_indices = np.unique(
        matrix.rows.astype(np.int64) << _FEATURE_BITS | matrix.features,
        return_inverse=True,
    )
    rows, features = np.divmod(keys, 1 << _FEATURE_BITS)
    return SparseMatrix(
        rows, features, np.bincount(key_indices, matrix.values), len(texts)
    ).to_arrow()
