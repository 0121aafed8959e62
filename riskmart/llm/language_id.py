"""Two-stage language identification: predict the language family, then the language within it.

Each stage uses one-vs-one voting among linear SVMs trained on hashed letter n-grams. Within a family, each classifier
is trained on just two closely related languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from riskmart.llm.linear import (
    SPARSE_VECTOR,
    SparseMatrix,
    balanced_weights,
    stratified_sample,
    fit_linear,
    squared_hinge,
)
from riskmart.llm.storage import working_space
from riskmart.llm.texts import normalise_letters, map_texts
from riskmart.operators.joins import force_repartition
from riskmart.sources.workspace import create_small_df

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# Fibonacci hashing constant: the odd 32-bit integer nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its languages grouped by family, and the SVM weights for each one-vs-one class pair."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``; see ``identify_languages``."""
        return map_texts(
            self._predict,
            text,
            "lang_pred string, score double",
            row_bytes=_N_FEATURES // 4,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = _ngram_vectors(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_preds, family_margin = self._vote(self.families, vectors)
            for family_idx, family in enumerate(self.families):
                mask = has_letter & (family_preds == family_idx)
                language_preds, language_margin = self._vote(
                    _singleton_groups(family), vectors[mask]
                )
                languages[mask] = np.array(family, object)[language_preds]
                scores[mask] = np.clip(
                    np.minimum(family_margin[mask], language_margin), 0, 1
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    def _vote(
        self, classes: Sequence[LanguageGroup], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most one-vs-one votes per text, and its minimum margin, which also breaks ties."""
        margins = np.full((len(vectors), len(classes), len(classes)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins[:, i, j] = np.einsum(
                "ij,j->i", vectors, self.machines[classes[i], classes[j]]
            )
            margins[:, j, i] = -margins[:, i, j]
        min_margins = margins.min(axis=2)
        predictions = np.argmax(
            2 * (margins > 0).sum(axis=2) + np.tanh(min_margins), axis=1
        )
        return predictions, min_margins[np.arange(len(vectors)), predictions]


def train_language_model(
    docs: DataFrame,
    sample_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on at most ``sample_per_language`` full texts per ``lang``, fitting each classifier in its own task.

    Rows with a null or undetermined ``lang``, or with no letters, are excluded. Duplicate texts count once.
    """
    spark = docs.sparkSession
    valid_docs = docs.filter(col("lang") != UNDETERMINED).filter(
        col("text").rlike(r"\p{L}")
    )
    with working_space(spark):
        sample = stratified_sample(
            valid_docs.select(col("lang").alias("label"), "text"),
            "text",
            sample_per_language,
        )
        family_by_language = {
            language: (name,)
            for name, languages in families.items()
            for language in languages
        }
        languages_by_family = defaultdict(tuple)
        for (language,) in sorted(sample.filter("draw = 1").select("label").collect()):
            languages_by_family[family_by_language.get(language, language)] += (
                language,
            )

        class_sets = [
            list(languages_by_family.values()),
            *map(_singleton_groups, languages_by_family.values()),
        ]
        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        # Split each family's quota among its languages so that all classifiers have the same sample budget.
        quotas = [
            (
                classifier_id,
                language,
                group == pair[0],
                -(-sample_per_language // len(group)),
            )
            for classifier_id, pair in enumerate(class_pairs)
            for group in pair
            for language in group
        ]
        vector = map_texts(
            _sparse_ngram_vectors,
            col("text"),
            SPARSE_VECTOR,
            row_bytes=_N_FEATURES // 4,
        )
        training_data = sample.join(
            broadcast(
                create_small_df(
                    spark,
                    quotas,
                    "machine int, label string, positive boolean, quota int",
                )
            ),
            "label",
        ).filter("draw <= quota")
        training_data = force_repartition(training_data, "machine").select(
            "machine", "positive", "label", "draw", vector.alias("vector")
        )
        fitted = (
            training_data.groupBy("machine")
            .applyInArrow(_fit_svm, "machine int, weights binary")
            .collect()
        )
    classifiers = {
        class_pairs[classifier_id]: np.frombuffer(weights, np.float32)
        for classifier_id, weights in fitted
    }
    return LanguageModel(list(languages_by_family.values()), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based only on its full ``text``. No shuffle is required.

    The score is the minimum margin of the predicted family and language, clipped to [0, 1]. Null texts and texts with
    no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language that
    sorts first. Duplicate rows get the same result. Existing ``lang_pred`` and ``score`` columns are overwritten, and
    other columns pass through. Empty input produces empty output.
    """
    prediction = model.predict(col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Keep rows with an identified language. If the model has no languages, drop only texts with no letters."""
    has_letter = col("text").rlike(r"\p{L}")
    return docs.filter(
        has_letter
        & (model.predict(col("text"))["score"] >= (min_score if model.families else 0))
    )


def _singleton_groups(languages: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in languages]


def _ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalised square roots of each text's hashed n-gram counts. N-grams include word boundaries."""
    codes, offsets = normalise_letters(texts)
    row_offsets = np.repeat(np.arange(len(texts)) * _N_FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    hashes = np.ones(len(codes), np.uint32)
    in_word = codes > 0
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + np.roll(codes, 1 - length)) * _HASH_MULTIPLIER
        # Count letters, bigrams containing a letter and trigrams centred on a letter, so no n-gram spans two words.
        is_valid = [in_word, in_word | np.roll(in_word, -1), np.roll(in_word, -1)][
            length - 1
        ]
        flat_idx = row_offsets + (hashes >> np.uint32(32 - _FEATURE_BITS))
        counts += np.bincount(flat_idx[is_valid], minlength=len(counts))
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_ngram_vectors(texts: pa.Array) -> pa.Array:
    vectors = _ngram_vectors(texts)
    rows, features = np.nonzero(vectors)
    return SparseMatrix(rows, features, vectors[rows, features], len(texts)).to_arrow()


def _fit_svm(lessons: pa.Table) -> pa.Table:
    """Fit a linear SVM without an intercept, so a text that resembles neither class gets a margin near 0."""
    lessons = lessons.sort_by([("label", "ascending"), ("draw", "ascending")])
    is_positive = lessons["positive"].to_numpy()
    sample_weights = balanced_weights(is_positive, np.ones(len(lessons), bool))
    vectors = SparseMatrix.from_arrow(lessons["vector"])
    no_intercept = np.empty((len(lessons), 0))
    weights = fit_linear(
        vectors, _N_FEATURES, no_intercept, is_positive, sample_weights, squared_hinge
    )
    return pa.table(
        {
            "machine": lessons["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
