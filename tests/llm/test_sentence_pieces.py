"""Tests that shared-prefix encoding matches SentencePiece's token ids and that decoding is lossless."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from riskmart.llm.piece_model import DEFAULT_MODEL, PieceModel
from riskmart.llm.sentence_pieces import decode_pieces, encode_pieces
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file()


def best_segmentation_score(word: str, scores: dict[str, float]) -> float:
    prefixes = filter(word.startswith, scores)
    return max(
        (
            scores[piece] + best_segmentation_score(word[len(piece) :], scores)
            for piece in prefixes
        ),
        default=0.0,
    )


def test_bpe_encoding_matches_sentencepiece(spark, model):
    rng = random.Random(0)
    fragments = [
        "inter",
        "nation",
        "al",
        "ally",
        " ",
        " ",
        " " * 9,
        "\n",
        "é",
        "Ω",
        "𝔘",
        "漢",
        "<s>",
        "==",
        "1",
        "aa",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(400)] + [
        generate_text("plain", 3000),
        "ab" * 50_000,
        " " * 70,
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )

    encoded = (
        encode_pieces(create_documents_df(spark, enumerate(texts)).coalesce(2), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.piece_ids for row in encoded] == reference_tokenizer.encode(texts)


def test_unigram_encoding_selects_highest_scoring_segmentation(spark):
    rng = random.Random(1)
    pieces = sorted(
        {
            " ",
            "a",
            "b",
            " a",
            " ab",
            *(word[:4] for word in generate_text("pieces", 20, "ab").split()),
        }
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    model = PieceModel(
        ids, list(scores.values()), list(map(str.encode, pieces)), [], False, True
    )
    words = generate_text("words", 200, "ab").split()

    for row in encode_pieces(
        create_documents_df(spark, enumerate(words)).coalesce(1), model
    ).collect():
        assert "".join(pieces[piece_id] for piece_id in row.piece_ids) == f" {row.text}"
        assert sum(model.scores[n] for n in row.piece_ids) == pytest.approx(
            best_segmentation_score(f" {row.text}", scores)
        )


def test_edge_case_rows_round_trip(odd_docs, model):
    decoded = decode_pieces(
        encode_pieces(odd_docs, model, verify=True), model, into="decoded"
    ).collect()

    assert [row.decoded for row in decoded] == [text for _, text in EDGE_CASE_ROWS]
    assert all(row.round_trip for row in decoded)
    assert [row.piece_ids for row in decoded[:2]] == [None, []]
    assert decode_pieces(encode_pieces(odd_docs.limit(0), model), model).collect() == []


def test_decoding_skips_control_and_invalid_ids(spark, model):
    # Deliberately malformed input: a control token, null and out-of-range ids, and a truncated UTF-8 sequence.
    ids = [1, model.ids[" a"], None, -5, 10**6, model.byte_ids[0xC3]]

    assert (
        decode_pieces(create_small_df(spark, [(ids,)], "piece_ids array<int>"), model)
        .first()
        .text
        == "a�"
    )
