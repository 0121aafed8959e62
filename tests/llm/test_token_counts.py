"""Tests that the WordPiece automaton's token counts match greedy longest-match tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from riskmart.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

VOCAB_PIECE_SETS = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25
)


def count_wordpiece_tokens(
    word: bytes, start_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else start_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 1
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=300)
@given(
    VOCAB_PIECE_SETS,
    VOCAB_PIECE_SETS,
    st.booleans(),
    st.lists(st.text("abc", max_size=14).map(str.encode), min_size=5),
)
def test_automaton_matches_greedy_token_count(
    start_pieces, continuation_pieces, include_alphabet, words
):
    if include_alphabet:
        start_pieces, continuation_pieces = start_pieces | {
            b"a",
            b"b",
            b"c",
        }, continuation_pieces | {b"a", b"b", b"c"}
    counter = WordPieceCounter(start_pieces, continuation_pieces)

    assert [counter.count_word(word) for word in words] == [
        count_wordpiece_tokens(word, start_pieces, continuation_pieces)
        for word in words
    ]


def test_edge_case_counts_match_wordpiece_tokenizer(odd_docs, tmp_path):
    stems = [*"etaoinshrdlu12345!漢", *generate_text("vocabulary", 3000).split()]
    vocabulary = list(
        dict.fromkeys(["[UNK]", *stems, *(f"##{stem[:3]}" for stem in stems)])
    )
    (tmp_path / "vocabulary.txt").write_text("\n".join(vocabulary))
    tokenizer = Tokenizer(models.WordPiece.from_file(str(tmp_path / "vocabulary.txt")))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    counter = WordPieceCounter.from_file(tmp_path / "vocabulary.txt")

    rows = count_tokens(odd_docs, counter).collect()

    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "")) for _, text in EDGE_CASE_ROWS
    ]
    assert count_tokens(odd_docs.limit(0), counter).collect() == []


def test_byte_level_vocabulary_has_no_unknown_tokens_at_any_word_length(spark):
    expected_counts = {
        "The quick fox, again.": 6,
        "tokenization": 2,
        "\x01\x02": 2,
        "\x01" * 300_000: 300_000,
    }

    counts_df = count_tokens(
        create_documents_df(spark, enumerate(expected_counts)),
        WordPieceCounter.from_file(),
    )

    assert dict(counts_df.select("text", "n_tokens").collect()) == expected_counts


def test_rejects_unsupported_json_vocabulary(tmp_path):
    (tmp_path / "words.json").write_text('{"decoder": null}')

    with pytest.raises(ValueError):
        WordPieceCounter.from_file(tmp_path / "words.json")
