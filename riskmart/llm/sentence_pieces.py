"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

The distinct space-prefixed words in a batch are sorted, which is equivalent to a depth-first traversal of their
trie. A stack holds the forward score of each prefix of the current word, so the next word only needs to process
the characters after their common prefix.

In a unigram model, any piece may follow any other. In a BPE model, two pieces may be adjacent only if applying BPE
merges to their concatenation yields the same two pieces. The model's own encoding is the only path that satisfies
this constraint (Berglund and van der Merwe, 2023), so the ids match those a language model was trained on.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when

from riskmart.llm.piece_model import PieceModel
from riskmart.llm.texts import (
    BATCH_BYTES,
    WordCache,
    limit_arrow_batch_size,
    chunk_slices,
    map_texts,
    sizes_to_offsets,
)

_CHUNK_PIECES = 1 << 20
_CACHE_SIZE = 1 << 17
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_FALLBACK_PENALTY = 10.0


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode ``text`` into a ``piece_ids`` column without a shuffle.

    With ``verify``, the ids are decoded in the same task and ``round_trip`` records whether they match the text.

    Texts and words are never truncated. Null text yields null and empty text yields an empty array.
    Out-of-vocabulary characters use byte fallback, as does a literal word boundary marker so that it survives
    decoding. Ties between paths go to the longer final piece. Duplicate rows get the same ids. Existing columns
    are preserved unless they share a name with an output column. Empty input yields empty output.
    """
    codec = _Codec(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        round_trip = (
            pc.equal(codec.decode(ids), texts.cast(pa.binary()))
            if verify
            else pa.nulls(len(ids), pa.bool_())
        )
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    encoded = map_texts(
        encode, col("text"), "ids array<int>, round_trip boolean", BATCH_BYTES
    )
    columns = {"piece_ids": when(col("text").isNotNull(), encoded["ids"])}
    return docs.withColumns(
        columns | {"round_trip": encoded["round_trip"]} if verify else columns
    )


def decode_pieces(df: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``piece_ids`` to text in the column ``into``, replacing that column if it exists.

    A null array yields null. Control pieces and null or unknown ids are skipped. Invalid UTF-8 bytes become
    replacement characters.
    """
    codec = _Codec(model)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    limit_arrow_batch_size(df.sparkSession)
    text = make_valid_utf8(decode("piece_ids").cast("string"))
    return df.withColumn(into, when(col("piece_ids").isNotNull(), text))


class _Codec:
    """Encoder and decoder whose lookup tables and caches are built lazily in the task that uses them."""

    def __init__(self, model: PieceModel):
        self._model = model

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        empty_id = len(self._model.spellings)

        def decode_chunk(chunk: slice) -> pa.BinaryArray:
            flat_ids = ids[chunk].flatten().fill_null(empty_id).to_numpy()
            pieces = self._spellings.take(
                np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(sizes_to_offsets(sizes[chunk]), pieces), b""
            )

        decoded = pa.concat_arrays(
            [decode_chunk(chunk) for chunk in chunk_slices(sizes, _CHUNK_PIECES)]
        )
        if not self._model.marks_first_word:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _pretokenize(texts, self._model.marks_first_word)
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        paths = self._best_paths(words.take(order).to_numpy(zero_copy_only=False))
        ids, offsets = array("i"), array("i", [0])
        for path in paths:
            ids.extend(path)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(offsets), np.array(ids)).take(
            np.argsort(order)
        )

    def _best_paths(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        advance = self._advance
        may_follow = self._may_follow
        # One entry per prefix of the current word: (best score, last piece on that path, ``_advance`` state).
        forward = [(0.0, "", "")]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del forward[prefix_len + 1 :]
            state = forward[-1][2]
            for char in word[prefix_len:]:
                state, candidates = advance(state, char)
                best_score, best_piece = -inf, char
                for piece, length, score in candidates:
                    prefix_score, prev_piece, _ = forward[-length]
                    if prefix_score + score > best_score and may_follow(
                        prev_piece, piece
                    ):
                        best_score = prefix_score + score
                        best_piece = piece
                forward.append((best_score, best_piece, state))
            prev_word = word

            path, end = [], len(word)
            while end:
                piece = forward[end][1]
                end -= len(piece)
                if piece in ids:
                    path.append(ids[piece])
                else:
                    path.extend(byte_ids[byte] for byte in reversed(piece.encode()))
            yield path[::-1]

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        return pa.array([*self._model.spellings, b""], pa.binary())

    @cached_property
    def _ids_of(self) -> WordCache:
        return WordCache(self._encode_words, pa.list_(pa.int32()))

    @cached_property
    def _scores(self) -> dict[str, float]:
        return {
            piece: self._model.scores[piece_id]
            for piece, piece_id in self._model.ids.items()
        }

    @cached_property
    def _advance(self):
        """Cached transition function from a state and character to the next state and the pieces ending there,
        longest first. The state is the longest suffix of the input that is a prefix of some piece.
        """
        scores = self._scores
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY

        @lru_cache(_CACHE_SIZE)
        def advance(state: str, char: str) -> tuple[str, list[tuple[str, int, float]]]:
            suffixes = [state[start:] + char for start in range(len(state) + 1)]
            pieces = [
                suffix for suffix in suffixes if suffix in scores or suffix == char
            ]
            candidates = [
                (piece, len(piece), scores.get(piece, fallback_score))
                for piece in pieces
            ]
            return (
                next((suffix for suffix in suffixes if suffix in prefixes), ""),
                candidates,
            )

        return advance

    @cached_property
    def _may_follow(self):
        if self._model.is_bpe:
            return lru_cache(_CACHE_SIZE)(partial(_is_valid_bpe_pair, self._scores))
        return lambda before, piece: True


def _is_valid_bpe_pair(scores: dict[str, float], before: str, piece: str) -> bool:
    """Check whether BPE merges (highest score first, leftmost on ties) rebuild both pieces from their characters."""
    symbols = list(before + piece)
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores)
        if best_score == -inf:
            break
        merge_index = pair_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)
    return symbols == ([before, piece] if before else [piece])


def _pretokenize(
    texts: pa.Array, add_prefix_space: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of spaces. Return the words, with leading spaces, and each text's word offset."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " " if add_prefix_space else "")
    prefixed_texts = pc.binary_join_element_wise(prefix, texts.cast(pa.string()), "")
    text_starts = sizes_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    data = prefixed_texts.buffers()[2]
    is_space = np.frombuffer(data, np.uint8, text_starts[-1]) == ord(" ")
    is_word_start = np.zeros(len(is_space) + 1, bool)
    is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), data
    )
    return words.dictionary_encode(), np.searchsorted(word_starts, text_starts)
