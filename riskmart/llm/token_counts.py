"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

The vocabulary is a trie over UTF-8 bytes with two roots: one for word-initial pieces and one for continuation
pieces. When a byte has no edge, a failure link points to the node for the suffix left after popping the longest
matching pieces. The number of popped pieces is precomputed, so counting never backtracks.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskmart.llm.texts import (
    BATCH_BYTES,
    WordCache,
    map_texts,
    sizes_to_offsets,
    split_words,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
# A word is either a run of characters other than whitespace and punctuation, or a single punctuation mark.
# ASCII symbols count as punctuation.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")


class WordPieceCounter:
    """Trie-based token counter. A word that greedy matching cannot fully tokenize counts as one unknown token."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_WORD_INSIDE, continuation_pieces),
        ):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_DEAD_END] * len(children)
        self._popped = [0] * len(children)
        # Failure links point to shallower nodes, so breadth-first order processes each link's target first.
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                link = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> WordPieceCounter:
        """Load a vocabulary file with one piece per line (``##`` marks continuations) or a byte-level tokenizer JSON.

        In the JSON format, tokens with a leading space start words, other tokens continue them, and single bytes do
        both. The path defaults to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix != ".json":
            pieces = path.read_bytes().splitlines()
            return cls(
                (p for p in pieces if not p.startswith(b"##")),
                (p[2:] for p in pieces if p.startswith(b"##")),
            )
        tokens = _byte_level_tokens(json.loads(path.read_bytes()))
        initial_pieces = (
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        )
        return cls(
            initial_pieces, (token for token in tokens if not token.startswith(b" "))
        )

    def count(self, text: Column) -> Column:
        """Return a column with the total token count of each text."""
        count_cache = WordCache(self._count_stretches, pa.int32())

        def count_batch(texts: pa.Array) -> pa.Array:
            distinct, codes, offsets = split_words(texts)
            return pa.array(
                np.diff(
                    sizes_to_offsets(count_cache(distinct).to_numpy()[codes])[offsets]
                )
            )

        return map_texts(count_batch, text, "long", BATCH_BYTES)

    def count_word(self, word: bytes) -> int:
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                count = count + pop_counts[node]
                node = failure_links[node]
                if node == _DEAD_END:
                    return 1
            node = child
        while node > _WORD_INSIDE:
            count = count + pop_counts[node]
            node = failure_links[node]
        return 1 if node == _DEAD_END else count

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches an edge. Return its target and the number of pieces popped."""
        count = 0
        while node != _DEAD_END:
            count = count + self._popped[node]
            node = self._failure[node]
            if (child := self._edges.get(node << 8 | byte)) is not None:
                return child, count
        return _DEAD_END, 0

    def _count_stretches(self, spans: pa.Array) -> pa.Array:
        """Count the tokens in each span delimited by ASCII whitespace. Most spans are a single word."""

        def count_span(span: str) -> int:
            if span.isalnum():
                return self.count_word(span.encode())
            return sum(map(self.count_word, map(str.encode, _WORD.findall(span))))

        return pa.array(
            np.fromiter(map(count_span, spans.to_numpy(zero_copy_only=False)), np.int32)
        )


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of ``text``, without a shuffle.

    Texts and words are never truncated. Null, empty and blank texts have 0 tokens. Duplicate rows get the same
    count. Existing columns other than ``n_tokens`` are preserved. Empty input yields empty output.
    """
    return docs.withColumn("n_tokens", counter.count(col("text")))


def _byte_level_tokens(tokenizer: dict) -> list[bytes]:
    """Decode a byte-level tokenizer's vocabulary to raw bytes.

    Visible Latin-1 bytes are stored as themselves, and the rest as consecutive code points starting at U+0100.
    """
    if (tokenizer.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("The JSON file is no byte-level tokenizer")
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
    return [
        token.translate(unicode_to_byte).encode("latin-1")
        for token in tokenizer["model"]["vocab"]
    ]
