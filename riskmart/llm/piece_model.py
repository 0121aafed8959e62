"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\u2581"

# Field numbers and enum values from the model file's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_ALGORITHM = 3
_NORMALIZER_RULES = 2
_NORMALIZER_ADDS_MARK = 3
_NORMALIZER_SQUEEZES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``ids`` maps normal pieces to their ids, with the word boundary marker replaced by a space. ``scores`` and
    ``spellings`` (the decoded bytes of each piece) are indexed by id, and ``byte_ids`` by byte value.
    """

    ids: Mapping[str, int]
    scores: Sequence[float]
    spellings: Sequence[bytes]
    byte_ids: Sequence[int]
    is_bpe: bool
    marks_first_word: bool

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> PieceModel:
        """Load a lossless unigram or BPE model: one with byte fallback and no normalisation or user-defined symbols.

        ``path`` defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        """
        fields = list(
            _fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
                ).read_bytes()
            )
        )
        algorithm = dict(_fields(dict(fields)[_MODEL_TRAINER])).get(
            _TRAINER_ALGORITHM, _UNIGRAM
        )
        normalizer = dict(_fields(dict(fields)[_MODEL_NORMALIZER]))
        if normalizer.get(_NORMALIZER_RULES) or normalizer.get(
            _NORMALIZER_SQUEEZES, True
        ):
            raise ValueError(
                "The model normalises texts, so decoding could not restore them"
            )

        ids = {}
        scores = []
        decoded_pieces = []
        byte_ids = {}
        for piece in (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _MODEL_PIECE
        ):
            text = piece[_PIECE_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            piece_type = piece.get(_PIECE_TYPE, _NORMAL)
            if piece_type == _NORMAL and " " not in text.lstrip(" "):
                ids[text], piece_bytes = len(scores), text.encode()
            elif piece_type == _BYTE:
                piece_bytes = bytes([int(text.strip("<>"), 16)])
                byte_ids[piece_bytes[0]] = len(scores)
            elif piece_type in (_UNKNOWN, _CONTROL):
                piece_bytes = b""
            else:
                raise ValueError(
                    f"The piece {text!r} spans words or is of an unsupported kind"
                )
            scores.append(struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0])
            decoded_pieces.append(piece_bytes)
        if algorithm not in (_UNIGRAM, _BPE) or len(byte_ids) < 256:
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported"
            )
        add_dummy_prefix = bool(normalizer.get(_NORMALIZER_ADDS_MARK, True))
        return cls(
            ids,
            scores,
            decoded_pieces,
            [byte_ids[byte] for byte in range(256)],
            algorithm == _BPE,
            add_dummy_prefix,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
