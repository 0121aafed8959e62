"""NumPy and Arrow utilities for operators that process batches of text in Python."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BATCH_BYTES = 8 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20
_CACHE_BYTES = 32 << 20
_NUM_CODE_POINTS = 0x110000


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class LetterBatch(NamedTuple):
    """Lowercase code points, with 0 for non-word characters and as padding before and after each text."""

    codes: np.ndarray
    offsets: np.ndarray


class WordCache:
    """Size-bounded cache of per-word ``compute`` results. Call it with an array of distinct words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], value_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > _CACHE_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        indices = pc.index_in(words, self._words)
        is_miss = indices.is_null()
        new_words = words.filter(is_miss).cast(pa.string())
        new_indices = len(self._words) + np.arange(len(new_words), dtype=np.int32)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values.take(pc.replace_with_mask(indices, is_miss, new_indices))


def map_texts(
    compute: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
    row_bytes: int = 0,
) -> Column:
    """Apply ``compute`` in an Arrow UDF, passing whole texts in chunks of about ``chunk_bytes``.

    ``compute`` must return one value per text. ``row_bytes`` is a per-row overhead added when sizing chunks. Nulls
    are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + row_bytes
        return pa.concat_arrays(
            [compute(texts[chunk]) for chunk in chunk_slices(sizes, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return process_batch(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES`` unless the session already sets a limit.

    With Spark's default of 64 MB, a single task processing long texts can allocate a gigabyte of buffers.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into evenly sized chunks, each exceeding ``limit`` by at most the size of its last row."""
    offsets = sizes_to_offsets(sizes)
    n_chunks = offsets[-1] // limit + 1
    boundaries = (
        np.flatnonzero(np.diff(offsets[:-1] * n_chunks // (offsets[-1] + 1))) + 1
    )
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive spans to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.values, "")
    encoded = tokens.values.filter(is_nonempty).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def normalise_letters(texts: pa.Array) -> LetterBatch:
    """Convert texts to lowercase code points, mapping everything except letters and combining marks to 0."""
    padded = "\0" + "\0\0".join(texts.to_numpy(zero_copy_only=False)) + "\0"
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.intp)
    lowercase_lookup = np.zeros(_NUM_CODE_POINTS, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return LetterBatch(
        lowercase_lookup[code_points],
        sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2),
    )
