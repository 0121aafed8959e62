"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskmart.llm.texts import sizes_to_offsets, split_words

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
    ``shingle_size`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = (hashes + padded[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return [
        _sorted_distinct(hashes[start:end].view(np.int64))
        for start, end in zip(starts, ends, strict=True)
    ]


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
