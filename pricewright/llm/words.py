"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A word is a run of digits, ASCII letters and non-ASCII characters.
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    return values ^ (values >> 32)


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive codes."""
    count = max(len(codes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes += codes[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


class WordBatch:
    """The ASCII-lower-cased words of a batch of texts, indexed consecutively across the batch.

    Text `i` spans the word indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, bytes(8)]).lower()
        word_mask = np.frombuffer(self._data.translate(_IS_WORD_BYTE), np.bool_)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self._edges[::2], text_starts)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, based on its length and first and last eight bytes."""
        starts, ends = self._edges[::2], self._edges[1::2]
        lengths = (ends - starts).astype(np.uint64)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = uint64_view[starts] << unused_bits
        suffixes = uint64_view[np.maximum(ends - 8, starts)] << unused_bits
        return mix64(mix64(prefixes + lengths) + suffixes)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = np.concatenate([[0], self._edges])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return separators_and_words.take(2 * indices + 1).cast(pa.string())
