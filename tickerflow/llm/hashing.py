"""Vectorised 64-bit hashing of words and n-grams over batches of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 constants: the increment, shifts and multipliers.
_INCREMENT = 0x9E3779B97F4A7C15
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


class HashedWords(NamedTuple):
    """Tokenised texts: distinct word hashes, each word's index into ``hashes`` in order, and word counts per text."""

    hashes: np.ndarray
    positions: np.ndarray
    per_text: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace, and hash each distinct word once."""
    buffers = [text.as_buffer() for text in texts]
    data = np.frombuffer(b" ".join([b"", *buffers, b""]).lower(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    distinct_words, positions = distinct_segments(
        data[in_word], np.append(0, np.cumsum(ends - starts))
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in buffers)])
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return HashedWords(hashes, positions, np.diff(starts.searchsorted(text_offsets)))


def distinct_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``data`` at ``offsets`` and return the distinct byte strings and each segment's index into them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        segments.dictionary.to_numpy(zero_copy_only=False),
        segments.indices.to_numpy(),
    )


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each sequence of unsigned integers. The n-th column holds the n-th element of every sequence."""
    state = np.uint64(0)
    for column in columns:
        state = state + column
        state += np.uint64(_INCREMENT)
        for shift, multiplier in _MIX_ROUNDS:
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        state ^= state >> np.uint64(_LAST_SHIFT)
    return state


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
