"""Words of many texts as flat numpy arrays, without a Python object per word.

A word is a maximal run of bytes other than the space and 0x09-0x0D.  Words
and word sequences are represented by 64-bit hashes that depend only on their
bytes, so every task on every executor gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


@dataclass
class Words:
    """Words of consecutive texts: text i owns words bounds[i]:bounds[i+1]."""

    data: np.ndarray  # the texts' UTF-8 bytes
    text_bounds: np.ndarray  # byte offsets of the texts
    starts: np.ndarray  # byte offsets of the words
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; `lower` maps A-Z to a-z first."""
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, dtype=U64)
        letters = self.data[~SPACE[self.data]]
        if lower:
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        weights = mix(np.arange(1, lengths.max() + 1, dtype=U64) * U64(BASE))
        return mix(np.add.reduceat((letters.astype(U64) + U64(1)) * weights[place], first) + lengths.astype(U64))

    def windows(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words inside one text, and their offsets by text."""
        n = len(hashes)
        counts = np.maximum(np.diff(self.bounds) - (k - 1), 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        if not offsets[-1]:
            return np.zeros(0, dtype=U64), offsets
        sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(hashes * powers(BASE, n), dtype=U64)])
        whole = mix((sums[k:] - sums[:-k]) * powers(BASE_INVERSE, n - k + 1))
        at = np.arange(offsets[-1]) + np.repeat(self.bounds[:-1] - offsets[:-1], counts)
        return whole[at], offsets


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 2_000_000) -> Iterator[tuple[int, int, Words]]:
    """The words of `column` in slices of whole texts: first row, row after the last, words.

    A slice holds about `most_bytes` bytes, or one longer text.  NULL texts
    have no words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, split_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split_words(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    in_word = ~SPACE[data]
    begins, stops = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    stops[:-1] &= ~in_word[1:]
    edges = text_bounds[(text_bounds > 0) & (text_bounds < len(data))]
    begins[edges] = in_word[edges]
    stops[edges - 1] = in_word[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, text_bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, text_bounds))


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return values.view(np.int64)
