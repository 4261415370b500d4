"""Marks and bit maps of shingle sets that never lose a similar pair.

Two sets with 100 * intersection >= percent * union differ in at most
(100 - percent) * size // percent shingles, whichever of the two sizes is
taken.  The hash range is cut into a few more parts than that.  A differing
shingle spoils one part, so among one more non-empty parts than there can be
differences, at least one is the same in both sets: its hash is their common
mark.

A bit map holds, for ranges of hashes, whether the number of shingles is odd.
Each bit in which two maps differ stands for a differing shingle, so maps with
too many different bits prove that two sets aren't similar.
"""

from __future__ import annotations

import numpy as np

from orderlens.llm.word_arrays import BASE, U64, mix

# Sets of one level, up to twice the smallest, share a number of parts.  Wide levels mean few sets with marks of two.
LEVELS = 2 ** np.arange(41)
LEAST_BITS, MOST_BITS = 64, 2**17


def most_differences(size, percent: int):
    """Most shingles that only one of two similar sets has, from the size of either."""
    return (100 - percent) * size // percent


def part_marks(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Marks of a sorted set of hashes; similar sets have at least one in common.

    A set takes the levels of all sizes from its own up to the largest similar
    set's.  If too few of its parts hold a shingle, a mark of the level itself
    joins it to the other sets of which this is true.
    """
    if not len(shingles):
        return np.zeros(0, dtype=U64)
    needed = most_differences(len(shingles), percent) + 1
    first, last = np.searchsorted(LEVELS, [len(shingles), 100 * len(shingles) // percent], side="right")
    marks, mixed = [], mix(shingles)
    for level in range(first, last + 1):
        parts = most_differences(int(LEVELS[level]) - 1, percent) + 3
        part = ((shingles >> U64(32)) * U64(parts)) >> U64(32)
        starts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        end = starts[needed] if len(starts) > needed else len(shingles)
        salt = mix(np.array([level], dtype=U64) * U64(BASE))
        marks.append(mix(np.add.reduceat(mixed[:end], starts[:needed]) + salt))
        if len(starts) < needed:
            marks.append(salt)
    return np.concatenate(marks)


def odd_bits(shingles: np.ndarray) -> bytes:
    """Bit map of a set, with at least two bits a shingle up to MOST_BITS."""
    n_bits = min(max(LEAST_BITS, 2 ** int(2 * len(shingles)).bit_length()), MOST_BITS)
    counts = np.bincount((shingles & U64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def maybe_similar(bit_maps: list[bytes], sizes: np.ndarray, pairs: np.ndarray, percent: int) -> np.ndarray:
    """Which of the wanted `pairs` the bit maps don't rule out; no similar pair is ruled out."""
    allowed = most_differences(np.minimum(sizes[:, None], sizes[None, :]), percent)
    pairs = pairs & (np.abs(sizes[:, None] - sizes[None, :]) <= allowed)
    maps = [np.frombuffer(bits, dtype=U64) for bits in bit_maps]
    widths = np.array([len(m) for m in maps])
    found = np.zeros_like(pairs)
    for width in np.unique(widths):
        # A longer map folds to a shorter one, as its hashes' lower bits name the bit.
        rows = np.flatnonzero(widths >= width)
        folded = np.stack([np.bitwise_xor.reduce(maps[i].reshape(-1, width), axis=0) for i in rows])
        for row in np.flatnonzero(widths[rows] == width):
            others = np.flatnonzero(pairs[rows[row], rows])
            differences = np.bitwise_count(folded[others] ^ folded[row]).sum(axis=1, dtype=np.int64)
            near = rows[others[differences <= allowed[rows[row], rows[others]]]]
            found[rows[row], near] = found[near, rows[row]] = True
    return found
