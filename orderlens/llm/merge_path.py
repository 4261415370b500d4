"""Merge two sorted arrays in equal pieces that do not need each other.

Merging `a` and `b` takes len(a) + len(b) steps.  After d of them, i values of
`a` and d - i values of `b` are used; a binary search finds i without merging.
So the merge is cut after every `piece` steps, and all pieces advance side by
side, one numpy operation moving each of them by one step.
"""

from __future__ import annotations

import numpy as np


def split_path(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many values of `a` are among the first `steps` merged ones; of equal values, `a` comes first."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = np.zeros(len(steps), dtype=bool)
        taken[open_] = a[middle[open_]] <= b[(steps - middle - 1)[open_]]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of overlapping segments, given the ends of two divisions of one range.

    Both divisions start at 0, have no empty segments and end at the same place.
    """
    total = len(a_ends) + len(b_ends)
    first = np.arange(0, total, piece)
    i = split_path(a_ends, b_ends, first)
    j = first - i
    beyond = np.full(piece, np.iinfo(np.int64).max)  # lets the last piece run on
    a, b = np.concatenate([a_ends, beyond]), np.concatenate([b_ends, beyond[:1]])
    path_i, path_j = np.empty((2, piece, len(first)), dtype=np.int64)
    for step in range(piece):
        path_i[step], path_j[step] = i, j
        from_a = a[i] <= b[j]
        i = i + from_a
        j = j + ~from_a
    i, j = path_i.T.ravel()[:total], path_j.T.ravel()[:total]
    # Where both end together, the step for `b` comes after the one for `a` and finds no overlap.
    new = (i < len(a_ends)) & ((i == 0) | (a[i - 1] < b[j]))
    return i[new], j[new]
