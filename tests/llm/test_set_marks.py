"""Marks and bit maps of similar sets, at the limit of similarity."""

import numpy as np
import pytest

from orderlens.llm.set_marks import maybe_similar, odd_bits, part_marks


def pair_at_limit(rng, size, percent):
    """A set and one that lacks some of its values and has as many others as similarity allows."""
    removed = rng.integers(0, (100 - percent) * size // 100 + 1)
    added = 100 * (size - removed) // percent - size
    values = rng.permutation(np.unique(rng.integers(0, 2**64, size + added, dtype=np.uint64)))
    return np.sort(values[:size]), np.sort(values[removed:])


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_a_mark_and_pass_the_bit_maps(percent):
    rng = np.random.default_rng(3)
    for size in [*range(1, 60)] * 20 + [100, 333, 1000, 5000] * 5:
        a, b = pair_at_limit(rng, size, percent)
        assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        assert np.intersect1d(part_marks(a, percent), part_marks(b, percent)).size
        near = maybe_similar([odd_bits(a), odd_bits(b)], np.array([len(a), len(b)]), ~np.eye(2, dtype=bool), percent)
        assert near[0, 1] and near[1, 0]


def test_bit_maps_rule_out_unlike_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 2**64, 300, dtype=np.uint64)) for _ in range(50)]
    near = maybe_similar([odd_bits(s) for s in sets], np.array([len(s) for s in sets]), ~np.eye(50, dtype=bool), 85)
    assert not near.any()


def test_no_marks_without_shingles():
    assert not len(part_marks(np.zeros(0, dtype=np.uint64), 85))
