"""Mixed sources: targets, words taken, reruns."""

import random
from collections import Counter

import pytest

from orderlens.llm.mixing import capped_targets, find_thresholds, mix_sources, rising_weights, word_count
from tests.llm.texts import SCHEMA, corpus


def test_capped_targets_share_the_excess():
    assert capped_targets([100, 100, 100], [1, 2, 3], 3) == pytest.approx([50, 100, 150])
    assert capped_targets([10, 100, 190], [3, 2, 1], 3) == pytest.approx([30, 180, 90])
    assert capped_targets([0, 5], [1, 1], 3) == [0, 5]
    assert capped_targets([], [], 3) == []


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), None, ["a", "b", "b", "c", None][i % 5] if i % 3 else "a", None) for i in range(9000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(table, "doc_id", "source", word_count("text"), rising_weights).collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 10 for s, t in target.items())
    again = mix_sources(table.repartition(7), "doc_id", "source", word_count("text"), rising_weights).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)


def nearest_threshold(rows, budget):
    """The hash below which the sizes come nearest to the budget, by sorting all rows."""
    total, best = 0, (budget, 0)
    for value, size in sorted(rows):
        total += size
        best = min(best, (abs(total - budget), value + 1))
    return best[0]


def test_thresholds_equal_a_sort(spark):
    rng = random.Random(7)
    rows = [(str(rng.randrange(300)), rng.getrandbits(36), rng.randint(0, 50)) for _ in range(6000)]
    table = spark.createDataFrame(rows, "source string, hash long, size long")
    sources = sorted({r[0] for r in rows})
    own = {s: [r[1:] for r in rows if r[0] == s] for s in sources}
    budgets = [rng.choice([0.0, 1.5, rng.random() * 600, 10_000.0]) for _ in sources]
    for source, budget, threshold in zip(sources, budgets, find_thresholds(table, sources, budgets)):
        taken = sum(size for value, size in own[source] if value < threshold)
        assert abs(taken - budget) == pytest.approx(nearest_threshold(own[source], budget))


def test_odd_and_empty_tables(spark):
    rows = corpus()
    found = mix_sources(spark.createDataFrame(rows + rows[:2], SCHEMA), "doc_id", "source", word_count("text"), rising_weights).collect()
    assert len(found) == len(rows) + 2
    assert mix_sources(spark.createDataFrame([], SCHEMA), "doc_id", "source", word_count("text"), rising_weights).collect() == []
