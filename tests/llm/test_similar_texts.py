"""Near-copy classes of texts against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from orderlens.llm import similar_texts
from orderlens.llm.similar_texts import similar_text_classes
from orderlens.llm.stored import stored
from tests.llm.brute import components, shingles
from tests.llm.texts import SCHEMA, changed, corpus, words


def expected_classes(rows, k, percent):
    sets = {r[0]: shingles(r[1], k) for r in rows}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, k, percent):
    rows = corpus()
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", k, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_classes(rows, k, percent)


def test_no_link_depends_on_sketches(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "MISSED", 0.9)  # one sketch a text, which most pairs at the limit don't share
    rng = random.Random(8)
    bases = [words(rng, rng.randint(5, 150)) for _ in range(60)]
    texts = [" ".join(changed(rng, base, rng.randint(0, 1 + len(base) // 50))) for base in bases for _ in range(4)]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_classes(rows, 4, 85)


@pytest.mark.parametrize("large", [1, 3, 50_000])
def test_texts_of_marks_that_cross_parts(spark, monkeypatch, large):
    monkeypatch.setattr(similar_texts, "LARGE", large)
    part = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    marks = {1: [10, 11], 2: [10, 12], 3: [10], 4: [10, 13], 5: [12, 14], 6: [14, 13], 7: [13, 15], 8: [10]}
    signs = spark.createDataFrame(list(marks.items()), "id long, marks array<long>")
    parts = spark.createDataFrame(list(part.items()), "id long, part long")
    found = similar_texts.crossing_marks(signs, parts).select("component_id", "id", "part").collect()
    assert sorted(map(tuple, found)) == [(12, 2, 1), (12, 5, 5), (13, 4, 1), (13, 6, 5), (13, 7, 7)]


def test_marks_move_once_to_be_compared(spark, monkeypatch):
    plans = []

    def planned(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return stored(df, name)

    monkeypatch.setattr(similar_texts, "stored", planned)
    signs = spark.createDataFrame([(1, [10, 11]), (2, [10, 12])], "id long, marks array<long>")
    similar_texts.crossing_marks(signs, spark.createDataFrame([(1, 1), (2, 2)], "id long, part long"))
    by_mark = [name for name, plan in plans for _ in range(plan.count("hashpartitioning(component_id"))]
    assert by_mark == ["crossing_marks"]


def test_large_group_of_near_copies(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    rows = [(i, " ".join(changed(rng, base, rng.randint(0, 4))), None, None, None) for i in range(500)]
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_classes(rows, 4, 85)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e", None, None, None)] * 2 + [(2, None, None, None, None)] * 2
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1)] * 2 + [(2, 0, 2)] * 2
    assert similar_text_classes(spark.createDataFrame([], SCHEMA), "doc_id", "text").collect() == []
