"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from orderlens.llm.similar_vectors import similar_vector_classes
from tests.llm.brute import components

SCHEMA = "vec_id long, v array<float>, n_links string"


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    vectors = np.concatenate([c + 0.12 * rng.standard_normal((n, 24)) for c, n in zip(centres, [300, 40, *[3] * 38])]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 60, axis=0), vectors[:5] * 1e18])
    ids = rng.permutation(len(vectors)) * 7
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)] + [(100_000 + i, v, None) for i, v in enumerate(odd)]
    exact = vectors.astype(np.float64)
    exact /= np.sqrt((exact**2).sum(axis=1, keepdims=True))
    linked = exact @ exact.T >= 0.95
    np.fill_diagonal(linked, False)
    classes = components(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(linked)])
    expected = {int(i): (int(n), classes[int(i)]) for i, n in zip(ids, linked.sum(axis=1))}
    expected |= {100_000 + i: (0, 100_000 + i) for i in range(len(odd))}
    found = similar_vector_classes(spark.createDataFrame(rows, SCHEMA), "vec_id", "v").collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert similar_vector_classes(spark.createDataFrame([], SCHEMA), "vec_id", "v").collect() == []
