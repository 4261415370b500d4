"""Exact top-k search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.top_products import top_products

SCHEMA = "vec_id long, v array<double>, score string"


def expected(rows, is_query, k):
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for q, a in usable:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_equals_all_products(spark, scale):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((900, 12)) * scale, 1 if scale == 1 else 9)
    vectors[100:140] = vectors[7]  # ties
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block in (2048, 7):
        found = top_products(table, "vec_id", "v", F.col("vec_id") % 50 == 0, block=block).collect()
        assert sorted(map(tuple, found)) == expected(rows, lambda i: i % 50 == 0, 5)


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0], None), (1, [-1.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in top_products(table, "vec_id", "v", F.col("vec_id") == 0).collect()] == [(0, 1, 1, -65536)]
    assert top_products(table.where("false"), "vec_id", "v", F.lit(True)).collect() == []
