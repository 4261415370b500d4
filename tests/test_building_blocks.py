"""Projections, equality filters, named subqueries, CASE, exact averages,
sum-over-distinct ratios and typed coercion, on small hand-built rows that
include NULLs, repeated rows and values that do not convert."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from orderlens.operators.aggregate import aggregate_ratio, average
from orderlens.operators.projection import filter_equals, named_subquery, project_alias
from orderlens.operators.table_ops import typed_table


@pytest.fixture()
def lines(spark):
    rows = [
        ("o1", "delivered", 3, Decimal("10.00")),
        ("o1", "delivered", 3, Decimal("10.00")),
        ("o2", "Delivered", 4, Decimal("5.50")),
        ("o3", None, None, None),
        ("o4", "delivered ", 2, Decimal("1.25")),
        (None, "delivered", 1, Decimal("2.00")),
    ]
    schema = "order_id string, status string, days int, value decimal(10,2)"
    return spark.createDataFrame(rows, schema)


def test_project_alias(lines):
    renamed = project_alias(lines, ["value", "order_id"], {"value": "total_payment_value"})
    assert renamed.columns == ["total_payment_value", "order_id"]
    with pytest.raises(ValueError):
        project_alias(lines, ["order_id"], {"value": "x"})


def test_filter_equals_is_exact_and_skips_null(lines):
    got = sorted(r.order_id or "" for r in filter_equals(lines, "status", "delivered").collect())
    # Case and a trailing space differ; the NULL-status row never matches.
    assert got == ["", "o1", "o1"]


def test_named_subquery(spark, lines):
    df = named_subquery(
        spark,
        "SELECT status, count(*) AS n FROM {t} WHERE status IS NOT NULL GROUP BY status",
        t=lines,
    )
    assert {r.status: r.n for r in df.collect()} == {"delivered": 3, "Delivered": 1, "delivered ": 1}


def test_average_is_exact_decimal(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    row = df.agg(average("x").alias("m"), average("x", 2).alias("r")).first()
    assert row.m == Decimal("1.66666666666666666667")
    assert row.r == 1.67
    empty = spark.createDataFrame([(None,)], "x int").agg(average("x", 2).alias("r")).first()
    assert empty.r is None


def test_aggregate_ratio_sums_rows_over_distinct_keys(lines):
    row = lines.agg(aggregate_ratio("value", "order_id", places=2).alias("v")).first()
    # (10 + 10 + 5.50 + 1.25 + 2.00) / 4 distinct non-NULL ids = 7.1875
    assert row.v == 7.19
    pct = lines.agg(aggregate_ratio("days", "order_id", factor=100, places=5).alias("p")).first()
    assert pct.p == 325.0


def test_typed_table_coerces_and_nulls_bad_values(spark):
    raw = spark.createDataFrame(
        [("1", "2018-01-02 03:04:05", "9.99", "extra"), ("x", "2018-02-30 00:00:00", "abc", None)],
        "n string, t string, v string, other string",
    )
    schema = T.StructType(
        [
            T.StructField("t", T.TimestampNTZType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("v", T.DecimalType(10, 2)),
        ]
    )
    typed = typed_table(raw, schema)
    assert typed.schema == schema
    rows = typed.collect()
    assert rows[0].n == 1 and rows[0].v == Decimal("9.99")
    assert rows[1].n is None and rows[1].t is None and rows[1].v is None
    with pytest.raises(ValueError):
        typed_table(raw.drop("v"), schema)
