"""Unions, table changes, the column check and CSV round trips."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.table_ops import (
    add_columns,
    describe_column,
    drop_column,
    retype_column,
    update_columns,
    update_where,
)
from orderlens.operators.union import union_all_padded, union_all_positional
from orderlens.sources.csv import csv_export, csv_load
from orderlens.sources.shards import read_shard
from tests.conftest import scale_dir


def test_positional_union_of_unequal_shards_fails(spark):
    src = scale_dir("sf0.001")
    with pytest.raises(AnalysisException, match="NUM_COLUMNS_MISMATCH"):
        union_all_positional(read_shard(spark, src, "orders_a"), read_shard(spark, src, "orders_b"))


def test_padded_union_keeps_every_row(spark):
    src = scale_dir("sf0.001")
    a, b = read_shard(spark, src, "orders_a"), read_shard(spark, src, "orders_b")
    u = union_all_padded([a, b], schemas.ORDERS_B_RAW)
    assert u.columns == schemas.ORDERS_B_RAW.fieldNames()
    assert u.count() == a.count() + b.count()


def test_table_changes(spark):
    df = spark.createDataFrame([(1, Decimal("2.50")), (2, Decimal("-2.50"))], "k int, v decimal(6,2)")
    added = add_columns(df, {"flag": "tinyint"})
    assert added.schema["flag"].dataType.simpleString() == "tinyint"
    with pytest.raises(ValueError):
        add_columns(df, {"k": "int"})
    assert drop_column(added, "flag").columns == ["k", "v"]
    with pytest.raises(ValueError):
        drop_column(df, "missing")
    assert [r.v for r in retype_column(df, "v", "int").collect()] == [3, -3]
    updated = update_columns(df, {"k": F.col("k") * 10})
    assert [r.k for r in updated.collect()] == [10, 20]
    with pytest.raises(ValueError):
        update_columns(df, {"nope": F.lit(1)})
    partial = update_where(df, {"k": F.lit(0)}, F.col("v") > 0)
    assert [r.k for r in partial.collect()] == [0, 2]


def test_updates_apply_from_left_to_right(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped = update_columns(df, {"a": F.col("b"), "b": F.col("a")})
    assert tuple(swapped.collect()[0]) == (2, 2)


def test_describe_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = [tuple(r) for r in describe_column(df).collect()]
    assert got == [("a", "int", 2, 0), ("b", "string", 2, 1)]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    # Made-up values that stress quoting: commas, quotes, spaces, accents, long text.
    rows = [
        ("a,b", "01001", 'say "hi"', " padded ", Decimal("12.30")),
        ("plain", None, "São Paulo", "x" * 400, None),
        ("line\nbreak", "00000", "", "tail ", Decimal("0.00")),
    ]
    schema = "id string, zip string, city string, note string, price decimal(10,2)"
    df = spark.createDataFrame(rows, schema)
    path = csv_export(df, os.path.join(scratch, "out"))
    back = csv_load(spark, path, df.schema, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(AnalysisException):
        csv_export(df, path)
