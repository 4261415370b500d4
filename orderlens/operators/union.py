"""Bag unions of shards.  Duplicates are always kept (UNION ALL); a union is
a plain concatenation of scans and never shuffles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.functions.sql_text import ident


def union_all_positional(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column position.  Shards of unequal width are an error
    (Spark raises NUM_COLUMNS_MISMATCH); names of the first shard win."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_all_aligned(dfs: list[DataFrame], cols: list[str]) -> DataFrame:
    """Concatenate on an explicit column list, matched by name."""
    aligned = [df if df.columns == list(cols) else df.select(*cols) for df in dfs]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def null_pad(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Every column of `schema` in its position; columns `df` lacks are typed
    NULL literals, which the optimizer folds away in later filters."""
    present = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({ident(f.name) if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS {ident(f.name)}"
            for f in schema.fields
        ]
    )


def union_all_padded(dfs: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Concatenate shards whose column sets differ, padding each to `schema`."""
    return reduce(lambda a, b: a.unionByName(b), [null_pad(df, schema) for df in dfs])
