"""Grouping and ranking helpers.

Aggregations are partial on the map side and final after one shuffle on the
group keys.  Ranking uses sort + limit, which Spark plans as
TakeOrderedAndProject: every task keeps only its own top k, so no global sort
and no single-task window over all groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio


def average(c: str, places: int | None = None) -> Column:
    """Mean of an integer or decimal column over its non-NULL values, in exact
    decimal arithmetic (an integer mean is not a DOUBLE average).  With
    `places`, rounded half away from zero and returned as DOUBLE; NULL when
    every value is NULL."""
    if places is None:
        return F.try_divide(F.sum(c).cast("decimal(38,20)"), F.count(c).cast("decimal(18,0)"))
    return rounded_ratio(F.sum(c), F.count(c), places)


def aggregate_ratio(value: str, key: str, factor: int = 1, places: int = 2) -> Column:
    """factor x SUM(value) / COUNT(DISTINCT key) in one aggregation, rounded
    half away from zero to `places`.  The sum runs over rows, so rows that a
    join repeated count again; NULL when no key is present."""
    return rounded_ratio(F.sum(value), F.count_distinct(key), places, factor=factor)


def having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], cond_column: Column, cond) -> DataFrame:
    """Group, then keep groups whose hidden aggregate satisfies `cond`; the
    hidden aggregate is not in the output."""
    grouped = df.groupBy(*keys).agg(*aggs, cond_column.alias("__having"))
    return grouped.where(cond(F.col("__having"))).drop("__having")


def order_by(df: DataFrame, col: str, ascending: bool = True, ties: Sequence[str] = ()) -> DataFrame:
    """Full sort on an output column, then the tie keys ascending, NULL first."""
    first = F.asc_nulls_first(col) if ascending else F.desc_nulls_last(col)
    return df.orderBy(first, *[F.asc_nulls_first(t) for t in ties])


def top_k(df: DataFrame, col: str, k: int, ties: Sequence[str] = (), ascending: bool = False) -> DataFrame:
    """The k rows largest (or smallest) in `col`; rows level at the cut-off
    are chosen by `ties` ascending in byte order, NULL first."""
    return order_by(df, col, ascending, ties).limit(k)
