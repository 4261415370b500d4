"""Projections and filters: picked and renamed columns, string
equality filters and named intermediate results for Spark SQL.

All are plain projections or filters, so Catalyst prunes the unused columns
down to the scan and pushes the filters below joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def project_alias(df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """The columns `cols` in that order, each renamed by `renames` where it
    has an entry (for example price to item_price)."""
    renames = renames or {}
    unknown = [c for c in renames if c not in cols]
    if unknown:
        raise ValueError(f"renamed column(s) not selected: {', '.join(unknown)}")
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in cols])


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose `col` equals `value` exactly (case and spaces count); NULL
    never matches."""
    return df.where(F.col(col) == F.lit(value))


def named_subquery(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL in which `{name}` refers to the DataFrame passed as
    `name`, like a WITH clause naming intermediate results.  The frames stay
    lazy: Spark plans the SQL and the frames as one query."""
    return spark.sql(sql, **frames)
