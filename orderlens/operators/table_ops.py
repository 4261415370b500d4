"""Table changes expressed as new DataFrames: add, drop and retype columns,
overwrite values everywhere or where a condition holds, and a column data
check.  Nothing is changed in place; a stored table is replaced only by
writing a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _require(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


def typed_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce loaded rows to a declared schema: the schema's columns, by name
    and in its order, each converted with `try_cast`, so a value that does not
    convert becomes NULL instead of failing the load."""
    _require(df, schema.fieldNames())
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def add_columns(df: DataFrame, columns: dict[str, T.DataType | str]) -> DataFrame:
    """Append all-NULL typed columns.  Adding an existing name is an error."""
    clash = [n for n in columns if n in df.columns]
    if clash:
        raise ValueError(f"column(s) already exist: {', '.join(clash)}")
    return df.withColumns({n: F.lit(None).cast(t) for n, t in columns.items()})


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column that must exist."""
    _require(df, [name])
    return df.drop(name)


def retype_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Change a column's type and convert its values.  A decimal going to an
    integer type is rounded half away from zero first, not truncated."""
    _require(df, [name])
    target = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    current = df.schema[name].dataType
    value = F.col(name)
    if isinstance(current, T.DecimalType) and isinstance(target, T.IntegralType):
        value = F.round(value, 0)
    return df.withColumn(name, value.cast(target))


def update_columns(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Overwrite columns in every row, each cast to the column's existing
    type.  Assignments apply from left to right, so a right-hand side sees the
    columns already overwritten; unknown names fail."""
    return update_where(df, assignments, None)


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column | None) -> DataFrame:
    """Overwrite columns where `cond` holds; other rows keep their values.
    A NULL condition leaves the row unchanged.  The condition sees the old row,
    each right-hand side the columns already overwritten."""
    _require(df, assignments)
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = "_chosen_" + "_".join(df.columns)
    updated = df if cond is None else df.withColumn(chosen, cond)
    for name, expr in assignments.items():
        value = expr.cast(types[name])
        updated = updated.withColumn(name, value if cond is None else F.when(F.col(chosen), value).otherwise(F.col(name)))
    return updated.select(df.columns)


def describe_column(df: DataFrame, *names: str) -> DataFrame:
    """Data check per column: declared type, rows and NULL rows.

    Returns `column_name, data_type, row_count, null_count`, computed in one
    aggregation pass over the table.
    """
    cols = list(names) or df.columns
    _require(df, cols)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(f"__null_{i}").cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries))
