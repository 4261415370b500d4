"""Spark SQL text of the column expressions, for building whole projections
in one `selectExpr` call.  The plans are identical to those of the Column
functions; only the number of round trips to the JVM while building differs.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding `text` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
