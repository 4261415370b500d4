"""From the master table to the 25-column clean table.

Cleaning keeps the master rows whose required columns are all present,
lowercases five text columns and derives three measures:

* delivery_time: complete hours from purchase to delivery, divided by 24 and
  rounded half away from zero to whole days (35 h 59 min is 1 day, 60 h is 3);
* late_delivery_flag: 1 when delivery is strictly after midnight at the start
  of the estimated day, else 0 (a missing estimate counts as on time);
* approval_time: complete minutes from purchase to approval, NULL when the
  approval is missing or precedes the purchase.

The null filter is a conjunction of IS NOT NULL tests, which Catalyst pushes
below the joins to each source scan.  Every derivation is a projection, so the
whole clean step is one pipelined stage after the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions import cast_date, cast_datetime, elapsed_hours
from orderlens.functions.sql_text import ident

DELIVERED = "delivered"


def not_null_sql(cols: Sequence[str]) -> str:
    return " AND ".join(f"{ident(c)} IS NOT NULL" for c in cols)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    return df.where(F.expr(not_null_sql(cols))) if cols else df


def clean_strict(master: DataFrame) -> DataFrame:
    """The twelve-column null filter: also requires city and state."""
    return filter_not_null(master, schemas.STRICT_REQUIRED)


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Purchase, approval and delivery as timestamps and the estimate as a
    date; a no-op on columns that already have those types."""
    return df.withColumns(
        {
            **{c: cast_datetime(c) for c in schemas.ORDER_TIMESTAMP_COLUMNS},
            "order_estimated_delivery_date": cast_date("order_estimated_delivery_date"),
        }
    )


def standardize_text(df: DataFrame) -> DataFrame:
    """Lowercase status, city, state, category and payment type."""
    return df.withColumns({c: F.lower(c) for c in schemas.LOWERCASED})


PURCHASE, APPROVED, DELIVERED_AT, ESTIMATE = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_timestamp",
    "order_estimated_delivery_date",
)
_HOURS_SQL = f"CAST(timestampdiff(HOUR, {ident(PURCHASE)}, {ident(DELIVERED_AT)}) AS DECIMAL(20,0))"

# Spark SQL text of the derived measures.
DELIVERY_DAYS_SQL = f"CAST(round({_HOURS_SQL} / 24, 0) AS INT)"
DELIVERY_DAYS_FRACTIONAL_SQL = f"CAST(round({_HOURS_SQL} / 24, 2) AS DECIMAL(12,2))"
LATE_FLAG_SQL = (
    f"CAST(CASE WHEN {ident(DELIVERED_AT)} > CAST({ident(ESTIMATE)} AS TIMESTAMP_NTZ) THEN 1 ELSE 0 END AS TINYINT)"
)
APPROVAL_MINUTES_SQL = (
    f"CAST(CASE WHEN {ident(PURCHASE)} <= {ident(APPROVED)} "
    f"THEN timestampdiff(MINUTE, {ident(PURCHASE)}, {ident(APPROVED)}) END AS INT)"
)


def delivery_hours_column():
    """Complete hours from purchase to delivery, truncated toward zero."""
    return elapsed_hours(PURCHASE, DELIVERED_AT)


def delivery_days_fractional_column():
    """Whole delivery hours / 24 to two places, half away from zero."""
    return F.expr(DELIVERY_DAYS_FRACTIONAL_SQL)


def delivery_days_column():
    """Whole delivery hours / 24 to the nearest whole day, half away from zero."""
    return F.expr(DELIVERY_DAYS_SQL)


def late_flag_column():
    """1 when delivered strictly after midnight of the estimated day, else 0."""
    return F.expr(LATE_FLAG_SQL)


def approval_hours_column():
    """Complete hours from purchase to approval, truncated toward zero."""
    return elapsed_hours(PURCHASE, APPROVED)


def approval_minutes_column():
    """Complete minutes from purchase to approval, NULL if approval precedes it."""
    return F.expr(APPROVAL_MINUTES_SQL)


def build_clean(master: DataFrame, profile: str = "strict", lowercase: bool = True) -> DataFrame:
    """The clean table: null filter of `profile` ('strict' or 'core'),
    optional lowercasing, then the three derived measures, built as one
    filter and one projection."""
    if profile not in schemas.REQUIRED_BY_PROFILE:
        raise ValueError(f"unknown profile {profile!r}; use 'strict' or 'core'")
    typed = {
        **{c: f"try_cast({ident(c)} AS TIMESTAMP_NTZ)" for c in schemas.ORDER_TIMESTAMP_COLUMNS},
        ESTIMATE: f"try_cast({ident(ESTIMATE)} AS DATE)",
    }
    if any(master.schema[c].dataType.simpleString() == "string" for c in typed):
        master = master.selectExpr(*[f"{typed.get(c, ident(c))} AS {ident(c)}" for c in master.columns])
    return _cleaned(master.select(schemas.MASTER.names), schemas.REQUIRED_BY_PROFILE[profile], lowercase)


def clean_order_columns(orders: DataFrame) -> DataFrame:
    """Cleaning for rows that hold only the order and customer columns of the
    master table: the strict filter on those, lowercasing and measures."""
    return _cleaned(orders, [c for c in schemas.STRICT_REQUIRED if c in orders.columns], lowercase=True)


def _cleaned(df: DataFrame, required: Sequence[str], lowercase: bool) -> DataFrame:
    derived = {"delivery_time": DELIVERY_DAYS_SQL, "late_delivery_flag": LATE_FLAG_SQL, "approval_time": APPROVAL_MINUTES_SQL}
    exprs = []
    for name in schemas.CLEAN.names:
        if name in derived:
            exprs.append(f"{derived[name]} AS {ident(name)}")
        elif name in df.columns:
            lowered = lowercase and name in schemas.LOWERCASED
            exprs.append(f"{f'lower({ident(name)})' if lowered else ident(name)} AS {ident(name)}")
    return filter_not_null(df, required).selectExpr(*exprs)
