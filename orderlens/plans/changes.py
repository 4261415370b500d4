"""The clean table reached by table changes, one after the other, for analysts
who follow or alter the steps.  `build_clean` gives the same rows at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import compare_temporal, elapsed_minutes
from orderlens.operators.table_ops import add_columns, drop_column, retype_column, update_columns, update_where
from orderlens.plans.clean import (
    APPROVED,
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    approval_hours_column,
    delivery_hours_column,
    normalize_timestamps,
    standardize_text,
)


def clean_by_changes(complete: DataFrame) -> DataFrame:
    """Apply the cleaning changes to master rows whose required columns are
    present.  All changes are projections, so Spark runs them in one pass."""
    table = standardize_text(normalize_timestamps(complete))

    table = add_columns(table, {"delivery_time": "int", "late_delivery_flag": "tinyint"})
    table = update_where(table, {"delivery_time": delivery_hours_column()}, F.col(DELIVERED_AT).isNotNull())
    late = F.when(compare_temporal(DELIVERED_AT, ">", ESTIMATE), 1).otherwise(0)
    table = update_columns(table, {"late_delivery_flag": late})

    table = add_columns(table, {"approval_time": "int"})
    table = update_where(table, {"approval_time": approval_hours_column()}, F.col(APPROVED).isNotNull())
    # Whole hours hide most approvals, so the column starts again in minutes.
    table = add_columns(drop_column(table, "approval_time"), {"approval_time": "int"})
    table = update_where(table, {"approval_time": elapsed_minutes(PURCHASE, APPROVED)}, compare_temporal(PURCHASE, "<=", APPROVED))

    # Hours to days; the type leaves room for any number of hours.
    table = retype_column(table, "delivery_time", "decimal(16,6)")
    table = update_columns(table, {"delivery_time": F.col("delivery_time") / 24})
    return retype_column(table, "delivery_time", "int")
