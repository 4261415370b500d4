"""Column functions: text normalisation, time parsing and arithmetic, exact
decimal rounding.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from orderlens.functions.numeric import rounded_ratio
from orderlens.functions.temporal import (
    cast_date,
    cast_datetime,
    compare_temporal,
    elapsed_hours,
    elapsed_minutes,
    is_valid_date_text,
    is_valid_timestamp_text,
    month_label,
    parse_date_text,
    parse_timestamp_text,
)
from orderlens.functions.text import accent_fold, null_if_marker

__all__ = [
    "accent_fold",
    "cast_date",
    "cast_datetime",
    "compare_temporal",
    "elapsed_hours",
    "elapsed_minutes",
    "is_valid_date_text",
    "is_valid_timestamp_text",
    "month_label",
    "null_if_marker",
    "parse_date_text",
    "parse_timestamp_text",
    "rounded_ratio",
]
