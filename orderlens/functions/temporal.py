"""Parsing and arithmetic on zoneless times.

All times are TIMESTAMP_NTZ: no session zone and no daylight-saving shift
enters any result.  Functions named `*_sql` return Spark SQL text of the same
expression for use in `selectExpr`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.sql_text import ident, sql_string
from orderlens.functions.text import null_if_marker_sql

# Accepted shapes: 'YYYY-MM-DD HH:MM:SS' with optional fractional seconds, and
# a date 'YYYY-MM-DD' optionally followed by a time of day, also without seconds.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_datetime(c: Column | str) -> Column:
    """CAST(x AS DATETIME): a zoneless timestamp, NULL when it does not parse."""
    return _col(c).try_cast("timestamp_ntz")


def cast_date(c: Column | str) -> Column:
    """CAST(x AS DATE), dropping any time of day; NULL when it does not parse."""
    return _col(c).try_cast("date")


def parse_timestamp_text_sql(name: str) -> str:
    text = f"({null_if_marker_sql(name)})"
    return f"CASE WHEN {text} RLIKE {sql_string(TIMESTAMP_TEXT)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def parse_date_text_sql(name: str) -> str:
    text = f"({null_if_marker_sql(name)})"
    time_ok = f"(length({text}) <= 10 OR try_cast({text} AS TIMESTAMP_NTZ) IS NOT NULL)"
    return (
        f"CASE WHEN {text} RLIKE {sql_string(DATE_TEXT)} AND {time_ok} "
        f"THEN try_cast(substring({text}, 1, 10) AS DATE) END"
    )


def parse_timestamp_text(name: str) -> Column:
    """Raw text to TIMESTAMP_NTZ.  Only 'YYYY-MM-DD HH:MM:SS[.fraction]' of a
    real calendar time parses; markers, zero dates and words give NULL."""
    return F.expr(parse_timestamp_text_sql(name))


def parse_date_text(name: str) -> Column:
    """Raw text to DATE: the calendar date at the start of the text, any time
    part dropped.  Invalid text gives NULL."""
    return F.expr(parse_date_text_sql(name))


def is_valid_timestamp_text(name: str) -> Column:
    """True when the raw text parses as a timestamp."""
    return F.expr(f"({parse_timestamp_text_sql(name)}) IS NOT NULL")


def is_valid_date_text(name: str) -> Column:
    """True when the raw text parses as a date."""
    return F.expr(f"({parse_date_text_sql(name)}) IS NOT NULL")


def elapsed_hours_sql(start: str, end: str) -> str:
    return f"CAST(timestampdiff(HOUR, {ident(start)}, {ident(end)}) AS INT)"


def elapsed_minutes_sql(start: str, end: str) -> str:
    return f"CAST(timestampdiff(MINUTE, {ident(start)}, {ident(end)}) AS INT)"


def elapsed_hours(start: str, end: str) -> Column:
    """Complete hours from start to end, truncated toward zero (INT)."""
    return F.expr(elapsed_hours_sql(start, end))


def elapsed_minutes(start: str, end: str) -> Column:
    """Complete minutes from start to end, truncated toward zero (INT)."""
    return F.expr(elapsed_minutes_sql(start, end))


def month_label_sql(name: str) -> str:
    return f"date_format({ident(name)}, 'yyyy-MM')"


def month_label(name: str) -> Column:
    """'yyyy-MM' text of a timestamp; NULL for NULL."""
    return F.expr(month_label_sql(name))


def compare_temporal(a: Column | str, op: str, b: Column | str) -> Column:
    """Compare a timestamp with a timestamp or a date.  A date compares as
    midnight at the start of that day."""
    left, right = _col(a), _col(b).cast("timestamp_ntz")
    ops = {
        ">": left > right,
        ">=": left >= right,
        "<": left < right,
        "<=": left <= right,
        "=": left == right,
        "<>": left != right,
    }
    return ops[op]
