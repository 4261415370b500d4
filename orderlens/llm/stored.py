"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.storage import create_table_as
from orderlens.session import new_run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under `spark.checkpoint.dir` and read it back.

    Later steps start from these files, so a lost executor costs only the step
    that was running.
    """
    return create_table_as(df, new_run_path(df.sparkSession, name))
