"""Shards uploaded as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators.storage import create_table_as
from orderlens.schemas import RAW_SHARDS
from orderlens.session import new_run_path
from orderlens.sources.csv import csv_columns, csv_load
from orderlens.sources.shards import shard_path


def read_uploaded_shard(spark: SparkSession, upload_dir: str, name: str) -> DataFrame:
    """The shard `<name>.csv`, one file or a folder of files, with its declared
    schema.  Columns are found by the header; a declared one that is missing is
    an error.

    Texts may hold line breaks, so each file is read by one task: upload large
    shards as many files.
    """
    path = f"{upload_dir.rstrip('/')}/{name}.csv"
    declared = {f.name: f for f in RAW_SHARDS[name].fields}
    header = csv_columns(spark, path)
    missing = [c for c in declared if c not in header]
    if missing:
        raise ValueError(f"shard {name} has no column {', '.join(missing)}")
    schema = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header])
    return csv_load(spark, path, schema, multi_line=True, check_header=True).select(*declared)


def load_uploads(spark: SparkSession, upload_dir: str) -> str:
    """Load the ten uploaded shards into Parquet; returns the folder, which every
    job accepts as its source."""
    source_dir = new_run_path(spark, "uploads")
    for name in RAW_SHARDS:
        create_table_as(read_uploaded_shard(spark, upload_dir, name), shard_path(source_dir, name))
    return source_dir
