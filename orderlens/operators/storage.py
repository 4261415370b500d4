"""Storing tables.  A target that already exists is never replaced."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def create_table_as(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `target` and return the stored table.

    Fails if `target` exists.  Reading the stored copy back cuts the lineage:
    later queries start from the files, not from the joins that made them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.read.schema(df.schema).parquet(target)


@contextmanager
def bucketed_table(df: DataFrame, target: str, key: str, buckets: int | None = None) -> Iterator[DataFrame]:
    """Store `df` at `target` divided by `key` as a shuffle would divide it.

    Joins on `key` then read the stored side without shuffling it, which pays for
    a table that many joins use; so do groupings by `key` and other columns.  There
    are as many parts as in a shuffle, unless `buckets` says otherwise.  Its name is
    in the catalog until the block ends; the files stay.
    """
    spark = df.sparkSession
    buckets, name = buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.option("path", target).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
