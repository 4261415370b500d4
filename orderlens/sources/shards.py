"""Raw shard readers.

Each shard is read with its declared schema, never an inferred one.  A shard
that lacks a declared column, for example because it was renamed, fails with an
error instead of reading as NULLs.
Column pruning and filters reach the Parquet scan because reads stay lazy.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import RAW_SHARDS


def shard_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# Shards found complete, as (application id, path).
_complete: set[tuple[str, str]] = set()


def require_columns(spark: SparkSession, source_dir: str, names: Iterable[str]) -> None:
    """Raise if a stored shard lacks one of its declared columns.

    Looking at a shard's stored schema takes a Spark job, so the shards are
    looked at side by side, and a complete one only once per application.
    """
    application = spark.sparkContext.applicationId
    unseen = [n for n in names if (application, shard_path(source_dir, n)) not in _complete]
    if not unseen:
        return

    def missing(name: str) -> list[str]:
        stored = {c.lower() for c in spark.read.parquet(shard_path(source_dir, name)).columns}
        return [c for c in RAW_SHARDS[name].names if c.lower() not in stored]

    with ThreadPoolExecutor(len(unseen)) as pool:
        for name, lacking in zip(unseen, pool.map(missing, unseen)):
            if lacking:
                raise ValueError(f"shard {name} has no column {', '.join(lacking)}")
            _complete.add((application, shard_path(source_dir, name)))


def read_shard(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw shard (for example 'orders_b') with its declared schema."""
    require_columns(spark, source_dir, [name])
    return spark.read.schema(RAW_SHARDS[name]).parquet(shard_path(source_dir, name))


def read_entity(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Both shards of an entity whose shards share one schema, as one scan.

    Spark reads the two files as a single relation with the declared schema
    (columns matched by name), which is a bag union of their rows; small
    files are packed into the same read tasks.
    """
    schema = RAW_SHARDS[f"{entity}_a"]
    if RAW_SHARDS[f"{entity}_b"] != schema:
        raise ValueError(f"the shards of {entity} differ in schema; read them one by one")
    require_columns(spark, source_dir, [f"{entity}_a", f"{entity}_b"])
    return spark.read.schema(schema).parquet(shard_path(source_dir, f"{entity}_a"), shard_path(source_dir, f"{entity}_b"))


def read_shards(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All ten raw shards, by name."""
    require_columns(spark, source_dir, RAW_SHARDS)
    return {name: read_shard(spark, source_dir, name) for name in RAW_SHARDS}


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by (optionally schema-qualified) name."""
    return spark.table(name)


def stream_shard(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw shard as a stream: every Parquet file `<name>*.parquet` that
    appears in `source_dir`, and every part file in a folder of such a name, is
    read once, in arrival order, with the declared schema."""
    reader = spark.readStream.schema(RAW_SHARDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")
