"""The clean table stored by purchase month, and corrected month by month.

Months are never changed in place.  Each store or correction writes the months it
touches into a folder of its own, then appends to the table `months` which folder
holds each of them now.  So readers see a correction whole or not at all, a
failed one changes nothing, and the files of all other months stay as they are.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions import month_label
from orderlens.operators.joins import build_master
from orderlens.operators.table_ops import typed_table
from orderlens.operators.union import union_all_aligned
from orderlens.plans.clean import build_clean
from orderlens.plans.consolidate import Entities

MONTH = "purchase_month"
STORED = T.StructType([*schemas.CLEAN.fields, T.StructField(MONTH, T.StringType())])
MONTHS = "purchase_month string, folder string, written long"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_label("order_purchase_timestamp"))


def _write_months(rows: DataFrame, root: str, replaced: DataFrame | None = None) -> None:
    """Write `rows` and make them the content of their months and of those in `replaced`."""
    spark = rows.sparkSession
    folder = f"{root}/{uuid.uuid4().hex}"
    # Adaptive execution gives a month about as many files as its size needs.
    rows.select(STORED.names).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
    filled = spark.read.schema(STORED).parquet(folder).select(MONTH, F.lit(folder).alias("folder")).distinct()
    if replaced is not None:  # a month may have lost all its rows
        filled = filled.unionByName(replaced.select(MONTH, F.lit(None).cast("string").alias("folder")))
    current = filled.groupBy(MONTH).agg(F.max("folder").alias("folder"), F.lit(time.time_ns()).alias("written"))
    current.coalesce(1).write.mode("append").parquet(f"{root}/months")


def store_clean_months(clean: DataFrame, root: str) -> DataFrame:
    """Store the clean table by purchase month under the new folder `root`; returns the stored table."""
    _write_months(_with_month(clean), root)
    return read_clean_months(clean.sparkSession, root)


def read_clean_months(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean table as it is now.  Filters on `purchase_month` skip whole months."""
    months = spark.read.schema(MONTHS).parquet(f"{root}/months")
    current = months.groupBy(MONTH).agg(F.max_by("folder", "written").alias("folder")).where("folder IS NOT NULL")
    folders = current.groupBy("folder").agg(F.collect_list(F.coalesce(MONTH, F.lit(""))).alias("months")).collect()
    parts = [
        spark.read.schema(STORED).parquet(f.folder).where(F.coalesce(MONTH, F.lit("")).isin(f.months)) for f in folders
    ]
    return union_all_aligned(parts or [spark.createDataFrame([], STORED)], STORED.names)


def correct_clean_months(spark: SparkSession, root: str, corrections: DataFrame, entities: Entities) -> DataFrame:
    """Bring corrected order rows into the table under `root`; returns the whole table.

    `corrections` has the columns of the orders table.  The corrected rows of an
    order take the place of all its rows of the same purchase month, so give every
    copy of such a row.  They are joined and cleaned like any other order: an order
    may enter the table or leave it.  Only months with corrections are written.
    Applying the same corrections again changes nothing.
    """
    orders = _with_month(typed_table(corrections, schemas.ORDERS)).where(f"{MONTH} IS NOT NULL AND order_id IS NOT NULL")
    touched = [r[0] for r in orders.select(MONTH).distinct().collect()]
    if touched:
        now = read_clean_months(spark, root).where(F.col(MONTH).isin(touched))
        kept = now.join(orders.select(MONTH, "order_id"), [MONTH, "order_id"], "left_anti")
        master = build_master(orders.drop(MONTH), entities.customers, entities.items, entities.products, entities.payments)
        rows = union_all_aligned([kept, _with_month(build_clean(master))], STORED.names)
        _write_months(rows, root, spark.createDataFrame([(m,) for m in touched], f"{MONTH} string"))
    return read_clean_months(spark, root)
