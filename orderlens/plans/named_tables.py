"""Tables that SQL users query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.sql_text import ident
from orderlens.operators.projection import named_subquery
from orderlens.operators.storage import create_table_as
from orderlens.plans.clean import build_clean
from orderlens.plans.master import CLEAN_CTE_SQL, master_table
from orderlens.session import new_run_path
from orderlens.sources.shards import table_scan


def publish(df: DataFrame, name: str) -> DataFrame:
    """Store `df` and point the catalog view `name` at the stored copy.

    Publishing again moves the name to the new copy; readers of the old one are
    not disturbed.  The view outlives the session if the catalog does.
    """
    spark = df.sparkSession
    path = new_run_path(spark, name)
    create_table_as(df, path)
    spark.sql(f"CREATE OR REPLACE VIEW {ident(name)} AS SELECT * FROM parquet.{ident(path)}")
    return table_scan(spark, name)


# What cleaning removes per order status, over the two tables.
CLEANING_LOSS = """
SELECT order_status,
       sum(master_rows) AS master_rows, sum(master_orders) AS master_orders,
       sum(clean_rows) AS clean_rows, sum(clean_orders) AS clean_orders
FROM (
  SELECT lower(order_status) AS order_status, count(*) AS master_rows, count(DISTINCT order_id) AS master_orders,
         0L AS clean_rows, 0L AS clean_orders
  FROM {master} GROUP BY lower(order_status)
  UNION ALL
  SELECT order_status, 0L, 0L, count(*), count(DISTINCT order_id) FROM {clean} GROUP BY order_status
)
GROUP BY order_status
"""


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the master and clean tables as `orderlens_master` and
    `orderlens_clean`; returns rows and orders of both per order status."""
    master = publish(master_table(spark, source_dir), "orderlens_master")
    clean = publish(build_clean(master), "orderlens_clean")
    return named_subquery(spark, CLEANING_LOSS, master=master, clean=clean)


# Reference SQL (DuckDB dialect), used to test the answer above.
CLEANING_LOSS_SQL = f"""WITH {CLEAN_CTE_SQL},
m AS (SELECT lower(order_status) AS s, count(*) AS n, count(DISTINCT order_id) AS o FROM master GROUP BY 1),
c AS (SELECT order_status AS s, count(*) AS n, count(DISTINCT order_id) AS o FROM clean GROUP BY 1)
SELECT m.s AS order_status, m.n AS master_rows, m.o AS master_orders,
       coalesce(c.n, 0) AS clean_rows, coalesce(c.o, 0) AS clean_orders
FROM m LEFT JOIN c ON m.s IS NOT DISTINCT FROM c.s"""
