"""Consolidate each entity's two shards into one typed table.

Every input row gives one output row (bag union, nothing removed).  In text
columns '', 'NULL' and '\\N' become NULL and all other text is kept byte for
byte; order times are parsed from text, and values that are not real
calendar times become NULL while the row is kept.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.sql_text import ident
from orderlens.functions.temporal import parse_date_text_sql, parse_timestamp_text_sql
from orderlens.functions.text import NULL_MARKERS, null_if_marker_sql
from orderlens.operators.union import union_all_padded
from orderlens.sources.shards import read_entity, read_shard, require_columns


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Map the NULL markers to NULL in every string column."""
    return df.selectExpr(
        *[
            f"{null_if_marker_sql(f.name) if isinstance(f.dataType, T.StringType) else ident(f.name)} AS {ident(f.name)}"
            for f in df.schema.fields
        ]
    )


def order_column_sql(name: str) -> str:
    """Spark SQL text typing one raw order column."""
    if name in schemas.ORDER_TIMESTAMP_COLUMNS:
        return parse_timestamp_text_sql(name)
    if name == "order_estimated_delivery_date":
        return parse_date_text_sql(name)
    return null_if_marker_sql(name)


def type_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows of either shard to the typed order columns the shard has."""
    return raw.selectExpr(*[f"{order_column_sql(n)} AS {ident(n)}" for n in raw.columns])


def consolidate_orders(orders_a: DataFrame, orders_b: DataFrame) -> DataFrame:
    """Both order shards in the seven typed columns; the short shard's
    status, delivery time and estimate are NULL."""
    return union_all_padded([type_orders(orders_a), type_orders(orders_b)], schemas.ORDERS)


# Raw columns that the master table carries under another name.
MASTER_NAMES = {"price": "item_price", "payment_value": "total_payment_value"}


def require_present(raw: DataFrame, present: Collection[str]) -> DataFrame:
    """Raw rows that can give a non-NULL value in each master column named in
    `present`: the raw value is not NULL and, for text, not a NULL marker.

    These are plain comparisons of stored columns, so Parquet receives them
    as pushed filters and can skip row groups.  They are necessary, not
    sufficient (a present but unparseable time still becomes NULL), so the
    clean filter stays in the plan after them.
    """
    conds = []
    for f in raw.schema.fields:
        if MASTER_NAMES.get(f.name, f.name) in present:
            cond = F.col(f.name).isNotNull()
            if isinstance(f.dataType, T.StringType):
                cond = cond & ~F.col(f.name).isin(*NULL_MARKERS)
            conds.append(cond)
    return raw.where(reduce(and_, conds)) if conds else raw


@dataclass(frozen=True)
class Entities:
    """The five consolidated entities."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    products: DataFrame
    payments: DataFrame


def load_entities(spark: SparkSession, source_dir: str, present: Collection[str] = ()) -> Entities:
    """Read the ten shards under `source_dir` and consolidate them.

    Entities whose shards share a schema are read as one scan of both files;
    the order shards differ in width and are padded and unioned by name.

    `present` names master columns that the caller requires to be non-NULL
    after joining the entities into the master table; rows that cannot meet
    that are dropped at the scan (`require_present`).  The entities are then
    fit only for that use.  A name shared by two entities is always a join
    key of the master's inner equi-joins, where a NULL key never matches, so
    dropping by it on every side that has it loses no master row.
    """
    require_columns(spark, source_dir, schemas.RAW_SHARDS)

    def read(name: str) -> DataFrame:
        one_shard = name in ("orders_a", "orders_b")
        raw = read_shard(spark, source_dir, name) if one_shard else read_entity(spark, source_dir, name)
        return require_present(raw, present)

    return Entities(
        orders=consolidate_orders(read("orders_a"), read("orders_b")),
        customers=normalize_text_columns(read("customers")),
        items=normalize_text_columns(read("order_items")),
        products=normalize_text_columns(read("products")),
        payments=normalize_text_columns(read("payments")),
    )


# Reference SQL (DuckDB dialect) for the consolidated entities, used to test
# the DataFrame plans above.  The raw shards are views named after the shards.
NULL_MARKER_SQL = "CASE WHEN {c} IN ('', 'NULL', '\\N') THEN NULL ELSE {c} END"
TIMESTAMP_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
    "THEN try_cast({c} AS TIMESTAMP) END"
)
DATE_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?)?') "
    "AND (length({c}) = 10 OR try_cast({c} AS TIMESTAMP) IS NOT NULL) THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)


def _nm(c: str) -> str:
    return NULL_MARKER_SQL.format(c=c) + f" AS {c}"


CONSOLIDATED_ENTITIES_SQL = f"""
c_orders AS (
  SELECT {_nm('order_id')}, {_nm('customer_id')}, CAST(NULL AS VARCHAR) AS order_status,
         {TIMESTAMP_TEXT_SQL.format(c='order_purchase_timestamp')} AS order_purchase_timestamp,
         {TIMESTAMP_TEXT_SQL.format(c='order_approved_at')} AS order_approved_at,
         CAST(NULL AS TIMESTAMP) AS order_delivered_timestamp,
         CAST(NULL AS DATE) AS order_estimated_delivery_date
  FROM orders_a
  UNION ALL
  SELECT {_nm('order_id')}, {_nm('customer_id')}, {_nm('order_status')},
         {TIMESTAMP_TEXT_SQL.format(c='order_purchase_timestamp')},
         {TIMESTAMP_TEXT_SQL.format(c='order_approved_at')},
         {TIMESTAMP_TEXT_SQL.format(c='order_delivered_timestamp')},
         {DATE_TEXT_SQL.format(c='order_estimated_delivery_date')}
  FROM orders_b
),
c_customers AS (
  SELECT {_nm('customer_id')}, {_nm('customer_zip_code_prefix')}, {_nm('customer_city')}, {_nm('customer_state')}
  FROM (SELECT * FROM customers_a UNION ALL SELECT * FROM customers_b)
),
c_items AS (
  SELECT {_nm('order_id')}, {_nm('product_id')}, {_nm('seller_id')}, price, shipping_charges
  FROM (SELECT * FROM order_items_a UNION ALL SELECT * FROM order_items_b)
),
c_products AS (
  SELECT {_nm('product_id')}, {_nm('product_category_name')}, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm
  FROM (SELECT * FROM products_a UNION ALL SELECT * FROM products_b)
),
c_payments AS (
  SELECT {_nm('order_id')}, payment_sequential, {_nm('payment_type')}, payment_installments, payment_value
  FROM (SELECT * FROM payments_a UNION ALL SELECT * FROM payments_b)
)"""

ORDERS_CONSOLIDATED_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} SELECT * FROM c_orders"
CUSTOMERS_CONSOLIDATED_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} SELECT * FROM c_customers"
ORDER_ITEMS_CONSOLIDATED_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} SELECT * FROM c_items"
PRODUCTS_CONSOLIDATED_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} SELECT * FROM c_products"
PAYMENTS_CONSOLIDATED_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} SELECT * FROM c_payments"
