"""The master and clean tables straight from the shards, as lazy plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import schemas
from orderlens.operators.joins import build_master, orders_sold_and_paid
from orderlens.plans.clean import build_clean, clean_order_columns
from orderlens.plans.consolidate import CONSOLIDATED_ENTITIES_SQL, Entities, load_entities


def master_from_entities(entities: Entities) -> DataFrame:
    return build_master(entities.orders, entities.customers, entities.items, entities.products, entities.payments)


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-column master table of order x item x payment rows."""
    return master_from_entities(load_entities(spark, source_dir))


def clean_table(spark: SparkSession, source_dir: str, profile: str = "strict", lowercase: bool = True) -> DataFrame:
    """The 25-column clean table built from the shards under `source_dir`.

    The profile's required columns are also checked on the raw shards, so
    the Parquet scans skip what the clean filter would remove anyway.
    """
    if profile not in schemas.REQUIRED_BY_PROFILE:
        raise ValueError(f"unknown profile {profile!r}; use 'strict' or 'core'")
    entities = load_entities(spark, source_dir, present=schemas.REQUIRED_BY_PROFILE[profile])
    return build_clean(master_from_entities(entities), profile=profile, lowercase=lowercase)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order and customer columns of the strict clean table, without the
    repeats that lines and payments cause there.

    Only for reports that count distinct orders or customers: an order is here
    exactly if it is in the clean table.  The scan-level checks of lines,
    products and payments are exact, as these have no times to parse.
    """
    e = load_entities(spark, source_dir, present=schemas.STRICT_REQUIRED)
    return clean_order_columns(orders_sold_and_paid(e.orders, e.customers, e.items, e.products, e.payments))


# Reference SQL (DuckDB dialect) for the master and clean tables, used to
# test the plans above.  Rounding of hours to days is done in integers.

MASTER_CTE_SQL = CONSOLIDATED_ENTITIES_SQL + """,
master AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_timestamp, o.order_estimated_delivery_date,
         c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         i.seller_id, i.price AS item_price, i.shipping_charges,
         p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         y.payment_sequential, y.payment_type, y.payment_installments, y.payment_value AS total_payment_value
  FROM c_orders o
  JOIN c_customers c ON o.customer_id = c.customer_id
  JOIN c_items i ON i.order_id = o.order_id
  JOIN c_products p ON p.product_id = i.product_id
  JOIN c_payments y ON y.order_id = o.order_id
)"""


def _clean_cte(name: str, required: tuple[str, ...]) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f""",
{name} AS (
  SELECT order_id, customer_id, lower(order_status) AS order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_timestamp, order_estimated_delivery_date, customer_zip_code_prefix,
         lower(customer_city) AS customer_city, lower(customer_state) AS customer_state, seller_id, item_price,
         shipping_charges, lower(product_category_name) AS product_category_name, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm, payment_sequential,
         lower(payment_type) AS payment_type, payment_installments, total_payment_value,
         CAST(sign(date_sub('hour', order_purchase_timestamp, order_delivered_timestamp))
              * ((abs(date_sub('hour', order_purchase_timestamp, order_delivered_timestamp)) + 12) // 24) AS INTEGER)
           AS delivery_time,
         CAST(CASE WHEN order_delivered_timestamp > CAST(order_estimated_delivery_date AS TIMESTAMP) THEN 1 ELSE 0 END
              AS TINYINT) AS late_delivery_flag,
         CAST(CASE WHEN order_purchase_timestamp <= order_approved_at
                   THEN date_sub('minute', order_purchase_timestamp, order_approved_at) END AS INTEGER)
           AS approval_time
  FROM master
  WHERE {cond}
)"""


CLEAN_CTE_SQL = MASTER_CTE_SQL + _clean_cte("clean", schemas.STRICT_REQUIRED)
CLEAN_CORE_CTE_SQL = MASTER_CTE_SQL + _clean_cte("clean", schemas.CORE_REQUIRED)

MASTER_TABLE_SQL = f"WITH {MASTER_CTE_SQL} SELECT * FROM master"
CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"
CLEAN_TABLE_CORE_SQL = f"WITH {CLEAN_CORE_CTE_SQL} SELECT * FROM clean"


def over_clean(select_sql: str) -> str:
    """A query over the strict clean table, as DuckDB SQL."""
    return f"WITH {CLEAN_CTE_SQL} {select_sql}"


def ratio_sql(scaled_numerator: str, denominator: str, places: int) -> str:
    """DuckDB SQL: round half away from zero of scaled_numerator / denominator
    / 10^places, in integers, as a DOUBLE.  `scaled_numerator` must already be
    an integer multiplied by 10^places (and by any factor)."""
    a, n = scaled_numerator, denominator
    return (
        f"(CASE WHEN ({n}) = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * ((2 * abs({a}) + ({n})) // (2 * ({n}))) AS DOUBLE) / {10 ** places} END)"
    )


def cents_sql(decimal_sum: str) -> str:
    """DuckDB SQL: an exact two-place decimal as integer cents."""
    return f"CAST(({decimal_sum}) * 100 AS HUGEINT)"
