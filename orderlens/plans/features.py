"""Per-order-row time measures on the consolidated orders, including the
intermediate forms the clean table replaces.  Each keeps every input row
(a bag) and is a single projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_label
from orderlens.plans.consolidate import CONSOLIDATED_ENTITIES_SQL
from orderlens.plans.clean import (
    approval_hours_column,
    approval_minutes_column,
    delivery_days_column,
    delivery_days_fractional_column,
    delivery_hours_column,
    late_flag_column,
)


def delivery_hours(orders: DataFrame) -> DataFrame:
    """`order_id, delivery_hours`: complete hours from purchase to delivery,
    truncated toward zero; may be negative."""
    return orders.select("order_id", delivery_hours_column().alias("delivery_hours"))


def delivery_days_fractional(orders: DataFrame) -> DataFrame:
    """`order_id, delivery_days`: those hours / 24 to two places."""
    return orders.select("order_id", delivery_days_fractional_column().alias("delivery_days"))


def approval_hours(orders: DataFrame) -> DataFrame:
    """`order_id, approval_hours`: complete hours from purchase to approval."""
    return orders.select("order_id", approval_hours_column().alias("approval_hours"))


def order_facts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id, free of join fan-out.

    Copies of an order (repeated rows, or the same order in both shards)
    collapse to one row keeping the greatest non-NULL value of each field, so
    the short shard's NULL padding never hides the long shard's values.  Line
    totals count identical lines (they are real lines); payment totals count
    each distinct payment row once.  The three inputs are each aggregated by
    order_id and meet in co-partitioned left joins.
    """
    order_rows = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("customer_id").alias("customer_id"),
        F.max(F.lower("order_status")).alias("order_status"),
        F.max("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.max("order_approved_at").alias("order_approved_at"),
        F.max("order_delivered_timestamp").alias("order_delivered_timestamp"),
        F.max("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    )
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum(F.coalesce("price", F.lit(0))).cast("decimal(20,2)").alias("items_value"),
        F.sum(F.coalesce("shipping_charges", F.lit(0))).cast("decimal(20,2)").alias("freight_value"),
    )
    paid = payments.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce("payment_value", F.lit(0))).cast("decimal(20,2)").alias("payments_value"),
        F.max("payment_installments").alias("max_installments"),
    )
    facts = order_rows.join(lines, "order_id", "left").join(paid, "order_id", "left")
    return facts.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        month_label("order_purchase_timestamp").alias("purchase_month"),
        "order_approved_at",
        "order_delivered_timestamp",
        "order_estimated_delivery_date",
        "copies",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
        F.coalesce("items_value", F.lit(0)).cast("decimal(20,2)").alias("items_value"),
        F.coalesce("freight_value", F.lit(0)).cast("decimal(20,2)").alias("freight_value"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("payments_value", F.lit(0)).cast("decimal(20,2)").alias("payments_value"),
        "max_installments",
        delivery_days_column().alias("delivery_days"),
        F.when(F.col("order_delivered_timestamp").isNotNull(), late_flag_column()).alias("late_delivery_flag"),
        approval_minutes_column().alias("approval_minutes"),
    )


# Reference SQL (DuckDB dialect) for the measures above, used to test them.
DELIVERY_HOURS_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT order_id, CAST(date_sub('hour', order_purchase_timestamp, order_delivered_timestamp) AS INTEGER)
  AS delivery_hours FROM c_orders"""

DELIVERY_DAYS_FRACTIONAL_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
h AS (SELECT order_id, date_sub('hour', order_purchase_timestamp, order_delivered_timestamp) AS hours FROM c_orders)
SELECT order_id,
       CAST(CAST(sign(hours) * ((2 * abs(hours) * 100 + 24) // 48) AS DOUBLE) / 100 AS DECIMAL(12, 2)) AS delivery_days
FROM h"""

APPROVAL_HOURS_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT order_id, CAST(date_sub('hour', order_purchase_timestamp, order_approved_at) AS INTEGER) AS approval_hours
FROM c_orders"""
