"""Alerts for orders past their estimated date without a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.plans.consolidate import CONSOLIDATED_ENTITIES_SQL
from orderlens.streaming.orders_stream import StreamTarget, _read_output, _run, _snapshot_writer, _target, order_stream

CLOSED = ("canceled", "unavailable")
CHANGES = T.StructType([*schemas.ORDERS.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())])


def overdue_orders(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The open alerts of a stream: `order_id, customer_id, order_status,
    order_estimated_delivery_date, days_overdue`.

    The clock is the latest purchase time that has arrived, so the result depends
    on the orders alone, not on the time of the run.
    """
    changes = _read_output(spark, target.output, CHANGES)
    clock = changes.agg(F.max("order_purchase_timestamp")).scalar()
    fields = [c for c in schemas.ORDERS.names if c != "order_id"]
    latest = changes.where("order_id IS NOT NULL").groupBy("order_id").agg(F.max_by(F.struct(*fields), F.struct("batch_id", "attempt")).alias("o"))
    due = F.col("order_estimated_delivery_date").cast("timestamp_ntz")
    undelivered = latest.select("order_id", "o.*").where("order_delivered_timestamp IS NULL")
    late = undelivered.where((due < clock) & ~F.coalesce(F.col("order_status").isin(*CLOSED), F.lit(False)))
    return late.select(
        "order_id", "customer_id", "order_status", "order_estimated_delivery_date", F.timestamp_diff("DAY", due, clock).cast("int").alias("days_overdue")
    )


def overdue_order_alerts(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow arriving order rows and return the open alerts.

    The checkpointed state holds one merged row per order: copies collapse to the
    greatest value of each field, so rows may arrive in any order.  Each batch
    appends the orders it changed; `overdue_orders` reads the newest row of each.
    An alert opens once, when the clock passes the order's date, and is withdrawn
    when a delivery arrives, however late.  Calling again with the same `target`
    resumes from its checkpoint.
    """
    t = _target(spark, "overdue_orders", target)
    orders = order_stream(spark, source_dir, max_files_per_trigger).withColumn("order_status", F.lower("order_status"))
    merged = orders.groupBy("order_id").agg(*[F.max(c).alias(c) for c in schemas.ORDERS.names if c != "order_id"])
    _run(merged.writeStream.outputMode("update").foreachBatch(_snapshot_writer(t)), t.checkpoint)
    return overdue_orders(spark, t)


OVERDUE_ORDER_ALERTS_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
merged AS (
  SELECT order_id, max(customer_id) AS customer_id, max(lower(order_status)) AS order_status,
         max(order_estimated_delivery_date) AS order_estimated_delivery_date, max(order_delivered_timestamp) AS delivered
  FROM c_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
clock AS (SELECT max(order_purchase_timestamp) AS now FROM c_orders)
SELECT order_id, customer_id, order_status, order_estimated_delivery_date,
       CAST(date_sub('day', CAST(order_estimated_delivery_date AS TIMESTAMP), now) AS INTEGER) AS days_overdue
FROM merged, clock
WHERE delivered IS NULL AND now > CAST(order_estimated_delivery_date AS TIMESTAMP)
  AND order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'"""
