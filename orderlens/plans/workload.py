"""How busy a seller was when an order arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.storage import create_table_as
from orderlens.plans.master import over_clean
from orderlens.session import new_run_path


def seller_open_orders(clean: DataFrame) -> DataFrame:
    """`seller_id, order_id, order_purchase_timestamp, open_orders`: for each parcel,
    the seller's other parcels purchased by then and delivered later.

    A parcel is a seller's part of an order, from its earliest purchase to its
    latest delivery time; rows without a purchase time are ignored.  Parcels
    purchased at the same moment count each other.

    Purchases add one open parcel and deliveries take one away, so the number is a
    running sum over a seller's events.  It is taken within single hours and over
    the hours' totals, so a seller with a large part of all orders is spread over
    many tasks.
    """
    parcels = clean.where("order_purchase_timestamp IS NOT NULL").groupBy("seller_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"), F.max("order_delivered_timestamp").alias("delivered")
    )
    parcels = create_table_as(parcels, new_run_path(clean.sparkSession, "parcels"))
    opens = (F.col("delivered") > F.col("purchased")).cast("long")
    arrivals = parcels.select("seller_id", "order_id", F.col("purchased").alias("at"), F.coalesce(opens, F.lit(0)).alias("change"))
    deliveries = parcels.where("delivered > purchased").select("seller_id", F.lit(None), "delivered", F.lit(-1))
    events = arrivals.union(deliveries).withColumn("hour", F.date_trunc("hour", "at"))

    earlier = Window.partitionBy("seller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("seller_id", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select("seller_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    # The default frame ends with the last event of the same moment.
    within = F.sum("change").over(Window.partitionBy("seller_id", "hour").orderBy("at"))
    open_orders = F.col("before") + F.col("within") - F.col("change")
    return (
        events.withColumn("within", within).where("order_id IS NOT NULL").join(hours, ["seller_id", "hour"])
        .select("seller_id", "order_id", F.col("at").alias("order_purchase_timestamp"), open_orders.alias("open_orders"))
    )


# Counts every pair of a seller's parcels.
SELLER_OPEN_ORDERS_SQL = over_clean("""
, parcels AS (
  SELECT seller_id, order_id, min(order_purchase_timestamp) AS purchased, max(order_delivered_timestamp) AS delivered
  FROM clean WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT p.seller_id, p.order_id, p.purchased AS order_purchase_timestamp, count(o.order_id) AS open_orders
FROM parcels p
LEFT JOIN parcels o ON o.seller_id = p.seller_id AND o.order_id != p.order_id
  AND o.purchased <= p.purchased AND o.delivered > p.purchased
GROUP BY ALL""")
