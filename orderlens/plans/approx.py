"""Estimates for monitoring at scale, where exact distinct counts and exact
quantiles would need a shuffle of every (group, id) pair.

Distinct counts use HyperLogLog++ (1% relative standard error) or, where
sketches must be merged again, DataSketches HLL sketches; both merge
partially on the map side. quantiles use Spark's approximate
percentile with an accuracy of 10,000 (rank error at most n / 10,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_label
from orderlens.operators.storage import create_table_as
from orderlens.plans.clean import DELIVERED
from orderlens.session import new_run_path

RELATIVE_SD = 0.01
# log2 of the HLL sketch's bucket count: about 0.8% relative standard error.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_monthly_distinct_orders(clean: DataFrame) -> DataFrame:
    """Estimated distinct orders per purchase month (NULL month included)."""
    return clean.groupBy(month_label("order_purchase_timestamp").alias("purchase_month")).agg(
        F.approx_count_distinct("order_id", RELATIVE_SD).cast("double").alias("estimated_orders")
    )


def approx_distinct_customers_by_state(clean: DataFrame) -> DataFrame:
    """Estimated distinct customers per customer state."""
    return clean.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_id", RELATIVE_SD).cast("double").alias("estimated_customers")
    )


def approx_top_cities(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least `share` of all distinct orders with a city,
    with estimated order counts.

    One pass builds a DataSketches HLL sketch of order ids per city (partial
    on the map side, so only one sketch per city and task is shuffled) and
    stores it.  The total, the estimate of the union of these sketches, and the
    cities are then read from that small table.  Each city's estimate is
    compared with 0.75 x share x the estimated total: with estimates within 5%,
    every city at or above `share` passes and none below half of it does.
    """
    rows = clean.where(F.col("customer_city").isNotNull())
    sketches = rows.groupBy("customer_city").agg(F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("__sketch"))
    cities = create_table_as(sketches, new_run_path(clean.sparkSession, "city_sketches"))
    total = cities.agg(F.hll_sketch_estimate(F.hll_union_agg("__sketch")).alias("total")).scalar()
    estimated = cities.select(
        "customer_city",
        F.hll_sketch_estimate("__sketch").cast("double").alias("estimated_orders"),
    )
    return estimated.where(F.col("estimated_orders") >= F.lit(0.75 * share) * total)


def approx_delivery_days_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per category
    over distinct (category, order, days) tuples of delivered rows."""
    tuples = (
        clean.where((F.col("order_status") == DELIVERED) & F.col("delivery_time").isNotNull())
        .select("product_category_name", "order_id", "delivery_time")
        .distinct()
    )
    q = tuples.groupBy("product_category_name").agg(
        F.percentile_approx("delivery_time", [0.5, 0.9], QUANTILE_ACCURACY).alias("__q")
    )
    return q.select(
        "product_category_name",
        F.col("__q")[0].cast("int").alias("p50_days"),
        F.col("__q")[1].cast("int").alias("p90_days"),
    )
