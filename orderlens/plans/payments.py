"""Payment and seller summaries on the consolidated entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio
from orderlens.plans.consolidate import CONSOLIDATED_ENTITIES_SQL
from orderlens.plans.master import ratio_sql


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per lowercased payment type (NULL its own row), over payments with
    exact repeats removed: payments, orders, total value, mean instalments."""
    return (
        payments.distinct()
        .groupBy(F.lower("payment_type").alias("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
            F.sum("payment_installments").alias("__inst"),
            F.count("payment_installments").alias("__n"),
        )
        .select(
            "payment_type",
            "payments",
            "orders",
            "total_value",
            rounded_ratio("__inst", "__n", 2).alias("average_installments"),
        )
    )


def installments_distribution(payments: DataFrame) -> DataFrame:
    """Payments per (lowercased type, instalment count), exact repeats removed."""
    return (
        payments.distinct()
        .groupBy(F.lower("payment_type").alias("payment_type"), "payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def seller_revenue(items: DataFrame) -> DataFrame:
    """Per seller (NULL its own row): lines, orders, revenue and freight over
    all order lines, identical lines included."""
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("shipping_charges").cast("decimal(20,2)").alias("freight"),
    )


# Reference SQL (DuckDB dialect) for the summaries above, used to test them.
PAYMENT_TYPE_MIX_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
p AS (SELECT DISTINCT * FROM c_payments)
SELECT lower(payment_type) AS payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(20, 2)) AS total_value,
       {ratio_sql("CAST(sum(payment_installments) AS HUGEINT) * 100", "count(payment_installments)", 2)}
         AS average_installments
FROM p GROUP BY 1"""

INSTALLMENTS_DISTRIBUTION_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
p AS (SELECT DISTINCT * FROM c_payments)
SELECT lower(payment_type) AS payment_type, payment_installments, count(*) AS payments FROM p GROUP BY 1, 2"""

SELLER_REVENUE_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20, 2)) AS revenue, CAST(sum(shipping_charges) AS DECIMAL(20, 2)) AS freight
FROM c_items GROUP BY 1"""


def _cents(amount: str) -> Column:
    return F.coalesce(F.col(amount) * 100, F.lit(0)).cast("decimal(19,0)")


def payments_by_category(items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """`product_category_name, orders, total_paid`: money paid per category.

    An order's payments (exact repeats once) are shared over its lines in
    proportion to price plus shipping, or equally if nothing has a price.  Shares
    are whole cents: each is rounded down, and the cents left go to the lines that
    lost the largest fractions, then by product id.  So the totals add up to the
    payments.  A row without a category takes lines without one and payments
    without lines.

    Equal lines of an order are counted first, so an order with very many lines
    stays a few rows.
    """
    paid = payments.distinct().groupBy("order_id").agg(F.sum(_cents("payment_value")).cast("decimal(19,0)").alias("paid"))
    weight = F.greatest(_cents("price") + _cents("shipping_charges"), F.lit(0)).cast("decimal(13,0)")
    lines = items.where("order_id IS NOT NULL").groupBy("order_id", "product_id", weight.alias("weight")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("order_id")
    lines = lines.withColumn("priced", F.max("weight").over(order) > 0)
    lines = lines.withColumn("weight", F.when(F.col("priced"), F.col("weight")).otherwise(1).cast("decimal(13,0)"))
    lines = lines.withColumn("whole", F.sum(F.col("weight") * F.col("n")).over(order).cast("decimal(19,0)"))

    shared = paid.join(lines, "order_id", "left").withColumn("lost", F.expr("pmod(paid * weight, whole)"))
    shared = shared.withColumn("share", F.expr("(paid * weight - lost) div whole"))
    left = F.col("paid") - F.sum(F.col("share") * F.col("n")).over(order)
    first = order.orderBy(F.desc("lost"), F.asc_nulls_first("product_id"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(first), F.lit(0))
    extra = F.greatest(F.least(left - before, F.col("n")), F.lit(0))
    shares = shared.select(
        "order_id", "product_id", F.when(F.col("n").isNull(), F.col("paid")).otherwise(F.col("share") * F.col("n") + extra).alias("cents")
    )

    categories = products.groupBy("product_id").agg(F.max(F.lower("product_category_name")).alias("product_category_name"))
    per_order = shares.join(categories, "product_id", "left").groupBy("product_category_name", "order_id").agg(F.sum("cents").alias("cents"))
    return per_order.groupBy("product_category_name").agg(
        F.count("order_id").alias("orders"), (F.sum("cents") / 100).cast("decimal(20,2)").alias("total_paid")
    )


# Every line is a row of its own here.
PAYMENTS_BY_CATEGORY_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
paid AS (
  SELECT order_id, sum(coalesce(CAST(payment_value * 100 AS HUGEINT), 0)) AS paid
  FROM (SELECT DISTINCT * FROM c_payments) GROUP BY order_id
),
priced AS (
  SELECT order_id, product_id, row_number() OVER () AS line,
         greatest(CAST((coalesce(price, 0) + coalesce(shipping_charges, 0)) * 100 AS HUGEINT), 0) AS price
  FROM c_items WHERE order_id IS NOT NULL
),
weighed AS (SELECT *, CASE WHEN max(price) OVER (PARTITION BY order_id) > 0 THEN price ELSE 1 END AS weight FROM priced),
lost AS (
  SELECT w.*, p.paid, sum(weight) OVER (PARTITION BY order_id) AS whole,
         ((p.paid * weight) % sum(weight) OVER (PARTITION BY order_id) + sum(weight) OVER (PARTITION BY order_id))
           % sum(weight) OVER (PARTITION BY order_id) AS lost
  FROM weighed w JOIN paid p USING (order_id)
),
shares AS (
  SELECT order_id, product_id, line, (paid * weight - lost) // whole AS share,
         paid - sum((paid * weight - lost) // whole) OVER (PARTITION BY order_id) AS remaining,
         row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, product_id NULLS FIRST, line) AS place
  FROM lost
),
categories AS (SELECT product_id, max(lower(product_category_name)) AS category FROM c_products GROUP BY product_id),
parts AS (
  SELECT c.category, s.order_id, s.share + CASE WHEN s.place <= s.remaining THEN 1 ELSE 0 END AS cents
  FROM shares s LEFT JOIN categories c USING (product_id)
  UNION ALL
  SELECT NULL, order_id, paid FROM paid WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM priced)
)
SELECT category AS product_category_name, count(DISTINCT order_id) AS orders,
       CAST(CAST(sum(cents) AS DECIMAL(20, 0)) / 100 AS DECIMAL(20, 2)) AS total_paid
FROM parts GROUP BY category"""
