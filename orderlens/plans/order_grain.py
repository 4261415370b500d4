"""Reports on the clean table that count each order (or each payment) once,
free of the join fan-out.

An order's late status within a group is the maximum of its late flags there,
found by a first aggregation on (group keys, order_id); the group totals come
from a second aggregation.  Both are partial on the map side, so a hot city,
category or seller never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import accent_fold, month_label, rounded_ratio
from orderlens.operators.aggregate import order_by, top_k
from orderlens.operators.projection import filter_equals
from orderlens.plans.clean import DELIVERED, filter_not_null
from orderlens.plans.master import cents_sql, over_clean, ratio_sql

PAYMENT_TUPLE = ("order_id", "payment_sequential", "payment_type", "total_payment_value")


def _delivered(clean: DataFrame) -> DataFrame:
    return filter_equals(clean, "order_status", DELIVERED)


def late_rate(clean: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Per group of `keys` over delivered rows: `delivered_orders`,
    `late_orders` (orders with some late row in the group) and
    `late_percentage` to 5 places."""
    per_order = _delivered(clean).groupBy(*keys, "order_id").agg(F.max("late_delivery_flag").alias("late"))
    group_cols = per_order.columns[: len(keys)]
    agg = per_order.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_orders"),
    )
    return agg.withColumn("late_percentage", rounded_ratio("late_orders", "delivered_orders", 5, factor=100))


def late_delivery_summary_per_order(clean: DataFrame) -> DataFrame:
    """One row: delivered orders, orders with some late row and the
    percentage (0 to 100).  No delivered rows gives (0, 0, NULL)."""
    return late_rate(clean).select(
        F.col("delivered_orders").alias("total_orders"),
        F.col("late_orders").alias("orders_delivered_late"),
        F.col("late_percentage").alias("percentage_late"),
    )


def slow_approvals(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """`order_id, approval_time`: distinct pairs whose approval took strictly
    more than `minutes` whole minutes."""
    return clean.where(F.col("approval_time") > minutes).select("order_id", "approval_time").distinct()


def distinct_payments(clean: DataFrame, *extra: Column | str) -> DataFrame:
    """Distinct (order, sequence, type, value) payment tuples of clean rows,
    plus any `extra` columns; each payment then counts once."""
    return clean.select(*extra, *PAYMENT_TUPLE).distinct()


def order_value_per_payment(clean: DataFrame) -> DataFrame:
    """`payment_type, average_order_value_usd` with each payment counted once:
    sum over distinct payment tuples / orders, to 2 places."""
    grouped = (
        distinct_payments(filter_not_null(clean, ["payment_type"]))
        .groupBy("payment_type")
        .agg(F.sum("total_payment_value").alias("paid"), F.count_distinct("order_id").alias("orders"))
        .select("payment_type", rounded_ratio("paid", "orders", 2).alias("average_order_value_usd"))
    )
    return order_by(grouped, "average_order_value_usd", ascending=False, ties=["payment_type"])


def _delivered_tuples(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = _delivered(clean).where(F.col("delivery_time").isNotNull())
    return rows.select(*keys, "order_id", "delivery_time").distinct()


def _mean_days(tuples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tuples.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("delivery_time").alias("days"),
        F.count(F.lit(1)).alias("tuples"),
    )


def slowest_routes_order_grain(clean: DataFrame, min_orders: int = 10, k: int = 10) -> DataFrame:
    """The k slowest (category, city) routes with each delivered order
    weighted once; routes need `min_orders` distinct orders."""
    keys = ["product_category_name", "customer_city"]
    grouped = (
        _mean_days(_delivered_tuples(clean, keys), keys)
        .where(F.col("orders") >= min_orders)
        .select(*keys, "orders", rounded_ratio("days", "tuples", 2).alias("average_delivery_days"))
    )
    return top_k(grouped, "average_delivery_days", k, ties=keys)


def delivery_days_by_state(clean: DataFrame) -> DataFrame:
    """`customer_state, orders, average_delivery_days`, each delivered order
    weighted once, all states."""
    keys = ["customer_state"]
    return _mean_days(_delivered_tuples(clean, keys), keys).select(
        "customer_state", "orders", rounded_ratio("days", "tuples", 2).alias("average_delivery_days")
    )


def seller_delivery_days(clean: DataFrame) -> DataFrame:
    """`seller_id, orders, average_delivery_days`, each delivered order
    weighted once per seller; an order with lines of two sellers counts for
    both."""
    keys = ["seller_id"]
    return _mean_days(_delivered_tuples(clean, keys), keys).select(
        "seller_id", "orders", rounded_ratio("days", "tuples", 2).alias("average_delivery_days")
    )


def delivery_days_median_by_category(clean: DataFrame) -> DataFrame:
    """Exact lower median of delivery days per category over distinct
    (category, order, days) tuples of delivered rows: the smallest value with
    at least half of the tuples at or below it.

    Tuples are counted per (category, day) first, so the running count behind
    the median covers one row per day value, not one per order.
    """
    key = "product_category_name"
    rows = _delivered(clean).where(F.col("delivery_time").isNotNull())
    per_order = rows.groupBy(key, "order_id").agg(F.collect_set("delivery_time").alias("days"))
    per_day = (
        per_order.select(key, F.posexplode("days").alias("position", "day"))
        .groupBy(key, "day")
        .agg(F.count(F.lit(1)).alias("tuples"), F.count_if(F.col("position") == 0).alias("orders"))
    )
    in_category = Window.partitionBy(key)
    reached = F.sum("tuples").over(in_category.orderBy("day"))
    is_half = 2 * reached >= F.sum("tuples").over(in_category)
    return per_day.withColumn("is_half", is_half).groupBy(key).agg(
        F.sum("orders").alias("orders"),
        F.sum("tuples").alias("tuples"),
        F.min(F.when(F.col("is_half"), F.col("day"))).alias("median_delivery_days"),
    )


def top_cities_accent_insensitive(clean: DataFrame, k: int = 10) -> DataFrame:
    """`city_key, total_orders`: cities compared ignoring case and accents
    (canonical decomposition, combining marks removed, lowercased)."""
    keyed = filter_not_null(clean, ["customer_city"]).select(accent_fold("customer_city").alias("city_key"), "order_id")
    counts = keyed.groupBy("city_key").agg(F.count_distinct("order_id").alias("total_orders"))
    return top_k(counts, "total_orders", k, ties=["city_key"])


def monthly_late_rate(clean: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late orders, late percentage."""
    rates = late_rate(clean, [month_label("order_purchase_timestamp").alias("purchase_month")])
    return rates.select(
        "purchase_month", "delivered_orders", "late_orders", F.col("late_percentage").alias("late_percentage")
    )


def late_rate_by_route(clean: DataFrame, min_orders: int = 10) -> DataFrame:
    """Per (category, city) route with at least `min_orders` delivered orders:
    delivered and late orders and the late percentage; no limit."""
    rates = late_rate(clean, ["product_category_name", "customer_city"])
    return rates.where(F.col("delivered_orders") >= min_orders)


def seller_late_rate(clean: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late orders, late percentage.  An order
    with lines of two sellers counts for both."""
    return late_rate(clean, ["seller_id"])


def state_late_rate(clean: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late orders, late percentage."""
    return late_rate(clean, ["customer_state"])


def category_late_rate(clean: DataFrame) -> DataFrame:
    """Per category: delivered orders, late orders, late percentage."""
    return late_rate(clean, ["product_category_name"])


def approval_delay_by_payment_type(clean: DataFrame, minutes: int = 5) -> DataFrame:
    """Per payment type: orders, orders with some row approved after more than
    `minutes` minutes, and that share in percent."""
    per_order = (
        filter_not_null(clean, ["payment_type"])
        .groupBy("payment_type", "order_id")
        .agg(F.max(F.when(F.col("approval_time") > minutes, 1).otherwise(0)).alias("slow"))
    )
    return (
        per_order.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("slow").cast("bigint").alias("slow_orders"))
        .withColumn("slow_percentage", rounded_ratio("slow_orders", "orders", 5, factor=100))
    )


def monthly_order_value(clean: DataFrame) -> DataFrame:
    """Per purchase month: orders, total paid and average order value, each
    payment counted once."""
    tuples = distinct_payments(clean, month_label("order_purchase_timestamp").alias("purchase_month"))
    return (
        tuples.groupBy("purchase_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_payment_value").cast("decimal(20,2)").alias("total_paid"),
        )
        .withColumn("average_order_value", rounded_ratio("total_paid", "orders", 2))
    )


def monthly_payment_type_mix(clean: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, total value and the
    type's share of the month's payments and of its value in percent (2
    places), each payment counted once.

    The month totals are a window over the already aggregated (month, type)
    rows, a handful per month, so no raw row is shuffled a second time.
    """
    month = month_label("order_purchase_timestamp").alias("purchase_month")
    per_type = (
        distinct_payments(filter_not_null(clean, ["payment_type"]), month)
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("total_payment_value").cast("decimal(20,2)").alias("total_value"),
        )
        .withColumn("__cents", (F.col("total_value") * 100).cast("decimal(38,0)"))
    )
    in_month = Window.partitionBy("purchase_month")
    return per_type.select(
        "purchase_month",
        "payment_type",
        "payments",
        "total_value",
        rounded_ratio("payments", F.sum("payments").over(in_month), 2, factor=100).alias("payment_share"),
        rounded_ratio("__cents", F.sum("__cents").over(in_month), 2, factor=100).alias("value_share"),
    )


def monthly_category_orders(clean: DataFrame) -> DataFrame:
    """Distinct orders per (purchase month, category), all statuses."""
    return clean.groupBy(
        month_label("order_purchase_timestamp").alias("purchase_month"), "product_category_name"
    ).agg(F.count_distinct("order_id").alias("orders"))


def customer_order_summary(clean: DataFrame) -> DataFrame:
    """Per customer: orders, first and last purchase, total paid with each
    payment counted once.

    One chain of two aggregations: rows collapse to distinct payment tuples
    per customer (keeping each tuple's earliest and latest purchase time),
    then tuples collapse to customers.  No join is needed.
    """
    per_payment = clean.groupBy("customer_id", *PAYMENT_TUPLE).agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return per_payment.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("total_payment_value").cast("decimal(20,2)").alias("total_paid"),
    )


def customer_order_count_distribution(clean: DataFrame) -> DataFrame:
    """How many customers placed n distinct orders, for each n present."""
    per_customer = clean.groupBy("customer_id").agg(F.count_distinct("order_id").alias("total_orders"))
    return per_customer.groupBy("total_orders").agg(F.count(F.lit(1)).alias("customers"))


# Reference SQL (DuckDB dialect) for the reports above, used to test them.
MONTH_SQL = "strftime(order_purchase_timestamp, '%Y-%m')"


def _late_rate_sql(keys: list[str], key_exprs: list[str] | None = None, having: str = "") -> str:
    exprs = key_exprs or keys
    inner_keys = ", ".join(f"{e} AS {k}" for e, k in zip(exprs, keys))
    sep = ", " if keys else ""
    group = f"GROUP BY {', '.join(keys)}" if keys else ""
    return over_clean(f"""
, per_order AS (
  SELECT {inner_keys}{sep}order_id, max(late_delivery_flag) AS late
  FROM clean WHERE order_status = 'delivered'
  GROUP BY {', '.join(exprs + ['order_id'])}
)
SELECT {', '.join(keys)}{sep}count(*) AS delivered_orders, CAST(coalesce(sum(late), 0) AS BIGINT) AS late_orders,
       {ratio_sql("CAST(coalesce(sum(late), 0) AS HUGEINT) * 10000000", "count(*)", 5)} AS late_percentage
FROM per_order {group} {having}""")


LATE_DELIVERY_SUMMARY_PER_ORDER_SQL = over_clean(f"""
, per_order AS (
  SELECT order_id, max(late_delivery_flag) AS late FROM clean WHERE order_status = 'delivered' GROUP BY order_id
)
SELECT count(*) AS total_orders, CAST(coalesce(sum(late), 0) AS BIGINT) AS orders_delivered_late,
       {ratio_sql("CAST(coalesce(sum(late), 0) AS HUGEINT) * 10000000", "count(*)", 5)} AS percentage_late
FROM per_order""")

SLOW_APPROVALS_SQL = over_clean("SELECT DISTINCT order_id, approval_time FROM clean WHERE approval_time > 5")

ORDER_VALUE_PER_PAYMENT_SQL = over_clean(f"""
, pays AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, total_payment_value
  FROM clean WHERE payment_type IS NOT NULL
)
SELECT payment_type,
       {ratio_sql(cents_sql("sum(total_payment_value)"), "count(DISTINCT order_id)", 2)} AS average_order_value_usd
FROM pays GROUP BY 1 ORDER BY 2 DESC, 1 ASC""")


def _delivered_tuples_sql(keys: list[str]) -> str:
    return f"""
, tuples AS (
  SELECT DISTINCT {', '.join(keys)}, order_id, delivery_time
  FROM clean WHERE order_status = 'delivered' AND delivery_time IS NOT NULL
)"""


_MEAN_DAYS_SQL = ratio_sql("CAST(sum(delivery_time) AS HUGEINT) * 100", "count(*)", 2)

SLOWEST_ROUTES_ORDER_GRAIN_SQL = over_clean(
    _delivered_tuples_sql(["product_category_name", "customer_city"])
    + f"""
SELECT product_category_name, customer_city, count(DISTINCT order_id) AS orders,
       {_MEAN_DAYS_SQL} AS average_delivery_days
FROM tuples GROUP BY 1, 2 HAVING count(DISTINCT order_id) >= 10
ORDER BY 4 DESC, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST LIMIT 10"""
)

DELIVERY_DAYS_BY_STATE_SQL = over_clean(
    _delivered_tuples_sql(["customer_state"])
    + f"""
SELECT customer_state, count(DISTINCT order_id) AS orders, {_MEAN_DAYS_SQL} AS average_delivery_days
FROM tuples GROUP BY 1"""
)

SELLER_DELIVERY_DAYS_SQL = over_clean(
    _delivered_tuples_sql(["seller_id"])
    + f"""
SELECT seller_id, count(DISTINCT order_id) AS orders, {_MEAN_DAYS_SQL} AS average_delivery_days
FROM tuples GROUP BY 1"""
)

DELIVERY_DAYS_MEDIAN_BY_CATEGORY_SQL = over_clean(
    _delivered_tuples_sql(["product_category_name"])
    + """
SELECT product_category_name, count(DISTINCT order_id) AS orders, count(*) AS tuples,
       CAST(quantile_disc(delivery_time, 0.5) AS INTEGER) AS median_delivery_days
FROM tuples GROUP BY 1"""
)

TOP_CITIES_ACCENT_INSENSITIVE_SQL = over_clean("""
SELECT lower(strip_accents(customer_city)) AS city_key, count(DISTINCT order_id) AS total_orders
FROM clean WHERE customer_city IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10""")

MONTHLY_LATE_RATE_SQL = _late_rate_sql(["purchase_month"], [MONTH_SQL])
LATE_RATE_BY_ROUTE_SQL = _late_rate_sql(
    ["product_category_name", "customer_city"], having="HAVING count(*) >= 10"
)
SELLER_LATE_RATE_SQL = _late_rate_sql(["seller_id"])
CATEGORY_LATE_RATE_SQL = _late_rate_sql(["product_category_name"])
STATE_LATE_RATE_SQL = _late_rate_sql(["customer_state"])

APPROVAL_DELAY_BY_PAYMENT_TYPE_SQL = over_clean(f"""
, per_order AS (
  SELECT payment_type, order_id, max(CASE WHEN approval_time > 5 THEN 1 ELSE 0 END) AS slow
  FROM clean WHERE payment_type IS NOT NULL GROUP BY 1, 2
)
SELECT payment_type, count(*) AS orders, CAST(sum(slow) AS BIGINT) AS slow_orders,
       {ratio_sql("CAST(sum(slow) AS HUGEINT) * 10000000", "count(*)", 5)} AS slow_percentage
FROM per_order GROUP BY 1""")

MONTHLY_ORDER_VALUE_SQL = over_clean(f"""
, pays AS (
  SELECT DISTINCT {MONTH_SQL} AS purchase_month, order_id, payment_sequential, payment_type, total_payment_value
  FROM clean
)
SELECT purchase_month, count(DISTINCT order_id) AS orders,
       CAST(sum(total_payment_value) AS DECIMAL(20, 2)) AS total_paid,
       {ratio_sql(cents_sql("sum(total_payment_value)"), "count(DISTINCT order_id)", 2)} AS average_order_value
FROM pays GROUP BY 1""")

MONTHLY_PAYMENT_TYPE_MIX_SQL = over_clean(f"""
, pays AS (
  SELECT DISTINCT {MONTH_SQL} AS purchase_month, order_id, payment_sequential, payment_type, total_payment_value
  FROM clean WHERE payment_type IS NOT NULL
), per_type AS (
  SELECT purchase_month, payment_type, count(*) AS payments,
         CAST(sum(total_payment_value) AS DECIMAL(20, 2)) AS total_value
  FROM pays GROUP BY 1, 2
)
SELECT purchase_month, payment_type, payments, total_value,
       {ratio_sql("CAST(payments AS HUGEINT) * 10000", "sum(payments) OVER (PARTITION BY purchase_month)", 2)}
         AS payment_share,
       {ratio_sql(cents_sql("total_value") + " * 10000",
                  cents_sql("sum(total_value) OVER (PARTITION BY purchase_month)"), 2)} AS value_share
FROM per_type""")

MONTHLY_CATEGORY_ORDERS_SQL = over_clean(f"""
SELECT {MONTH_SQL} AS purchase_month, product_category_name, count(DISTINCT order_id) AS orders
FROM clean GROUP BY 1, 2""")

CUSTOMER_ORDER_SUMMARY_SQL = over_clean("""
, pays AS (
  SELECT DISTINCT customer_id, order_id, payment_sequential, payment_type, total_payment_value FROM clean
), paid AS (
  SELECT customer_id, CAST(sum(total_payment_value) AS DECIMAL(20, 2)) AS total_paid FROM pays GROUP BY 1
), facts AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_purchase_timestamp) AS first_purchase,
         max(order_purchase_timestamp) AS last_purchase
  FROM clean GROUP BY 1
)
SELECT f.customer_id, f.orders, f.first_purchase, f.last_purchase, p.total_paid
FROM facts f LEFT JOIN paid p ON f.customer_id IS NOT DISTINCT FROM p.customer_id""")

CUSTOMER_ORDER_COUNT_DISTRIBUTION_SQL = over_clean("""
, per_customer AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders FROM clean GROUP BY 1)
SELECT total_orders, count(*) AS customers FROM per_customer GROUP BY 1""")
