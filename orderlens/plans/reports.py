"""Reports on the clean table, computed as the analysis defines them.

"Orders" is always COUNT(DISTINCT order_id).  Three of these reports keep the
join fan-out on purpose: the late count of `late_delivery_summary` and the
payment sum of `order_value_by_payment_type` are summed over joined rows, and
`slowest_routes` weights its mean and its minimum group size by rows.  The
order-grain corrections live in `orderlens.plans.order_grain`.

Exact distinct counts are planned by Spark as a first aggregation on
(group, order_id) followed by a count per group, so a group that holds a third
of all rows (the hot city, the hot category) is still spread across tasks by
the first shuffle.  Rankings use sort + limit (TakeOrderedAndProject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_label
from orderlens.operators.aggregate import aggregate_ratio, average, having, order_by, top_k
from orderlens.operators.projection import filter_equals
from orderlens.plans.clean import DELIVERED, filter_not_null
from orderlens.plans.master import cents_sql, over_clean, ratio_sql


def monthly_order_count(clean: DataFrame) -> DataFrame:
    """`purchase_month, monthly_order_count`: orders per 'yyyy-MM' month, all
    statuses, ascending; a NULL purchase time forms a NULL month."""
    counts = clean.groupBy(month_label("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count_distinct("order_id").alias("monthly_order_count")
    )
    return order_by(counts, "purchase_month")


def _orders_per(clean: DataFrame, key: str, alias: str) -> DataFrame:
    return clean.groupBy(key).agg(F.count_distinct("order_id").alias(alias))


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """`customer_id, total_orders`: the k customers with the most orders."""
    return top_k(_orders_per(clean, "customer_id", "total_orders"), "total_orders", k, ties=["customer_id"])


def bottom_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """`customer_id, total_orders`: the k customers with the fewest orders."""
    return top_k(
        _orders_per(clean, "customer_id", "total_orders"), "total_orders", k, ties=["customer_id"], ascending=True
    )


def top_categories(clean: DataFrame, k: int = 10) -> DataFrame:
    """`product_category_name, total_unique_orders`: non-NULL categories with
    the most orders; an order counts once in each of its categories."""
    counts = _orders_per(filter_not_null(clean, ["product_category_name"]), "product_category_name", "total_unique_orders")
    return top_k(counts, "total_unique_orders", k, ties=["product_category_name"])


def late_delivery_summary(clean: DataFrame) -> DataFrame:
    """One row over rows with status exactly 'delivered': `total_orders`,
    `orders_delivered_late` (late flags summed over rows, so fan-out counts)
    and `percentage_late` = 100 x that sum / orders, to 5 places.  It can
    exceed 100.  No delivered rows gives (0, NULL, NULL)."""
    return filter_equals(clean, "order_status", DELIVERED).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("late_delivery_flag").cast("bigint").alias("orders_delivered_late"),
        aggregate_ratio("late_delivery_flag", "order_id", factor=100, places=5).alias("percentage_late"),
    )


def category_count(clean: DataFrame) -> DataFrame:
    """One row: `unique_product_category_count`."""
    return clean.agg(F.count_distinct("product_category_name").alias("unique_product_category_count"))


def slowest_routes(clean: DataFrame, min_rows: int = 10, k: int = 10) -> DataFrame:
    """`product_category_name, customer_city, average_delivery_days`: the k
    (category, city) groups with the highest mean delivery days over
    delivered rows.  Row-weighted: an order with several joined rows counts
    several times in the mean and in the `min_rows` threshold."""
    rows = filter_not_null(filter_equals(clean, "order_status", DELIVERED), ["delivery_time"])
    grouped = having(
        rows,
        ["product_category_name", "customer_city"],
        [average("delivery_time", 2).alias("average_delivery_days")],
        F.count(F.lit(1)),
        lambda n: n >= min_rows,
    )
    return top_k(grouped, "average_delivery_days", k, ties=["product_category_name", "customer_city"])


def top_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    """`customer_city, total_orders`: non-NULL cities with the most orders;
    same-named cities of different states merge."""
    counts = _orders_per(filter_not_null(clean, ["customer_city"]), "customer_city", "total_orders")
    return top_k(counts, "total_orders", k, ties=["customer_city"])


def order_value_by_payment_type(clean: DataFrame) -> DataFrame:
    """`payment_type, average_order_value_usd`: payment values summed over
    rows (fan-out included) / orders of that type, exact decimal, rounded to
    2 places; non-NULL types, descending, no limit."""
    grouped = (
        filter_not_null(clean, ["payment_type"])
        .groupBy("payment_type")
        .agg(aggregate_ratio("total_payment_value", "order_id", places=2).alias("average_order_value_usd"))
    )
    return order_by(grouped, "average_order_value_usd", ascending=False, ties=["payment_type"])


# Reference SQL (DuckDB dialect) for the reports above, used to test them.
MONTHLY_ORDER_COUNT_SQL = over_clean("""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(DISTINCT order_id) AS monthly_order_count
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST""")

TOP_CUSTOMERS_SQL = over_clean("""
SELECT customer_id, count(DISTINCT order_id) AS total_orders
FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10""")

BOTTOM_CUSTOMERS_SQL = over_clean("""
SELECT customer_id, count(DISTINCT order_id) AS total_orders
FROM clean GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS FIRST LIMIT 10""")


def _top_categories_sql(k: int) -> str:
    return over_clean(f"""
SELECT product_category_name, count(DISTINCT order_id) AS total_unique_orders
FROM clean WHERE product_category_name IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT {k}""")


TOP_CATEGORIES_SQL = _top_categories_sql(10)
TOP_CATEGORIES_15_SQL = _top_categories_sql(15)

LATE_DELIVERY_SUMMARY_SQL = over_clean(f"""
SELECT count(DISTINCT order_id) AS total_orders,
       CAST(sum(late_delivery_flag) AS BIGINT) AS orders_delivered_late,
       {ratio_sql("CAST(sum(late_delivery_flag) AS HUGEINT) * 10000000", "count(DISTINCT order_id)", 5)}
         AS percentage_late
FROM clean WHERE order_status = 'delivered'""")

CATEGORY_COUNT_SQL = over_clean("""
SELECT count(DISTINCT product_category_name) AS unique_product_category_count FROM clean""")

SLOWEST_ROUTES_SQL = over_clean(f"""
SELECT product_category_name, customer_city,
       {ratio_sql("CAST(sum(delivery_time) AS HUGEINT) * 100", "count(*)", 2)} AS average_delivery_days
FROM clean WHERE order_status = 'delivered' AND delivery_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
ORDER BY 3 DESC, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST LIMIT 10""")

TOP_CITIES_SQL = over_clean("""
SELECT customer_city, count(DISTINCT order_id) AS total_orders
FROM clean WHERE customer_city IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10""")

ORDER_VALUE_BY_PAYMENT_TYPE_SQL = over_clean(f"""
SELECT payment_type,
       {ratio_sql(cents_sql("sum(total_payment_value)"), "count(DISTINCT order_id)", 2)} AS average_order_value_usd
FROM clean WHERE payment_type IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC""")
