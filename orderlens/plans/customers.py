"""Customer analyses on the clean table: repeat purchases, value scores and
categories bought together.

Two of them need a total over all customers or orders beside the single rows.
They first store a small table (one row per customer or order) and read both
from it, so the joins behind the clean table run once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio
from orderlens.operators.storage import create_table_as
from orderlens.plans.clean import filter_not_null
from orderlens.plans.master import over_clean, ratio_sql
from orderlens.plans.order_grain import customer_order_summary
from orderlens.session import new_run_path


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers of the cohort,
    those who bought in that month, and their share in percent (5 places).

    Rows without a purchase time are ignored.  A customer's set of purchase
    months is merged on the map side and never longer than the months covered.
    """
    bought = filter_not_null(clean, ["order_purchase_timestamp"])
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    months = bought.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every customer is active in the first month, so that row counts the whole cohort.
    cohort = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_customers", cohort).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since_first",
        "cohort_customers",
        "active_customers",
        rounded_ratio("active_customers", "cohort_customers", 5, factor=100).alias("retention_percentage"),
    )


def _fifth_bounds(customers: DataFrame, measure: str) -> Column:
    """The four values that divide the customers into fifths by `measure`, as a
    scalar subquery: the k-th is the least value that at least k fifths of all
    customers do not exceed.

    Running counts are taken within bands of values (about 0.1% wide) and over
    the bands, of which there are below 100,000 whatever the data, so no task
    sorts all customers.
    """
    values = customers.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("band", F.floor(F.asinh(F.col("value").cast("double")) * 1000))
    bands = values.groupBy("band").agg(F.sum("n").alias("band_n"))
    bands = bands.select(
        "band",
        (F.sum("band_n").over(Window.orderBy("band")) - F.col("band_n")).alias("below"),
        F.sum("band_n").over(Window.partitionBy()).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("band").orderBy("value"))
    counted = values.withColumn("within", within).join(bands, "band")
    reached = 5 * (F.col("below") + F.col("within"))
    return counted.agg(
        F.array(*[F.min(F.when(reached >= k * F.col("total"), F.col("value"))) for k in range(1, 5)])
    ).scalar()


def customer_rfm_scores(clean: DataFrame) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, orders and amount paid.

    A score is 1 + the number of whole fifths of all customers that are
    strictly worse, so equal customers share a score.  `recency_days` counts
    complete days up to the latest purchase of all; customers without a
    purchase time come last.
    """
    path = new_run_path(clean.sparkSession, "customer_summary")
    customers = create_table_as(customer_order_summary(clean), path)
    latest = customers.agg(F.max("last_purchase")).scalar()
    days = F.timestamp_diff("DAY", F.col("last_purchase"), latest).cast("int")
    customers = customers.select("customer_id", days.alias("recency_days"), "orders", "total_paid")
    # Greater is better in each of these; a missing value is below any real one.
    ranked = customers.withColumns(
        {
            "recency": F.coalesce(-F.col("recency_days"), F.lit(-(2**31))),
            "paid": F.coalesce("total_paid", F.lit("-999999999999999999.99").cast("decimal(20,2)")),
        }
    )

    def score(measure: str) -> Column:
        bounds = _fifth_bounds(ranked, measure)
        return sum(((bounds[k] < F.col(measure)).cast("int") for k in range(4)), F.lit(1))

    return ranked.select(
        "customer_id",
        "recency_days",
        "orders",
        "total_paid",
        score("recency").alias("recency_score"),
        score("orders").alias("frequency_score"),
        score("paid").alias("monetary_score"),
    )


def time_to_second_order(clean: DataFrame) -> DataFrame:
    """`days, at_risk, second_orders, chance_percentage`: the chance that a customer
    has ordered again by each day after the first order.

    Customers with one order have waited up to the latest order of all and may
    still return, so they count among those at risk for that long (the
    Kaplan-Meier estimate).  Days are complete ones; rows without a purchase time
    are ignored.
    """
    bought = filter_not_null(clean, ["order_purchase_timestamp"])
    orders = bought.groupBy("customer_id", "order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    orders = create_table_as(orders, new_run_path(clean.sparkSession, "customer_orders"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("at", "order_id"))
    first_two = orders.withColumn("place", place).where("place <= 2").groupBy("customer_id")
    waits = first_two.agg(F.min("at").alias("first"), F.max("at").alias("second"), (F.count(F.lit(1)) == 2).alias("returned"))
    until = F.when(F.col("returned"), F.col("second")).otherwise(orders.agg(F.max("at")).scalar())
    days = F.timestamp_diff("DAY", F.col("first"), until).cast("int")
    # One row a day from here on.
    counts = waits.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("second_orders"))
    counts = counts.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))).where("second_orders > 0")
    waiting = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(Window.orderBy("days"))
    return counts.select("days", "at_risk", "second_orders", (100 * (1 - waiting)).alias("chance_percentage"))


def categories_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of categories that share orders, with the orders of both and of
    each, and the lift: how many times more often they meet than by chance.

    An order's set of categories is merged on the map side; pairs are formed
    within it, so a basket is as long as the order has categories.
    """
    categories = F.array_sort(F.collect_set("product_category_name")).alias("categories")
    baskets = create_table_as(
        clean.groupBy("order_id").agg(categories), new_run_path(clean.sparkSession, "order_categories")
    )
    pairs = baskets.select("categories", F.explode("categories").alias("category_a")).select(
        "category_a", F.explode(F.filter("categories", lambda c: c >= F.col("category_a"))).alias("category_b")
    )
    counts = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_together"))
    # A category paired with itself counts all orders that have it.
    own = F.when(F.col("category_a") == F.col("category_b"), F.col("orders_together"))
    counts = counts.withColumns(
        {
            "orders_a": F.max(own).over(Window.partitionBy("category_a")),
            "orders_b": F.max(own).over(Window.partitionBy("category_b")),
        }
    )
    all_orders = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.where("category_a < category_b").withColumn("lift", lift)


# Reference SQL (DuckDB dialect) for the analyses above, used to test them.
CUSTOMER_COHORT_RETENTION_SQL = over_clean(f"""
, active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp) AS month
  FROM clean WHERE order_purchase_timestamp IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS first FROM active GROUP BY 1),
cohorts AS (SELECT first, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', first, month) AS INTEGER) AS months_since_first, cohort_customers,
       count(*) AS active_customers,
       {ratio_sql("CAST(count(*) AS HUGEINT) * 10000000", "cohort_customers", 5)} AS retention_percentage
FROM active JOIN firsts USING (customer_id) JOIN cohorts USING (first)
GROUP BY first, month, cohort_customers""")

CUSTOMER_RFM_SCORES_SQL = over_clean("""
, paid AS (
  SELECT customer_id, CAST(sum(total_payment_value) AS DECIMAL(20, 2)) AS total_paid
  FROM (SELECT DISTINCT customer_id, order_id, payment_sequential, payment_type, total_payment_value FROM clean)
  GROUP BY 1
), customers AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, max(order_purchase_timestamp) AS last_purchase
  FROM clean GROUP BY 1
), measured AS (
  SELECT customer_id, orders, total_paid,
         CAST(date_sub('day', last_purchase, max(last_purchase) OVER ()) AS INTEGER) AS recency_days
  FROM customers JOIN paid USING (customer_id)
)
SELECT customer_id, recency_days, orders, total_paid,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
         AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM measured""")

CATEGORIES_BOUGHT_TOGETHER_SQL = over_clean("""
, baskets AS (SELECT DISTINCT order_id, product_category_name AS category FROM clean),
sizes AS (SELECT category, count(*) AS orders FROM baskets GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together,
       sa.orders AS orders_a, sb.orders AS orders_b,
       count(*) * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM clean) / (sa.orders * sb.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
JOIN sizes sa ON sa.category = a.category JOIN sizes sb ON sb.category = b.category
GROUP BY 1, 2, 4, 5""")


TIME_TO_SECOND_ORDER_SQL = over_clean("""
, orders AS (
  SELECT customer_id, order_id, min(order_purchase_timestamp) AS t FROM clean
  WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
),
waits AS (
  SELECT count(*) > 1 AS returned,
         date_sub('day', min(t), CASE WHEN count(*) > 1 THEN list_sort(list(t))[2] ELSE (SELECT max(t) FROM orders) END) AS wait
  FROM orders GROUP BY customer_id
),
finished AS (
  SELECT CAST(wait AS INTEGER) AS days, (SELECT count(*) FROM waits o WHERE o.wait >= w.wait) AS at_risk, count(*) AS second_orders
  FROM waits w WHERE returned GROUP BY wait
)
SELECT days, at_risk, second_orders,
       100 * (1 - (SELECT product(1 - o.second_orders / o.at_risk) FROM finished o WHERE o.days <= f.days)) AS chance_percentage
FROM finished f""")
