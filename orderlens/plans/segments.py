"""Which customers, goods, sellers and payments late deliveries gather on."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.projection import filter_equals
from orderlens.operators.storage import bucketed_table, create_table_as
from orderlens.plans.clean import DELIVERED
from orderlens.plans.master import over_clean
from orderlens.session import new_run_path

SEGMENT_COLUMNS = ("customer_state", "product_category_name", "seller_id", "payment_type")


def _segment(fixed: tuple[str, ...]) -> Column:
    """The segment of a row that fixes these columns; NULL if one has no value."""
    values = F.struct(*[(F.col(c) if c in fixed else F.lit(None).cast("string")).alias(c) for c in SEGMENT_COLUMNS])
    known = F.lit(True)
    for c in fixed:
        known = known & F.col(c).isNotNull()
    return F.when(known, values)


def _ranked(segments: DataFrame, k: int) -> DataFrame:
    ties = [F.asc_nulls_first(f"segment.{c}") for c in SEGMENT_COLUMNS]
    return segments.orderBy(F.desc("excess"), "fixed", *ties).limit(k)


def _search(rows: DataFrame, k: int) -> tuple[int, DataFrame]:
    """The number of delivered orders, and the k best segments."""
    spark = rows.sparkSession
    orders = rows.groupBy("order_id").agg(F.max("late").alias("late"))
    total, late = orders.agg(F.count(F.lit(1)), F.coalesce(F.sum("late"), F.lit(0))).first()
    count = "cast({} as decimal(19,0))".format

    found, wider = None, None
    for fixed in range(1, len(SEGMENT_COLUMNS) + 1):
        divisions = [F.struct(_segment(c).alias("segment"), _segment(c[:-1]).alias("wider")) for c in combinations(SEGMENT_COLUMNS, fixed)]
        members = rows.select("order_id", "late", F.inline(F.array(*divisions))).where("segment IS NOT NULL")
        if wider is not None:
            # Few segments are left as a rule.  Stored, their size is known when Spark decides how to join them.
            members = members.join(create_table_as(wider, new_run_path(spark, "wider_segments")), "wider", "left_semi")
        sizes = members.groupBy("segment", "order_id").agg(F.max("late").alias("late")).groupBy("segment").agg(
            F.count(F.lit(1)).alias("delivered_orders"), F.sum("late").alias("late_orders")
        )
        excess = F.expr(f"{count('late_orders')} * {count(total)} - {count('delivered_orders')} * {count(late)}")
        sizes = create_table_as(sizes.withColumns({"excess": excess, "fixed": F.lit(fixed)}), new_run_path(spark, "segments"))
        found = _ranked(sizes if found is None else found.unionByName(sizes), k)
        best = found.collect()  # k rows
        found = spark.createDataFrame(best, sizes.schema)
        reach = F.expr(f"{count('late_orders')} * {count(total - late)}")
        wider = sizes.where(reach >= F.lit(best[-1].excess)) if len(best) == k else sizes
        wider = wider.select(F.col("segment").alias("wider"))
    return total, found


def excess_late_segments(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k segments with the most late orders beyond the average.

    A segment fixes one to four of state, category, seller and payment type; the
    others are NULL.  Its excess is its late orders less those it would have at the
    late rate of all delivered orders.  Ties: fewer fixed columns, then by value.

    The search goes from one fixed column to four.  A segment within another has no
    more late orders than that one, which bounds its excess, so only segments whose
    bound reaches the k-th best found so far are divided further.  Excesses
    are compared as whole numbers, multiplied by the number of delivered orders.
    """
    spark = clean.sparkSession
    rows = filter_equals(clean, "order_status", DELIVERED).groupBy("order_id", *SEGMENT_COLUMNS).agg(F.max("late_delivery_flag").alias("late"))
    # Divided by order, so that the orders of each segment are counted without moving the rows again.
    # A row is in up to six segments at once, so the parts are smaller than those of a shuffle.
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    with bucketed_table(rows, new_run_path(spark, "delivered_rows"), "order_id", parts) as stored:
        total, found = _search(stored, k)
    return _ranked(found, k).select(
        *[f"segment.{c}" for c in SEGMENT_COLUMNS],
        "delivered_orders",
        "late_orders",
        (F.col("excess").cast("double") / total).alias("excess_late_orders"),
    )


# Counts every segment.
EXCESS_LATE_SEGMENTS_SQL = over_clean("""
, delivered AS (SELECT * FROM clean WHERE order_status = 'delivered'),
whole AS (
  SELECT count(*) AS t, sum(late) AS l FROM (SELECT max(late_delivery_flag) AS late FROM delivered GROUP BY order_id)
),
sizes AS (
  SELECT customer_state, product_category_name, seller_id, payment_type,
         4 - bit_count(GROUPING(customer_state, product_category_name, seller_id, payment_type)::INT) AS fixed,
         GROUPING(payment_type) AS any_type, count(DISTINCT order_id) AS delivered_orders,
         count(DISTINCT CASE WHEN late_delivery_flag = 1 THEN order_id END) AS late_orders
  FROM delivered GROUP BY CUBE (customer_state, product_category_name, seller_id, payment_type)
)
SELECT customer_state, product_category_name, seller_id, payment_type, delivered_orders, late_orders,
       late_orders - delivered_orders * l / t AS excess_late_orders
FROM sizes, whole
WHERE fixed > 0 AND (payment_type IS NOT NULL OR any_type = 1)
ORDER BY late_orders::HUGEINT * t - delivered_orders::HUGEINT * l DESC, fixed, customer_state NULLS FIRST,
         product_category_name NULLS FIRST, seller_id NULLS FIRST, payment_type NULLS FIRST
LIMIT 20""")
