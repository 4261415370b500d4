"""Split customers into a promotion and a control group of like spending.

Customers of one payment type are put in order of what they paid and taken in
pairs; chance decides which of a pair gets the promotion.  The groups then
differ by no more than the spread of the amounts, however the draws fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.storage import create_table_as
from orderlens.plans.order_grain import distinct_payments
from orderlens.session import new_run_path


def customer_payment_types(clean: DataFrame) -> DataFrame:
    """`customer_id, payment_type, total_paid`: the type that the customer paid most with.

    Each payment counts once.  Equal sums go to the first type by code point;
    a type without any known amount comes after all others.
    """
    by_type = distinct_payments(clean, "customer_id").groupBy("customer_id", "payment_type")
    sums = by_type.agg(F.sum("total_payment_value").alias("paid"))
    most_first = F.when(F.col("payment_type").isNotNull(), F.struct(F.col("paid").isNull(), -F.col("paid"), F.col("payment_type")))
    return sums.groupBy("customer_id").agg(
        F.min_by("payment_type", most_first).alias("payment_type"),
        F.sum("paid").cast("decimal(20,2)").alias("total_paid"),
    )


def promotion_test_groups(clean: DataFrame, seed: int = 1) -> DataFrame:
    """`customer_id, payment_type, total_paid, test_group` for every customer.

    Per payment type, NULL included, the groups' sizes differ by at most one
    customer and their sums of `total_paid` by at most twice its greatest
    absolute value.  The same rows and `seed` give the same groups, in any order
    and however often rows are repeated.
    """
    order = ["amount", "draw", "customer_id"]
    customers = customer_payment_types(clean).withColumns(
        {"amount": F.coalesce("total_paid", F.lit(0)), "draw": F.xxhash64("customer_id", F.lit(seed))}
    )
    # Pieces follow each other in order, so a customer's place is its place in the piece plus all earlier pieces.
    ranged = customers.repartitionByRange("payment_type", *order).withColumn("piece", F.spark_partition_id())
    ranged = create_table_as(ranged, new_run_path(clean.sparkSession, "promotion_candidates"))
    in_type = Window.partitionBy("payment_type")
    pieces = ranged.groupBy("payment_type", "piece").agg(F.count(F.lit(1)).alias("n"))
    pieces = pieces.select(
        F.col("payment_type").alias("type"),
        F.col("piece").alias("number"),
        (F.sum("n").over(in_type.orderBy("piece")) - F.col("n")).alias("earlier"),
        (F.sum("n").over(in_type) % 2).alias("odd"),
    )
    placed = ranged.withColumn("place", F.row_number().over(Window.partitionBy("payment_type", "piece").orderBy(order)) - 1)
    placed = placed.join(pieces, F.col("payment_type").eqNullSafe(F.col("type")) & (F.col("piece") == F.col("number")))
    # With an odd number of customers one has no partner: a place is left free where an amount of 0 would stand.
    place = F.col("earlier") + F.col("place") + F.when(F.col("amount") > 0, F.col("odd")).otherwise(0)
    first_wins = F.xxhash64(F.floor(place / 2), "payment_type", F.lit(seed)) % 2 == 0
    promoted = (place % 2 == 0) == first_wins
    return placed.select("customer_id", "payment_type", "total_paid", F.when(promoted, "promotion").otherwise("control").alias("test_group"))
