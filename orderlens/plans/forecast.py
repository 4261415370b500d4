"""Orders to expect per category in the next months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.storage import create_table_as
from orderlens.plans.order_grain import monthly_category_orders
from orderlens.session import new_run_path


def category_demand_forecast(clean: DataFrame, ahead: int = 3, trend_months: int = 24, share_months: int = 12) -> DataFrame:
    """`product_category_name, purchase_month, orders, forecast_orders` for the last
    `ahead` months, as a back-test, and the `ahead` months after them.

    All orders follow a straight line through their last `trend_months` months;
    most categories are too small for a line of their own.  Each category gets its
    share of the last `share_months` months.  The back-test knows only the months
    before it.  `orders` is NULL for months to come.
    """
    number = F.expr("int(substr(purchase_month, 1, 4)) * 12 + int(substr(purchase_month, 6, 2)) - 1")
    known = monthly_category_orders(clean).where("purchase_month IS NOT NULL")
    known = known.select("product_category_name", number.alias("month"), "orders")
    known = create_table_as(known, new_run_path(clean.sparkSession, "monthly_orders"))
    latest = known.agg(F.max("month").alias("latest"))

    # Two forecasts, each with the last month it knows; months without orders count as 0.
    starts = latest.select(F.explode(F.array(F.col("latest") - ahead, "latest")).alias("last"))
    calendar = starts.select("last", F.explode(F.sequence(F.col("last") - trend_months + 1, "last")).alias("month"))
    totals = calendar.join(known.groupBy("month").agg(F.sum("orders").alias("orders")), "month", "left").na.fill(0, ["orders"])
    line = totals.groupBy("last").agg(
        F.regr_slope("orders", "month").alias("slope"),
        F.regr_intercept("orders", "month").alias("level"),
        F.sum(F.when(F.col("month") > F.col("last") - share_months, F.col("orders"))).alias("recent"),
    )
    wanted = line.withColumn("month", F.explode(F.sequence(F.col("last") + 1, F.col("last") + ahead)))

    ends = F.array(latest.scalar() - ahead, latest.scalar())
    recent = known.select("*", F.explode(ends).alias("last")).where(f"month <= last AND month > last - {share_months}")
    recent = recent.groupBy("product_category_name", "last").agg(F.sum("orders").alias("own"))
    # Every category gets each of the few wanted months.
    months = wanted.agg(F.collect_list(F.struct("last", "month", "slope", "level", "recent"))).scalar()
    rows = known.select("product_category_name").distinct().select("product_category_name", F.inline(months))
    share = F.coalesce(F.try_divide("own", "recent"), F.lit(0.0))
    expected = F.greatest(F.col("level") + F.col("slope") * F.col("month"), F.lit(0.0))
    return (
        rows.join(recent, ["product_category_name", "last"], "left")
        .join(known, ["product_category_name", "month"], "left")
        .select(
            "product_category_name",
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("purchase_month"),
            F.when(F.col("month") <= latest.scalar(), F.coalesce("orders", F.lit(0))).alias("orders"),
            (share * expected).alias("forecast_orders"),
        )
    )
