"""The whole analysis end to end.

Consolidate the shards, join them into the master table, clean it and store
the clean table once; every report then starts from the stored files, so the
joins run once rather than once per report, and each report reads only the
columns it needs.  Report results are stored beside the clean table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.storage import bucketed_table, create_table_as
from orderlens.plans import approx, customers, order_grain, reports
from orderlens.plans.master import clean_table
from orderlens.session import new_run_path
from orderlens.sources.shards import read_entity

# Report name -> report over the clean table.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_order_count": reports.monthly_order_count,
    "top_customers": reports.top_customers,
    "bottom_customers": reports.bottom_customers,
    "top_categories": reports.top_categories,
    "top_categories_15": lambda df: reports.top_categories(df, k=15),
    "late_delivery_summary": reports.late_delivery_summary,
    "category_count": reports.category_count,
    "slowest_routes": reports.slowest_routes,
    "top_cities": reports.top_cities,
    "order_value_by_payment_type": reports.order_value_by_payment_type,
    "late_delivery_summary_per_order": order_grain.late_delivery_summary_per_order,
    "slow_approvals": order_grain.slow_approvals,
    "order_value_per_payment": order_grain.order_value_per_payment,
    "slowest_routes_order_grain": order_grain.slowest_routes_order_grain,
    "top_cities_accent_insensitive": order_grain.top_cities_accent_insensitive,
    "monthly_late_rate": order_grain.monthly_late_rate,
    "late_rate_by_route": order_grain.late_rate_by_route,
    "seller_late_rate": order_grain.seller_late_rate,
    "category_late_rate": order_grain.category_late_rate,
    "state_late_rate": order_grain.state_late_rate,
    "approval_delay_by_payment_type": order_grain.approval_delay_by_payment_type,
    "monthly_order_value": order_grain.monthly_order_value,
    "monthly_payment_type_mix": order_grain.monthly_payment_type_mix,
    "monthly_category_orders": order_grain.monthly_category_orders,
    "customer_order_summary": order_grain.customer_order_summary,
    "customer_order_count_distribution": order_grain.customer_order_count_distribution,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "categories_bought_together": customers.categories_bought_together,
    "delivery_days_by_state": order_grain.delivery_days_by_state,
    "seller_delivery_days": order_grain.seller_delivery_days,
    "delivery_days_median_by_category": order_grain.delivery_days_median_by_category,
    "approx_monthly_distinct_orders": approx.approx_monthly_distinct_orders,
    "approx_distinct_customers_by_state": approx.approx_distinct_customers_by_state,
    "approx_top_cities": approx.approx_top_cities,
    "approx_delivery_days_quantiles": approx.approx_delivery_days_quantiles,
}


# Reports that run at the same time: the others fill the cores that one report's
# last, small stages leave idle.
SIDE_BY_SIDE = 4

# Order lines in one part of the stored clean table.  Every report starts a task for
# each part, so small parts would cost more than the rows in them.
LINES_PER_PART = 250_000


def run_reports(clean: DataFrame, target: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Store each report of `names` (default: all) under `target`; returns the
    stored results by name."""
    chosen = names or list(REPORTS)

    def store(name: str) -> DataFrame:
        return create_table_as(REPORTS[name](clean), f"{target}/{name}")

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        # Wrapped one by one, so that each report has its own copy of the caller's job group and tags.
        stored = [pool.submit(inheritable_thread_target(clean.sparkSession)(store), name) for name in chosen]
        return {name: result.result() for name, result in zip(chosen, stored)}


def run_report_suite(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> DataFrame:
    """Build and store the clean table, run the reports from it and return
    `report, rows, path` for each stored report.

    The clean table is stored divided by order, as nearly every report first
    gathers the rows of an order: none of them then shuffles the table's rows.
    """
    root = new_run_path(spark, "report_suite")
    clean = clean_table(spark, source_dir, "strict")
    lines = read_entity(spark, source_dir, "order_items").count()
    parts = max(spark.sparkContext.defaultParallelism, ceil(lines / LINES_PER_PART))
    with bucketed_table(clean, f"{root}/clean", "order_id", parts) as stored_clean:
        results = run_reports(stored_clean, f"{root}/reports", names)
    summaries = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(f"{root}/reports/{name}").alias("path")
        )
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
