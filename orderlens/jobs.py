"""Runnable jobs: each takes a SparkSession and the folder holding the ten raw
shards (`<entity>_a.parquet`, `<entity>_b.parquet`) and returns a DataFrame.

Jobs that store a table write it under the session's `spark.checkpoint.dir`
in a folder of their own, never replacing an existing one, and return the
stored copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.storage import create_table_as
from orderlens.operators.union import union_all_positional
from orderlens.plans import approx, customers, features, order_grain, payments, quality, reports, segments, seller_rates, workload
from orderlens.plans.changes import clean_by_changes
from orderlens.plans.clean import clean_strict
from orderlens.plans.consolidate import load_entities, type_orders
from orderlens.plans.delivery_risk import late_delivery_risk as score_late_risk
from orderlens.plans.directory import customer_directory
from orderlens.plans.forecast import category_demand_forecast as forecast_demand
from orderlens.plans.master import clean_orders, clean_table, master_table
from orderlens.plans.named_tables import publish_tables
from orderlens.plans.promotion import promotion_test_groups as split_for_promotion
from orderlens.plans.rate_shifts import late_rate_shifts as find_rate_shifts
from orderlens.plans.shard_difference import shard_difference
from orderlens.plans.suite import run_report_suite
from orderlens.session import new_run_path
from orderlens.sources.csv import csv_export, csv_load
from orderlens.sources.shards import read_shard, read_shards
from orderlens.sources.uploads import load_uploads


# Consolidation -----------------------------------------------------------

def orders_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_entities(spark, source_dir).orders


def customers_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_entities(spark, source_dir).customers


def order_items_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_entities(spark, source_dir).items


def products_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_entities(spark, source_dir).products


def payments_consolidated(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_entities(spark, source_dir).payments


def customers_positional_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both customer shards matched by position, values untouched."""
    return union_all_positional(read_shard(spark, source_dir, "customers_a"), read_shard(spark, source_dir, "customers_b"))


def orders_positional_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt the positional union of the four-column and seven-column order
    shards, which must fail, and report the outcome per shard: its rows, its
    columns and the error condition Spark raised (NULL had it succeeded).

    The failure is why consolidation pads the short shard by name instead.
    """
    a, b = read_shard(spark, source_dir, "orders_a"), read_shard(spark, source_dir, "orders_b")
    try:
        union_all_positional(a, b)
        condition = None
    except AnalysisException as err:
        condition = err.getCondition() or type(err).__name__
    shards = a.select(F.lit("orders_a").alias("shard"), F.lit(len(a.columns)).alias("columns")).unionByName(
        b.select(F.lit("orders_b").alias("shard"), F.lit(len(b.columns)).alias("columns"))
    )
    return shards.groupBy("shard", "columns").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "rows", "columns", F.lit(condition).cast("string").alias("error_condition")
    )


# Stored tables -----------------------------------------------------------

def master_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the master table and store it as Parquet."""
    return create_table_as(master_table(spark, source_dir), new_run_path(spark, "master"))


def clean_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the strict clean table and store it as Parquet."""
    return create_table_as(clean_table(spark, source_dir, "strict"), new_run_path(spark, "clean"))


def clean_table_core_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the core clean table (city and state may be NULL) and store it."""
    return create_table_as(clean_table(spark, source_dir, "core"), new_run_path(spark, "clean_core"))


def clean_table_from_csv(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Build the strict clean table from ten shards uploaded as `<shard>.csv`."""
    return clean_table_build(spark, load_uploads(spark, upload_dir))


def clean_table_by_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the complete master rows, then reach the clean table by adding,
    filling, retyping and dropping columns."""
    complete = create_table_as(clean_strict(master_table(spark, source_dir)), new_run_path(spark, "complete_rows"))
    return clean_by_changes(complete)


def sql_tables_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer the master and clean tables to SQL users by name."""
    return publish_tables(spark, source_dir)


def master_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the master table as CSV and reload it with the declared schema."""
    path = csv_export(master_table(spark, source_dir), new_run_path(spark, "master_csv"))
    return csv_load(spark, path, schemas.MASTER, multi_line=True)  # city names are free text


def report_suite_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate, join, clean and store once, then run every report and
    follow-up from the stored clean table; returns one summary row per
    report with its stored result path and row count."""
    return run_report_suite(spark, source_dir)


# Data checks -------------------------------------------------------------

def raw_shard_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_shard_profile(read_shards(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(master_table(spark, source_dir))


def cleaning_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_row_counts(master_table(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(load_entities(spark, source_dir))


def join_loss_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_loss_summary(load_entities(spark, source_dir))


def invalid_timestamp_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_timestamp_rows(read_shard(spark, source_dir, "orders_a"), read_shard(spark, source_dir, "orders_b"))


def conflicting_customer_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_customer_copies(load_entities(spark, source_dir).customers)


def conflicting_product_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_product_copies(load_entities(spark, source_dir).products)


def product_shard_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows that only one of the two shards holds, or holds more often."""
    return shard_difference(read_shard(spark, source_dir, "products_a"), read_shard(spark, source_dir, "products_b"))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_payment_reconciliation(load_entities(spark, source_dir))


def status_delivery_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_delivery_mismatch(type_orders(read_shard(spark, source_dir, "orders_b")))


def approval_before_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approval_before_purchase(load_entities(spark, source_dir).orders)


# Order measures ----------------------------------------------------------

def delivery_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.delivery_hours(load_entities(spark, source_dir).orders)


def delivery_days_fractional(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.delivery_days_fractional(load_entities(spark, source_dir).orders)


def approval_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.approval_hours(load_entities(spark, source_dir).orders)


def order_facts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with totals and measures, stored as Parquet."""
    e = load_entities(spark, source_dir)
    return create_table_as(features.order_facts(e.orders, e.items, e.payments), new_run_path(spark, "order_facts"))


def customer_directory_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """One standardised row per customer, stored as Parquet."""
    directory = customer_directory(load_entities(spark, source_dir).customers)
    return create_table_as(directory, new_run_path(spark, "customer_directory"))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of late delivery for recent orders, learnt from earlier ones."""
    return score_late_risk(order_facts_build(spark, source_dir))


# Reports on the clean table ----------------------------------------------

def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(spark, source_dir, "strict")


def monthly_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_order_count(clean_orders(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(clean_orders(spark, source_dir))


def bottom_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bottom_customers(clean_orders(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories(_clean(spark, source_dir))


def top_categories_15(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories(_clean(spark, source_dir), k=15)


def late_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_delivery_summary(_clean(spark, source_dir))


def category_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_count(_clean(spark, source_dir))


def slowest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.slowest_routes(_clean(spark, source_dir))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_cities(clean_orders(spark, source_dir))


def order_value_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_value_by_payment_type(_clean(spark, source_dir))


def late_delivery_summary_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.late_delivery_summary_per_order(clean_orders(spark, source_dir))


def slow_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.slow_approvals(clean_orders(spark, source_dir))


def order_value_per_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.order_value_per_payment(_clean(spark, source_dir))


def slowest_routes_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.slowest_routes_order_grain(_clean(spark, source_dir))


def top_cities_accent_insensitive(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.top_cities_accent_insensitive(clean_orders(spark, source_dir))


def monthly_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.monthly_late_rate(clean_orders(spark, source_dir))


def late_rate_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.late_rate_by_route(_clean(spark, source_dir))


def seller_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.seller_late_rate(_clean(spark, source_dir))


def category_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.category_late_rate(_clean(spark, source_dir))


def approval_delay_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.approval_delay_by_payment_type(_clean(spark, source_dir))


def monthly_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.monthly_order_value(_clean(spark, source_dir))


def monthly_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.monthly_category_orders(_clean(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.customer_order_summary(_clean(spark, source_dir))


def customer_order_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.customer_order_count_distribution(clean_orders(spark, source_dir))


def state_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.state_late_rate(clean_orders(spark, source_dir))


def seller_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.seller_delivery_days(_clean(spark, source_dir))


def monthly_payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.monthly_payment_type_mix(_clean(spark, source_dir))


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.delivery_days_by_state(clean_orders(spark, source_dir))


def delivery_days_median_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_grain.delivery_days_median_by_category(_clean(spark, source_dir))


# Customers ---------------------------------------------------------------

def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(clean_orders(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_clean(spark, source_dir))


def promotion_test_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_for_promotion(_clean(spark, source_dir))


def categories_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.categories_bought_together(_clean(spark, source_dir))


def time_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.time_to_second_order(clean_orders(spark, source_dir))


# Payment and seller summaries --------------------------------------------

def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_type_mix(load_entities(spark, source_dir).payments)


def installments_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.installments_distribution(load_entities(spark, source_dir).payments)


def seller_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.seller_revenue(load_entities(spark, source_dir).items)


def payments_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    e = load_entities(spark, source_dir)
    return payments.payments_by_category(e.items, e.products, e.payments)


# Late deliveries ---------------------------------------------------------

def seller_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return workload.seller_open_orders(_clean(spark, source_dir))


def excess_late_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.excess_late_segments(_clean(spark, source_dir))


def late_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return find_rate_shifts(_clean(spark, source_dir))


def seller_late_rate_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_rates.seller_late_rate_adjusted(_clean(spark, source_dir))


# Demand ------------------------------------------------------------------

def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_demand(_clean(spark, source_dir))


# Estimates ---------------------------------------------------------------

def approx_monthly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_orders(clean_orders(spark, source_dir))


def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_state(clean_orders(spark, source_dir))


def approx_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_cities(clean_orders(spark, source_dir))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_delivery_days_quantiles(_clean(spark, source_dir))
