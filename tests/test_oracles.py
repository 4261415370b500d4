"""Each query against its DuckDB reference SQL, on the sf0.01 shards and on
the small shards with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans import customers, features, order_grain, payments, quality, reports, segments, workload
from orderlens.plans.consolidate import (
    CUSTOMERS_CONSOLIDATED_SQL,
    ORDER_ITEMS_CONSOLIDATED_SQL,
    ORDERS_CONSOLIDATED_SQL,
    PAYMENTS_CONSOLIDATED_SQL,
    PRODUCTS_CONSOLIDATED_SQL,
)
from orderlens.plans.master import CLEAN_TABLE_CORE_SQL, CLEAN_TABLE_SQL, MASTER_TABLE_SQL
from orderlens.plans.named_tables import CLEANING_LOSS_SQL
from orderlens.plans.shard_difference import PRODUCT_SHARD_DIFFERENCE_SQL
from tests.conftest import scale_dir
from tests.oracle import assert_matches

CASES = {
    "orders_consolidated": (jobs.orders_consolidated, ORDERS_CONSOLIDATED_SQL),
    "customers_consolidated": (jobs.customers_consolidated, CUSTOMERS_CONSOLIDATED_SQL),
    "order_items_consolidated": (jobs.order_items_consolidated, ORDER_ITEMS_CONSOLIDATED_SQL),
    "products_consolidated": (jobs.products_consolidated, PRODUCTS_CONSOLIDATED_SQL),
    "payments_consolidated": (jobs.payments_consolidated, PAYMENTS_CONSOLIDATED_SQL),
    "customers_positional_union": (
        jobs.customers_positional_union,
        "SELECT * FROM customers_a UNION ALL SELECT * FROM customers_b",
    ),
    "master_table_build": (jobs.master_table_build, MASTER_TABLE_SQL),
    "clean_table_build": (jobs.clean_table_build, CLEAN_TABLE_SQL),
    "clean_table_core_build": (jobs.clean_table_core_build, CLEAN_TABLE_CORE_SQL),
    "clean_table_by_changes": (jobs.clean_table_by_changes, CLEAN_TABLE_SQL),
    "sql_tables_publish": (jobs.sql_tables_publish, CLEANING_LOSS_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "time_to_second_order": (jobs.time_to_second_order, customers.TIME_TO_SECOND_ORDER_SQL),
    "categories_bought_together": (jobs.categories_bought_together, customers.CATEGORIES_BOUGHT_TOGETHER_SQL),
    "master_csv_round_trip": (jobs.master_csv_round_trip, MASTER_TABLE_SQL),
    "raw_shard_profile": (jobs.raw_shard_profile, quality.RAW_SHARD_PROFILE_SQL),
    "column_profile": (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    "cleaning_row_counts": (jobs.cleaning_row_counts, quality.CLEANING_ROW_COUNTS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "join_loss_summary": (jobs.join_loss_summary, quality.JOIN_LOSS_SUMMARY_SQL),
    "invalid_timestamp_rows": (jobs.invalid_timestamp_rows, quality.INVALID_TIMESTAMP_ROWS_SQL),
    "conflicting_customer_copies": (jobs.conflicting_customer_copies, quality.CONFLICTING_CUSTOMER_COPIES_SQL),
    "conflicting_product_copies": (jobs.conflicting_product_copies, quality.CONFLICTING_PRODUCT_COPIES_SQL),
    "product_shard_difference": (jobs.product_shard_difference, PRODUCT_SHARD_DIFFERENCE_SQL),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation, quality.ORDER_PAYMENT_RECONCILIATION_SQL),
    "status_delivery_mismatch": (jobs.status_delivery_mismatch, quality.STATUS_DELIVERY_MISMATCH_SQL),
    "approval_before_purchase": (jobs.approval_before_purchase, quality.APPROVAL_BEFORE_PURCHASE_SQL),
    "delivery_hours": (jobs.delivery_hours, features.DELIVERY_HOURS_SQL),
    "delivery_days_fractional": (jobs.delivery_days_fractional, features.DELIVERY_DAYS_FRACTIONAL_SQL),
    "approval_hours": (jobs.approval_hours, features.APPROVAL_HOURS_SQL),
    "monthly_order_count": (jobs.monthly_order_count, reports.MONTHLY_ORDER_COUNT_SQL),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "bottom_customers": (jobs.bottom_customers, reports.BOTTOM_CUSTOMERS_SQL),
    "top_categories": (jobs.top_categories, reports.TOP_CATEGORIES_SQL),
    "top_categories_15": (jobs.top_categories_15, reports.TOP_CATEGORIES_15_SQL),
    "late_delivery_summary": (jobs.late_delivery_summary, reports.LATE_DELIVERY_SUMMARY_SQL),
    "category_count": (jobs.category_count, reports.CATEGORY_COUNT_SQL),
    "slowest_routes": (jobs.slowest_routes, reports.SLOWEST_ROUTES_SQL),
    "top_cities": (jobs.top_cities, reports.TOP_CITIES_SQL),
    "order_value_by_payment_type": (jobs.order_value_by_payment_type, reports.ORDER_VALUE_BY_PAYMENT_TYPE_SQL),
    "late_delivery_summary_per_order": (
        jobs.late_delivery_summary_per_order,
        order_grain.LATE_DELIVERY_SUMMARY_PER_ORDER_SQL,
    ),
    "slow_approvals": (jobs.slow_approvals, order_grain.SLOW_APPROVALS_SQL),
    "order_value_per_payment": (jobs.order_value_per_payment, order_grain.ORDER_VALUE_PER_PAYMENT_SQL),
    "slowest_routes_order_grain": (jobs.slowest_routes_order_grain, order_grain.SLOWEST_ROUTES_ORDER_GRAIN_SQL),
    "top_cities_accent_insensitive": (
        jobs.top_cities_accent_insensitive,
        order_grain.TOP_CITIES_ACCENT_INSENSITIVE_SQL,
    ),
    "monthly_late_rate": (jobs.monthly_late_rate, order_grain.MONTHLY_LATE_RATE_SQL),
    "late_rate_by_route": (jobs.late_rate_by_route, order_grain.LATE_RATE_BY_ROUTE_SQL),
    "seller_late_rate": (jobs.seller_late_rate, order_grain.SELLER_LATE_RATE_SQL),
    "category_late_rate": (jobs.category_late_rate, order_grain.CATEGORY_LATE_RATE_SQL),
    "approval_delay_by_payment_type": (
        jobs.approval_delay_by_payment_type,
        order_grain.APPROVAL_DELAY_BY_PAYMENT_TYPE_SQL,
    ),
    "monthly_order_value": (jobs.monthly_order_value, order_grain.MONTHLY_ORDER_VALUE_SQL),
    "monthly_category_orders": (jobs.monthly_category_orders, order_grain.MONTHLY_CATEGORY_ORDERS_SQL),
    "customer_order_summary": (jobs.customer_order_summary, order_grain.CUSTOMER_ORDER_SUMMARY_SQL),
    "customer_order_count_distribution": (
        jobs.customer_order_count_distribution,
        order_grain.CUSTOMER_ORDER_COUNT_DISTRIBUTION_SQL,
    ),
    "delivery_days_by_state": (jobs.delivery_days_by_state, order_grain.DELIVERY_DAYS_BY_STATE_SQL),
    "seller_delivery_days": (jobs.seller_delivery_days, order_grain.SELLER_DELIVERY_DAYS_SQL),
    "state_late_rate": (jobs.state_late_rate, order_grain.STATE_LATE_RATE_SQL),
    "monthly_payment_type_mix": (jobs.monthly_payment_type_mix, order_grain.MONTHLY_PAYMENT_TYPE_MIX_SQL),
    "delivery_days_median_by_category": (
        jobs.delivery_days_median_by_category,
        order_grain.DELIVERY_DAYS_MEDIAN_BY_CATEGORY_SQL,
    ),
    "payment_type_mix": (jobs.payment_type_mix, payments.PAYMENT_TYPE_MIX_SQL),
    "installments_distribution": (jobs.installments_distribution, payments.INSTALLMENTS_DISTRIBUTION_SQL),
    "payments_by_category": (jobs.payments_by_category, payments.PAYMENTS_BY_CATEGORY_SQL),
    "seller_open_orders": (jobs.seller_open_orders, workload.SELLER_OPEN_ORDERS_SQL),
    "excess_late_segments": (jobs.excess_late_segments, segments.EXCESS_LATE_SEGMENTS_SQL),
    "seller_revenue": (jobs.seller_revenue, payments.SELLER_REVENUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    source = scale_dir(folder)
    assert_matches(job(spark, source), source, sql)
