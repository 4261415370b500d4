"""Plan shapes: rankings without a global sort, no Python evaluation, no
cartesian products, pruned scans and the padded shard removed."""

from __future__ import annotations

import inspect

import pytest

from orderlens import jobs
from orderlens.streaming.orders_stream import clean_stream
from tests.conftest import scale_dir

STORING = {
    "clean_table_from_csv",
    "master_table_build",
    "clean_table_build",
    "clean_table_core_build",
    "master_csv_round_trip",
    "order_facts_build",
    "report_suite_run",
}
LAZY_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STORING
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["top_customers", "top_categories", "top_cities", "slowest_routes"])
def test_rankings_take_ordered(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_clean_plan_drops_padded_shard_and_prunes(spark):
    df = jobs.top_cities(spark, scale_dir("sf0.001"))
    text = plan_text(df)
    assert "orders_a.parquet" not in text
    schemas_read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas_read
    for line in schemas_read:
        assert "order_estimated_delivery_date" not in line
        assert "product_weight_g" not in line
        assert "payment_installments" not in line


def test_clean_filter_reaches_parquet_scans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = jobs.top_cities(spark, scale_dir("sf0.001"))
        pushed = [line for line in plan_text(df).splitlines() if "PushedFilters" in line]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(pushed) == 5
    for line in pushed:
        filters = line.split("PushedFilters: ", 1)[1]
        assert filters.startswith("[IsNotNull(")
    text = "\n".join(pushed)
    for column in ("order_id", "customer_city", "product_category_name", "seller_id"):
        assert f"Not(In({column}, [,NULL,\\N]))" in text


def test_reports_of_distinct_orders_do_not_repeat_them(spark):
    text = plan_text(jobs.top_cities(spark, scale_dir("sf0.001")))
    assert text.count("LeftSemi") >= 3


def test_median_counts_days_not_orders(spark):
    assert "percentile" not in plan_text(jobs.delivery_days_median_by_category(spark, scale_dir("sf0.001")))


def test_top_cities_estimate_reads_the_stored_sketches_only(spark):
    assert "Join" not in plan_text(jobs.approx_top_cities(spark, scale_dir("sf0.001")))


def test_streams_do_not_join_products(spark):
    with clean_stream(spark, scale_dir("sf0.001")) as clean:
        text = clean._jdf.queryExecution().analyzed().toString()
    assert "product_id" not in text


def test_micro_batches_shuffle_only_arriving_orders(spark, scratch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with clean_stream(spark, scale_dir("sf0.001")) as clean:
            query = clean.writeStream.format("noop").option("checkpointLocation", scratch).trigger(availableNow=True).start()
            query.awaitTermination()
            plan = query._jsq.explainInternal(False).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 3
    assert plan.count("Exchange hashpartitioning") == 2  # the orders by customer, then by order
