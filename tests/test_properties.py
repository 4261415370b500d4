"""Laws the tables and reports obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.joins import build_master
from orderlens.plans import order_grain, reports
from orderlens.plans.clean import build_clean
from orderlens.plans.consolidate import load_entities
from orderlens.plans.master import clean_table, master_table
from tests.conftest import scale_dir
from tests.oracle import bag


@pytest.fixture(scope="module")
def entities(spark):
    return load_entities(spark, scale_dir("sf0.01"))


def _clean(e, products=None, profile="strict"):
    master = build_master(e.orders, e.customers, e.items, products if products is not None else e.products, e.payments)
    return build_clean(master, profile)


def test_strict_is_sub_bag_of_core(entities):
    strict, core = _clean(entities), _clean(entities, profile="core")
    assert strict.exceptAll(core).count() == 0
    assert core.count() >= strict.count()


def test_cleaning_twice_changes_nothing(entities):
    clean = _clean(entities)
    again = build_clean(clean.select(*schemas.MASTER.fieldNames()))
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_union_sizes_add_up(spark, entities):
    src = scale_dir("sf0.01")
    a = spark.read.parquet(f"{src}/orders_a.parquet").count()
    b = spark.read.parquet(f"{src}/orders_b.parquet").count()
    assert entities.orders.count() == a + b


def test_duplicated_products_change_only_row_grain_figures(entities):
    base = _clean(entities)
    doubled = _clean(entities, products=entities.products.unionByName(entities.products))
    for report in (order_grain.late_delivery_summary_per_order, order_grain.order_value_per_payment,
                   reports.monthly_order_count, reports.top_cities):
        assert bag(report(doubled).collect()) == bag(report(base).collect())
    before, after = reports.late_delivery_summary(base).first(), reports.late_delivery_summary(doubled).first()
    assert after.total_orders == before.total_orders
    assert after.orders_delivered_late == 2 * before.orders_delivered_late


def test_order_grain_rate_is_a_percentage(entities):
    row = order_grain.late_delivery_summary_per_order(_clean(entities)).first()
    assert 0 <= row.percentage_late <= 100
    assert row.orders_delivered_late <= row.total_orders


def test_repartitioning_changes_no_result(entities):
    clean = _clean(entities)
    shuffled = clean.repartition(13, F.rand(7))
    for report in (reports.order_value_by_payment_type, order_grain.seller_late_rate, reports.slowest_routes):
        assert bag(report(shuffled).collect()) == bag(report(clean).collect())


def test_empty_delivered_set(spark, entities):
    nothing = _clean(entities).where(F.lit(False))
    assert tuple(reports.late_delivery_summary(nothing).first()) == (0, None, None)
    assert tuple(order_grain.late_delivery_summary_per_order(nothing).first()) == (0, 0, None)


def test_group_size_threshold_counts_rows(spark):
    rows = [("books", "recife", "delivered", 2)] * 9 + [("toys", "natal", "delivered", 3)] * 10
    df = spark.createDataFrame(rows, "product_category_name string, customer_city string, order_status string, delivery_time int")
    got = [tuple(r) for r in reports.slowest_routes(df).collect()]
    assert got == [("toys", "natal", 3.0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("profile", ["strict", "core"])
def test_scan_predicates_remove_only_rows_the_clean_filter_removes(spark, folder, profile):
    source = scale_dir(folder)
    pushed = clean_table(spark, source, profile)
    plain = build_clean(master_table(spark, source), profile)
    assert bag(pushed.collect()) == bag(plain.collect())
