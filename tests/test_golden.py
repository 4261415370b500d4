"""Worked-out results on the hand-made nine-order shards."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans import order_grain, reports
from orderlens.plans.master import clean_table, master_table
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def shards(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def clean(spark, shards):
    return clean_table(spark, shards, "strict").cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_sizes(spark, shards):
    assert master_table(spark, shards).count() == 13
    assert clean_table(spark, shards, "strict").count() == 9
    assert clean_table(spark, shards, "core").count() == 10


def test_derived_measures(clean):
    got = {
        r.order_id: (r.delivery_time, r.late_delivery_flag, r.approval_time)
        for r in clean.select("order_id", "delivery_time", "late_delivery_flag", "approval_time").distinct().collect()
    }
    assert got == {"o1": (3, 1, 5), "o2": (2, 0, 6), "o3": (1, 0, None), "o4": (10, 1, 0)}


def test_short_shard_rows_removed(clean):
    assert clean.where("order_id = 'o0'").count() == 0


def test_monthly_order_count(clean):
    assert rows(reports.monthly_order_count(clean)) == [("2018-01", 2), ("2018-02", 2)]


def test_customer_rankings(clean):
    assert rows(reports.top_customers(clean)) == [("c1", 2), ("c2", 1), ("c3", 1)]
    assert rows(reports.bottom_customers(clean)) == [("c2", 1), ("c3", 1), ("c1", 2)]


def test_top_categories(clean):
    assert rows(reports.top_categories(clean)) == [("books", 3), ("toys", 2)]


def test_late_delivery_summary_keeps_fan_out(clean):
    assert rows(reports.late_delivery_summary(clean)) == [(3, 6, 200.0)]


def test_category_count(clean):
    assert rows(reports.category_count(clean)) == [(2,)]


def test_slowest_routes_thresholds(clean):
    assert rows(reports.slowest_routes(clean)) == []
    assert rows(reports.slowest_routes(clean, min_rows=3)) == [("books", "recife", 2.67), ("toys", "recife", 2.6)]
    assert rows(reports.slowest_routes(clean, min_rows=4)) == [("toys", "recife", 2.6)]


def test_top_cities(clean):
    assert rows(reports.top_cities(clean)) == [("recife", 3), ("natal", 1)]


def test_order_value_by_payment_type_rounds_half_up(clean):
    assert rows(reports.order_value_by_payment_type(clean)) == [
        ("credit_card", 175.01),
        ("voucher", 60.0),
        ("wallet", 35.0),
    ]


def test_order_grain_follow_ups(clean):
    assert rows(order_grain.late_delivery_summary_per_order(clean)) == [(3, 1, 33.33333)]
    assert rows(order_grain.slow_approvals(clean)) == [("o2", 6)]
    assert rows(order_grain.order_value_per_payment(clean)) == [
        ("credit_card", 75.01),
        ("wallet", 35.0),
        ("voucher", 20.0),
    ]


def test_seller_delivery_days(clean):
    # s1 ships o1 (3 days) and o3 (1 day); s2 ships o1 (3 days) and o2 (2
    # days).  o1's six fan-out rows weigh once for each seller.
    got = sorted(rows(order_grain.seller_delivery_days(clean)))
    assert got == [("s1", 2, 2.0), ("s2", 2, 2.5)]


def test_state_late_rate(clean):
    # Delivered orders: o1 (late) and o2 in PE, o3 in 'pe' lowercased to the
    # same state; o4 is canceled.
    assert rows(order_grain.state_late_rate(clean)) == [("pe", 3, 1, 33.33333)]


def test_monthly_payment_type_mix(clean):
    # January: credit_card 100.00 (o1, repeated over o1's rows) and 50.01
    # (o2, typed in mixed case), voucher 20.00; February: wallet 30 and 40.
    got = sorted(rows(order_grain.monthly_payment_type_mix(clean)))
    assert got == [
        ("2018-01", "credit_card", 2, Decimal("150.01"), 66.67, 88.24),
        ("2018-01", "voucher", 1, Decimal("20.00"), 33.33, 11.76),
        ("2018-02", "wallet", 2, Decimal("70.00"), 100.0, 100.0),
    ]


def test_reconciliation_and_checks(spark, shards):
    recon = {r.order_id: r.difference for r in jobs.order_payment_reconciliation(spark, shards).collect()}
    # o1 lines 120.00 vs payments 120.00 balance; o7 has lines but no payment.
    assert "o1" not in recon
    assert recon["o7"] == Decimal("-11.00")
    before = rows(jobs.approval_before_purchase(spark, shards).select("order_id", "minutes_early"))
    assert before == [("o3", 1)]


def test_order_facts(spark, shards):
    facts = {r.order_id: r for r in jobs.order_facts_build(spark, shards).collect()}
    assert sorted(facts) == [f"o{i}" for i in range(9)]
    # Two lines (60 + 50, shipping 5 each) and two payments (100 + 20), not multiplied by each other.
    o1 = facts["o1"]
    assert (o1.lines, o1.products, o1.sellers, o1.payments) == (2, 2, 2, 2)
    assert (o1.items_value, o1.freight_value, o1.payments_value) == (Decimal("110.00"), Decimal("10.00"), Decimal("120.00"))
    assert (o1.delivery_days, o1.late_delivery_flag, o1.approval_minutes) == (3, 1, 5)
    # Not delivered, so neither late nor on time.
    assert (facts["o5"].delivery_days, facts["o5"].late_delivery_flag) == (None, None)
    assert (facts["o7"].payments, facts["o7"].payments_value) == (0, Decimal("0.00"))


def test_orders_positional_union_fails(spark, shards):
    got = sorted(rows(jobs.orders_positional_union(spark, shards)))
    assert got == [
        ("orders_a", 1, 4, "NUM_COLUMNS_MISMATCH"),
        ("orders_b", 8, 7, "NUM_COLUMNS_MISMATCH"),
    ]
