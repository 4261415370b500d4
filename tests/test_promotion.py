"""Promotion and control groups: payment types, balance and repeatability."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans.promotion import promotion_test_groups
from tests.conftest import scale_dir

COLUMNS = "customer_id string, order_id string, payment_sequential int, payment_type string, total_payment_value decimal(10,2)"


def expected_customers(rows) -> dict:
    """Type and total of each customer, payment by payment."""
    sums, totals = defaultdict(dict), defaultdict(list)
    for customer, _, _, kind, value in set(rows):
        known = sums[customer].setdefault(kind, [])
        if value is not None:
            known.append(value)
            totals[customer].append(value)
    found = {}
    for customer, kinds in sums.items():
        ranked = sorted((not v, -sum(v), k) for k, v in kinds.items() if k is not None)
        found[customer] = (ranked[0][2] if ranked else None, sum(totals[customer]) if totals[customer] else None)
    return found


def assert_balanced(result) -> None:
    groups = defaultdict(lambda: {"promotion": [], "control": []})
    for r in result:
        groups[r.payment_type][r.test_group].append(r.total_paid or Decimal(0))
    for sides in groups.values():
        a, b = sides["promotion"], sides["control"]
        assert abs(len(a) - len(b)) <= 1
        assert abs(sum(a) - sum(b)) <= 2 * max(map(abs, a + b))


def made_up_payments(seed: int) -> list[tuple]:
    """Payments made up for the test: refunds, unknown amounts and types, ties and repeats."""
    rng = random.Random(seed)
    amounts = [None, Decimal("-900.00"), Decimal("900.00"), Decimal("0.00"), Decimal("10.00"), Decimal("10.01")]
    kinds = [None, "credit_card", "credit_card", "credit_card", "voucher", "wallet"]
    rows = [(f"c{rng.randrange(60)}", f"o{rng.randrange(80)}", rng.randint(1, 2), rng.choice(kinds), rng.choice(amounts)) for _ in range(150)]
    return rows + rows[:20]


@pytest.mark.parametrize("seed", range(4))
def test_odd_payments(spark, seed):
    rows = made_up_payments(seed)
    result = promotion_test_groups(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(result) == len({r.customer_id for r in result})
    assert {r.customer_id: (r.payment_type, r.total_paid) for r in result} == expected_customers(rows)
    assert_balanced(result)


def test_groups_ignore_row_order_and_repeats(spark):
    rows = made_up_payments(9)
    again = rows[::-1] + rows[:50]
    first = promotion_test_groups(spark.createDataFrame(rows, COLUMNS)).collect()
    second = promotion_test_groups(spark.createDataFrame(again, COLUMNS).repartition(5)).collect()
    other = promotion_test_groups(spark.createDataFrame(rows, COLUMNS), seed=2).collect()
    assert sorted(first, key=str) == sorted(second, key=str) != sorted(other, key=str)


def test_no_customers(spark):
    assert promotion_test_groups(spark.createDataFrame([], COLUMNS)).count() == 0


def test_all_customers_of_the_shards(spark):
    result = jobs.promotion_test_groups(spark, scale_dir("sf0.01")).collect()
    paid = {r.customer_id: r.total_paid for r in jobs.customer_order_summary(spark, scale_dir("sf0.01")).collect()}
    assert {r.customer_id: r.total_paid for r in result} == paid and len(result) == len(paid)
    assert_balanced(result)
