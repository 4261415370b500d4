"""Shared payments, demand forecasts, shifts of late rates and fair seller rates."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans import rate_shifts
from orderlens.plans.payments import payments_by_category
from orderlens.plans.shard_difference import shard_difference
from orderlens.schemas import ORDER_ITEMS, PAYMENTS, PRODUCTS
from tests.conftest import scale_dir
from tests.oracle import duckdb_rows
from orderlens.plans.order_grain import MONTHLY_CATEGORY_ORDERS_SQL, SELLER_LATE_RATE_SQL


def test_cents_are_shared_exactly(spark):
    """Amounts made up for the test; each order shows one rule."""
    items = [
        ("o1", "a", "s", 1, 0), ("o1", "b", "s", 1, 0), ("o1", "c", "s", 1, 0),  # 1.00 in three: a gets the cent
        ("o2", "b", "s", None, 0), ("o2", "c", "s", -5, 1),  # nothing has a price: equal shares
        ("o3", "b", "s", 2, 0), ("o3", "b", "s", 2, 0), ("o3", None, "s", 1, 0),  # a refund is rounded down too
        ("o4", "a", "s", 9, 9),  # not paid
        (None, "a", "s", 9, 9),
    ]
    products = [("a", "Toys"), ("a", "toys"), ("b", "books"), ("c", None)]
    payments = [("o1", 1, "x", 1, "1.00"), ("o1", 1, "x", 1, "1.00"), ("o2", 1, "x", 1, "0.05"), ("o3", 1, "x", 1, "-0.03"), ("o5", 1, "x", 1, "7"), (None, 1, "x", 1, "2")]
    money = lambda v: None if v is None else Decimal(v)
    found = payments_by_category(
        spark.createDataFrame([(*r[:3], money(r[3]), money(r[4])) for r in items], ORDER_ITEMS),
        spark.createDataFrame([(*p, None, None, None, None) for p in products], PRODUCTS),
        spark.createDataFrame([(*p[:4], money(p[4])) for p in payments], PAYMENTS),
    )
    # o3: exact shares are -1.2, -1.2 and -0.6 cents; rounded down -2, -2, -1; two cents are left for the largest fractions.
    assert {r[0]: (r[1], str(r[2])) for r in found.collect()} == {"toys": (1, "0.34"), "books": (3, "0.34"), None: (4, "9.34")}


def test_forecast_beats_last_month_and_ignores_the_future(spark):
    rows = jobs.category_demand_forecast(spark, scale_dir("sf0.1")).collect()
    _, known = duckdb_rows(scale_dir("sf0.1"), MONTHLY_CATEGORY_ORDERS_SQL)
    orders = {(c, m): n for m, c, n in known if m}
    assert len(rows) == 6 * len({c for c, _ in orders}) and all(r.forecast_orders >= 0 for r in rows)
    past = [r for r in rows if r.orders is not None]
    assert {r.purchase_month for r in past} == {"2023-10", "2023-11", "2023-12"}
    assert {r.purchase_month for r in rows} - {r.purchase_month for r in past} == {"2024-01", "2024-02", "2024-03"}
    assert all(r.orders == orders.get((r.product_category_name, r.purchase_month), 0) for r in past)
    error = sum(abs(r.forecast_orders - r.orders) for r in past)
    assert error < 0.9 * sum(abs(orders.get((r.product_category_name, "2023-09"), 0) - r.orders) for r in past)


def test_forecast_of_little_data(spark, sf0001):
    clean = jobs.clean_table_build(spark, sf0001)
    assert jobs.forecast_demand(clean.where("false")).count() == 0
    one = clean.where("order_purchase_timestamp IS NOT NULL").limit(1)
    assert all(r.forecast_orders >= 0 for r in jobs.forecast_demand(one).collect())
    before = "order_purchase_timestamp < '2023-10-01' OR order_purchase_timestamp >= '2023-12-01'"
    guess = lambda df: {(r[0], r[1]): r[3] for r in jobs.forecast_demand(df).collect() if r[1] < "2024"}
    fewer = guess(clean.where(before))  # other orders in the months of the back-test
    assert fewer == {k: v for k, v in guess(clean).items() if k in fewer}


def test_best_cuts_equal_all_cuts():
    rng = random.Random(2)
    for _ in range(60):
        months = [(d, rng.choice([0, d, rng.randint(0, d)])) for d in rng.choices(range(1, 40), k=rng.randint(1, 9))]
        price = math.log(sum(d for d, _ in months))

        def cost(cuts):
            runs = [months[a:b] for a, b in zip([0, *cuts], [*cuts, len(months)])]
            return len(cuts) * price + sum(rate_shifts.run_cost(sum(d for d, _ in r), sum(n for _, n in r)) for r in runs)

        every = [list(c) for k in range(len(months)) for c in itertools.combinations(range(1, len(months)), k)]
        least = min(map(cost, every))
        assert rate_shifts.best_cuts(months) == min((c for c in every if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))


def test_rate_shift_is_found(spark, sf001):
    clean = jobs.clean_table_build(spark, sf001).where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL")
    late = "CASE WHEN order_purchase_timestamp >= '2022-06-01' THEN 1 ELSE 0 END"
    changed = clean.selectExpr("'toys' AS product_category_name", "'recife' AS customer_city", "order_id", "order_status", "order_purchase_timestamp", f"{late} AS late_delivery_flag")
    assert [tuple(r) for r in rate_shifts.late_rate_shifts(changed).collect()] == [("toys", "recife", "2022-06", 0.0, 100.0)]


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.001"])
def test_seller_prior_is_most_likely(spark, folder):
    rows = jobs.seller_late_rate_adjusted(spark, scale_dir(folder)).collect()
    _, known = duckdb_rows(scale_dir(folder), SELLER_LATE_RATE_SQL)
    assert sorted((r.seller_id, r.delivered_orders, r.late_orders) for r in rows) == sorted(k[:3] for k in known)
    rate, weight = rows[0].prior_rate, rows[0].prior_orders
    assert 0 < rate < 1 and 0 < weight <= 1e6

    def likelihood(rate, weight):
        a, b = rate * weight, (1 - rate) * weight
        beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
        return sum(beta(a + r.late_orders, b + r.delivered_orders - r.late_orders) - beta(a, b) for r in rows)

    rng = random.Random(1)
    near = [(rate * math.exp(rng.gauss(0, s)), weight * math.exp(rng.gauss(0, s))) for s in (0.01, 0.1, 1) for _ in range(60)]
    far = [(r, 10.0**w) for r in (0.001, 0.02, 0.05, 0.1, 0.3) for w in range(-3, 7)]
    best = max(likelihood(r, min(w, 1e6)) for r, w in near + far if r < 1)
    assert likelihood(rate, weight) > best - 0.01
    for r in rows:
        own = 100 * r.late_orders / r.delivered_orders
        assert min(own, 100 * rate) - 1e-9 <= r.adjusted_percentage <= max(own, 100 * rate) + 1e-9


def test_shard_difference_counts_rows(spark):
    schema = "a string, b string"
    left = [("x", None), (None, "x"), ("y", "y"), ("y", "y"), (None, None)] + [(str(i), "same") for i in range(500)]
    right = [("x", None), ("x", None), ("y", "y"), (None, None)] + [(str(i), "same") for i in range(499)]
    found = shard_difference(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    assert {tuple(r) for r in found} == {("x", None, 1, 2), (None, "x", 1, 0), ("y", "y", 2, 1), ("499", "same", 1, 0)}
    swapped = [(b, a) for a, b in left[:2]]
    assert shard_difference(spark.createDataFrame(left[:1], schema), spark.createDataFrame(swapped[:1], schema)).count() == 2
