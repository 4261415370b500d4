"""Estimates against exact answers computed by DuckDB over the same shards:
distinct-count estimates within 5% of the exact counts, the city cut-off
honoured on both sides, and quantiles within the promised rank error."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from orderlens import jobs
from orderlens.plans.master import over_clean
from tests.conftest import scale_dir
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def exact(folder: str, select_sql: str) -> dict:
    _, rows = duckdb_rows(scale_dir(folder), over_clean(select_sql))
    return {r[0]: r[1] for r in rows}


def within(estimate: float, truth: int, tolerance: float = 0.05) -> bool:
    return abs(estimate - truth) <= tolerance * truth


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_distinct_orders(spark, folder):
    truth = exact(
        folder,
        "SELECT strftime(order_purchase_timestamp, '%Y-%m'), count(DISTINCT order_id) FROM clean GROUP BY 1",
    )
    got = {r[0]: r[1] for r in jobs.approx_monthly_distinct_orders(spark, scale_dir(folder)).collect()}
    assert set(got) == set(truth)
    bad = {m: (got[m], truth[m]) for m in truth if not within(got[m], truth[m])}
    assert not bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_by_state(spark, folder):
    truth = exact(folder, "SELECT customer_state, count(DISTINCT customer_id) FROM clean GROUP BY 1")
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_state(spark, scale_dir(folder)).collect()}
    assert set(got) == set(truth)
    bad = {s: (got[s], truth[s]) for s in truth if not within(got[s], truth[s])}
    assert not bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_cities_cut_off(spark, folder):
    truth = exact(
        folder,
        "SELECT customer_city, count(DISTINCT order_id) FROM clean WHERE customer_city IS NOT NULL GROUP BY 1",
    )
    _, total_rows = duckdb_rows(
        scale_dir(folder),
        over_clean("SELECT count(DISTINCT order_id) FROM clean WHERE customer_city IS NOT NULL"),
    )
    total = total_rows[0][0]
    got = {r[0]: r[1] for r in jobs.approx_top_cities(spark, scale_dir(folder)).collect()}
    must = {c for c, n in truth.items() if n >= 0.01 * total}
    never = {c for c, n in truth.items() if n < 0.005 * total}
    assert must <= set(got)
    assert not (never & set(got))
    assert set(got) <= set(truth)
    bad = {c: (got[c], truth[c]) for c in got if not within(got[c], truth[c])}
    assert not bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_days_quantiles(spark, folder):
    _, rows = duckdb_rows(
        scale_dir(folder),
        over_clean(
            "SELECT DISTINCT product_category_name, order_id, delivery_time FROM clean "
            "WHERE order_status = 'delivered' AND delivery_time IS NOT NULL"
        ),
    )
    per_category = defaultdict(list)
    for category, _, days in rows:
        per_category[category].append(days)
    for values in per_category.values():
        values.sort()
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_delivery_days_quantiles(spark, scale_dir(folder)).collect()}
    assert set(got) == set(per_category)

    def rank_ok(values: list, value: int, q: float) -> bool:
        n = len(values)
        rank = bisect.bisect_right(values, value)
        low_rank = bisect.bisect_left(values, value) + 1
        slack = max(1.0, 0.01 * n)
        # Equal values occupy ranks low_rank..rank; any of them may serve.
        return value in values and low_rank - slack <= q * n <= rank + slack

    bad = {
        c: got[c]
        for c, values in per_category.items()
        if not (rank_ok(values, got[c][0], 0.5) and rank_ok(values, got[c][1], 0.9))
    }
    assert not bad
