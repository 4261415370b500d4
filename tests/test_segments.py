"""The segments of late orders: odd rows, and how the rows move."""

from fractions import Fraction
from itertools import combinations

import pytest

from orderlens.plans import segments
from orderlens.plans.segments import SEGMENT_COLUMNS, excess_late_segments

SCHEMA = "order_id string, order_status string, " + ", ".join(f"{c} string" for c in SEGMENT_COLUMNS) + ", late_delivery_flag tinyint"


def odd_rows():
    rows = []
    for i in range(60):
        order = None if i % 20 == 7 else f"o{i % 45}"  # some orders have several rows, which may differ in being late
        values = [None if i % (n + 9) == 3 else f"{c[0]}{i * n % (n + 1)}" for n, c in enumerate(SEGMENT_COLUMNS, 2)]
        rows.append((order, "shipped" if i % 11 == 5 else "delivered", *values, int(i * i % 7 == 2)))
    return rows + rows[:10]


def expected(rows, k):
    delivered = [(r[0], r[2:6], r[6]) for r in rows if r[1] == "delivered"]
    orders, found = {}, {}
    for order, values, late in delivered:
        orders[order] = max(orders.get(order, 0), late)
        for fixed in (c for n in range(1, 5) for c in combinations(range(4), n)):
            if all(values[i] is not None for i in fixed):
                of = found.setdefault(tuple(values[i] if i in fixed else None for i in range(4)), {})
                of[order] = max(of.get(order, 0), late)
    rate = Fraction(sum(orders.values()), len(orders))
    sizes = [(segment, len(of), sum(of.values())) for segment, of in found.items()]
    sizes.sort(key=lambda s: (rate * s[1] - s[2], 4 - s[0].count(None), [v or "" for v in s[0]]))
    return [(*segment, n, late) for segment, n, late in sizes[:k]]


@pytest.mark.parametrize("k", [3, 20, 5000])
def test_missing_values_and_repeated_rows(spark, k):
    rows = odd_rows()
    found = excess_late_segments(spark.createDataFrame(rows, SCHEMA), k).collect()
    assert [tuple(r)[:6] for r in found] == expected(rows, k)


def test_no_delivered_orders(spark):
    assert excess_late_segments(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_stay_in_place_while_segments_are_counted(spark, monkeypatch):
    plans, store = [], segments.create_table_as

    def planned(df, target):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, target)

    monkeypatch.setattr(segments, "create_table_as", planned)
    excess_late_segments(spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    moved = [line for plan in plans for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not [line for line in moved if "order_id" in line]
