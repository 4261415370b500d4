"""Lasting changes of a route's late rate."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_label, rounded_ratio
from orderlens.plans.order_grain import late_rate


def run_cost(delivered: int, late: int) -> float:
    """Minus the log-likelihood of `late` of `delivered` orders at their own rate."""
    return -sum(n * log(n / delivered) for n in (late, delivered - late) if n)


def best_cuts(months: list[tuple[int, int]]) -> list[int]:
    """Where to cut (delivered, late) months into runs of one late rate.

    The cuts have the least sum of run costs plus, for each cut, the logarithm of
    all delivered orders.  Sums within 1e-9 are ties: fewer cuts, then earlier ones.
    """
    delivered, late = [0], [0]
    for d, n in months:
        delivered.append(delivered[-1] + d)
        late.append(late[-1] + n)
    price = log(delivered[-1])
    best: list[tuple[float, list[int]]] = [(-price, [])]  # for the first 0, 1, 2, ... months
    for end in range(1, len(months) + 1):
        chosen = None
        for start in range(end):
            before, cuts = best[start]
            cost = before + price + run_cost(delivered[end] - delivered[start], late[end] - late[start])
            cuts = cuts + [start] if start else cuts
            if chosen is None or cost < chosen[0] - 1e-9 or (cost <= chosen[0] + 1e-9 and (len(cuts), cuts) < (len(chosen[1]), chosen[1])):
                chosen = cost, cuts
        best.append(chosen)
    return best[-1][1]


def late_rate_shifts(clean: DataFrame, min_orders: int = 10) -> DataFrame:
    """`product_category_name, customer_city, shift_month, percentage_before,
    percentage_after`: months from which a route's late rate stayed different.

    Only routes with `min_orders` delivered orders; those without a change have no
    row.  A route is one row with its months, so its size depends on the
    calendar, not on its orders.
    """
    keys = ["product_category_name", "customer_city"]
    months = late_rate(clean.where("order_purchase_timestamp IS NOT NULL"), [*keys, month_label("order_purchase_timestamp").alias("month")])
    routes = months.groupBy(*keys).agg(
        F.sum("delivered_orders").alias("orders"),
        F.sort_array(F.collect_list(F.struct("month", "delivered_orders", "late_orders"))).alias("months"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifts = []
            for category, city, months in zip(*(batch[c].to_pylist() for c in (*keys, "months"))):
                counts = [(m["delivered_orders"], m["late_orders"]) for m in months]
                cuts = best_cuts(counts)
                runs = [[sum(x) for x in zip(*counts[a:b])] for a, b in zip([0, *cuts], [*cuts, len(counts)])]
                for cut, before, after in zip(cuts, runs, runs[1:]):
                    shifts.append((category, city, months[cut]["month"], *before, *after))
            yield pa.RecordBatch.from_pylist([dict(zip(found.names, s)) for s in shifts], found)

    found = pa.schema([(c, pa.string()) for c in (*keys, "shift_month")] + [(c, pa.int64()) for c in ("n1", "late1", "n2", "late2")])
    columns = "product_category_name string, customer_city string, shift_month string, n1 long, late1 long, n2 long, late2 long"
    return routes.where(F.col("orders") >= min_orders).mapInArrow(find, columns).select(
        *keys,
        "shift_month",
        rounded_ratio("late1", "n1", 5, factor=100).alias("percentage_before"),
        rounded_ratio("late2", "n2", 5, factor=100).alias("percentage_after"),
    )
