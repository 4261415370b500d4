"""Late rates that compare sellers fairly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.storage import create_table_as
from orderlens.plans.order_grain import seller_late_rate
from orderlens.session import new_run_path

MOST_PRIOR_ORDERS = 1e6


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    product = np.ones_like(x)
    for i in range(8):
        product = product * (x + i)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def log_likelihood(orders: np.ndarray, late: np.ndarray, rate: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Beta-binomial log-likelihood of each seller (rows) for each prior (columns), less a constant."""
    a, b = rate * weight, (1 - rate) * weight
    n, k = orders[:, None], late[:, None]
    seen = log_gamma(a + k) + log_gamma(b + n - k) - log_gamma(a + b + n)
    return seen - log_gamma(a) - log_gamma(b) + log_gamma(a + b)


def fit_prior(sellers: DataFrame, steps: int = 12, exactness: float = 1e-4) -> tuple[float, float]:
    """Mean and weight (in orders) of the beta distribution that the late rates most likely come from.

    Each round compares a grid of priors over all sellers and moves it to the best
    one.  The grid gets narrower in each direction in which the best is not at its
    edge, until it is within `exactness`.  Sellers with equal numbers are counted once; tasks return one sum a prior.
    """
    counts = sellers.groupBy("delivered_orders", "late_orders").agg(F.count(F.lit(1)).alias("sellers"))
    counts = create_table_as(counts, new_run_path(sellers.sparkSession, "seller_counts"))
    # The logit of the mean, and the logarithm of the weight.
    low, high = np.array([-30.0, np.log(1e-6)]), np.array([30.0, np.log(MOST_PRIOR_ORDERS)])
    first, last = low, high
    while (last - first).max() > exactness:
        logits, weights = (x.ravel() for x in np.meshgrid(*np.linspace(first, last, steps + 1).T))
        rate, weight = 1 / (1 + np.exp(-logits)), np.exp(weights)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(rate))
            for batch in batches:
                n, k, times = (batch[c].to_numpy().astype(float) for c in ("delivered_orders", "late_orders", "sellers"))
                for i in range(0, len(n), 1000):
                    part = slice(i, i + 1000)
                    total += times[part] @ log_likelihood(n[part], k[part], rate, weight)
            yield pa.RecordBatch.from_pydict({"prior": np.arange(len(rate)), "total": total})

        sums = counts.mapInArrow(add_up, "prior long, total double").groupBy("prior").agg(F.sum("total").alias("total"))
        best = sums.orderBy(F.desc("total"), "prior").first().prior
        centre = np.array([logits[best], weights[best]])
        at_edge = ((centre == first) & (first > low)) | ((centre == last) & (last < high))
        reach = (last - first) * np.where(at_edge, 0.5, 2 / steps)
        first, last = np.maximum(centre - reach, low), np.minimum(centre + reach, high)
    return float(rate[best]), min(float(weight[best]), MOST_PRIOR_ORDERS)


def seller_late_rate_adjusted(clean: DataFrame) -> DataFrame:
    """`seller_id, delivered_orders, late_orders, prior_rate, prior_orders,
    adjusted_percentage`: late rates drawn towards what is usual among sellers.

    The sellers' true rates are taken as coming from one beta distribution, fitted
    to all of them.  It counts like `prior_orders` more orders at `prior_rate`, so
    a seller with few orders moves most.
    """
    sellers = seller_late_rate(clean).drop("late_percentage")
    sellers = create_table_as(sellers, new_run_path(clean.sparkSession, "seller_rates"))
    rate, weight = (0.5, 1.0) if sellers.isEmpty() else fit_prior(sellers)
    adjusted = 100 * (F.col("late_orders") + rate * weight) / (F.col("delivered_orders") + weight)
    return sellers.select("*", F.lit(rate).alias("prior_rate"), F.lit(weight).alias("prior_orders"), adjusted.alias("adjusted_percentage"))
