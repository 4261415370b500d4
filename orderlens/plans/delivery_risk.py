"""Which recent orders are likely to arrive late."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.clean import DELIVERED, ESTIMATE, PURCHASE

# Known when the order is placed.
FEATURES = ["promised_days", "lines", "sellers", "items_value", "freight_value"]


def late_delivery_risk(facts: DataFrame, months: int = 5) -> DataFrame:
    """`order_id, order_status, late_probability` for the orders of the latest
    purchase month and the `months` months before it.

    A logistic regression learns from earlier orders that were delivered.  It
    sees the days promised, lines, sellers and values, never the order's own
    status, approval or delivery.  Amounts enter as logarithms and the promise
    within 0 to 120 days, so single odd rows do not bend the model.  Without
    earlier deliveries every order gets 0.5.  `facts` should be a stored table,
    as it is read several times.
    """
    promised = F.date_diff(ESTIMATE, F.to_date(PURCHASE))
    amounts = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in FEATURES[1:]}
    orders = facts.where(F.col(PURCHASE).isNotNull() & F.col(ESTIMATE).isNotNull()).withColumns(
        {"promised_days": F.greatest(F.least(promised, F.lit(120)), F.lit(0)).cast("double"), **amounts}
    )
    cutoff = orders.agg(F.add_months(F.trunc(F.max(PURCHASE), "month"), -months).cast("timestamp_ntz")).scalar()
    recent = orders.where(F.col(PURCHASE) >= cutoff)
    past = orders.where(
        (F.col(PURCHASE) < cutoff) & (F.col("order_status") == DELIVERED) & F.col("order_delivered_timestamp").isNotNull()
    )
    if past.isEmpty():
        return recent.select("order_id", "order_status", F.lit(0.5).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(labelCol="late_delivery_flag", probabilityCol="chances")
    model = learner.fit(vectors.transform(past.select("late_delivery_flag", *FEATURES)))
    scored = model.transform(vectors.transform(recent.select("order_id", "order_status", *FEATURES)))
    chances = vector_to_array("chances")
    # A history without late orders has one class only.
    late = chances[1] if model.numClasses > 1 else F.lit(0.0)
    return scored.select("order_id", "order_status", late.alias("late_probability"))
