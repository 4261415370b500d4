"""Customer scores, publishing by name, delivery risk and Korean city names."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions import accent_fold
from orderlens.plans.delivery_risk import late_delivery_risk
from tests.conftest import scale_dir


def test_korean_names_match_in_both_encodings(spark):
    names = ["서울", "강릉 Ünal", "각𝒳"]
    df = spark.createDataFrame([(n, unicodedata.normalize("NFD", n)) for n in names], ["composed", "decomposed"])
    for a, b in df.select(accent_fold("composed"), accent_fold("decomposed")).collect():
        assert a == b
    assert df.select(accent_fold("composed")).first()[0] == unicodedata.normalize("NFD", "서울")


def test_published_names_serve_sql(spark):
    jobs.sql_tables_publish(spark, scale_dir("sf0.001")).collect()
    assert spark.sql("SELECT count(*) FROM orderlens_clean").first()[0] == jobs.clean_table_build(spark, scale_dir("sf0.001")).count()


def test_late_orders_get_higher_risk(spark):
    scores = jobs.late_delivery_risk(spark, scale_dir("sf0.1"))
    facts = jobs.order_facts_build(spark, scale_dir("sf0.1")).where("order_delivered_timestamp IS NOT NULL")
    known = scores.where("order_status = 'delivered'").join(facts.select("order_id", "late_delivery_flag"), "order_id")
    rows = known.select("late_probability", "late_delivery_flag").collect()
    late = [p for p, flag in rows if flag == 1]
    on_time = [p for p, flag in rows if flag == 0]
    assert len(late) >= 50
    pairs = sum((a > b) + (a == b) / 2 for a in late for b in on_time)
    assert pairs / (len(late) * len(on_time)) > 0.65
    assert abs(sum(late + on_time) / len(rows) - len(late) / len(rows)) < 0.05


def made_up_facts(spark, flags: list[int]):
    """Orders made up for the test, one a month from January 2020."""
    day = dt.datetime(2020, 1, 15)
    rows = [(f"o{i}", day.replace(month=i + 1), flag) for i, flag in enumerate(flags)]
    df = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, late_delivery_flag tinyint")
    return df.select(
        "*",
        F.lit("delivered").alias("order_status"),
        F.col("order_purchase_timestamp").alias("order_delivered_timestamp"),
        F.to_date("order_purchase_timestamp").alias("order_estimated_delivery_date"),
        *[F.lit(1).alias(c) for c in ("lines", "sellers", "items_value", "freight_value")],
    )


def test_risk_without_late_or_any_history(spark):
    assert {r.late_probability for r in late_delivery_risk(made_up_facts(spark, [0, 1])).collect()} == {0.5}
    calm = late_delivery_risk(made_up_facts(spark, [0] * 8)).collect()
    assert sorted(r.order_id for r in calm) == ["o2", "o3", "o4", "o5", "o6", "o7"]
    assert all(r.late_probability < 0.01 for r in calm)
    assert late_delivery_risk(made_up_facts(spark, [0]).where("false")).count() == 0
