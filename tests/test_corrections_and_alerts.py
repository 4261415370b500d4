"""The clean table corrected by month, overdue orders and the customer directory.
Orders and customers are made up for the tests."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens import jobs, schemas
from orderlens.plans import monthly_store
from orderlens.plans.consolidate import load_entities
from orderlens.plans.directory import customer_directory, plain_spelling
from orderlens.plans.master import clean_table
from orderlens.sources.shards import shard_path
from orderlens.streaming.overdue import OVERDUE_ORDER_ALERTS_SQL, overdue_order_alerts
from tests.conftest import scale_dir
from tests.fixtures import write_fixture
from tests.oracle import assert_matches, bag


def month_files(folder):
    """When each data file was written."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if "purchase_month=" in d}


def test_corrections_rewrite_their_months_only(spark, scratch):
    source, root = write_fixture(scratch), os.path.join(scratch, "table")
    stored = monthly_store.store_clean_months(clean_table(spark, source), root)
    assert sorted(r[0] for r in stored.select("order_id").distinct().collect()) == ["o1", "o2", "o3", "o4"]
    before = month_files(root)
    entities = load_entities(spark, source)
    # o5 gets its missing delivery and enters a new month; o3 loses its status and leaves, o4 stays in that month.
    fixed = entities.orders.where("order_id IN ('o3', 'o5')").withColumns(
        {
            "order_delivered_timestamp": F.expr("order_purchase_timestamp + INTERVAL 2 DAYS"),
            "order_status": F.when(F.col("order_id") == "o5", "delivered"),
        }
    )
    for _ in range(2):
        table = monthly_store.correct_clean_months(spark, root, fixed, entities)
        rows = {(r.order_id, r.purchase_month, r.delivery_time) for r in table.collect()}
        assert rows == {("o1", "2018-01", 3), ("o2", "2018-01", 2), ("o4", "2018-02", 10), ("o5", "2018-03", 2)}
    assert {f: t for f, t in month_files(root).items() if f in before} == before
    gone = entities.orders.where("order_id = 'o4'").withColumn("order_status", F.lit(None).cast("string"))
    table = monthly_store.correct_clean_months(spark, root, gone, entities)
    assert {r.purchase_month for r in table.collect()} == {"2018-01", "2018-03"}
    assert monthly_store.correct_clean_months(spark, root, gone.where("false"), entities).count() == table.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, folder):
    assert_matches(overdue_order_alerts(spark, scale_dir(folder)), scale_dir(folder), OVERDUE_ORDER_ALERTS_SQL)


def test_late_delivery_withdraws_an_alert(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    source = write_fixture(scratch)
    raw = spark.read.parquet(shard_path(source, "orders_b"))

    def arrive(rows, name):
        rows.write.parquet(os.path.join(landing, f"{name}.parquet"))
        return {r.order_id: r.days_overdue for r in overdue_order_alerts(spark, landing, target).collect()}

    spark.read.parquet(shard_path(source, "orders_a")).write.parquet(os.path.join(landing, "orders_a.parquet"))
    assert arrive(raw, "orders_b") == {}  # o5 is due on 2018-03-10, after the latest purchase
    newer = raw.where("order_id = 'o8'").withColumns({"order_id": F.lit("o9"), "order_purchase_timestamp": F.lit("2018-03-12 11:00:00")})
    assert arrive(newer, "orders_b_2") == {"o5": 2}
    assert arrive(raw.where("order_id = 'o5'"), "orders_b_3") == {"o5": 2}  # a repeated row
    delivered = raw.where("order_id = 'o5'").withColumn("order_delivered_timestamp", F.lit("2018-03-11 10:00:00"))
    assert arrive(delivered, "orders_b_4") == {}


def test_directory_has_one_spelling_per_city(spark):
    customers = [
        ("a", "123", "São Paulo ", "SP"), ("a", "00124", None, "sp"), ("b", "12345", unicodedata.normalize("NFD", "são paulo"), None),
        ("c", "x1", "SAO PAULO", ""), ("d", None, "  ", None), ("e", "1", "Zoe", "A"), ("f", "1", "Zoë", "A"), (None, "1", "Zoë", "A"), (None, "1", "ZOË", "A"),
    ]
    found = customer_directory(spark.createDataFrame(customers, schemas.CUSTOMERS)).collect()
    assert {tuple(r) for r in found} == {
        ("a", "00124", "são paulo", "sp", 2), ("b", "12345", "são paulo", None, 1), ("c", "x1", "são paulo", "", 1),
        ("d", None, None, None, 1), ("e", "00001", "zoë", "a", 1), ("f", "00001", "zoë", "a", 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_equals_plain_python(spark, folder):
    rows = jobs.customers_consolidated(spark, scale_dir(folder)).withColumn("lowered", F.lower("customer_city")).collect()
    names = [unicodedata.normalize("NFC", r.lowered).strip(" ") if r.lowered else "" for r in rows]
    counts = defaultdict(Counter)
    for name in filter(None, names):
        counts[plain_spelling(name)][name] += 1
    usual = {plain: min(c, key=lambda name: (-c[name], name)) for plain, c in counts.items()}
    copies = defaultdict(list)
    for r, name in zip(rows, names):
        code = r.customer_zip_code_prefix
        code = code.zfill(5) if code and code.isascii() and code.isdigit() else code
        state = r.customer_state.lower() if r.customer_state is not None else None
        copies[r.customer_id].append((code, usual[plain_spelling(name)] if name else None, state))
    greatest = lambda values: max((v for v in values if v is not None), default=None)
    want = [(i, *map(greatest, zip(*c)), len(c)) for i, c in copies.items() if i is not None]
    assert bag(jobs.customer_directory_build(spark, scale_dir(folder)).collect()) == bag(want)
