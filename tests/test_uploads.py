"""CSV uploads: from ten files to the clean table."""

from __future__ import annotations

import os

import pytest

from orderlens import jobs
from orderlens.sources.csv import csv_export
from orderlens.sources.shards import read_shards
from orderlens.sources.uploads import read_uploaded_shard
from tests.conftest import scale_dir
from tests.fixtures import SHARDS_CSV, write_fixture
from tests.oracle import bag


def upload(folder, **changed: str) -> str:
    for name, text in {**SHARDS_CSV, **changed}.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_hand_written_files_give_the_clean_table(spark, tmp_path):
    # Values as other tools write them: whole numbers with a fraction, markers, times with fractions.
    products = SHARDS_CSV["products_a"].replace("toys,500,", "toys,500.0,").replace(",15\n", ",NULL\n")
    orders = SHARDS_CSV["orders_b"].replace("10:05:59,", "10:05:59.000000,")
    source = upload(tmp_path, products_a=products, orders_b=orders)
    parquet = tmp_path / "parquet"
    os.makedirs(parquet)
    expected = jobs.clean_table_build(spark, write_fixture(str(parquet)))
    got = jobs.clean_table_from_csv(spark, source)
    assert got.dtypes == expected.dtypes
    same = [c for c in got.columns if c != "product_width_cm"]
    assert bag(got.select(same).collect()) == bag(expected.select(same).collect())
    assert got.where("product_width_cm IS NULL").count() > expected.where("product_width_cm IS NULL").count()


def test_exported_shards_come_back_unchanged(spark, tmp_path):
    source = scale_dir("odd")
    for name, shard in read_shards(spark, source).items():
        csv_export(shard.repartition(2), str(tmp_path / f"{name}.csv"))
    got = jobs.clean_table_from_csv(spark, str(tmp_path))
    assert bag(got.collect()) == bag(jobs.clean_table_build(spark, source).collect())


def test_columns_are_found_by_name(spark, tmp_path):
    customers = "customer_city,note,customer_id,customer_state,customer_zip_code_prefix\n\"São\nJoão, \",x,c9,PB,00123\n"
    shard = read_uploaded_shard(spark, upload(tmp_path, customers_a=customers), "customers_a")
    assert [tuple(r) for r in shard.collect()] == [("c9", "00123", "São\nJoão, ", "PB")]


def test_renamed_column_stops_the_job(spark, tmp_path):
    payments = SHARDS_CSV["payments_b"].replace("payment_value", "amount")
    with pytest.raises(ValueError, match="payments_b has no column payment_value"):
        jobs.clean_table_from_csv(spark, upload(tmp_path, payments_b=payments))
