"""Shards as folders of part files, drifted columns, and hand-written CSV files."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.temporal import parse_date_text, parse_timestamp_text
from orderlens.schemas import RAW_SHARDS
from orderlens.sources.csv import csv_load
from orderlens.sources.shards import read_shard, shard_path
from orderlens.streaming import orders_stream


def test_streams_read_folders_and_later_files(spark, sf0001, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for name in ("orders_a", "orders_b"):
        spark.read.parquet(shard_path(sf0001, name)).repartition(3).write.parquet(shard_path(landing, name))
    expected = sorted(map(tuple, jobs.monthly_order_count(spark, sf0001).collect()), key=str)
    first = orders_stream.streaming_monthly_order_count(spark, sf0001, landing, target)
    assert sorted(map(tuple, first.collect()), key=str) == expected
    late = spark.read.parquet(shard_path(sf0001, "orders_b")).withColumn("order_id", F.concat("order_id", F.lit("x")))
    late.write.parquet(os.path.join(landing, "orders_b_late.parquet"))  # orders without lines change nothing
    again = orders_stream.streaming_monthly_order_count(spark, sf0001, landing, target)
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_last_attempt_of_a_batch_counts(spark, scratch):
    target = orders_stream.StreamTarget(os.path.join(scratch, "snapshots"))
    write = orders_stream._snapshot_writer(target)
    for n in (5, 6):
        snapshot = spark.createDataFrame([("2021-01", n)], "month string, n int")
        write(snapshot, 3)
    assert [tuple(r) for r in orders_stream.latest_snapshot(spark, target, snapshot.schema).collect()] == [("2021-01", 6)]


def test_renamed_column_is_an_error(spark, sf0001, scratch):
    spark.read.parquet(shard_path(sf0001, "payments_a")).withColumnRenamed("payment_value", "value").write.parquet(
        shard_path(scratch, "payments_a")
    )
    with pytest.raises(ValueError, match="payments_a has no column payment_value"):
        read_shard(spark, scratch, "payments_a")
    assert "payment_value" in RAW_SHARDS["payments_a"].names


def test_hand_written_csv(spark, scratch):
    path = os.path.join(scratch, "rows.csv")
    with open(path, "w") as f:
        f.write('id,n,at,day,note\na,491.0,2021-01-03 01:17:41,2021-01-03,NULL\n\\N,1.5,2021-01-03 01:17:41.25,x,""\n,7,,,"a,b"\n')
    schema = spark.createDataFrame([], "id string, n int, at timestamp_ntz, day date, note string").schema
    time = datetime.datetime(2021, 1, 3, 1, 17, 41)
    assert [tuple(r) for r in csv_load(spark, path, schema).collect()] == [
        ("a", 491, time, time.date(), None),
        (None, None, time.replace(microsecond=250_000), None, ""),
        (None, 7, None, None, "a,b"),
    ]


def test_time_texts(spark):
    texts = ["2021-01-20", "2021-01-20 00:00", "2021-01-20T00:00:00", "2021-01-20 10:11:12", "2021-01-20 10:11:12\n", "2021-13-20", "2021-01-201"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parse_date_text("t").isNotNull(), parse_timestamp_text("t").isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True, False)] * 3 + [(True, True)] + [(False, False)] * 3
