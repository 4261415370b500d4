"""Streaming jobs: order rows arrive in several files and batches, late rows
last, with a stop and restart in between; final results equal batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from orderlens import jobs
from orderlens.streaming import orders_stream as streams
from tests.conftest import scale_dir
from tests.oracle import bag

SOURCE = "sf0.001"


def split_shard(source: str, folder: str, name: str, parts: int, start: int = 1) -> list[str]:
    """Write a shard's rows as `parts` numbered files; returns their paths."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{start + i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrival(tmp_path):
    """First arrival: all of shard A and the first two thirds of shard B.
    `finish()` delivers the rest of B (which ends with the late 2019 rows)."""
    source = scale_dir(SOURCE)
    stream_dir = str(tmp_path / "incoming")
    os.makedirs(stream_dir)
    staging = str(tmp_path / "staging")
    os.makedirs(staging)
    split_shard(source, stream_dir, "orders_a", 2)
    b_parts = split_shard(source, staging, "orders_b", 3)
    for p in b_parts[:2]:
        os.link(p, os.path.join(stream_dir, os.path.basename(p)))

    def finish(repeat_first: bool = False):
        os.link(b_parts[2], os.path.join(stream_dir, os.path.basename(b_parts[2])))
        if repeat_first:
            os.link(b_parts[0], os.path.join(stream_dir, "orders_b-0009.parquet"))

    return source, stream_dir, str(tmp_path / "target"), finish


def _two_runs(spark, job, arrival, repeat_first=False):
    source, stream_dir, target, finish = arrival
    job(spark, source, stream_dir=stream_dir, target=target, max_files_per_trigger=1).collect()
    finish(repeat_first)
    return job(spark, source, stream_dir=stream_dir, target=target, max_files_per_trigger=1)


def test_monthly_counts_survive_restart_and_repeats(spark, arrival):
    got = _two_runs(spark, streams.streaming_monthly_order_count, arrival, repeat_first=True)
    assert bag(got.collect()) == bag(jobs.monthly_order_count(spark, arrival[0]).collect())


def test_late_rate_survives_restart_and_repeats(spark, arrival):
    got = _two_runs(spark, streams.streaming_late_delivery_rate, arrival, repeat_first=True)
    assert bag(got.collect()) == bag(jobs.late_delivery_summary_per_order(spark, arrival[0]).collect())


def test_order_value_survives_restart_and_repeats(spark, arrival):
    got = _two_runs(spark, streams.streaming_order_value_by_payment_type, arrival, repeat_first=True)
    assert bag(got.collect()) == bag(jobs.order_value_per_payment(spark, arrival[0]).collect())


def test_clean_append_neither_loses_nor_repeats(spark, arrival):
    got = _two_runs(spark, streams.incremental_clean_append, arrival)
    assert bag(got.collect()) == bag(jobs.clean_table_build(spark, arrival[0]).collect())


def test_order_load_with_quarantine(spark, arrival):
    source, stream_dir, target, finish = arrival
    streams.streaming_order_load_with_quarantine(spark, stream_dir, target=target, max_files_per_trigger=1)
    finish()
    loaded = streams.streaming_order_load_with_quarantine(spark, stream_dir, target=target, max_files_per_trigger=1)
    assert bag(loaded.collect()) == bag(jobs.orders_consolidated(spark, source).collect())
    quarantined = streams.quarantine_table(spark, target)
    assert bag(quarantined.collect()) == bag(jobs.invalid_timestamp_rows(spark, source).collect())


def test_no_files_yet_gives_empty_results(spark, tmp_path):
    source, incoming = scale_dir(SOURCE), str(tmp_path / "incoming")
    os.makedirs(incoming)
    months = streams.streaming_monthly_order_count(spark, source, stream_dir=incoming)
    assert (months.columns, months.count()) == (["purchase_month", "monthly_order_count"], 0)
    assert [tuple(r) for r in streams.streaming_late_delivery_rate(spark, source, stream_dir=incoming).collect()] == [(0, 0, None)]
    assert streams.incremental_clean_append(spark, source, stream_dir=incoming).count() == 0
