"""Readers and writers: raw shards (Parquet, batch or stream) and CSV."""

from orderlens.sources.csv import csv_export, csv_load
from orderlens.sources.shards import read_shard, read_shards, stream_shard, table_scan

__all__ = ["csv_export", "csv_load", "read_shard", "read_shards", "stream_shard", "table_scan"]
