"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hashes, and a key
belongs to the next point clockwise.  A shard accepts keys only up to its
capacity, a little over the mean load; keys that meet a full shard continue
clockwise to the next point whose shard has room.  Loads are therefore near
equal, and only the overflow leaves the shard that the plain ring names.

Spark sums the load of narrow arcs of the ring; their number is fixed, so the
walk around the ring works on a small table whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.word_arrays import mix

ARCS = 1 << 16
ROW_BUCKETS = 1 << 10


def ring_arc(numbers: np.ndarray) -> np.ndarray:
    """A fixed random arc for each number."""
    return (mix(numbers.astype(np.uint64)) >> np.uint64(48)).astype(np.int64)


def bounded_ring(loads: pd.DataFrame, shards: int, virtual_nodes: int, slack: float) -> pd.DataFrame:
    """Give each row of `loads` (arc, part, load) a shard and its home shard.

    Heavy pieces choose first.  A piece that fits nowhere, which only a piece
    heavier than the slack can be, goes to the shard with the least load.
    """
    places = ring_arc(np.arange(shards * virtual_nodes))
    order = np.argsort(places, kind="stable")
    points, owners = places[order], order // virtual_nodes
    capacity = loads["load"].sum() / shards * (1 + slack)
    filled = np.zeros(shards)
    loads = loads.sort_values(["load", "arc", "part"], ascending=[False, True, True], ignore_index=True)
    arcs, parts = loads["arc"].to_numpy(), loads["part"].to_numpy()
    # A part of a dealt arc starts from a place of its own.
    places = np.where(parts < 0, arcs, ring_arc((arcs << 20) + parts + 1))
    first = np.searchsorted(points, places) % len(points)
    chosen = np.empty(len(loads), dtype=np.int64)
    for i, (at, load) in enumerate(zip(first, loads["load"].to_numpy())):
        shard = owners[at]
        if filled[shard] + load > capacity:
            clockwise = np.concatenate([owners[at:], owners[:at]])
            room = np.flatnonzero(filled[clockwise] + load <= capacity)
            shard = clockwise[room[0]] if len(room) else int(filled.argmin())
        filled[shard] += load
        chosen[i] = shard
    return loads.assign(shard=chosen, home_shard=owners[first])


def assign_shards(
    rows: DataFrame,
    row_id: str,
    key: Column,
    size: Column,
    shards: int,
    virtual_nodes: int = 128,
    slack: float = 0.0005,
) -> DataFrame:
    """Shard of every row: `row_id`, size, key_hash, shard, home_shard, slot.

    Rows with equal keys share a place on the ring, so they stay in one shard
    unless their arc is too heavy for bounded loads; such an arc is dealt out row
    by row.  `size` is the row's load and must be at least 1.  `slot`
    numbers the rows of a shard from 0 without gaps.  A NULL key is a key like
    any other, repeated rows each get their own slot, and an empty table gives
    an empty result.  Only `row_id` is taken from the other columns, so their
    names cannot clash.
    """
    slim = stored(
        rows.select(F.col(row_id), size.cast("long").alias("size"), F.xxhash64(key).alias("key_hash"))
        .withColumn("arc", F.shiftrightunsigned("key_hash", 48).cast("int"))
        .withColumn("bucket", F.pmod(F.xxhash64(F.col(row_id), F.lit("slot")), F.lit(ROW_BUCKETS)).cast("int")),
        "ring_rows",
    )
    whole = slim.groupBy("arc").agg(F.sum("size").alias("load")).toPandas()  # at most ARCS rows
    share = whole["load"] / max(whole["load"].sum(), 1) * shards
    heavy = whole.loc[share > 0.1, "arc"].tolist()  # at most 10 * shards rows
    parts = (
        slim.where(F.col("arc").isin(heavy)).groupBy("arc", "bucket").agg(F.sum("size").alias("load")).toPandas()
        if heavy
        else pd.DataFrame({"arc": [], "bucket": [], "load": []}, dtype="int64")
    )
    for most in (0.9, 0.5, 0.1):  # keep copies together as far as the loads stay bounded
        dealt = whole.loc[share > most, "arc"].tolist()
        loads = pd.concat(
            [whole[~whole["arc"].isin(dealt)].assign(part=-1), parts[parts["arc"].isin(dealt)].rename(columns={"bucket": "part"})],
            ignore_index=True,
        ).astype("int64")
        ring = bounded_ring(loads, shards, virtual_nodes, slack)
        if ring.groupby("shard")["load"].sum().max() <= (1 + slack) * loads["load"].sum() / shards:
            break
    ring_table = rows.sparkSession.createDataFrame(
        ring[["arc", "part", "shard", "home_shard"]].astype("int32"), "arc int, part int, shard int, home_shard int"
    )
    part = F.when(F.col("arc").isin(dealt), F.col("bucket")).otherwise(F.lit(-1)) if dealt else F.lit(-1)
    placed = slim.withColumn("part", part).join(F.broadcast(ring_table), ["arc", "part"])
    return number_slots(placed.drop("arc", "part"), row_id)


def number_slots(placed: DataFrame, row_id: str) -> DataFrame:
    """Number the rows of each shard from 0: first by bucket, then inside it."""
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy(row_id, "key_hash")
    return (
        placed.withColumn("place", F.row_number().over(inside))
        .join(F.broadcast(starts), ["shard", "bucket"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("bucket", "start", "place")
    )


def shard_documents(spark, sf_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near equal UTF-8 bytes, copies together."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(
        rows.select(F.struct("doc_id", "text_crc32").alias("row"), "text"),
        "row",
        F.col("text"),
        F.octet_length("text") + 1,
        shards,
    )
    return placed.select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("home_shard").cast("int"),
    )
