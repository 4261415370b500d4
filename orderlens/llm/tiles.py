"""Compare all members of many groups in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, group: list[str], member: str, most: int) -> DataFrame:
    """Deal each group's members to blocks of about `most`, each a tile of its own.

    Every member is in one tile, so most pairs of a large group are not covered.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    block = F.pmod(F.xxhash64(member, F.lit("block")), F.ceil(F.col("group_size") / most)).cast("int")
    return members.join(sizes, group).select(member, *group, *(block.alias(x) for x in ("block", "low", "high")))


def deal_tiles(members: DataFrame, group: list[str], member: str, most: int, settled: Column | None = None) -> DataFrame:
    """Deal each group's members to tiles that cover every pair once.

    A group of up to about `most` members is one tile.  A larger one is cut
    into blocks, and each pair of blocks is a tile, so that no task holds a
    whole large group.  Adds `block` (the member's), `low` and `high` (the
    tile's blocks); a tile with low = high compares its block with itself, any
    other one block with the other.  Groups of one member are dropped.  Members
    that are `settled` need no comparison with each other and get none, so a
    group that is nearly all settled takes few tiles.
    """
    members = members.withColumn("settled", F.lit(False) if settled is None else settled)
    sizes = (
        members.groupBy(group)
        .agg(F.count(F.lit(1)).alias("group_size"), F.count_if(~F.col("settled")).alias("open"))
        .where("group_size > 1 and open > 0")
    )
    first, rest = (F.ceil(n / most).cast("int") for n in (F.col("open"), F.col("group_size") - F.col("open")))
    number = F.xxhash64(member, F.lit("block"))
    return (
        members.join(sizes, group)
        .withColumn("block", F.when(F.col("settled"), first + F.pmod(number, F.greatest(rest, F.lit(1)))).otherwise(F.pmod(number, first)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("settled"), first - 1).otherwise(first + rest - 1))))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "group_size", "open", "settled")
    )


def tile_pairs(tile: pa.Table) -> np.ndarray:
    """Which pairs of rows this tile has to compare, as a square mask."""
    block = tile["block"].to_numpy()
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    pairs = np.ones((len(block), len(block)), dtype=bool) if low == high else block[:, None] != block[None, :]
    np.fill_diagonal(pairs, False)
    return pairs


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over a symmetric link matrix."""
    labels = ids.copy()
    rows, others = np.nonzero(linked)
    while True:
        best = labels.copy()
        np.minimum.at(best, rows, labels[others])
        if (best == labels).all():
            return labels
        labels = best


def stars(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect the same rows as all links: each row to its smallest."""
    labels = smallest_reachable(linked, ids)
    away = labels != ids
    return ids[away], labels[away]
