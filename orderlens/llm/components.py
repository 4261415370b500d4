"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from every linked id: (id, component_id).

    Alternates two steps until every component is a star around its smallest
    id: each node hangs its larger neighbours, then its smaller ones, on the
    smallest neighbour it knows.  Minima are aggregated before the shuffle, so
    a node with very many links does not gather them in one task.  Ids without
    a link to another id are not returned; NULL ids and self links are ignored.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
        .distinct(),
        "links",
    )
    while not _all_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    leaves = edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    return leaves.unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    sides = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sides.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()
