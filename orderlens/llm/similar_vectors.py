"""Near-duplicate embeddings by codes of random projections.

Each pass gives every vector a code, the signs of a few random projections, so
that close vectors often get the same one.  Vectors with equal codes are
compared with each other; large groups are cut into blocks that are compared
pairwise.  Vectors with different codes aren't compared in that pass.  Verified
pairs of all passes are united.  The number of bits follows the number of
vectors, to keep groups small, and the number of passes follows the bits, to
keep the chance of missing a pair at the similarity limit at `miss`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.stored import stored
from orderlens.llm.tiles import deal_tiles, smallest_reachable, tile_pairs
from orderlens.llm.vectors import is_finite, matrix

WINDOW = 256


def plan_passes(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits of a window's prefix, and passes."""
    bits = max(1, math.ceil(math.log2(max(vectors, 2) / WINDOW * 2)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - together))


def similar_vector_classes(
    rows: DataFrame, row_id: str, vector: str, cosine: float = 0.95, miss: float = 1e-4
) -> DataFrame:
    """Links and class of every vector: `row_id`, n_links, component_id, kept.

    n_links counts the other vectors with a cosine of at least `cosine` that
    the passes found; component_id is the smallest id reachable by links, and
    `kept` marks the row that has it.  Vectors that are NULL, empty or zero or
    hold NULL or non-finite components link with nothing; a shorter vector
    counts as if it ended in zeros.  Ids are unique longs.
    """
    every = rows.select(F.col(row_id).alias("id"), F.col(vector).alias("vector"))
    usable = every.where(is_finite("vector")).where(F.exists("vector", lambda x: x != 0))
    signed_vectors = stored(
        usable.select("id", "vector", F.xxhash64("vector").alias("key_a"), F.xxhash64("vector", F.lit(1)).alias("key_b")), "vectors"
    )
    distinct = stored(
        signed_vectors.groupBy("key_a", "key_b").agg(
            F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
        ),
        "distinct_vectors",
    )
    links = stored(window_links(distinct, cosine, miss), "vector_links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    members = (
        signed_vectors.select("id", "key_a", "key_b")
        .join(distinct.drop("vector"), ["key_a", "key_b"])
        .join(counts.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(connected_components(links, "id", "smallest").withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return every.select("id").join(members, "id", "left").select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def window_links(distinct: DataFrame, cosine: float, miss: float) -> DataFrame:
    """Per window, each linked vector's number of new links and its smallest reachable id."""
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size.width or 1
    bits, passes = plan_passes(size.n, cosine, miss)
    planes = np.random.default_rng(2).standard_normal((width, bits * passes))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (matrix(batch["vector"], width) @ planes > 0).reshape(len(batch), passes, bits)
            codes = (signs @ (1 << np.arange(bits, dtype=np.int64))).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * passes, pa.int32()), pa.array(codes, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["first_id"], batch["copies"], batch["vector"], lists], ["id", "copies", "vector", "codes"]
            )

    kind = dict(distinct.dtypes)["vector"]
    ordered = stored(
        distinct.select("first_id", "copies", "vector").mapInArrow(
            project, f"id long, copies long, vector {kind}, codes array<long>"
        ),
        "projected",
    )
    runs = ordered.select("id", F.posexplode("codes").alias("pass", "code"))
    windows = deal_tiles(runs, ["pass", "code"], "id", WINDOW).join(ordered, "id")

    def compare(window: pa.Table) -> pa.Table:
        ids, copies = window["id"].to_numpy(), window["copies"].to_numpy()
        vectors = matrix(window["vector"], width)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        linked = tile_pairs(window) & (vectors @ vectors.T >= cosine)
        codes = window["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), passes)
        a, b = np.nonzero(linked)
        new = np.ones(len(a), dtype=bool)
        for earlier in range(window["pass"][0].as_py()):  # an earlier pass has counted its own pairs
            new &= codes[a, earlier] != codes[b, earlier]
        links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
        some = linked.any(axis=1)
        smallest = smallest_reachable(linked, ids)
        return pa.table({"id": ids[some], "smallest": smallest[some], "links": links[some]})

    return windows.groupBy("pass", "code", "low", "high").applyInArrow(compare, "id long, smallest long, links long")


def similar_embeddings(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.95."""
    return similar_vector_classes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
