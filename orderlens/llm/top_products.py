"""Exact top-k search by inner product with a three-phase uniform threshold.

1. Every task lists its best candidates of each query and reports the k-th
   best exact score.  The highest such report is a safe cutoff: k candidates
   reach it.
2. The cutoffs are broadcast.  A vector is cut into m slices; a candidate whose
   score reaches the cutoff has at least one slice that reaches cutoff / m, so
   only those entries are collected, by fast single-precision products with
   their error bound.
3. The collected entries are scored exactly and the k best of each query stay.

Queries are handled in blocks of fixed size, so the broadcast data do not grow
with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.vectors import is_finite, matrix

SLICES, CHUNK, PAIRS = 4, 1024, 100_000
LOWEST = -(2**63)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-numbered rows; beyond a long's range the nearest long."""
    if not len(a):
        return np.zeros(0, dtype=np.int64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)  # every partial sum is exact
    sums = (sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b))
    return np.array([min(max(s, LOWEST), 2**63 - 1) for s in sums], dtype=np.int64)


def best_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to smaller ids."""
    order = np.lexsort((ids, ~scores, query))  # ~x falls as x rises and cannot overflow
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


class QueryBlock:
    """Whole-numbered queries with the products that a task needs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.short = np.clip(vectors, -1e18, 1e18).astype(np.float32)
        self.norms = np.sqrt((self.short.astype(np.float64) ** 2).sum(axis=1))
        self.slices = np.array_split(np.arange(vectors.shape[1]), SLICES)

    def products(self, candidates: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Single-precision product of every slice, and the bound of their error."""
        short = np.clip(candidates, -1e18, 1e18).astype(np.float32)
        norms = np.sqrt((short.astype(np.float64) ** 2).sum(axis=1))
        error = self.norms[:, None] * norms[None, :] * (2.0**-22 * (self.vectors.shape[1] + 8))
        error[:, np.abs(candidates).max(axis=1, initial=0) >= 1e18] = np.inf
        error[np.abs(self.vectors).max(axis=1, initial=0) >= 1e18] = np.inf
        return [self.short[:, s] @ short[:, s].T for s in self.slices], error

    def reported(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Queries with at least k candidates here, and the k-th best exact score of a short list."""
        query, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for candidate_ids, candidates in chunks(batches, self.vectors.shape[1]):
            total = sum(self.products(candidates)[0])
            total[self.ids[:, None] == candidate_ids[None, :]] = -np.inf
            n = min(self.k + 1, len(candidate_ids))
            at = np.argpartition(-total, n - 1, axis=1)[:, :n]
            q, c = np.repeat(np.arange(len(self.ids)), n), at.ravel()
            other = self.ids[q] != candidate_ids[c]
            q, c = q[other], c[other]
            query, ids = np.r_[query, q], np.r_[ids, candidate_ids[c]]
            scores = np.r_[scores, exact_scores(self.vectors[q], candidates[c])]
            best = best_of_each(query, ids, scores, self.k)
            query, ids, scores = query[best], ids[best], scores[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(self.ids)) == self.k)
        last = np.searchsorted(query, full, side="right") - 1
        return full, scores[last]

    def resolved(self, batches: Iterator[pa.RecordBatch], cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's k best exact scores here among those that reach its cutoff."""
        query, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        limit = np.where(cutoffs == LOWEST, -np.inf, cutoffs.astype(np.float64))[:, None]
        limit -= np.abs(np.where(np.isfinite(limit), limit, 0)) * 2.0**-50
        for candidate_ids, candidates in chunks(batches, self.vectors.shape[1]):
            parts, error = self.products(candidates)
            enough = np.zeros(error.shape, dtype=bool)
            for part in parts:
                enough |= part + error >= limit / len(parts)
            enough &= sum(parts) + error >= limit
            enough &= self.ids[:, None] != candidate_ids[None, :]
            q, c = np.nonzero(enough)
            for first in range(0, len(q), PAIRS):
                some_q, some_c = q[first : first + PAIRS], c[first : first + PAIRS]
                exact = exact_scores(self.vectors[some_q], candidates[some_c])
                query, ids, scores = np.r_[query, some_q], np.r_[ids, candidate_ids[some_c]], np.r_[scores, exact]
                best = best_of_each(query, ids, scores, self.k)
                query, ids, scores = query[best], ids[best], scores[best]
        reach = scores >= cutoffs[query]
        return self.ids[query[reach]], ids[reach], scores[reach]


def chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), CHUNK):
            part = batch.slice(first, CHUNK)
            yield part["id"].to_numpy(), np.floor(256 * matrix(part["vector"], width))


def top_products(rows: DataFrame, row_id: str, vector: str, is_query: Column, k: int = 5, block: int = 2048) -> DataFrame:
    """Each query's k best other rows: query_id, rank, `row_id`, score.

    A component x counts as floor(256 * x).  Ties go to the smaller id.  Rows
    whose vector is NULL or has a NULL or non-finite component take no part;
    a shorter vector counts as if it ended in zeros.  Ids are unique longs.  A
    query with fewer than k candidates returns all of them.
    """
    slim = stored(
        rows.where(is_finite(vector)).select(F.col(row_id).alias("id"), F.col(vector).alias("vector"), is_query.alias("query")),
        "search_rows",
    )
    spark, queries, candidates = rows.sparkSession, slim.where("query"), slim.select("id", "vector")
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = -(-size.n // block)
    results = [spark.createDataFrame([], "query_id long, id long, score long")]
    for number in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "vector").toArrow()
        if len(some):
            width = max(size.width, 1)
            results.append(search_block(candidates, QueryBlock(some["id"].to_numpy(), np.floor(256 * matrix(some["vector"], width)), k)))
    found = results[0]
    for result in results[1:]:
        found = found.union(result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(row_id), "score")
    )


def search_block(candidates: DataFrame, block: QueryBlock) -> DataFrame:
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score = block.reported(batches)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(score, pa.int64())], ["query", "score"])

    cutoffs = np.full(len(block.ids), LOWEST, dtype=np.int64)
    best = candidates.mapInArrow(report, "query long, score long").groupBy("query").agg(F.max("score").alias("score")).toArrow()
    cutoffs[best["query"].to_numpy()] = best["score"].to_numpy()

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = block.resolved(batches, cutoffs)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "id", "score"])

    return stored(candidates.mapInArrow(resolve, "query_id long, id long, score long"), "search_results")


def search_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
