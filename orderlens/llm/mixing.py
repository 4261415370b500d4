"""Mix sources to target weights with hash thresholds instead of a sort.

A document's hash is a fixed random number.  Taking the documents of a source
whose hash lies below a threshold is a random sample that every rerun repeats.
The threshold that meets a word budget comes from nested histograms: sum the
words by source and hash bucket, find the bucket in which the budget ends, and
refine only that bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored

LEVELS, BITS = 3, 12  # 36 bits: fewer than one document in the last bucket for up to 10**10 a source


def capped_targets(sizes: list[int], weights: list[float], repeats: float) -> list[float]:
    """Share the total size by weight; none gets more than `repeats` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n > 0}
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mix_sources(
    rows: DataFrame,
    row_id: str,
    source: str,
    size: Column,
    weights: Callable[[list[str | None]], list[float]],
    repeats: int = 3,
) -> DataFrame:
    """How often to take each row: `row_id`, source, size, source_size, target, copies.

    `weights` gives the weight of each source, listed by code point with NULL
    last.  The list of sources is held on the driver, as their weights are.
    Every row is taken floor(target / source size) times, and rows below the
    source's hash threshold once more.  Rows with equal ids are taken or left
    together; rows without size, and sources without any, are taken 0 times
    more than their share of nothing.  Columns other than `row_id` and `source`
    are not read, so their names cannot clash.
    """
    slim = stored(
        rows.select(F.col(row_id), F.col(source).alias("source"), size.cast("long").alias("size")).withColumn(
            "hash", F.shiftrightunsigned(F.xxhash64(row_id, F.lit("mix")), 64 - LEVELS * BITS)
        ),
        "mix_rows",
    )
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    names = [None if pd.isna(x) else x for x in sources["source"]]
    plan = pd.DataFrame({"source": names, "source_size": sources["source_size"].astype("int64")}, dtype=object)
    plan = plan.iloc[sorted(range(len(plan)), key=lambda i: (names[i] is None, names[i] or ""))].reset_index(drop=True)
    totals = [int(x) for x in plan["source_size"]]
    plan["target"] = capped_targets(totals, weights(list(plan["source"])), repeats)
    plan["whole"] = [int(t // n) if n else 0 for t, n in zip(plan["target"], totals)]
    budgets = [t - w * n for t, w, n in zip(plan["target"], plan["whole"], totals)]
    plan["threshold"] = find_thresholds(slim, list(plan["source"]), budgets)
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [tuple(r) for r in plan.itertuples(index=False)],
        "source string, source_size long, target double, whole int, threshold long",
    )
    return (
        slim.alias("r")
        .join(F.broadcast(table).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select(
            F.col(f"r.{row_id}"),
            "r.source",
            "size",
            "source_size",
            "target",
            F.least(F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int"), F.lit(repeats)).alias("copies"),
        )
    )


def find_thresholds(slim: DataFrame, sources: list[str | None], budgets: list[float]) -> list[int]:
    """Per source, the hash below which the sizes come nearest to the budget.

    Running sums over a source's buckets are taken in Spark; one row a source
    comes back from each level.
    """
    spark = slim.sparkSession
    prefixes, left = [0] * len(sources), list(budgets)
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * BITS
        table = spark.createDataFrame(
            list(zip(sources, range(len(sources)), prefixes, left)), "source string, number int, prefix long, budget double"
        )
        histogram = (
            slim.alias("r")
            .join(F.broadcast(table).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .where(F.shiftright("hash", shift + BITS) == F.col("prefix"))
            .groupBy("number", "budget", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"))
        )
        reached = F.sum("size").over(Window.partitionBy("number").orderBy("bucket"))
        ends = F.when(F.col("reached") >= F.col("budget"), F.struct("bucket", "size", "reached"))
        found = histogram.withColumn("reached", reached).groupBy("number").agg(
            F.min(ends).alias("end"), F.max("bucket").alias("last"), F.sum("size").alias("size")
        )
        prefixes = [prefix << BITS for prefix in prefixes]
        for row in found.collect():
            i = row.number
            if row.end is None:  # the budget is larger than all that is left
                prefixes[i], left[i] = row.last + 1, left[i] - row.size
                continue
            over, under = row.end.reached - left[i], left[i] - (row.end.reached - row.end.size)
            whole = over == 0 or level == LEVELS - 1 and over < under
            prefixes[i], left[i] = (row.end.bucket + 1, -over) if whole else (row.end.bucket, under)
    return prefixes


def mix_documents(spark, sf_dir: str) -> DataFrame:
    """Mix all documents by words; sources by name weigh 1, 2, 3 and so on in turn."""
    mixed = mix_sources(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "source", word_count("text"), rising_weights
    )
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def word_count(text: str) -> Column:
    """Words separated by the space and the characters 0x09-0x0D; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def rising_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return [1.0 + i % 3 for i in range(len(sources))]
