"""How sources differ in the words they use.

Every source gives every term a share of its words, smoothed so that unused
terms have one too.  Two sources differ by the sum of |share - share| over all
terms.  Most terms are missing from most sources, so the sum starts from the
shares of missing terms and is corrected where terms occur:

* for one source at a time, by how often it has each share; and
* for two sources with a term in common, by a frequent-pattern tree.  A term is
  a row of (source, share) items in the order of the sources.  Rows that begin
  alike share a path of the tree, and every node holds the number of its terms,
  so the correction for a node and one of its ancestors is computed once for all
  of them.  Spark sorts the rows by range, which gives each task a part of the
  tree; sorted rows show where a path leaves the one before, so the tree needs
  no pointers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored

# Each byte of a text, a-z for A-Z, and a space for ASCII characters that are no letters.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(rows: DataFrame, most_terms: int = 200_000) -> DataFrame:
    """`lang, source, term, n, texts`: occurrences of a term and texts that hold it.

    Tasks count ahead, up to `most_terms` terms at a time.  Each lang and source
    also has a row with an empty term, so that those without terms are known.
    """

    def table(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, texts) in groups.items():
            terms = [b"", *times]
            columns = [
                pa.array([lang]).take(pa.array(np.zeros(len(terms), dtype=np.int32))),
                pa.array([source]).take(pa.array(np.zeros(len(terms), dtype=np.int32))),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *times.values()], pa.int64()),
                pa.array([0, *map(texts.__getitem__, times)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "texts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                words = text.as_py().translate(LETTERS).split()
                times, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                times.update(words)
                holders.update(set(words))
            if sum(len(times) for times, _ in groups.values()) > most_terms:
                yield from table(groups)
                groups = {}
        yield from table(groups)

    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """1 + the share of `n` occurrences in billionths, with 5 more for every term; exact."""
    more = (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)") + 5
    whole = F.nullif(F.col(total).cast("decimal(19,0)") + 5 * F.col(terms).cast("decimal(12,0)"), F.lit(0))
    return 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * more, whole)


def tree_corrections(items: pa.ListArray, terms: np.ndarray) -> dict[str, np.ndarray]:
    """Corrections for sources `a` and `b`, summed over a part of the tree.

    `items` are sorted rows of (source, share, share of a missing term); `terms`
    is the number of terms with that row.
    """
    source, p, missing = (x.to_numpy() for x in items.flatten().flatten())
    length = items.value_lengths().to_numpy()
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(row)) - start[row]
    # The depth down to which a row follows the path of the row before.
    above = np.where(row > 0, np.minimum(start[row - 1] + depth, len(row) - 1), 0)
    alike = (row > 0) & (depth < length[row - 1]) & (source[above] == source) & (p[above] == p)
    shared = np.minimum.reduceat(np.where(alike, length[row], depth), start)
    shared[0] = 0
    known, number = np.unique(source, return_inverse=True)
    total = np.zeros((len(known), len(known)), dtype=np.int64)
    for d in range(1, length.max()):
        new = np.flatnonzero(shared <= d)
        below = np.add.reduceat(terms, new)  # terms of each node at this depth
        deep = length[new] > d
        node, below = start[new[deep]], below[deep]
        b = (node + d)[:, None]
        a = node[:, None] + np.arange(d)
        change = np.abs(p[a] - p[b]) - np.abs(p[a] - missing[b]) - np.abs(missing[a] - p[b]) + np.abs(missing[a] - missing[b])
        np.add.at(total, (number[a], number[b]), change * below[:, None])
    a, b = np.nonzero(total)
    return {"a": known[a], "b": known[b], "value": total[a, b]}


def common_terms(shares: DataFrame, most_items: int = 200_000) -> DataFrame:
    """`a, b, value`: corrections for the terms that two sources have in common."""
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("id", "p", "missing"))).alias("items"))
    rows = rows.where("size(items) > 1").groupBy("items").agg(F.count(F.lit(1)).alias("terms"))

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = np.cumsum(batch["items"].value_lengths().to_numpy())
            first = 0
            while first < len(batch):
                before = reached[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(reached, before + most_items, side="right")))
                found = tree_corrections(batch["items"][first:last], batch["terms"][first:last].to_numpy())
                yield pa.RecordBatch.from_pydict(found)
                first = last

    ordered = rows.repartitionByRange("items").sortWithinPartitions("items")
    return ordered.mapInArrow(correct, "a long, b long, value long")


def source_divergence(
    rows: DataFrame, text: str, lang: str, source: str, least_texts: int = 30, top_terms: int = 50
) -> DataFrame:
    """Differences between the sources of each language: `lang, source, part, item, value, rank`.

    Terms are runs of letters; A-Z count as a-z.  A language keeps the terms in
    at least `least_texts` of its texts.  Part 'pair' gives every other source of
    the language and the summed difference in billionths; part 'term' gives the
    `top_terms` terms that the source uses more than its language does, and by how
    much.  Ranks start at 1 with the greatest value; ties go by item.  NULL texts
    and names count as empty ones; repeated rows count again.  Other columns are
    not read.  The result grows with the square of the number of sources.
    """
    slim = rows.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = stored(count_terms(slim), "term_counts")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("texts").alias("texts"))
    kept = stored(kept.where(F.col("texts") >= least_texts).drop("texts"), "kept_terms")
    used = counts.drop("texts").join(kept, ["lang", "term"])
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_n"))
    groups = counts.where("term = ''").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(sizes, "lang", "left").na.fill(0, ["total", "terms", "lang_n"])
    groups = groups.withColumn("missing", F.coalesce(share(F.lit(0), "total", "terms"), F.lit(0)))
    groups = stored(groups.withColumn("id", F.monotonically_increasing_id()), "sources")

    shares = stored(used.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms")), "term_shares")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = shares.select("lang", "source", F.col("term").alias("item"), (F.col("p") - share("everywhere", "lang_n", "terms")).alias("value"))
    best = more.where("value > 0").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)

    others = groups.select("lang", F.col("id").alias("b"), F.col("source").alias("item"), F.col("missing").alias("other"))
    pairs = groups.withColumnRenamed("id", "a").join(others, "lang").where("a != b")
    single = shares.groupBy(F.col("id").alias("a"), "p").agg(F.count(F.lit(1)).alias("n")).join(pairs, "a")
    single = single.groupBy("a", "b").agg(F.sum(F.expr("n * (abs(p - other) - abs(missing - other))")).alias("value"))
    one_way = single.unionByName(common_terms(shares))
    both_ways = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    changes = both_ways.groupBy("a", "b").agg(F.sum("value").alias("change"))
    value = F.expr("terms * abs(missing - other) + coalesce(change, 0)")
    compared = pairs.join(changes, ["a", "b"], "left").select("lang", "source", "item", value.alias("value"))
    compared = compared.withColumn("rank", F.row_number().over(ranks))
    parts = [part.withColumn("part", F.lit(name)) for part, name in ((compared, "pair"), (best, "term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def audit_sources(spark, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"), "text", "lang", "source")
