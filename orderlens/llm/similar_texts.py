"""Join texts whose word shingles have a high Jaccard similarity.

Texts with equal shingle sets are one representative.  Similar representatives
always get into one candidate class.  Blocks of a class are verified as a
token-group matrix: their members are cut into small groups, each group keeps
the union of its members' shingles, and a text is compared with the members of
a group only if its overlap with the union is large enough for any of them to
be similar.  The verified similarities are exact.

Classes come from two sources.  Sketches (hashes of several minimum hashes)
bring most similar texts together at little cost, but only by chance.  Marks
(see `set_marks`) are shared by every similar pair; where a mark joins texts of
different classes, bit maps of their shingles rule out nearly all pairs that
aren't similar, and the others join their classes.  So no link is lost.

Most of a large class is linked after its blocks are compared inside, then
representatives of what they linked, and so on.  Only texts that these rounds
leave apart although they share a mark are compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.set_marks import maybe_similar, odd_bits, part_marks
from orderlens.llm.stored import stored
from orderlens.llm.tiles import deal_blocks, deal_tiles, stars, tile_pairs
from orderlens.llm.word_arrays import BASE, U64, mix, powers, signed, text_slices

# MISSED: chance that a pair at the limit shares no sketch and is left to the marks.
SKETCH_HASHES, MISSED = 8, 1e-3
GROUP, TILE, COLUMNS = 16, 192, 4096
# A part with more texts than this sends each mark to the window once, not once a text.
LARGE = 50_000
SIGNS = ["sketches", "marks", "bits"]


def shingle_sets(words, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's k-word shingles, letters A-Z in lower case.

    A text with fewer words has its whole word sequence as its one shingle.
    """
    hashes = words.hashes(lower=True)
    shingles, offsets = words.windows(hashes, k)
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    n_words = np.diff(words.bounds)
    for i in np.flatnonzero((n_words > 0) & (n_words < k)):
        own = hashes[words.bounds[i] : words.bounds[i + 1]]
        sets[i] = mix(np.sum(own * powers(BASE, len(own)), keepdims=True) + U64(len(own)))
    return sets


def sketches(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for every SKETCH_HASHES minimum hashes of a set."""
    short = (shingles >> U64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for first in range(0, len(short), 256):
        np.minimum(least, (factors[:, None] * short[None, first : first + 256] + offsets[:, None]).min(axis=1), out=least)
    rows = least.astype(U64).reshape(-1, SKETCH_HASHES)
    return mix((mix(rows) * powers(BASE, SKETCH_HASHES)).sum(axis=1, dtype=U64) + np.arange(len(rows), dtype=U64))


def similar_pairs(sets: list[np.ndarray], pairs: np.ndarray, percent: int) -> np.ndarray:
    """Which of the wanted `pairs` have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1  # a shingle of one text adds to no intersection
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    edges = np.searchsorted(column, np.arange(0, shared.sum() + COLUMNS, COLUMNS))

    def matrices() -> Iterator[np.ndarray]:
        for first, last in zip(edges[:-1], edges[1:]):
            matrix = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            matrix[owner[first:last], column[first:last] % COLUMNS] = 1
            yield matrix

    by_likeness = np.argsort([s[0] if len(s) else 0 for s in sets], kind="stable")
    groups = [by_likeness[i : i + GROUP] for i in range(0, len(sets), GROUP)]
    bound = np.zeros((len(sets), len(groups)))
    for matrix in matrices():
        unions = np.stack([matrix[members].max(axis=0) for members in groups])
        bound += matrix @ unions.T
    opens = 100 * bound >= percent * sizes[:, None]
    common = np.zeros((len(sets), len(sets)))
    for matrix in matrices():
        for g, members in enumerate(groups):
            texts = np.flatnonzero(opens[:, g])
            common[np.ix_(texts, members)] += matrix[texts] @ matrix[members].T
    common = np.maximum(common, common.T)  # a pair that only one side opened
    return pairs & (sizes[:, None] > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def similar_text_classes(rows: DataFrame, row_id: str, text: str, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Class of every text: `row_id`, n_shingles, component_id.

    Texts link when 100 * intersection >= percent * union of their shingle
    sets; component_id is the smallest id reachable by links.  NULL and empty
    texts have no shingles and link with nothing.  `row_id` is a unique long
    that is not NULL.  Only these two columns are read.
    """
    slim = rows.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    rng, n_sketches = np.random.default_rng(20), math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** SKETCH_HASHES))
    factors = rng.integers(0, 2**31, n_sketches * SKETCH_HASHES).astype(np.uint32) * 2 + 1
    offsets = rng.integers(0, 2**32, n_sketches * SKETCH_HASHES).astype(np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in text_slices(batch["text"]):
                sets = shingle_sets(words, shingle_words)
                drawn = np.concatenate([sketches(s, factors, offsets) for s in sets])
                marks = [part_marks(s, percent) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][first:last],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(signed(np.array([s.sum(dtype=U64) for s in sets], dtype=U64))),
                        pa.array(signed(np.array([mix(s).sum(dtype=U64) for s in sets], dtype=U64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * n_sketches, pa.int32()), pa.array(signed(drawn))),
                        pa.ListArray.from_arrays(
                            pa.array(np.cumsum([0, *map(len, marks)]), pa.int32()), pa.array(signed(np.concatenate(marks)))
                        ),
                        pa.array([odd_bits(s) for s in sets], pa.binary()),
                    ],
                    ["id", "n_shingles", "sum_a", "sum_b", *SIGNS],
                )

    sketched = stored(
        slim.mapInArrow(
            sketch, "id long, n_shingles long, sum_a long, sum_b long, sketches array<long>, marks array<long>, bits binary"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "sum_a", "sum_b"]
    first_ids = stored(sketched.where("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("first_id")), "equal_sets")
    signs = sketched.select("id", "n_shingles", *SIGNS)
    links = verified_links(slim, signs, first_ids.select(F.col("first_id").alias("id")), shingle_words, percent)
    components = connected_components(links)
    return (
        sketched.drop(*SIGNS)
        .join(first_ids, same_set, "left")
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(F.col("id").alias(row_id), "n_shingles", F.coalesce("component_id", "first_id", "id").alias("component_id"))
    )


def candidate_classes(signs: DataFrame, first_ids: DataFrame, percent: int) -> DataFrame:
    """Classes that no similar pair crosses: (id, component_id)."""
    drawn = signs.select("id", "sketches").join(first_ids, "id").select("id", F.explode("sketches").alias("sketch"))
    leads = drawn.groupBy("sketch").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    classes = stored(connected_components(drawn.join(leads, "sketch").select("id", "lead"), "id", "lead"), "sketch_classes")
    parts = first_ids.join(classes, "id", "left").select("id", F.coalesce("component_id", "id").alias("part"))
    return connected_components(classes.toDF("a", "b").union(crossing_links(signs, parts, percent)))


def crossing_links(signs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect texts of different parts wherever they may be similar."""
    members = crossing_marks(signs, parts)
    tiles = tiles_across_parts(members)

    def compare(tile: pa.Table) -> pa.Table:
        part = tile["part"].to_numpy()
        pairs = tile_pairs(tile) & (part[:, None] != part[None, :])
        near = maybe_similar(tile["bits"].to_pylist(), tile["n_shingles"].to_numpy(), pairs, percent)
        return link_table(tile, near)

    rows = signs.select("id", "n_shingles", "bits").join(members.select("id", "part").distinct(), "id")
    return stored(in_tiles(rows, tiles).applyInArrow(compare, "a long, b long"), "crossing_links")


def crossing_marks(signs: DataFrame, parts: DataFrame) -> DataFrame:
    """Texts with a mark that another part has too: id, part, component_id (the mark).

    All marks move once, to a window that holds the texts of one mark.  The texts
    of a large part share many marks.  Such a part stands for its texts there, so
    that no window holds them all; the texts are added afterwards.
    """
    large = parts.groupBy("part").agg((F.count(F.lit(1)) > LARGE).alias("large"))
    marked = stored(signs.select("id", "marks").join(parts.join(large, "part"), "id"), "part_marks")
    marks = marked.select("id", "part", "large", F.explode("marks").alias("component_id"))
    texts, of_large = (marks.where(of).drop("large") for of in ("not large", "large"))
    once = of_large.select(F.lit(None).cast("long").alias("id"), "part", "component_id").distinct()
    sharing = Window.partitionBy("component_id")
    ends = texts.union(once).withColumns({"least": F.min("part").over(sharing), "most": F.max("part").over(sharing)})
    found = stored(ends.where("least < most").drop("least", "most"), "crossing_marks")
    added = of_large.join(found.where("id IS NULL").drop("id"), ["part", "component_id"]).select(found.columns)
    return stored(found.where("id IS NOT NULL").union(added), "crossing_texts")


def mixed(members: DataFrame, group: str) -> DataFrame:
    """Groups with members of more than one part."""
    ends = members.groupBy(group).agg(F.min("part").alias("least"), F.max("part").alias("most"))
    return ends.where("least < most").select(group)


def verified_links(texts: DataFrame, signs: DataFrame, first_ids: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the texts that similar pairs connect."""
    candidates = stored(candidate_classes(signs, first_ids, percent), "candidates")
    # The candidates grow with the data, so they are never broadcast; the texts move once.
    texts = stored(texts.join(candidates.select("id").hint("merge"), "id"), "candidate_texts")

    def compare(tiles: DataFrame) -> DataFrame:
        return stored(compare_tiles(texts, tiles, shingle_words, percent), "text_links")

    apart, n, before = candidates, candidates.count(), None
    links = texts.sparkSession.createDataFrame([], "a long, b long")
    while n and (before is None or n < before / 2):
        found = compare(deal_blocks(packed(apart, n), ["small", "pack"], "id", TILE))
        links = links.union(found)
        apart = stored(apart.join(found.select(F.col("a").alias("id")), "id", "left_anti"), "apart")
        n, before = apart.count(), n
    return links.union(compare(open_tiles(candidates, signs, connected_components(links))))


def packed(members: DataFrame, n: int) -> DataFrame:
    """Pack small classes together, so that they share a tile: id, small, pack and what else `members` has."""
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).alias("class_size"))
    small = F.col("class_size") <= TILE // 3
    pack = F.when(small, F.pmod(F.xxhash64("component_id"), F.lit(n // 100 + 1))).otherwise(F.col("component_id"))
    several = sizes.where("class_size > 1")
    return members.join(several, "component_id").withColumns({"small": small, "pack": pack}).drop("component_id", "class_size")


def open_tiles(candidates: DataFrame, signs: DataFrame, linked: DataFrame) -> DataFrame:
    """Tiles for texts of one class that share a mark but aren't linked yet."""
    parts = candidates.join(linked.withColumnRenamed("component_id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = stored(parts.join(mixed(parts, "component_id"), "component_id"), "parts")
    marks = parts.join(signs.select("id", "marks"), "id").select("id", "part", F.explode("marks").alias("mark"))
    wanted = marks.join(mixed(marks, "mark"), "mark").select("id").distinct()
    return tiles_across_parts(stored(parts.join(wanted, "id"), "open_texts"))


def tiles_across_parts(members: DataFrame) -> DataFrame:
    """Tiles that cover every pair of a class (component_id) whose texts are in different parts."""
    sizes = members.groupBy("component_id", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component_id").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    dealt = members.join(largest, "component_id").select("id", "component_id", (F.col("part") == F.col("largest")).alias("in_largest"))
    return deal_tiles(packed(dealt, members.count()), ["small", "pack"], "id", TILE, F.col("in_largest") & ~F.col("small"))


def in_tiles(rows: DataFrame, tiles: DataFrame) -> GroupedData:
    """`rows` by tile, each with its block; a row is in a tile once."""
    places = tiles.groupBy("id", "small", "pack", "block").agg(F.collect_set(F.struct("low", "high")).alias("tiles"))
    dealt = rows.join(places, "id").withColumn("tile", F.explode("tiles"))
    return dealt.select(*rows.columns, "small", "pack", "block", "tile.low", "tile.high").groupBy("small", "pack", "low", "high")


def link_table(tile: pa.Table, linked: np.ndarray) -> pa.Table:
    ids, smallest = stars(tile["id"].to_numpy(), linked)
    return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(smallest, pa.int64())})


def compare_tiles(texts: DataFrame, tiles: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what the similar pairs of each tile connect."""

    def verify(tile: pa.Table) -> pa.Table:
        sets = [s for _, _, words in text_slices(tile["text"]) for s in shingle_sets(words, shingle_words)]
        return link_table(tile, similar_pairs(sets, tile_pairs(tile), percent))

    return in_tiles(texts, tiles).applyInArrow(verify, "a long, b long")


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """Near-copy classes of all documents: 4-word shingles, similarity 0.85."""
    return similar_text_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
