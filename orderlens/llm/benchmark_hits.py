"""Find benchmark texts inside documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and every window
into grams, shorter runs of words.  A document that holds a window holds all of
its grams, so it is enough to join on one of them: the rarest, counted over all
documents.  The gram's place gives the only place where the window can stand;
if the text is long enough on both sides, its words are compared there.

Documents are read once.  A bit table of fixed size, with one bit for each hash
of a benchmark gram, leaves only the passages whose grams may all come from the
benchmark; the joins work on these.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.word_arrays import U64, Words, text_slices

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"  # after A-Z became a-z
BIT_TABLE = 26  # 2**26 bits, 8 MB

# Each byte of a text as it counts here: a-z for A-Z, a space for what is in no word.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def plain_texts(column: pa.Array) -> pa.Array:
    column = column.cast(pa.large_string()).fill_null("")
    data = PLAIN[np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)]
    return pa.Array.from_buffers(column.type, len(column), [None, column.buffers()[1], pa.py_buffer(data)], offset=column.offset)


def gram_bits(words: Words, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The bit of every run of k words, and the offsets of the texts in them."""
    grams, offsets = words.windows(hashes, k)
    return (grams >> U64(64 - BIT_TABLE)).astype(np.int64), offsets


def bit_table(items: DataFrame, text: str, gram: int) -> np.ndarray:
    """A table with the bits of all grams of the items' texts; at most 8 MB reach the Spark driver."""

    def read_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_slices(plain_texts(batch["text"])):
                hashes, counts = words.hashes(), np.diff(words.bounds)
                for k in range(1, gram + 1):
                    bits, offsets = gram_bits(words, hashes, k)
                    # Only a text of fewer than `gram` words is a shorter gram, the whole of it.
                    wanted = np.repeat(counts == k, np.diff(offsets)) if k < gram else slice(None)
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(bits[wanted]))], ["bit"])

    bits = items.select(F.col(text).alias("text")).mapInArrow(read_bits, "bit long")
    parts = bits.groupBy(F.shiftright("bit", 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
    found = parts.toArrow()
    table = np.zeros(2 ** (BIT_TABLE - 6), dtype=np.int64)
    table[found["part"].to_numpy()] = found["bits"].to_numpy()
    return table


def passages_with(words: Words, table: np.ndarray, runs: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the passages made of known grams.

    `runs` gives for each gram length how many neighbouring grams have to be known.
    """
    edge = np.zeros(len(words.starts) + 1, dtype=np.int32)
    hashes = words.hashes()
    for k, least in runs.items():
        bits, offsets = gram_bits(words, hashes, k)
        known = (table[bits >> 6] >> (bits & 63)) & 1 == 1
        if not known.any():
            continue
        at = np.flatnonzero(known)
        text = np.searchsorted(offsets, at, side="right") - 1
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])]))
        length = np.diff(np.append(new, len(at)))
        enough = length >= least
        first = (at - offsets[text] + words.bounds[text])[new[enough]]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + length[enough] + k - 1, -1)
    covered = np.concatenate([np.cumsum(edge[:-1]) > 0, [False]])
    change = np.concatenate([[True], covered[1:] != covered[:-1]])
    change[words.bounds] = True  # a passage ends with its text
    cuts = np.flatnonzero(change)
    inside = covered[cuts[:-1]]
    return cuts[:-1][inside], cuts[1:][inside]


def grams_of(words: str, k: Column, around: int = 0) -> Column:
    """Array of (offset, gram) for the runs of k words; with `around`, also of
    the `before` (fewer at the start) and following words next to each."""

    def gram(i: Column) -> Column:
        fields = [i.alias("offset"), F.concat_ws(" ", F.slice(words, i + 1, k)).alias("gram")]
        if around:
            before = F.least(i, F.lit(around))
            fields += [before.alias("before"), F.slice(words, i - before + 1, before + k + around).alias("near")]
        return F.struct(*fields)

    last = F.size(words) - k
    return F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)), gram)


def benchmark_hits(
    rows: DataFrame, row_id: str, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 10, gram: int = 5
) -> DataFrame:
    """Words of each text that stand in a benchmark window: `row_id`, n_words, n_hit, items.

    A window is `window` consecutive words of an item, or the whole item if it
    has fewer.  `items` lists the ids, as sorted texts, of the items with a
    window in the text.  Case (A-Z) and punctuation do not count.  Every input
    row gives one row, also repeated ones; NULL and empty texts have no words.
    Items without words match nothing; one without an id marks words but is not
    listed.  Other columns are not read.
    """
    texts = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts.select("item", F.regexp_extract_all(lowered, F.lit(WORD), F.lit(1)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = F.transform(starts, lambda i: F.concat_ws(" ", F.slice("words", i + 1, window)))
    owners = stored(words.select("item", F.explode(cut).alias("window")).distinct(), "benchmark_windows")
    windows = owners.select("window").distinct().withColumn("words", F.split("window", " "))
    windows = windows.withColumn("k", F.least(F.size("words"), F.lit(gram)))
    runs = {r.k: r.least for r in windows.groupBy("k").agg(F.min(F.size("words") - F.col("k") + 1).alias("least")).collect()}

    scanned = stored(
        passages(rows, row_id, text, bit_table(texts, "text", gram), runs).withColumn("row", F.monotonically_increasing_id()),
        "benchmark_passages",
    )
    found = scanned.select("row", F.inline("passages")).withColumn("words", F.split("passage", " +"))
    lengths = F.array(*[F.lit(k) for k in runs]).cast("array<int>")
    by_length = found.select("row", "start", "words", F.explode(lengths).alias("k"))
    grams = by_length.select("row", "start", F.inline(grams_of("words", F.col("k"), around=window - 1)))

    times = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("times"))
    # A window with a gram that no text has gets fewer rows here than it has grams.
    known = windows.select("window", F.size("words").alias("size"), "k", F.inline(grams_of("words", F.col("k")))).join(times, "gram")
    rarest = known.groupBy("window", "size").agg(
        F.min(F.struct("times", "gram", "offset")).alias("rarest"), (F.count(F.lit(1)) == F.first("size") - F.first("k") + 1).alias("whole")
    )
    prefixes = rarest.where("whole").select("window", "size", "rarest.gram", F.col("rarest.offset").alias("inside"))
    same = F.concat_ws(" ", F.slice("near", F.col("before") - F.col("inside") + 1, F.col("size"))) == F.col("window")
    fits = (F.col("before") >= F.col("inside")) & (F.size("near") - F.col("before") >= F.col("size") - F.col("inside"))
    hits = stored(
        grams.join(prefixes, "gram").where(fits).where(same)
        .select("row", (F.col("start") + F.col("offset") - F.col("inside")).alias("at"), "size", "window"),
        "benchmark_hits",
    )
    in_text = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ends = hits.groupBy("row", "at").agg((F.col("at") + F.max("size")).alias("end"))
    new = F.col("end") - F.greatest("at", F.coalesce(F.max("end").over(in_text), F.lit(0)))
    covered = ends.select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    listed = hits.select("row", "window").distinct().join(owners, "window").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        scanned.select("row", "row_id", "n_words").join(covered, "row", "left").join(listed, "row", "left")
        .select(
            F.col("row_id").alias(row_id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def passages(rows: DataFrame, row_id: str, text: str, table: np.ndarray, runs: dict[int, int]) -> DataFrame:
    """Number of words of every text, and its passages made of known grams."""
    slim = rows.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in text_slices(plain_texts(batch["text"])):
                starts, ends = passages_with(words, table, runs)
                owner = np.searchsorted(words.bounds, starts, side="right") - 1
                texts = [words.data[words.starts[a] : words.ends[b - 1]].tobytes().decode() for a, b in zip(starts, ends)]
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts - words.bounds[owner], pa.int32()), pa.array(texts, pa.string())], ["start", "passage"]
                )
                bounds = pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["row_id"][first:last], pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(bounds, spans)],
                    ["row_id", "n_words", "passages"],
                )

    kind = dict(slim.dtypes)["row_id"]
    return slim.mapInArrow(scan, f"row_id {kind}, n_words long, passages array<struct<start: int, passage: string>>")


def find_benchmark(spark, sf_dir: str) -> DataFrame:
    """Documents that hold runs of 10 words, or a whole shorter text, of a benchmark item."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_hits(documents, "doc_id", "text", items, "item_id", "text").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
