"""Remove long passages that occur more than once, by minimizers.

A passage is a window of `window` consecutive words.  Every window is filed
under its minimizer, the smallest hash of its k-mers (runs of `k` words), so
equal windows always share a k-mer.  Consecutive windows of a text with the same
minimizer form one path: a single row with the path's source coordinates and a
hash of its words.

Spark joins then decide most windows without looking at them again.  A k-mer
seen once has no repeats.  A k-mer whose paths are all equal repeats along the
whole path.  Only where paths with one k-mer differ, at the ends of copied
passages, one path of each kind is read again at its source coordinates and
compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.llm.word_arrays import U64, mix, signed, text_slices

MOST_PATH = 63  # windows of one path; a longer one is cut, so that a mask of its windows fits a long


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def paths_of(words, window: int, k: int) -> dict[str, np.ndarray]:
    """Paths of windows with one smallest k-mer: text, start, length, k-mer, path hash, twin.

    `twin` marks a path that holds the same window twice.
    """
    hashes = words.hashes()
    whole, offsets = words.windows(hashes, window)
    empty = np.zeros(0, dtype=np.int64)
    if not len(whole):
        return {"text": empty, "start": empty, "length": empty, "kmer": empty.view(U64), "path": empty.view(U64), "twin": empty > 0}
    kmers, kmer_offsets = words.windows(hashes, k)
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(whole)) - offsets[text]
    least = window_minima(kmers, window - k + 1)[kmer_offsets[text] + place]
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    since = np.arange(len(whole)) - np.maximum.accumulate(np.where(change, np.arange(len(whole)), 0))
    first = np.flatnonzero(change | (since % MOST_PATH == 0))
    length = np.diff(np.append(first, len(whole)))
    path = np.repeat(np.arange(len(first)), length)
    order = np.argsort(whole, kind="stable")  # equal windows of one path are neighbours in it
    same = (whole[order][1:] == whole[order][:-1]) & (path[order][1:] == path[order][:-1])
    twin = np.zeros(len(first), dtype=bool)
    twin[path[order][1:][same]] = True
    within = np.arange(len(whole)) - first[path]
    return {
        "text": text[first],
        "start": place[first],
        "length": length,
        "kmer": least[first],
        "path": np.add.reduceat(mix(whole + within.astype(U64)), first),
        "twin": twin,
    }


def repeated_passages(rows: DataFrame, row_id: str, text: str, window: int = 35, k: int = 12) -> DataFrame:
    """Remove every word that lies in a repeated window: `row_id`, n_words, n_removed, text.

    A window counts as repeated if its words also start anywhere else, in the
    same text or another; this is judged on the input.  The words that stay
    keep the white space before them.  NULL and empty texts have no words;
    texts shorter than a window stay as they are.  Rows with equal `row_id` must
    have equal texts, such as repeated rows; a struct with a hash of the text
    makes sure of it.  Columns other than these two are not read.
    """
    slim = rows.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
    kind = dict(slim.dtypes)["row_id"]

    def read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, words in text_slices(batch["text"]):
                found = paths_of(words, window, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row_id"].take(pa.array(first + found["text"])),
                        pa.array(found["start"], pa.int32()),
                        pa.array(found["length"], pa.int32()),
                        pa.array(signed(found["kmer"])),
                        pa.array(signed(found["path"])),
                        pa.array(found["twin"]),
                    ],
                    ["row_id", "start", "length", "kmer", "path", "twin"],
                )

    paths = stored(
        slim.mapInArrow(read_paths, f"row_id {kind}, start int, length int, kmer long, path long, twin boolean"), "paths"
    )
    shared = (
        paths.groupBy("kmer")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("twin").alias("twin"),
            ((F.min("path") != F.max("path")) | (F.min("length") != F.max("length"))).alias("mixed"),
        )
        .where("n > 1 or twin")
        .select("kmer", (F.col("mixed") | F.col("twin")).alias("open"))
    )
    repeated = stored(paths.drop("twin").join(shared, "kmer"), "repeated_paths")
    masks = open_masks(slim, repeated.where("open").drop("open"), window, kind)
    whole = F.expr("shiftleft(1L, length) - 1")
    spans = (
        repeated.where("not open").select("row_id", "start", whole.alias("mask"))
        .unionByName(repeated.where("open").join(masks, ["kmer", "path", "length"]).select("row_id", "start", "mask"))
        .where("mask != 0")
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("start", "mask")).alias("spans"))
    )
    return cut_spans(slim.join(spans, "row_id", "left"), window, kind).withColumnRenamed("row_id", row_id)


def open_masks(texts: DataFrame, paths: DataFrame, window: int, kind: str) -> DataFrame:
    """For each kind of path, a bit mask of its windows that occur elsewhere."""
    kinds = stored(
        paths.groupBy("kmer", "path", "length").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_id", "start")).alias("at")),
        "path_kinds",
    )
    wanted = kinds.groupBy(F.col("at.row_id").alias("row_id")).agg(
        F.collect_list(F.struct(F.col("at.start").alias("start"), "kmer", "path", "length", "n")).alias("paths")
    )

    def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["paths"]
            for first, last, words in text_slices(batch["text"]):
                whole, offsets = words.windows(words.hashes(), window)
                part = lists[first:last]
                row = np.repeat(np.arange(last - first), part.value_lengths().to_numpy(zero_copy_only=False))
                fields = dict(zip(("start", "kmer", "path", "length", "n"), part.flatten().flatten()))
                length = fields["length"].to_numpy()
                path = np.repeat(np.arange(len(row)), length)
                place = np.arange(len(path)) - (np.cumsum(length) - length)[path]
                at = (offsets[row] + fields["start"].to_numpy())[path] + place
                again = pa.array(path)
                yield pa.RecordBatch.from_arrays(
                    [fields[x].take(again) for x in ("kmer", "path", "length", "n")]
                    + [pa.array(place, pa.int32()), pa.array(signed(whole[at]))],
                    ["kmer", "path", "length", "n", "place", "words"],
                )

    windows = stored(
        texts.join(wanted, "row_id")
        .select("text", "paths")
        .mapInArrow(read_windows, "kmer long, path long, length int, n long, place int, words long"),
        "path_windows",
    )
    again = windows.groupBy("words").agg(F.sum("n").alias("times")).where("times > 1").select("words")
    bit = F.expr("shiftleft(1L, place)")
    return windows.join(again, "words").groupBy("kmer", "path", "length").agg(F.bit_or(bit).alias("mask"))


def cut_spans(texts: DataFrame, window: int, kind: str) -> DataFrame:
    """Cut the words that the windows in `spans` cover out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in text_slices(batch["text"]):
                spans = batch["spans"][first:last]
                lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                start, mask = (x.to_numpy() for x in spans.flatten().flatten())
                # +1 where a covered stretch begins, -1 after its end; a running sum tells covered words.
                edge = np.zeros(len(words.starts) + window + MOST_PATH + 1, dtype=np.int64)
                begin = words.bounds[:-1][np.repeat(np.arange(last - first), lengths)] + start
                for place in range(MOST_PATH):
                    at = begin[(mask >> place) & 1 == 1] + place
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                covered = np.cumsum(edge)[: len(words.starts)] > 0
                n_words = np.diff(words.bounds)
                removed = np.concatenate([[0], np.cumsum(covered)])
                removed = removed[words.bounds[1:]] - removed[words.bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch["row_id"][first:last], pa.array(n_words), pa.array(removed), without(words, covered)],
                    ["row_id", "n_words", "n_removed", "text"],
                )

    return texts.select("row_id", "text", "spans").mapInArrow(
        cut, f"row_id {kind}, n_words long, n_removed long, text string"
    )


def without(words, covered: np.ndarray) -> pa.Array:
    """The texts without their covered words and the white space before those."""
    keep = np.ones(len(words.data) + 1, dtype=np.int8)
    gone = np.flatnonzero(covered)
    if len(gone):
        before = np.concatenate([[0], words.ends[:-1]])
        text_start = words.text_bounds[np.searchsorted(words.bounds, gone, side="right") - 1]
        step = np.zeros(len(words.data) + 1, dtype=np.int32)
        np.add.at(step, np.maximum(before[gone], text_start), 1)
        np.add.at(step, words.ends[gone], -1)
        keep = np.cumsum(step) == 0
    keep = keep[:-1].astype(bool)
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.text_bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(words.data[keep].tobytes())])


def cut_documents(spark, sf_dir: str) -> DataFrame:
    """Words removed from all documents, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text")
    kept = repeated_passages(rows, "row", "text")
    one_space = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))
