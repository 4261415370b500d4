"""Align the tokens that two tokenizers make of the same texts.

Tokens are matched by their place in the text's bytes.  The ends of both
tokenizers' tokens are merged (`merge_path`), which gives every pair of
overlapping tokens; where both end at the same byte, a group of tokens closes.

How often two token ids overlap is counted over all texts.  Each slice of texts
lists its different links (two ids, and which of the tokens end there) with their
numbers, and holds its tokens as places in that list.  Spark adds the numbers up
and sends each slice the totals of its own list, so no task needs all of them and
a very frequent pair is a few rows a slice.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.merge_path import overlaps
from orderlens.llm.pieces import SPACE_MARK, spread
from orderlens.llm.stored import stored

SLICE_BYTES = 2_000_000

# How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters that are letters, digits or neither in every version of Unicode.
SETTLED = re.compile("[\t\n\r -~¡-ſ‐-‧]*")


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.counts = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return self.data[spread(self.starts[ids], self.counts[ids])].tobytes()


class ByteLevelEncoder:
    """Byte-level BPE from the JSON file of the tokenizers library.

    Texts of settled characters go through tiktoken with the same merges, which
    is several times faster; others through the tokenizers library itself, as the
    two may know different versions of Unicode.
    """

    def __init__(self, file_text: str):
        self.library = Tokenizer.from_str(file_text)
        self.library.encode_special_tokens = True
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # Bytes that are no visible character are written as characters from 256 on.
        names = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["id"] for t in json.loads(file_text)["added_tokens"]}
        size = self.library.get_vocab_size()
        tokens = [self.library.id_to_token(i) for i in range(size)]
        tokens = [b"" if i in special else bytes(map(names.__getitem__, t)) for i, t in enumerate(tokens)]
        self.bytes = TokenBytes(tokens)
        ranks = {t: i for i, t in enumerate(tokens) if t}
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if SETTLED.fullmatch(text):
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


class PieceEncoder:
    """SentencePiece model, which puts the space before a text itself."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = TokenBytes(
            [bytes([int(n[3:5], 16)]) if self.library.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]
        )

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text[1:])


@lru_cache(maxsize=1)
def encoders(byte_level: str, piece_model: bytes) -> tuple[ByteLevelEncoder, PieceEncoder]:
    return ByteLevelEncoder(byte_level), PieceEncoder(piece_model)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in one array, and where each list begins and ends in it."""
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter((i for x in lists for i in x), dtype=np.int64, count=bounds[-1]), bounds


def encode_slice(texts: list[str], both) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and bounds of both tokenizers; texts that either does not give back have none."""
    wanted = [(" " + t).encode() if t else b"" for t in texts]
    lists = [[e.encode(" " + t) if t else [] for t in texts] for e in both]
    for encoder, ids in zip(both, lists):
        joined, bounds = flat(ids)
        ends = np.concatenate([[0], np.cumsum(encoder.bytes.counts[joined])])[bounds]
        data = encoder.bytes.join(joined)
        for i, want in enumerate(wanted):
            if data[ends[i] : ends[i + 1]] != want:
                for other in lists:
                    other[i] = []
    ids, bounds = zip(*map(flat, lists))
    return list(ids), list(bounds)


def one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def align_slices(rows: DataFrame, byte_level: str, piece_model: bytes, kind: str) -> DataFrame:
    """Slices of aligned texts: their different links, and all links as compressed
    places among these.  `ends` tells which token ends with a link: 1 the first
    tokenizer's, 2 the second's, 3 both."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = encoders(byte_level, piece_model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            reached = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                before = reached[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(reached, before + SLICE_BYTES, side="right")))
                (a_ids, b_ids), (a_bounds, b_bounds) = encode_slice(batch["text"][first:last].to_pylist(), both)
                i, j = overlaps(np.cumsum(both[0].bytes.counts[a_ids]), np.cumsum(both[1].bytes.counts[b_ids]))
                ends = 1 * (np.diff(i, append=len(a_ids)) > 0) + 2 * (np.diff(j, append=len(b_ids)) > 0)
                places, links = pd.factorize(a_ids[i] << 34 | b_ids[j] << 2 | ends)
                columns = {
                    "slice": pa.array([number]),
                    "row_ids": one_list(batch["row_id"][first:last]),
                    "bounds": one_list(pa.array(np.searchsorted(i, a_bounds))),
                    "places": pa.array([zstandard.compress(places.astype(np.min_scalar_type(len(links))).tobytes())]),
                    "links": one_list(pa.array(links.astype(np.int64))),
                    "times": one_list(pa.array(np.bincount(places, minlength=len(links)))),
                }
                yield pa.RecordBatch.from_pydict(columns)
                number += 1
                first = last

    columns = f"slice long, row_ids array<{kind}>, bounds array<long>, places binary, links array<long>, times array<long>"
    return rows.mapInArrow(align, columns)


def group_texts(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Groups written as `a1,a2|b1;a3|b2,b3`.  `a_last` and `b_last` mark the last tokens of the groups."""
    a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
    # A group's tokens of `a` stand after all of `b` in earlier groups, those of `b` after its own of `a`.
    a_place = np.arange(len(a)) + np.concatenate([[0], b_until])[np.cumsum(a_last) - a_last]
    b_place = np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]
    size = int(max(a.max(initial=0), b.max(initial=0))) + 1
    written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], dtype=object)
    parts = np.empty(len(a) + len(b), dtype=object)
    parts[a_place] = written[a + size * a_last]
    parts[b_place] = written[b + 2 * size * b_last]
    return ["".join(parts[s:e])[:-1] for s, e in zip(bounds[:-1], bounds[1:])]


def finish_slice(bounds: np.ndarray, places: bytes, links: np.ndarray, totals: pa.Table) -> dict:
    """One row per text of a slice; `totals` has the numbers of its links' id pairs in all texts."""
    places = np.frombuffer(zstandard.decompress(places), dtype=np.min_scalar_type(len(links)))
    total, best = np.zeros(len(links), dtype=np.int64), np.zeros(len(links), dtype=np.int64)
    total[totals["place"].to_numpy()] = totals["total"].to_numpy()
    best[totals["place"].to_numpy()] = totals["best"].to_numpy()

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values[places])])[bounds]

    ends = (links & 3)[places]
    together = ends == 3
    a, b = ((links >> shift)[places][(ends & bit) > 0] for shift, bit in ((34, 1), (2, 2)))
    b &= 2**32 - 1
    a_last, b_last = (together[(ends & bit) > 0].astype(np.int64) for bit in (1, 2))
    a_bounds, b_bounds = running(links & 1), running(links >> 1 & 1)
    return {
        "n_a": np.diff(a_bounds),
        "n_b": np.diff(b_bounds),
        "n_groups": np.diff(running(links & 3 == 3)),
        "n_links": np.diff(bounds),
        "n_best": np.diff(running(best)),
        "count_sum": np.diff(running(total)),
        "groups": group_texts(a, b, a_last, b_last, a_bounds + b_bounds),
    }


COLUMNS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(rows: DataFrame, row_id: str, text: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align byte-level BPE tokens (A) with SentencePiece tokens (B) of every whole text.

    Both encode the text with a space before it and without special tokens.
    Returns `row_id`, n_a, n_b, n_groups, n_links (overlapping pairs), n_best (links
    whose id pair is the most frequent of its B id in all texts, ties included),
    count_sum (over the links, how often their id pair is linked in all texts) and
    groups, the ids of each group as `a1,a2|b1;a3|b2,b3`.  NULL and empty texts, and
    those that either tokenizer does not give back byte for byte, have no tokens.
    Every input row gives one row; other columns are not read.  The files are read
    on the Spark driver.
    """
    slim = rows.select(F.col(row_id).alias("row_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(slim.dtypes)["row_id"]
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        slices = stored(align_slices(slim, a.read(), b.read(), kind), "aligned_slices")
    listed = slices.select(F.col("slice").alias("owner"), F.posexplode(F.arrays_zip("links", "times")).alias("place", "link"))
    listed = listed.select("owner", "place", F.shiftright("link.links", 2).alias("pair"), F.col("link.times").alias("times"))
    totals = stored(listed.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.expr("pair & 4294967295")), "pair_totals")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
    wanted = listed.join(known, "pair").select("owner", "place", "total", "best")

    def finish(texts: pa.Table, totals: pa.Table) -> pa.Table:
        bounds, links = (texts[c].combine_chunks().flatten().to_numpy() for c in ("bounds", "links"))
        found = finish_slice(bounds, texts["places"][0].as_py(), links, totals)
        return pa.table({"row_id": texts["row_ids"].combine_chunks().flatten(), **found})

    grouped = slices.drop("times").groupBy("slice").cogroup(wanted.groupBy("owner"))
    return grouped.applyInArrow(finish, f"row_id {kind}, {COLUMNS}").withColumnRenamed("row_id", row_id)


def align_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of all documents, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text",
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
