"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The distinct words of a slice of texts lie in one flat array of symbols.  Each
round finds the best pair of every word at once (a segmented minimum over the
pair ranks), merges it where it stands leftmost, and compacts the array; words
without a pair left are finished.  The results equal those of the
sentencepiece library, which only reads the vocabulary file here.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_PAIR = np.iinfo(np.int32).max
SPACE_MARK = "▁"


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices starts[0], starts[0]+1, ... for every segment, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class PieceModel:
    """Vocabulary and merge table of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if library.normalize(" Ａ  b ") != SPACE_MARK * 2 + "Ａ" + SPACE_MARK * 2 + "b" + SPACE_MARK:
            raise ValueError(f"{model_file} normalises texts; only models that keep them as they are can be used")
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        plain = [
            not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)) for i in range(size)
        ]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        raw = []
        for i, name in enumerate(names):
            if library.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                raw.append(bytes([int(name[3:5], 16)]))
            elif library.is_control(i):
                raw.append(b"")
            else:
                raw.append((" ⁇ " if library.is_unknown(i) else name.replace(SPACE_MARK, " ")).encode())
        self.raw_counts = np.array([len(x) for x in raw], dtype=np.int64)
        self.raw_starts = np.cumsum(self.raw_counts) - self.raw_counts
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.marked = np.array([ok and name.startswith(SPACE_MARK) for ok, name in zip(plain, names)])
        symbols = {name: i for i, name in enumerate(names) if plain[i]}
        # Characters that occur in pieces only get numbers beyond the vocabulary.
        for letter in sorted({c for name in symbols for c in name} - set(symbols)):
            symbols[letter] = len(symbols) + size
        self.size, self.span = size, max(symbols.values()) + 2
        self.letters = {name: i for name, i in symbols.items() if len(name) == 1}
        ranks = np.unique([-library.get_score(i) for i in range(size)], return_inverse=True)[1].astype(np.int32)
        pairs = [
            (symbols[name[:cut]] * self.span + symbols[name[cut:]], i)
            for name, i in symbols.items()
            for cut in range(1, len(name))
            if name[:cut] in symbols and name[cut:] in symbols
        ]
        keys, merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        self.keys, self.merged, self.ranks = np.ascontiguousarray(keys), merged.astype(np.int32), ranks[merged]
        # Pieces that can grow at once, before other pairs like the one that made them.
        self.eager = np.zeros(self.span, dtype=bool)
        for part in (keys // self.span, keys % self.span):
            inside = part < size
            self.eager[part[inside][self.ranks[inside] <= ranks[part[inside]]]] = True
        inner = any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in symbols)
        lines = any("\n" in name for name in symbols if len(name) > 1)
        # No piece reaches across these cuts, so words can be encoded apart.
        self.words = re.compile(r"(?s).+" if inner or lines else r" *[^ \n]+|\n| +")

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) * self.span + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NO_PAIR), np.where(known, self.merged[at], 0)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each."""
        unknown = self.span - 1
        text = "".join(words).replace(" ", SPACE_MARK)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        distinct, which = np.unique(codes, return_inverse=True)
        symbols = np.array([self.letters.get(chr(c), unknown) for c in distinct], dtype=np.int32)[which]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(codes))  # of each symbol's first character
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranks, merged = np.full(len(codes), NO_PAIR, dtype=np.int32), np.zeros(len(codes), dtype=np.int32)
        if len(codes) > 1:
            ranks[:-1], merged[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            ranks[:-1][word[:-1] != word[1:]] = NO_PAIR
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            counts = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(ranks, first)
            ended = np.repeat(best == NO_PAIR, counts)
            if ended.any():
                done.append((place[ended], word[ended], symbols[ended]))
                stay = ~ended
                symbols, word, place, ranks, merged = (x[stay] for x in (symbols, word, place, ranks, merged))
                counts, best = counts[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, counts))
            new_word = np.concatenate([[True], word[at][1:] != word[at][:-1]])
            new_run = new_word | np.concatenate([[True], at[1:] != at[:-1] + 1])
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            apart = (np.arange(len(at)) - run_start) % 2 == 0
            at = at[new_word | apart & ~self.eager[merged[at]]]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # where the merged symbols stand after the compaction
            symbols, word, place, ranks, merged = (x[keep] for x in (symbols, word, place, ranks, merged))
            ranks[at] = NO_PAIR
            renew = np.concatenate([at, at[at > 0] - 1])
            renew = renew[renew < len(symbols) - 1]
            renew = renew[word[renew] == word[renew + 1]]
            ranks[renew], merged[renew] = self.pair_ranks(symbols[renew], symbols[renew + 1])
        place, word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, dtype=np.int64),) * 3
        order = np.argsort(place, kind="stable")
        return self.with_bytes(codes, place[order], word[order], symbols[order], len(words))

    def with_bytes(self, codes, place, word, symbols, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols.astype(np.int32), np.bincount(word, minlength=n_words)
        encoded = [chr(c).encode() for c in codes[place[odd]]]
        counts = np.ones(len(symbols), dtype=np.int64)
        counts[odd] = [len(x) for x in encoded]
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[spread((np.cumsum(counts) - counts)[odd], counts[odd])] = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        return ids, np.bincount(np.repeat(word, counts), minlength=n_words)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of the id sequences ids[bounds[i]:bounds[i+1]]."""
        counts = self.raw_counts[ids]
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        heads = bounds[:-1][filled]
        skip = np.zeros(len(ids), dtype=np.int64)
        skip[heads] = self.marked[ids[heads]]  # the space before the first word was added by the encoder
        data = self.raw[spread(self.raw_starts[ids] + skip, counts - skip)].tobytes()
        ends = np.concatenate([[0], np.cumsum(counts - skip)])[bounds]
        try:
            data.decode()
        except UnicodeDecodeError:  # byte ids that form no character
            return pa.array([data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())
        return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


class TextEncoder:
    """Encodes texts word by word and remembers the words it has seen."""

    def __init__(self, model: PieceModel, most_words: int = 300_000):
        self.model, self.most_words = model, most_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the bounds of each text in it."""
        words, bounds = [], [0]
        for text in texts:
            if text:
                words += self.model.words.findall(" " + text.replace(SPACE_MARK, " "))
            bounds.append(len(words))
        new = list(set(words).difference(self.known))
        if len(new) + len(self.known) > self.most_words:
            self.forget()
            new = list(set(words))
        if new:
            ids, counts = self.model.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        which = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[which]
        return self.ids[spread(starts[which], counts)], np.concatenate([[0], np.cumsum(counts)])[bounds]


def encode_texts(rows: DataFrame, row_id: str, text: str, model_file: str) -> DataFrame:
    """Encode and decode every whole text: `row_id`, ids array<int>, decoded string.

    No begin or end ids are added and nothing is sampled.  NULL and empty texts
    have no ids and decode to an empty text.  Repeated rows stay.  Columns
    other than `row_id` and `text` are not read.  `model_file` is read once, on
    the Spark driver; only the vocabulary travels to the executors.
    """
    model = PieceModel(model_file)
    slim = rows.select(F.col(row_id).alias("row_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(slim.dtypes)["row_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model)
        for batch in batches:
            first = 0
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            while first < len(batch):  # about 2 MB of text at a time, or one longer text
                reached = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, reached + 2_000_000, side="right")))
                ids, bounds = encoder.encode(batch["text"][first:last].to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch["row_id"][first:last], lists, encoder.model.decode(ids, bounds)], ["row_id", "ids", "decoded"]
                )
                first = last

    return slim.mapInArrow(encode, f"row_id {kind}, ids array<int>, decoded string").withColumnRenamed("row_id", row_id)


def default_model() -> str:
    """The 32k BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of all documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = encode_texts(documents, "doc_id", "text", model_file or default_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
