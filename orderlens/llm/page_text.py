"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM in numpy reads each
block's hashed tag path and hashed words and decides, with the whole page as
context, whether the block belongs to the article.  It is trained on the made-up
pages of `page_samples` when a job starts, which takes some seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.page_blocks import BUCKETS, Block, PathTable, read_blocks
from orderlens.llm.page_samples import MARK, sample_page
from orderlens.llm.word_arrays import text_slices

WORD_BUCKETS, SHAPE, HIDDEN = 128, 6, 16
MOST_PATHS = 50_000  # kept by a task at a time


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def block_vectors(blocks: list[Block], texts: list[str]) -> np.ndarray:
    """Share of each word bucket, then length, links and punctuation of every block."""
    out = np.zeros((len(blocks), WORD_BUCKETS + SHAPE), dtype=np.float32)
    for first, last, words in text_slices(pa.array(texts, pa.string())):
        counts = np.diff(words.bounds)
        row = np.repeat(np.arange(first, last), counts)
        bucket = (row - first) * WORD_BUCKETS + (words.hashes(lower=True) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        seen = np.bincount(bucket, minlength=(last - first) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
        out[first:last, :WORD_BUCKETS] = seen / np.maximum(counts, 1)[:, None]
    length = np.array([len(t) for t in texts])
    linked = np.array([b.linked for b in blocks])
    shape = out[:, WORD_BUCKETS:]
    shape[:, 0] = 1
    shape[:, 1] = np.log1p(length) / 6
    shape[:, 2] = np.minimum(linked / np.maximum(length, 1), 1)
    shape[:, 3] = [t[-1:] in ".!?…" for t in texts]
    shape[:, 4] = length > 80
    shape[:, 5] = length > 300
    return out


def path_vectors(paths: PathTable, numbers: np.ndarray) -> np.ndarray:
    """Names on each path; those near the text count more."""
    out = np.zeros((len(numbers), BUCKETS), dtype=np.float32)
    for row, number in enumerate(numbers):
        length, places = paths.names[number]
        out[row, list(places)] = 0.9 ** (length - 1 - np.array(list(places.values()), dtype=float))
    return out


class Direction:
    """One LSTM layer over sequences that begin at step 0."""

    def __init__(self, rng: np.random.Generator, inputs: int):
        self.inputs = np.zeros((inputs, 4 * HIDDEN), dtype=np.float32)  # names never seen in training add nothing
        self.inputs[-SHAPE:] = rng.normal(0, 0.2, (SHAPE, 4 * HIDDEN))
        self.inputs[-SHAPE, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        self.states = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def run(self, driven: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Hidden states for `driven` (steps, sequences, gates), and what `learn` needs."""
        state = cell = np.zeros((driven.shape[1], HIDDEN), dtype=np.float32)
        states, trace = np.empty((*driven.shape[:2], HIDDEN), dtype=np.float32), []
        for step, drive in enumerate(driven):
            gates = drive + state @ self.states
            enter, keep, leave = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = (state, cell), keep * cell + enter * new
            shown = np.tanh(cell)
            state = states[step] = leave * shown
            trace.append((*before, enter, keep, leave, new, shown))
        return states, trace

    def learn(self, trace: list[tuple[np.ndarray, ...]], slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the gates' drive and of the state weights, from those of the hidden states."""
        drives, weights = np.empty((*slopes.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(self.states)
        d_state = d_cell = np.zeros(slopes.shape[1:], dtype=np.float32)
        for step in range(len(trace) - 1, -1, -1):
            state, cell, enter, keep, leave, new, shown = trace[step]
            d_state = d_state + slopes[step]
            d_cell = d_cell + d_state * leave * (1 - shown**2)
            drives[step] = np.concatenate(
                [
                    d_cell * new * enter * (1 - enter),
                    d_cell * cell * keep * (1 - keep),
                    d_state * shown * leave * (1 - leave),
                    d_cell * enter * (1 - new**2),
                ],
                axis=1,
            )
            weights += state.T @ drives[step]
            d_state, d_cell = drives[step] @ self.states.T, d_cell * keep
        return drives, weights


def padded(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, back: bool) -> np.ndarray:
    """Sequences of rows side by side (steps, sequences, columns), `back` to front if wanted."""
    out = np.zeros((lengths.max(), len(lengths), values.shape[1]), dtype=values.dtype)
    steps, which = places(lengths)
    out[steps, which] = values[(starts + lengths - 1)[which] - steps if back else starts[which] + steps]
    return out


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    which = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(which)) - (np.cumsum(lengths) - lengths)[which], which


class BlockLabeller:
    """Bidirectional LSTM that tells which blocks of a page are its main text."""

    def __init__(self, pages: int = 1500, epochs: int = 6, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.layers = [Direction(rng, BUCKETS + WORD_BUCKETS + SHAPE) for _ in range(2)]
        self.out = rng.normal(0, 0.3, (2 * HIDDEN + 1, 1)).astype(np.float32)
        paths, made = PathTable(), Random(seed)
        samples = []
        for _ in range(pages):
            blocks = read_blocks(sample_page(made), paths)
            texts = [b.text.replace(MARK, "") for b in blocks]
            vectors = np.concatenate([path_vectors(paths, np.array([b.path for b in blocks])), block_vectors(blocks, texts)], axis=1)
            samples.append((vectors, np.array([MARK in b.text for b in blocks], dtype=np.float32)))
        samples.sort(key=lambda s: len(s[1]))
        batches = [samples[i : i + 50] for i in range(0, pages, 50)]
        weights = [self.out, *(w for layer in self.layers for w in (layer.inputs, layer.states))]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        steps, step = epochs * len(batches), 0
        for _ in range(epochs):
            for number in rng.permutation(len(batches)):
                step += 1
                for w, slope, mean, square in zip(weights, self.slopes(batches[number]), means, squares):  # Adam
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    w -= 0.02 * (1.02 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def slopes(self, batch: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        lengths = np.array([len(labels) for _, labels in batch])
        vectors, labels = (np.concatenate(x) for x in zip(*batch))
        starts = np.cumsum(lengths) - lengths
        steps, which = places(lengths)
        at = [(steps, which), (lengths[which] - 1 - steps, which)]
        runs = [layer.run(padded(vectors @ layer.inputs, starts, lengths, back)) for layer, back in zip(self.layers, (False, True))]
        hidden = np.concatenate([runs[0][0][at[0]], runs[1][0][at[1]], np.ones((len(labels), 1), dtype=np.float32)], axis=1)
        error = (sigmoid(hidden @ self.out) - labels[:, None]) / len(labels)
        found = [hidden.T @ error]
        for side, layer in enumerate(self.layers):
            slopes = np.zeros_like(runs[side][0])
            slopes[at[side]] = error @ self.out[side * HIDDEN : (side + 1) * HIDDEN].T
            drives, states = layer.learn(runs[side][1], slopes)
            found += [vectors.T @ drives[at[side]], states]
        return found

    def main_blocks(self, pages: list[list[Block]], paths: PathTable) -> np.ndarray:
        """For the blocks of all pages in a row, whether each belongs to its page's main text."""
        lengths = np.array([len(blocks) for blocks in pages], dtype=np.int64)
        blocks = [b for page in pages for b in page]
        if not blocks:
            return np.zeros(0, dtype=bool)
        used, which = np.unique([b.path for b in blocks], return_inverse=True)
        names, vectors = path_vectors(paths, used), block_vectors(blocks, [b.text for b in blocks])
        driven = [(names @ x.inputs[:BUCKETS])[which] + vectors @ x.inputs[BUCKETS:] for x in self.layers]
        starts, odds = np.cumsum(lengths) - lengths, np.zeros(len(blocks), dtype=np.float32)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        for some in np.split(order, np.flatnonzero(np.diff(np.log2(lengths[order]).astype(int))) + 1):  # pages of similar length
            steps, page = places(lengths[some])
            row = starts[some][page] + steps
            forth = self.layers[0].run(padded(driven[0], starts[some], lengths[some], False))[0][steps, page]
            back = self.layers[1].run(padded(driven[1], starts[some], lengths[some], True))[0][lengths[some][page] - 1 - steps, page]
            odds[row] = (forth @ self.out[:HIDDEN] + back @ self.out[HIDDEN:-1] + self.out[-1])[:, 0]
        return odds > 0


def extract_main_text(rows: DataFrame, row_id: str, page: str, labeller: BlockLabeller | None = None) -> DataFrame:
    """Main text of every whole page: `row_id`, text.

    White space inside a block is one space, blocks are joined by an empty line.
    NULL and empty pages, and pages without an article, give an empty text.
    Repeated rows stay.  Columns other than these two are not read.
    """
    model = labeller or BlockLabeller()
    slim = rows.select(F.col(row_id).alias("row_id"), F.coalesce(page, F.lit("")).alias("page"))
    kind = dict(slim.dtypes)["row_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = PathTable()
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["page"]).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):  # about 2 MB of pages at a time, or one longer page
                reached = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, reached + 2_000_000, side="right")))
                if len(paths.names) > MOST_PATHS:
                    paths = PathTable()
                pages = [read_blocks(x, paths) for x in batch["page"][first:last].to_pylist()]
                main = iter(model.main_blocks(pages, paths).tolist())
                texts = ["\n\n".join([b.text for b in blocks if next(main)]) for blocks in pages]
                yield pa.RecordBatch.from_arrays([batch["row_id"][first:last], pa.array(texts, pa.string())], ["row_id", "text"])
                first = last

    return slim.mapInArrow(extract, f"row_id {kind}, text string").withColumnRenamed("row_id", row_id)


def extract_pages(spark, sf_dir: str) -> DataFrame:
    """Main text of all pages, with its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page", "html")
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
