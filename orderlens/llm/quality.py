"""Classify text quality by co-training two views of a document.

One classifier sees the content: the words and how they repeat.  The other sees
the page's metadata: source, language, length and layout.  Both start from the
labelled documents.  In each round either one labels the unlabelled documents
it is surest of, and the other learns from them too.  At the end both scores
are calibrated on labelled documents that no classifier was fitted to, and
combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.word_arrays import Words, mix, text_slices

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*!|+=~^<>@_\\/{}[]", dtype=np.uint8))
BINS = 12
NAMES = 32  # hash buckets of sources, and of languages


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i+1]]."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])


def distinct_share(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    new = np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])])[: len(hashes)]
    return np.where(counts, totals(new, bounds) / np.maximum(counts, 1), 1)


def content_view(words: Words) -> np.ndarray:
    """What the words of each text are like: one row per text."""
    n = np.maximum(np.diff(words.bounds), 1)
    upper = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    lower = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    uppers, lowers = upper[words.ends] - upper[words.starts], lower[words.ends] - lower[words.starts]
    hashes = words.hashes(lower=True)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    lengths = words.ends - words.starts
    runs, run_bounds = words.windows(hashes, 5)
    shares = [
        SYMBOLS[words.data[words.ends - 1]],
        SYMBOLS[words.data[words.starts]],
        (uppers > 1) & (lowers == 0),
        again,
        (uppers + lowers) == 0,
        lengths > 20,
        lengths < 4,
    ]
    columns = [totals(x, words.bounds) / n for x in (*shares, lengths)]
    return np.stack([*columns, distinct_share(hashes, words.bounds), distinct_share(runs, run_bounds)], axis=1)


def layout_view(words: Words) -> np.ndarray:
    """Length, lines and kinds of characters of each text: one row per text."""
    size = np.diff(words.text_bounds)
    n = np.maximum(size, 1)
    data = words.data
    kinds = [SYMBOLS[data], (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data == 32, data == 10]
    lines = totals(data == 10, words.text_bounds) + 1
    return np.stack([*(totals(x, words.text_bounds) / n for x in kinds), np.log1p(size), size / lines], axis=1)


def name_buckets(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A bucket from 0 for each name; NULL is a name of its own."""
    names = column.to_pylist()
    bucket = {x: 0 if x is None else 1 + int(mix(np.array([hash_text(x)], dtype=np.uint64))[0] % np.uint64(NAMES - 1)) for x in set(names)}
    return np.array([bucket[x] for x in names], dtype=np.int64)


def hash_text(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def views_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with their content view, layout view and name buckets."""
    names = np.stack([name_buckets(batch["source"]), name_buckets(batch["lang"])], axis=1)
    for first, last, words in text_slices(batch["text"]):
        yield first, last, content_view(words), layout_view(words), names[first:last]


def matrix_of(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = lists.combine_chunks().flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


@dataclass
class ViewClassifier:
    """Logistic regression over binned features and named groups."""

    edges: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scale: tuple[float, float] = (1.0, 0.0)

    def encode(self, numbers: np.ndarray, names: np.ndarray | None) -> np.ndarray:
        """Column numbers of each row's ones: the intercept, a bin for each feature, a bucket for each name."""
        ones = [np.zeros(len(numbers), dtype=np.int64)]
        offset = 1
        for i, edges in enumerate(self.edges):
            ones.append(offset + np.searchsorted(edges, numbers[:, i], side="right"))
            offset += len(edges) + 1
        for i in range(names.shape[1] if names is not None else 0):
            ones.append(offset + names[:, i])
            offset += NAMES
        self.width = offset
        return np.stack(ones, axis=1)

    def fit(self, numbers: np.ndarray, names: np.ndarray | None, good: np.ndarray, penalty: float = 3.0) -> None:
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in numbers.T]
        ones = self.encode(numbers, names)
        matrix = np.zeros((len(numbers), self.width))
        np.put_along_axis(matrix, ones, 1, axis=1)
        self.weights, ridge = np.zeros(self.width), np.eye(self.width) * penalty
        ridge[0, 0] = 1e-3
        for _ in range(12):  # Newton steps
            p = sigmoid(matrix @ self.weights)
            slope = matrix.T @ (p - good) + ridge @ self.weights
            curve = (matrix * (p * (1 - p))[:, None]).T @ matrix + ridge
            self.weights = self.weights - np.linalg.solve(curve, slope)

    def calibrate(self, numbers: np.ndarray, names: np.ndarray | None, good: np.ndarray) -> None:
        """Scale the log-odds so that they fit texts that the classifier hasn't seen."""
        self.scale = (1.0, 0.0)
        factor, shift = fit_odds([self.log_odds(numbers, names)], good, [1.0, 0.0])
        self.scale = (max(factor, 0.0), shift)

    def log_odds(self, numbers: np.ndarray, names: np.ndarray | None) -> np.ndarray:
        return self.weights[self.encode(numbers, names)].sum(axis=1) * self.scale[0] + self.scale[1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_odds(odds: list[np.ndarray], good: np.ndarray, start: list[float]) -> list[float]:
    """Factors of the log-odds and a shift that fit `good`, held near `start`."""
    matrix, at = np.stack([*odds, np.ones(len(good))], axis=1), np.array(start)
    for _ in range(20):  # Newton steps
        p = sigmoid(matrix @ at)
        curve = (matrix * (p * (1 - p))[:, None]).T @ matrix + np.eye(len(at))
        at = at - np.linalg.solve(curve, matrix.T @ (p - good) + at - start)
    return at.tolist()


class QualityModel:
    """Two co-trained classifiers, from the views of texts.  `good` is 1, 0 or, for unlabelled rows, -1."""

    def __init__(self, rows: pa.Table, rounds: int = 4, sure: float = 0.95, each: float = 0.1):
        content, layout, names = (matrix_of(rows[view]) for view in ("content", "layout", "names"))
        good = rows["good"].to_numpy()
        labelled = np.flatnonzero(good >= 0)
        self.content, self.metadata, self.only = ViewClassifier(), ViewClassifier(), 1.0
        self.known = len(np.unique(good[labelled])) == 2
        if not self.known:  # nothing to tell apart: every text is as good as the labels say
            self.only = float(good[labelled].max(initial=1 - len(labelled[:1])))
            return
        shuffled = np.random.default_rng(1).permutation(labelled)
        held, fitted = shuffled[::4], np.delete(shuffled, np.s_[::4])
        views = [(self.content, content, None), (self.metadata, layout, names)]
        guesses = [np.where(np.isin(np.arange(len(good)), fitted), good, -1) for _ in views]
        for _ in range(rounds):
            for model, numbers, groups in views:
                own = guesses[0 if model is self.content else 1]
                at = own >= 0
                model.fit(numbers[at], None if groups is None else groups[at], own[at])
            for i, (model, numbers, groups) in enumerate(views):
                other = guesses[1 - i]
                free = np.flatnonzero((good < 0) & (other < 0))
                p = sigmoid(model.log_odds(numbers[free], None if groups is None else groups[free]))
                for label, confidence in ((1, p), (0, 1 - p)):
                    best = np.argsort(-confidence, kind="stable")[: int(each * len(free) * (p.mean() if label else 1 - p.mean()))]
                    other[free[best[confidence[best] >= sure]]] = label
        for model, numbers, groups in views:
            model.calibrate(numbers[held], None if groups is None else groups[held], good[held])
        odds = [m.log_odds(numbers[held], None if g is None else g[held]) for m, numbers, g in views]
        self.weights = fit_odds(odds, good[held], [0.7, 0.3, 0.0])

    def scores(self, content: np.ndarray, layout: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by content, by metadata and by both."""
        if not self.known:
            return (np.full(len(content), self.only),) * 3
        a, b = self.content.log_odds(content, None), self.metadata.log_odds(layout, names)
        return sigmoid(a), sigmoid(b), sigmoid(a * self.weights[0] + b * self.weights[1] + self.weights[2])


def learn_quality(
    rows: DataFrame, labels: DataFrame, row_id: str, most_labelled: int = 12_000, most_unlabelled: int = 12_000
) -> QualityModel:
    """Fit the two views on a random sample of `rows` (text, source, lang).

    `labels` has `row_id` and `quality` (1 good, 0 poor) for some of the rows.
    The sample holds about `most_labelled` of these and `most_unlabelled` others,
    each drawn by itself, so a few labels count in a corpus of any size.  Only
    the texts' features reach the Spark driver.
    """
    known = labels.where("quality in (0, 1)").select(row_id, F.col("quality").cast("int").alias("good"))
    texts = rows.where("text is not null").select(row_id, "text", "source", "lang").withColumn("key", F.xxhash64(row_id, "text"))
    keys = texts.select(row_id, "key").join(known, row_id, "left").select("key", F.coalesce("good", F.lit(-1)).alias("good"))
    has_label = F.col("good") >= 0
    counts = {r[0]: r[1] for r in keys.groupBy(has_label).count().collect()}
    labelled, others = (int(min(most / counts.get(x, 1), 1) * (1 << 30)) for x, most in ((True, most_labelled), (False, most_unlabelled)))
    chosen = keys.where(F.pmod("key", F.lit(1 << 30)) < F.when(has_label, labelled).otherwise(others)).distinct()
    sample = texts.join(F.broadcast(chosen), "key").select("key", "good", "text", "source", "lang")

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *found in views_of(batch):
                lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in found]
                own = [batch[name][first:last] for name in ("key", "good")]
                yield pa.RecordBatch.from_arrays([*own, *lists], ["key", "good", "content", "layout", "names"])

    kinds = "key long, good int, content array<double>, layout array<double>, names array<long>"
    return QualityModel(sample.mapInArrow(views, kinds).toArrow().sort_by([("key", "ascending"), ("good", "ascending")]))


def score_quality(rows: DataFrame, row_id: str, model: QualityModel) -> DataFrame:
    """Quality of every whole text, from 0 to 1: `row_id`, content_score, metadata_score, score.

    `rows` has text, source and lang; each may be NULL.  NULL and empty texts are
    scored as texts without words.  Repeated rows stay; other columns are not read.
    """
    slim = rows.select(F.col(row_id).alias("row_id"), "text", "source", "lang")
    kind = dict(slim.dtypes)["row_id"]
    names = ["row_id", "content_score", "metadata_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *views in views_of(batch):
                yield pa.RecordBatch.from_arrays([batch["row_id"][first:last], *map(pa.array, model.scores(*views))], names)

    return slim.mapInArrow(score, f"row_id {kind}, content_score double, metadata_score double, score double").withColumnRenamed(
        "row_id", row_id
    )


def grade_documents(spark, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_quality(documents, "doc_id", learn_quality(documents, labels, "doc_id"))
    return scored.withColumns({"held_out": held_out, "keep": F.col("score") >= threshold})
