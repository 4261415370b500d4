"""Score texts for toxicity by misspelled lexicon terms in their context.

The lexicon is learned from labelled texts: words, and stems with any ending,
that occur in toxic texts and hardly in others.  `term_automaton` finds them,
also misspelled.  The words around a find then decide its weight: a term inside
a short quotation counts less than one that the writer uses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.term_automaton import DIGITS_AS_LETTERS, Term, TermAutomaton, letter_table, read_letters
from orderlens.llm.word_arrays import text_slices

STEMS = range(4, 8)  # letters of a stem
LEAST_TEXTS = 4  # toxic texts that a stem has to explain beyond the terms before it
EVIDENCE = 12.0  # least log-likelihood ratio of a term against a word that is as common in all texts
PRECISION = 0.75  # least toxic share of the texts with a term
QUOTE_PRIOR, QUOTE_TEXTS = 0.2, 5  # toxic share of quoted terms, as if seen in so many texts
WINDOW = 12  # words on either side of a term


def words_of(text: str, is_letter: np.ndarray) -> set[str]:
    """Distinct words of three letters or more, as the automaton reads them."""
    letters = read_letters([text], is_letter)
    lower = letters.codes.tobytes().decode("utf-32-le", "surrogatepass")
    ends = letters.starts + letters.lengths
    words = {lower[a:b] for a, b in zip(letters.starts.tolist(), ends.tolist()) if b - a > 2}
    return {word if word.isalpha() else word.translate(DIGITS_AS_LETTERS) for word in words}


def without_near_copies(texts: list[str]) -> list[int]:
    """One text of each group that shares the smallest hash of four words in a row."""
    kept: dict[int, int] = {}
    for first, last, words in text_slices(pa.array(texts, pa.string())):
        runs, offsets = words.windows(words.hashes(lower=True), 4)
        for i in range(first, last):
            own = runs[offsets[i - first] : offsets[i - first + 1]]
            kept.setdefault(int(own.min()) if len(own) else -1 - i, i)
    return sorted(kept.values())


def learn_terms(texts: list[str], toxic: list[bool]) -> list[Term]:
    """Words and stems that tell toxic texts from others.

    Near copies of a text share all their words, so they count once.  Terms are
    chosen one by one, each for the toxic texts that those before it leave;
    then come all others that no chosen stem covers, by their evidence.
    """
    is_letter, chosen = letter_table(), without_near_copies(texts)
    found = [words_of(texts[i], is_letter) for i in chosen if toxic[i]]
    with_stems = [words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n} for words in found]
    seen = Counter(x for features in with_stems for x in features)
    seen = Counter({x: n for x, n in seen.items() if n >= LEAST_TEXTS})
    heads, clean = {x[:3] for x in seen}, Counter()
    for i in (i for i in chosen if not toxic[i]):
        words = [w for w in words_of(texts[i], is_letter) if w[:3] in heads]
        clean.update({w for w in words if w in seen} | {s for w in words for n in STEMS if (s := w[:n] + "*") in seen})
    n_toxic, n_clean = len(found), len(chosen) - len(found)

    def evidence(x: str) -> float:
        a, b = seen[x], clean[x]
        expected = (a + b) * n_toxic / (n_toxic + n_clean)
        return a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0)

    strong = {x for x in seen if seen[x] >= PRECISION * (seen[x] + clean[x]) and evidence(x) >= EVIDENCE}
    terms, left = [], [features & strong for features in with_stems]
    gain = Counter(x for features in left for x in features)
    while gain:
        # Of equally good ones a word goes before a stem, and a short stem before a long one.
        best = max(gain, key=lambda x: (gain[x] * seen[x] / (seen[x] + clean[x]), x[-1] != "*", -len(x), x))
        if gain[best] < LEAST_TEXTS:
            break
        terms.append(best)
        for features in left:
            if best in features:
                gain.subtract(features)
                features.clear()
        gain = Counter({x: n for x, n in gain.items() if n > 0})
    for x in sorted(strong.difference(terms), key=lambda x: (-evidence(x), x[-1] == "*", x)):
        wider = x[-1] == "*" and any(t.startswith(x[:-1]) for t in terms)
        if not wider and not any(t[-1] == "*" and x.startswith(t[:-1]) for t in terms):
            terms.append(x)
    weight = {x: (seen[x] + 1) / (seen[x] + clean[x] + 1.02) for x in terms}
    learned = [Term(x.rstrip("*"), x[-1] == "*", 0, weight[x]) for x in terms]
    return allow_misspelling(learned, [t for t, label in zip(texts, toxic) if not label], is_letter)


def allow_misspelling(terms: list[Term], clean: list[str], is_letter: np.ndarray) -> list[Term]:
    """Allow one edit in whole words of five letters or more whose variants are no words of clean texts."""
    tried = [replace(t, edits=1) if len(t.text) >= 5 and not t.open_end else t for t in terms]
    if not tried:
        return []
    automaton, texts_with = TermAutomaton(tried), Counter()
    for first in range(0, len(clean), 200):
        letters = read_letters(clean[first : first + 200], is_letter)
        words, met = automaton.find(letters.codes, letters.starts, letters.lengths)
        texts_with.update(t for _, t in {(int(letters.text[w]), int(t)) for w, t in zip(words, met)})
    return [t if texts_with[i] <= len(clean) / 1000 else terms[i] for i, t in enumerate(tried)]


class ToxicityModel:
    """A learned lexicon, the weight of quotations and the rate of toxic texts without a term."""

    def __init__(self, texts: list[str], toxic: list[bool]):
        self.terms = learn_terms(texts, toxic)
        self.automaton = TermAutomaton(self.terms)
        self.weights = np.array([t.weight for t in self.terms])
        self.quote_weight, self.rest = 1.0, 0.0
        labels = np.array(toxic, dtype=bool)
        # Read in slices: the letters of all texts at once take many times the texts' own memory.
        slices = [self.strongest(texts[i : i + 200]) for i in range(0, max(len(texts), 1), 200)]
        plain, quoted = np.concatenate(slices, axis=1)
        only_quoted = (quoted > 0) & (plain == 0)
        self.quote_weight = (labels[only_quoted].sum() + QUOTE_PRIOR * QUOTE_TEXTS) / (only_quoted.sum() + QUOTE_TEXTS)
        none = (quoted == 0) & (plain == 0)
        self.rest = float((labels[none].sum() + 0.01) / (none.sum() + 1))

    def strongest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's greatest term weight outside and inside quotations."""
        out = np.zeros((2, len(texts)))
        letters = read_letters(texts, self.automaton.classes > 0)
        words, met = self.automaton.find(letters.codes, letters.starts, letters.lengths)
        if len(words):
            quoted = letters.quoted(words, WINDOW).astype(np.int64)
            np.maximum.at(out, (quoted, letters.text[words]), self.weights[met])
        return out[0], out[1]

    def scores(self, texts: list[str]) -> np.ndarray:
        plain, quoted = self.strongest(texts)
        return np.maximum(np.maximum(plain, quoted * self.quote_weight), self.rest)


def learn_toxicity(labelled: DataFrame, text: str, toxic: Column, most_texts: int = 8_000, most_bytes: int = 20_000) -> ToxicityModel:
    """Fit a model on a random sample of the labelled rows.

    The sample holds about `most_texts` rows, none with a text above `most_bytes`
    bytes, so that it fits the Spark driver whatever the table's size.  Rows
    without a text or label are left out.  With no toxic text in the sample,
    every text scores near 0.
    """
    rows = labelled.select(F.col(text).alias("text"), toxic.cast("boolean").alias("toxic"))
    rows = rows.where(F.col("toxic").isNotNull() & (F.octet_length("text") <= most_bytes))
    share = most_texts / max(rows.count(), 1)
    if share < 1:  # equal texts are taken or left together, so the sample doesn't change between runs
        rows = rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = rows.dropDuplicates(["text"]).toArrow().sort_by("text")
    return ToxicityModel(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score_toxicity(rows: DataFrame, row_id: str, text: str, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text, from 0 to 1: `row_id`, score.

    NULL and empty texts get the score of texts without a term.  Repeated rows
    stay.  Columns other than these two are not read.
    """
    slim = rows.select(F.col(row_id).alias("row_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(slim.dtypes)["row_id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):  # about 2 MB of text at a time, or one longer text
                reached = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, reached + 2_000_000, side="right")))
                scores = model.scores(batch["text"][first:last].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["row_id"][first:last], pa.array(scores)], ["row_id", "score"])
                first = last

    return slim.mapInArrow(score, f"row_id {kind}, score double").withColumnRenamed("row_id", row_id)


def score_documents(spark, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = learn_toxicity(documents.join(labels, "doc_id"), "text", F.col("toxic") == 1)
    return score_toxicity(documents, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
