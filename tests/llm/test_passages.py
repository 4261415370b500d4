"""Repeated passages against a count of all windows."""

import random

from orderlens.llm.passages import repeated_passages
from tests.llm.brute import WORD, without_repeats
from tests.llm.texts import SCHEMA, corpus, words


def check(spark, rows, window=35, k=12):
    split, kept = without_repeats([r[1] for r in rows], window)
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", window, k).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text)) for r in found) == sorted(
        (r[0], len(w), len(w) - len(x), x) for r, w, x in zip(rows, split, kept)
    )


def test_equals_count_of_all_windows(spark):
    check(spark, corpus())


def test_overlapping_copies_and_loops(spark):
    rng = random.Random(8)
    source, few = words(rng, 400), words(rng, 3)
    texts = []
    for _ in range(80):  # pieces of one text with different ends, some twice in a row
        a = rng.randrange(360)
        piece = source[a : a + rng.randint(10, 90)]
        texts.append(" ".join(words(rng, rng.randint(0, 9)) + piece * rng.choice([1, 1, 2]) + words(rng, rng.randint(0, 9))))
    texts += [" ".join(rng.choices(few, k=80)) for _ in range(10)] + [" ".join(few * 30), " ".join(few * 12)]
    check(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    check(spark, [(i, t, None, None, None) for i, t in enumerate(texts)], window=12, k=5)


def test_other_white_space_stays(spark):
    rows = [(1, "  a\tb\n c ", None, None, None), (2, None, None, None, None)]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "  a\tb\n c "), (2, "")]
    assert repeated_passages(spark.createDataFrame([], SCHEMA), "doc_id", "text").collect() == []
