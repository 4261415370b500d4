"""Benchmark texts in documents against a search of every window."""

import random
import re

from orderlens.llm.benchmark_hits import benchmark_hits
from tests.llm.texts import SCHEMA, corpus, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    windows = {}
    for item, text in items:
        found = split(text)
        for i in range(max(len(found) - window, 0) + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        found, hit, ids = split(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                owners = windows.get(tuple(found[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    ids |= owners
        yield len(found), len(hit), sorted(str(i) for i in ids if i is not None)


def check(spark, rows, items, **sizes):
    found = benchmark_hits(
        spark.createDataFrame(rows, SCHEMA), "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"),
        "item_id", "text", **sizes,
    )
    want = [(r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows], items, sizes.get("window", 10)))]
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str)
    assert got == sorted(want, key=str)
    return want


def test_equals_search_of_every_window(spark):
    rng = random.Random(3)
    rows = corpus()
    pool = [split(r[1]) for r in rows if r[1] and len(split(r[1])) > 20]
    items = []
    for i in range(60):  # pieces of the documents, whole or changed, and texts of their own
        text = rng.choice(pool)
        a = rng.randrange(len(text))
        items.append((i, "; ".join(w.upper() for w in text[a : a + rng.randint(1, 25)] + words(rng, rng.choice([0, 0, 3])))))
    items += [(100, None), (101, ""), (102, "?!"), (None, items[0][1]), (7, items[8][1]), (103, " ".join(words(rng, 4000)))]
    for rare in (5, 3):
        want = check(spark, rows + rows[:20], items, gram=rare)
    assert sum(w[2] > 0 for w in want) > 20


def test_few_words_repeat_everywhere(spark):
    rng = random.Random(4)
    few = ["a", "b", "Ä1"]
    rows = [(i, "-".join(rng.choices(few, k=rng.randint(0, 60))), None, None, None) for i in range(80)]
    items = [(i, " ".join(rng.choices(few, k=rng.randint(1, 14)))) for i in range(30)]
    check(spark, rows, items)
    check(spark, rows, items, window=4, gram=2)


def test_empty_tables(spark):
    items = [(1, "one two three")]
    check(spark, [], items)
    check(spark, [(1, "one two three", None, None, None)], [])
