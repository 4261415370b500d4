"""Differences between sources against sums over all terms."""

import random
import re
from collections import Counter, defaultdict

from orderlens.llm.source_terms import source_divergence
from tests.llm.texts import SCHEMA, corpus

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    out = []
    for lang in texts:
        kept = sorted(t for t, n in texts[lang].items() if n >= least)
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            p = shares(count)
            pair = [(o, sum(abs(p[t] - q) for t, q in shares(c).items())) for o, c in groups.items() if o != source]
            term = [(t, p[t] - whole[t]) for t in kept if count[t] and p[t] > whole[t]]
            for part, values, most in (("pair", pair, None), ("term", term, top)):
                values.sort(key=lambda v: (-v[1], v[0].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(values[:most])]
    return sorted(out)


def check(spark, rows, least=30, top=50):
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), "text", "lang", "source", least, top)
    want = expected(rows, least, top)
    assert sorted(map(tuple, found.collect())) == want
    return want


def test_equals_sums_over_all_terms(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=3)) for _ in range(150)]
    rows = []
    for i in range(600):
        source = rng.choice(["a", "a", "a", "b", "c", "é", "d", None, ""])
        known = vocabulary[: rng.choice([10, 40, 150])] if source != "c" else vocabulary[100:]
        rows.append((i, "; ".join(rng.choices(known, k=rng.randint(0, 30))).title(), rng.choice(["en", "en", "de", None]), source, 0))
    rows += [(0, None, "en", "silent", 0), (1, "123", "fr", "x", 0), (2, "one", "fr", "y", 0)] + rows[:50]
    want = check(spark, rows)
    assert sum(r[2] == "pair" for r in want) > 60
    check(spark, rows, least=5, top=3)


def test_odd_texts_and_empty_table(spark):
    check(spark, corpus(), least=2)
    check(spark, [])
