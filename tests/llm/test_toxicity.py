"""Toxic terms: misspelled, in stems, in quotations.  All texts are made up."""

import random

from pyspark.sql import functions as F

from orderlens.llm.term_automaton import Term, TermAutomaton, read_letters
from orderlens.llm.toxicity import ToxicityModel, learn_terms, learn_toxicity, score_toxicity
from tests.llm.texts import SCHEMA, corpus, words


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(1)
    terms = [Term("nasty", False, 1, 1.0), Term("nab", False, 0, 1.0), Term("stonk", True, 0, 1.0), Term("tansy", False, 2, 1.0)]
    automaton = TermAutomaton(terms)
    tried = ["".join(rng.choices("nastyb", k=rng.randint(1, 7))) for _ in range(4000)] + ["stonks", "ston", "xstonk", "NASTY", "n4sty"]
    letters = read_letters(tried, automaton.classes > 0)
    found = set(automaton.find(letters.codes, letters.starts, letters.lengths)[0].tolist())
    for i, word in enumerate(w.lower().replace("4", "a") for w in tried):
        near = any(word.startswith(t.text) if t.open_end else distance(word, t.text) <= t.edits for t in terms)
        assert (i in found) == near, word


def test_held_out_texts_and_quotations(spark):
    rng = random.Random(3)

    def text(terms):
        made = words(rng, 40)
        for term in terms:
            made[rng.randrange(40)] = term
        return " ".join(made)

    bad = ["grubnik", "wozzler", "plimfart"]  # made-up insults
    texts = [text(rng.sample(bad, 2) if i % 5 == 0 else []) for i in range(600)]
    model = ToxicityModel(texts, [i % 5 == 0 for i in range(600)])
    rows = [(0, text(["grubnik"])), (1, text([])), (2, text(["GRUBNJK!!"])), (3, f'she wrote "you {bad[1]}" to him'), (4, None), (5, "")]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows + rows[:1]], SCHEMA)
    scores = {r.doc_id: r.score for r in score_toxicity(table, "doc_id", "text", model).collect()}
    assert scores[0] > 0.9 and scores[2] > 0.9
    assert max(scores[i] for i in (1, 3, 4, 5)) < 0.3
    assert score_toxicity(spark.createDataFrame(corpus(), SCHEMA), "doc_id", "text", ToxicityModel([], [])).count() == len(corpus())


def test_rare_terms_of_eight_thousand_texts(spark):
    rng = random.Random(5)
    bad = [f"{a}{b}zzlug" for a in "bdfgk" for b in "aeiou"]  # made-up insults, each in as few texts as a term needs
    texts = [" ".join([*words(rng, 12), bad[i // 4]] if i < 4 * len(bad) else words(rng, 12)) for i in range(7_900)]
    table = spark.createDataFrame([(t, i < 4 * len(bad)) for i, t in enumerate(texts)], "text string, toxic boolean")
    model = learn_toxicity(table, "text", F.col("toxic"))
    assert {t.text for t in model.terms} >= set(bad)


def test_every_term_with_evidence_is_kept():
    rng = random.Random(6)
    bad = [f"{a}{b}{c}zzl" for a in "bdfgkp" for b in "aeiou" for c in "bdfgkmp"]  # made-up insults
    texts = [" ".join([*words(rng, 5), bad[i // 5]] if i < 5 * len(bad) else words(rng, 5)) for i in range(14_000)]
    terms = learn_terms(texts, [i < 5 * len(bad) for i in range(len(texts))])
    assert len(bad) > 200 and {t.text for t in terms} >= set(bad)
