"""Token ids and decoded texts against the sentencepiece library."""

import random

import sentencepiece

from orderlens.llm.pieces import default_model, encode_texts
from tests.llm.texts import SCHEMA, corpus


def test_equals_the_library(spark):
    rng = random.Random(2)
    letters = "aaaabbeeinnrstth   \n\t.,!?0123456789éüß漢字▁ \U0001f600Ａ"
    rows = corpus() + [(10_000 + i, "".join(rng.choices(letters, k=rng.randint(1, 60))), None, None, None) for i in range(1500)]
    rows += [(20_000 + i, c * n, None, None, None) for i, (c, n) in enumerate((c, n) for c in "a e.-=0 \n" for n in (1, 2, 3, 5, 17, 64, 129))]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in encode_texts(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", default_model()).collect():
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        ids = library.encode(text)
        assert r.ids == ids, text[:80]
        assert r.decoded == library.decode(ids), text[:80]


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], SCHEMA), "doc_id", "text", default_model()).collect() == []
