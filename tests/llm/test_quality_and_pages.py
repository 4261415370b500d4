"""Held-out accuracy of the quality classifier and the page labeller; the pipeline on odd rows."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from orderlens.llm.page_blocks import PathTable
from orderlens.llm.page_text import extract_main_text
from orderlens.llm.quality import learn_quality, name_buckets, score_quality
from tests.llm.texts import SCHEMA, corpus, words


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        made = words(rng, rng.randint(20, 200))
        rows.append((i, " ".join(w + "###" for w in made) if i % 4 == 0 else " ".join(made), "en", rng.choice("ab"), None))
    rows += [(1000, None, None, None, None), (1001, "", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(500)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, "doc_id", learn_quality(table, labels, "doc_id")).collect()}
    assert len(scores) == len(rows)
    assert sum((scores[i] >= 0.5) == (i % 4 != 0) for i in range(500, 900)) >= 396
    unlabelled = learn_quality(table, labels.where("false"), "doc_id")
    assert {r.score for r in score_quality(table, "doc_id", unlabelled).collect()} == {1.0}


def test_few_labels_in_a_large_corpus(spark):
    word = "substr(sha2(concat(id, '-', x), 256), 1, 5)"
    text = f"array_join(transform(sequence(1, 20), x -> concat({word}, if(id % 2 = 0, '###', ''))), ' ') AS text"
    table = spark.range(400_000).selectExpr("id AS doc_id", text, "'a' AS source", "'en' AS lang")
    labels = spark.range(0, 400_000, 10_001).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    model = learn_quality(table, labels, "doc_id")
    scores = {r.doc_id: r.score for r in score_quality(table.where("doc_id < 100"), "doc_id", model).collect()}
    assert all((score >= 0.5) == (i % 2 == 1) for i, score in scores.items())


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy now and save.</div><article><h1>A  title &amp; more</h1>
<p>The first <b>paragraph</b> of a long story,\n with a line break and enough words to be read.<p>The second one is
unclosed, and has <a href="/x">a link</a> in it, as stories often do.</article>
<div class="comments"><div>Ann says</div><p>Nice story, I liked it.</p></div><footer>&copy; Example</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<div>" * 3000 + "x")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), "page_id", "html").collect()}
    assert found[1] == (
        "A title & more\n\nThe first paragraph of a long story, with a line break and enough words to be read.\n\n"
        "The second one is unclosed, and has a link in it, as stories often do."
    )
    assert found[2] == found[3] == "" and len(found) == 5


@pytest.mark.parametrize("icon", ["<svg/>", '<svg class="x" />', "<svg-icon>", "<select-box>", "<template-card>", "<object>", "<svg><p>Menu</p></svg>"])
def test_icons_do_not_hide_the_article(spark, icon):
    pages = [(1, PAGE), (2, PAGE.replace("<article>", icon + "<article>"))]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, html string"), "page_id", "html").collect()
    assert len({r.text for r in found}) == 1 and "The first paragraph" in found[0].text


def test_every_name_on_a_path_counts():
    paths = PathTable()
    many = " ".join(f"w{'abcdefghijklmnop'[i]}" for i in range(16))
    number = paths.below(paths.below(0, "footer", ""), "div", f'class="{many} comments"')
    assert len(paths.names[number][1]) == len({"footer", "div", "comments", *many.split()})
    for _ in range(100):
        number = paths.below(number, "div", "")
    assert len(paths.names[number][1]) == 19


def test_names_with_one_ending_are_told_apart():
    names = ["news.example.com", "spam.example.com", "news.example.org", "news.example.com", None]
    buckets = name_buckets(pa.array(names)).tolist()
    assert buckets[0] == buckets[3] and len(set(buckets)) == 4


@pytest.mark.parametrize("rows", [corpus() + corpus()[:2], []], ids=["odd", "empty"])
def test_pipeline(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(tmp_path, "labels.parquet")
    )
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert max(Counter(r.doc_id for r in found).values(), default=0) <= 4
    assert all(r.n_tokens == len(r.ids) for r in found)
    assert bool(found) == bool(rows)
