"""Prepare a corpus for training: filter, remove copies, mix and tokenise.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's `docs`.  All stages but the last
keep the columns of `documents`: doc_id, text, lang, source, n_chars.  NULLs in
any column, empty texts, repeated rows and empty tables are allowed, and other
columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.mixing import mix_sources, rising_weights, word_count
from orderlens.llm.passages import repeated_passages
from orderlens.llm.pieces import default_model, encode_texts
from orderlens.llm.quality import learn_quality, score_quality
from orderlens.llm.similar_texts import similar_text_classes
from orderlens.llm.stored import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def whole_row() -> Column:
    return F.struct(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects (score below 0.5)."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = learn_quality(docs, labels, "doc_id")
    scored = score_quality(docs.select(whole_row().alias("row"), "text", "source", "lang"), "row", model)
    return scored.where("score >= 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 5-word shingles, similarity 0.8.

    Documents without words are no copies of each other; repeated rows are.
    """
    rows = docs.select(F.xxhash64(*COLUMNS).alias("row_key"), *COLUMNS)
    classes = similar_text_classes(rows, "row_key", "text", shingle_words=5, percent=80)
    kept = classes.where("row_key = component_id").select("row_key")
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out every run of 35 words that occurs more than once; `n_chars` follows the new text."""
    row = F.struct("doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"))
    cut = repeated_passages(docs.select(row.alias("row"), "text"), "row", "text")
    return cut.select(
        "row.doc_id", "text", "row.lang", "row.source", F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target share of its source asks, at most four times."""
    rows = docs.select(whole_row().alias("row"), "source", word_count("text").alias("size"))
    mixed = mix_sources(rows, "row", "source", F.col("size"), rising_weights)
    return mixed.where("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_texts(docs, "doc_id", "text", default_model()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
