"""One standardised row per customer."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_spelling(city: str) -> str:
    """The name without accents, by which its spellings are matched."""
    return "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.category(c).startswith("M"))


def city_names(customers: DataFrame) -> DataFrame:
    """`customer_city, city`: every spelling as it arrived, and the one to use.

    Names are lowercased, composed and trimmed; of those that differ in accents
    only, most rows decide, then the first by code point.  Each spelling is looked
    at once, however many customers have it.
    """
    spellings = customers.where("customer_city IS NOT NULL").groupBy("customer_city").agg(F.count(F.lit(1)).alias("n"))

    def standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [unicodedata.normalize("NFC", c).strip(" ") for c in batch["lowered"].to_pylist()]
            columns = [batch["customer_city"], batch["n"], pa.array(names, pa.string()), pa.array(map(plain_spelling, names), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["customer_city", "n", "city", "plain"])

    named = spellings.withColumn("lowered", F.lower("customer_city")).mapInArrow(
        standardise, "customer_city string, n long, city string, plain string"
    )
    usual = named.where("city != ''").groupBy("plain", "city").agg(F.sum("n").alias("n")).groupBy("plain").agg(
        F.min_by("city", F.struct(-F.col("n"), "city")).alias("city")
    )
    return named.select("customer_city", "plain").join(usual, "plain").drop("plain")


def customer_directory(customers: DataFrame) -> DataFrame:
    """`customer_id, customer_zip_code_prefix, customer_city, customer_state, copies`.

    Zip prefixes get their leading zeros back, states are lowercased and each city
    has one spelling.  Copies of a customer then merge into the greatest value of
    each column.
    """
    digits = F.col("customer_zip_code_prefix").rlike(r"^[0-9]{1,4}\z")
    zip_code = F.when(digits, F.lpad("customer_zip_code_prefix", 5, "0")).otherwise(F.col("customer_zip_code_prefix"))
    known = customers.where("customer_id IS NOT NULL").join(city_names(customers), "customer_city", "left")
    return known.groupBy("customer_id").agg(
        F.max(zip_code).alias("customer_zip_code_prefix"),
        F.max("city").alias("customer_city"),
        F.max(F.lower("customer_state")).alias("customer_state"),
        F.count(F.lit(1)).alias("copies"),
    )
