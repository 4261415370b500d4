"""Rows that two deliveries of one table do not share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shard_difference(a: DataFrame, b: DataFrame, bucket_rows: int = 50) -> DataFrame:
    """The rows, with all their columns, that `a` and `b` do not hold equally often:
    also `rows_a` and `rows_b`.  NULLs are equal to each other.

    Rows are dealt to buckets by their hash, about `bucket_rows` in each.  A bucket
    of one side is summed up by its number of rows and the sum of their hashes,
    whatever their order, and only buckets with different sums are compared row by
    row.  So two deliveries with few differences hardly move any rows.
    """
    columns = a.columns
    buckets = max(a.count() // bucket_rows, 1)
    # The hash passes over NULLs, so it also gets their places.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    sides = [df.select(*columns, row_hash.alias("hash")).withColumn("bucket", F.pmod("hash", F.lit(buckets))) for df in (a, b)]
    marked = sides[0].withColumn("side", F.lit(1)).unionByName(sides[1].withColumn("side", F.lit(-1)))
    sums = marked.groupBy("bucket").agg(F.sum("side").alias("rows"), F.sum(F.col("hash").cast("decimal(20,0)") * F.col("side")).alias("hashes"))
    unlike = sums.where("rows != 0 OR hashes != 0").select("bucket")
    counts = marked.join(unlike, "bucket", "left_semi").groupBy(*columns).agg(
        F.count_if(F.col("side") == 1).alias("rows_a"), F.count_if(F.col("side") == -1).alias("rows_b")
    )
    return counts.where("rows_a != rows_b")


PRODUCT_SHARD_DIFFERENCE_SQL = """
SELECT product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       count(*) FILTER (side = 'a') AS rows_a, count(*) FILTER (side = 'b') AS rows_b
FROM (SELECT *, 'a' AS side FROM products_a UNION ALL SELECT *, 'b' FROM products_b)
GROUP BY ALL HAVING rows_a != rows_b"""
