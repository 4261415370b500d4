"""Keep the clean table and its order-grain figures current while order rows
arrive as a stream.

Order rows of both shards are streamed from Parquet files as they land in a
folder (`orders_a*.parquet`, `orders_b*.parquet`); customers, lines,
products and payments are read as tables.  Each micro-batch is consolidated,
joined to the tables (stream-static inner joins) and cleaned exactly as in
batch, so every figure equals its batch counterpart once all rows are in.

Exact distinct counts are kept with streaming deduplication followed by one
aggregation.  No watermark is set: orders may arrive years late and must
still count, so the deduplication state keeps every key; it lives in the
checkpointed state store (RocksDB is recommended for large state), is
partitioned across `spark.sql.shuffle.partitions` tasks, and a restart from
the checkpoint resumes without loss or double counting.

Aggregated figures are written per micro-batch as complete snapshots tagged
with the batch id, appended to a Parquet table; readers take the latest
batch.  Re-running a batch after a failure appends identical rows for the
same id, which the reader collapses, so the output is exactly-once.  The
clean rows themselves go to Spark's file sink, which is exactly-once by its
own commit log.

Lines meet their products once, before the stream starts.  Customers, lines and
payments are then stored divided by their join keys, so a micro-batch shuffles
only the arriving orders.  It still scans the stored tables: on large ones, trigger
less often with more files per batch (`max_files_per_trigger`), so that every
scan serves more arriving orders.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions import month_label, rounded_ratio
from orderlens.operators.joins import join_order_sides, product_lines
from orderlens.operators.storage import bucketed_table
from orderlens.plans.clean import DELIVERED, build_clean
from orderlens.plans.consolidate import consolidate_orders, load_entities
from orderlens.plans.quality import invalid_time_values
from orderlens.session import new_run_path
from orderlens.sources.shards import stream_shard


@dataclass(frozen=True)
class StreamTarget:
    """Where one streaming job keeps its output and its checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sub(self, name: str) -> StreamTarget:
        return StreamTarget(f"{self.root}/{name}")


def _target(spark: SparkSession, name: str, target: str | None) -> StreamTarget:
    return StreamTarget(target or new_run_path(spark, name))


def order_stream(spark: SparkSession, stream_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consolidated order rows of both shards, as a stream."""
    a = stream_shard(spark, stream_dir, "orders_a", max_files_per_trigger)
    b = stream_shard(spark, stream_dir, "orders_b", max_files_per_trigger)
    return consolidate_orders(a, b)


@contextmanager
def clean_stream(
    spark: SparkSession, source_dir: str, stream_dir: str | None = None, max_files_per_trigger: int | None = None
) -> Iterator[DataFrame]:
    """Clean rows (strict profile, lowercased) of streamed orders joined to
    the entity tables under `source_dir`; run the stream inside the block."""
    e = load_entities(spark, source_dir, present=schemas.STRICT_REQUIRED)
    orders = order_stream(spark, stream_dir or source_dir, max_files_per_trigger)
    with ExitStack() as tables:

        def divided(df: DataFrame, name: str, key: str) -> DataFrame:
            return tables.enter_context(bucketed_table(df, new_run_path(spark, name), key))

        # Joined in batch, where adaptive execution splits a hot product; a stream would send it to one task.
        lines = divided(product_lines(e.items, e.products), "stream_lines", "order_id")
        customers = divided(e.customers, "stream_customers", "customer_id")
        payments = divided(e.payments, "stream_payments", "order_id")
        yield build_clean(join_order_sides(orders, customers, lines, payments))


def _run(writer, checkpoint: str) -> None:
    """Run a stream until every file present has been processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's output; empty if no file has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _snapshot_writer(target: StreamTarget):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is tried again may see newer static tables; its last attempt counts.
        mark = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(time.time_ns()).cast("bigint")}
        batch.withColumns(mark).write.mode("append").parquet(target.output)

    return write


def latest_snapshot(spark: SparkSession, target: StreamTarget, schema: T.StructType) -> DataFrame:
    """The rows of the newest complete snapshot, which have `schema`."""
    marked = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())])
    snaps = _read_output(spark, target.output, marked)
    newest = snaps.agg(F.max(F.struct("batch_id", "attempt")).alias("newest")).select("newest.*")
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    latest = snaps.join(F.broadcast(newest), ["batch_id", "attempt"])
    return latest.drop("batch_id", "attempt").distinct()


def _run_snapshots(spark: SparkSession, keyed: DataFrame, aggregate, target: StreamTarget) -> DataFrame:
    """Aggregate the distinct keys of the stream; returns the newest snapshot."""
    counts = aggregate(keyed.dropDuplicates())
    _run(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(target)), target.checkpoint)
    return latest_snapshot(spark, target, counts.schema)


def streaming_monthly_order_count(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct orders per purchase month, kept current as order rows arrive.

    State: distinct (month, order_id) pairs; output: one row per month.
    """
    t = _target(spark, "stream_monthly_orders", target)
    with clean_stream(spark, source_dir, stream_dir, max_files_per_trigger) as clean:
        keyed = clean.select(month_label("order_purchase_timestamp").alias("purchase_month"), "order_id")
        counts = _run_snapshots(
            spark, keyed, lambda df: df.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("monthly_order_count")), t
        )
        return counts.orderBy(F.asc_nulls_first("purchase_month"))


def streaming_late_delivery_rate(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered orders, orders with some late row and the late percentage,
    kept current as order rows arrive.

    Each delivered clean row emits the key ('delivered', order_id), and also
    ('late', order_id) when it is late; deduplicated keys are counted per kind.
    """
    t = _target(spark, "stream_late_rate", target)
    with clean_stream(spark, source_dir, stream_dir, max_files_per_trigger) as clean:
        delivered = clean.where(F.col("order_status") == DELIVERED)
        kinds = F.array(
            F.lit("delivered"), F.when(F.col("late_delivery_flag") == 1, F.lit("late"))
        )
        keyed = delivered.select(F.explode(kinds).alias("kind"), "order_id").where(F.col("kind").isNotNull())
        kind_counts = _run_snapshots(spark, keyed, lambda df: df.groupBy("kind").agg(F.count(F.lit(1)).alias("orders")), t)
        counts = kind_counts.agg(
            F.coalesce(F.sum(F.when(F.col("kind") == "delivered", F.col("orders"))), F.lit(0)).cast("bigint").alias(
                "total_orders"
            ),
            F.coalesce(F.sum(F.when(F.col("kind") == "late", F.col("orders"))), F.lit(0)).cast("bigint").alias(
                "orders_delivered_late"
            ),
        )
        return counts.withColumn(
            "percentage_late", rounded_ratio("orders_delivered_late", "total_orders", 5, factor=100)
        )


def streaming_order_value_by_payment_type(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Average order value per payment type, each payment once, kept current
    as order rows arrive.

    Each clean row emits a payment key (type, order, sequence, value) and an
    order key (type, order); after deduplication, payments are summed and
    orders counted per type.
    """
    t = _target(spark, "stream_order_value", target)
    with clean_stream(spark, source_dir, stream_dir, max_files_per_trigger) as clean:
        keys = F.array(
            F.struct(
                F.lit("payment").alias("kind"),
                F.col("payment_sequential").alias("seq"),
                F.col("total_payment_value").alias("value"),
            ),
            F.struct(
                F.lit("order").alias("kind"),
                F.lit(None).cast("int").alias("seq"),
                F.lit(None).cast("decimal(10,2)").alias("value"),
            ),
        )
        keyed = clean.where("payment_type IS NOT NULL").select("payment_type", "order_id", F.inline(keys))
        values = _run_snapshots(
            spark,
            keyed,
            lambda df: df.groupBy("payment_type").agg(
                F.sum(F.when(F.col("kind") == "payment", F.col("value"))).alias("paid"),
                F.count(F.when(F.col("kind") == "order", F.lit(1))).alias("orders"),
            ),
            t,
        )
        averages = values.select("payment_type", rounded_ratio("paid", "orders", 2).alias("average_order_value_usd"))
        return averages.orderBy(F.desc("average_order_value_usd"), F.asc("payment_type"))


def incremental_clean_append(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the clean rows of each arriving batch of order rows to the
    stored clean table (Parquet file sink, exactly-once); returns the table.

    Calling again with the same `target` resumes from its checkpoint."""
    t = _target(spark, "clean_append", target)
    with clean_stream(spark, source_dir, stream_dir, max_files_per_trigger) as clean:
        _run(clean.writeStream.format("parquet").outputMode("append").option("path", t.output), t.checkpoint)
        return _read_output(spark, t.output, clean.schema)


def streaming_order_load_with_quarantine(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load streamed order rows into the typed orders table and set their
    unparseable time values apart in a quarantine table.

    Two file-sink queries read the same arriving files: one writes the typed
    rows (bad values NULL, row kept), the other the quarantined raw values
    (`source, order_id, column_name, raw_value`) under `<target>/quarantine`.
    Returns the typed orders table.
    """
    t = _target(spark, "order_load", target)
    orders_t, quarantine_t = t.sub("orders"), t.sub("quarantine")
    orders = order_stream(spark, source_dir, max_files_per_trigger)
    _run(orders.writeStream.format("parquet").outputMode("append").option("path", orders_t.output), orders_t.checkpoint)
    bad = invalid_time_values(
        "orders_a", stream_shard(spark, source_dir, "orders_a", max_files_per_trigger)
    ).unionByName(invalid_time_values("orders_b", stream_shard(spark, source_dir, "orders_b", max_files_per_trigger)))
    _run(bad.writeStream.format("parquet").outputMode("append").option("path", quarantine_t.output), quarantine_t.checkpoint)
    return _read_output(spark, orders_t.output, orders.schema)


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined time values of a `streaming_order_load_with_quarantine`
    run stored under `target`."""
    return spark.read.parquet(StreamTarget(target).sub("quarantine").output)
