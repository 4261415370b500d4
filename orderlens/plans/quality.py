"""Data checks on the raw shards, the consolidated entities and the master
table: profiles, repeated and missing keys, join losses, unparseable times,
conflicting copies and payment reconciliation.

Each check is one or two aggregations over full tables; none collects rows to
the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions import elapsed_minutes, is_valid_date_text, is_valid_timestamp_text
from orderlens.functions.text import NULL_MARKERS
from orderlens.operators.table_ops import describe_column
from orderlens.plans.consolidate import (
    CONSOLIDATED_ENTITIES_SQL,
    DATE_TEXT_SQL,
    NULL_MARKER_SQL,
    TIMESTAMP_TEXT_SQL,
    Entities,
)
from orderlens.plans.master import MASTER_CTE_SQL


def shard_profile(name: str, df: DataFrame) -> DataFrame:
    """`table_name, column_name, row_count, null_count, empty_count` for every
    column of one table, in one pass.  Only text can be empty, and ' ' is not."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"__n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"__e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__e{i}"))
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(f"__n{i}").cast("bigint").alias("null_count"),
                F.col(f"__e{i}").cast("bigint").alias("empty_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def raw_shard_profile(shards: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every raw shard, before any parsing."""
    return reduce(DataFrame.unionByName, [shard_profile(n, df) for n, df in shards.items()])


def column_profile(master: DataFrame) -> DataFrame:
    """Declared type, rows and NULL rows of each master column."""
    return describe_column(master)


def cleaning_row_counts(master: DataFrame) -> DataFrame:
    """Rows of the master table and of the strict and core clean tables, in
    one pass over the master rows."""
    core = None
    for c in schemas.CORE_REQUIRED:
        core = F.col(c).isNotNull() if core is None else core & F.col(c).isNotNull()
    strict = core & F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull()
    return master.agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.count_if(strict).alias("strict_rows"),
        F.count_if(core).alias("core_rows"),
    )


def key_report(entity: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Repeated and missing keys of one entity.

    Rows first collapse to distinct whole rows with their multiplicity (NULLs
    equal), then to keys; both steps aggregate partially, so a key repeated on
    a third of all rows still spreads over many tasks.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__m"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = whole.groupBy(*keys).agg(F.sum("__m").alias("__n"), F.count(F.lit(1)).alias("__d"))
    per_key = per_key.withColumn("__null", any_null)
    return per_key.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~F.col("__null")).alias("distinct_keys"),
        F.count_if(~F.col("__null") & (F.col("__n") >= 2)).alias("repeated_keys"),
        F.coalesce(F.sum("__n") - F.sum("__d"), F.lit(0)).cast("bigint").alias("exact_duplicate_rows"),
    )


def duplicate_key_report(entities: Entities) -> DataFrame:
    """One row per keyed entity: rows, NULL keys, distinct keys, keys on two
    or more rows and exact duplicate rows."""
    parts = [
        key_report("customers", entities.customers, ["customer_id"]),
        key_report("orders", entities.orders, ["order_id"]),
        key_report("products", entities.products, ["product_id"]),
        key_report("payments", entities.payments, ["order_id", "payment_sequential"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _unmatched_counts(key: str, sides: dict[str, DataFrame], losses: dict[str, tuple[str, str]]) -> DataFrame:
    """One row of loss counts for the entities in `sides` that join on `key`.

    `losses` maps a metric to (side, other side): the rows of the side whose
    `key` finds no equal non-NULL key in the other side.  All sides are read
    once and shuffled once, as map-side pre-aggregated (key, rows per side)
    counts, so a hot key costs one partial count per task instead of its rows.
    """
    names = list(sides)
    tagged = [
        df.select(F.col(key).alias("__key"), *[F.lit(int(n == name)).alias(n) for n in names])
        for name, df in sides.items()
    ]
    per_key = reduce(DataFrame.unionByName, tagged).groupBy("__key").agg(*[F.sum(n).alias(n) for n in names])
    unmatched = F.col("__key").isNull()
    return per_key.agg(
        *[
            F.coalesce(F.sum(F.when(unmatched | (F.col(other) == 0), F.col(side))), F.lit(0)).alias(metric)
            for metric, (side, other) in losses.items()
        ]
    )


JOIN_LOSS_METRICS = (
    "orders_without_customer",
    "orders_without_items",
    "orders_without_payments",
    "items_without_order",
    "items_without_product",
    "payments_without_order",
)


def join_loss_summary(entities: Entities) -> DataFrame:
    """One row: rows each inner join of the master table loses, by cause.

    The three join keys (customer, order, product) take one shuffle each; the
    order side is counted against lines and payments in the same pass.
    """
    e = entities
    parts = [
        _unmatched_counts(
            "customer_id",
            {"orders": e.orders, "customers": e.customers},
            {"orders_without_customer": ("orders", "customers")},
        ),
        _unmatched_counts(
            "order_id",
            {"orders": e.orders, "items": e.items, "payments": e.payments},
            {
                "orders_without_items": ("orders", "items"),
                "orders_without_payments": ("orders", "payments"),
                "items_without_order": ("items", "orders"),
                "payments_without_order": ("payments", "orders"),
            },
        ),
        _unmatched_counts(
            "product_id",
            {"items": e.items, "products": e.products},
            {"items_without_product": ("items", "products")},
        ),
    ]
    wide = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return wide.agg(*[F.max(m).cast("bigint").alias(m) for m in JOIN_LOSS_METRICS])


def invalid_time_values(source: str, raw_orders: DataFrame) -> DataFrame:
    """`source, order_id, column_name, raw_value` for each time value of one
    raw order shard that is present but does not parse."""
    columns = [c for c in raw_orders.columns if c in schemas.ORDER_TIMESTAMP_COLUMNS or c == "order_estimated_delivery_date"]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                (is_valid_date_text(c) if c == "order_estimated_delivery_date" else is_valid_timestamp_text(c)).alias(
                    "valid"
                ),
            )
            for c in columns
        ]
    )
    cells = raw_orders.select(F.col("order_id"), F.inline(entries))
    bad = cells.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").isin(*NULL_MARKERS) & ~F.col("valid"))
    return bad.select(F.lit(source).alias("source"), "order_id", "column_name", "raw_value")


def invalid_timestamp_rows(orders_a: DataFrame, orders_b: DataFrame) -> DataFrame:
    """Quarantine of unparseable order time values of both shards."""
    return invalid_time_values("orders_a", orders_a).unionByName(invalid_time_values("orders_b", orders_b))


def conflicting_copies(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """`key, copies, variants` for keys whose rows disagree on `attributes`
    (NULL equal to NULL, text compared exactly)."""
    variants = df.where(F.col(key).isNotNull()).groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__m"))
    per_key = variants.groupBy(key).agg(
        F.sum("__m").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("variants") >= 2)


def conflicting_customer_copies(customers: DataFrame) -> DataFrame:
    """Customers whose copies disagree on zip, city or state."""
    return conflicting_copies(
        customers, "customer_id", ["customer_zip_code_prefix", "customer_city", "customer_state"]
    )


def conflicting_product_copies(products: DataFrame) -> DataFrame:
    """Products whose copies disagree on category or size."""
    return conflicting_copies(
        products,
        "product_id",
        ["product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
    )


def order_payment_reconciliation(entities: Entities) -> DataFrame:
    """Orders whose payments (exact repeats removed) differ from their item
    prices plus shipping.  Missing sides count as 0.

    Orders, line totals and payment totals are each aggregated by order_id,
    so both left joins meet inputs already partitioned on that key.
    """
    orders = entities.orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    items = entities.items.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("shipping_charges", F.lit(0))).alias("items_total")
    )
    payments = (
        entities.payments.distinct()
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("payment_value", F.lit(0))).alias("payments_total"))
    )
    joined = orders.join(items, "order_id", "left").join(payments, "order_id", "left")
    out = joined.select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).cast("decimal(20,2)").alias("items_total"),
        F.coalesce("payments_total", F.lit(0)).cast("decimal(20,2)").alias("payments_total"),
    ).withColumn("difference", (F.col("payments_total") - F.col("items_total")).cast("decimal(21,2)"))
    return out.where(F.col("difference") != 0)


def status_delivery_mismatch(orders_b: DataFrame) -> DataFrame:
    """Order rows whose status disagrees with the presence of a delivery
    time: 'delivered' (any case, trimmed) without one, or another status
    with one."""
    status = F.lower(F.trim("order_status"))
    delivered_missing = (status == "delivered") & F.col("order_delivered_timestamp").isNull()
    other_present = (status != "delivered") & F.col("order_delivered_timestamp").isNotNull()
    return orders_b.where(delivered_missing | other_present).select(
        "order_id", "order_status", "order_delivered_timestamp"
    )


def approval_before_purchase(orders: DataFrame) -> DataFrame:
    """Order rows approved strictly before purchase, with the whole minutes
    the approval came early."""
    early = F.col("order_approved_at") < F.col("order_purchase_timestamp")
    return orders.where(early).select(
        "order_id",
        "order_purchase_timestamp",
        "order_approved_at",
        elapsed_minutes("order_approved_at", "order_purchase_timestamp").alias("minutes_early"),
    )


# Reference SQL (DuckDB dialect) for the checks above, used to test them.
def _raw_profile_sql() -> str:
    parts = []
    for table, schema in schemas.RAW_SHARDS.items():
        for f in schema.fields:
            empty = f"count(*) FILTER (WHERE {f.name} = '')" if isinstance(f.dataType, T.StringType) else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, CAST({empty} AS BIGINT) AS empty_count "
                f"FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


RAW_SHARD_PROFILE_SQL = _raw_profile_sql()

_MASTER_TYPES = {f.name: f.dataType.simpleString() for f in schemas.MASTER.fields}
COLUMN_PROFILE_SQL = f"WITH {MASTER_CTE_SQL} " + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM master"
    for name, dtype in _MASTER_TYPES.items()
)

CLEANING_ROW_COUNTS_SQL = (
    f"WITH {MASTER_CTE_SQL} SELECT count(*) AS master_rows, "
    f"count(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in schemas.STRICT_REQUIRED)}) AS strict_rows, "
    f"count(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in schemas.CORE_REQUIRED)}) AS core_rows "
    "FROM master"
)


def _key_report_sql(entity: str, table: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{entity}' AS entity, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {any_null}) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({any_null}))) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({any_null})
                              GROUP BY {key_list} HAVING count(*) >= 2)) AS repeated_keys,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
         AS exact_duplicate_rows"""


DUPLICATE_KEY_REPORT_SQL = f"WITH {CONSOLIDATED_ENTITIES_SQL} " + "\nUNION ALL ".join(
    [
        _key_report_sql("customers", "c_customers", ["customer_id"]),
        _key_report_sql("orders", "c_orders", ["order_id"]),
        _key_report_sql("products", "c_products", ["product_id"]),
        _key_report_sql("payments", "c_payments", ["order_id", "payment_sequential"]),
    ]
)


def _no_match_sql(left: str, right: str, key: str) -> str:
    return f"(SELECT count(*) FROM {left} l WHERE NOT EXISTS (SELECT 1 FROM {right} r WHERE r.{key} = l.{key}))"


JOIN_LOSS_SUMMARY_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT {_no_match_sql('c_orders', 'c_customers', 'customer_id')} AS orders_without_customer,
       {_no_match_sql('c_orders', 'c_items', 'order_id')} AS orders_without_items,
       {_no_match_sql('c_orders', 'c_payments', 'order_id')} AS orders_without_payments,
       {_no_match_sql('c_items', 'c_orders', 'order_id')} AS items_without_order,
       {_no_match_sql('c_items', 'c_products', 'product_id')} AS items_without_product,
       {_no_match_sql('c_payments', 'c_orders', 'order_id')} AS payments_without_order"""


def _invalid_sql(source: str, column: str, parse_sql: str) -> str:
    return (
        f"SELECT '{source}' AS source, order_id, '{column}' AS column_name, {column} AS raw_value FROM {source} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ('', 'NULL', '\\N') AND ({parse_sql.format(c=column)}) IS NULL"
    )


INVALID_TIMESTAMP_ROWS_SQL = "\nUNION ALL ".join(
    [_invalid_sql("orders_a", c, TIMESTAMP_TEXT_SQL) for c in ("order_purchase_timestamp", "order_approved_at")]
    + [_invalid_sql("orders_b", c, TIMESTAMP_TEXT_SQL) for c in schemas.ORDER_TIMESTAMP_COLUMNS]
    + [_invalid_sql("orders_b", "order_estimated_delivery_date", DATE_TEXT_SQL)]
)


def _conflicts_sql(table: str, key: str, attrs: list[str]) -> str:
    return f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT {key}, count(*) AS copies, count(DISTINCT ({', '.join(attrs)})) AS variants
FROM (SELECT {key}, {', '.join(attrs)} FROM {table} WHERE {key} IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT ({', '.join(attrs)})) >= 2"""


CONFLICTING_CUSTOMER_COPIES_SQL = _conflicts_sql(
    "c_customers", "customer_id", ["customer_zip_code_prefix", "customer_city", "customer_state"]
)
CONFLICTING_PRODUCT_COPIES_SQL = _conflicts_sql(
    "c_products",
    "product_id",
    ["product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
)

ORDER_PAYMENT_RECONCILIATION_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL},
ids AS (SELECT DISTINCT order_id FROM c_orders WHERE order_id IS NOT NULL),
it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(shipping_charges, 0)) AS t FROM c_items GROUP BY 1),
pa AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS t FROM (SELECT DISTINCT * FROM c_payments) GROUP BY 1),
j AS (
  SELECT ids.order_id, CAST(coalesce(it.t, 0) AS DECIMAL(20, 2)) AS items_total,
         CAST(coalesce(pa.t, 0) AS DECIMAL(20, 2)) AS payments_total
  FROM ids LEFT JOIN it ON it.order_id = ids.order_id LEFT JOIN pa ON pa.order_id = ids.order_id
)
SELECT order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(21, 2)) AS difference
FROM j WHERE payments_total <> items_total"""

STATUS_DELIVERY_MISMATCH_SQL = f"""
SELECT order_id, order_status, order_delivered_timestamp FROM (
  SELECT {NULL_MARKER_SQL.format(c='order_id')} AS order_id, {NULL_MARKER_SQL.format(c='order_status')} AS order_status,
         {TIMESTAMP_TEXT_SQL.format(c='order_delivered_timestamp')} AS order_delivered_timestamp
  FROM orders_b)
WHERE (lower(trim(order_status)) = 'delivered' AND order_delivered_timestamp IS NULL)
   OR (lower(trim(order_status)) <> 'delivered' AND order_delivered_timestamp IS NOT NULL)"""

APPROVAL_BEFORE_PURCHASE_SQL = f"""WITH {CONSOLIDATED_ENTITIES_SQL}
SELECT order_id, order_purchase_timestamp, order_approved_at,
       CAST(date_sub('minute', order_approved_at, order_purchase_timestamp) AS INTEGER) AS minutes_early
FROM c_orders WHERE order_approved_at < order_purchase_timestamp"""
