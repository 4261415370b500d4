"""Declared schemas: the raw shards as they arrive, the consolidated entities,
the 22-column master table and the 25-column clean table.

Every field is nullable: the sources enforce no keys and no NOT NULL rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TIMESTAMP = T.TimestampNTZType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw shards.  Order times arrive as text and are parsed during consolidation.
CUSTOMERS_RAW = _struct(
    ("customer_id", STRING),
    ("customer_zip_code_prefix", STRING),
    ("customer_city", STRING),
    ("customer_state", STRING),
)
ORDERS_A_RAW = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_purchase_timestamp", STRING),
    ("order_approved_at", STRING),
)
ORDERS_B_RAW = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", STRING),
    ("order_approved_at", STRING),
    ("order_delivered_timestamp", STRING),
    ("order_estimated_delivery_date", STRING),
)
ORDER_ITEMS_RAW = _struct(
    ("order_id", STRING),
    ("product_id", STRING),
    ("seller_id", STRING),
    ("price", MONEY),
    ("shipping_charges", MONEY),
)
PRODUCTS_RAW = _struct(
    ("product_id", STRING),
    ("product_category_name", STRING),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
)
PAYMENTS_RAW = _struct(
    ("order_id", STRING),
    ("payment_sequential", INT),
    ("payment_type", STRING),
    ("payment_installments", INT),
    ("payment_value", MONEY),
)

# Shard name -> raw schema; each entity comes as an `_a` and a `_b` shard.
RAW_SHARDS: dict[str, T.StructType] = {
    "customers_a": CUSTOMERS_RAW,
    "customers_b": CUSTOMERS_RAW,
    "orders_a": ORDERS_A_RAW,
    "orders_b": ORDERS_B_RAW,
    "order_items_a": ORDER_ITEMS_RAW,
    "order_items_b": ORDER_ITEMS_RAW,
    "products_a": PRODUCTS_RAW,
    "products_b": PRODUCTS_RAW,
    "payments_a": PAYMENTS_RAW,
    "payments_b": PAYMENTS_RAW,
}

# Consolidated entities.
CUSTOMERS = CUSTOMERS_RAW
ORDERS = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", TIMESTAMP),
    ("order_approved_at", TIMESTAMP),
    ("order_delivered_timestamp", TIMESTAMP),
    ("order_estimated_delivery_date", DATE),
)
ORDER_ITEMS = ORDER_ITEMS_RAW
PRODUCTS = PRODUCTS_RAW
PAYMENTS = PAYMENTS_RAW

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_timestamp",
)

# The flat master table: one row per order x item x payment combination.
MASTER = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", TIMESTAMP),
    ("order_approved_at", TIMESTAMP),
    ("order_delivered_timestamp", TIMESTAMP),
    ("order_estimated_delivery_date", DATE),
    ("customer_zip_code_prefix", STRING),
    ("customer_city", STRING),
    ("customer_state", STRING),
    ("seller_id", STRING),
    ("item_price", MONEY),
    ("shipping_charges", MONEY),
    ("product_category_name", STRING),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
    ("payment_sequential", INT),
    ("payment_type", STRING),
    ("payment_installments", INT),
    ("total_payment_value", MONEY),
)

# The clean table adds delivery days, the late flag and approval minutes.
CLEAN = T.StructType(
    MASTER.fields
    + [
        T.StructField("delivery_time", INT, True),
        T.StructField("late_delivery_flag", T.ByteType(), True),
        T.StructField("approval_time", INT, True),
    ]
)

# Null filters.  `strict` is the full twelve-column rule; `core` drops the
# city and state requirement.
CORE_REQUIRED = (
    "order_id",
    "customer_id",
    "seller_id",
    "product_category_name",
    "item_price",
    "shipping_charges",
    "total_payment_value",
    "order_status",
    "order_approved_at",
    "order_delivered_timestamp",
)
STRICT_REQUIRED = CORE_REQUIRED + ("customer_city", "customer_state")
REQUIRED_BY_PROFILE = {"strict": STRICT_REQUIRED, "core": CORE_REQUIRED}

# Text columns lowercased by cleaning.
LOWERCASED = (
    "order_status",
    "customer_city",
    "customer_state",
    "product_category_name",
    "payment_type",
)
