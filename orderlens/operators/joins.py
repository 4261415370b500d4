"""Inner equi-joins that assemble the master table.

NULL keys never match, unmatched rows vanish and repeated keys multiply rows:
tables are bags.  No join strategy is forced.  Customers and products grow
with the data, so a broadcast is left to adaptive execution, which switches a
join to broadcast only after the shuffle stage has measured the small side
below `spark.sql.adaptive.autoBroadcastJoinThreshold`, and otherwise keeps a
sort-merge join whose skewed partitions (the hot product) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.projection import project_alias
from orderlens.schemas import MASTER


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds zip, city and state to each order row."""
    return orders.join(customers, "customer_id", "inner")


def join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order line, with seller, price and shipping."""
    return orders.join(items, "order_id", "inner")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Adds category, weight and dimensions to each line."""
    return items.join(products, "product_id", "inner")


def join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment, with sequence, type, instalments and value."""
    return orders.join(payments, "order_id", "inner")


def product_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's columns, named as in the master table."""
    lines = project_alias(
        items, ["order_id", "product_id", "seller_id", "price", "shipping_charges"], {"price": "item_price"}
    )
    return join_products(lines, products).drop("product_id")


def join_order_sides(orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The master table from orders, customers, `product_lines` and payments."""
    pays = project_alias(
        payments,
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        {"payment_value": "total_payment_value"},
    )
    joined = join_payments(join_items(join_customers(orders, customers), lines), pays)
    return joined.select(*[f.name for f in MASTER.fields])


def build_master(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """The 22-column master table: order x item x payment rows.

    Lines meet their products first (the only join keyed on product_id);
    the order, line and payment sides then all join on order_id, so Spark
    reuses one hash partitioning for both of those joins instead of
    reshuffling between them.
    """
    return join_order_sides(orders, customers, product_lines(items, products), payments)


def orders_sold_and_paid(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Order and customer columns of the orders in the master table, not
    repeated for their lines and payments.  For reports that count orders."""
    lines = items.join(products, "product_id", "left_semi")
    return join_customers(orders, customers).join(lines, "order_id", "left_semi").join(payments, "order_id", "left_semi")
