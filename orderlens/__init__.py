"""Order analytics on Spark.

Consolidates sharded customer, order, item, product and payment tables of an
online marketplace into one typed master table, cleans it, derives delivery and
approval measures and reports on volume, customers, categories, cities, late
deliveries, routes and payments.  Everything is a lazy DataFrame plan; nothing
passes through the Spark driver except small report results.
"""

__all__ = ["schemas", "session"]
