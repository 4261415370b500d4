"""Relational building blocks: unions, joins, table changes, grouping and
ranking helpers, and table storage.  Each returns a lazy DataFrame."""
