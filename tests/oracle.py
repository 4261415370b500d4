"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet shards."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from orderlens.schemas import RAW_SHARDS


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_SHARDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, source_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = bag(got), bag(expected)
        if g != e:
            missing = list((e - g).items())[:5]
            extra = list((g - e).items())[:5]
            raise AssertionError(f"{len(got)} rows vs {len(expected)}; missing {missing}; extra {extra}")
