"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["requests", "readings", "samples", "nodes", "remap", "node_state"]


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows; else a short report."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    if not only_a and not only_b:
        return ""
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; only in spark: "
            f"{sorted(only_a, key=repr)[:limit]}; only in sql: {sorted(only_b, key=repr)[:limit]}")
