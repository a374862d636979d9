"""Comparing a Spark result with a DuckDB statement over the same tables, as
multisets of normalized rows."""

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ["trade_log", "feed_messages", "trade_store", "kline_store"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return v


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def mismatch(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """None when both sides hold the same rows, else a short description."""
    cols, rows = duck(tables_dir, sql)
    missing_cols = [c for c in cols if c not in spark_df.columns]
    if missing_cols:
        return f"columns missing from the Spark result: {missing_cols}"
    left = Counter(spark_rows(spark_df.select(*cols), cols))
    right = Counter(tuple(norm(v) for v in r) for r in rows)
    if left == right:
        return None
    only_spark = list((left - right).elements())[:limit]
    only_sql = list((right - left).elements())[:limit]
    return (f"{sum((left - right).values())} rows only in Spark, {sum((right - left).values())} only in SQL; "
            f"spark sample {only_spark}; sql sample {only_sql}")
