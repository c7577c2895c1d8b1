"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("visit_actions", "visit_log_lines", "clean_log_lines", "log_files", "page_paths")


def duckdb_connection(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} duckdb {dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).items())[:limit]
    only_d = list((drows - srows).items())[:limit]
    return (f"rows differ: spark {sum(srows.values())} duckdb {sum(drows.values())}; "
            f"only spark {only_s}; only duckdb {only_d}")
