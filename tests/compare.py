"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("request_logs", "log_messages", "raw_log_files", "endpoint_summaries", "summary_listing", "gateway_requests")


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v).__name__), repr(v) if v is not None else "") for v in row)


def _same_value(a, b, rel_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return a == b or math.isclose(a, b, rel_tol=rel_tol, abs_tol=0.0)
        return False
    return a == b


def diff_rows(spark_rows, oracle_rows, ordered: bool = False, rel_tol: float = 1e-12):
    """None when equal as multisets (or lists when ``ordered``); else a short description."""
    a = normalise(spark_rows)
    b = normalise(oracle_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, oracle {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same_value(p, q, rel_tol) for p, q in zip(x, y)):
            return f"row {i} differs: spark {x!r} vs oracle {y!r}"
    return None
