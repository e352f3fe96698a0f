"""Comparing a Spark result with a reference result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["home_sales", "shape_docs", "raw_docs", "sale_csv_lines", "cell_lines", "cell_files",
          "cell_store", "cube_specs", "orders", "lineitem", "part"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def compare(spark_rows: list[dict], ref_rows: list[dict], columns: list[str], rel: float = 1e-9) -> str | None:
    """None when both row multisets agree (floats within ``rel``), else a short description."""
    a = sorted(rows_of(spark_rows, columns), key=_key)
    b = sorted(rows_of(ref_rows, columns), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} != reference {y}"
    return None


def spark_records(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_records(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
