"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("loan_extract", "status_updates", "extract_lines", "scoring_policies")


def run_duckdb(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except TypeError:
            return False
    return a == b


def spark_rows(df):
    """Rows of a Spark result as tuples, with timestamps as naive UTC values."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(spark_df, sql: str, source_dir: str, ordered: bool = False):
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, rows = run_duckdb(sql, source_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: duckdb {cols} spark {spark_df.columns}")
        return problems
    left = spark_rows(spark_df)
    right = [tuple(_norm(v) for v in r) for r in rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\nduckdb {b}")
            if len(problems) > 5:
                break
    return problems
