"""Compare a Spark DataFrame with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("order_lines", "monthly_spend", "special_days", "score_requests")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def differences(spark_df, base: str, sql: str, digits: int = 9) -> list[str]:
    """Mismatches between the Spark result and the SQL result; empty when equal."""
    cols, expected = duckdb_rows(base, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected, digits)
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} sql {len(exp)}")
    if got != exp:
        gs, es = set(got), set(exp)
        only_spark = [r for r in got if r not in es][:5]
        only_sql = [r for r in exp if r not in gs][:5]
        problems.append(f"rows differ; spark only {only_spark}; sql only {only_sql}")
    return problems
