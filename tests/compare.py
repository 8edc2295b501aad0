"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Problems found comparing the two results (empty when equal)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in got_cols) for r in spark_df.collect()]
    rel = con.execute(sql)
    exp_cols = [d[0] for d in rel.description]
    exp = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        problems.append(f"columns {got_cols} != {exp_cols}")
        return problems
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    gs, es = sorted(got, key=_key), sorted(exp, key=_key)
    from collections import Counter
    cg, ce = Counter(gs), Counter(es)
    only_got = list((cg - ce).elements())[:limit]
    only_exp = list((ce - cg).elements())[:limit]
    if only_got or only_exp:
        problems.append(f"only spark: {only_got}")
        problems.append(f"only duckdb: {only_exp}")
    return problems
