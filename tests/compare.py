"""Result comparison of Spark jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("interval_stats", "agent_hour_kpis", "agent_roster", "query_responses", "queues")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the dataset tables registered as views; return columns and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns=None) -> tuple[list[str], list[tuple]]:
    cols = columns or df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def diff_results(got: list[tuple], expected: list[tuple], ordered: bool = False, limit: int = 5) -> str | None:
    """None when equal (as multisets, or as lists when ``ordered``), else a short report."""
    g = [tuple(norm(x) for x in r) for r in got]
    e = [tuple(norm(x) for x in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    if g == e:
        return None
    from collections import Counter

    cg, ce = Counter(g), Counter(e)
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    return f"got {len(g)} rows, expected {len(e)}; unexpected {extra}; missing {missing}"
