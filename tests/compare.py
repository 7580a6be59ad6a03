"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("movements", "operating_companies", "landing_records")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        sc, dc = Counter(s_norm), Counter(d_norm)
        missing = list((dc - sc).elements())[:5]
        extra = list((sc - dc).elements())[:5]
        assert sc == dc, f"rows only in DuckDB: {missing}; rows only in Spark: {extra}"
