"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_matches(df, con, sql, key: list[str], rel: float = 1e-9, abs_: float = 1e-9,
                   columns: list[str] | None = None):
    """Spark rows and SQL rows agree as multisets, matched by ``key``."""
    columns = columns or df.columns
    order = [columns.index(k) for k in key] + [i for i in range(len(columns)) if columns[i] not in key]
    a = sorted(rows_of_spark(df, columns), key=lambda r: _key([r[i] for i in order]))
    b = sorted(rows_of_sql(con, sql, columns), key=lambda r: _key([r[i] for i in order]))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(u, v, rel, abs_) for u, v in zip(x, y)), f"rows differ:\n{x}\n{y}"
