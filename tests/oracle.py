"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def rows_equal(a: list[tuple], b: list[tuple], ordered: bool = False) -> bool:
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def check(df, con, sql: str, ordered: bool = False) -> None:
    got = normalise(df.collect())
    want = normalise(con.execute(sql).fetchall())
    assert [f.name for f in df.schema.fields] == [d[0] for d in con.execute(sql).description], "column names differ"
    if not rows_equal(got, want, ordered):
        extra = sorted(set(got) - set(want), key=repr)[:5]
        missing = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark-only {extra}; duckdb-only {missing}")
