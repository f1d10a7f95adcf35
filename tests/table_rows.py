"""Comparing the rows of a Spark result with those of a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb

from seriesworks.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 4)) if isinstance(x, float) else (2, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in order) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}; e.g. got {got[:2]} want {want[:2]}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} want {bad[0][1]}"
