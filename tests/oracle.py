"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "studies", "respondents", "sensors", "samples", "clock_corrections", "markers", "scene_fragments",
    "annotations", "aoi_definitions", "aoi_states", "aoi_metrics",
]


def data_dir(name: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-6:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return _norm(tuple(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(df, sql: str, base: str, columns: list[str] | None = None) -> tuple[list, list]:
    """Rows of the Spark DataFrame and of the SQL, normalised and sorted, on the SQL's columns."""
    con = duck(base)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    cols = columns or cols
    got = _rows(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
    return got, want


def assert_same(df, sql: str, base: str) -> None:
    got, want = compare(df, sql, base)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"spark {len(got)} rows, sql {len(want)} rows\nonly in spark: {extra}\nonly in sql: {missing}"
        )
