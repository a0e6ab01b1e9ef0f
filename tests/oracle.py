"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["transactions", "score_requests", "model_outputs", "feature_baselines", "model_runs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _rel_close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_rel_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    lower = {n.lower(): n for n in names}
    picked = [lower[c.lower()] for c in cols]
    return [tuple(r) for r in rel.select(*[f'"{p}"' for p in picked]).fetchall()]


def compare(df, con, sql: str, digits: int = 9, rel: float = 1e-9) -> list[str]:
    """Multiset comparison of rows; floats compared with a relative tolerance."""
    cols, got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=repr)
    w = sorted((tuple(_norm(v, digits) for v in r) for r in want), key=repr)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not _rel_close(a, b, rel):
            problems.append(f"got {a}\nwant {b}")
            if len(problems) > 5:
                break
    return problems
