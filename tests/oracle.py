"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "cities", "model_presets", "search_space", "districts", "weekly_features",
    "weekly_cases", "forecast_template", "stored_forecasts",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except Exception:
            return v
    if pd.isna(v) if not isinstance(v, (str, bool, int)) else False:
        return None
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key=None, tol: float = 1e-6):
    """Same columns, same row multiset (matched on ``key`` when given), floats within tol."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), f"columns differ: {cols} vs {list(expected.columns)}"
    g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        ek = {tuple(r[i] for i in idx): r for r in e}
        assert len(ek) == len(e), "expected key not unique"
        bad = []
        for r in g:
            k = tuple(r[i] for i in idx)
            if k not in ek or not _close(r, ek[k], tol):
                bad.append((r, ek.get(k)))
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    else:
        def sk(r):
            return tuple((x is None, str(x)) for x in r)

        g.sort(key=sk)
        e.sort(key=sk)
        bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, tol)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
