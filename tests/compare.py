"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_transactions", "landing_files", "model_scores"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ma.MaskedArray):
        mask = np.ma.getmaskarray(v)
        return [None if m else _norm(x) for x, m in zip(v.data.tolist(), mask)]
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
                columns: list[str] | None = None, rel: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal ``expected`` as multisets (matched by ``keys``)."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    got_rows = [tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False)]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False)]
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    idx = [columns.index(k) for k in (keys or columns)]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    got_rows.sort(key=sort_key)
    exp_rows.sort(key=sort_key)
    bad = []
    for g, e in zip(got_rows, exp_rows):
        if not all(_equal(x, y, rel) for x, y in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
