"""Distributed exact quantiles equal interpolated quantiles of a full sort."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators.quantiles import exact_quantiles

PROBS = [0.25, 0.5, 0.75]


def test_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        heavy = 1.0 if rng.random() < 0.6 else float(rng.randint(2, 40))
        spread = rng.gauss(0, 1e6) if i % 11 else None
        rows.append((heavy, spread, float(i), 5.0 if i == 0 else None))
    df = spark.createDataFrame(rows, "heavy double, spread double, ids double, single double")
    cols = {c: F.col(c) for c in df.columns}
    got = {r["column_name"]: r for r in exact_quantiles(df, cols, PROBS, n_ranges=50).collect()}
    for c in df.columns:
        vals = np.array([r[df.columns.index(c)] for r in rows if r[df.columns.index(c)] is not None])
        expected = np.quantile(vals, PROBS, method="linear")
        assert got[c]["n"] == len(vals)
        for i, e in enumerate(expected):
            assert got[c][f"q_{i}"] == pytest.approx(e, rel=1e-12, abs=1e-9), (c, i)


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = exact_quantiles(df, {"x": F.col("x")}, PROBS).collect()[0]
    assert r["n"] is None and r["q_0"] is None
