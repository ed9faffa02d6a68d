"""Calibrated probabilities and the leakage audit.  Built scores are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rebuy.models import calibration
from rebuy.plans import  queries

SCORED = "transaction_id bigint, model string, split string, probability double, target int"


def likeliest_curve(pairs):
    """Intercept and slope by Newton's method over all rows."""
    x = np.array([[1.0, p] for p, _ in pairs])
    y = np.array([float(t) for _, t in pairs])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return curve


def test_curve_is_the_likeliest_one(spark):
    rng = random.Random(5)
    rows = []
    for number in range(600):
        p = round(rng.random(), 3)
        rows.append((number, "random_forest", "val" if number % 3 else "test", p,
                     int(rng.random() < 0.2 + 0.4 * p)))
    found = {r["transaction_id"]: r for r in calibration.calibrated(
        spark.createDataFrame(rows, SCORED),
        calibration.calibration_curves(spark.createDataFrame(rows, SCORED))).collect()}
    val = [r for r in rows if r[2] == "val"]
    a, b = likeliest_curve([(r[3], r[4]) for r in val])
    for number, _, _, p, _ in rows:
        assert found[number]["calibrated_probability"] == pytest.approx(
            1 / (1 + math.exp(-(a + b * p))), abs=1e-7)
    assert sum(found[r[0]]["calibrated_probability"] for r in val) == pytest.approx(
        sum(r[4] for r in val), abs=1e-5)


def test_models_without_a_likeliest_curve(spark):
    """Per model: the validation pairs of probability and target."""
    cases = {
        "parted": [(0.1, 0), (0.2, 0), (0.7, 1)], "parted downwards": [(0.1, 1), (0.7, 0)],
        "touching": [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "one target": [(0.1, 1), (0.7, 1)],
        "one probability": [(0.5, 0), (0.5, 1)], "none": [],
        "mixed": [(0.1, 0), (0.4, 1), (0.6, 0), (0.9, 1)]}
    rows = [(i, model, "val", p, t) for model, pairs in cases.items() for i, (p, t) in enumerate(pairs)]
    rows += [(99, model, "train", 0.3, 1) for model in cases]
    scored = spark.createDataFrame(rows, SCORED)
    result = calibration.calibrated(scored, calibration.calibration_curves(scored)).collect()
    assert len(result) == len(rows)
    assert {r["model"] for r in result if r["calibrated_probability"] is not None} == {"mixed"}
    assert all(r["calibrated_probability"] is not None for r in result if r["model"] == "mixed")
