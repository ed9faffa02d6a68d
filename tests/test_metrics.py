"""ROC-AUC and log-loss on a hand-computed fixture, and their laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rebuy.operators.evaluation import approx_roc_auc, log_loss, roc_auc, score_drift

LABELS = [1, 1, 0, 1, 0, 0]
SCORES = [0.9, 0.5, 0.5, 0.4, 0.3, 0.2]


def frame(spark, labels, scores, group="g"):
    return spark.createDataFrame([(group, y, p) for y, p in zip(labels, scores)],
                                 "model string, target int, probability double")


def test_fixture_values(spark):
    df = frame(spark, LABELS, SCORES)
    assert roc_auc(df, ["model"]).collect()[0]["roc_auc"] == pytest.approx(7.5 / 9)
    assert log_loss(df, ["model"]).collect()[0]["log_loss"] == pytest.approx(0.497961, abs=1e-6)
    assert approx_roc_auc(df, ["model"]).collect()[0]["roc_auc_estimate"] == pytest.approx(7.5 / 9)


def test_single_class_gives_null(spark):
    df = frame(spark, [1, 1], [0.2, 0.9])
    r = roc_auc(df, ["model"]).collect()[0]
    assert r["roc_auc"] is None and r["n"] == 2 and r["positives"] == 2


def test_clipping_keeps_log_loss_finite(spark):
    df = frame(spark, [1, 0], [0.0, 1.0])
    ll = log_loss(df, ["model"]).collect()[0]["log_loss"]
    q = 1 - 1e-15
    expected = (-math.log(1e-15) - math.log(1 - q)) / 2
    assert math.isfinite(ll) and ll == pytest.approx(expected, rel=1e-9)


def _pairwise(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1000)), min_size=1, max_size=60))
def test_matches_pair_counting(spark, rows):
    labels = [y for y, _ in rows]
    scores = [s / 1000 for _, s in rows]
    got = roc_auc(frame(spark, labels, scores), ["model"]).collect()[0]["roc_auc"]
    expected = _pairwise(labels, scores)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected)
        est = approx_roc_auc(frame(spark, labels, scores), ["model"]).collect()[0]
        assert abs(est["roc_auc_estimate"] - expected) <= 0.005


def test_invariant_under_increasing_transform(spark):
    df = frame(spark, LABELS, SCORES)
    squashed = df.withColumn("probability", F.pow(F.col("probability"), 3) / 2)
    a = roc_auc(df, ["model"]).collect()[0]["roc_auc"]
    b = roc_auc(squashed, ["model"]).collect()[0]["roc_auc"]
    assert a == pytest.approx(b)


def test_drift_of_weeks_from_training_scores(spark):
    """Worked by hand: shares 0.5 and 0.5 in training, then 0.75 and 0.25."""
    early, late, next_week = (dt.datetime(2024, 1, 3), dt.datetime(2024, 3, 5, 8),
                              dt.datetime(2024, 3, 11))
    rows = [("a", "train", early, 0.15), ("a", "train", early, 0.95),
            ("a", "val", late, 0.1), ("a", "val", late, 0.11), ("a", "test", late, 0.19),
            ("a", "val", late, 1.0), ("a", "val", late, None), ("a", "val", late, 1.5),
            ("a", "test", next_week, 0.12), ("a", "test", next_week, 0.99),
            ("b", "val", late, 0.5)]
    out = score_drift(spark.createDataFrame(
        rows, "model string, split string, datetime timestamp_ntz, probability double"))
    found = {(r["model"], r["week_start"]): (r["n"], r["train_n"], r["psi"]) for r in out.collect()}
    assert found == {
        ("a", dt.date(2024, 3, 4)): (4, 2, pytest.approx(0.274653, abs=1e-6)),
        ("a", dt.date(2024, 3, 11)): (2, 2, pytest.approx(0.0)),
        ("b", dt.date(2024, 3, 4)): (1, 0, None)}
