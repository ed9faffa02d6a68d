"""Laws: results do not depend on row order or partitioning, splits are
disjoint and complete, and held-out rows never change training features.

Rows are made up for the tests (the golden fixture plus generated orders).
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rebuy.operators.datasets import feature_datasets, labelled_rows
from rebuy.operators.ingest import clean_transactions
from rebuy.sources.landing import MissingColumnsError, drop_columns
from tests.fixtures import GOLDEN_LINES, landed_frame, landed_line

COLS = ["transaction_id", "target", "days_since_last_order", "prior_orders", "split",
        "cust_rows", "train_rows", "train_gap_sum"]


def generated(n=400, seed=5):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        cust = 1 if rng.random() < 0.3 else rng.randint(2, 40)
        t = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 200))
        if rng.random() < 0.1 and rows:
            t = rows[-1][1]
        rows.append((i, t, cust))
    return [landed_line(i, c, t.strftime("%d/%m/%Y"), t.strftime("%H:%M:%S"), "Hat",
                        str(10 + i % 7), "5", 2) for i, t, c in rows]


def _labelled(spark, lines, partitions=None, shuffle_seed=None):
    lines = list(lines)
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(lines)
    raw = landed_frame(spark, lines)
    if partitions:
        raw = raw.repartition(partitions)
    return {r["transaction_id"]: tuple(r) for r in
            labelled_rows(clean_transactions(raw)).select(*COLS).collect()}


def test_order_and_partitioning_do_not_matter(spark):
    lines = generated()
    base = _labelled(spark, lines)
    assert base == _labelled(spark, lines, partitions=7, shuffle_seed=1)
    assert base == _labelled(spark, lines, partitions=1, shuffle_seed=2)


def test_splits_are_disjoint_and_complete(spark):
    lab = labelled_rows(clean_transactions(landed_frame(spark, generated())))
    counts = dict(lab.groupBy("split").count().collect())
    assert sum(counts.values()) == lab.count()
    assert set(counts) <= {"train", "val", "test", "tail"}


def test_held_out_amounts_never_change_train_features(spark):
    lines = [landed_line(*g) for g in GOLDEN_LINES]
    changed = [dict(r) for r in lines]
    for r in changed:
        if r["transaction_id"] in (10, 11, 13, 14):  # val and test rows
            r["amount_us"] = "9,999"
    a = feature_datasets(labelled_rows(clean_transactions(landed_frame(spark, lines))))
    b = feature_datasets(labelled_rows(clean_transactions(landed_frame(spark, changed))))
    train_a = sorted(a.filter(F.col("dataset") == "train").collect())
    train_b = sorted(b.filter(F.col("dataset") == "train").collect())
    assert train_a == train_b


def test_drop_columns_is_strict(spark):
    df = landed_frame(spark, [landed_line(*GOLDEN_LINES[0])])
    assert "city" not in drop_columns(df, ["city"]).columns
    with pytest.raises(MissingColumnsError):
        drop_columns(df, ["no_such_column"])
