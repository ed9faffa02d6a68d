"""Hand-derived values of a 17-row landed table (edge cases of every feature)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy.operators.datasets import feature_datasets, labelled_rows
from rebuy.operators.ingest import clean_transactions
from rebuy.operators.splits import split_cutoffs
from tests.fixtures import GOLDEN_EXPECTED, golden_raw


@pytest.fixture(scope="module")
def labelled(spark):
    return labelled_rows(clean_transactions(golden_raw(spark))).cache()


def test_cutoffs(spark):
    row = split_cutoffs(clean_transactions(golden_raw(spark))).collect()[0]
    assert str(row["train_end"]) == "2024-02-15 12:00:00"
    assert str(row["val_end"]) == "2024-02-22 12:00:00"
    assert str(row["test_end"]) == "2024-02-29 12:00:00"


def test_row_features(labelled):
    from rebuy.functions.calendar import is_weekend, is_working_time
    rows = labelled.select(
        "transaction_id", "amount_us", "individual_price_us", "days_since_last_order",
        is_working_time("datetime").alias("w"), is_weekend("datetime").alias("we"),
        "target", "split",
        F.when(F.col("train_rows") > 0, F.col("train_sum_bill") / F.col("train_rows"))
        .otherwise(0.0).alias("avg_bill"),
        (F.col("cust_sum_bill") / F.col("cust_rows")).alias("avg_bill_full")).collect()
    assert len(rows) == 17
    for r in rows:
        amount, price, gap, w, we, target, split, _, avg_bill, avg_full = GOLDEN_EXPECTED[r[0]]
        assert (r["amount_us"], r["individual_price_us"]) == (amount, price), r
        assert r["days_since_last_order"] == gap, r
        assert (r["w"], r["we"]) == (w, we), r
        assert r["target"] == target, r
        assert r["split"] == split, r
        assert r["avg_bill"] == pytest.approx(avg_bill), r
        assert r["avg_bill_full"] == pytest.approx(avg_full), r


def test_dataset_encodings_and_profiles(labelled):
    ds = feature_datasets(labelled).collect()
    seen = set()
    for r in ds:
        exp = GOLDEN_EXPECTED[r["transaction_id"]]
        split = exp[6]
        if r["dataset"] == "full":
            assert r["customer_avg_bill"] == pytest.approx(exp[9]), r
        else:
            assert r["dataset"] == split
            assert r["customer_avg_bill"] == pytest.approx(exp[8]), r
        assert r["product_encoded"] == pytest.approx(exp[7]), r
        seen.add((r["dataset"], r["transaction_id"]))
    in_splits = sum(1 for e in GOLDEN_EXPECTED.values() if e[6] != "tail")
    assert len(seen) == 17 + in_splits


def test_bucket_width_does_not_change_the_timeline(spark):
    from rebuy.operators.timeline import customer_timeline
    clean = clean_transactions(golden_raw(spark))
    cols = ["transaction_id", "target", "days_since_last_order", "prior_orders",
            "prior_sum_bill", "prior_latest_u", "cust_gap_sum", "next_gap_micros"]
    results = [sorted(customer_timeline(clean, bucket_micros=width).select(*cols).collect())
               for width in (86_400_000_000, 3_600_000_000, 300_000_000)]
    assert results[0] == results[1] == results[2]
