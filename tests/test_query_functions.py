"""Whole query functions over small folders: the profile report and single fits.

The landed lines of the report are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from rebuy.operators.evaluation import roc_auc
from rebuy.plans import queries as q
from tests.fixtures import golden_raw


def test_profile_report_by_hand(spark, tmp_path):
    golden_raw(spark).write.parquet(os.path.join(tmp_path, "raw_transactions.parquet"))
    rows = {(r["section"], r["item"], r["metric"]): r for r in q.profile_report(spark, str(tmp_path)).collect()}
    expected = {
        ("shape", "raw", "rows"): 17, ("shape", "raw", "columns"): 22, ("shape", "clean", "rows"): 17,
        ("null_counts", "amount_us", "nulls"): 1, ("null_counts", "quantity", "nulls"): 0,
        ("column_info", "amount_us", "non_null"): 16,
        ("duplicates", None, "exact_repeats"): 0,
        ("distinct_counts", "customer_id", "distinct_values"): 7,
        ("describe", "quantity", "min"): 1, ("describe", "quantity", "max"): 4,
        ("describe", "quantity", "median"): 1,
        ("value_counts", "product=Hat", "count"): 9, ("value_counts", "product=Hat", "rank"): 1,
        ("monthly_counts", "2024-01", "transaction_count"): 8,
        ("dependencies", "state->city", "violating_groups"): 0,
    }
    assert {key: rows[key]["value"] for key in expected} == expected
    assert rows["monthly_counts", "2024-01", "transaction_count"]["text"] == "January"
