"""Scoring as orders land, tests over past quarters and feature importance.

Built rows are made up for the tests; models are small to keep them quick.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from rebuy.operators import backtest as bt
from rebuy.operators.datasets import FEATURE_COLUMNS
from rebuy.operators.ingest import as_of
from rebuy.operators.timeline import customer_timeline
from rebuy.plans import  tables

SMALL_FOREST = {"n_estimators": 3, "max_depth": 3, "min_samples_leaf": 1}


def test_later_orders_change_no_earlier_features(spark, sf0001):
    clean = tables.clean(spark, sf0001, written=True)
    cutoff = 2023 * 4 + 2  # July 2023

    def features(orders):
        rows = bt.with_quarters(customer_timeline(orders))
        wanted = rows.filter(F.col("usable") <= cutoff).withColumns(
            {"quarter": F.lit(cutoff), "training": F.lit(True)})
        return bt.features_at_cutoffs(wanted, rows, [cutoff, cutoff + 1]).select(
            *FEATURE_COLUMNS, "target")

    everything = features(clean)
    before = features(clean.filter("datetime < TIMESTAMP_NTZ '2023-07-01 00:00:00'"))
    assert before.count() > 500
    assert everything.exceptAll(before).isEmpty() and before.exceptAll(everything).isEmpty()
    customer = everything.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount_us").alias("bill"),
        F.max("customer_num_of_transactions").alias("found_n"), F.max("customer_avg_bill").alias("found"))
    assert customer.filter("n != found_n OR abs(bill - found) > 1e-9 * bill").isEmpty()


def numbered_rows(spark, width):
    """First feature: the label; last: a constant; the others: the row's number."""
    number = F.col("id").cast("double")
    values = [(F.col("id") % 2).cast("double"), *[number] * (width - 2), F.lit(7.0)]
    return spark.range(200).select(F.col("id").alias("transaction_id"),
                                   array_to_vector(F.array(*values)).alias("features"),
                                   (F.col("id") % 2).cast("double").alias("label"))
