"""The four model datasets: train, val, test and full.

``labelled_rows`` attaches the split, the repeat label and every
per-customer quantity to the clean rows in one timeline pass.
``feature_datasets`` fans each row out to its datasets (its split, if not the
tail, and ``full``) with a single ``explode`` -- no union that would re-read
the input -- and picks the customer aggregates per dataset:

* train: aggregates over the customer's train rows (later train orders too);
* val, test: the same train aggregates, 0 when the customer has no train row;
* full: aggregates over all of the customer's rows.

Gap and label look across split boundaries: they are computed over all clean
rows before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.calendar import is_weekend, is_working_time
from rebuy.operators.encoding import (ENCODED_COLUMNS, attach_encoding_lookups,
                                      encoded_value, target_encoding_fit)
from rebuy.operators.splits import split_cutoffs, time_split
from rebuy.operators.timeline import DEFAULT_HORIZON_DAYS, aggregate_exprs, customer_timeline
from rebuy.session import materialize

DATASETS = ["train", "val", "test", "full"]

# Model features, in the fixed order of the feature vector.
FEATURE_COLUMNS = [
    "transaction_id", "customer_id", "device_type", "delivery_type", "transaction_result",
    "amount_us", "individual_price_us", "quantity", "year", "month",
    "days_since_last_order", "is_working_time", "is_weekend",
    "product_encoded", "state_encoded", "category_encoded", "customer_login_type_encoded",
    "average_days_between_orders", "customer_num_of_transactions", "customer_avg_bill",
    "customer_avg_price_per_item", "customer_avg_quantity",
]

# Column order of the dataset table.
DATASET_COLUMNS = [
    "dataset", "transaction_id", "customer_id", "device_type", "delivery_type",
    "transaction_result", "amount_us", "individual_price_us", "quantity", "year", "month",
    "days_since_last_order", "is_working_time", "is_weekend",
    "product_encoded", "state_encoded", "category_encoded", "customer_login_type_encoded",
    "average_days_between_orders", "customer_num_of_transactions", "customer_avg_bill",
    "customer_avg_price_per_item", "customer_avg_quantity", "target",
]

AGGREGATE_COLUMNS = ["customer_num_of_transactions", "average_days_between_orders",
                     "customer_avg_bill", "customer_avg_price_per_item", "customer_avg_quantity"]


def labelled_rows(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS,
                  holdout_months: int = 2, val_days: int = 7, test_days: int = 7,
                  cutoffs: DataFrame | None = None) -> DataFrame:
    """Clean rows with ``split``, ``target`` and the timeline columns."""
    if cutoffs is None:
        cutoffs = split_cutoffs(clean, holdout_months, val_days, test_days)
    with_split = time_split(clean, cutoffs)
    return customer_timeline(with_split, horizon_days=horizon_days,
                             train_flag=F.col("split") == "train")


def feature_datasets(labelled: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """One row per (dataset, transaction_id) with the 22 features and ``target``."""
    if fit is None:
        # The fit is read by four lookups and the prior: write it once (it
        # holds one row per distinct value) instead of aggregating five times.
        fit = materialize(target_encoding_fit(labelled.filter(F.col("split") == "train")),
                          "encodings")
    looked_up = attach_encoding_lookups(labelled, fit)
    datasets = F.when(F.col("split") == "tail", F.array(F.lit("full"))).otherwise(
        F.array(F.col("split"), F.lit("full")))
    exploded = looked_up.withColumn("dataset", F.explode(datasets))
    in_train = F.col("dataset") == "train"
    ds = F.col("dataset")
    return exploded.select(
        "dataset", "transaction_id", "customer_id", "device_type", "delivery_type",
        "transaction_result", "amount_us", "individual_price_us", "quantity",
        F.year("datetime").alias("year"), F.month("datetime").alias("month"),
        "days_since_last_order",
        is_working_time("datetime").alias("is_working_time"),
        is_weekend("datetime").alias("is_weekend"),
        *[encoded_value(c, in_train).alias(f"{c}_encoded") for c in ENCODED_COLUMNS],
        *_ordered_aggregates(ds),
        "target",
    )


def _ordered_aggregates(ds: Column) -> list[Column]:
    """Customer aggregates per dataset: all rows for 'full', train rows (0 when
    the customer has none) for the others."""
    full, train = aggregate_exprs("cust"), aggregate_exprs("train")
    by_name = {}
    for name in AGGREGATE_COLUMNS:
        zero = F.lit(0).cast("bigint" if name == "customer_num_of_transactions" else "double")
        by_name[name] = (F.when(ds == "full", full[name]).when(F.col("train_rows") > 0, train[name])
                         .otherwise(zero).alias(name))
    return [by_name[n] for n in DATASET_COLUMNS if n in by_name]


def feature_matrix(datasets: DataFrame) -> DataFrame:
    """``(dataset, transaction_id, features array<double>, label)``; nulls stay null."""
    return datasets.select(
        "dataset", "transaction_id",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col("target").alias("label"))


def train_val_union(datasets: DataFrame) -> DataFrame:
    """Train and val rows stacked for a refit; features are not refitted."""
    return datasets.filter(F.col("dataset").isin("train", "val"))
