"""Time-based train / validation / test split.

The cutoffs come from the latest order: ``test_end`` is the latest instant
minus a calendar holdout (two months by default, clamped to the month's last
day and keeping the time of day); validation and test each span a week
before it.  Rows at or after ``test_end`` form the unlabelled ``tail``.

The cutoffs are a one-row aggregate; they are attached to rows as a scalar
subquery (computed once, no join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ["train", "val", "test", "tail"]


def split_cutoffs(clean: DataFrame, holdout_months: int = 2, val_days: int = 7,
                  test_days: int = 7, ts: str = "datetime") -> DataFrame:
    """One row: max_datetime, train_end, val_end, test_end."""
    latest = clean.agg(F.max(ts).alias("max_datetime"))
    test_end = F.col("max_datetime") - F.make_ym_interval(F.lit(0), F.lit(holdout_months))
    val_end = test_end - F.make_dt_interval(F.lit(test_days))
    train_end = val_end - F.make_dt_interval(F.lit(val_days))
    return latest.select("max_datetime", train_end.alias("train_end"),
                         val_end.alias("val_end"), test_end.alias("test_end"))


def split_of(ts_col, train_end, val_end, test_end):
    return (F.when(ts_col < train_end, F.lit("train"))
            .when(ts_col < val_end, F.lit("val"))
            .when(ts_col < test_end, F.lit("test"))
            .otherwise(F.lit("tail")))


CUTOFF_FIELDS = ["max_datetime", "train_end", "val_end", "test_end"]


def cutoff_values(cutoffs: DataFrame) -> dict:
    """The four cutoffs as scalar-subquery columns (one subquery, four fields)."""
    one = cutoffs.select(F.struct(*CUTOFF_FIELDS)).scalar()
    return {name: one.getField(name) for name in CUTOFF_FIELDS}


def time_split(rows: DataFrame, cutoffs: DataFrame, ts: str = "datetime",
               keep_cutoffs: bool = False) -> DataFrame:
    """Adds ``split``: train, val, test or tail, by half-open cutoff ranges."""
    c = cutoff_values(cutoffs)
    out = rows.withColumn("split", split_of(F.col(ts), c["train_end"], c["val_end"], c["test_end"]))
    if keep_cutoffs:
        out = out.withColumns(c)
    return out


def all_splits(spark: SparkSession) -> DataFrame:
    """The four split names with their display order."""
    return spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, split_order int")


def split_sizes(split_rows: DataFrame) -> DataFrame:
    """Rows per split (all four, 0 when empty) and share of all rows, rounded to 2 places."""
    spark = split_rows.sparkSession
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    out = (all_splits(spark).join(F.broadcast(counts), "split", "left")
           .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")))
    total = F.sum("rows").over(_whole())
    return out.select("split", "rows",
                      F.round(F.try_divide(F.col("rows"), total), 2).cast("double").alias("share"))


def label_rate_by_split(labelled: DataFrame) -> DataFrame:
    """Rows, positives and label rate per split (all four rows)."""
    spark = labelled.sparkSession
    counts = labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum("target").alias("positives"))
    out = all_splits(spark).join(F.broadcast(counts), "split", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return out.select("split", rows.alias("rows"), pos.alias("positives"),
                      F.when(rows > 0, pos / rows).alias("label_rate"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(1))
