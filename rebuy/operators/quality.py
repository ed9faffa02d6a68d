"""Data-quality gates for the model datasets.

Three checks per dataset: fully repeated rows, missing values per column and
non-numeric columns.  The report has a row per (dataset, check, column) with
its violation count, zeros included, so a dataset passes when every count is
0.  ``assert_gates_pass`` turns the report into a failure for callers that
want the job to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.session import materialize


class QualityGateError(AssertionError):
    """A model dataset failed a data-quality gate."""


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def quality_report(datasets: DataFrame, checked: list[str], dataset_col: str = "dataset",
                   dataset_names: list[str] | None = None) -> DataFrame:
    """``(dataset, check, column_name, violations)`` for the checked columns.

    ``duplicates`` counts rows equal to an earlier row of the same dataset in
    every checked column (null equal to null).  Equal rows have equal hashes, so
    only rows whose hash occurs again are compared in full.  ``nulls`` is one
    aggregate pass.  ``numeric`` reads the schema only.
    """
    spark: SparkSession = datasets.sparkSession
    names = dataset_names or ["train", "val", "test", "full"]

    hashed = datasets.withColumn("_hash", F.xxhash64(*checked))
    # Written first: Spark then knows its size, and sends it to the rows if it is small.
    again = materialize(hashed.groupBy(dataset_col, "_hash").agg(F.count(F.lit(1)).alias("_c"))
                        .filter(F.col("_c") > 1).select(dataset_col, "_hash"), "repeats")
    dup = (hashed.join(again, [dataset_col, "_hash"], "left_semi").groupBy(dataset_col, *checked).agg(F.count(F.lit(1)).alias("_c"))
           .groupBy(dataset_col).agg(F.sum(F.col("_c") - 1).alias("violations"))
           .select(dataset_col, F.lit("duplicates").alias("check"),
                   F.lit("*").alias("column_name"), "violations"))

    null_counts = datasets.groupBy(dataset_col).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
    stack_expr = ", ".join(f"'{c}', `{c}`" for c in checked)
    nulls = null_counts.select(
        dataset_col, F.lit("nulls").alias("check"),
        F.expr(f"stack({len(checked)}, {stack_expr}) as (column_name, violations)"))

    kinds = [(c, 0 if _numeric(datasets.schema[c].dataType) else 1) for c in checked]
    numeric = spark.createDataFrame(
        [(n, "numeric", c, v) for n in names for c, v in kinds],
        f"{dataset_col} string, check string, column_name string, violations bigint")

    measured = dup.unionByName(nulls)
    expected = spark.createDataFrame(
        [(n, "duplicates", "*") for n in names] + [(n, "nulls", c) for n in names for c in checked],
        f"{dataset_col} string, check string, column_name string")
    filled = (expected.join(measured, [dataset_col, "check", "column_name"], "left")
              .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")))
    return filled.unionByName(numeric)


def gate_status(report: DataFrame, dataset_col: str = "dataset") -> DataFrame:
    """``(dataset, passed, violations)``: a dataset passes when all counts are 0."""
    return report.groupBy(dataset_col).agg(
        (F.sum("violations") == 0).alias("passed"), F.sum("violations").alias("violations"))


def assert_gates_pass(report: DataFrame, dataset_col: str = "dataset") -> None:
    """Raise ``QualityGateError`` listing the failed checks, if any."""
    failed = (report.filter(F.col("violations") > 0)
              .orderBy(dataset_col, "check", "column_name").collect())
    if failed:
        detail = ", ".join(f"{r[dataset_col]}/{r['check']}/{r['column_name']}={r['violations']}"
                           for r in failed)
        raise QualityGateError(f"quality gates failed: {detail}")
