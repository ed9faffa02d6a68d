"""Target encoding of categorical columns, fitted on the training split.

The fit is the label mean per exact value (no smoothing) plus the overall
training mean (the prior).  All four columns are fitted in one pass: the
training rows are unpivoted into ``(column_name, value, target)`` and grouped
with partial (map-side) aggregation, so the shuffle carries one row per
distinct value per task, not per order.

Applying the fit joins each column's lookup.  Lookups hold one row per
distinct value; adaptive execution measures them after the fit's shuffle and
broadcasts them when they are small, falling back to a shuffle join (with
skew splitting for popular values) when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODED_COLUMNS = ["product", "state", "category", "customer_login_type"]


def target_encoding_fit(train_rows: DataFrame, columns: list[str] = ENCODED_COLUMNS,
                        label: str = "target") -> DataFrame:
    """``(column_name, value, train_rows, target_mean)``; ``value`` null is the prior."""
    stacked = train_rows.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("kv"),
        F.col(label).alias("_y"))
    per_value = (stacked.filter(F.col("kv.value").isNotNull())
                 .groupBy(F.col("kv.column_name").alias("column_name"),
                          F.col("kv.value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("train_rows"), F.avg("_y").alias("target_mean")))
    prior = train_rows.select(F.struct(F.count(F.lit(1)).alias("n"), F.avg(label).alias("m"))).scalar()
    names = train_rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    priors = names.select("column_name", F.lit(None).cast("string").alias("value"),
                          prior.getField("n").alias("train_rows"),
                          prior.getField("m").alias("target_mean"))
    return per_value.unionByName(priors)


def attach_encoding_lookups(rows: DataFrame, fit: DataFrame,
                            columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Adds ``_m_<column>`` (train mean of the exact value, null if unseen or
    null) for each column, and ``_prior`` (the overall train mean)."""
    prior = fit.filter(F.col("value").isNull()).select(F.max("target_mean")).scalar()
    out = rows.withColumn("_prior", prior)
    for c in columns:
        lookup = (fit.filter((F.col("column_name") == c) & F.col("value").isNotNull())
                  .select(F.col("value").alias(f"_v_{c}"), F.col("target_mean").alias(f"_m_{c}")))
        out = out.join(lookup, out[c].cast("string") == lookup[f"_v_{c}"], "left").drop(f"_v_{c}")
    return out


def encoded_value(column: str, in_train: F.Column) -> F.Column:
    """The encoding of ``column`` on a row with lookups attached.

    Rows where ``in_train`` holds keep a null for a null value; other rows get
    the prior for a null or unseen value.
    """
    return (F.when(F.col(column).isNull() & in_train, F.lit(None).cast("double"))
            .otherwise(F.coalesce(F.col(f"_m_{column}"), F.col("_prior"))))


def apply_target_encoding(rows: DataFrame, fit: DataFrame, in_train: F.Column,
                          columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """Adds ``<column>_encoded`` for each column (see ``encoded_value``)."""
    out = attach_encoding_lookups(rows.withColumn("_in_train", in_train), fit, columns)
    for c in columns:
        out = out.withColumn(f"{c}_encoded", encoded_value(c, F.col("_in_train")))
    return out.drop("_in_train", "_prior", *[f"_m_{c}" for c in columns])
