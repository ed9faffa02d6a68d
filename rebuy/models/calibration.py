"""Correcting stored probabilities by what the scored validation orders really did."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.evaluation import log_loss
from rebuy.session import materialize

CURVE_SCHEMA = "model string, intercept double, slope double"


def calibration_curves(scored: DataFrame, split: str = "val") -> DataFrame:
    """``model, intercept, slope`` of each model's most likely logistic curve.

    ``scored`` has ``model, split, probability, target``.  A curve exists only where the
    probabilities of the two targets overlap; both numbers are null for other models, and
    models without scores in ``split`` have no row.
    """
    counts = materialize(scored.filter(F.col("split") == split).groupBy(
        "model", "probability", "target").agg(F.count(F.lit(1)).cast("double").alias("n")), "calibration")
    repeat = F.col("target") == 1
    bounds = {f"{end.__name__}_{name}": end(F.when(rows, F.col("probability")))
              for end in (F.min, F.max) for name, rows in (("repeat", repeat), ("single", ~repeat))}
    overlap = F.coalesce((F.col("min_repeat") < F.col("max_single"))
                         & (F.col("min_single") < F.col("max_repeat")), F.lit(False))
    models = counts.groupBy("model").agg(*[c.alias(n) for n, c in bounds.items()]).select(
        "model", overlap.alias("overlap"))
    learner = LogisticRegression(featuresCol="x", labelCol="target", weightCol="n",
                                 maxIter=1_000, tol=1e-15)
    curves = []
    for row in models.collect():  # one row per model
        intercept = slope = None
        if row["overlap"]:
            fitted = learner.fit(counts.filter(F.col("model") == row["model"]).select(
                array_to_vector(F.array("probability")).alias("x"), "target", "n"))
            intercept, slope = float(fitted.intercept), float(fitted.coefficients[0])
        curves.append((row["model"], intercept, slope))
    return scored.sparkSession.createDataFrame(curves, CURVE_SCHEMA)


def calibrated(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """Adds ``calibrated_probability``; null where the model has no curve."""
    # One row per model.
    return scored.join(F.broadcast(curves), "model", "left").withColumn(
        "calibrated_probability",
        1 / (1 + F.exp(-(F.col("intercept") + F.col("slope") * F.col("probability"))))
    ).drop("intercept", "slope")


def calibration_gain(scored: DataFrame, split: str = "test") -> DataFrame:
    """``model, n, log_loss, calibrated_log_loss`` over the calibrated scores of ``split``."""
    rows = scored.filter((F.col("split") == split) & F.col("calibrated_probability").isNotNull())
    after = log_loss(rows, ["model"], score="calibrated_probability")
    return log_loss(rows, ["model"]).join(
        after.select("model", F.col("log_loss").alias("calibrated_log_loss")), "model")
