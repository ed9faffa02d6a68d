"""Exact quantiles with linear interpolation, without one task holding a column.

Spark's exact ``percentile`` keeps a map of every distinct value of a
column in one aggregation buffer.  Here the selection is distributed:

1. values are reduced to ``(column, value) -> count`` with partial
   aggregation, so heavy repeats collapse before the shuffle;
2. approximate quantiles (``percentile_approx``) provide splitters per
   column, cutting the values into ranges of balanced weight; the number of
   ranges follows the column's approximate distinct count, so a range holds
   a bounded number of distinct values (a bounded summary on the driver:
   columns x ranges numbers);
3. per-range counts and their running sums locate the range holding each
   target rank;
4. only those ranges are ranked value by value to read the values at ranks
   ``floor(p (n - 1))`` and ``ceil(p (n - 1))``, which are interpolated.

The result equals interpolated quantiles of a full sort.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, columns: dict, probs: list[float],
                    values_per_range: int = 1_000_000, n_ranges: int | None = None,
                    max_ranges: int = 65_536) -> DataFrame:
    """``(column_name, n, q_<i> for each prob)`` over non-null values.

    ``columns`` maps a column name to the (numeric) expression to summarise.
    Each column is cut into enough ranges that a range holds about
    ``values_per_range`` distinct values (from an approximate distinct
    count), unless ``n_ranges`` fixes the number.
    """
    spark = df.sparkSession
    names = list(columns)
    values = df.select(*[columns[c].cast("double").alias(c) for c in names])

    # Splitters: a bounded summary (at most max_ranges - 1 numbers per column).
    if n_ranges is None:
        distinct = values.agg(*[F.approx_count_distinct(c).alias(c) for c in names]).collect()[0]
        ranges = {c: int(min(max_ranges, max(2, math.ceil((distinct[c] or 0) / values_per_range))))
                  for c in names}
    else:
        ranges = {c: n_ranges for c in names}
    approx = values.agg(*[
        F.percentile_approx(c, [i / ranges[c] for i in range(1, ranges[c])], 10 * ranges[c]).alias(c)
        for c in names]).collect()[0]
    splits = []
    for c in names:
        cuts = sorted(set(v for v in (approx[c] or []) if v is not None and math.isfinite(v)))
        # A bucketizer needs at least one inner split; any value serves for
        # a column without values.
        splits.append([-math.inf] + (cuts or [0.0]) + [math.inf])
    bucketed = Bucketizer(splitsArray=splits, inputCols=names,
                          outputCols=[f"_b_{c}" for c in names],
                          handleInvalid="keep").transform(values)

    stacked = bucketed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b_{c}").cast("int").alias("bucket"),
                 F.col(c).alias("value")) for c in names])).alias("x")).select("x.*")
    per_value = (stacked.filter(F.col("value").isNotNull())
                 .groupBy("column_name", "bucket", "value").agg(F.count(F.lit(1)).alias("cnt")))

    per_bucket = per_value.groupBy("column_name", "bucket").agg(F.sum("cnt").alias("bcnt"))
    w_before = (Window.partitionBy("column_name").orderBy("bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(
        "column_name", "bucket", "bcnt",
        F.coalesce(F.sum("bcnt").over(w_before), F.lit(0)).alias("before"),
        F.sum("bcnt").over(Window.partitionBy("column_name")).alias("n"))

    # Target 0-based ranks per column and probability; every range keeps the
    # target ranks it holds (at most two per probability), so no join is needed.
    n = F.col("n")
    wanted = F.array(*[
        F.struct(F.lit(i).alias("i"), F.floor(F.lit(p) * (n - 1)).cast("bigint").alias("rank"))
        for i, p in enumerate(probs)] + [
        F.struct(F.lit(i).alias("i"), F.ceil(F.lit(p) * (n - 1)).cast("bigint").alias("rank"))
        for i, p in enumerate(probs)])
    held = F.filter(wanted, lambda r: (r["rank"] >= F.col("before"))
                    & (r["rank"] < F.col("before") + F.col("bcnt")))
    located = (per_bucket.select("column_name", "bucket", "before", F.explode(held).alias("r"))
               .select("column_name", "bucket", "before", "r.rank", "r.i").distinct())
    targets = per_bucket.select("column_name", "n").distinct().select(
        "column_name", "n", F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(p).alias("p")) for i, p in enumerate(probs)])).alias("t"))
    pos = F.col("t.p") * (F.col("n") - 1)
    targets = targets.select("column_name", "n", F.col("t.i").alias("i"),
                             pos.alias("pos"),
                             F.floor(pos).cast("bigint").alias("lo"),
                             F.ceil(pos).cast("bigint").alias("hi"))

    # Rank values only inside the located ranges.
    needed = located.select("column_name", "bucket", "before").distinct()
    inside = per_value.join(needed, ["column_name", "bucket"], "left_semi")
    w_in = Window.partitionBy("column_name", "bucket").orderBy("value")
    inside = inside.select(
        "column_name", "bucket", "value",
        (F.sum("cnt").over(w_in.rowsBetween(Window.unboundedPreceding, -1))).alias("_c0"),
        F.sum("cnt").over(w_in.rowsBetween(Window.unboundedPreceding, 0)).alias("_c1"))
    picked = located.join(inside, ["column_name", "bucket"]).filter(
        (F.col("rank") - F.col("before") >= F.coalesce(F.col("_c0"), F.lit(0)))
        & (F.col("rank") - F.col("before") < F.col("_c1"))
    ).select("column_name", "i", "rank", "value")

    lo = picked.alias("l")
    hi = picked.alias("h")
    t = targets.alias("t")
    joined = (t.join(lo, (F.col("t.column_name") == F.col("l.column_name"))
                     & (F.col("t.i") == F.col("l.i")) & (F.col("t.lo") == F.col("l.rank")))
              .join(hi, (F.col("t.column_name") == F.col("h.column_name"))
                    & (F.col("t.i") == F.col("h.i")) & (F.col("t.hi") == F.col("h.rank"))))
    frac = F.col("t.pos") - F.col("t.lo")
    q = F.col("l.value") + (F.col("h.value") - F.col("l.value")) * frac
    long = joined.select(F.col("t.column_name").alias("column_name"), F.col("t.n").alias("n"),
                         F.col("t.i").alias("i"), q.alias("q"))
    wide = long.groupBy("column_name", "n").pivot("i", list(range(len(probs)))).agg(F.first("q"))
    out = wide.select("column_name", F.col("n").cast("bigint").alias("n"),
                      *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])
    # Columns without values still get a row.
    names_df = spark.createDataFrame([(c,) for c in names], "column_name string")
    return names_df.join(out, "column_name", "left")
