"""Profiling of the landed lines and the clean table.

Every profile is one or two aggregate passes with map-side partial
aggregation; results are small tables (one row per column, value, month or
pair).  Per-column results are produced by aggregating all columns in one
pass and unpivoting the single result row with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.functions.calendar import epoch_micros, month_name
from rebuy.operators.ingest import current_versions


def _stack(df: DataFrame, names: list[str], key: str, value: str, prefix: str = "") -> DataFrame:
    """Unpivot a one-row frame of per-column results into (key, value) rows."""
    parts = ", ".join(f"'{n}', `{prefix}{n}`" for n in names)
    return df.select(F.expr(f"stack({len(names)}, {parts}) as ({key}, {value})"))


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows, columns)`` for each named frame."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        out = one if out is None else out.unionByName(one)
    return out


def column_info(df: DataFrame) -> DataFrame:
    """``(column_name, position, data_type, non_null)`` per column."""
    spark = df.sparkSession
    counts = _stack(df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]),
                    df.columns, "column_name", "non_null")
    meta = spark.createDataFrame(
        [(f.name, i + 1, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string")
    return meta.join(F.broadcast(counts), "column_name").select(
        "column_name", "position", "data_type", F.col("non_null").cast("bigint"))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` per column; only real nulls count."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return _stack(agg, df.columns, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("bigint"))


def duplicate_count(raw: DataFrame, business: list[str],
                    line_key: tuple[str, str] = ("source_file", "line_number")) -> DataFrame:
    """``(rows, exact_repeats, business_repeats)``.

    Landed lines with the same file and line number are exact copies, so
    distinct whole rows are counted on that narrow key; distinct business
    rows group on all business columns (nulls group together).  Nearly all of those
    differ, so lines are dealt out before they are grouped: no task that reads a whole
    file has to hold its lines.
    """
    lines = raw.groupBy(*line_key).agg(F.count(F.lit(1)).alias("_c")).select(
        F.count(F.lit(1))).scalar()
    biz = raw.select(*business).repartition(*business).groupBy(*business).agg(F.count(F.lit(1)).alias("_c")).select(
        F.count(F.lit(1))).scalar()
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") - lines).alias("exact_repeats"),
        (F.col("rows") - biz).alias("business_repeats"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``(column_name, distinct_values)``: exact distinct non-null values per column."""
    agg = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return _stack(agg, df.columns, "column_name", "distinct_values").select(
        "column_name", F.col("distinct_values").cast("bigint"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """``(column_name, distinct_estimate)``: HyperLogLog++ estimates.

    Columns whose estimate is below ``exact_below`` are then counted exactly;
    their value sets are small, so that second pass costs little and small
    counts come out exact.
    """
    spark = df.sparkSession
    est = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in df.columns])
    first = est.collect()[0].asDict()
    small = [c for c in df.columns if first[c] < exact_below]
    exact = {}
    if small:
        exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in small]).collect()[0].asDict()
    rows = [(c, float(exact.get(c, first[c]))) for c in df.columns]
    return spark.createDataFrame(rows, "column_name string, distinct_estimate double")


def numeric_summary(df: DataFrame, columns: list[str], ts_columns: list[str] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Timestamp columns are summarised in seconds since 1970-01-01, without a
    standard deviation.  Quartiles are exact and found without sorting a column
    in one task.  ``df`` is read several times, so pass a written table.
    """
    from rebuy.operators.quantiles import exact_quantiles

    names = list(columns) + list(ts_columns)
    exprs = {c: (epoch_micros(c) / F.lit(1_000_000.0)) if c in ts_columns else F.col(c).cast("double")
             for c in names}
    moments = []
    for c in names:
        v = exprs[c]
        std = F.lit(None).cast("double") if c in ts_columns else F.stddev_samp(v)
        moments.append(F.struct(F.count(v).alias("count"), F.avg(v).alias("mean"), std.alias("std"),
                                F.min(v).alias("min"), F.max(v).alias("max")).alias(c))
    parts = ", ".join(f"'{n}', `{n}`" for n in names)
    long = df.agg(*moments).select(F.expr(f"stack({len(names)}, {parts}) as (column_name, s)"))
    return long.join(exact_quantiles(df, exprs, [0.25, 0.5, 0.75]), "column_name", "left").select(
        "column_name", F.col("s.count").cast("bigint").alias("count"), F.col("s.mean").alias("mean"),
        F.when(F.col("s.count") >= 2, F.col("s.std")).alias("std"), F.col("s.min").alias("min"),
        F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"),
        F.col("s.max").alias("max"))


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles from Greenwald-Khanna summaries (rank error 1/accuracy)."""
    exprs = [F.struct(F.count(F.col(c)).alias("n"),
                      F.percentile_approx(F.col(c).cast("double"),
                                          [0.25, 0.5, 0.75], accuracy).alias("q")).alias(c)
             for c in columns]
    parts = ", ".join(f"'{n}', `{n}`" for n in columns)
    long = df.agg(*exprs).select(F.expr(f"stack({len(columns)}, {parts}) as (column_name, s)"))
    return long.select("column_name", F.col("s.n").cast("bigint").alias("n"),
                       F.col("s.q")[0].alias("q1"), F.col("s.q")[1].alias("median"),
                       F.col("s.q")[2].alias("q3"))


def columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """``(all_equal, mismatched_rows)``: a null on either side is a mismatch."""
    same = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) == F.col(b))
    return df.agg(F.count_if(~F.coalesce(same, F.lit(False))).alias("mismatched_rows")).select(
        (F.col("mismatched_rows") == 0).alias("all_equal"), "mismatched_rows")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count, share, rank)`` over non-null values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w_col = Window.partitionBy("column_name")
    w_rank = w_col.orderBy(F.desc("count"), "value")
    return counts.select(
        "column_name", "value", "count",
        (F.col("count") / F.sum("count").over(w_col)).alias("share"),
        F.row_number().over(w_rank).cast("int").alias("rank"))


def monthly_counts(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Orders per (year, month) with the month name and a display position.

    Display order is year ascending, then month name descending as text.
    """
    counts = df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.first(month_name(ts)).alias("month_name"))
    pos = F.row_number().over(Window.orderBy("year", F.desc("month_name")))
    return counts.select("year", "month", "month_name", "transaction_count",
                         pos.cast("int").alias("position"))


def monthly_average_by_month_name(monthly: DataFrame) -> DataFrame:
    """Mean monthly count per month over the years with orders in that month."""
    return monthly.groupBy("month", "month_name").agg(
        F.count(F.lit(1)).alias("years"), F.avg("transaction_count").alias("avg_count")).select(
        "month", "month_name", F.col("years").cast("bigint"), "avg_count")


def dependency_check(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(determinant, dependent, groups, violating_groups, holds)`` per pair.

    All pairs are checked in one pass: rows are unpivoted to
    ``(pair, determinant value, dependent value)`` and de-duplicated with
    partial aggregation, so each task ships only distinct triples.
    """
    spark = df.sparkSession
    triples = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("string").alias("det"),
                 F.col(b).cast("string").alias("dep"))
        for i, (a, b) in enumerate(pairs)])).alias("t")).select("t.*")
    triples = triples.filter(F.col("det").isNotNull() & F.col("dep").isNotNull())
    per_group = (triples.groupBy("pair", "det", "dep").agg(F.count(F.lit(1)).alias("_c"))
                 .groupBy("pair", "det").agg(F.count(F.lit(1)).alias("_deps")))
    per_pair = per_group.groupBy("pair").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("_deps") > 1).alias("violating_groups"))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pair int, determinant string, dependent string")
    out = names.join(F.broadcast(per_pair), "pair", "left")
    groups = F.coalesce(F.col("groups"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("violating_groups"), F.lit(0)).cast("bigint")
    return out.select("determinant", "dependent", groups.alias("groups"),
                      bad.alias("violating_groups"), (bad == 0).alias("holds"))


def gender_conflicts(df: DataFrame, key: str = "customer_id", col: str = "gender") -> DataFrame:
    """Customers with both 'Male' and 'Female' rows, with both counts."""
    per = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_if(F.col(col) == "Male").alias("male_rows"),
        F.count_if(F.col(col) == "Female").alias("female_rows"))
    return per.filter((F.col("male_rows") > 0) & (F.col("female_rows") > 0)).select(
        key, F.col("male_rows").cast("bigint"), F.col("female_rows").cast("bigint"))


def current_rows(raw: DataFrame) -> DataFrame:
    """Each transaction's latest landed line, unvalidated."""
    return current_versions(raw)


def first_distinct_lines(raw: DataFrame, n: int,
                         order: tuple[str, ...] = ("ingested_at", "source_file", "line_number"),
                         line_key: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """The ``n`` distinct landed lines first in ``order``, with ``position`` 1..n.

    The first ``n`` distinct keys are found from the key columns alone; their
    whole rows are then fetched by a join, once each.
    """
    first = raw.select(*order).distinct().orderBy(*order).limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy(*order)))
    rows = raw.join(F.broadcast(first), list(order)).dropDuplicates(list(line_key))
    return rows.select(F.col("position").cast("int"), *raw.columns)
