"""Repeat-purchase reports over labelled clean rows.

Rates that compare periods only use *complete* rows -- orders whose horizon
has fully elapsed before the latest clean order -- so recent orders with
unfinished labels do not drag rates down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import MICROS_PER_DAY, week_start

HORIZONS_DAYS = [7, 14, 30, 60, 90]


def with_latest(rows: DataFrame, of: DataFrame | None = None, ts: str = "datetime") -> DataFrame:
    """Attach the latest instant of ``of`` (default ``rows``) to every row.

    The latest instant is a scalar subquery: computed once, no join.
    """
    src = rows if of is None else of
    latest = src.select(F.struct(F.max(ts).alias("t"), F.max("_u").alias("u"))).scalar()
    return rows.withColumns({"_latest": latest.getField("t"), "_latest_u": latest.getField("u")})


def complete_flag(horizon_days: int = 60, ts: str = "datetime") -> Column:
    return F.col(ts) + F.make_dt_interval(F.lit(horizon_days)) <= F.col("_latest")


def repeat_rate_by_product(labelled: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Products ranked by the repeat rate of their complete orders."""
    rows = with_latest(labelled).filter(complete_flag(horizon_days))
    per = rows.filter(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives"))
    rank = F.row_number().over(Window.orderBy(F.desc("repeat_rate"), F.desc("rows"), "product"))
    return (per.withColumn("repeat_rate", F.col("positives") / F.col("rows"))
            .select("product", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
                    "repeat_rate", rank.cast("int").alias("rank")))


def repeat_rate_rollup(labelled: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Repeat rate by state > device > login type with subtotals and a grand total."""
    rows = with_latest(labelled).filter(complete_flag(horizon_days))
    cols = ["state", "device_type", "customer_login_type"]
    agg = rows.rollup(*cols).agg(F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives"),
                                 F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return agg.select(level.alias("level"), *cols, F.col("rows").cast("bigint"),
                      F.col("positives").cast("bigint"),
                      (F.col("positives") / F.col("rows")).alias("repeat_rate"))


def label_rate_by_week(labelled: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Repeat rate per ISO week, and whether every order of the week is complete."""
    rows = with_latest(labelled)
    return rows.groupBy(week_start("datetime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives"),
        F.bool_and(complete_flag(horizon_days)).alias("complete"),
    ).select("week_start", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
             (F.col("positives") / F.col("rows")).alias("rate"), "complete")


def horizon_sweep(labelled: DataFrame, horizons: list[int] = HORIZONS_DAYS) -> DataFrame:
    """Repeat rate for several horizons over orders whose horizon has elapsed.

    The gap to the next later order (``next_gap_micros``) does not depend on
    the horizon, so all horizons come from one labelled pass.
    """
    rows = with_latest(labelled)
    spark = labelled.sparkSession
    hs = spark.createDataFrame([(h,) for h in horizons], "horizon_days int")
    crossed = rows.select("_u", "_latest_u", "next_gap_micros",
                          F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"))
    h_micros = F.col("horizon_days").cast("bigint") * F.lit(MICROS_PER_DAY)
    eligible = crossed.filter(F.col("_u") + h_micros <= F.col("_latest_u"))
    per = eligible.groupBy("horizon_days").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("next_gap_micros") <= h_micros).alias("positives"))
    out = hs.join(per, "horizon_days", "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return out.select("horizon_days", n.alias("rows"), p.alias("positives"),
                      F.when(n > 0, p / n).alias("rate"))


def customer_cohort_activity(clean: DataFrame, key: str = "customer_id",
                             ts: str = "datetime") -> DataFrame:
    """Cohorts by first-order month: customers and rows in each later month.

    Rows are first reduced to one per (customer, month) with partial
    aggregation; the cohort of each customer is a window over that small
    table (a customer has at most one row per month of the time span).
    """
    per_month = clean.groupBy(key, F.trunc(F.to_date(ts), "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_rows"))
    cohort = per_month.withColumn("cohort_month", F.min("_month").over(Window.partitionBy(key)))
    cohort = cohort.withColumn("months_since",
                               F.months_between("_month", "cohort_month").cast("int"))
    cells = cohort.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rows").alias("rows"))
    sizes = cohort.filter(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", F.col("customers").cast("bigint"),
        F.col("rows").cast("bigint"), F.col("cohort_size").cast("bigint"),
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def customer_rfm(clean: DataFrame, key: str = "customer_id", ts: str = "datetime") -> DataFrame:
    """Recency, frequency and monetary value per customer as of the latest order.

    ``recency_days``: whole days from the customer's last order to the latest
    clean order; ``orders``, ``revenue`` (sum of amounts), ``avg_order_value``,
    ``first_order`` and ``last_order``.  One grouped aggregate with map-side
    partial aggregation; the latest instant is a scalar subquery.
    """
    from rebuy.functions.calendar import epoch_micros, whole_days
    latest = clean.select(F.max(ts)).scalar()
    per = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_us").alias("revenue"),
        F.min(ts).alias("first_order"), F.max(ts).alias("last_order"))
    recency = whole_days(epoch_micros(latest) - epoch_micros(F.col("last_order")))
    return per.select(key, recency.alias("recency_days"), F.col("orders").cast("bigint"),
                      F.col("revenue").cast("bigint"), (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
                      "first_order", "last_order")
