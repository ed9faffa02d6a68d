"""Per-customer time-series features without a hot partition.

Labels (does the customer order again within the horizon?), the gap to the
previous order, point-in-time history features and the per-customer
aggregates are all defined over one customer's orders in time order.  The
obvious plan is a window partitioned by ``customer_id``; but one customer
can hold a large share of all rows, and a window partition is processed by a
single task.

So the series is cut into *buckets*: ``(customer_id, bucket)`` with
``bucket = floor(epoch_micros / bucket_micros)`` (one hour by default).  Every
per-row quantity is split into a part that needs only rows of the same bucket
(computed with row-level windows over ``(customer_id, bucket)``) and a part
that needs other buckets, which only depends on a small *bucket summary*
(first and last instant, counts and sums per bucket).  Summaries of one
customer number at most one per bucket of the time span, so windows over
them stay small even for the busiest customer.  The summary is joined back
on ``(customer_id, bucket)``, the same key the rows are already partitioned
by, so the large side is shuffled once.

All quantities are exact; the bucket size (at most a day) only changes how
work is spread.  Because a bucket is at most a day wide, gaps inside it are
0 whole days, so the bucket summary needs no row-level window: it is a plain
grouped aggregate of the input rows, combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, whole_days

DEFAULT_HORIZON_DAYS = 60
# Buckets of one hour: a customer's orders spread over many tasks even when
# they bunch into a few days; a customer has at most one bucket summary per
# hour of the time span.
DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR

# Measures summed per customer for the model's customer aggregates.
MEASURES = {"amount_us": "bill", "individual_price_us": "price", "quantity": "qty"}


def _sum0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _total(measure: Column) -> Column:
    """Sum as a double: exact up to 2^53, and no large amount can overflow it."""
    return F.sum(measure.cast("double"))


def customer_timeline(rows: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS,
                      bucket_micros: int = DEFAULT_BUCKET_MICROS,
                      train_flag: Column | None = None,
                      key: str = "customer_id", ts: str = "datetime",
                      order_tiebreak: str = "transaction_id") -> DataFrame:
    """Adds per-customer series columns to every row with a non-null key.

    Added columns:

    * ``target`` -- 1 when another row of the customer lies in
      ``(t, t + horizon]`` (same-instant rows do not count), else 0.
    * ``next_gap_micros`` -- microseconds to the customer's next later
      instant (null for the last), from which any horizon's label follows.
    * ``days_since_last_order`` -- whole days since the previous row in
      ``(datetime, transaction_id)`` order, 0 for the first row.
    * ``prior_orders``, ``prior_sum_<m>`` and ``prior_latest_u`` over rows with a
      strictly earlier instant.
    * ``cust_rows``, ``cust_gap_sum`` and ``cust_sum_<m>`` over all the
      customer's rows; with ``train_flag`` also ``train_rows``,
      ``train_gap_sum`` and ``train_sum_<m>`` over rows where the flag holds.
      ``train_flag`` must depend only on the instant (as a time split does).
    * ``_u``: the instant in epoch microseconds.
    """
    if bucket_micros > MICROS_PER_DAY:
        raise ValueError("bucket_micros must be at most one day")
    horizon = horizon_days * MICROS_PER_DAY
    flag = (train_flag if train_flag is not None else F.lit(False)).cast("int")
    base = (rows.filter(F.col(key).isNotNull())
            .withColumn("_u", epoch_micros(ts))
            .withColumn("_b", F.floor(F.col("_u") / F.lit(bucket_micros)).cast("bigint"))
            .withColumn("_train", flag))

    part = [key, "_b"]
    w_seq = Window.partitionBy(*part).orderBy("_u", order_tiebreak)
    w_before = Window.partitionBy(*part).orderBy("_u").rangeBetween(Window.unboundedPreceding, -1)
    w_after = (Window.partitionBy(*part).orderBy(F.col("_u").desc())
               .rangeBetween(Window.unboundedPreceding, -1))

    # Within a bucket (at most one day wide) every gap is 0 whole days; only a
    # bucket's first row can have a positive gap, to the previous bucket.
    row = base.withColumn("_prev_in", F.lag("_u").over(w_seq))
    row = row.withColumn("_gap_in", F.when(F.col("_prev_in").isNotNull(), F.lit(0).cast("bigint")))
    row = row.withColumn("_n_before_in", F.count(F.lit(1)).over(w_before))
    row = row.withColumn("_max_before_in", F.max("_u").over(w_before))
    for m, short in MEASURES.items():
        row = row.withColumn(f"_s_{short}_before_in", _total(F.col(m)).over(w_before))
    row = row.withColumn("_next_in", F.min("_u").over(w_after))

    # Bucket summary: one row per (customer, bucket), aggregated from the
    # input rows with map-side partial aggregation (no row-level window).
    is_train = F.col("_train") == 1
    aggs = [
        F.min("_u").alias("_bmin"), F.max("_u").alias("_bmax"), F.count(F.lit(1)).alias("_n"),
        F.sum("_train").alias("_n_tr"),
        # Train flag of the bucket's first row, packed into one long so the
        # aggregate stays hash-based: 2u + (1 - flag).  Exact because the
        # flag depends only on the instant, so rows at one instant agree.
        F.min(F.col("_u") * 2 + (1 - F.col("_train"))).alias("_first_key"),
    ]
    for m, short in MEASURES.items():
        aggs.append(_total(F.col(m)).alias(f"_s_{short}"))
        aggs.append(_total(F.when(is_train, F.col(m))).alias(f"_s_{short}_tr"))
    summary = base.groupBy(*part).agg(*aggs).withColumn(
        "_first_tr", F.lit(1) - F.pmod(F.col("_first_key"), F.lit(2)))

    w_c = Window.partitionBy(key).orderBy("_b")
    w_c_before = w_c.rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(key)
    summary = (summary
               .withColumn("_next_bmin", F.lead("_bmin").over(w_c))
               .withColumn("_prev_bmax", F.lag("_bmax").over(w_c)))
    summary = summary.withColumn(
        "_first_gap",
        F.when(F.col("_prev_bmax").isNull(), F.lit(0).cast("bigint"))
        .otherwise(whole_days(F.col("_bmin") - F.col("_prev_bmax"))))
    bucket_gap = F.col("_first_gap")
    bucket_gap_tr = F.col("_first_gap") * _sum0(F.col("_first_tr"))
    enriched = summary.select(
        key, "_b", "_next_bmin", "_prev_bmax", "_first_gap",
        F.sum("_n").over(w_c_before).alias("_n_before_b"),
        *[F.sum(f"_s_{s}").over(w_c_before).alias(f"_s_{s}_before_b") for s in MEASURES.values()],
        F.sum("_n").over(w_all).alias("cust_rows"),
        F.sum(bucket_gap).over(w_all).alias("cust_gap_sum"),
        *[F.sum(f"_s_{s}").over(w_all).alias(f"cust_sum_{s}") for s in MEASURES.values()],
        F.sum("_n_tr").over(w_all).alias("train_rows"),
        F.sum(bucket_gap_tr).over(w_all).alias("train_gap_sum"),
        *[F.sum(f"_s_{s}_tr").over(w_all).alias(f"train_sum_{s}") for s in MEASURES.values()],
    )

    out = row.join(enriched, part, "inner")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_bmin"))
    out = out.select(
        *[F.col(c) for c in rows.columns],
        F.col("_u"),
        F.when(nxt.isNotNull() & (nxt - F.col("_u") <= F.lit(horizon)), 1).otherwise(0)
        .cast("int").alias("target"),
        (nxt - F.col("_u")).alias("next_gap_micros"),
        F.coalesce(F.col("_gap_in"), F.col("_first_gap")).alias("days_since_last_order"),
        (F.col("_n_before_in") + _sum0(F.col("_n_before_b"))).alias("prior_orders"),
        *[(_sum0(F.col(f"_s_{s}_before_in")) + _sum0(F.col(f"_s_{s}_before_b"))).alias(f"prior_sum_{s}")
          for s in MEASURES.values()],
        F.coalesce(F.col("_max_before_in"), F.col("_prev_bmax")).alias("prior_latest_u"),
        "cust_rows", "cust_gap_sum", *[f"cust_sum_{s}" for s in MEASURES.values()],
        "train_rows", "train_gap_sum", *[f"train_sum_{s}" for s in MEASURES.values()],
    )
    return out


def aggregate_exprs(scope: str = "cust") -> dict[str, Column]:
    """The five model aggregates of a timeline, by name (unaliased).

    ``scope`` is ``"cust"`` (every row of the customer) or ``"train"``; the
    means are null when the scope holds no row.
    """
    n = F.col(f"{scope}_rows")

    def mean(total: str) -> Column:
        return F.when(n > 0, F.col(f"{scope}_{total}") / n)

    return {
        "customer_num_of_transactions": n.cast("bigint"),
        "average_days_between_orders": mean("gap_sum"),
        "customer_avg_bill": mean("sum_bill"),
        "customer_avg_price_per_item": mean("sum_price"),
        "customer_avg_quantity": mean("sum_qty"),
    }


def customer_aggregates(scope: str = "cust") -> list[Column]:
    """The five model aggregates as named columns."""
    return [expr.alias(name) for name, expr in aggregate_exprs(scope).items()]


def point_in_time_columns() -> list[Column]:
    """History features from strictly earlier orders only."""
    n = F.col("prior_orders")
    return [
        n.cast("bigint").alias("prior_orders"),
        F.when(n > 0, F.col("prior_sum_bill") / n).alias("prior_avg_bill"),
        F.when(n > 0, F.col("prior_sum_price") / n).alias("prior_avg_price_per_item"),
        F.when(n > 0, F.col("prior_sum_qty") / n).alias("prior_avg_quantity"),
        whole_days(F.col("_u") - F.col("prior_latest_u")).alias("days_since_prior"),
    ]
