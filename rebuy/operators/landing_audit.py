"""Audits of the landing process: manifest reconciliation, re-deliveries,
late arrivals, the unit-price repair and label revisions caused by late lines.

All of them aggregate per file, per transaction or per day with partial
aggregation; none sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, whole_days
from rebuy.functions.cleaning import order_instant
from rebuy.sources.landing import BUSINESS_COLUMNS

RECONCILE_STATUSES = ["missing", "unlisted", "count_mismatch", "loaded_twice"]


def reconcile_landing_files(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(source_file, status, declared_rows, landed_lines, raw_rows)`` per problem."""
    per_line = raw.groupBy("source_file", "line_number").agg(F.count(F.lit(1)).alias("_copies"))
    landed = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_lines"), F.sum("_copies").alias("raw_rows"))
    listed = manifest.select("source_file", "declared_rows", F.lit(True).alias("_listed"))
    both = listed.join(landed, "source_file", "full_outer")
    lines = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    statuses = F.array_compact(F.array(
        F.when(is_listed & (lines == 0), F.lit("missing")),
        F.when(~is_listed & (lines > 0), F.lit("unlisted")),
        F.when(is_listed & (lines > 0) & (lines != F.col("declared_rows")), F.lit("count_mismatch")),
        F.when(rows > lines, F.lit("loaded_twice"))))
    return both.select("source_file", F.explode(statuses).alias("status"),
                       F.col("declared_rows").cast("bigint"), lines.alias("landed_lines"),
                       rows.alias("raw_rows"))


def redelivery_report(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Transactions with two or more distinct landings.

    ``versions`` counts distinct business-column combinations; the earliest
    and the current landing are picked with ``min_by``/``max_by`` on the
    landing order, and ``changed_columns`` names the business columns whose
    text differs between them, in table order.
    """
    biz = list(BUSINESS_COLUMNS)
    as_text = F.struct(*[F.col(c).cast("string").alias(c) for c in biz])
    # Transactions with two or more distinct lines, found with hash
    # aggregates on narrow keys; the wide per-version work below only runs
    # on their lines.
    redelivered = (raw.groupBy(key, "source_file", "line_number").agg(F.count(F.lit(1)).alias("_c"))
                   .groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
                   .filter(F.col("_lines") >= 2).select(key))
    raw = raw.join(redelivered, key, "left_semi")
    # One row per distinct line (exact copies collapse), keyed by transaction.
    lines = raw.groupBy(key, "source_file", "line_number").agg(
        F.first(as_text).alias("_biz"), F.max("ingested_at").alias("ingested_at"))
    per_version = lines.groupBy(key, "_biz").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.struct("ingested_at", "source_file", "line_number")).alias("_first"),
        F.max(F.struct("ingested_at", "source_file", "line_number")).alias("_last"))
    per_tx = per_version.groupBy(key).agg(
        F.sum("_lines").alias("landings"), F.count(F.lit(1)).alias("versions"),
        F.min_by("_biz", "_first").alias("_earliest"), F.max_by("_biz", "_last").alias("_current"),
        F.min("_first.ingested_at").alias("first_ingested_at"),
        F.max("_last.ingested_at").alias("last_ingested_at"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_earliest.{c}").eqNullSafe(F.col(f"_current.{c}")), F.lit(c)) for c in biz]))
    return per_tx.filter(F.col("landings") >= 2).select(
        key, F.col("landings").cast("bigint"), F.col("versions").cast("bigint"),
        "first_ingested_at", "last_ingested_at", changed.alias("changed_columns"))


def late_arrival_report(raw: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per landing day: lines, unparsed lines, lines landing late and the largest lag."""
    lines = raw.groupBy("source_file", "line_number").agg(
        F.first("ingested_at").alias("ingested_at"),
        F.first(order_instant("date", "time")).alias("_t"))
    lag = epoch_micros("ingested_at") - epoch_micros("_t")
    return lines.groupBy(F.to_date("ingested_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_t").isNull()).alias("unparsed_lines"),
        F.count_if(lag > F.lit(late_hours * 3_600_000_000)).alias("late_lines"),
        F.max(whole_days(lag)).alias("max_lag_days"),
    ).select("landing_date", *[F.col(c).cast("bigint") for c in
                               ("lines", "unparsed_lines", "late_lines", "max_lag_days")])


def price_repair_summary(clean_flagged: DataFrame) -> DataFrame:
    """Per product: rows, repaired rows and mean listed and repaired unit prices."""
    rep = F.col("price_repaired")
    return clean_flagged.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(rep).alias("repaired_rows"),
        F.avg(F.when(~rep, F.col("individual_price_us"))).alias("avg_listed_price"),
        F.avg(F.when(rep, F.col("individual_price_us"))).alias("avg_repaired_price"),
    ).select("product", F.col("rows").cast("bigint"), F.col("repaired_rows").cast("bigint"),
             "avg_listed_price", "avg_repaired_price")


def first_landing(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``(transaction_id, first_landed_at)``: least ingested_at over all lines."""
    return raw.groupBy(key).agg(F.min("ingested_at").alias("first_landed_at"))


def covered_by_interval(rows: DataFrame, horizon_days: int, key: str = "customer_id",
                        bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Adds ``covered``: whether some other row of the customer "covers" this row.

    Each row, as a candidate next order with instant ``u`` and first landing
    ``f``, covers the instants ``t`` in ``[max(u, f) - horizon, u)``: it is a
    later order within the horizon of ``t`` that had landed by ``t +
    horizon``.  Input needs ``_u`` and ``_f`` (epoch microseconds).

    A sweep per customer: candidates and query points are sorted together by
    position (interval start for candidates, instant for queries) and a row
    is covered when the running maximum of candidate ends passes its instant.
    The sweep runs per ``(customer, hour bucket)``; the maximum of earlier
    buckets comes from a small per-bucket summary, so no task holds a whole
    customer.
    """
    horizon = horizon_days * MICROS_PER_DAY
    start = F.greatest(F.col("_u"), F.col("_f")) - F.lit(horizon)
    cands = rows.select(key, start.alias("_pos"), F.lit(0).alias("_kind"),
                        F.col("_u").alias("_end"), F.lit(None).cast("bigint").alias("transaction_id"))
    queries = rows.select(key, F.col("_u").alias("_pos"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("bigint").alias("_end"), "transaction_id")
    events = cands.unionByName(queries).withColumn(
        "_b", F.floor(F.col("_pos") / F.lit(bucket_micros)).cast("bigint"))
    w_in = (Window.partitionBy(key, "_b").orderBy("_pos", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = events.withColumn("_run", F.max("_end").over(w_in))
    summary = events.groupBy(key, "_b").agg(F.max("_end").alias("_bmax"))
    w_prev = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_b", F.max("_bmax").over(w_prev).alias("_before"))
    q = swept.filter(F.col("_kind") == 1).join(summary, [key, "_b"], "left")
    best = F.greatest(F.col("_run"), F.col("_before"))
    return q.select("transaction_id", F.coalesce(best > F.col("_pos"), F.lit(False)).alias("covered"))


def label_revisions(labelled: DataFrame, first_landings: DataFrame,
                    horizon_days: int = 60) -> DataFrame:
    """Per order month: positives, positives counting only on-time next orders, revised."""
    with_f = labelled.join(first_landings, "transaction_id", "left").select(
        "transaction_id", "customer_id", "datetime", "target", "_u",
        epoch_micros("first_landed_at").alias("_f"))
    on_time = covered_by_interval(with_f, horizon_days)
    joined = with_f.join(on_time, "transaction_id", "left")
    return joined.groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").alias("positives"),
        F.count_if(F.col("covered")).alias("on_time_positives"),
    ).select("year", "month", F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
             F.col("on_time_positives").cast("bigint"),
             (F.col("positives") - F.col("on_time_positives")).cast("bigint").alias("revised"))
