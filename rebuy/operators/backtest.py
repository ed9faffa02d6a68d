"""Features and labels as they were known at many past moments, in one pass.

A model trained at a cutoff may use the orders whose label was complete by then.
Every such order becomes usable in one quarter and stays so, hence the aggregates
of all cutoffs are running sums over quarters: one grouped row per customer (or
encoded value) and quarter replaces a copy of the orders for every cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import is_weekend, is_working_time
from rebuy.operators.encoding import ENCODED_COLUMNS
from rebuy.operators.timeline import DEFAULT_HORIZON_DAYS

# Sums behind the customer aggregates: column -> what is averaged.
_AVERAGED = {
    "average_days_between_orders": "days_since_last_order", "customer_avg_bill": "amount_us",
    "customer_avg_price_per_item": "individual_price_us", "customer_avg_quantity": "quantity"}


def _quarter(day: Column) -> Column:
    """Quarters since year 0 of a date."""
    return (F.year(day) * 4 + F.quarter(day) - 1).cast("int")


def quarter_start(quarter: str) -> Column:
    """First day of a numbered quarter."""
    q = F.col(quarter)
    return F.make_date(F.floor(q / 4).cast("int"), (q % 4 * 3 + 1).cast("int"), F.lit(1))


def with_quarters(timeline: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Adds ``tested``, the quarter of the order, and ``usable``, the first quarter at whose
    start the order's label was complete.
    """
    complete = F.col("datetime") + F.make_dt_interval(F.lit(horizon_days))
    # Complete exactly at a quarter's start still counts for that quarter.
    return (timeline.withColumn("tested", _quarter(F.col("datetime")))
            .withColumn("usable", _quarter(complete - F.expr("INTERVAL '0.000001' SECOND")) + 1))


def cutoff_counts(rows: DataFrame, latest: Column, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """``quarter, train_rows, test_rows, test_positives`` of every cutoff that has both kinds.

    At most one row per quarter of the time span.
    """
    closed = F.col("datetime") + F.make_dt_interval(F.lit(horizon_days)) <= latest
    tests = rows.filter(closed).groupBy(F.col("tested").alias("quarter")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("target").cast("bigint").alias("test_positives"))
    usable = rows.groupBy("usable").agg(F.count(F.lit(1)).alias("n"))
    return (tests.join(usable, F.col("usable") <= F.col("quarter"))
            .groupBy("quarter", "test_rows", "test_positives").agg(F.sum("n").alias("train_rows"))
            .select("quarter", "train_rows", "test_rows", "test_positives"))


def _known_by_quarter(rows: DataFrame, keys: list[str], sums: dict[str, Column],
                      quarters: list[int]) -> DataFrame:
    """Running totals of ``sums`` over the orders usable at each of ``quarters``, per key."""
    per_quarter = rows.groupBy(*keys, "usable").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    running = Window.partitionBy(*keys).orderBy("usable")
    until = F.lead("usable", 1, max(quarters) + 1).over(running)
    # Totals hold from the quarter that changed them until the next change.
    return (per_quarter.select(*keys, "usable", until.alias("_until"),
                               *[F.sum(n).over(running).alias(n) for n in sums])
            .withColumn("quarter", F.explode(F.filter(
                F.array(*map(F.lit, quarters)),
                lambda q: (q >= F.col("usable")) & (q < F.col("_until")))))
            .drop("usable", "_until"))


def features_at_cutoffs(rows: DataFrame, known: DataFrame, quarters: list[int]) -> DataFrame:
    """Model features of ``rows``, from the orders usable at each row's ``quarter``.

    ``known`` are all orders; ``rows`` are some of them, with ``quarter`` and ``training``.
    Training rows keep a missing value's encoding missing; test rows get the mean
    label.  Customers without usable orders have aggregates of 0.
    """
    count = F.lit(1).cast("double")
    customers = _known_by_quarter(
        known, ["customer_id"],
        {"_n": count, **{f"_{c}": F.col(m).cast("double") for c, m in _AVERAGED.items()}}, quarters)
    out = rows.join(customers, ["customer_id", "quarter"], "left")
    # A single row per cutoff.
    prior = _known_by_quarter(known.withColumn("_all", F.lit(0)), ["_all"],
                              {"_rows": count, "_positives": F.col("target").cast("double")}, quarters)
    out = out.join(F.broadcast(prior.drop("_all")), "quarter", "left")
    encoded = {}
    for column in ENCODED_COLUMNS:
        means = _known_by_quarter(known.filter(F.col(column).isNotNull()), [column],
                                  {f"_n_{column}": count, f"_y_{column}": F.col("target").cast("double")},
                                  quarters)
        out = out.join(means, [column, "quarter"], "left")
        mean = F.col(f"_y_{column}") / F.col(f"_n_{column}")
        encoded[f"{column}_encoded"] = F.when(
            F.col(column).isNotNull() | ~F.col("training"),
            F.coalesce(mean, F.col("_positives") / F.col("_rows")))
    return out.withColumns({
        "year": F.year("datetime"), "month": F.month("datetime"),
        "is_working_time": is_working_time("datetime"), "is_weekend": is_weekend("datetime"),
        **encoded,
        "customer_num_of_transactions": F.coalesce("_n", F.lit(0)).cast("bigint"),
        **{c: F.coalesce(F.col(f"_{c}") / F.col("_n"), F.lit(0.0)) for c in _AVERAGED}})
