"""From landed lines to the clean transaction table.

A transaction can land several times: files are loaded twice (exact copies
with the same file and line number) and transactions are re-delivered in
later files, unchanged or corrected.  The *current version* of a transaction
is its landed line with the greatest ``(ingested_at, source_file,
line_number)``.  The current version is validated; valid ones are cleaned
into the clean table, invalid ones go to the quarantine with the first check
they fail.

Plan shape: each landed line is parsed, validated and cleaned once in the map tasks, then
one shuffle on ``transaction_id`` and a top-1 keep the current version.  Nothing is sorted
before that shuffle: a map task reads whole row groups, however large they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.cleaning import (DELIVERY_CODES, DEVICE_CODES, PRICE_SENTINEL,
                                      clean_amount, code_of, order_instant,
                                      rejection_reason, repair_unit_price)

# Order that decides which landing of a transaction is current (greatest wins).
LANDING_ORDER = ["ingested_at", "source_file", "line_number"]

CLEAN_COLUMNS = [
    "transaction_id", "customer_id", "datetime", "product", "category",
    "device_type", "delivery_type", "customer_login_type", "state",
    "transaction_result", "amount_us", "individual_price_us", "quantity",
    "ingested_at",
]


def latest_landing_window(key: str = "transaction_id") -> Window:
    return Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in LANDING_ORDER])


def current_versions(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Each transaction's current landed line (all raw columns).

    Lines are dealt out by transaction first.  Otherwise Spark sorts them in the map tasks
    as well, which spills for large row groups and drops few lines.
    """
    rn = F.row_number().over(latest_landing_window(key))
    return raw.repartition(key).withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Adds ``_instant`` (the parsed order instant) and ``reason`` (the first
    validation check the line fails, or null).

    Applied to the landed lines *before* picking current versions: the
    window then acts as a boundary, so the parse is evaluated once per line
    and later filters and projections read the two columns instead of
    re-inlining the parsing expression.
    """
    parsed = raw.withColumn("_instant", order_instant("date", "time"))
    return parsed.withColumn("reason", rejection_reason("_instant"))


def clean_columns(validated: DataFrame, extra: tuple = ()) -> DataFrame:
    """Cleaned, typed projection of validated current versions.

    ``extra`` columns or expressions are carried along after the clean columns.
    """
    validated = validated.withColumn("_amount", clean_amount("amount_us"))
    return validated.select(
        F.col("transaction_id"),
        F.col("customer_id"),
        F.col("_instant").alias("datetime"),
        F.col("product"),
        F.col("category"),
        code_of("device_type", DEVICE_CODES).alias("device_type"),
        code_of("delivery_type", DELIVERY_CODES).alias("delivery_type"),
        F.col("customer_login_type"),
        F.col("state"),
        F.col("transaction_result").try_cast("int").alias("transaction_result"),
        F.col("_amount").alias("amount_us"),
        repair_unit_price("individual_price_us", "_amount", "quantity").alias("individual_price_us"),
        F.col("quantity"),
        F.col("ingested_at"),
        *extra,
    )


def cleaned_current_versions(raw: DataFrame, extra: tuple = ()) -> DataFrame:
    """Current versions with the clean columns, ``reason``, ``source_file`` and ``line_number``.

    Lines are cleaned before the current ones are picked, so that the shuffle carries
    numbers and codes instead of their texts.
    """
    return current_versions(clean_columns(
        with_rejection_reason(raw), extra=("reason", "source_file", "line_number", *extra)))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The clean transaction table: one row per transaction with a valid current version."""
    return cleaned_current_versions(raw).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Transactions whose current version fails validation, with the first failed check."""
    return (cleaned_current_versions(raw).filter(F.col("reason").isNotNull())
            .select("transaction_id", "reason", "source_file", "line_number"))


def clean_with_repair_flag(raw: DataFrame) -> DataFrame:
    """Clean rows plus ``price_repaired``: the current line's price was the sentinel."""
    repaired = (F.col("individual_price_us") == PRICE_SENTINEL).alias("price_repaired")
    return (cleaned_current_versions(raw, extra=(repaired,)).filter(F.col("reason").isNull())
            .select(*CLEAN_COLUMNS, "price_repaired"))


def as_of(raw: DataFrame, moment: str) -> DataFrame:
    """Landed lines that had landed by ``moment`` (inclusive)."""
    return raw.filter(F.col("ingested_at") <= F.lit(moment).cast("timestamp_ntz"))


def write_ingest(raw: DataFrame, clean_path: str, quarantine_path: str,
                 mode: str = "overwrite") -> None:
    """Write the clean table and its quarantine side output.

    The cleaned current versions are computed once and persisted, then
    split into the two outputs.
    """
    cleaned = cleaned_current_versions(raw).persist()
    try:
        (cleaned.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
         .write.mode(mode).parquet(clean_path))
        (cleaned.filter(F.col("reason").isNotNull())
         .select("transaction_id", "reason", "source_file", "line_number")
         .write.mode(mode).parquet(quarantine_path))
    finally:
        cleaned.unpersist()


def write_export_ingest(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantine of records read from CSV exports.

    Records that cannot be read, or have no transaction id, are quarantined with
    their ``problem``; the others are validated like landed lines.
    """
    write_ingest(records.filter("problem IS NULL").drop("problem"), clean_path, quarantine_path)
    (records.filter("problem IS NOT NULL")
     .select("transaction_id", F.col("problem").alias("reason"), "source_file", "line_number")
     .write.mode("append").parquet(quarantine_path))
