"""Every version that a clean transaction has had, with the time it was current.

A transaction's landings are put in landing order.  A version starts where a valid
landing differs from the one before it and ends where the next version or an
invalid landing arrives, so the table as it stood at any moment is a filter on
``valid_from`` and ``valid_to``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.ingest import CLEAN_COLUMNS, LANDING_ORDER, clean_columns, with_rejection_reason

VERSION_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("transaction_id", "ingested_at")]


def transaction_history(raw: DataFrame) -> DataFrame:
    """``transaction_id, valid_from, valid_to`` and the cleaned columns of each version.

    ``valid_to`` is null for the current version.  Of several landings at one moment
    only the last in landing order counts; copies of a landing are dropped before
    the shuffle.
    """
    moment = Window.partitionBy("transaction_id", "ingested_at").orderBy(
        *[F.col(c).desc() for c in LANDING_ORDER[1:]])
    last = (with_rejection_reason(raw).withColumn("_place", F.row_number().over(moment))
            .filter(F.col("_place") == 1))
    landings = clean_columns(last, extra=(F.col("reason"),)).withColumn(
        "_version", F.when(F.col("reason").isNull(), F.struct(*VERSION_COLUMNS)))
    in_order = Window.partitionBy("transaction_id").orderBy("ingested_at")
    # Invalid landings have no version; before the first landing there is none either.
    changes = landings.withColumn("_before", F.lag("_version").over(in_order)).filter(
        ~F.col("_version").eqNullSafe(F.col("_before")))
    return (changes.withColumn("valid_to", F.lead("ingested_at").over(in_order))
            .filter(F.col("_version").isNotNull())
            .select("transaction_id", F.col("ingested_at").alias("valid_from"), "valid_to",
                    *VERSION_COLUMNS))


def versions_at(history: DataFrame, moment: str) -> DataFrame:
    """The versions that were current at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
