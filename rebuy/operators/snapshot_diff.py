"""What changed between two states of a table with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, key: str,
                     ignored: Sequence[str] = ()) -> DataFrame:
    """``key, change, changed_columns, before, after`` of every row that differs.

    ``change`` is ``added``, ``removed`` or ``changed``.  ``changed_columns`` names the
    differing columns of a changed row in table order and is empty otherwise; nulls
    equal each other, and ``ignored`` columns are not compared.  ``before`` and
    ``after`` hold the compared columns, null on a side without the row.
    """
    compared = [c for c in before.columns if c != key and c not in ignored]
    sides = (before.select(key, F.struct(*compared).alias("before"))
             .join(after.select(key, F.struct(*compared).alias("after")), key, "full"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(F.size("differing") > 0, "changed"))
    return (sides.withColumn("differing", differing).withColumn("change", change)
            .filter("change IS NOT NULL")
            .select(key, "change", F.when(F.col("change") == "changed", F.col("differing"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    "before", "after"))
