"""The state in force at each row's moment: the latest earlier event of its key.

A window over all events of a key would put the busiest key into one task.  Rows
and events are therefore cut into time buckets of a key: the latest event of the
same bucket comes from a window over that bucket, and what earlier buckets left
behind comes from one summary row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import epoch_micros
from rebuy.operators.timeline import DEFAULT_BUCKET_MICROS


def with_state_in_force(rows: DataFrame, events: DataFrame, states: list[str], key: str, at: str,
                        bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """``rows`` with one more column for each of ``states``.

    ``events`` has the columns ``key`` and ``at``, and a struct column for each state,
    null where the event does not touch it.  Of a state's structs up to and including
    the row's moment the greatest is in force, so a struct starts with its time and
    then whatever settles ties.  Rows without an earlier event, without a key or
    without a time get null; events without a key or time count for no row.
    """
    moment = epoch_micros(at)
    bucket = F.floor(moment / F.lit(bucket_micros)).cast("bigint")
    place = [F.col(key).alias("key"), bucket.alias("bucket"), moment.alias("moment")]
    known = events.filter(F.col(key).isNotNull() & F.col(at).isNotNull())
    both = rows.select(*place, F.struct(*rows.columns).alias("row")).unionByName(
        known.select(*place, *[F.col(s).alias(f"state_{i}") for i, s in enumerate(states)]),
        allowMissingColumns=True)
    columns = [f"state_{i}" for i in range(len(states))]

    so_far = (Window.partitionBy("key", "bucket").orderBy("moment")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.select("key", "bucket", "row", *[F.max(c).over(so_far).alias(c) for c in columns])
    earlier = (Window.partitionBy("key").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (both.filter("key IS NOT NULL").groupBy("key", "bucket")
               .agg(*[F.max(c).alias(c) for c in columns])
               .select("key", "bucket", *[F.max(c).over(earlier).alias(f"{c}_before") for c in columns]))
    return (within.filter("row IS NOT NULL").join(carried, ["key", "bucket"], "left")
            .select("row.*", *[F.coalesce(c, f"{c}_before").alias(s) for c, s in zip(columns, states)]))
