"""Calendar expressions over TIMESTAMP_NTZ order instants (no time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Working hours: 09:00:00 inclusive to 18:00:00 exclusive, any weekday.
WORK_START_HOUR = 9
WORK_END_HOUR = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ.

    Built from the calendar fields, so the result does not depend on the
    session time zone (a cast to TIMESTAMP would shift with daylight saving).
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(t) * 3600 + F.minute(t) * 60
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * MICROS_PER_DAY + seconds.cast("bigint") * MICROS_PER_SECOND + micros


def is_working_time(ts: Column | str) -> Column:
    h = F.hour(_col(ts))
    return ((h >= WORK_START_HOUR) & (h < WORK_END_HOUR)).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday and Sunday (``weekday`` is 0 for Monday)."""
    return (F.weekday(_col(ts)) >= 5).cast("int")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. 'February'."""
    return F.date_format(_col(ts), "MMMM")


def week_start(ts: Column | str) -> Column:
    """The Monday starting the ISO week of the instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def hour_start(ts: Column | str) -> Column:
    """The start of the instant's hour; truncation would pass through a time zone."""
    t, zero = _col(ts), F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), zero, zero)


def whole_days(micros: Column) -> Column:
    """Whole 24-hour periods in a non-negative microsecond span, rounded down."""
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
