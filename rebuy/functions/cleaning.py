"""Column expressions that validate and clean raw order-line text.

All of them are native Spark expressions, so they run inside whole-stage
code generation.  None raises on bad input: validity is decided by
``rejection_reason`` first, and the converting expressions are only relied on
for rows that passed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the export writes when a unit price formula failed.
PRICE_SENTINEL = "#VALUE!"

# Codes of the two binary categorical columns; any other value becomes null.
DEVICE_CODES = {"Web": 0, "Mobile": 1}
DELIVERY_CODES = {"Normal Delivery": 0, "one-day deliver": 1}

# \z is the end of the text; $ would also match before a final line break.
_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_RE = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_DIGITS_RE = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_instant(date: Column | str, time: Column | str) -> Column:
    """Parse day-first ``d/m/yyyy`` and ``H:M:S`` text into a TIMESTAMP_NTZ.

    Zero padding is optional.  Returns null unless both parts are well formed
    and name a real instant (no 31 February, no hour 24, no second 60).
    """
    d, t = _col(date), _col(time)
    dp = F.split(d, "/")
    tp = F.split(t, ":")
    day, month, year = (dp.getItem(i).cast("int") for i in range(3))
    hour, minute, second = (tp.getItem(i).cast("int") for i in range(3))
    ok = (d.rlike(_DATE_RE) & t.rlike(_TIME_RE)
          & (hour < 24) & (minute < 60) & (second < 60))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def digits_text(c: Column | str) -> Column:
    """The text with every ',' removed."""
    return F.regexp_replace(_col(c), ",", "")


def is_whole_number_text(c: Column | str) -> Column:
    """True when the text is only digits once thousands separators are removed.

    Leading zeros do not count; a number beyond the bigint range is not taken.
    """
    digits = digits_text(c)
    return digits.rlike(_DIGITS_RE) & digits.try_cast("bigint").isNotNull()


def rejection_reason(instant: Column | str,
                     amount: Column | str = "amount_us",
                     price: Column | str = "individual_price_us",
                     quantity: Column | str = "quantity",
                     customer: Column | str = "customer_id") -> Column:
    """The first failed validation check of a raw line, or null when valid.

    ``instant`` is the parsed order instant (``order_instant``), passed as a
    column so the parse is computed once per line.
    """
    instant, amount, price, quantity, customer = map(_col, (instant, amount, price, quantity,
                                                            customer))
    return (F.when(instant.isNull(), F.lit("bad_datetime"))
            .when(amount.isNotNull() & ~is_whole_number_text(amount), F.lit("bad_amount"))
            .when(price.isNull() | ((price != PRICE_SENTINEL) & ~is_whole_number_text(price)),
                  F.lit("bad_price"))
            .when(quantity.isNull() | (quantity < 1), F.lit("bad_quantity"))
            .when(customer.isNull(), F.lit("no_customer")))


def clean_amount(c: Column | str) -> Column:
    """Whole-dollar amount: separators removed, null as 0."""
    return F.coalesce(digits_text(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def repair_unit_price(price: Column | str, amount: str, quantity: str) -> Column:
    """Unit price as an integer; the sentinel becomes amount div quantity (truncated).

    ``amount`` names the already cleaned amount column and ``quantity`` the
    quantity column (positive on valid rows); the division is integral, so
    it is exact for every whole-dollar amount.
    """
    price = _col(price)
    repaired = F.expr(f"`{amount}` div nullif(`{quantity}`, 0)")
    return (F.when(price == PRICE_SENTINEL, repaired)
            .otherwise(digits_text(price).try_cast("bigint")))


def code_of(c: Column | str, codes: dict[str, int]) -> Column:
    """Map exact text values to integer codes; other values become null."""
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(c)).cast("int")
