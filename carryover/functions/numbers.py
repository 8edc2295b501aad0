"""Number parsing and amounts.  Dirty text never raises: anything not well
formed becomes NULL (or the documented default) through guarded casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions._util import col_of

# An optional sign, digits with an optional point (or a point and digits) and
# an optional exponent.  Rejects hex, 'NaN', 'Infinity', '12d' and the like.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
DIGITS = r"\A[0-9]+\z"
ISO_DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
TRIM_WHITE = r"(?U)\A\s+|\s+\z"


def coerce_numeric(c) -> Column:
    """Trim white space and parse as a double; blank, malformed or
    non-finite text gives NULL."""
    t = F.regexp_replace(col_of(c), TRIM_WHITE, "")
    x = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def guarded_decimal(c, precision: int = 18, scale: int = 4) -> Column:
    """Plain unsigned decimal text (``12``, ``3.25``) as a decimal, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def scaled_whole(c, factor: int = 1) -> Column:
    """Plain decimal text times ``factor``, truncated to a whole number
    (weight in kilograms to grams: ``3.2567`` -> 3256)."""
    d = guarded_decimal(c, 30, 8)
    return F.floor(d * F.lit(factor)).cast("long")


def guarded_priority(c) -> Column:
    """Space-trimmed all-digit text as integer + 1; anything else 1.  A number
    too large for an integer gives NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DIGITS), F.try_add(t.try_cast("int"), F.lit(1))).otherwise(F.lit(1)).cast("int")


def guarded_date(c) -> Column:
    """Space-trimmed text starting ``YYYY-MM-DD`` as that date, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def split_pair(c, sep: str = "/", index: int = 1) -> Column:
    """Part ``index`` of ``a<sep>b`` text; an absent or empty part is NULL."""
    return F.nullif(F.split_part(col_of(c), F.lit(sep), F.lit(index)), F.lit(""))


def line_amount(qty, price) -> Column:
    """Quantity x price as an exact decimal; NULL when either is NULL."""
    return (col_of(qty) * col_of(price)).cast("decimal(38,4)")


def line_amount_or_zero(qty, price) -> Column:
    return F.coalesce(line_amount(qty, price), F.lit(0).cast("decimal(38,4)"))


def void_amount(active, amount, void_flag: str = "0") -> Column:
    """A voided document (``active = void_flag``) counts 0, else its amount."""
    return F.when(col_of(active) == void_flag, F.lit(0)).otherwise(col_of(amount)).cast("decimal(38,4)")


def void_status(active, void_flag: str = "0") -> Column:
    return F.when(col_of(active) == void_flag, F.lit("ABORT")).otherwise(F.lit("OK"))
