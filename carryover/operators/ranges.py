"""Range and row filters.

Filters compare the bare column with literals of its own type, so Catalyst
pushes them into the scan (Parquet row-group skipping, JDBC ``WHERE``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from carryover.functions.dates import BUDDHIST_ERA_OFFSET, add_years
from carryover.functions.numbers import DIGITS
from carryover.functions.text import BLANK

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _literal(value: dt.date, data_type) -> Column:
    text = value.isoformat()
    if isinstance(data_type, DateType):
        return F.lit(text).cast("date")
    if isinstance(data_type, TimestampType):
        return F.lit(text).cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


def range_condition(df: DataFrame, column: str, lo: DateLike, hi: DateLike) -> Column | None:
    """Whole days, both ends included; ``None`` when a bound is absent.

    Dates: ``lo <= d <= hi``.  Timestamps: ``lo <= t < hi + 1 day``.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    if lo_d is None or hi_d is None or column not in df.columns:
        return None
    data_type = df.schema[column].dataType
    c = F.col(column)
    if isinstance(data_type, DateType):
        return (c >= _literal(lo_d, data_type)) & (c <= _literal(hi_d, data_type))
    if not isinstance(data_type, (TimestampType, TimestampNTZType)):
        data_type = TimestampNTZType()
    return (c >= _literal(lo_d, data_type)) & \
        (c < _literal(hi_d + dt.timedelta(days=1), data_type))


def date_range(df: DataFrame, column: str, lo: DateLike, hi: DateLike) -> DataFrame:
    """Keep rows in the whole-day range; no filter if either bound is absent."""
    cond = range_condition(df, column, lo, hi)
    return df if cond is None else df.filter(cond)


PRESETS = ("today", "yesterday", "last7", "last30", "month_to_date", "previous_month")


def preset_bounds(preset: str, today: DateLike) -> tuple[dt.date, dt.date]:
    """Bounds of a preset range relative to ``today`` (both ends included)."""
    t = as_date(today)
    if t is None:
        raise ValueError("a relative range needs today's date")
    if preset == "today":
        return t, t
    if preset == "yesterday":
        y = t - dt.timedelta(days=1)
        return y, y
    if preset == "last7":
        return t - dt.timedelta(days=6), t
    if preset == "last30":
        return t - dt.timedelta(days=29), t
    if preset == "month_to_date":
        return t.replace(day=1), t
    if preset == "previous_month":
        last = t.replace(day=1) - dt.timedelta(days=1)
        return last.replace(day=1), last
    raise ValueError(f"unknown preset {preset!r}")


def relative_range(df: DataFrame, column: str, preset: str, today: DateLike) -> DataFrame:
    lo, hi = preset_bounds(preset, today)
    return date_range(df, column, lo, hi)


def numeric_id_range(df: DataFrame, column: str, lo: int | None, hi: int | None) -> DataFrame:
    """Keep all-digit text ids whose value is in ``[lo, hi]``; no range, no filter."""
    if lo is None or hi is None:
        return df
    c = F.col(column)
    value = c.try_cast("decimal(38,0)")
    return df.filter(c.rlike(DIGITS) & value.between(F.lit(lo), F.lit(hi)))


def dual_calendar_range(df: DataFrame, column: str, lo: DateLike, hi: DateLike,
                        offset_years: int = BUDDHIST_ERA_OFFSET) -> DataFrame:
    """Whole-day range, or the same window ``offset_years`` later, for columns
    that mix Gregorian and Buddhist-era years.  The bounds are shifted, never
    the column, so both halves still push down."""
    lo_d, hi_d = as_date(lo), as_date(hi)
    if lo_d is None or hi_d is None:
        return df
    data_type = df.schema[column].dataType
    c = F.col(column)
    end = hi_d + dt.timedelta(days=1)
    greg = (c >= _literal(lo_d, data_type)) & (c < _literal(end, data_type))
    era = (c >= _literal(add_years(lo_d, offset_years), data_type)) & \
        (c < _literal(add_years(hi_d, offset_years) + dt.timedelta(days=1), data_type))
    return df.filter(greg | era)


def status_filter(df: DataFrame, column: str, excluded: str | Sequence[str]) -> DataFrame:
    """Drop rows whose status is excluded; a NULL status is dropped too."""
    values = [excluded] if isinstance(excluded, str) else list(excluded)
    c = F.col(column)
    return df.filter(~c.isin(values) if len(values) > 1 else c != values[0])


def require_fields(df: DataFrame, first_key: str | None, fields: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose first key is NULL or '' (spaces are kept), or where a
    required field is NULL or only white space."""
    cond = F.lit(True)
    if first_key:
        k = F.col(first_key)
        cond = cond & k.isNotNull() & (k != "")
    for name in fields:
        c = F.col(name)
        cond = cond & c.isNotNull() & ~c.rlike(BLANK)
    return df.filter(cond)
