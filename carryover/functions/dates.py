"""Date and time expressions.  They work on TIMESTAMP_NTZ (wall-clock) values
and never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions._util import col_of

# Years at or above this are taken as Buddhist era, which runs 543 years ahead.
BUDDHIST_ERA_FROM_YEAR = 2400
BUDDHIST_ERA_OFFSET = 543


def whole_seconds(ts) -> Column:
    """Drop the fraction of a second, keeping TIMESTAMP_NTZ."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.minute(t), F.second(t))


def normalize_era(ts) -> Column:
    """Subtract 543 years from Buddhist-era years (>= 2400), in whole seconds.

    Interval arithmetic clamps a 29 February without counterpart to the 28th.
    """
    t = col_of(ts)
    shifted = F.when(F.year(t) >= BUDDHIST_ERA_FROM_YEAR,
                     t - F.make_ym_interval(F.lit(BUDDHIST_ERA_OFFSET), F.lit(0))).otherwise(t)
    return whole_seconds(shifted)


def clock_time(ts) -> Column:
    """The stored wall-clock time as text, whatever the session time zone."""
    return F.substring(col_of(ts).cast("timestamp_ntz").cast("string"), 12, 8)


def day_start(ts) -> Column:
    return F.to_date(col_of(ts)).cast("timestamp_ntz")


def formatted_timestamp(ts) -> Column:
    return F.substring(col_of(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def combine_date_time(d, hhmmss) -> Column:
    """A date and an 'HH:mm[:ss]' text back into a TIMESTAMP_NTZ."""
    time = col_of(hhmmss)
    text = F.concat_ws(" ", col_of(d).cast("date").cast("string"), time)
    return F.when(time.rlike(r"\A[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"), text.try_cast("timestamp_ntz"))


def shift_bucket(ts, start: str = "08:00:00", end: str = "16:00:00") -> Column:
    """'1' for clock times start..end inclusive (whole seconds), else '2'."""
    return F.when(clock_time(ts).between(start, end), F.lit("1")).otherwise(F.lit("2"))


def add_years(d: dt.date, years: int) -> dt.date:
    """Calendar year shift that clamps 29 February to the 28th."""
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, computed
    from its fields so the session time zone plays no part (usable as a sort
    key that can be negated)."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long")
    fraction = F.date_format(t, "SSSSSS").cast("long")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + fraction
