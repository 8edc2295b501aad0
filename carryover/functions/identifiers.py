"""Target identifiers derived from source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions._util import col_of

INPATIENT = "1"


def visit_number(ts, vn) -> Column:
    """Two-digit year of the visit time + the source number padded to 10
    (SQL ``lpad`` semantics: a longer value is cut).  NULL if either is NULL."""
    return F.concat(F.date_format(col_of(ts), "yy"), F.lpad(col_of(vn), 10, "0"))


def admission_number(visit_type, vn) -> Column:
    """For inpatients: characters 2-3 of the source number followed by the
    rest from character 4 padded to 7; NULL otherwise."""
    v = col_of(vn)
    rest = v.substr(F.lit(4), F.lit(1 << 30))
    an = F.concat(F.substring(v, 2, 2), F.lpad(rest, 7, "0"))
    return F.when(col_of(visit_type) == INPATIENT, an)


def an_or_vn(visit_type, vn, visit_time) -> Column:
    """The lab tables' single number column: ``an`` for inpatients, else ``vn``."""
    return F.when(col_of(visit_type) == INPATIENT, admission_number(visit_type, vn)) \
        .otherwise(visit_number(visit_time, vn))


def guid32(table: str, *keys) -> Column:
    """Repeatable row key: upper-case hex MD5 of '<table>:<key>'.

    The same on every run, retry and partitioning, unlike a random UUID.
    """
    text = F.concat(F.lit(f"{table}:"), F.concat_ws("|", *[col_of(k) for k in keys]))
    return F.upper(F.md5(text))


def braced_guid(hex32) -> Column:
    """32 hex digits as '{8-4-4-4-12}'."""
    h = col_of(hex32)
    return F.concat(F.lit("{"), F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4),
                    F.lit("-"), F.substring(h, 13, 4), F.lit("-"), F.substring(h, 17, 4),
                    F.lit("-"), F.substring(h, 21, 12), F.lit("}"))


def random_guid32() -> Column:
    """Random upper-case 32-hex id (not repeatable)."""
    return F.upper(F.regexp_replace(F.expr("uuid()"), "-", ""))


def split_area_code(c) -> tuple[Column, Column, Column]:
    """Six-digit area code -> (province 1-2, district 3-4, subdistrict 5-6)."""
    x = col_of(c)
    return F.substring(x, 1, 2), F.substring(x, 3, 2), F.substring(x, 5, 2)
