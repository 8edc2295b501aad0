"""Pieces shared by the hospital mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time
from carryover.functions.identifiers import visit_number
from carryover.operators.crosswalk import lookup, lookup_absent, lookup_chain
from carryover.operators.joins import first_and_last_by_time, semi_join_scope
from carryover.operators.ranges import DateLike, date_range
from carryover.plans.jobs import MISS_PREFIX
from carryover.plans.spec import lookup_or_empty
from carryover.sources.tables import TableSource

VISIT_TIME = "visit_begin_visit_time"
ADMIT_TIME = "visit_begin_admit_date_time"
CANCELLED_VISIT = "4"
CANCELLED_ORDER = "3"
INPATIENT = "1"
LAB_GROUP = "2"
ACTIVE = "1"


def visits_in_range(source: TableSource, lo: DateLike, hi: DateLike,
                    column: str = VISIT_TIME, columns: list[str] | None = None) -> DataFrame:
    visits = source.table("t_visit")
    if columns:
        visits = visits.select(*sorted(set(columns) | {column}))
    return date_range(visits, column, lo, hi)


def children_in_range(child: DataFrame, parents: DataFrame, key: str, lo: DateLike, hi: DateLike) -> DataFrame:
    """The children that parents selected by ``lo`` and ``hi`` can have.  Without a
    range nearly all belong to some parent, so they aren't compared first: the join
    that follows leaves the others out."""
    return semi_join_scope(child, parents.select(key), [key]) if lo or hi else child


def visit_keys(df: DataFrame, ts: str = VISIT_TIME, vn: str = "visit_vn") -> DataFrame:
    """Add target visit fields: vn, vstdate, vsttime."""
    return df.select("*", visit_number(F.col(ts), F.col(vn)).alias("vn"),
                     F.to_date(ts).alias("vstdate"), clock_time(ts).alias("vsttime"))


def doctor_table(lookups: TableSource) -> DataFrame:
    return lookup_or_empty(lookups, "doctor", ["oldcode", "code", "name"])


def officer_table(lookups: TableSource) -> DataFrame:
    return lookup_or_empty(lookups, "officer", ["officer_doctor_code", "officer_login_name"])


def with_doctor_code(df: DataFrame, lookups: TableSource, column: str, out: str,
                     mode: str = "null", default=None) -> DataFrame:
    """Staff id -> doctor code (smallest code per old id), reporting misses."""
    return lookup(df, column, doctor_table(lookups), "oldcode", "code", out, mode=mode,
                  default=default, miss_flag=f"{MISS_PREFIX}{out}")


def with_staff_login(df: DataFrame, lookups: TableSource, column: str, out: str) -> DataFrame:
    """Staff id -> doctor code -> officer login name."""
    if not (lookups.has("doctor") and lookups.has("officer")):
        return lookup_absent(df, column, out)
    return lookup_chain(df, column, [(doctor_table(lookups), "oldcode", "code"),
                                     (officer_table(lookups), "officer_doctor_code",
                                      "officer_login_name")], out)


def with_code(df: DataFrame, lookups: TableSource, column: str, table: str, match: str,
              ret: str, out: str, mode: str = "null", default=None) -> DataFrame:
    """A translation through a target code table that may be absent."""
    if not lookups.has(table):
        return lookup_absent(df, column, out, mode=mode, default=default,
                             miss_flag=f"{MISS_PREFIX}{out}")
    return lookup(df, column, lookup_or_empty(lookups, table, [match, ret]), match, ret, out,
                  mode=mode, default=default, miss_flag=f"{MISS_PREFIX}{out}")


def with_service_points(visits: DataFrame, services: DataFrame, first: str = "first_point",
                        last: str = "last_point") -> DataFrame:
    """First service point by assignment time (NULL times last) and last one
    (NULL times first, as the latest); ties to the smallest point."""
    return first_and_last_by_time(visits, services, "t_visit_id", "t_visit_id",
                                  "assign_date_time", "b_service_point_id", first, last, null_links=False)
