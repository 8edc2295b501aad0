"""Value maps as ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions._util import col_of

# Source appointment status -> target status.
APPOINTMENT_STATUS = {("0", "1", "4"): "1", ("6",): "2", ("2", "5"): "3", ("3",): "4"}
APPOINTMENT_STATUS_DEFAULT = "1"

# Lab normal flag -> target result status.
LAB_FLAG_STATUS = {("L",): "2", ("H",): "3", ("LL",): "4", ("HH",): "5"}
LAB_FLAG_STATUS_DEFAULT = "1"

# Item group -> inpatient order type.
ORDER_TYPE = {("1", "4"): "IRx", ("2", "3", "5", "6", "7"): "ATO"}


def recode(c, mapping: Mapping, default=None) -> Column:
    """Exact-text map; keys may be a value or a tuple of values."""
    x = col_of(c)
    expr = None
    for src, dst in mapping.items():
        values = list(src) if isinstance(src, tuple) else [src]
        cond = x.isin(values)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))
