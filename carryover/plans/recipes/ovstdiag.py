"""Outpatient diagnoses -> target ``ovstdiag``.

Diagnoses of visits whose visit time is in range (any visit type, status or
active flag), one row per (vn, icd10) -- the smallest diagnosis id wins --
numbered from the target's largest ``ovst_diag_id``.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from carryover.plans.recipes.common import (visit_keys, visits_in_range, with_doctor_code,
                                            with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec
from carryover.session import stage
from carryover.sources.tables import TableSource

SCHEMA = StructType([
    StructField("ovst_diag_id", LongType()),
    StructField("vn", StringType()),
    StructField("icd10", StringType()),
    StructField("hn", StringType()),
    StructField("vstdate", DateType()),
    StructField("vsttime", StringType()),
    StructField("diagtype", StringType()),
    StructField("doctor", StringType()),
    StructField("hos_guid", StringType()),
    StructField("staff", StringType()),
])

TARGET = TargetSpec(name="ovstdiag", schema=SCHEMA, key=("vn", "icd10"),
                    date_column="vstdate")

# The same table where the target declares its constraints: hn and icd10
# required, icd10 at most 6 characters, doctor a known doctor code.
STRICT_TARGET = TargetSpec(
    name="ovstdiag", schema=SCHEMA, key=("vn", "icd10"), date_column="vstdate",
    not_null=("hn", "icd10"), lengths={"icd10": 6},
    foreign_keys={"doctor": ("doctor", "code")})


def extract(source: TableSource, lo, hi) -> DataFrame:
    visits = visits_in_range(source, lo, hi, columns=["t_visit_id", "visit_vn", "visit_hn"])
    if lo or hi:
        # once written, the few visits of a day are known to be few and are sent to the
        # diagnoses, which then needn't be shuffled
        visits = stage(visits, "visits_in_range")
    diags = source.table("t_diag_icd10", ["t_diag_icd10_id", "diag_icd10_vn", "diag_icd10_number",
                                          "f_diag_icd10_type_id", "diag_icd10_staff_doctor"])
    joined = diags.join(visits, diags["diag_icd10_vn"] == visits["t_visit_id"], "inner")
    return visit_keys(joined).select(
        "vn",
        F.replace(F.col("diag_icd10_number"), F.lit("."), F.lit("")).alias("icd10"),
        F.col("visit_hn").alias("hn"), "vstdate", "vsttime",
        F.col("f_diag_icd10_type_id").alias("diagtype"),
        F.col("diag_icd10_staff_doctor").alias("staff_src"),
        F.col("t_diag_icd10_id").alias("hos_guid"))


def finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "staff_src", "doctor")
    out = with_staff_login(out, lookups, "staff_src", "staff")
    return out.drop("staff_src")


RECIPE = Recipe(
    name="ovstdiag", group="visit", target=TARGET, extract=extract,
    order=("hos_guid",), finish=finish,
    sequences=(SequenceRule("ovst_diag_id", ("hos_guid",)),),
    lookup_tables=("doctor", "officer"), range_column="visit_begin_visit_time")


STRICT_RECIPE = dataclasses.replace(RECIPE, target=STRICT_TARGET)
