"""Outpatient screening (``opdscreen``): one row per visit with vital signs,
chief complaint, present illness and the physical-exam narrative."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time
from carryover.functions.identifiers import braced_guid, guid32, visit_number
from carryover.functions.numbers import coerce_numeric, split_pair
from carryover.operators.aggregates import nested_list_agg
from carryover.operators.joins import first_per_key, semi_join_scope
from carryover.operators.ranges import date_range
from carryover.plans.recipes.common import VISIT_TIME
from carryover.plans.spec import Recipe, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource

OPDSCREEN_SCHEMA = schema_of(
    "symptom string, hos_guid string, vn string, hn string, vstdate date, vsttime string, "
    "bpd double, bps double, bw double, cc string, hr double, pe string, pulse double, "
    "temperature double, note string, rr double, height double, bmi double, waist double, "
    "hpi string")

VITAL = "visit_vital_sign_"


def opdscreen_extract(source: TableSource, lo, hi) -> DataFrame:
    """Vital-sign records of visits in range with the visit, its symptom
    record and its physical-exam findings (``body : detail, detail`` per
    body section, sections sorted, joined by carriage returns)."""
    visits = source.table("t_visit", ["t_visit_id", "visit_vn", "visit_hn", "visit_dx", VISIT_TIME])
    scope = date_range(visits, VISIT_TIME, lo, hi).select("t_visit_id")
    vitals = semi_join_scope(source.table("t_visit_vital_sign"), scope, ["t_visit_id"])
    out = vitals.join(visits, "t_visit_id", "left")
    symptoms = table_or_empty(source, "t_visit_primary_symptom", [
        "t_visit_primary_symptom_id", "t_visit_id", "visit_primary_symptom_main_symptom",
        "visit_primary_symptom_current_illness"])
    symptoms = first_per_key(semi_join_scope(symptoms, scope, ["t_visit_id"]), ["t_visit_id"],
                             [F.col("t_visit_primary_symptom_id").asc_nulls_last()])
    out = out.join(symptoms.select("t_visit_id", "visit_primary_symptom_main_symptom",
                                   "visit_primary_symptom_current_illness"), "t_visit_id", "left")
    exams = table_or_empty(source, "t_visit_physical_exam", [
        "t_visit_id", "visit_physical_exam_body", "visit_physical_exam_detail"])
    exams = nested_list_agg(semi_join_scope(exams, scope, ["t_visit_id"]), "t_visit_id",
                            "visit_physical_exam_body", "visit_physical_exam_detail", "pe")
    out = out.join(exams, "t_visit_id", "left")
    bp = F.col(VITAL + "blood_presure")
    vn = visit_number(F.col(VISIT_TIME), F.col("visit_vn"))
    return out.select(
        F.col("visit_dx").alias("symptom"), braced_guid(guid32("opdscreen", vn)).alias("hos_guid"),
        vn.alias("vn"), F.col("visit_hn").alias("hn"), F.to_date(VISIT_TIME).alias("vstdate"),
        clock_time(VISIT_TIME).alias("vsttime"),
        coerce_numeric(split_pair(bp, "/", 2)).alias("bpd"),
        coerce_numeric(split_pair(bp, "/", 1)).alias("bps"),
        coerce_numeric(F.col(VITAL + "weight").cast("string")).alias("bw"),
        F.col("visit_primary_symptom_main_symptom").alias("cc"),
        coerce_numeric(F.col(VITAL + "heart_rate").cast("string")).alias("hr"), "pe",
        coerce_numeric(F.col(VITAL + "heart_rate").cast("string")).alias("pulse"),
        coerce_numeric(F.col(VITAL + "temperature").cast("string")).alias("temperature"),
        F.col(VITAL + "note").alias("note"),
        coerce_numeric(F.col(VITAL + "respiratory_rate").cast("string")).alias("rr"),
        coerce_numeric(F.col(VITAL + "height").cast("string")).alias("height"),
        coerce_numeric(F.col(VITAL + "bmi").cast("string")).alias("bmi"),
        coerce_numeric(F.col(VITAL + "waistline_inch").cast("string")).alias("waist"),
        F.col("visit_primary_symptom_current_illness").alias("hpi"),
        F.col("t_visit_id").alias("__visit"))


def opdscreen_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    return missing


OPDSCREEN = Recipe(
    name="opdscreen", group="visit",
    target=TargetSpec(name="opdscreen", schema=OPDSCREEN_SCHEMA, key=("vn",), date_column="vstdate"),
    extract=opdscreen_extract, order=("__visit",), finish=opdscreen_finish,
    range_column=VISIT_TIME)
