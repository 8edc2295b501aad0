"""Chief complaints (``opdscreen_cc_list``) and present-illness history
(``patient_history_hpi``) from the primary-symptom records of visits in
range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time
from carryover.functions.identifiers import visit_number
from carryover.functions.text import escape_free_text
from carryover.operators.joins import semi_join_scope, top1_join
from carryover.operators.ranges import date_range, require_fields
from carryover.plans.recipes.common import (ACTIVE, VISIT_TIME, with_code, with_doctor_code,
                                            with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource


def symptoms_in_range(source: TableSource, lo, hi) -> DataFrame:
    """Symptom records of visits in range, with the visit and the doctor of
    its latest primary diagnosis."""
    visits = source.table("t_visit", ["t_visit_id", "visit_vn", "visit_hn", VISIT_TIME])
    scope = date_range(visits, VISIT_TIME, lo, hi).select("t_visit_id")
    symptoms = semi_join_scope(source.table("t_visit_primary_symptom"), scope, ["t_visit_id"])
    out = symptoms.join(visits, "t_visit_id", "left")
    diags = semi_join_scope(source.table("t_diag_icd10"), scope, ["diag_icd10_vn"], ["t_visit_id"])
    return top1_join(out, diags, "t_visit_id", "diag_icd10_vn",
                     [F.col("t_diag_icd10_id").desc_nulls_first()],
                     {"diag_icd10_staff_doctor": "__diag_doctor"},
                     where=F.col("f_diag_icd10_type_id") == "1")


CC_LIST_SCHEMA = schema_of(
    "opdscreen_cc_list_id bigint, vn string, cc string, staff string, "
    "update_datetime timestamp_ntz, doctor_code string, entry_datetime timestamp_ntz, "
    "hos_guid string")


def cc_list_extract(source: TableSource, lo, hi) -> DataFrame:
    """Non-blank chief complaints of visits in range."""
    out = symptoms_in_range(source, lo, hi).select(
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        F.col("visit_primary_symptom_main_symptom").alias("cc"),
        F.col("user_record_id").alias("__staff"),
        F.col("record_date_time").alias("update_datetime"), "__diag_doctor",
        F.col("record_date_time").alias("entry_datetime"),
        F.col("t_visit_primary_symptom_id").alias("hos_guid"))
    return require_fields(out, None, ["cc"])


def cc_list_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_staff_login(missing, lookups, "__staff", "staff")
    return with_doctor_code(out, lookups, "__diag_doctor", "doctor_code")


OPDSCREEN_CC_LIST = Recipe(
    name="opdscreen_cc_list", group="visit",
    target=TargetSpec(name="opdscreen_cc_list", schema=CC_LIST_SCHEMA, key=("hos_guid",)),
    extract=cc_list_extract, order=("hos_guid",), finish=cc_list_finish,
    sequences=(SequenceRule("opdscreen_cc_list_id", ("hos_guid",)),),
    lookup_tables=("doctor", "officer"), range_column=VISIT_TIME)

HPI_SCHEMA = schema_of(
    "patient_history_hpi_id bigint, entry_date date, entry_time string, doctor_code string, "
    "vn string, hpi_text string, depcode string")


def hpi_extract(source: TableSource, lo, hi) -> DataFrame:
    """Present-illness text per visit in range, made safe for the target,
    with the latest active queue's department."""
    out = symptoms_in_range(source, lo, hi)
    queues = table_or_empty(source, "t_visit_queue_map", [
        "t_visit_queue_map_id", "t_visit_id", "visit_queue_map_queue", "b_visit_queue_setup_id",
        "visit_queue_map_active"])
    out = top1_join(out, queues, "t_visit_id", "t_visit_id",
                    [F.col("t_visit_queue_map_id").desc_nulls_first()],
                    {"b_visit_queue_setup_id": "__queue"},
                    where=F.col("visit_queue_map_active") == ACTIVE)
    return out.select(
        F.to_date("record_date_time").alias("entry_date"),
        clock_time("record_date_time").alias("entry_time"), "__diag_doctor",
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        escape_free_text("visit_primary_symptom_current_illness").alias("hpi_text"), "__queue",
        F.col("t_visit_primary_symptom_id").alias("__symptom"))


def hpi_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "__diag_doctor", "doctor_code")
    return with_code(out, lookups, "__queue", "kskdepartment", "oldcode", "depcode", "depcode")


PATIENT_HISTORY_HPI = Recipe(
    name="patient_history_hpi", group="visit",
    target=TargetSpec(name="patient_history_hpi", schema=HPI_SCHEMA, key=("vn",),
                      date_column="entry_date"),
    extract=hpi_extract, order=("__symptom",), finish=hpi_finish,
    sequences=(SequenceRule("patient_history_hpi_id", ("vn",)),),
    lookup_tables=("doctor", "kskdepartment"), range_column=VISIT_TIME)
