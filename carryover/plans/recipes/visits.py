"""Outpatient visit mappings: visits (``ovst``), visit payment plans
(``visit_pttype``) and appointments (``oapp``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, formatted_timestamp, shift_bucket
from carryover.functions.identifiers import admission_number, guid32, visit_number
from carryover.functions.numbers import guarded_date
from carryover.functions.recode import APPOINTMENT_STATUS, APPOINTMENT_STATUS_DEFAULT, recode
from carryover.functions.text import default_if_empty
from carryover.operators.aggregates import sorted_list_text
from carryover.operators.joins import (asof_latest_before_day, first_per_key, left_join_spreading_nulls,
                                       semi_join_scope, top1_join)
from carryover.operators.numbering import daily_queue_number
from carryover.operators.ranges import date_range, status_filter
from carryover.plans.recipes.common import (ACTIVE, CANCELLED_VISIT, VISIT_TIME, with_code,
                                            with_service_points,
                                            with_doctor_code, with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource

# ---------------------------------------------------------------------- ovst

OVST_SCHEMA = schema_of(
    "hos_guid string, vn string, hn string, an string, vstdate date, vsttime string, "
    "doctor string, hospmain string, hospsub string, oqueue int, pttype string, pttypeno string, "
    "spclty string, main_dep string, cur_dep string, cur_dep_busy string, cur_dep_time string, "
    "pt_subtype string, visit_type string, staff string, oldcode string, ovst_key string, "
    "ovstost string, ovstist string")


def with_visit_children(visits: DataFrame, source: TableSource) -> DataFrame:
    """Latest active payment, latest primary-diagnosis doctor and first and
    last service point of each visit; children are first scoped to the
    visits (semi-join) and reduced to one row per visit."""
    ids = visits.select("t_visit_id")
    pays = semi_join_scope(source.table("t_visit_payment"), ids, ["t_visit_id"])
    out = top1_join(visits, pays, "t_visit_id", "t_visit_id",
                    [F.col("t_visit_payment_id").desc_nulls_first()],
                    {"visit_payment_main_hospital": "hospmain",
                     "visit_payment_sub_hospital": "hospsub",
                     "b_contract_plans_id": "__plan", "visit_payment_card_number": "pttypeno"},
                    where=F.col("visit_payment_active") == ACTIVE, null_links=False)
    diags = semi_join_scope(source.table("t_diag_icd10"), ids, ["diag_icd10_vn"], ["t_visit_id"])
    out = top1_join(out, diags, "t_visit_id", "diag_icd10_vn",
                    [F.col("t_diag_icd10_id").desc_nulls_first()],
                    {"diag_icd10_staff_doctor": "__diag_doctor"},
                    where=F.col("f_diag_icd10_type_id") == "1", null_links=False)
    services = semi_join_scope(source.table("t_visit_service"), ids, ["t_visit_id"])
    return with_service_points(out, services, "__first", "__last")


def ovst_extract(source: TableSource, lo, hi) -> DataFrame:
    """Non-cancelled visits in range with payment, diagnosis doctor, service
    points, daily queue number and shift."""
    visits = status_filter(date_range(source.table("t_visit"), VISIT_TIME, lo, hi),
                           "f_visit_status_id", CANCELLED_VISIT)
    # Number only the two columns the queue needs, so the staged copy stays
    # narrow (visit text can run to kilobytes), then join back on the id.
    arrivals = visits.select("t_visit_id", VISIT_TIME).filter(F.col(VISIT_TIME).isNotNull())
    queued = daily_queue_number(arrivals, VISIT_TIME, "t_visit_id").select("t_visit_id", "oqueue")
    visits = visits.join(queued, "t_visit_id", "left")
    out = with_visit_children(visits, source)
    return out.select(
        F.col("visit_guid").alias("hos_guid"),
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        F.col("visit_hn").alias("hn"), admission_number("f_visit_type_id", "visit_vn").alias("an"),
        F.to_date(VISIT_TIME).alias("vstdate"), clock_time(VISIT_TIME).alias("vsttime"),
        "__diag_doctor", "hospmain", "hospsub", F.col("oqueue").cast("int").alias("oqueue"),
        "__plan", "pttypeno", "__first", "__last",
        F.lit("0").alias("pt_subtype"), shift_bucket(VISIT_TIME).alias("visit_type"),
        F.col("user_record_id").alias("__staff"), F.col("t_visit_id").alias("oldcode"),
        F.col("f_visit_opd_discharge_status_id").alias("__ovstost"),
        F.col("f_visit_service_type_id").alias("__ovstist"), VISIT_TIME)


def ovst_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "__diag_doctor", "doctor")
    out = with_code(out, lookups, "__plan", "pttype", "hos_guid", "pttype", "pttype")
    out = with_code(out, lookups, "__first", "kskdepartment", "oldcode", "spclty", "spclty")
    out = with_code(out, lookups, "__first", "kskdepartment", "oldcode", "depcode", "main_dep")
    out = with_code(out, lookups, "__last", "kskdepartment", "oldcode", "depcode", "cur_dep")
    out = with_staff_login(out, lookups, "__staff", "staff")
    out = with_code(out, lookups, "__ovstost", "ovstost", "hos_guid", "ovstost", "ovstost")
    out = with_code(out, lookups, "__ovstist", "ovstist", "hos_guid", "ovstist", "ovstist")
    return out.withColumns({"cur_dep_busy": F.lit("N"), "cur_dep_time": F.col("vsttime"),
                            "ovst_key": guid32("ovst", "oldcode")})


OVST = Recipe(
    name="ovst", group="visit",
    target=TargetSpec(name="ovst", schema=OVST_SCHEMA, key=("vn",), date_column="vstdate"),
    extract=ovst_extract, order=("-" + VISIT_TIME, "oldcode"), finish=ovst_finish,
    lookup_tables=("doctor", "pttype", "kskdepartment", "officer", "ovstost", "ovstist"),
    range_column=VISIT_TIME)

# -------------------------------------------------------------- visit_pttype

VISIT_PTTYPE_SCHEMA = schema_of(
    "vn string, pttype string, begin_date date, expire_date date, hospmain string, "
    "hospsub string, pttypeno string, hos_guid string, pttype_note string")


def visit_pttype_extract(source: TableSource, lo, hi) -> DataFrame:
    """Every payment plan, active or not, of visits in range."""
    visits = date_range(source.table("t_visit", ["t_visit_id", "visit_vn", VISIT_TIME]),
                        VISIT_TIME, lo, hi)
    pays = source.table("t_visit_payment").join(visits, "t_visit_id", "inner")
    contract = table_or_empty(source, "b_contract", ["b_contract_id", "contract_description"])
    contract = first_per_key(contract, ["b_contract_id"], [F.col("contract_description").asc_nulls_last()])
    pays = pays.join(contract.select("b_contract_id", F.col("contract_description").alias("pttype_note")),
                     "b_contract_id", "left")
    return pays.select(
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        F.col("b_contract_plans_id").alias("__plan"),
        guarded_date("visit_payment_card_issue_date").alias("begin_date"),
        guarded_date("visit_payment_card_expire_date").alias("expire_date"),
        F.col("visit_payment_main_hospital").alias("hospmain"),
        F.col("visit_payment_sub_hospital").alias("hospsub"),
        F.col("visit_payment_card_number").alias("pttypeno"),
        F.col("t_visit_payment_id").alias("hos_guid"), "pttype_note")


def visit_pttype_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    return with_code(missing, lookups, "__plan", "pttype", "hos_guid", "pttype", "pttype")


VISIT_PTTYPE = Recipe(
    name="visit_pttype", group="visit",
    target=TargetSpec(name="visit_pttype", schema=VISIT_PTTYPE_SCHEMA, key=("hos_guid",),
                      date_column="begin_date"),
    extract=visit_pttype_extract, order=("hos_guid",), finish=visit_pttype_finish,
    lookup_tables=("pttype",), range_column=VISIT_TIME)

# ---------------------------------------------------------------------- oapp

OAPP_SCHEMA = schema_of(
    "oapp_id bigint, hn string, vn string, vstdate date, nextdate date, nexttime string, "
    "clinic string, depcode string, spclty string, doctor string, note string, app_user string, "
    "app_cause string, nexttime_end string, hos_guid string, update_datetime string, "
    "oapp_status_id string")

LINK_LENGTH = 18


def _hhmmss(c: str) -> F.Column:
    t = F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), F.trim(F.col(c))),
                           F.lit("yyyy-MM-dd H:mm[:ss]"))
    return F.date_format(t, "HH:mm:ss")


def oapp_extract(source: TableSource, lo, hi) -> DataFrame:
    """Appointments recorded in range, each tied to a visit: a well-formed
    link as stored, else the patient's latest visit before the record day."""
    appts = date_range(source.table("t_patient_appointment"), "record_date_time", lo, hi)
    visits = source.table("t_visit", ["t_visit_id", "t_patient_id", "visit_hn", "visit_vn", VISIT_TIME])
    link = F.col("visit_id_make_appointment")
    valid = link.isNotNull() & (F.length(link) >= LINK_LENGTH)
    probes = appts.filter(~valid | link.isNull())
    filled = asof_latest_before_day(probes, visits, "t_patient_id", F.to_date("record_date_time"),
                                    VISIT_TIME, "t_visit_id", "__visit")
    matched = appts.filter(valid).withColumn("__visit", link).unionByName(filled)
    notes = table_or_empty(source, "t_patient_appointment_order",
                           ["t_patient_appointment_id", "patient_appointment_order_common_name"])
    notes = semi_join_scope(notes, appts.select("t_patient_appointment_id"), ["t_patient_appointment_id"])
    notes = notes.groupBy("t_patient_appointment_id").agg(
        sorted_list_text("patient_appointment_order_common_name", " , ").alias("note"))
    v = visits.select("t_visit_id", "visit_hn", "visit_vn", VISIT_TIME)
    out = left_join_spreading_nulls(matched, v, "__visit", "t_visit_id").join(notes, "t_patient_appointment_id", "left")
    services = semi_join_scope(source.table("t_visit_service"), matched.select("__visit"),
                               ["t_visit_id"], ["__visit"])
    out = top1_join(out, services, "__visit", "t_visit_id",
                    [F.col("assign_date_time").asc_nulls_last(), F.col("b_service_point_id").asc_nulls_last()],
                    {"b_service_point_id": "__point"})
    return out.select(
        F.col("visit_hn").alias("hn"),
        default_if_empty(visit_number(F.col(VISIT_TIME), F.col("visit_vn")), "0").alias("vn"),
        F.to_date(VISIT_TIME).alias("vstdate"),
        F.col("patient_appointment_date").alias("nextdate"),
        _hhmmss("patient_appointment_time").alias("nexttime"),
        F.col("patient_appointment_clinic").alias("__clinic"),
        F.col("patient_appointment_servicepoint").alias("__dep"), "__point",
        F.col("patient_appointment_doctor").alias("__doctor"), "note",
        F.col("patient_appointment_staff").alias("__staff"),
        F.col("patient_appointment").alias("app_cause"),
        _hhmmss("patient_appointment_end_time").alias("nexttime_end"),
        F.col("t_patient_appointment_id").alias("hos_guid"),
        formatted_timestamp("record_date_time").alias("update_datetime"),
        recode("patient_appointment_status", APPOINTMENT_STATUS,
               APPOINTMENT_STATUS_DEFAULT).alias("oapp_status_id"))


def oapp_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_code(missing, lookups, "__clinic", "clinic", "oldcode", "clinic", "clinic",
                    mode="default", default="999")
    out = with_code(out, lookups, "__dep", "kskdepartment", "oldcode", "depcode", "depcode")
    out = with_code(out, lookups, "__point", "kskdepartment", "oldcode", "spclty", "spclty")
    out = with_doctor_code(out, lookups, "__doctor", "doctor")
    return with_staff_login(out, lookups, "__staff", "app_user")


OAPP = Recipe(
    name="oapp", group="visit",
    target=TargetSpec(name="oapp", schema=OAPP_SCHEMA, key=("hos_guid",)),
    extract=oapp_extract, order=("hos_guid",), finish=oapp_finish,
    sequences=(SequenceRule("oapp_id", ("hos_guid",)),),
    lookup_tables=("clinic", "kskdepartment", "doctor", "officer"),
    range_column="record_date_time")
