"""Inpatient mappings: admissions (``ipt``), their payment plans
(``ipt_pttype``), diagnoses (``iptdiag``) and order headers
(``ipt_order_no``).  Admissions are inpatient visits (type '1') selected by
admit time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, combine_date_time, formatted_timestamp
from carryover.functions.identifiers import admission_number, visit_number
from carryover.functions.numbers import (guarded_date, guarded_priority, line_amount_or_zero,
                                         scaled_whole)
from carryover.functions.recode import ORDER_TYPE, recode
from carryover.functions.text import normalize_icd10, pad_code
from carryover.operators.aggregates import sorted_list_text
from carryover.operators.joins import first_per_key, semi_join_scope, top1_join
from carryover.operators.ranges import date_range, status_filter
from carryover.plans.recipes.common import (ACTIVE, ADMIT_TIME, CANCELLED_ORDER, INPATIENT,
                                            VISIT_TIME, with_code, with_doctor_code,
                                            with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource


def admissions_in_range(source: TableSource, lo, hi) -> DataFrame:
    visits = source.table("t_visit").filter(F.col("f_visit_type_id") == INPATIENT)
    return date_range(visits, ADMIT_TIME, lo, hi)


# ---------------------------------------------------------------- ipt_pttype

IPT_PTTYPE_SCHEMA = schema_of(
    "ipt_pttype_id bigint, an string, pttype string, pttypeno string, hospmain string, "
    "hospsub string, begin_date date, expire_date date, hos_guid string, pttype_note string, "
    "pttype_number int")


def ipt_pttype_extract(source: TableSource, lo, hi) -> DataFrame:
    """Active payment plans of admissions in range."""
    adm = admissions_in_range(source, lo, hi).select("t_visit_id", "visit_vn", "f_visit_type_id")
    pays = source.table("t_visit_payment").filter(F.col("visit_payment_active") == ACTIVE)
    pays = semi_join_scope(pays, adm, ["t_visit_id"])
    joined = pays.join(adm, "t_visit_id", "inner")
    contract = table_or_empty(source, "b_contract", ["b_contract_id", "contract_description"])
    contract = first_per_key(contract, ["b_contract_id"], [F.col("contract_description").asc_nulls_last()])
    joined = joined.join(contract.select("b_contract_id", F.col("contract_description").alias("pttype_note")),
                         "b_contract_id", "left")
    return joined.select(
        admission_number("f_visit_type_id", "visit_vn").alias("an"),
        F.col("b_contract_plans_id").alias("pttype_src"),
        F.col("visit_payment_card_number").alias("pttypeno"),
        F.col("visit_payment_main_hospital").alias("hospmain"),
        F.col("visit_payment_sub_hospital").alias("hospsub"),
        guarded_date("visit_payment_card_issue_date").alias("begin_date"),
        guarded_date("visit_payment_card_expire_date").alias("expire_date"),
        F.col("t_visit_payment_id").alias("hos_guid"), "pttype_note",
        guarded_priority("visit_payment_priority").alias("pttype_number"),
        F.col("t_visit_id").alias("__visit"))


def ipt_pttype_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    return with_code(missing, lookups, "pttype_src", "pttype", "hos_guid", "pttype", "pttype")


IPT_PTTYPE = Recipe(
    name="ipt_pttype", group="visit",
    target=TargetSpec(name="ipt_pttype", schema=IPT_PTTYPE_SCHEMA, key=("hos_guid",),
                      date_column="begin_date"),
    extract=ipt_pttype_extract, order=("hos_guid",), finish=ipt_pttype_finish,
    sequences=(SequenceRule("ipt_pttype_id", ("__visit", "pttype_number", "hos_guid")),),
    lookup_tables=("pttype",), range_column=ADMIT_TIME)

# ------------------------------------------------------------------- iptdiag

IPTDIAG_SCHEMA = schema_of(
    "ipt_diag_id bigint, an string, diagtype string, doctor string, icd10 string, "
    "hos_guid string, staff string, hn string")


def iptdiag_extract(source: TableSource, lo, hi) -> DataFrame:
    """Active diagnoses of admissions in range."""
    adm = admissions_in_range(source, lo, hi).select(
        "t_visit_id", "visit_vn", "visit_hn", "f_visit_type_id")
    diags = source.table("t_diag_icd10").filter(F.col("diag_icd10_active") == ACTIVE)
    joined = diags.join(adm, diags["diag_icd10_vn"] == adm["t_visit_id"], "inner")
    return joined.select(
        admission_number("f_visit_type_id", "visit_vn").alias("an"),
        F.col("f_diag_icd10_type_id").alias("diagtype"),
        F.col("diag_icd10_staff_doctor").alias("staff_src"),
        normalize_icd10("diag_icd10_number").alias("icd10"),
        F.col("t_diag_icd10_id").alias("hos_guid"), F.col("visit_hn").alias("hn"),
        F.col("diag_icd10_vn").alias("__visit"))


def iptdiag_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "staff_src", "doctor")
    return with_staff_login(out, lookups, "staff_src", "staff").drop("staff_src")


IPTDIAG = Recipe(
    name="iptdiag", group="visit",
    target=TargetSpec(name="iptdiag", schema=IPTDIAG_SCHEMA, key=("hos_guid",)),
    extract=iptdiag_extract, order=("hos_guid",), finish=iptdiag_finish,
    sequences=(SequenceRule("ipt_diag_id", ("__visit", "diagtype", "hos_guid")),),
    lookup_tables=("doctor", "officer"), range_column=ADMIT_TIME)

# ----------------------------------------------------------------------- ipt

IPT_SCHEMA = schema_of(
    "an string, admdoctor string, dchdate date, dchstts string, dchtime string, dchtype string, "
    "hn string, prediag string, pttype string, regdate date, regtime string, spclty string, "
    "vn string, ward string, dch_doctor string, drg string, mdc string, rw decimal(18,4), "
    "wtlos decimal(18,4), ot decimal(18,4), bw bigint, adjrw decimal(18,4), ipt_spclty string, "
    "provision_dx string, hos_guid string, body_height bigint, ipt_admit_type_id string, "
    "confirm_discharge string, grouper_err string, grouper_warn string, provision_dx_icd string, "
    "oldcode string")

SIGNED_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _signed(c: str) -> F.Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("decimal(18,4)"))


def ipt_extract(source: TableSource, lo, hi) -> DataFrame:
    """Admissions in range with their first active plan, first primary
    diagnosis, grouper result, vital signs, chief complaint and first service
    point (each child reduced to one row per visit first)."""
    adm = admissions_in_range(source, lo, hi)
    ids = adm.select("t_visit_id")
    pays = semi_join_scope(source.table("t_visit_payment").filter(
        F.col("visit_payment_active") == ACTIVE), ids, ["t_visit_id"])
    out = top1_join(adm, pays, "t_visit_id", "t_visit_id", [F.col("t_visit_payment_id").asc()],
                    {"b_contract_plans_id": "pttype_src"},
                    null_links=False)
    diags = semi_join_scope(source.table("t_diag_icd10").filter(F.col("f_diag_icd10_type_id") == "1"),
                            ids, ["diag_icd10_vn"], ["t_visit_id"])
    out = top1_join(out, diags, "t_visit_id", "diag_icd10_vn", [F.col("t_diag_icd10_id").asc()],
                    {"diag_icd10_number": "__icd"},
                    null_links=False)
    tdrg = table_or_empty(source, "t_diag_tdrg", ["t_visit_id", "drg", "mdc", "rw", "wtlos", "ot",
                                                  "adjrw", "err", "warn"])
    out = top1_join(out, tdrg, "t_visit_id", "t_visit_id", [F.col("drg").asc_nulls_last()],
                    {c: f"__tdrg_{c}" for c in ("drg", "mdc", "rw", "wtlos", "ot", "adjrw", "err", "warn")},
                    null_links=False)
    vital = table_or_empty(source, "t_visit_vital_sign", ["t_visit_id", "visit_vital_sign_weight",
                                                         "visit_vital_sign_height"])
    out = top1_join(out, vital, "t_visit_id", "t_visit_id",
                    [F.col("visit_vital_sign_weight").asc_nulls_last()],
                    {"visit_vital_sign_weight": "__weight", "visit_vital_sign_height": "__height"},
                    null_links=False)
    symptom = table_or_empty(source, "t_visit_primary_symptom",
                             ["t_visit_primary_symptom_id", "t_visit_id",
                              "visit_primary_symptom_main_symptom"])
    out = top1_join(out, symptom, "t_visit_id", "t_visit_id",
                    [F.col("t_visit_primary_symptom_id").asc_nulls_last()],
                    {"visit_primary_symptom_main_symptom": "prediag"},
                    null_links=False)
    services = semi_join_scope(source.table("t_visit_service"), ids, ["t_visit_id"])
    out = top1_join(out, services, "t_visit_id", "t_visit_id",
                    [F.col("assign_date_time").asc_nulls_last(), F.col("b_service_point_id").asc_nulls_last()],
                    {"b_service_point_id": "__first_point"},
                    null_links=False)
    dch = "visit_ipd_discharge_date_time"
    return out.select(
        admission_number("f_visit_type_id", "visit_vn").alias("an"),
        F.col("visit_patient_self_doctor").alias("__doctor"),
        F.to_date(dch).alias("dchdate"), pad_code("f_visit_ipd_discharge_status_id").alias("dchstts"),
        clock_time(dch).alias("dchtime"), pad_code("f_visit_ipd_discharge_type_id").alias("dchtype"),
        F.col("visit_hn").alias("hn"), "prediag", "pttype_src",
        F.to_date(ADMIT_TIME).alias("regdate"), clock_time(ADMIT_TIME).alias("regtime"),
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        F.col("b_visit_ward_id").alias("__ward"),
        F.col("__tdrg_drg").alias("drg"), F.col("__tdrg_mdc").alias("mdc"),
        _signed("__tdrg_rw").alias("rw"), _signed("__tdrg_wtlos").alias("wtlos"),
        _signed("__tdrg_ot").alias("ot"), scaled_whole("__weight", 1000).alias("bw"),
        _signed("__tdrg_adjrw").alias("adjrw"), F.col("visit_dx").alias("provision_dx"),
        F.col("t_visit_id").alias("hos_guid"), scaled_whole("__height", 1).alias("body_height"),
        F.lit("1").alias("ipt_admit_type_id"),
        F.when(F.col(dch).isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("confirm_discharge"),
        F.col("__tdrg_err").alias("grouper_err"), F.col("__tdrg_warn").alias("grouper_warn"),
        F.replace(F.col("__icd"), F.lit("."), F.lit("")).alias("provision_dx_icd"),
        F.col("visit_vn").alias("oldcode"), F.col("__first_point").alias("__point"))


def ipt_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "__doctor", "admdoctor")
    out = out.withColumn("dch_doctor", F.col("admdoctor"))
    out = with_code(out, lookups, "pttype_src", "pttype", "hos_guid", "pttype", "pttype")
    out = with_code(out, lookups, "__point", "kskdepartment", "oldcode", "spclty", "spclty")
    out = out.withColumn("ipt_spclty", F.col("spclty"))
    return with_code(out, lookups, "__ward", "ward", "hos_guid", "ward", "ward")


IPT = Recipe(
    name="ipt", group="visit",
    target=TargetSpec(name="ipt", schema=IPT_SCHEMA, key=("hos_guid",), date_column="regdate"),
    extract=ipt_extract, order=("hos_guid",), finish=ipt_finish,
    lookup_tables=("doctor", "pttype", "kskdepartment", "ward"), range_column=ADMIT_TIME)

# -------------------------------------------------------------- ipt_order_no

IPT_ORDER_NO_SCHEMA = schema_of(
    "ipt_order_id bigint, an string, rxdate date, order_no bigint, order_type string, "
    "entry_staff string, ward string, rxtime string, item_count bigint, amount decimal(38,4), "
    "hos_guid string, doctor_code string, update_datetime string, oldcode string")


def ipt_order_no_extract(source: TableSource, lo, hi) -> DataFrame:
    """Non-cancelled inpatient orders in range, grouped by visit, order type,
    date and time into headers keyed by their sorted order-id list."""
    orders = status_filter(date_range(source.table("t_order"), "order_date_time", lo, hi),
                           "f_order_status_id", CANCELLED_ORDER)
    visits = source.table("t_visit", ["t_visit_id", "visit_vn", "f_visit_type_id"]).filter(
        F.col("f_visit_type_id") == INPATIENT)
    lines = orders.join(visits, "t_visit_id", "inner").select(
        "t_visit_id", admission_number("f_visit_type_id", "visit_vn").alias("an"),
        recode("f_item_group_id", ORDER_TYPE).alias("order_type"),
        F.to_date("order_date_time").alias("rxdate"), clock_time("order_date_time").alias("rxtime"),
        "order_staff_order", "t_order_id",
        line_amount_or_zero(F.coalesce("order_qty", F.lit(0)), F.coalesce("order_price", F.lit(0))).alias("__amount"))
    headers = lines.groupBy("t_visit_id", "an", "order_type", "rxdate", "rxtime").agg(
        F.min("order_staff_order").alias("__staff"), F.count(F.lit(1)).alias("item_count"),
        F.sum("__amount").cast("decimal(38,4)").alias("amount"),
        sorted_list_text("t_order_id", ",").alias("oldcode"))
    return headers.select(
        "an", "rxdate", "order_type", "rxtime", "item_count", "amount", "oldcode", "__staff",
        F.col("t_visit_id").alias("hos_guid"),
        formatted_timestamp(combine_date_time("rxdate", "rxtime")).alias("update_datetime"))


def ipt_order_no_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_staff_login(missing, lookups, "__staff", "entry_staff")
    out = with_doctor_code(out, lookups, "__staff", "doctor_code")
    return with_code(out, lookups, "hos_guid", "ipt", "hos_guid", "ward", "ward")


IPT_ORDER_NO = Recipe(
    name="ipt_order_no", group="visit",
    target=TargetSpec(name="ipt_order_no", schema=IPT_ORDER_NO_SCHEMA, key=("oldcode",),
                      date_column="rxdate"),
    extract=ipt_order_no_extract, order=("oldcode",), finish=ipt_order_no_finish,
    sequences=(SequenceRule("ipt_order_id", ("hos_guid", "rxdate", "rxtime", "oldcode")),
               SequenceRule("order_no", ("hos_guid", "rxdate", "rxtime", "oldcode"))),
    lookup_tables=("doctor", "officer", "ipt"), range_column="order_date_time",
    depends_on=("ipt",))
