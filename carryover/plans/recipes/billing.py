"""Billing mappings: receipts (``rcpt_print``), charge lines
(``opitemrece``), dosage instructions (``drugusage``) and invoices
(``rcpt_debt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, formatted_timestamp, normalize_era
from carryover.functions.identifiers import admission_number, braced_guid, guid32, visit_number
from carryover.functions.numbers import coerce_numeric, line_amount, void_amount, void_status
from carryover.functions.text import concat_key
from carryover.operators.crosswalk import lookup_list
from carryover.operators.joins import first_per_key, left_join_spreading_nulls, semi_join_scope, top1_join
from carryover.operators.numbering import (duplicate_count, pad_if_shorter, renumber_duplicates,
                                           running_number)
from carryover.operators.ranges import date_range, dual_calendar_range, status_filter
from carryover.plans.jobs import MISS_PREFIX
from carryover.plans.recipes.common import (ACTIVE, CANCELLED_ORDER, INPATIENT, VISIT_TIME,
                                            children_in_range, with_code, with_doctor_code,
                                            with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource

# ---------------------------------------------------------------- rcpt_print

RCPT_PRINT_SCHEMA = schema_of(
    "finance_number string, rcpno string, bill_amount decimal(38,4), bill_date_time string, "
    "bill_staff string, hn string, vn string, status string, pttype string, "
    "remain_money decimal(38,4), book_number bigint, bill_number string, "
    "total_amount decimal(38,4), hos_guid string, hos_guid_ext string, bill_date date, "
    "bill_time string, hospital_department_id string")


def rcpt_print_extract(source: TableSource, lo, hi) -> DataFrame:
    """Receipts with paid >= 0 recorded in range.  Numbers repeated inside
    the extract move to book 9 with the running number; unique ones go to
    book 99 without leading zeros."""
    receipts = date_range(source.table("t_billing_receipt"), "record_date_time", lo, hi)
    receipts = receipts.filter(F.col("billing_receipt_paid") >= 0)
    numbered = running_number(receipts, [F.col("record_date_time").asc(),
                                         F.col("t_billing_receipt_id").asc()])
    numbered = duplicate_count(numbered, "billing_receipt_number")
    numbered = renumber_duplicates(numbered, "billing_receipt_number", "running_no", "dup_count")
    visits = source.table("t_visit", ["t_visit_id", "visit_hn", "visit_vn", "visit_an", VISIT_TIME])
    out = left_join_spreading_nulls(numbered, visits.withColumnRenamed("t_visit_id", "__visit"), "t_visit_id", "__visit")
    pays = semi_join_scope(source.table("t_visit_payment"), numbered.select("t_visit_id"), ["t_visit_id"])
    out = top1_join(out, pays, "t_visit_id", "t_visit_id", [F.col("t_visit_payment_id").desc_nulls_first()],
                    {"b_contract_plans_id": "__plan"}, where=F.col("visit_payment_active") == ACTIVE)
    vn = F.coalesce(visit_number(F.col(VISIT_TIME), F.col("visit_vn")), F.col("visit_vn"))
    repeated = F.col("dup_count") > 1
    stripped = F.nullif(F.regexp_replace("billing_receipt_number", "^0+", ""), F.lit(""))
    amount = void_amount("billing_receipt_active", "billing_receipt_paid")
    return out.select(
        "rcpno", amount.alias("bill_amount"),
        formatted_timestamp("record_date_time").alias("bill_date_time"),
        F.col("user_record_id").alias("__staff"), F.col("visit_hn").alias("hn"),
        F.when(F.nullif(F.trim("visit_an"), F.lit("")).isNotNull(), F.col("visit_an"))
        .otherwise(vn).alias("vn"),
        void_status("billing_receipt_active").alias("status"), "__plan",
        amount.alias("remain_money"),
        F.when(repeated, F.lit(9)).otherwise(F.lit(99)).cast("bigint").alias("book_number"),
        F.when(repeated, F.col("running_no").cast("string"))
        .otherwise(F.coalesce(stripped, F.lit("0"))).alias("bill_number"),
        amount.alias("total_amount"), F.col("t_billing_receipt_id").alias("hos_guid"),
        F.col("billing_receipt_number").alias("hos_guid_ext"),
        F.to_date("record_date_time").alias("bill_date"),
        clock_time("record_date_time").alias("bill_time"),
        F.lit("1").alias("hospital_department_id"), "record_date_time")


def rcpt_print_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_staff_login(missing, lookups, "__staff", "bill_staff")
    return with_code(out, lookups, "__plan", "pttype", "hos_guid", "pttype", "pttype")


RCPT_PRINT = Recipe(
    name="rcpt_print", group="visit",
    target=TargetSpec(name="rcpt_print", schema=RCPT_PRINT_SCHEMA, key=("hos_guid",),
                      date_column="bill_date"),
    extract=rcpt_print_extract, order=("hos_guid",), finish=rcpt_print_finish,
    sequences=(SequenceRule("finance_number", ("record_date_time", "hos_guid"), pad=7),),
    lookup_tables=("doctor", "officer", "pttype"), range_column="record_date_time")

# ---------------------------------------------------------------- opitemrece

OPITEMRECE_SCHEMA = schema_of(
    "hos_guid string, vn string, hn string, an string, icode string, qty decimal(18,4), "
    "drugusage string, sp_use string, unitprice decimal(18,4), vstdate date, vsttime string, "
    "doctor string, rxdate date, rxtime string, dep_code string, order_no string, pttype string, "
    "income string, staff string, paidst string, last_modified timestamp_ntz, "
    "sum_price decimal(38,4), cost decimal(18,4), idr string")


def opitemrece_extract(source: TableSource, lo, hi) -> DataFrame:
    """Non-cancelled orders in range in either calendar, with the visit, the
    best-priority active plan and the dosage instruction."""
    orders = status_filter(dual_calendar_range(source.table("t_order"), "order_date_time", lo, hi),
                           "f_order_status_id", CANCELLED_ORDER)
    visits = source.table("t_visit", ["t_visit_id", "f_visit_type_id", "visit_vn", "visit_hn", VISIT_TIME])
    pays = children_in_range(source.table("t_visit_payment"), orders, "t_visit_id", lo, hi)
    # the plan belongs to the visit: attach it there, not to each of its orders
    visits = top1_join(visits, pays, "t_visit_id", "t_visit_id",
                       [F.col("visit_payment_priority").asc_nulls_last(), F.col("t_visit_payment_id").asc()],
                       {"b_contract_plans_id": "__plan"}, where=F.col("visit_payment_active") == ACTIVE,
                       null_links=False)
    out = orders.join(visits, "t_visit_id", "inner")
    drugs = table_or_empty(source, "t_order_drug", [
        "t_order_id", "order_drug_active", "order_drug_dose", "b_item_drug_instruction_id",
        "b_item_drug_uom_id_use", "b_item_drug_frequency_id"]).filter(F.col("order_drug_active") == ACTIVE)
    drugs = drugs.select("t_order_id", concat_key(
        "b_item_drug_instruction_id", F.col("order_drug_dose").cast("string"),
        "b_item_drug_uom_id_use", "b_item_drug_frequency_id").alias("__usage"))
    out = top1_join(out, drugs, "t_order_id", "t_order_id", [F.col("__usage").asc_nulls_last()],
                    {"__usage": "__usage"}, null_links=False)
    inpatient = F.col("f_visit_type_id") == INPATIENT
    fixed = normalize_era("order_date_time")
    return out.select(
        braced_guid(guid32("opitemrece", "t_order_id")).alias("hos_guid"),
        F.when(~inpatient | F.col("f_visit_type_id").isNull(),
               visit_number(F.col(VISIT_TIME), F.col("visit_vn"))).alias("vn"),
        F.col("visit_hn").alias("hn"), admission_number("f_visit_type_id", "visit_vn").alias("an"),
        F.col("b_item_id").alias("__item"), F.col("order_qty").alias("qty"),
        "__usage", F.col("__usage").alias("sp_use"), F.col("order_price").alias("unitprice"),
        F.to_date(VISIT_TIME).alias("vstdate"), clock_time(VISIT_TIME).alias("vsttime"),
        F.col("order_staff_order").alias("__staff"), F.to_date(fixed).alias("rxdate"),
        clock_time("order_date_time").alias("rxtime"),
        F.col("order_service_point").alias("__dep"),
        F.when(inpatient, F.col("t_order_id")).alias("__order"), "__plan",
        fixed.alias("last_modified"), line_amount("order_qty", "order_price").alias("sum_price"),
        F.col("order_cost").alias("cost"), F.col("t_order_id").alias("idr"))


def opitemrece_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_code(missing, lookups, "__item", "s_drugitems", "oldcode", "icode", "icode", mode="keep")
    out = with_code(out, lookups, "__item", "s_drugitems", "oldcode", "income", "income")
    out = with_code(out, lookups, "__usage", "drugusage", "hos_guid", "drugusage", "drugusage")
    out = with_doctor_code(out, lookups, "__staff", "doctor")
    out = with_code(out, lookups, "__dep", "kskdepartment", "oldcode", "depcode", "dep_code")
    headers = table_or_empty(lookups, "ipt_order_no", ["oldcode", "order_no"])
    out = lookup_list(out, "__order", headers.select("oldcode", F.col("order_no").cast("string")),
                      "oldcode", "order_no", "order_no", sep=",", miss_flag=f"{MISS_PREFIX}order_no")
    out = with_code(out, lookups, "__plan", "pttype", "hos_guid", "pttype", "pttype")
    out = out.withColumn("paidst", F.col("pttype"))
    return with_staff_login(out, lookups, "__staff", "staff")


OPITEMRECE = Recipe(
    name="opitemrece", group="visit",
    target=TargetSpec(name="opitemrece", schema=OPITEMRECE_SCHEMA, key=("idr",),
                      date_column="rxdate"),
    extract=opitemrece_extract, order=("idr",), finish=opitemrece_finish,
    lookup_tables=("s_drugitems", "drugusage", "doctor", "officer", "kskdepartment",
                   "ipt_order_no", "pttype"),
    range_column="order_date_time", depends_on=("ipt_order_no", "drugusage"))

# ----------------------------------------------------------------- drugusage

DRUGUSAGE_SCHEMA = schema_of(
    "drugusage string, code string, name1 string, name2 string, shortlist string, "
    "common_name string, opi_usage_code string, opi_dose double, opi_usage_unit_code string, "
    "opi_frequency_code string, hos_guid string, idrlink string")


def _code_table(source: TableSource, table: str, key: str, number: str, text: str, alias: str) -> DataFrame:
    """One code table of dosages, which some extracts keep with the others in
    ``b_item_drug_code``."""
    if not source.has(table) and source.has("b_item_drug_code"):
        kind = {"ins": "instruction", "uom": "unit", "frq": "frequency"}[alias]
        t = source.table("b_item_drug_code").filter(F.col("item_drug_code_kind") == kind).select(
            F.col("b_item_drug_code_id").alias(key), F.col("item_drug_code_number").alias(number),
            F.col("item_drug_code_description").alias(text))
    else:
        t = table_or_empty(source, table, [key, number, text])
    t = first_per_key(t, [key], [F.col(number).asc_nulls_last()])
    return t.select(F.col(key).alias(f"__{alias}_id"), F.col(number).alias(f"__{alias}_no"),
                    F.col(text).alias(f"__{alias}_text"))


def drugusage_extract(source: TableSource, lo, hi) -> DataFrame:
    """Dosage instructions of non-cancelled orders in range: one candidate
    per active order-drug row whose instruction code text is not empty."""
    orders = status_filter(date_range(source.table("t_order", ["t_order_id", "t_visit_id",
                                                               "order_date_time", "f_order_status_id"]),
                                      "order_date_time", lo, hi), "f_order_status_id", CANCELLED_ORDER)
    orders = orders.join(source.table("t_visit", ["t_visit_id"]), "t_visit_id", "left_semi")
    drugs = source.table("t_order_drug").filter(F.col("order_drug_active") == ACTIVE)
    out = drugs.join(orders.select("t_order_id"), "t_order_id", "inner")
    out = out.join(_code_table(source, "b_item_drug_instruction", "b_item_drug_instruction_id",
                               "item_drug_instruction_number", "item_drug_instruction_description", "ins"),
                   F.col("b_item_drug_instruction_id") == F.col("__ins_id"), "left")
    out = out.join(_code_table(source, "b_item_drug_uom", "b_item_drug_uom_id",
                               "item_drug_uom_number", "item_drug_uom_description", "uom"),
                   F.col("b_item_drug_uom_id_use") == F.col("__uom_id"), "left")
    out = out.join(_code_table(source, "b_item_drug_frequency", "b_item_drug_frequency_id",
                               "item_drug_frequency_number", "item_drug_frequency_description", "frq"),
                   F.col("b_item_drug_frequency_id") == F.col("__frq_id"), "left")
    dose = F.col("order_drug_dose").cast("string")
    code = concat_key("__ins_no", dose, "__uom_no", "__frq_no")
    key = concat_key("b_item_drug_instruction_id", dose, "b_item_drug_uom_id_use",
                     "b_item_drug_frequency_id")
    name1 = F.concat_ws(" ", F.coalesce("__ins_text", F.lit("")), F.coalesce(dose, F.lit("")),
                        F.coalesce("__uom_text", F.lit("")))
    return out.filter(code != "").select(
        code.alias("code"), name1.alias("name1"), F.col("__frq_text").alias("name2"),
        F.concat_ws(" ", name1, F.coalesce("__frq_text", F.lit(""))).alias("shortlist"),
        F.col("order_drug_caution").alias("common_name"),
        F.col("__ins_no").alias("opi_usage_code"),
        coerce_numeric(dose).alias("opi_dose"), F.col("__uom_no").alias("opi_usage_unit_code"),
        F.col("__frq_no").alias("opi_frequency_code"), key.alias("hos_guid"), key.alias("idrlink"),
        F.col("t_order_id").alias("__order"))


def drugusage_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    return missing


DRUGUSAGE = Recipe(
    name="drugusage", group="visit",
    target=TargetSpec(name="drugusage", schema=DRUGUSAGE_SCHEMA, key=("hos_guid",)),
    extract=drugusage_extract, order=("hos_guid", "__order"), finish=drugusage_finish,
    sequences=(SequenceRule("drugusage", ("hos_guid",), pad=7),),
    range_column="order_date_time")

# ----------------------------------------------------------------- rcpt_debt

RCPT_DEBT_SCHEMA = schema_of(
    "debt_id bigint, vn string, hn string, debt_date date, debt_time string, staff string, "
    "amount decimal(38,4), pt_type string, finance_number string, pttype string, "
    "total_amount decimal(38,4), hos_guid string, status string, sss_approval_code string")


def rcpt_debt_extract(source: TableSource, lo, hi) -> DataFrame:
    """Invoices recorded in range with the visit's latest active plan, the
    payment's latest type-1 approval code and a running finance number that
    restarts at 1 in every extract."""
    invoices = date_range(source.table("t_billing_invoice"), "record_date_time", lo, hi)
    invoices = running_number(invoices, [F.col("record_date_time").asc(),
                                         F.col("t_billing_invoice_id").asc()], "__running")
    visits = source.table("t_visit", ["t_visit_id", "visit_vn", "visit_hn", "f_visit_type_id", VISIT_TIME])
    out = left_join_spreading_nulls(invoices, visits.withColumnRenamed("t_visit_id", "__visit"), "t_visit_id", "__visit")
    approvals = table_or_empty(source, "t_visit_govoffical_plan", [
        "t_visit_govoffical_plan_id", "t_visit_payment_id", "govoffical_type", "govoffical_number"])
    out = top1_join(out, approvals, "t_payment_id", "t_visit_payment_id",
                    [F.col("t_visit_govoffical_plan_id").desc_nulls_first()],
                    {"govoffical_number": "sss_approval_code"}, where=F.col("govoffical_type") == "1")
    pays = semi_join_scope(source.table("t_visit_payment"), invoices.select("t_visit_id"), ["t_visit_id"])
    out = top1_join(out, pays, "t_visit_id", "t_visit_id", [F.col("t_visit_payment_id").desc_nulls_first()],
                    {"b_contract_plans_id": "__plan"}, where=F.col("visit_payment_active") == ACTIVE)
    amount = F.when(F.col("billing_invoice_active") == "0", F.lit(0)) \
        .otherwise(F.coalesce("billing_invoice_total", F.lit(0))).cast("decimal(38,4)")
    return out.select(
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"), F.col("visit_hn").alias("hn"),
        F.to_date("record_date_time").alias("debt_date"), clock_time("record_date_time").alias("debt_time"),
        F.col("user_record_id").alias("__staff"), amount.alias("amount"),
        F.when(F.col("f_visit_type_id") == INPATIENT, F.lit("IPD")).otherwise(F.lit("OPD")).alias("pt_type"),
        pad_if_shorter(F.col("__running"), 7).alias("finance_number"), "__plan",
        amount.alias("total_amount"), F.col("t_billing_invoice_id").alias("hos_guid"),
        void_status("billing_invoice_active").alias("status"), "sss_approval_code",
        "record_date_time")


def rcpt_debt_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_staff_login(missing, lookups, "__staff", "staff")
    return with_code(out, lookups, "__plan", "pttype", "hos_guid", "pttype", "pttype")


RCPT_DEBT = Recipe(
    name="rcpt_debt", group="visit",
    target=TargetSpec(name="rcpt_debt", schema=RCPT_DEBT_SCHEMA, key=("hos_guid",),
                      date_column="debt_date"),
    extract=rcpt_debt_extract, order=("hos_guid",), finish=rcpt_debt_finish,
    sequences=(SequenceRule("debt_id", ("record_date_time", "hos_guid")),),
    lookup_tables=("doctor", "officer", "pttype"), range_column="record_date_time")
