"""Mappings whose source tables are not in the shared test data, run on small
tables built here.  All rows below are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carryover.plans.jobs import run_recipe
from carryover.plans.recipes.registry import RECIPES
from carryover.session import work_path
from carryover.sources.tables import FrameTables
from carryover.sources.targets import ParquetTarget

T = dt.datetime


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(
        [("v1", "100", "H1", "1", "0", "dx 1", T(2024, 3, 1, 9, 0), "p1"),
         ("v2", "200", "H2", "1", "0", "dx 2", T(2023, 3, 1, 9, 0), "p2")],
        "t_visit_id string, visit_vn string, visit_hn string, f_visit_status_id string, "
        "f_visit_type_id string, visit_dx string, visit_begin_visit_time timestamp_ntz, "
        "t_patient_id string")


def load_twice(spark, name, tables):
    recipe = RECIPES[name]
    target = ParquetTarget(spark, work_path(spark, name), recipe.target.schema)
    first = run_recipe(recipe, tables, target, "2024-01-01", "2024-12-31")
    rows = [r.asDict() for r in first.appended.collect()]
    second = run_recipe(recipe, tables, target, "2024-01-01", "2024-12-31")
    assert second.inserted == 0
    return rows


def test_opdscreen(spark, visits):
    vitals = spark.createDataFrame(
        [("v1", "120/80", "60.5", "72", "36.6", "note", "18", "170", "20.9", "30"),
         ("v2", "110/70", "50", "70", "36.5", None, "16", "160", "19.5", "28")],
        "t_visit_id string, visit_vital_sign_blood_presure string, visit_vital_sign_weight string, "
        "visit_vital_sign_heart_rate string, visit_vital_sign_temperature string, "
        "visit_vital_sign_note string, visit_vital_sign_respiratory_rate string, "
        "visit_vital_sign_height string, visit_vital_sign_bmi string, "
        "visit_vital_sign_waistline_inch string")
    symptoms = spark.createDataFrame([("s1", "v1", "cough", "two days")],
                                     "t_visit_primary_symptom_id string, t_visit_id string, "
                                     "visit_primary_symptom_main_symptom string, "
                                     "visit_primary_symptom_current_illness string")
    exams = spark.createDataFrame([("v1", "HEENT", "normal"), ("v1", "Lung", "clear"),
                                   ("v1", "HEENT", "no pallor")],
                                  "t_visit_id string, visit_physical_exam_body string, "
                                  "visit_physical_exam_detail string")
    tables = FrameTables({"t_visit": visits, "t_visit_vital_sign": vitals,
                          "t_visit_primary_symptom": symptoms, "t_visit_physical_exam": exams})
    rows = load_twice(spark, "opdscreen", tables)
    assert len(rows) == 1
    r = rows[0]
    assert (r["vn"], r["bps"], r["bpd"], r["bw"], r["cc"], r["hpi"]) == \
        ("240000000100", 120.0, 80.0, 60.5, "cough", "two days")
    assert r["pe"] == "HEENT : no pallor, normal\rLung : clear"
    assert r["hos_guid"].startswith("{") and len(r["hos_guid"]) == 38


def test_drugusage(spark, visits):
    orders = spark.createDataFrame(
        [("o1", "v1", "1", T(2024, 3, 1, 10)), ("o2", "v1", "3", T(2024, 3, 1, 10)),
         ("o3", "v1", "1", T(2024, 3, 2, 10)), ("o4", "v1", "1", T(2024, 3, 2, 11))],
        "t_order_id string, t_visit_id string, f_order_status_id string, order_date_time timestamp_ntz")
    drugs = spark.createDataFrame(
        [("o1", "1", Decimal("1.50"), "I1", "U1", "F1", "with food"),
         ("o2", "1", Decimal("2.00"), "I1", "U1", "F1", None),
         ("o3", "1", Decimal("1.50"), "I1", "U1", "F1", "again"),
         ("o4", "1", None, "I9", None, None, None)],
        "t_order_id string, order_drug_active string, order_drug_dose decimal(10,2), "
        "b_item_drug_instruction_id string, b_item_drug_uom_id_use string, "
        "b_item_drug_frequency_id string, order_drug_caution string")
    instructions = spark.createDataFrame([("I1", "01", "take")], "b_item_drug_instruction_id string, "
                                         "item_drug_instruction_number string, "
                                         "item_drug_instruction_description string")
    units = spark.createDataFrame([("U1", "02", "tab")], "b_item_drug_uom_id string, "
                                  "item_drug_uom_number string, item_drug_uom_description string")
    freqs = spark.createDataFrame([("F1", "03", "daily")], "b_item_drug_frequency_id string, "
                                  "item_drug_frequency_number string, "
                                  "item_drug_frequency_description string")
    tables = FrameTables({"t_visit": visits, "t_order": orders, "t_order_drug": drugs,
                          "b_item_drug_instruction": instructions, "b_item_drug_uom": units,
                          "b_item_drug_frequency": freqs})
    rows = load_twice(spark, "drugusage", tables)
    assert [(r["drugusage"], r["code"], r["hos_guid"], r["name1"], r["shortlist"], r["common_name"])
            for r in rows] == [("0000001", "011.500203", "I11.50U1F1", "take 1.50 tab",
                                "take 1.50 tab daily", "with food")]


def test_rcpt_debt(spark, visits):
    invoices = spark.createDataFrame(
        [("i1", "v1", "p1", Decimal("100.00"), "1", "s1", T(2024, 3, 1, 10)),
         ("i2", "v1", "p1", Decimal("50.00"), "0", "s1", T(2024, 3, 2, 10)),
         ("i3", "v2", "p2", None, "1", "s2", T(2023, 3, 2, 10))],
        "t_billing_invoice_id string, t_visit_id string, t_payment_id string, "
        "billing_invoice_total decimal(12,2), billing_invoice_active string, user_record_id string, "
        "record_date_time timestamp_ntz")
    payments = spark.createDataFrame([("p1", "v1", "1", "PL")], "t_visit_payment_id string, "
                                     "t_visit_id string, visit_payment_active string, "
                                     "b_contract_plans_id string")
    approvals = spark.createDataFrame([("g1", "p1", "1", "A1"), ("g2", "p1", "1", "A2"),
                                       ("g3", "p1", "2", "X")],
                                      "t_visit_govoffical_plan_id string, t_visit_payment_id string, "
                                      "govoffical_type string, govoffical_number string")
    tables = FrameTables({"t_visit": visits, "t_billing_invoice": invoices,
                          "t_visit_payment": payments, "t_visit_govoffical_plan": approvals})
    rows = sorted(load_twice(spark, "rcpt_debt", tables), key=lambda r: r["debt_id"])
    assert [(r["debt_id"], r["hos_guid"], r["finance_number"], r["amount"], r["status"],
             r["sss_approval_code"], r["pt_type"]) for r in rows] == [
        (1, "i1", "0000001", Decimal("100.0000"), "OK", "A2", "OPD"),
        (2, "i2", "0000002", Decimal("0.0000"), "ABORT", "A2", "OPD")]


def test_target_charset_drops_unstorable_characters(spark):
    # Made-up diagnosis rows with characters a Windows-874 target cannot hold.
    visits = spark.createDataFrame(
        [("v1", "100", "Hé中1", "1", "0", T(2024, 3, 1, 9, 0))],
        "t_visit_id string, visit_vn string, visit_hn string, f_visit_status_id string, "
        "f_visit_type_id string, visit_begin_visit_time timestamp_ntz")
    diags = spark.createDataFrame([("d1", "v1", "J06.9", "1", "s1", "1")],
                                  "t_diag_icd10_id string, diag_icd10_vn string, diag_icd10_number string, "
                                  "f_diag_icd10_type_id string, diag_icd10_staff_doctor string, "
                                  "diag_icd10_active string")
    recipe = RECIPES["ovstdiag"]
    target = ParquetTarget(spark, work_path(spark, "ovstdiag_tis"), recipe.target.schema)
    result = run_recipe(recipe, FrameTables({"t_visit": visits, "t_diag_icd10": diags}), target,
                        "2024-01-01", "2024-12-31", charset="windows-874")
    assert [r["hn"] for r in result.appended.collect()] == ["H1"]
