"""Values of the inpatient and visit mappings, worked out by hand.

All rows are made up for the tests: NULLs, ties, repeated children, and rows
that must not be loaded."""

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
DAY = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    visits = spark.createDataFrame(
        [("v1", "1670000012", "H1", "1", T(2024, 3, 1, 8), T(2024, 3, 1, 9, 30)),
         ("v2", "1670000034", None, "1", T(2024, 3, 2, 8), T(2024, 3, 2, 10)),
         ("v3", "0670000056", "H3", "0", T(2024, 3, 3, 8), None)],  # an outpatient
        "t_visit_id string, visit_vn string, visit_hn string, f_visit_type_id string, "
        "visit_begin_visit_time timestamp_ntz, visit_begin_admit_date_time timestamp_ntz")
    diags = spark.createDataFrame(
        [("d1", "v1", "J06.9", "1", "s1", "1"),
         ("d2", "v1", "j069 ", "2", "s9", "1"),  # staff without a doctor row
         ("d3", "v1", "A00", "2", "s1", "0"),  # inactive
         ("d4", "v2", None, None, None, "1"),
         ("d5", "v3", "B00", "1", "s1", "1"),
         ("d6", None, "C00", "1", "s1", "1"),
         ("d7", "v2", "E11.9", "1", "s2", None)],
        "t_diag_icd10_id string, diag_icd10_vn string, diag_icd10_number string, "
        "f_diag_icd10_type_id string, diag_icd10_staff_doctor string, diag_icd10_active string")
    payments = spark.createDataFrame(
        [("p1", "v1", "c1", "plan1", "1", "2", "CARD1", "2024-01-01", "2024-12-31 00:00:00", "10001", ""),
         ("p2", "v1", "c2", "plan2", "1", "0", None, "01/01/2567", "", None, None),
         ("p3", "v1", "c1", "plan1", "0", "0", "CARD3", None, None, None, None),  # inactive
         ("p4", "v2", None, None, "1", "x", None, "null", None, None, "10002"),
         ("p5", "v3", "c1", "plan1", "1", "0", None, None, None, None, None)],
        "t_visit_payment_id string, t_visit_id string, b_contract_id string, b_contract_plans_id string, "
        "visit_payment_active string, visit_payment_priority string, visit_payment_card_number string, "
        "visit_payment_card_issue_date string, visit_payment_card_expire_date string, "
        "visit_payment_main_hospital string, visit_payment_sub_hospital string")
    orders = spark.createDataFrame(
        [("o2", "v1", "1", "1", T(2024, 3, 1, 11), Decimal("2.00"), Decimal("10.50"), "s2"),
         ("o1", "v1", "4", "1", T(2024, 3, 1, 11), Decimal("1.00"), None, "s1"),  # same header as o2
         ("o3", "v1", "2", "1", T(2024, 3, 1, 11), Decimal("1.00"), Decimal("30.00"), None),
         ("o4", "v1", "1", "3", T(2024, 3, 1, 11), Decimal("1.00"), Decimal("99.00"), "s1"),  # cancelled
         ("o5", "v3", "1", "1", T(2024, 3, 3, 11), Decimal("1.00"), Decimal("99.00"), "s1")],
        "t_order_id string, t_visit_id string, f_item_group_id string, f_order_status_id string, "
        "order_date_time timestamp_ntz, order_qty decimal(10,2), order_price decimal(12,2), order_staff_order string")
    return FrameTables({
        "t_visit": visits, "t_diag_icd10": diags, "t_visit_payment": payments, "t_order": orders,
        "doctor": spark.createDataFrame([("0002", "b", "s1"), ("0001", "a", "s1"), ("0003", None, "s2")],
                                        "code string, name string, oldcode string"),
        "officer": spark.createDataFrame([("0001", "ann")], "officer_doctor_code string, officer_login_name string"),
        "pttype": spark.createDataFrame([("10", "plan1")], "pttype string, hos_guid string"),
        "b_contract": spark.createDataFrame([("c1", "state plan"), ("c1", "again")],
                                            "b_contract_id string, contract_description string")})


def loaded(spark, tables, name: str, columns: list[str]) -> list[tuple]:
    recipe = RECIPES[name]
    target = ParquetTarget(spark, work_path(spark, name), recipe.target.schema)
    rows = run_recipe(recipe, tables, target).appended.select(*columns).collect()
    assert run_recipe(recipe, tables, target).inserted == 0
    return sorted((tuple(r) for r in rows), key=str)


def test_inpatient_diagnoses(spark, tables):
    assert loaded(spark, tables, "iptdiag", [
        "ipt_diag_id", "an", "diagtype", "doctor", "icd10", "hos_guid", "staff", "hn"]) == [
        (1, "670000012", "1", "0001", "J069", "d1", "ann", "H1"),
        (2, "670000012", "2", None, "j069", "d2", None, "H1"),
        (3, "670000034", None, None, None, "d4", None, None)]


def test_inpatient_plans(spark, tables):
    assert loaded(spark, tables, "ipt_pttype", [
        "ipt_pttype_id", "an", "pttype", "pttypeno", "hospmain", "hospsub", "begin_date", "expire_date", "hos_guid",
        "pttype_note", "pttype_number"]) == [
        (1, "670000012", None, None, None, None, None, None, "p2", None, 1),
        (2, "670000012", "10", "CARD1", "10001", "", DAY(2024, 1, 1), DAY(2024, 12, 31), "p1", "again", 3),
        (3, "670000034", None, None, None, "10002", None, None, "p4", None, 1)]


def test_visit_plans_hold_inactive_ones_too(spark, tables):
    rows = loaded(spark, tables, "visit_pttype", ["hos_guid", "vn", "pttype", "pttypeno", "begin_date"])
    assert rows == [
        ("p1", "241670000012", "10", "CARD1", DAY(2024, 1, 1)), ("p2", "241670000012", None, None, None),
        ("p3", "241670000012", "10", "CARD3", None), ("p4", "241670000034", None, None, None),
        ("p5", "240670000056", "10", None, None)]


def test_order_headers(spark, tables):
    rows = loaded(spark, tables, "ipt_order_no", [
        "oldcode", "an", "rxdate", "rxtime", "order_type", "entry_staff", "doctor_code", "item_count", "amount", "hos_guid"])
    assert rows == [
        ("o1,o2", "670000012", DAY(2024, 3, 1), "11:00:00", "IRx", "ann", "0001", 2, Decimal("21.0000"), "v1"),
        ("o3", "670000012", DAY(2024, 3, 1), "11:00:00", "ATO", None, None, 1, Decimal("30.0000"), "v1")]
