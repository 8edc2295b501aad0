"""Attaching related rows to visits, patients and orders: role joins, top-1
children, as-of backfill and scalar picks.  Children are reduced to one row
per parent before the join, so parents are never multiplied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.joins import asof_latest_before_day, role_self_join, scalar_pick, top1_join
from carryover.plans.recipes.common import with_service_points
from carryover.reports._common import tables

LINK_LENGTH = 18


def patient_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient with their own, father's and mother's names and citizen
    ids, by joining the person table in three roles."""
    t = tables(spark, source_dir)
    person = t.table("t_person", ["t_person_id", "person_firstname", "person_lastname", "person_pid",
                                  "father_person_id", "mother_person_id"])
    patients = t.table("t_patient", ["t_patient_id", "t_person_id", "patient_hn"])
    out = role_self_join(patients, person, "t_person_id", {
        "self": ("t_person_id", {"person_firstname": "fname", "person_lastname": "lname",
                                 "person_pid": "cid", "father_person_id": "__father",
                                 "mother_person_id": "__mother"}),
    })
    out = role_self_join(out, person, "t_person_id", {
        "father": ("__father", {"person_firstname": "fathername", "person_lastname": "fatherlname",
                                "person_pid": "father_cid"}),
        "mother": ("__mother", {"person_lastname": "motherlname", "person_pid": "mother_cid"}),
    })
    return out.select("t_patient_id", F.col("patient_hn").alias("hn"), "fname", "lname", "cid",
                      "fathername", "fatherlname", "father_cid", "motherlname", "mother_cid")


PATIENT_PARENTS_SQL = r"""
SELECT pa.t_patient_id, pa.patient_hn AS hn, p.person_firstname AS fname, p.person_lastname AS lname,
       p.person_pid AS cid, f.person_firstname AS fathername, f.person_lastname AS fatherlname,
       f.person_pid AS father_cid, m.person_lastname AS motherlname, m.person_pid AS mother_cid
FROM t_patient pa LEFT JOIN t_person p ON p.t_person_id = pa.t_person_id
LEFT JOIN t_person f ON f.t_person_id = p.father_person_id
LEFT JOIN t_person m ON m.t_person_id = p.mother_person_id
"""


def latest_active_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit with its active payment plan of the largest payment id."""
    t = tables(spark, source_dir)
    visits = t.table("t_visit", ["t_visit_id"])
    pays = t.table("t_visit_payment")
    return top1_join(visits, pays, "t_visit_id", "t_visit_id",
                     [F.col("t_visit_payment_id").desc_nulls_first()],
                     {"t_visit_payment_id": "t_visit_payment_id",
                      "visit_payment_main_hospital": "hospmain",
                      "visit_payment_sub_hospital": "hospsub",
                      "b_contract_plans_id": "pttype",
                      "visit_payment_card_number": "pttypeno"},
                     where=F.col("visit_payment_active") == "1", null_links=False)


LATEST_ACTIVE_PAYMENT_SQL = r"""
SELECT v.t_visit_id, p.t_visit_payment_id, p.visit_payment_main_hospital AS hospmain,
       p.visit_payment_sub_hospital AS hospsub, p.b_contract_plans_id AS pttype,
       p.visit_payment_card_number AS pttypeno
FROM t_visit v LEFT JOIN LATERAL (
  SELECT * FROM t_visit_payment p WHERE p.t_visit_id = v.t_visit_id AND p.visit_payment_active = '1'
  ORDER BY p.t_visit_payment_id DESC LIMIT 1) p ON true
"""


def latest_primary_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit with the doctor of its primary diagnosis of largest id."""
    t = tables(spark, source_dir)
    visits = t.table("t_visit", ["t_visit_id"])
    diags = t.table("t_diag_icd10", ["t_diag_icd10_id", "diag_icd10_vn", "f_diag_icd10_type_id",
                                     "diag_icd10_staff_doctor"])
    return top1_join(visits, diags, "t_visit_id", "diag_icd10_vn",
                     [F.col("t_diag_icd10_id").desc_nulls_first()],
                     {"t_diag_icd10_id": "t_diag_icd10_id", "diag_icd10_staff_doctor": "doctor"},
                     where=F.col("f_diag_icd10_type_id") == "1", null_links=False)


LATEST_PRIMARY_DOCTOR_SQL = r"""
SELECT v.t_visit_id, d.t_diag_icd10_id, d.diag_icd10_staff_doctor AS doctor
FROM t_visit v LEFT JOIN LATERAL (
  SELECT * FROM t_diag_icd10 d WHERE d.diag_icd10_vn = v.t_visit_id AND d.f_diag_icd10_type_id = '1'
  ORDER BY d.t_diag_icd10_id DESC LIMIT 1) d ON true
"""


def first_last_service_point(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return with_service_points(t.table("t_visit", ["t_visit_id"]), t.table("t_visit_service"))


FIRST_LAST_SERVICE_POINT_SQL = r"""
SELECT v.t_visit_id, f.b_service_point_id AS first_point, l.b_service_point_id AS last_point
FROM t_visit v
LEFT JOIN LATERAL (SELECT b_service_point_id FROM t_visit_service s WHERE s.t_visit_id = v.t_visit_id
  ORDER BY assign_date_time ASC NULLS LAST, b_service_point_id ASC NULLS LAST LIMIT 1) f ON true
LEFT JOIN LATERAL (SELECT b_service_point_id FROM t_visit_service s WHERE s.t_visit_id = v.t_visit_id
  ORDER BY assign_date_time DESC NULLS FIRST, b_service_point_id ASC NULLS LAST LIMIT 1) l ON true
"""


def asof_visit_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each appointment's visit: a well-formed link (18+ characters) as
    stored, else the patient's latest visit strictly before midnight of the
    record day."""
    t = tables(spark, source_dir)
    appts = t.table("t_patient_appointment", ["t_patient_appointment_id", "t_patient_id",
                                              "visit_id_make_appointment", "record_date_time"])
    visits = t.table("t_visit", ["t_visit_id", "t_patient_id", "visit_begin_visit_time"])
    link = F.col("visit_id_make_appointment")
    valid = link.isNotNull() & (F.length(link) >= LINK_LENGTH)
    probes = appts.filter(~valid | link.isNull())
    filled = asof_latest_before_day(probes, visits, "t_patient_id", F.to_date("record_date_time"),
                                    "visit_begin_visit_time", "t_visit_id", "visit_id")
    kept = appts.filter(valid).select("t_patient_appointment_id",
                                      F.col("visit_id_make_appointment").alias("visit_id"))
    return kept.unionByName(filled.select("t_patient_appointment_id", "visit_id"))


ASOF_VISIT_BACKFILL_SQL = r"""
SELECT a.t_patient_appointment_id,
  CASE WHEN a.visit_id_make_appointment IS NOT NULL AND length(a.visit_id_make_appointment) >= 18
       THEN a.visit_id_make_appointment
       ELSE (SELECT v.t_visit_id FROM t_visit v WHERE v.t_patient_id = a.t_patient_id
               AND v.visit_begin_visit_time < CAST(CAST(a.record_date_time AS DATE) AS TIMESTAMP)
             ORDER BY v.visit_begin_visit_time DESC, v.t_visit_id DESC LIMIT 1) END AS visit_id
FROM t_patient_appointment a
"""


def scalar_pick_lab_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lab order with one of its result values (NULL if none) and
    whether it has any result."""
    t = tables(spark, source_dir)
    orders = t.table("t_order", ["t_order_id", "f_item_group_id"]).filter(
        F.col("f_item_group_id") == "2")
    results = t.table("t_result_lab", ["t_order_id", "result_lab_value"])
    return scalar_pick(orders, results, "t_order_id", "t_order_id", "result_lab_value",
                       out="value", flag="has_result").select("t_order_id", "value", "has_result")


SCALAR_PICK_LAB_VALUE_SQL = r"""
SELECT o.t_order_id, (SELECT min(r.result_lab_value) FROM t_result_lab r WHERE r.t_order_id = o.t_order_id) AS value,
       EXISTS (SELECT 1 FROM t_result_lab r WHERE r.t_order_id = o.t_order_id) AS has_result
FROM t_order o WHERE o.f_item_group_id = '2'
"""
