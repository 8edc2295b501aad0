"""Code translations through the target's ``doctor`` table and order-header
lists, and the reports of inputs that found no match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.aggregates import sorted_list_text
from carryover.operators.crosswalk import lookup, lookup_chain, lookup_list, unmatched_report
from carryover.operators.ranges import status_filter
from carryover.reports._common import tables


def lookup_doctor_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's staff id as a doctor code (smallest code per id); rows
    never multiply; ``matched`` tells whether any doctor row matched."""
    t = tables(spark, source_dir)
    orders = t.table("t_order", ["t_order_id", "order_staff_order"])
    out = lookup(orders, "order_staff_order", t.table("doctor"), "oldcode", "code", "doctor",
                 miss_flag="__miss")
    present = F.col("order_staff_order").isNotNull() & (F.col("order_staff_order") != "")
    return out.select("t_order_id", "doctor",
                      (present & F.col("__miss").isNull()).alias("matched"))


LOOKUP_DOCTOR_CODE_SQL = r"""
SELECT o.t_order_id, (SELECT min(code) FROM doctor d WHERE d.oldcode = o.order_staff_order) AS doctor,
       EXISTS (SELECT 1 FROM doctor d WHERE d.oldcode = o.order_staff_order AND o.order_staff_order <> '') AS matched
FROM t_order o
"""


def lookup_keep_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit's own-doctor staff id as a doctor code; an unmatched
    non-empty id is kept as it is."""
    t = tables(spark, source_dir)
    visits = t.table("t_visit", ["t_visit_id", "visit_patient_self_doctor"])
    return lookup(visits, "visit_patient_self_doctor", t.table("doctor"), "oldcode", "code",
                  "value", mode="keep").select("t_visit_id", "value")


LOOKUP_KEEP_STAFF_SQL = r"""
SELECT v.t_visit_id,
       CASE WHEN EXISTS (SELECT 1 FROM doctor d WHERE d.oldcode = v.visit_patient_self_doctor AND v.visit_patient_self_doctor <> '')
            THEN (SELECT min(code) FROM doctor d WHERE d.oldcode = v.visit_patient_self_doctor)
            ELSE nullif(v.visit_patient_self_doctor, '') END AS value
FROM t_visit v
"""


def lookup_default_doctor(spark: SparkSession, source_dir: str, default: str = "999") -> DataFrame:
    """Each appointment's doctor as a code; NULL, empty or unmatched inputs
    take ``default`` (a match never does)."""
    t = tables(spark, source_dir)
    appts = t.table("t_patient_appointment", ["t_patient_appointment_id", "patient_appointment_doctor"])
    return lookup(appts, "patient_appointment_doctor", t.table("doctor"), "oldcode", "code",
                  "value", mode="default", default=default).select("t_patient_appointment_id", "value")


LOOKUP_DEFAULT_DOCTOR_SQL = r"""
SELECT a.t_patient_appointment_id,
       CASE WHEN EXISTS (SELECT 1 FROM doctor d WHERE d.oldcode = a.patient_appointment_doctor AND a.patient_appointment_doctor <> '')
            THEN (SELECT min(code) FROM doctor d WHERE d.oldcode = a.patient_appointment_doctor)
            ELSE '999' END AS value
FROM t_patient_appointment a
"""


def lookup_chain_doctor_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two hops: staff id -> doctor code -> doctor name.  ``unmatched`` marks
    non-empty ids that did not reach a name."""
    t = tables(spark, source_dir)
    doctor = t.table("doctor")
    diags = t.table("t_diag_icd10", ["t_diag_icd10_id", "diag_icd10_staff_doctor"])
    out = lookup_chain(diags, "diag_icd10_staff_doctor",
                       [(doctor, "oldcode", "code"), (doctor, "code", "name")], "name",
                       miss_flag="__miss")
    return out.select("t_diag_icd10_id", "name", F.col("__miss").isNotNull().alias("unmatched"))


LOOKUP_CHAIN_DOCTOR_NAME_SQL = r"""
WITH h AS (SELECT t_diag_icd10_id, diag_icd10_staff_doctor AS s,
                  (SELECT min(code) FROM doctor d WHERE d.oldcode = x.diag_icd10_staff_doctor
                     AND x.diag_icd10_staff_doctor <> '') AS code FROM t_diag_icd10 x),
n AS (SELECT *, (SELECT min(name) FROM doctor d WHERE d.code = h.code AND h.code <> '') AS name FROM h)
SELECT t_diag_icd10_id, name, (s IS NOT NULL AND s <> '' AND name IS NULL) AS unmatched FROM n
"""


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient order headers: non-cancelled orders of inpatient visits per
    visit and order day, holding their sorted order ids as a list text."""
    t = tables(spark, source_dir)
    orders = status_filter(t.table("t_order", ["t_order_id", "t_visit_id", "order_date_time",
                                               "f_order_status_id"]), "f_order_status_id", "3")
    inpatient = t.table("t_visit", ["t_visit_id", "f_visit_type_id"]).filter(
        F.col("f_visit_type_id") == "1")
    lines = orders.join(inpatient.select("t_visit_id"), "t_visit_id", "left_semi")
    return lines.groupBy("t_visit_id", F.to_date("order_date_time").alias("rxdate")).agg(
        F.concat(sorted_list_text("t_order_id", ", "), F.lit(",,")).alias("oldcode"),
        F.min("t_order_id").alias("order_no"))


def lookup_list_order_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's header number, found by splitting the headers' id lists
    into one row per id (an equi-join, not a ``LIKE`` scan)."""
    t = tables(spark, source_dir)
    orders = t.table("t_order", ["t_order_id"])
    out = lookup_list(orders, "t_order_id", order_headers(spark, source_dir), "oldcode",
                      "order_no", "order_no", sep=",")
    return out.select("t_order_id", "order_no")


LOOKUP_LIST_ORDER_GROUPS_SQL = r"""
WITH l AS (SELECT o.t_order_id, o.t_visit_id, CAST(o.order_date_time AS DATE) AS d FROM t_order o
           JOIN t_visit v ON v.t_visit_id = o.t_visit_id
           WHERE o.f_order_status_id <> '3' AND v.f_visit_type_id = '1'),
h AS (SELECT min(t_order_id) AS order_no, string_agg(t_order_id, ', ' ORDER BY t_order_id) || ',,' AS oldcode
      FROM l GROUP BY t_visit_id, d),
tok AS (SELECT trim(unnest(string_split(oldcode, ','))) AS tok, order_no FROM h),
m AS (SELECT tok, min(order_no) AS order_no FROM tok WHERE tok <> '' GROUP BY tok)
SELECT o.t_order_id, m.order_no FROM t_order o LEFT JOIN m ON m.tok = o.t_order_id
"""

UNMATCHED_INPUTS = {
    "visit_staff": ("t_visit", "user_record_id"),
    "diag_doctor": ("t_diag_icd10", "diag_icd10_staff_doctor"),
    "order_staff": ("t_order", "order_staff_order"),
}


def unmatched_report_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lookup to ``doctor``, the distinct non-empty inputs without a match."""
    t = tables(spark, source_dir)
    inputs = {name: (t.table(tbl, [col]), col) for name, (tbl, col) in UNMATCHED_INPUTS.items()}
    return unmatched_report(inputs, t.table("doctor"), "oldcode")


UNMATCHED_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup, count(DISTINCT {col}) AS unmatched FROM {tbl} "
    f"WHERE {col} IS NOT NULL AND {col} <> '' "
    f"AND {col} NOT IN (SELECT oldcode FROM doctor WHERE oldcode IS NOT NULL)"
    for name, (tbl, col) in UNMATCHED_INPUTS.items())

STAFF_COLUMNS = {
    "t_visit.user_record_id": ("t_visit", "user_record_id"),
    "t_order.order_staff_order": ("t_order", "order_staff_order"),
    "t_diag_icd10.diag_icd10_staff_doctor": ("t_diag_icd10", "diag_icd10_staff_doctor"),
    "t_result_lab.user_record_id": ("t_result_lab", "user_record_id"),
}


def approx_unmatched_staff(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source staff column, an estimate (HyperLogLog++, relative error
    ``rsd``) of the distinct ids without a doctor row."""
    t = tables(spark, source_dir)
    inputs = {name: (t.table(tbl, [col]), col) for name, (tbl, col) in STAFF_COLUMNS.items()}
    out = unmatched_report(inputs, t.table("doctor"), "oldcode", approximate=True, rsd=rsd)
    return out.select(F.col("lookup").alias("source_column"), F.col("unmatched").alias("est_unmatched"))


APPROX_UNMATCHED_STAFF_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_column, CAST(count(DISTINCT {col}) AS DOUBLE) AS est_unmatched "
    f"FROM {tbl} WHERE {col} IS NOT NULL AND {col} <> '' "
    f"AND {col} NOT IN (SELECT oldcode FROM doctor WHERE oldcode IS NOT NULL)"
    for name, (tbl, col) in STAFF_COLUMNS.items())
