"""Value cleaning and derivation over whole source tables: one output row
per input row, computed with native column expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, day_start, formatted_timestamp, shift_bucket
from carryover.functions.identifiers import admission_number, braced_guid, guid32, visit_number
from carryover.functions.numbers import (coerce_numeric, guarded_date, guarded_priority,
                                         line_amount, split_pair, void_amount, void_status)
from carryover.functions.recode import APPOINTMENT_STATUS, APPOINTMENT_STATUS_DEFAULT, recode
from carryover.functions.text import (clean_text, concat_key, default_if_empty, escape_free_text,
                                      first_non_empty, normalize_icd10)
from carryover.operators.diagnose import error_template
from carryover.reports._common import tables

VISIT_TIME = "visit_begin_visit_time"
CONTROL = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def concat_key_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan, main and sub hospital joined into one key text, NULL parts left out."""
    pays = tables(spark, source_dir).table("t_visit_payment")
    return pays.select("t_visit_payment_id", concat_key(
        "b_contract_plans_id", "visit_payment_main_hospital", "visit_payment_sub_hospital").alias("key"))


CONCAT_KEY_SQL = r"""
SELECT t_visit_payment_id, concat(b_contract_plans_id, visit_payment_main_hospital,
                                  visit_payment_sub_hospital) AS key FROM t_visit_payment
"""


def recode_appointment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    appts = tables(spark, source_dir).table("t_patient_appointment")
    return appts.select("t_patient_appointment_id", recode(
        "patient_appointment_status", APPOINTMENT_STATUS, APPOINTMENT_STATUS_DEFAULT).alias("oapp_status_id"))


RECODE_APPOINTMENT_STATUS_SQL = r"""
SELECT t_patient_appointment_id, CASE WHEN patient_appointment_status IN ('0','1','4') THEN '1'
  WHEN patient_appointment_status = '6' THEN '2' WHEN patient_appointment_status IN ('2','5') THEN '3'
  WHEN patient_appointment_status = '3' THEN '4' ELSE '1' END AS oapp_status_id
FROM t_patient_appointment
"""


def first_non_empty_number(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = tables(spark, source_dir).table("t_visit")
    return visits.select("t_visit_id", first_non_empty("visit_an", "visit_vn").alias("value"))


FIRST_NON_EMPTY_SQL = r"""
SELECT t_visit_id, coalesce(nullif(visit_an, ''), nullif(visit_vn, '')) AS value FROM t_visit
"""


def charge_line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line amounts (quantity x price) and receipt void amounts."""
    t = tables(spark, source_dir)
    orders = t.table("t_order").select(
        F.lit("order").alias("kind"), F.col("t_order_id").alias("id"),
        line_amount("order_qty", "order_price").alias("amount"),
        F.lit(None).cast("string").alias("status"))
    receipts = t.table("t_billing_receipt").select(
        F.lit("receipt").alias("kind"), F.col("t_billing_receipt_id").alias("id"),
        void_amount("billing_receipt_active", "billing_receipt_paid").alias("amount"),
        void_status("billing_receipt_active").alias("status"))
    return orders.unionByName(receipts)


CHARGE_LINE_AMOUNT_SQL = r"""
SELECT 'order' AS kind, t_order_id AS id, CAST(CAST(order_qty AS DECIMAL(38,4)) * order_price AS DECIMAL(38,4)) AS amount,
       CAST(NULL AS VARCHAR) AS status FROM t_order
UNION ALL
SELECT 'receipt', t_billing_receipt_id,
       CAST(CASE WHEN billing_receipt_active = '0' THEN 0 ELSE billing_receipt_paid END AS DECIMAL(38,4)),
       CASE WHEN billing_receipt_active = '0' THEN 'ABORT' ELSE 'OK' END FROM t_billing_receipt
"""


def split_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    appts = tables(spark, source_dir).table("t_patient_appointment")
    ts = "record_date_time"
    return appts.select("t_patient_appointment_id", F.to_date(ts).alias("rec_date"),
                        clock_time(ts).alias("rec_time"),
                        formatted_timestamp(ts).alias("update_datetime"),
                        day_start(ts).alias("day_start"))


SPLIT_DATETIME_SQL = r"""
SELECT t_patient_appointment_id, CAST(record_date_time AS DATE) AS rec_date,
       strftime(record_date_time, '%H:%M:%S') AS rec_time,
       strftime(record_date_time, '%Y-%m-%d %H:%M:%S') AS update_datetime,
       CAST(CAST(record_date_time AS DATE) AS TIMESTAMP) AS day_start
FROM t_patient_appointment
"""


def repeatable_guid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row keys that are the same on every run: hex MD5 of 'ovst:' + id."""
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id"])
    g = guid32("ovst", "t_visit_id")
    return visits.select("t_visit_id", g.alias("guid32"), braced_guid(g).alias("guid_braced"))


REPEATABLE_GUID_SQL = r"""
SELECT t_visit_id, upper(md5('ovst:' || t_visit_id)) AS guid32,
  '{' || substr(upper(md5('ovst:' || t_visit_id)), 1, 8) || '-' || substr(upper(md5('ovst:' || t_visit_id)), 9, 4)
  || '-' || substr(upper(md5('ovst:' || t_visit_id)), 13, 4) || '-' || substr(upper(md5('ovst:' || t_visit_id)), 17, 4)
  || '-' || substr(upper(md5('ovst:' || t_visit_id)), 21, 12) || '}' AS guid_braced
FROM t_visit
"""


def default_clinic(spark: SparkSession, source_dir: str, default: str = "999") -> DataFrame:
    appts = tables(spark, source_dir).table("t_patient_appointment")
    return appts.select("t_patient_appointment_id",
                        default_if_empty("patient_appointment_clinic", default).alias("clinic"))


DEFAULT_IF_EMPTY_SQL = r"""
SELECT t_patient_appointment_id,
  CASE WHEN patient_appointment_clinic IS NULL OR regexp_full_match(patient_appointment_clinic,
    '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN '999'
       ELSE patient_appointment_clinic END AS clinic
FROM t_patient_appointment
"""


def error_templates_ovst(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate-key refusal messages for target visits, reduced to templates
    and counted."""
    ovst = tables(spark, source_dir).table("ovst", ["vn", "oqueue", "hn"])
    msg = F.concat(F.lit("Key (vn)=("), F.col("vn"), F.lit(') already exists in "ovst" row '),
                   F.col("oqueue").cast("string"), F.lit(", hn '"), F.col("hn"), F.lit("'"))
    return ovst.groupBy(error_template(msg).alias("template")).agg(F.count(F.lit(1)).alias("rows"))


ERROR_TEMPLATES_SQL = r"""
WITH m AS (SELECT 'Key (vn)=(' || vn || ') already exists in "ovst" row ' || CAST(oqueue AS VARCHAR)
                  || ', hn ''' || hn || '''' AS msg FROM ovst),
t AS (SELECT substr(regexp_replace(regexp_replace(regexp_replace(regexp_replace(msg,
        '\([^)]*\)=\([^)]*\)', '(…)=(…)', 'g'), '''[^'']*''', '''…''', 'g'), '"[^"]*"', '"…"', 'g'),
        '[0-9]+', 'N', 'g'), 1, 200) AS template FROM m)
SELECT template, count(*) AS rows FROM t GROUP BY template
"""


def split_blood_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blood pressures such as ``120/80`` as systolic and diastolic numbers, per
    vital-sign record.  A part that is absent or not a number is NULL; what
    follows a second slash is left out."""
    signs = tables(spark, source_dir).table("t_visit_vital_sign", [
        "t_visit_vital_sign_id", "t_visit_id", "visit_vital_sign_blood_presure"])
    pressure = F.col("visit_vital_sign_blood_presure")
    return signs.select("t_visit_vital_sign_id", "t_visit_id", pressure.alias("blood_pressure"),
                        coerce_numeric(split_pair(pressure, "/", 1)).alias("systolic"),
                        coerce_numeric(split_pair(pressure, "/", 2)).alias("diastolic"))


SPLIT_BLOOD_PRESSURE_SQL = r"""
WITH p AS (SELECT t_visit_vital_sign_id, t_visit_id, visit_vital_sign_blood_presure AS t,
                  trim(split_part(visit_vital_sign_blood_presure, '/', 1)) AS a,
                  trim(split_part(visit_vital_sign_blood_presure, '/', 2)) AS b FROM t_visit_vital_sign)
SELECT t_visit_vital_sign_id, t_visit_id, t AS blood_pressure,
       CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(a AS DOUBLE) END AS systolic,
       CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(b AS DOUBLE) END AS diastolic
FROM p
"""


def split_reference_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab reference ranges such as ``70-110`` split into low and high numbers
    (the pair split used for blood pressure ``120/80``)."""
    results = tables(spark, source_dir).table(
        "t_result_lab", ["t_order_id", "b_item_lab_result_id", "default_values"])
    return results.select("t_order_id", "b_item_lab_result_id", "default_values",
                          coerce_numeric(split_pair("default_values", "-", 1)).alias("low"),
                          coerce_numeric(split_pair("default_values", "-", 2)).alias("high"))


def clean_person_names(spark: SparkSession, source_dir: str, length: int = 100) -> DataFrame:
    """Names cleaned for a Windows-874 target: control characters removed,
    characters outside the code page dropped, cut to ``length``."""
    person = tables(spark, source_dir).table("t_person", ["t_person_id", "person_firstname",
                                                          "person_lastname"])
    return person.select("t_person_id",
                         clean_text("person_firstname", length, "windows-874").alias("fname"),
                         clean_text("person_lastname", length, "windows-874").alias("lname"))


CLEAN_PERSON_NAMES_SQL = r"""
SELECT t_person_id,
  substr(regexp_replace(regexp_replace(person_firstname, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
    '[^\x{00}-\x{7F}\x{A0}\x{E01}-\x{E3A}\x{E3F}-\x{E5B}\x{2013}\x{2014}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2026}\x{20AC}]', '', 'g'), 1, 100) AS fname,
  substr(regexp_replace(regexp_replace(person_lastname, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
    '[^\x{00}-\x{7F}\x{A0}\x{E01}-\x{E3A}\x{E3F}-\x{E5B}\x{2013}\x{2014}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2026}\x{20AC}]', '', 'g'), 1, 100) AS lname
FROM t_person
"""


def coerce_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    results = tables(spark, source_dir).table(
        "t_result_lab", ["t_order_id", "b_item_lab_result_id", "result_lab_value"])
    return results.select("t_order_id", "b_item_lab_result_id", "result_lab_value",
                          coerce_numeric("result_lab_value").alias("value"))


COERCE_LAB_VALUES_SQL = r"""
SELECT t_order_id, b_item_lab_result_id, result_lab_value,
  CASE WHEN regexp_full_match(trim(result_lab_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(result_lab_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS value
FROM t_result_lab
"""


def visit_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = tables(spark, source_dir).table("t_visit")
    return visits.select("t_visit_id", visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
                         admission_number("f_visit_type_id", "visit_vn").alias("an"))


VISIT_IDENTIFIERS_SQL = r"""
SELECT t_visit_id, strftime(visit_begin_visit_time, '%y') || lpad(visit_vn, 10, '0') AS vn,
       CASE WHEN f_visit_type_id = '1' THEN substr(visit_vn, 2, 2) || lpad(substr(visit_vn, 4), 7, '0') END AS an
FROM t_visit
"""


def shift_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", VISIT_TIME])
    return visits.select("t_visit_id", shift_bucket(VISIT_TIME).alias("visit_type"))


SHIFT_BUCKET_SQL = r"""
SELECT t_visit_id, CASE WHEN strftime(visit_begin_visit_time, '%H:%M:%S') BETWEEN '08:00:00' AND '16:00:00'
                        THEN '1' ELSE '2' END AS visit_type FROM t_visit
"""


def guarded_payment_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    pays = tables(spark, source_dir).table("t_visit_payment")
    return pays.select("t_visit_payment_id",
                       guarded_priority("visit_payment_priority").alias("pttype_number"),
                       guarded_date("visit_payment_card_issue_date").alias("begin_date"),
                       guarded_date("visit_payment_card_expire_date").alias("expire_date"))


GUARDED_PAYMENT_FIELDS_SQL = r"""
SELECT t_visit_payment_id,
  CAST(CASE WHEN regexp_full_match(trim(visit_payment_priority), '[0-9]+')
       THEN TRY_CAST(trim(visit_payment_priority) AS INTEGER) + 1 ELSE 1 END AS INTEGER) AS pttype_number,
  CASE WHEN regexp_matches(trim(visit_payment_card_issue_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(substr(trim(visit_payment_card_issue_date), 1, 10) AS DATE) END AS begin_date,
  CASE WHEN regexp_matches(trim(visit_payment_card_expire_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(substr(trim(visit_payment_card_expire_date), 1, 10) AS DATE) END AS expire_date
FROM t_visit_payment
"""


def normalize_icd10_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    diags = tables(spark, source_dir).table("t_diag_icd10", ["t_diag_icd10_id", "diag_icd10_number"])
    return diags.select("t_diag_icd10_id", normalize_icd10("diag_icd10_number").alias("icd10"))


NORMALIZE_ICD10_SQL = r"""
SELECT t_diag_icd10_id, replace(trim(diag_icd10_number), '.', '') AS icd10 FROM t_diag_icd10
"""


def escape_visit_text(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", "visit_dx"])
    return visits.select("t_visit_id", escape_free_text("visit_dx").alias("text"))


ESCAPE_FREE_TEXT_SQL = r"""
SELECT t_visit_id, replace(replace(replace(replace(replace(visit_dx, '''', ' '), '"', ' '), '&', ' and '),
       '<', 'น้อยกว่า'), '>', 'มากกว่า') AS text FROM t_visit
"""
