"""Roll-ups of child rows to headers and per-column reports.  All are
``groupBy`` aggregations with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time
from carryover.functions.recode import ORDER_TYPE, recode, yes_no
from carryover.operators.aggregates import (nested_list_agg, ordered_list_agg, rollup_lines,
                                            truncation_report)
from carryover.operators.ranges import status_filter
from carryover.reports._common import tables

PERSON_LIMITS = {"person_firstname": 100, "person_lastname": 100, "person_pid": 13}


def inpatient_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-cancelled orders of inpatient visits."""
    t = tables(spark, source_dir)
    orders = status_filter(t.table("t_order"), "f_order_status_id", "3")
    inpatient = t.table("t_visit", ["t_visit_id", "f_visit_type_id"]).filter(
        F.col("f_visit_type_id") == "1").select("t_visit_id")
    return orders.join(inpatient, "t_visit_id", "left_semi")


def rollup_ipd_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient order lines to headers per visit, order type, date and time:
    smallest staff, line count, exact amount and the sorted id list."""
    lines = inpatient_order_lines(spark, source_dir)
    keyed = lines.select("*", recode("f_item_group_id", ORDER_TYPE).alias("order_type"),
                         F.to_date("order_date_time").alias("rxdate"),
                         clock_time("order_date_time").alias("rxtime"))
    out = rollup_lines(keyed, ["t_visit_id", "order_type", "rxdate", "rxtime"],
                       "order_staff_order", "order_qty", "order_price", "t_order_id")
    return out.select("t_visit_id", "order_type", "rxdate", "rxtime", "entry_staff",
                      "item_count", "amount", "oldcode")


ROLLUP_IPD_ORDERS_SQL = r"""
SELECT o.t_visit_id,
       CASE WHEN o.f_item_group_id IN ('1','4') THEN 'IRx'
            WHEN o.f_item_group_id IN ('2','3','5','6','7') THEN 'ATO' END AS order_type,
       CAST(o.order_date_time AS DATE) AS rxdate, strftime(o.order_date_time, '%H:%M:%S') AS rxtime,
       min(o.order_staff_order) AS entry_staff, count(*) AS item_count,
       CAST(sum(coalesce(CAST(o.order_price AS DECIMAL(38,4)) * o.order_qty, 0)) AS DECIMAL(38,4)) AS amount,
       string_agg(o.t_order_id, ',' ORDER BY o.t_order_id) AS oldcode
FROM t_order o WHERE o.f_order_status_id <> '3'
  AND o.t_visit_id IN (SELECT t_visit_id FROM t_visit WHERE f_visit_type_id = '1')
GROUP BY 1, 2, 3, 4
"""


def lab_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-cancelled lab orders (item group 2)."""
    orders = tables(spark, source_dir).table("t_order")
    return status_filter(orders.filter(F.col("f_item_group_id") == "2"), "f_order_status_id", "3")


def result_summary(results: DataFrame) -> DataFrame:
    """Per (order, visit): latest result time, smallest recording staff and
    whether any result holds a value (an empty string counts)."""
    return results.groupBy("t_order_id", "t_visit_id").agg(
        F.max("record_date_time").alias("result_time"),
        F.min("user_record_id").alias("result_staff"),
        F.max(F.col("result_lab_value").isNotNull()).alias("__reported"),
        F.count(F.lit(1)).alias("result_rows"))


def lab_order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lab order: verify time, latest result time, smallest result staff
    and whether any result was reported."""
    results = tables(spark, source_dir).table(
        "t_result_lab", ["t_order_id", "t_visit_id", "record_date_time", "user_record_id",
                         "result_lab_value"])
    orders = lab_orders(spark, source_dir).select("t_order_id", "t_visit_id", "order_verify_date_time")
    out = orders.join(result_summary(results), ["t_order_id", "t_visit_id"], "left")
    return out.select("t_order_id", F.col("order_verify_date_time").alias("verify_time"),
                      "result_time", "result_staff",
                      yes_no(F.coalesce("__reported", F.lit(False))).alias("confirm_report"))


LAB_ORDER_FLAGS_SQL = r"""
SELECT o.t_order_id, o.order_verify_date_time AS verify_time, max(r.record_date_time) AS result_time,
       min(r.user_record_id) AS result_staff,
       CASE WHEN count(r.result_lab_value) > 0 THEN 'Y' ELSE 'N' END AS confirm_report
FROM t_order o LEFT JOIN t_result_lab r ON r.t_order_id = o.t_order_id AND r.t_visit_id = o.t_visit_id
WHERE o.f_item_group_id = '2' AND o.f_order_status_id <> '3'
GROUP BY o.t_order_id, o.order_verify_date_time
"""


def diagnosis_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit's diagnosis codes as one sorted text, usable as a key."""
    diags = tables(spark, source_dir).table("t_diag_icd10", ["diag_icd10_vn", "diag_icd10_number"])
    out = ordered_list_agg(diags, ["diag_icd10_vn"], "diag_icd10_number", "codes", ",", count="n")
    return out.select(F.col("diag_icd10_vn").alias("visit_id"), "codes", "n")


DIAGNOSIS_CODE_LISTS_SQL = r"""
SELECT diag_icd10_vn AS visit_id,
       string_agg(diag_icd10_number, ',' ORDER BY diag_icd10_number) AS codes, count(*) AS n
FROM t_diag_icd10 GROUP BY diag_icd10_vn
"""


def nested_list_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit, its lab findings: one ``test : value, value`` line per lab
    test (values sorted), lines sorted and joined by carriage returns."""
    results = tables(spark, source_dir).table(
        "t_result_lab", ["t_visit_id", "b_item_lab_result_id", "result_lab_value"])
    return nested_list_agg(results, "t_visit_id", "b_item_lab_result_id", "result_lab_value",
                           "findings")


NESTED_LIST_AGG_SQL = r"""
WITH l AS (SELECT t_visit_id, b_item_lab_result_id || ' : ' ||
                  coalesce(string_agg(result_lab_value, ', ' ORDER BY result_lab_value), '') AS line
           FROM t_result_lab WHERE b_item_lab_result_id IS NOT NULL
           GROUP BY t_visit_id, b_item_lab_result_id)
SELECT t_visit_id, string_agg(line, chr(13) ORDER BY line) AS findings FROM l GROUP BY t_visit_id
"""


def nested_list_exam_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit, its physical-exam findings: one ``section : finding, finding``
    line per body section (findings sorted), lines sorted and joined by line
    breaks.  Sections that differ in case or outer spaces are one section, named
    in capitals; blank sections and findings are left out."""
    exams = tables(spark, source_dir).table("t_visit_physical_exam", [
        "t_visit_id", "visit_physical_exam_body", "visit_physical_exam_detail"])
    named = exams.select("t_visit_id", F.upper(F.trim("visit_physical_exam_body")).alias("section"),
                         F.trim("visit_physical_exam_detail").alias("finding")).filter("section <> '' and finding <> ''")
    return nested_list_agg(named.filter("t_visit_id is not null"), "t_visit_id", "section", "finding", "findings",
                           line_sep="\n")


NESTED_LIST_EXAM_SQL = r"""
WITH e AS (SELECT t_visit_id, upper(trim(visit_physical_exam_body, ' ')) AS section,
                  trim(visit_physical_exam_detail, ' ') AS finding FROM t_visit_physical_exam),
l AS (SELECT t_visit_id, section || ' : ' || string_agg(finding, ', ' ORDER BY finding) AS line
      FROM e WHERE section <> '' AND finding <> '' AND t_visit_id IS NOT NULL GROUP BY t_visit_id, section)
SELECT t_visit_id, string_agg(line, chr(10) ORDER BY line) AS findings FROM l GROUP BY t_visit_id
"""


def truncation_report_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per limited person text column: its limit and the values longer."""
    person = tables(spark, source_dir).table("t_person", list(PERSON_LIMITS))
    return truncation_report(person, PERSON_LIMITS)


TRUNCATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {n} AS max_length, count(*) FILTER (WHERE length({c}) > {n}) AS rows_cut "
    "FROM t_person" for c, n in PERSON_LIMITS.items())
