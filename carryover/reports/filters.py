"""Range and row filters over source tables.  Every filter compares the bare
column with typed literals, so it reaches the Parquet scan as a pushed
filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import normalize_era
from carryover.operators.ranges import (PRESETS, date_range, dual_calendar_range,
                                        numeric_id_range, preset_bounds, range_condition, require_fields,
                                        status_filter)
from carryover.reports._common import tables

VISIT_TIME = "visit_begin_visit_time"


def date_range_visits(spark: SparkSession, source_dir: str, lo: str | None = "2024-01-31",
                      hi: str | None = "2024-02-29") -> DataFrame:
    """Visits whose visit time is in the whole-day range (no bound, no filter)."""
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", VISIT_TIME])
    return date_range(visits, VISIT_TIME, lo, hi)


DATE_RANGE_VISITS_SQL = r"""
SELECT t_visit_id, visit_begin_visit_time FROM t_visit
WHERE visit_begin_visit_time >= TIMESTAMP '2024-01-31' AND visit_begin_visit_time < TIMESTAMP '2024-03-01'
"""


def relative_range_visits(spark: SparkSession, source_dir: str,
                          today: str = "2024-03-15") -> DataFrame:
    """Visits under each preset range relative to ``today``; a visit appears
    under every preset holding it."""
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", VISIT_TIME])
    bounds = {p: preset_bounds(p, today) for p in PRESETS}
    # one scan, cut to the days that any preset holds
    recent = date_range(visits, VISIT_TIME, min(lo for lo, _ in bounds.values()), max(hi for _, hi in bounds.values()))
    held = F.array(*[F.when(range_condition(visits, VISIT_TIME, lo, hi), F.lit(p)) for p, (lo, hi) in bounds.items()])
    return recent.select(F.explode(F.array_compact(held)).alias("preset"), "t_visit_id")


RELATIVE_RANGE_VISITS_SQL = r"""
WITH p(preset, lo, hi) AS (VALUES
  ('today', DATE '2024-03-15', DATE '2024-03-15'), ('yesterday', DATE '2024-03-14', DATE '2024-03-14'),
  ('last7', DATE '2024-03-09', DATE '2024-03-15'), ('last30', DATE '2024-02-15', DATE '2024-03-15'),
  ('month_to_date', DATE '2024-03-01', DATE '2024-03-15'),
  ('previous_month', DATE '2024-02-01', DATE '2024-02-29'))
SELECT p.preset, v.t_visit_id FROM p JOIN t_visit v
  ON v.visit_begin_visit_time >= CAST(p.lo AS TIMESTAMP)
 AND v.visit_begin_visit_time < CAST(p.hi AS TIMESTAMP) + INTERVAL 1 DAY
"""


def numeric_hn_range(spark: SparkSession, source_dir: str, lo: int | None = 5,
                     hi: int | None = 1000050) -> DataFrame:
    """Patients whose number is all digits with a value in ``[lo, hi]``."""
    patients = tables(spark, source_dir).table("t_patient", ["t_patient_id", "patient_hn"])
    return numeric_id_range(patients, "patient_hn", lo, hi)


NUMERIC_HN_RANGE_SQL = r"""
SELECT t_patient_id, patient_hn FROM t_patient
WHERE regexp_full_match(patient_hn, '[0-9]+')
  AND TRY_CAST(patient_hn AS DECIMAL(38,0)) BETWEEN 5 AND 1000050
"""


def dual_calendar_orders(spark: SparkSession, source_dir: str, lo: str = "2024-03-01",
                         hi: str = "2024-03-31") -> DataFrame:
    """Orders in range in either calendar, with the era normalised to
    Gregorian (whole seconds) and its date."""
    orders = tables(spark, source_dir).table("t_order", ["t_order_id", "order_date_time"])
    kept = dual_calendar_range(orders, "order_date_time", lo, hi)
    fixed = kept.select("t_order_id", normalize_era("order_date_time").alias("order_time"))
    return fixed.withColumn("order_date", F.to_date("order_time"))


DUAL_CALENDAR_ORDERS_SQL = r"""
WITH k AS (SELECT t_order_id, order_date_time AS t FROM t_order
           WHERE (order_date_time >= TIMESTAMP '2024-03-01' AND order_date_time < TIMESTAMP '2024-04-01')
              OR (order_date_time >= TIMESTAMP '2567-03-01' AND order_date_time < TIMESTAMP '2567-04-01')),
n AS (SELECT t_order_id, date_trunc('second', CASE WHEN year(t) >= 2400 THEN t - INTERVAL 543 YEAR ELSE t END) AS order_time FROM k)
SELECT t_order_id, order_time, CAST(order_time AS DATE) AS order_date FROM n
"""


def status_filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that are not cancelled (a NULL status is dropped), per item group."""
    orders = tables(spark, source_dir).table("t_order", ["f_item_group_id", "f_order_status_id"])
    kept = status_filter(orders, "f_order_status_id", "3")
    return kept.groupBy("f_item_group_id").agg(F.count(F.lit(1)).alias("orders"))


STATUS_FILTER_ORDERS_SQL = r"""
SELECT f_item_group_id, count(*) AS orders FROM t_order WHERE f_order_status_id <> '3'
GROUP BY f_item_group_id
"""


def require_fields_diag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnoses with their visit link (first key) and a non-blank code."""
    diags = tables(spark, source_dir).table(
        "t_diag_icd10", ["t_diag_icd10_id", "diag_icd10_vn", "diag_icd10_number"])
    return require_fields(diags, "diag_icd10_vn", ["diag_icd10_number"]).select("t_diag_icd10_id")


REQUIRE_FIELDS_DIAG_SQL = r"""
SELECT t_diag_icd10_id FROM t_diag_icd10
WHERE diag_icd10_vn IS NOT NULL AND diag_icd10_vn <> ''
  AND diag_icd10_number IS NOT NULL
  AND NOT regexp_full_match(diag_icd10_number, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
"""
