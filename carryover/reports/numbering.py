"""Queue numbers, running numbers and receipt renumbering, all gapless and
the same for any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.numbering import (daily_queue_number, duplicate_count, gapless_number, renumber_duplicates,
                                           running_number)
from carryover.operators.ranges import date_range, status_filter
from carryover.reports._common import tables

VISIT_TIME = "visit_begin_visit_time"


def daily_queue_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival number within each calendar day over every non-cancelled
    visit, computed before any diff so loaded visits still count."""
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", VISIT_TIME, "f_visit_status_id"])
    src = status_filter(visits, "f_visit_status_id", "4").filter(F.col(VISIT_TIME).isNotNull())
    return daily_queue_number(src, VISIT_TIME, "t_visit_id").select("t_visit_id", "oqueue")


DAILY_QUEUE_NUMBER_SQL = r"""
SELECT t_visit_id, row_number() OVER (PARTITION BY CAST(visit_begin_visit_time AS DATE)
                                      ORDER BY visit_begin_visit_time, t_visit_id) AS oqueue
FROM t_visit WHERE f_visit_status_id <> '4' AND visit_begin_visit_time IS NOT NULL
"""


def receipt_extract(spark: SparkSession, source_dir: str, lo: str = "2024-01-01",
                    hi: str = "2024-12-31") -> DataFrame:
    """Receipts with a non-negative paid amount recorded in range."""
    receipts = tables(spark, source_dir).table("t_billing_receipt")
    return date_range(receipts, "record_date_time", lo, hi).filter(F.col("billing_receipt_paid") >= 0)


def _numbered_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    extract = receipt_extract(spark, source_dir).select(
        "t_billing_receipt_id", "record_date_time", "billing_receipt_number")
    return running_number(extract, [F.col("record_date_time").asc(),
                                    F.col("t_billing_receipt_id").asc()])


def running_number_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gapless running number over the whole receipt extract (only the
    id and time are staged for numbering)."""
    extract = receipt_extract(spark, source_dir).select("t_billing_receipt_id", "record_date_time")
    return running_number(extract, [F.col("record_date_time").asc(),
                                    F.col("t_billing_receipt_id").asc()]).select(
        "t_billing_receipt_id", "running_no")


RECEIPT_EXTRACT_SQL = r"""
SELECT * FROM t_billing_receipt WHERE billing_receipt_paid >= 0
  AND record_date_time >= TIMESTAMP '2024-01-01' AND record_date_time < TIMESTAMP '2025-01-01'
"""

RUNNING_NUMBER_RECEIPTS_SQL = f"""
SELECT t_billing_receipt_id, row_number() OVER (ORDER BY record_date_time, t_billing_receipt_id) AS running_no
FROM ({RECEIPT_EXTRACT_SQL})
"""


def duplicate_receipt_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many extracted receipts share each receipt's number."""
    return duplicate_count(receipt_extract(spark, source_dir), "billing_receipt_number").select(
        "t_billing_receipt_id", "dup_count")


DUPLICATE_RECEIPT_COUNT_SQL = f"""
SELECT t_billing_receipt_id, count(*) OVER (PARTITION BY billing_receipt_number) AS dup_count
FROM ({RECEIPT_EXTRACT_SQL})
"""


def renumbered_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    numbered = duplicate_count(_numbered_receipts(spark, source_dir), "billing_receipt_number")
    return renumber_duplicates(numbered, "billing_receipt_number", "running_no", "dup_count")


def renumber_duplicate_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target receipt numbers: repeated numbers to book 9 with the running
    number, unique ones to book 99 without leading zeros."""
    return renumbered_receipts(spark, source_dir).select("t_billing_receipt_id", "rcpno")


RENUMBER_DUPLICATE_RECEIPTS_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (ORDER BY record_date_time, t_billing_receipt_id) AS running_no,
                  count(*) OVER (PARTITION BY billing_receipt_number) AS dup_count
           FROM ({RECEIPT_EXTRACT_SQL}))
SELECT t_billing_receipt_id,
       CASE WHEN dup_count > 1 THEN '9:' || running_no
            ELSE '99;' || coalesce(nullif(ltrim(billing_receipt_number, '0'), ''), '0') END AS rcpno
FROM e
"""


def receipt_number_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target receipt numbers that loads of several months would give.

    A monthly load renumbers the receipts whose number repeats within the month,
    so it can't see that another month gives the same number."""
    receipts = tables(spark, source_dir).table("t_billing_receipt", [
        "t_billing_receipt_id", "record_date_time", "billing_receipt_number", "billing_receipt_paid"])
    extract = receipts.filter((F.col("billing_receipt_paid") >= 0) & F.col("record_date_time").isNotNull()).withColumn(
        "month", F.trunc("record_date_time", "month"))
    numbered = gapless_number(extract, [F.col("record_date_time").asc(), F.col("t_billing_receipt_id").asc()],
                              "running_no", group=[F.col("month")])
    numbered = duplicate_count(numbered, "billing_receipt_number", within=["month"])
    given = renumber_duplicates(numbered, "billing_receipt_number", "running_no", "dup_count")
    monthly = given.groupBy("rcpno", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("billing_receipt_paid").alias("paid"))
    return monthly.groupBy("rcpno").agg(
        F.count(F.lit(1)).alias("months"), F.sum("n").alias("receipts"),
        F.sum("paid").cast("decimal(38,2)").alias("paid")).filter("months > 1")


RECEIPT_NUMBER_CLASHES_SQL = r"""
WITH e AS (SELECT *, date_trunc('month', record_date_time) AS month FROM t_billing_receipt
           WHERE billing_receipt_paid >= 0 AND record_date_time IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY record_date_time, t_billing_receipt_id) AS running_no,
             count(*) OVER (PARTITION BY month, billing_receipt_number) AS dup_count FROM e),
r AS (SELECT month, billing_receipt_paid AS paid, CASE WHEN dup_count > 1 THEN '9:' || running_no
             ELSE '99;' || coalesce(nullif(ltrim(billing_receipt_number, '0'), ''), '0') END AS rcpno FROM n)
SELECT rcpno, count(DISTINCT month) AS months, count(*) AS receipts, CAST(sum(paid) AS DECIMAL(38,2)) AS paid
FROM r GROUP BY rcpno HAVING count(DISTINCT month) > 1
"""
