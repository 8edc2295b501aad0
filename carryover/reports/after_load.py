"""Checks of tables that were loaded before: what no longer agrees with the
source, whether the charges balance, and what the loaded rows still tell
about a lost code translation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import BUDDHIST_ERA_FROM_YEAR, BUDDHIST_ERA_OFFSET, clock_time
from carryover.functions.identifiers import admission_number, visit_number
from carryover.reports._common import tables
from carryover.plans.recipes.registry import with_dependencies
from carryover.reports.loads import load_tables

VISIT_TIME = "visit_begin_visit_time"
CANCELLED_VISIT, ACTIVE = "4", "1"


def changed_since_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field by field, where a loaded visit differs from its source visit.

    Loads never update rows, so corrections made at the source after a load
    show up here.  Text is compared exactly.  A visit cancelled since adds a
    row for the field ``cancelled``.  Nothing is written."""
    t = tables(spark, source_dir)
    loaded = t.table("ovst", ["vn", "hn", "an", "vstdate", "vsttime", "oldcode"])
    visits = t.table("t_visit", ["t_visit_id", "visit_vn", "visit_hn", "f_visit_type_id",
                                 "f_visit_status_id", VISIT_TIME])
    now = {"vn": visit_number(VISIT_TIME, "visit_vn"), "hn": F.col("visit_hn"),
           "an": admission_number("f_visit_type_id", "visit_vn"),
           "vstdate": F.to_date(VISIT_TIME).cast("string"), "vsttime": clock_time(VISIT_TIME)}
    fields = [F.struct(F.lit(name).alias("field"), value.alias("source_value"),
                       F.col(f"loaded.{name}").cast("string").alias("target_value"))
              for name, value in now.items()]
    cancelled = F.struct(
        F.lit("cancelled").alias("field"),
        F.when(F.col("f_visit_status_id") == CANCELLED_VISIT, F.lit(CANCELLED_VISIT)).alias("source_value"),
        F.lit(None).cast("string").alias("target_value"))
    pairs = loaded.alias("loaded").join(visits, F.col("oldcode") == F.col("t_visit_id"))
    return pairs.select(
        F.col("loaded.vn").alias("vn"), "t_visit_id",
        F.explode(F.filter(F.array(*fields, cancelled),
                           lambda f: ~f["source_value"].eqNullSafe(f["target_value"]))).alias("change")
    ).select("vn", "t_visit_id", "change.*")


CHANGED_SINCE_LOAD_SQL = r"""
WITH p AS (
  SELECT o.vn, o.hn, o.an, CAST(o.vstdate AS VARCHAR) AS vstdate, o.vsttime, v.t_visit_id, v.f_visit_status_id AS status,
         strftime(v.visit_begin_visit_time, '%y') || lpad(v.visit_vn, 10, '0') AS vn2, v.visit_hn AS hn2,
         CASE WHEN v.f_visit_type_id = '1'
              THEN substr(v.visit_vn, 2, 2) || lpad(substr(v.visit_vn, 4), 7, '0') END AS an2,
         strftime(v.visit_begin_visit_time, '%Y-%m-%d') AS vstdate2, strftime(v.visit_begin_visit_time, '%H:%M:%S') AS vsttime2
  FROM ovst o JOIN t_visit v ON o.oldcode = v.t_visit_id)
SELECT vn, t_visit_id, 'vn' AS field, vn2 AS source_value, vn AS target_value FROM p WHERE vn IS DISTINCT FROM vn2
UNION ALL SELECT vn, t_visit_id, 'hn', hn2, hn FROM p WHERE hn IS DISTINCT FROM hn2
UNION ALL SELECT vn, t_visit_id, 'an', an2, an FROM p WHERE an IS DISTINCT FROM an2
UNION ALL SELECT vn, t_visit_id, 'vstdate', vstdate2, vstdate FROM p WHERE vstdate IS DISTINCT FROM vstdate2
UNION ALL SELECT vn, t_visit_id, 'vsttime', vsttime2, vsttime FROM p WHERE vsttime IS DISTINCT FROM vsttime2
UNION ALL SELECT vn, t_visit_id, 'cancelled', '4', NULL FROM p WHERE status = '4'
"""


def plan_codes_from_loaded_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source payment plan, the target code its loaded visits got most often.

    Rebuilds a lost translation table.  A visit counts with its latest active
    plan.  Ties go to the smallest code; ``share`` tells how far to trust it."""
    t = tables(spark, source_dir)
    loaded = t.table("ovst", ["oldcode", "pttype"]).filter("pttype <> ''")
    visits = t.table("t_visit", ["t_visit_id"])
    plans = (t.table("t_visit_payment", ["t_visit_id", "t_visit_payment_id", "b_contract_plans_id",
                                         "visit_payment_active"])
             .filter(F.col("visit_payment_active") == ACTIVE)
             .groupBy("t_visit_id").agg(F.max(F.struct("t_visit_payment_id", "b_contract_plans_id")).alias("last"))
             .select("t_visit_id", "last.b_contract_plans_id").filter("b_contract_plans_id <> ''"))
    pairs = loaded.join(visits, F.col("oldcode") == F.col("t_visit_id")).join(plans, "t_visit_id")
    counts = pairs.groupBy("b_contract_plans_id", "pttype").agg(F.count("*").alias("n"))
    best = counts.groupBy("b_contract_plans_id").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "pttype")).alias("best"), F.sum("n").alias("all_visits"))
    return best.select("b_contract_plans_id", "best.pttype", (-F.col("best.less")).alias("visits"), "all_visits",
                       (-F.col("best.less") / F.col("all_visits")).alias("share"))


PLAN_CODES_FROM_LOADED_VISITS_SQL = r"""
WITH plan AS (SELECT t_visit_id, b_contract_plans_id AS plan FROM t_visit_payment WHERE visit_payment_active = '1'
              QUALIFY row_number() OVER (PARTITION BY t_visit_id ORDER BY t_visit_payment_id DESC) = 1),
n AS (SELECT plan, pttype, count(*) AS visits FROM ovst o JOIN t_visit v ON o.oldcode = v.t_visit_id
      JOIN plan p ON p.t_visit_id = v.t_visit_id WHERE plan <> '' AND pttype <> '' GROUP BY ALL),
a AS (SELECT *, CAST(sum(visits) OVER (PARTITION BY plan) AS BIGINT) AS all_visits FROM n)
SELECT plan AS b_contract_plans_id, pttype, visits, all_visits, visits / all_visits AS share FROM a
QUALIFY row_number() OVER (PARTITION BY plan ORDER BY visits DESC, pttype) = 1
"""


def charge_balance(orders: DataFrame, charges: DataFrame) -> DataFrame:
    """Lines and money per month and item group: ordered, found in the charge
    table, and left out.  Loaded money is the amount stored in the charges."""
    stored = charges.select(F.col("idr").alias("t_order_id"), F.coalesce("sum_price", F.lit(0)).alias("stored"))
    time, zero = F.col("order_date_time"), F.lit(0).cast("decimal(38,4)")
    year = F.year(time)
    month = F.make_date(F.when(year >= BUDDHIST_ERA_FROM_YEAR, year - BUDDHIST_ERA_OFFSET).otherwise(year),
                        F.month(time), F.lit(1))
    amount = F.coalesce(F.col("order_qty") * F.col("order_price"), F.lit(0))
    left_out = F.col("stored").isNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).cast("decimal(38,4)"), zero)

    return orders.join(stored, "t_order_id", "left").groupBy(month.alias("month"), "f_item_group_id").agg(
        F.count("*").alias("source_lines"), total(amount).alias("source_amount"),
        F.count("stored").alias("loaded_lines"), total(F.col("stored")).alias("loaded_amount"),
        F.count_if(left_out).alias("left_out_lines"), total(F.when(left_out, amount)).alias("left_out_amount"))


def balance_charges_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all charge lines, then balance them with the source orders."""
    orders = tables(spark, source_dir).table(
        "t_order", ["t_order_id", "f_item_group_id", "order_date_time", "order_qty", "order_price"])
    results, targets = load_tables(spark, source_dir, with_dependencies("opitemrece"),
                                   count_source=False, count_target=False)
    if results[-1].status == "error":
        raise RuntimeError(f"opitemrece: {results[-1].error}")
    return charge_balance(orders, targets["opitemrece"].read())


BALANCE_CHARGES_BY_MONTH_SQL = r"""
WITH o AS (
  SELECT f_item_group_id, coalesce(order_qty * order_price, 0) AS amount,
         make_date(year(order_date_time) - CASE WHEN year(order_date_time) >= 2400 THEN 543 ELSE 0 END,
                   month(order_date_time), 1) AS month,
         coalesce(f_order_status_id <> '3', false) AND t_visit_id IN (SELECT t_visit_id FROM t_visit) AS loaded
  FROM t_order)
SELECT month, f_item_group_id, count(*) AS source_lines, sum(amount) AS source_amount,
       count(*) FILTER (loaded) AS loaded_lines, coalesce(sum(amount) FILTER (loaded), 0) AS loaded_amount,
       count(*) FILTER (NOT loaded) AS left_out_lines, coalesce(sum(amount) FILTER (NOT loaded), 0) AS left_out_amount
FROM o GROUP BY month, f_item_group_id
"""
