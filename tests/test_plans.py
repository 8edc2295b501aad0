"""Physical plan checks: filters reach the scan, scans read only the columns
used, nothing runs through Python, and no join pairs every row with every
row."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carryover.operators.reconcile import missing_from_keyed
from carryover.plans.recipes import ovstdiag
from carryover.plans.recipes.billing import OPITEMRECE, RCPT_PRINT
from carryover.plans.recipes.labs import LAB_HEAD
from carryover.plans.recipes.visits import OAPP, with_visit_children
from carryover.plans.spec import LayeredTables
from carryover.reports import (cleaning, crosswalks, filters, links, numbering,
                               rollups)
from carryover.sources.tables import ParquetTables
from carryover.sources.targets import KeyedTarget

BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
           crosswalks.lookup_doctor_code,
           crosswalks.lookup_list_order_groups, crosswalks.unmatched_report_staff,
           links.asof_visit_backfill, links.first_last_service_point, links.patient_parents,
           rollups.rollup_ipd_orders, rollups.lab_order_flags, numbering.duplicate_receipt_count,
           filters.dual_calendar_orders, cleaning.clean_person_names, cleaning.coerce_lab_values]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_pairwise_joins(spark, sf001, query):
    text = plan(query(spark, sf001))
    for node in BAD_NODES:
        assert node not in text


def test_range_filter_is_pushed_to_scan(spark, sf001):
    text = plan(filters.date_range_visits(spark, sf001))
    assert "PushedFilters: [IsNotNull(visit_begin_visit_time), GreaterThanOrEqual(visit_begin_visit_time" in text


def test_dual_calendar_bounds_pushed(spark, sf001):
    text = plan(filters.dual_calendar_orders(spark, sf001))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(order_date_time,2024-03-01T00:00)" in text


def test_top1_uses_group_limit_before_shuffle(spark, sf001):
    text = plan(links.latest_active_payment(spark, sf001))
    assert "WindowGroupLimit" in text


def test_left_joins_carry_the_null_spreading_key(spark, sf001):
    text = plan(links.patient_parents(spark, sf001))
    assert "__spread" in text and "xxhash64" in text


def test_children_of_a_visit_share_one_shuffle_of_the_visits(spark, sf001, capsys):
    source = ParquetTables(spark, sf001)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with_visit_children(source.table("t_visit"), source).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("visit_dx#" in columns for columns in shuffles) == 1


def test_a_target_stored_by_key_is_not_shuffled(spark, tmp_path):
    rows = spark.createDataFrame([(i, str(i)) for i in range(100)], "k long, v string")
    target = KeyedTarget(spark, "stored_by_key", rows.schema, ["k"], 4, str(tmp_path / "stored_by_key"))
    target.append(rows.filter("k < 60"))
    target.append(rows.filter("k between 60 and 79"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        missing = missing_from_keyed(rows.withColumn("k", F.col("k").cast("int")), target)
        assert sorted(r.k for r in missing.collect()) == list(range(80, 100))
        plan = missing._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.sql("drop table stored_by_key")
    initial = plan.split("Initial Plan")[-1]
    assert "LeftAnti" in initial and initial.count("Exchange") == 1


def test_children_that_a_count_ignores_are_not_read(spark, sf001):
    counted = OPITEMRECE.extract(ParquetTables(spark, sf001), None, None).select("idr").groupBy("idr").count()
    text = plan(counted)
    assert "t_order_id" in text and "visit_payment" not in text and "order_drug" not in text


def test_a_load_without_a_range_reads_the_orders_once(spark, sf001):
    text = plan(LAB_HEAD.extract(ParquetTables(spark, sf001), None, None))
    assert text.split("Initial Plan")[-1].count("/t_order.parquet") == 1


def test_diagnoses_are_not_shuffled_to_the_visits_of_a_day(spark, tmp_path):
    first = dt.datetime(2024, 1, 1)
    visits = [(str(i), str(i), "h", first + dt.timedelta(hours=i)) for i in range(20000)]
    spark.createDataFrame(visits, "t_visit_id string, visit_vn string, visit_hn string, "
                                  "visit_begin_visit_time timestamp_ntz").write.parquet(f"{tmp_path}/t_visit.parquet")
    spark.range(20000).select(
        F.col("id").cast("string").alias("t_diag_icd10_id"), F.col("id").cast("string").alias("diag_icd10_vn"),
        F.lit("A01").alias("diag_icd10_number"), F.lit("1").alias("f_diag_icd10_type_id"),
        F.lit("s").alias("diag_icd10_staff_doctor")).write.parquet(f"{tmp_path}/t_diag_icd10.parquet")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30000")
    try:
        rows = ovstdiag.extract(ParquetTables(spark, str(tmp_path)), "2024-01-02", "2024-01-02")
        text = plan(rows)
        assert rows.count() == 24
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_charges_without_an_order_header_are_spread(spark, sf001):
    source = ParquetTables(spark, sf001)
    headers = spark.createDataFrame([("1,2", 1)], "oldcode string, order_no long")
    lookups = LayeredTables({"ipt_order_no": SimpleNamespace(read=lambda: headers)}, source)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(OPITEMRECE.finish(OPITEMRECE.extract(source, None, None), lookups))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert re.search(r"hashpartitioning\(__key_order_no#\d+, __spread#", text)


@pytest.mark.parametrize("recipe, visit", [(RCPT_PRINT, "__visit"), (OAPP, "t_visit_id")], ids=["rcpt_print", "oapp"])
def test_rows_without_a_visit_are_spread(spark, sf001, recipe, visit):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(recipe.extract(ParquetTables(spark, sf001), None, None))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert re.search(rf"hashpartitioning\({visit}#\d+, __spread_r#", text)
