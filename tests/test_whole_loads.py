"""Loads lose no rows: results, ranges, collisions, limits and failures.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, combine_date_time, formatted_timestamp, shift_bucket
from carryover.functions.numbers import guarded_priority
from carryover.operators.components import connected_components
from carryover.operators.ranges import dual_calendar_range
from carryover.plans.jobs import LoadResult, append_missing, migrate_group, run_recipe
from carryover.plans.recipes.registry import RECIPES
from carryover.reports.loads import load_tables
from carryover.sources.tables import FrameTables, ParquetTables
from carryover.sources.targets import ParquetTarget


@pytest.fixture
def source(spark, data_root):
    return ParquetTables(spark, os.path.join(data_root, "sf0.001"))


def eligible_results(source):
    orders = source.table("t_order").filter(
        (F.col("f_item_group_id") == "2") & (F.col("f_order_status_id") != "3"))
    return (source.table("t_result_lab").drop("b_item_id").join(orders.select("t_order_id", "t_visit_id"),
                                                                ["t_order_id", "t_visit_id"])
            .join(source.table("t_visit").select("t_visit_id"), "t_visit_id"))


def test_every_lab_result_is_loaded_and_a_new_one_is_added(spark, source, tmp_path):
    results = eligible_results(source)
    expected = results.select("t_order_id", "b_item_lab_result_id").distinct()
    recipe = RECIPES["lab_order"]
    target = ParquetTarget(spark, str(tmp_path / "lab_order"), recipe.target.schema)
    first = run_recipe(recipe, source, target)
    assert first.inserted == expected.count() > 0
    assert first.appended.filter("lab_items_code is null").count() == 0

    one = results.filter("b_item_lab_result_id is not null").select(
        source.table("t_result_lab").drop("b_item_id").columns).limit(1).join(
        source.table("t_result_lab").select("t_order_id", "b_item_id").distinct(), "t_order_id").limit(1)
    new = one.withColumn("b_item_lab_result_id", F.lit("a new test"))
    more = FrameTables({"t_result_lab": source.table("t_result_lab").unionByName(new)}, source)
    second = run_recipe(recipe, more, target)
    assert [r.lab_items_code for r in second.appended.collect()] == ["a new test"]


def test_ordered_items_keep_their_code(spark, source):
    results, targets = load_tables(spark, source, ["lab_head", "lab_order_service"])
    assert [r.status for r in results] == ["ok", "ok"]
    rows = targets["lab_order_service"].read()
    assert rows.count() and rows.filter("lab_code is null").count() == 0


def test_loads_cover_all_years(spark, source):
    results, _ = load_tables(spark, source, ["visit_pttype"])
    assert results[0].appended.select(F.substring("vn", 1, 2)).distinct().count() == 4


def test_chained_collisions(spark, tmp_path):
    schema = "vn int, k string"
    rows = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (3, None), (4, None), (5, "C")], schema)
    target = ParquetTarget(spark, str(tmp_path / "t"), rows.schema)
    target.append(spark.createDataFrame([(9, "C")], schema))
    order = [F.col("vn"), F.col("k")]
    first = append_missing(rows, target, [("vn",), ("k",)], order)
    assert {tuple(r) for r in first.appended.collect()} == {(1, "A"), (2, "B"), (3, None), (4, None)}
    assert append_missing(rows, target, [("vn",), ("k",)], order).inserted == 0


def test_unreadable_target_is_not_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = spark.createDataFrame([], "k date").schema
    assert ParquetTarget(spark, path, schema).read().count() == 0
    spark.createDataFrame([(True,)], "k boolean").write.parquet(path)
    with pytest.raises(AnalysisException):
        ParquetTarget(spark, path, schema).read()


@pytest.mark.parametrize("parallelism", [1, 3])
def test_tables_after_a_failed_one_are_not_run(parallelism):
    ran = []

    def fail(dry_run):
        raise ValueError("x" * 500)

    def load(dry_run):
        ran.append(1)
        return LoadResult("t")

    results = migrate_group({"lab_head": fail, "lab_order": load, "ovst": load},
                            depends_on={"lab_order": ["lab_head"]}, parallelism=parallelism)
    assert [r.status for r in results] == ["error", "error", "ok"] and len(ran) == 1
    assert "x" * 500 in results[0].error and "lab_head" in results[1].error


def test_leap_day_in_the_other_calendar(spark):
    times = [dt.datetime(2567, 2, 28, 12), dt.datetime(2567, 3, 1), dt.datetime(2024, 2, 28, 23)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    kept = {r.t for r in dual_calendar_range(df, "t", "2024-02-01", "2024-02-28").collect()}
    assert kept == {times[0], times[2]}


def test_times_do_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(clock_time("t"), formatted_timestamp("t"), shift_bucket("t"),
                        combine_date_time(F.to_date("t"), F.lit("02:30")).cast("string")).first()
        assert tuple(row) == ("02:30:00", "2024-03-10 02:30:00", "2", "2024-03-10 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_largest_priority_gives_null(spark):
    df = spark.createDataFrame([("2147483647",), ("99999999999",), ("7",), ("x",)], "p string")
    assert [r[0] for r in df.select(guarded_priority("p")).collect()] == [None, None, 8, 1]


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(1, 9), (9, 5), (7, 7), (None, 3), (5, 1), (60, 61)]
    got = {tuple(r) for r in connected_components(
        spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    assert got == {(i, 20) for i in range(21, 51)} | {(9, 1), (5, 1), (61, 60)}
