"""Keys, links and differences found from the rows, cancelled and streamed runs."""

from __future__ import annotations

import datetime as dt
import random
import threading
import time

import pytest
from pyspark.sql import functions as F

from carryover.operators import discovery
from carryover.operators.discovery import find_key, find_links
from carryover.operators.fingerprints import changed_parts
from carryover.operators.reconcile import fetch_missing_rows, probably_among
from carryover.plans.cancel import Cancellation
from carryover.plans.jobs import LoadResult, migrate_group, run_recipe, sync_table
from carryover.plans.recipes.registry import VISIT_GROUP
from carryover.plans.recipes.visits import OVST
from carryover.plans.spec import Recipe, TargetSpec, schema_of
from carryover.reports import loads, numbering, streams
from carryover.session import work_path
from carryover.sources.tables import FrameTables, ParquetTables
from carryover.sources.targets import ParquetTarget
from carryover.streaming.sync import stream_recipe
from compare import diff_rows, duck


@pytest.fixture(scope="module")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_smallest_earliest_key_is_found(spark):
    rows = [(1, "a", i // 3, i % 3, f"{i}" if i else None) for i in range(9)]
    df = spark.createDataFrame([*rows, rows[4]], "x int, y string, p int, q int, nearly string")
    assert find_key(df) == ("p", "q")
    assert find_key(df.withColumn("id", F.concat("p", "q"))) == ("id",)
    assert find_key(df, exclude=["q"]) == ()
    assert find_key(df.limit(0)) == ("x",)


def test_links_are_found_from_the_rows(spark):
    parent = spark.createDataFrame([(f"p{i}", f"p{i + 1}" if i < 3 else None) for i in range(10)], "id string, boss string")
    child = spark.createDataFrame(
        [("p1", "zz", "p1"), ("p1", "p2", "x"), ("p2", "y" * 50, "y"), ("lost", "", "z"), ("lost", None, "w")],
        "link string, other string, rare string")
    found = find_links({"parent": parent, "child": child}, ["parent"]).collect()
    assert sorted(map(tuple, found)) == [("child", "link", "parent", 3, 1, 2), ("parent", "boss", "parent", 3, 0, 0)]


def test_a_changed_row_shows_where_counts_agree(spark):
    rows = [(d, i, None if i % 4 else "x") for d in (1, 2, 3, None) for i in range(20)]
    source = spark.createDataFrame(rows, "day int, s int, t string")
    changed = [(2, 99, "x") if r == (2, 5, None) else r for r in rows if r != (None, 7, None)] + [(3, 1, None)]
    random.Random(1).shuffle(changed)
    target = spark.createDataFrame(changed, "day int, s int, t string")
    assert sorted(map(tuple, changed_parts(source, target, F.col("day"), "part").collect()), key=str) == [
        (2, 20, 20, 1, 1), (3, 20, 21, 0, 1), (None, 20, 19, 1, 0)]


def test_only_missing_rows_are_fetched(spark):
    source = spark.range(50_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("part"), F.lit("w").alias("wide"))
    wanted = source.filter("id % 1000 = 3").select("id", "part")
    likely = probably_among(source, wanted, ["id", "part"], 1 << 15)
    assert 50 <= likely.count() < 500
    for bits in (2 ** 28, 0):  # with and without a filter
        assert fetch_missing_rows(source, wanted, ["id", "part"], bits).count() == 50


def test_sides_are_compared_by_their_keys_alone(spark, monkeypatch):
    from carryover.plans import jobs

    source = spark.range(100).select("id", F.lit("w").alias("wide"))
    target = ParquetTarget(spark, work_path(spark, "narrow"), source.schema)
    target.append(source.filter("id < 90"))
    plans, stage = [], jobs.stage

    def noting(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return stage(df, name)

    monkeypatch.setattr(jobs, "stage", noting)
    result = sync_table(source, target, TargetSpec("narrow", source.schema, ("id",)))
    assert (result.missing_rows, result.inserted, target.read().count()) == (10, 10, 100)
    assert "wide" not in dict(plans)["narrow_keys"]


def test_generated_columns_are_never_written(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id int, made string")
    target = ParquetTarget(spark, work_path(spark, "generated"), source.schema, generated=("made",))
    sync_table(source, target, TargetSpec("generated", source.schema, ("id",), generated=("made",)))
    assert spark.read.parquet(target.path).columns == ["id"] and target.read().columns == ["id", "made"]


def test_a_refused_row_takes_no_value_from_a_valid_one(spark):
    schema = schema_of("id string, number string, name string")
    recipe = Recipe(name="t", group="g", order=("id",), extract=lambda source, lo, hi: source.table("rows"),
                    finish=lambda missing, lookups: missing,
                    target=TargetSpec("t", schema, ("id",), unique_keys=(("number",),), not_null=("name",)))
    rows = spark.createDataFrame([("1", "n1", None), ("2", "n1", "b"), ("3", "n1", "c"), ("4", "n2", "d")], schema)
    target = ParquetTarget(spark, work_path(spark, "t"), schema)
    result = run_recipe(recipe, FrameTables({"rows": rows}), target)
    assert [r.id for r in target.read().orderBy("id").collect()] == ["2", "4"]
    assert (result.missing_rows, result.inserted, result.rejected, result.skipped) == (4, 2, 1, 1)


def test_a_cancelled_group_stops_and_can_be_completed(spark):
    source = spark.range(10)
    targets = {n: ParquetTarget(spark, work_path(spark, n), source.schema) for n in "abc"}
    cancellation, busy = Cancellation(spark), threading.Event()

    def copy(name):
        return sync_table(source, targets[name], TargetSpec(name, source.schema, ("id",)))

    def endless(dry):
        busy.set()
        spark.range(10 ** 14).agg(F.sum(F.hash("id"))).collect()
        return LoadResult("b")

    def stop():
        busy.wait()
        time.sleep(0.5)
        cancellation.cancel()

    jobs = {n: (lambda dry, n=n: copy(n)) for n in "abc"}
    threading.Thread(target=stop, daemon=True).start()
    first = migrate_group(jobs | {"b": endless}, cancellation=cancellation)
    assert [r.status for r in first] == ["ok", "cancelled", "cancelled"]
    assert targets["c"].read().count() == 0
    assert [(r.status, r.inserted) for r in migrate_group(jobs)] == [("ok", 0), ("ok", 10), ("ok", 10)]


@pytest.fixture(scope="module")
def visit_files(spark, tiny) -> str:
    """The visits in several files, in random order."""
    path = work_path(spark, "visit_files")
    spark.read.parquet(f"{tiny}/t_visit.parquet").repartition(4).write.parquet(path)
    return path


def test_queue_numbers_go_on_across_batches(spark, tiny, visit_files):
    got = streams.stream_queue_numbers(spark, tiny, visit_files, files_per_batch=1)
    days = got.groupBy("day").agg(F.sort_array(F.collect_list("oqueue")).alias("n")).collect()
    assert all(r.n == list(range(1, len(r.n) + 1)) for r in days) and any(len(r.n) > 1 for r in days)
    assert got.select("t_visit_id").distinct().count() == numbering.daily_queue_numbers(spark, tiny).count()


def test_streamed_visit_loads_go_on_with_the_day(spark, tiny, visit_files):
    source = ParquetTables(spark, tiny)
    target = ParquetTarget(spark, work_path(spark, "ovst_queue"), OVST.target.schema)
    stream = (spark.readStream.schema(source.table("t_visit").schema).option("maxFilesPerTrigger", 1).parquet(visit_files))
    stream_recipe(stream, "t_visit", OVST, source, target, work_path(spark, "ckpt"),
                  daily_number=("oqueue", "vstdate")).awaitTermination()
    rows = target.read().filter("vstdate is not null")
    assert rows.count() > 100 and rows.groupBy("vstdate", "oqueue").count().filter("count > 1").isEmpty()


def test_charges_carry_the_code_of_their_dosage(spark, tiny):
    charges = loads.load_opitemrece(spark, tiny)
    assert {"opdscreen", "drugusage"} <= set(VISIT_GROUP)
    coded = charges.filter("drugusage is not null")
    assert coded.count() > 400 and coded.filter("sp_use is null").isEmpty()


@pytest.mark.parametrize("name, query, sql", [
    ("clashes", numbering.receipt_number_clashes, numbering.RECEIPT_NUMBER_CLASHES_SQL),
    ("queue", streams.stream_queue_numbers, streams.STREAM_QUEUE_NUMBERS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_to_sql(spark, data_root, name, query, sql, folder):
    source = f"{data_root}/{folder}"
    assert diff_rows(query(spark, source), duck(source), sql) == []


def test_a_key_of_one_column_is_found_without_comparing_all_columns(spark, monkeypatch):
    compared, repeats = [], discovery._repeats
    monkeypatch.setattr(discovery, "_repeats", lambda rows, columns: compared.append(tuple(columns)) or repeats(rows, columns))
    df = spark.range(50).select(F.lit("x").alias("kind"), "id", F.lit(1).alias("n"))
    assert find_key(df) == ("id",) and compared == [("id",)]
