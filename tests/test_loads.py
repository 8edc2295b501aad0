"""Properties of loads: reruns add nothing, existing rows never change,
numbering is gapless, accepted + rejected = candidates, streams equal the
batch answer."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

import pytest
from carryover.plans.jobs import append_missing, run_recipe
from carryover.plans.recipes import ovstdiag
from carryover.plans.recipes.registry import RECIPES, VISIT_GROUP
from carryover.reports import diagnosis_loads, loads, streams
from carryover.session import work_path
from carryover.sources.tables import ParquetTables
from carryover.sources.targets import ParquetTarget
from compare import diff_rows, duck

def same_rows(a, b) -> bool:
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


KEY_COLUMNS = ["vn", "icd10", "hn", "vstdate", "vsttime", "diagtype", "doctor", "hos_guid", "staff"]


def test_rerun_appends_nothing(spark, sf001):
    out = {r["run"]: (r["missing_rows"], r["appended"])
           for r in diagnosis_loads.rerun_noop_ovstdiag(spark, sf001).collect()}
    first = diagnosis_loads.load_ovstdiag(spark, sf001).count()
    assert out == {1: (first, first), 2: (0, 0)}


def test_daily_runs_equal_one_range_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    daily = diagnosis_loads.incremental_daily_ovstdiag(spark, folder, "2024-03-01", "2024-03-04")
    whole = diagnosis_loads.load_ovstdiag(spark, folder, "2024-03-01", "2024-03-04")
    assert same_rows(daily.select(*KEY_COLUMNS), whole.select(*KEY_COLUMNS))
    ids = daily.orderBy("vstdate", "ovst_diag_id").select("vstdate", "ovst_diag_id").collect()
    assert sorted(r[1] for r in ids) == list(range(1, len(ids) + 1))
    assert [r[1] for r in ids] == sorted(r[1] for r in ids)


def test_resume_after_partial_write(spark, sf001):
    source = ParquetTables(spark, sf001)
    full = ParquetTarget(spark, work_path(spark, "full"), ovstdiag.SCHEMA)
    run_recipe(ovstdiag.RECIPE, source, full, "2024-01-01", "2024-12-31")
    rows = full.read()
    # A load stopped after writing its first 100 rows.
    stopped = ParquetTarget(spark, work_path(spark, "stopped"), ovstdiag.SCHEMA)
    stopped.append(rows.filter(F.col("ovst_diag_id") <= 100))
    final = diagnosis_loads.resume_ovstdiag(spark, sf001, stopped)
    assert same_rows(final.select(*KEY_COLUMNS), rows.select(*KEY_COLUMNS))
    ids = [r[0] for r in final.select("ovst_diag_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    assert final.groupBy("vn", "icd10").count().filter("count > 1").count() == 0


def test_quarantine_splits_every_candidate(spark, sf001):
    out = diagnosis_loads.quarantine_rejects_ovstdiag(spark, sf001)
    total = out.count()
    assert total == diagnosis_loads.load_ovstdiag(spark, sf001).count()
    accepted = out.filter("accepted").count()
    assert out.filter("accepted AND reason IS NOT NULL").count() == 0
    assert out.filter("NOT accepted AND reason IS NULL").count() == 0
    reasons = {r[0] for r in out.select("reason").distinct().collect()} - {None}
    assert reasons <= {"not_null:hn", "not_null:icd10", "length:icd10"}
    assert accepted + out.filter("NOT accepted").count() == total


def test_diagnose_counts_match_brute_force(spark, sf001):
    rows = diagnosis_loads.load_ovstdiag(spark, sf001).collect()
    expected = {}
    for r in rows:
        bad = []
        if r["hn"] is None:
            bad.append("not_null:hn")
        if r["icd10"] is None:
            bad.append("not_null:icd10")
        if r["icd10"] is not None and len(r["icd10"]) > 6:
            bad.append("length:icd10")
        for reason in bad or ["ok"]:
            expected.setdefault(reason, []).append(r["hos_guid"])
    got = {r["reason"]: (r["rows"], list(r["samples"]))
           for r in diagnosis_loads.diagnose_ovstdiag(spark, sf001).collect()}
    assert got == {k: (len(v), sorted(v)[:5]) for k, v in expected.items()}


def test_append_missing_skips_any_unique_collision(spark):
    target = ParquetTarget(spark, work_path(spark, "t"), None)
    target.append(spark.createDataFrame([("1", "K1")], "vn string, k string"))
    cands = spark.createDataFrame([("1", "K9"), ("2", "K1"), ("3", "K3"), ("4", "K3"), ("5", None),
                                   ("6", None)], "vn string, k string")
    res = append_missing(cands, target, [("vn",), ("k",)], [F.col("vn").asc()])
    assert Counter(tuple(r) for r in res.appended.collect()) == Counter([("3", "K3"), ("5", None), ("6", None)])
    assert res.skipped == 3
    again = append_missing(cands, target, [("vn",), ("k",)], [F.col("vn").asc()])
    assert again.inserted == 0


def test_group_migration_records_every_table(spark, sf001):
    history = loads.migrate_visit_group(spark, sf001)
    statuses = {r["table_name"]: r["status"] for r in history.collect()}
    assert set(statuses) == set(VISIT_GROUP)
    assert all(s in ("ok", "partial") for s in statuses.values())


def test_mapped_loads_keep_one_row_per_key(spark, sf001):
    for name in ("ovst", "ipt", "opitemrece", "lab_head"):
        rows = loads.load_table(spark, sf001, name)
        keys = list(RECIPES[name].target.key)
        assert rows.count() == rows.select(*keys).distinct().count()


def test_stream_in_many_files_equals_batch(spark, sf001):
    visits = spark.read.parquet(os.path.join(sf001, "t_visit.parquet"))
    folder = tempfile.mkdtemp(prefix="visits-stream-")
    visits.orderBy(F.rand(5)).repartition(6).write.mode("overwrite").parquet(folder)
    got = streams.stream_visit_sync(spark, sf001, visit_path=folder, files_per_batch=2)
    assert diff_rows(got, duck(sf001), streams.STREAM_VISIT_SYNC_SQL) == []


def test_stream_dedup_keeps_state_across_batches(spark, sf001):
    results = spark.read.parquet(os.path.join(sf001, "t_result_lab.parquet"))
    folder = tempfile.mkdtemp(prefix="results-stream-")
    # Every row twice, spread over several files in shuffled order.
    results.unionAll(results).orderBy(F.rand(9)).repartition(5).write.mode("overwrite").parquet(folder)
    got = streams.stream_lab_result_dedup(spark, sf001, result_path=folder, files_per_batch=1)
    assert diff_rows(got, duck(sf001), streams.STREAM_LAB_RESULT_DEDUP_SQL) == []


def test_csv_export_format(spark):
    from carryover.sources.files import export_csv, read_csv_report

    df = spark.createDataFrame([("v1", 'say "hi"'), ("v2", None), ("v3", " pad ")], "vn string, hn string")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-export-"), "out")
    export_csv(df.coalesce(1), folder)
    part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    raw = open(os.path.join(folder, part), "rb").read()
    assert raw == b'"vn","hn"\r\n"v1","say ""hi"""\r\n"v2",""\r\n"v3"," pad "\r\n'
    back = read_csv_report(spark, folder, "vn string, hn string")
    assert sorted(tuple(r) for r in back.fillna("<null>").collect()) == \
        [("v1", 'say "hi"'), ("v2", "<null>"), ("v3", " pad ")]


def test_dry_run_group_writes_nothing_and_counts_candidates(spark, sf001):
    rows = {r["table_name"]: r for r in loads.dry_run_visit_group(
        spark, sf001, "2024-01-01", "2024-12-31").collect()}
    assert set(rows) == set(VISIT_GROUP)
    assert all(r["status"] == "dry-run" for r in rows.values())
    assert rows["ovstdiag"]["missing_rows"] == diagnosis_loads.load_ovstdiag(spark, sf001).count()


def test_visit_load_queue_numbers_count_every_visit_of_the_day(spark, sf001):
    from carryover.reports import numbering

    loaded = loads.load_table(spark, sf001, "ovst").select(
        F.col("oldcode").alias("t_visit_id"), F.col("oqueue").alias("loaded"))
    queue = numbering.daily_queue_numbers(spark, sf001)
    joined = loaded.join(queue, "t_visit_id", "left")
    assert joined.filter(F.col("oqueue").isNull() | (F.col("loaded") != F.col("oqueue"))).count() == 0
    assert joined.count() == loaded.count() > 0


def test_patient_load_takes_a_patient_number_range(spark, sf001):
    from carryover.reports import filters

    results, _ = loads.load_tables(spark, sf001, ["patient"], patient_numbers=("5", "1000050"))
    with pytest.raises(ValueError):  # a patient number is no day
        loads.load_tables(spark, sf001, ["patient"], "5", "1000050")
    loaded = results[0].appended
    in_range = {r[0] for r in filters.numeric_hn_range(spark, sf001).collect()}
    assert loaded.count() > 0
    assert {r["oldcode"] for r in loaded.collect()} <= in_range


def test_streamed_visit_mapping_equals_one_load(spark, data_root):
    from carryover.plans.jobs import run_recipe
    from carryover.plans.recipes.registry import RECIPES
    from carryover.streaming.sync import stream_recipe

    folder = os.path.join(data_root, "sf0.001")
    source = ParquetTables(spark, folder)
    recipe = RECIPES["ovst"]
    visits = spark.read.parquet(os.path.join(folder, "t_visit.parquet"))
    files = tempfile.mkdtemp(prefix="visit-files-")
    visits.repartition(4).write.mode("overwrite").parquet(files)
    streamed = ParquetTarget(spark, work_path(spark, "ovst_streamed"), recipe.target.schema)
    for _ in range(2):
        stream = spark.readStream.schema(visits.schema).option("maxFilesPerTrigger", 1).parquet(files)
        stream_recipe(stream, "t_visit", recipe, source, streamed,
                      tempfile.mkdtemp(prefix="visit-ckpt-")).awaitTermination()
    batch = ParquetTarget(spark, work_path(spark, "ovst_batch"), recipe.target.schema)
    run_recipe(recipe, source, batch, None, None)
    got = Counter(r[0] for r in streamed.read().select("vn").collect())
    want = Counter(r[0] for r in batch.read().select("vn").collect())
    assert got == want and max(got.values()) == 1
