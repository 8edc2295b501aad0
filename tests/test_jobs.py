"""Group scheduling: dependency order, concurrency and failure isolation."""

from __future__ import annotations

import threading
import time

from carryover.plans.jobs import LoadResult, migrate_group


def test_group_respects_dependencies_and_isolates_failures():
    log = []
    lock = threading.Lock()

    def job(name, fail=False, pause=0.05):
        def run(dry):
            with lock:
                log.append(("start", name))
            time.sleep(pause)
            if fail:
                raise RuntimeError("boom")
            with lock:
                log.append(("end", name))
            return LoadResult(name, inserted=1)
        return run

    jobs = {"ipt": job("ipt"), "ovst": job("ovst"), "bad": job("bad", fail=True),
            "ipt_order_no": job("ipt_order_no"), "opitemrece": job("opitemrece")}
    deps = {"ipt_order_no": ["ipt"], "opitemrece": ["ipt_order_no", "missing_table"]}
    results = migrate_group(jobs, depends_on=deps, parallelism=3)
    assert [r.table for r in results] == list(jobs)
    status = {r.table: r.status for r in results}
    assert status == {"ipt": "ok", "ovst": "ok", "bad": "error", "ipt_order_no": "ok",
                      "opitemrece": "ok"}
    assert "boom" in next(r.error for r in results if r.table == "bad")
    pos = {event: i for i, event in enumerate(log)}
    assert pos[("end", "ipt")] < pos[("start", "ipt_order_no")]
    assert pos[("end", "ipt_order_no")] < pos[("start", "opitemrece")]
    starts = [i for i, (kind, _) in enumerate(log) if kind == "start"]
    assert starts[1] < log.index(("end", "ipt")) or starts[1] < log.index(("end", "ovst"))


def test_group_sequential_by_default():
    order = []

    def job(name):
        def run(dry):
            order.append((name, dry))
            return LoadResult(name, status="dry-run" if dry else "ok")
        return run

    results = migrate_group({"a": job("a"), "b": job("b")}, dry_run=True)
    assert order == [("a", True), ("b", True)]
    assert [r.status for r in results] == ["dry-run", "dry-run"]


def test_command_line_load_is_incremental(spark, sf001, capsys):
    import json
    import tempfile

    from carryover.__main__ import main

    target = tempfile.mkdtemp(prefix="cli-target-")
    args = ["load", "iptdiag", "--source", sf001, "--target", target, "--lo", "2024-01-01",
            "--hi", "2024-12-31"]
    main(args)
    first = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    main(args)
    second = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert first[-1]["table_name"] == "iptdiag" and first[-1]["inserted"] > 0
    assert second[-1]["inserted"] == 0 and second[-1]["missing_rows"] == 0
    history = spark.read.parquet(f"{target}/_audit")
    assert history.count() == 2


def test_sync_and_its_diagnosis_agree(spark):
    import tempfile

    from carryover.plans.jobs import diagnose_sync, sync_table
    from carryover.plans.spec import TargetSpec, schema_of
    from carryover.sources.targets import ParquetTarget

    # Made-up rows: one already loaded, one too long, one missing its name, one clean.
    schema = schema_of("id string, name string")
    target = ParquetTarget(spark, tempfile.mkdtemp(prefix="sync-") + "/t", schema)
    target.append(spark.createDataFrame([("1", "a")], "id string, name string"))
    source = spark.createDataFrame([("1", "a", "x"), ("2", "bb\x01", "y"), ("3", None, "z"),
                                    ("444444", "d", "w")], "id string, name string, extra string")
    spec = TargetSpec(name="t", schema=schema, key=("id",), not_null=("name",), lengths={"id": 3})
    reasons = {r["reason"]: (r["rows"], list(r["samples"]))
               for r in diagnose_sync(source, target, spec).collect()}
    assert reasons == {"ok": (1, ["2"]), "not_null:name": (1, ["3"]), "length:id": (1, ["444444"])}
    result = sync_table(source, target, spec)
    assert (result.missing_rows, result.inserted, result.rejected) == (3, 1, 2)
    assert any("extra" in w for w in result.warnings)
    assert sorted(tuple(r) for r in target.read().collect()) == [("1", "a"), ("2", "bb")]


def test_copy_skips_repeated_unique_values_and_fills_defaults(spark):
    from carryover.plans.jobs import sync_table
    from carryover.plans.spec import TargetSpec, copy_key, schema_of
    from carryover.session import work_path
    from carryover.sources.targets import ParquetTarget

    assert copy_key(target_unique=["u"], source_primary=["id"]) == ("id",)
    assert copy_key(source_unique=["s"], target_unique=["u"]) == ("u",)
    assert copy_key() == ()
    schema = schema_of("id string, u string, need string, origin string")
    target = ParquetTarget(spark, work_path(spark, "defaults"), schema)
    target.append(spark.createDataFrame([("1", "a", "x", "old")], schema))
    source = spark.createDataFrame(
        [("1", "a", "x"), ("2", "a", "x"), ("3", "b", None), ("4", "b", "x"), ("5", "b", "x"), ("6", None, "x"),
         ("7", None, "x")], "id string, u string, need string")
    spec = TargetSpec(name="t", schema=schema, key=("id",), unique_keys=(("u",),), not_null=("need",),
                      defaults={"origin": "new"})
    assert sync_table(source, target, spec, dry_run=True).missing_rows == 6
    result = sync_table(source, target, spec)
    assert (result.missing_rows, result.inserted, result.rejected, result.skipped) == (6, 3, 1, 2)
    assert sorted(tuple(r) for r in target.read().select("id", "origin").collect()) == [
        ("1", "old"), ("4", "new"), ("6", "new"), ("7", "new")]
    assert sync_table(source, target, spec).inserted == 0
