"""Command line: run loads and reports against Parquet folders.

    python -m carryover load ovstdiag --source /data/src --target /data/tgt \\
        --lo 2024-01-01 --hi 2024-01-31 [--dry-run]
    python -m carryover group --source /data/src --target /data/tgt --lo ... --hi ...
    python -m carryover report reconcile_counts_by_day --source /data/src [--out /path]

Targets are Parquet folders ``<target>/<table>``; a rerun appends only rows
whose keys they lack.  The run history is appended to ``<target>/_audit``.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from carryover.plans.recipes.registry import RECIPES, VISIT_GROUP, with_dependencies
from carryover.reports.loads import load_tables
from carryover.sources.audit import append_audit

REPORT_MODULES = ("reconciliation", "filters", "crosswalks", "links", "rollups", "numbering",
                  "cleaning", "quality", "diagnosis_loads", "streams", "loads")


def find_report(name: str):
    for module in REPORT_MODULES:
        mod = importlib.import_module(f"carryover.reports.{module}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="carryover")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load one table (and the tables its lookups read)")
    load.add_argument("table", choices=sorted(RECIPES))
    group = sub.add_parser("group", help="load the visit group in dependency order")
    for p in (load, group):
        p.add_argument("--source", required=True)
        p.add_argument("--target", required=True)
        p.add_argument("--lo", help="first day, YYYY-MM-DD")
        p.add_argument("--hi", help="last day, YYYY-MM-DD")
        p.add_argument("--hn-lo", help="smallest patient number, for the patient register")
        p.add_argument("--hn-hi", help="largest patient number")
        p.add_argument("--dry-run", action="store_true")
        p.add_argument("--parallel", type=int, default=4,
                       help="tables loaded at once when their lookups allow (default 4)")
        p.add_argument("--charset", help="target text encoding, e.g. windows-874")
    report = sub.add_parser("report", help="run a named report over a source folder")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("carryover").getOrCreate()
    if args.command == "report":
        df = find_report(args.name)(spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            for row in df.toLocalIterator():
                print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))
        return
    names = with_dependencies(args.table) if args.command == "load" else list(VISIT_GROUP)
    results, _ = load_tables(spark, args.source, names, args.lo, args.hi, dry_run=args.dry_run,
                             target_root=args.target, parallelism=args.parallel,
                             charset=args.charset, patient_numbers=(args.hn_lo, args.hn_hi))
    append_audit(spark, f"{args.target.rstrip('/')}/_audit", results)
    for r in results:
        print(json.dumps(r.summary()))


if __name__ == "__main__":
    main()
