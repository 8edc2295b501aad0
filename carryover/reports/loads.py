"""Mapped loads of the hospital tables and the visit-group migration.

Each ``load_<table>`` job loads its table (after the tables its lookups
read) into fresh, empty targets in the shared work area and returns the rows
the load appended.  ``migrate_visit_group`` loads the whole visit group in
dependency order and records a status per table in a run history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.ranges import as_date
from carryover.plans.jobs import LoadResult, migrate_group, run_recipe
from carryover.plans.recipes.registry import RECIPES, VISIT_GROUP, with_dependencies
from carryover.plans.spec import LayeredTables
from carryover.reports._common import tables
from carryover.session import work_path
from carryover.sources.audit import append_audit, read_audit, run_summary
from carryover.sources.tables import TableSource
from carryover.sources.targets import ParquetTarget

YEAR_LO, YEAR_HI = "2024-01-01", "2024-12-31"


def load_tables(spark: SparkSession, source_dir: str | TableSource, names, lo=None,
                hi=None, dry_run: bool = False, count_source: bool = True,
                count_target: bool = True, target_root: str | None = None,
                parallelism: int = 1, charset: str | None = None,
                patient_numbers: tuple = (None, None)) -> tuple[list[LoadResult], dict]:
    """Load ``names`` in order; lookups see the targets loaded before them,
    then the source side (a folder or a table source).  Targets live under
    ``target_root`` (``<root>/<table>``, appended to on every run) or, by
    default, in fresh folders of the work area.  ``lo`` and ``hi`` are days and
    ``patient_numbers`` the bounds of the patient register; without them all
    rows are loaded.  A failing table is recorded
    and the rest still run."""
    as_date(lo), as_date(hi)  # raises unless they are days
    source = tables(spark, source_dir) if isinstance(source_dir, str) else source_dir
    targets: dict[str, ParquetTarget] = {}
    lookups = LayeredTables(targets, source)
    jobs = {}
    for name in names:
        recipe = RECIPES[name]
        path = f"{target_root.rstrip('/')}/{name}" if target_root else work_path(spark, name)
        target = ParquetTarget(spark, path, recipe.target.schema)

        def job(dry, recipe=recipe, target=target, name=name):
            a, b = patient_numbers if recipe.group == "master" else (lo, hi)
            result = run_recipe(recipe, source, target, a, b, lookups=lookups, dry_run=dry,
                                count_source=count_source, count_target=count_target,
                                charset=charset)
            targets[name] = target
            return result

        jobs[name] = job
    depends = {n: RECIPES[n].depends_on for n in names}
    return migrate_group(jobs, dry_run=dry_run, depends_on=depends,
                         parallelism=parallelism), targets


def load_table(spark: SparkSession, source_dir: str | TableSource, name: str, lo=None,
               hi=None) -> DataFrame:
    """The rows a first load of ``name`` appends (its lookup tables loaded first)."""
    results, _ = load_tables(spark, source_dir, with_dependencies(name), lo, hi,
                             count_source=False, count_target=False)
    last = results[-1]
    if last.status == "error":
        raise RuntimeError(f"{name}: {last.error}")
    return last.appended


def load_ovst(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "ovst", lo, hi)


def load_opdscreen(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "opdscreen", lo, hi)


def load_visit_pttype(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "visit_pttype", lo, hi)


def load_oapp(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "oapp", lo, hi)


def load_ipt(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "ipt", lo, hi)


def load_ipt_pttype(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "ipt_pttype", YEAR_LO, YEAR_HI)


def load_iptdiag(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "iptdiag", YEAR_LO, YEAR_HI)


def load_ipt_order_no(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "ipt_order_no", lo, hi)


def load_opitemrece(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "opitemrece", lo, hi)


def load_rcpt_print(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "rcpt_print", lo, hi)


def load_lab_head(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "lab_head", lo, hi)


def load_lab_order(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "lab_order", lo, hi)


def load_lab_order_service(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    return load_table(spark, source_dir, "lab_order_service", lo, hi)


def load_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "patient")


def migrate_visit_group(spark: SparkSession, source_dir: str, lo=None, hi=None,
                        audit_path: str | None = None, parallelism: int = 4) -> DataFrame:
    """Load the visit group in dependency order -- independent tables
    concurrently -- and return the run's history rows: one status and set of
    counts per table."""
    results, _ = load_tables(spark, source_dir, VISIT_GROUP, lo, hi, parallelism=parallelism)
    path = audit_path or work_path(spark, "audit")
    run_id = append_audit(spark, path, results)
    return read_audit(spark, path, limit=None).filter(F.col("run_id") == run_id)


DIAGNOSIS_TABLES = ("ovstdiag", "iptdiag", "ipt_pttype")


def _two_runs(spark: SparkSession, source_dir: str) -> str:
    """Load the diagnosis tables, then run the same load again (which finds
    nothing missing), recording both runs in one history."""
    path = work_path(spark, "audit")
    source = tables(spark, source_dir)
    targets: dict[str, ParquetTarget] = {
        n: ParquetTarget(spark, work_path(spark, n), RECIPES[n].target.schema) for n in DIAGNOSIS_TABLES}
    lookups = LayeredTables(targets, source)
    for _ in range(2):
        jobs = {n: (lambda dry, n=n: run_recipe(RECIPES[n], source, targets[n],
                                                 lookups=lookups, dry_run=dry))
                for n in DIAGNOSIS_TABLES}
        append_audit(spark, path, migrate_group(jobs))
    return path


def audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two recorded runs of the diagnosis loads, read back newest first."""
    return read_audit(spark, _two_runs(spark, source_dir))


def run_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-run totals over the history of two diagnosis-load runs."""
    return run_summary(read_audit(spark, _two_runs(spark, source_dir), limit=None))


def dry_run_visit_group(spark: SparkSession, source_dir: str, lo=None, hi=None,
                        parallelism: int = 4) -> DataFrame:
    """Dry run of the whole visit group: per table, the source rows in range
    and the rows a load would append, with status and warnings.  Nothing is
    written (the targets start empty, so every candidate counts as missing)."""
    results, _ = load_tables(spark, source_dir, VISIT_GROUP, lo, hi, dry_run=True,
                             parallelism=parallelism)
    rows = [(r.table, r.status, r.source_rows, r.missing_rows, list(r.warnings), r.error)
            for r in results]
    return spark.createDataFrame(rows, "table_name string, status string, source_rows bigint, "
                                       "missing_rows bigint, warnings array<string>, error string")
