"""Outpatient diagnosis loads: first load, rerun, day-by-day catch-up,
diagnosis of refusals and quarantine of bad rows.

Each job starts from an empty ``ovstdiag`` target in a fresh folder of the
shared work area and reads the source and the ``doctor`` lookup from
``source_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.operators.diagnose import ForeignKey, MaxLength, NotNull, validate_rows
from carryover.operators.diagnose import group_reasons
from carryover.plans.jobs import prepare_recipe, run_recipe
from carryover.plans.recipes import ovstdiag
from carryover.reports._common import tables
from carryover.session import stage, work_path
from carryover.sources.targets import ParquetTarget

YEAR_LO, YEAR_HI = "2024-01-01", "2024-12-31"
OUTPUT = ["ovst_diag_id", "vn", "icd10", "hn", "vstdate", "vsttime", "diagtype", "doctor",
          "hos_guid", "staff"]


def empty_target(spark: SparkSession, name: str = "ovstdiag") -> ParquetTarget:
    return ParquetTarget(spark, work_path(spark, name), ovstdiag.SCHEMA)


def load_ovstdiag(spark: SparkSession, source_dir: str, lo: str = YEAR_LO,
                  hi: str = YEAR_HI) -> DataFrame:
    """Rows a first diagnosis load appends to an empty target."""
    source = tables(spark, source_dir)
    result = run_recipe(ovstdiag.RECIPE, source, empty_target(spark), lo, hi)
    return result.appended.select(*OUTPUT)


def rerun_noop_ovstdiag(spark: SparkSession, source_dir: str, lo: str = YEAR_LO,
                        hi: str = YEAR_HI) -> DataFrame:
    """Load twice on unchanged data: the second run finds nothing missing and
    appends nothing, and the target is unchanged row for row."""
    source = tables(spark, source_dir)
    target = empty_target(spark)
    first = run_recipe(ovstdiag.RECIPE, source, target, lo, hi, count_source=False)
    before = stage(target.read(), "ovstdiag_before")
    second = run_recipe(ovstdiag.RECIPE, source, target, lo, hi, count_source=False)
    after = target.read()
    changed = before.exceptAll(after).count() + after.exceptAll(before).count()
    if changed:
        raise AssertionError(f"rerun changed {changed} target rows")
    rows = [(1, first.missing_rows, first.inserted), (2, second.missing_rows, second.inserted)]
    return spark.createDataFrame(rows, "run int, missing_rows bigint, appended bigint")


def incremental_daily_ovstdiag(spark: SparkSession, source_dir: str,
                               lo: str = "2024-03-01", hi: str = "2024-03-31") -> DataFrame:
    """Load one day at a time over the range, then rerun the whole range.

    Each daily run numbers its rows after the target's current maximum, so
    ids rise with the day that wrote them; the final run appends nothing
    because every key of the range is already there.
    """
    source = tables(spark, source_dir)
    target = empty_target(spark)
    day = dt.date.fromisoformat(lo)
    last = dt.date.fromisoformat(hi)
    while day <= last:
        run_recipe(ovstdiag.RECIPE, source, target, day, day, count_source=False,
                   count_target=False)
        day += dt.timedelta(days=1)
    final = run_recipe(ovstdiag.RECIPE, source, target, lo, hi, count_source=False)
    if final.inserted:
        raise AssertionError(f"final rerun appended {final.inserted} rows")
    return target.read().select(*[c for c in OUTPUT if c != "ovst_diag_id"], "ovst_diag_id")


def resume_ovstdiag(spark: SparkSession, source_dir: str, target: ParquetTarget,
                    lo: str = YEAR_LO, hi: str = YEAR_HI) -> DataFrame:
    """Finish a load whose earlier run stopped part way: rows already in the
    target are skipped by the key diff and numbering continues after the
    target's maximum.  Returns the finished target."""
    run_recipe(ovstdiag.RECIPE, tables(spark, source_dir), target, lo, hi, count_source=False)
    return target.read().select(*[c for c in OUTPUT if c != "ovst_diag_id"], "ovst_diag_id")


def _constraints(source) -> list:
    return [NotNull("hn"), NotNull("icd10"), MaxLength("icd10", 6),
            ForeignKey("doctor", source.table("doctor"), "code")]


def _candidates(spark: SparkSession, source_dir: str, lo: str, hi: str) -> tuple:
    source = tables(spark, source_dir)
    plans = prepare_recipe(ovstdiag.RECIPE, source, empty_target(spark), None, lo, hi)
    return source, plans["rows"]


def diagnose_ovstdiag(spark: SparkSession, source_dir: str, lo: str = YEAR_LO,
                      hi: str = YEAR_HI) -> DataFrame:
    """Why the rows a first load would append would be refused: one row per
    reason with its count and the five smallest row keys.  Writes nothing."""
    source, rows = _candidates(spark, source_dir, lo, hi)
    return group_reasons(validate_rows(rows, _constraints(source)), "hos_guid")


def quarantine_rejects_ovstdiag(spark: SparkSession, source_dir: str, lo: str = YEAR_LO,
                                hi: str = YEAR_HI) -> DataFrame:
    """Split candidates into accepted rows, appended to the target, and
    rejected rows, written to a reject table with their first violated
    constraint.  Every candidate is returned once with its verdict."""
    source = tables(spark, source_dir)
    target = empty_target(spark)
    reject_path = work_path(spark, "ovstdiag_rejects")
    recipe = ovstdiag.STRICT_RECIPE
    result = run_recipe(recipe, source, target, lo, hi, reject_path=reject_path,
                        count_source=False)
    staged = result.candidates
    if result.inserted + result.rejected != result.missing_rows:
        raise AssertionError("accepted + rejected differs from candidates")
    return staged.select(
        "hos_guid", "vn", "icd10", (F.size("violations") == 0).alias("accepted"),
        F.get(F.col("violations"), 0).getField("reason").alias("reason"))


# Reference SQL (DuckDB) for the rows a first diagnosis load appends.
LOAD_OVSTDIAG_SQL = r"""
WITH c AS (
  SELECT strftime(v.visit_begin_visit_time, '%y') || lpad(v.visit_vn, 10, '0') AS vn,
         replace(d.diag_icd10_number, '.', '') AS icd10,
         v.visit_hn AS hn,
         CAST(v.visit_begin_visit_time AS DATE) AS vstdate,
         strftime(v.visit_begin_visit_time, '%H:%M:%S') AS vsttime,
         d.f_diag_icd10_type_id AS diagtype,
         d.diag_icd10_staff_doctor AS staff_src,
         d.t_diag_icd10_id AS hos_guid
  FROM t_diag_icd10 d JOIN t_visit v ON d.diag_icd10_vn = v.t_visit_id
  WHERE v.visit_begin_visit_time >= TIMESTAMP '2024-01-01'
    AND v.visit_begin_visit_time < TIMESTAMP '2025-01-01'
), k AS (
  SELECT * FROM c WHERE vn IS NOT NULL AND vn <> ''
  QUALIFY row_number() OVER (PARTITION BY vn, icd10 ORDER BY hos_guid) = 1
)
SELECT row_number() OVER (ORDER BY hos_guid) AS ovst_diag_id,
       regexp_replace(vn, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS vn,
       regexp_replace(icd10, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS icd10,
       regexp_replace(hn, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS hn,
       vstdate, vsttime, diagtype,
       (SELECT min(code) FROM doctor WHERE oldcode = k.staff_src) AS doctor,
       hos_guid, CAST(NULL AS VARCHAR) AS staff
FROM k
"""
