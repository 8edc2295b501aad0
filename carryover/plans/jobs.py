"""Load jobs: dry-run compare, generic sync, mapped load, diagnose, group run.

Every job is one lazy plan from the source scan to the rows to append.  The
rows are staged once as Parquet in the shared work area (under the folder
named by ``spark.checkpoint.dir``); counts, the append and the returned frame
all read that stage, so appending cannot change what was computed and a lost
executor recomputes nothing that was already staged.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carryover.functions.text import clean_text
from carryover.operators.mapping import align_schema
from carryover.operators.diagnose import (Constraint, ForeignKey, MaxLength, NotNull,
                                          group_reasons, validate_rows)
from carryover.operators.numbering import (base_value, gapless_number, number_from_tags,
                                           pad_if_shorter, tag_in_order)
from carryover.operators.ranges import DateLike, date_range, require_fields
from carryover.operators.reconcile import (count_missing, dedupe_by_key, fetch_missing_rows, missing_keys,
                                           range_count)
from carryover.plans.cancel import Cancellation, writing
from carryover.plans.spec import Recipe, TargetSpec, sort_columns
from carryover.session import stage
from carryover.sources.tables import TableSource
from carryover.sources.targets import ParquetTarget, Target

MISS_PREFIX = "__miss_"


@dataclass
class LoadResult:
    """What one table's load did."""

    table: str
    status: str = "ok"
    source_rows: int | None = None
    target_rows: int | None = None
    missing_rows: int = 0
    inserted: int = 0
    rejected: int = 0
    skipped: int = 0
    appended: DataFrame | None = None
    rejects: DataFrame | None = None
    candidates: DataFrame | None = None
    unmatched: dict[str, int] = field(default_factory=dict)
    truncated: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)
    error: str | None = None
    seconds: float = 0.0

    def summary(self) -> dict:
        return {
            "table_name": self.table, "status": self.status,
            "source_rows": self.source_rows, "target_rows": self.target_rows,
            "missing_rows": self.missing_rows, "inserted": self.inserted,
            "failed": self.rejected, "skipped": self.skipped,
            "warnings": list(self.warnings), "error": self.error,
            "seconds": round(self.seconds, 3),
        }


def spec_constraints(spec: TargetSpec, lookups: TableSource | None = None) -> list[Constraint]:
    """The constraints a target declares, in check order."""
    out: list[Constraint] = [NotNull(c) for c in spec.not_null]
    out += [MaxLength(c, n) for c, n in spec.lengths.items() if c in spec.key]
    if lookups is not None:
        for col, (table, ref_col) in spec.foreign_keys.items():
            if lookups.has(table):
                out.append(ForeignKey(col, lookups.table(table), ref_col))
    return out


def clean_columns(df: DataFrame, spec: TargetSpec) -> DataFrame:
    """Text cleaning of a load: control characters, charset, length limits.

    Key columns are compared as stored, so they are never cut; an over-long
    key is rejected by validation instead."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and not f.name.startswith("__"):
            length = None if f.name in spec.key else spec.lengths.get(f.name)
            cols.append(clean_text(F.col(f.name), length, spec.charset).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _clean_keys(df: DataFrame, keys: Sequence[str], charset: str | None) -> DataFrame:
    text_keys = [k for k in keys if isinstance(df.schema[k].dataType, StringType)]
    if not text_keys:
        return df
    return df.withColumns({k: clean_text(F.col(k), None, charset) for k in text_keys})


def _unmatched_counts(staged: DataFrame) -> dict[str, int]:
    """Distinct unmatched inputs per lookup.  Only the misses are grouped, so
    rows that matched everywhere cost nothing."""
    names = [c for c in staged.columns if c.startswith(MISS_PREFIX)]
    if not names:
        return {}
    misses = staged.select(F.explode(F.filter(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in names]),
        lambda m: m["value"].isNotNull())).alias("miss")).select("miss.*").distinct()
    return {r["name"]: r["count"] for r in misses.groupBy("name").count().collect()}


def _truncation_counts(df: DataFrame, spec: TargetSpec) -> list[Column]:
    return [F.count_if(F.length(c) > n).alias(f"__cut_{c}")
            for c, n in spec.lengths.items() if c in df.columns and c not in spec.key]


def prepare_recipe(recipe: Recipe, source: TableSource, target: Target,
                   lookups: TableSource | None, lo: DateLike, hi: DateLike) -> dict:
    """Build the lazy plans of a mapped load up to the rows to write."""
    lookups = lookups or source
    extracted = recipe.extract(source, lo, hi)
    keys = list(recipe.fields)
    # Keys are cleaned (never cut) before the diff, so what is compared is
    # what is stored and a rerun finds every row it wrote.
    keyed = require_fields(_clean_keys(extracted, keys, recipe.target.charset), keys[0])
    deduped = dedupe_by_key(keyed, keys, sort_columns(recipe.order))
    diff_keys = keys
    if recipe.translate_key is not None:
        # The target stores translated key values: compare those.
        deduped = recipe.translate_key(deduped, lookups)
        diff_keys = list(recipe.target.key)
    current = target.read()
    missing = missing_keys(deduped, current, diff_keys, list(recipe.target.key), null_safe=True)
    mapped = recipe.finish(missing, lookups)
    return {"extracted": extracted, "current": current,
            "rows": clean_columns(mapped, recipe.target)}


def count_by_key(recipe: Recipe, extracted: DataFrame, current: DataFrame,
                 lookups: TableSource) -> tuple[int, int]:
    """The rows extracted and those a load would append.  Only the key decides, so
    the rows are grouped by it and no other column or lookup is read."""
    keys = list(recipe.fields)
    found = _clean_keys(extracted.select(*keys), keys, recipe.target.charset).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"))
    found = found.withColumn("__loadable", F.col(keys[0]) != "")
    diff_keys = keys
    if recipe.translate_key is not None:
        found, diff_keys = recipe.translate_key(found, lookups), list(recipe.target.key)
    return count_missing(found, current, diff_keys, list(recipe.target.key), "__rows", F.col("__loadable"))


def settle_collisions(validated: DataFrame, current: DataFrame, spec: TargetSpec) -> tuple[DataFrame, int]:
    """Keep, of valid rows that share a value of a unique key with the target or
    an earlier row, those that still fit, and count the others.  Refused rows
    never take a value away from a valid one; they all stay."""
    if not spec.unique_keys:
        return validated, 0
    validated = stage(validated, f"{spec.name}_rows")
    fits = F.size("violations") == 0
    settled = stage(without_collisions(validated.filter(fits), current, spec.unique_keys, [F.col(k) for k in spec.key])
                    .unionByName(validated.filter(~fits)), f"{spec.name}_rows")
    return settled, validated.count() - settled.count()


def stage_numbered(rows: DataFrame, recipe: Recipe, current: DataFrame) -> DataFrame:
    """Stage the rows to load and give them their surrogate numbers.

    The first ordering's numbers come from tags written in the same staging
    pass, so numbering costs no extra pass over the rows; any further
    ordering is numbered separately.  Numbers continue after the target's
    maximum; a rejected row keeps its number, leaving a gap."""
    rules = list(recipe.sequences)
    if not rules:
        return stage(rows, f"{recipe.name}_rows")
    first = rules[0].order
    staged = stage(tag_in_order(rows, sort_columns(first)), f"{recipe.name}_rows")
    numbered = number_from_tags(staged, "__seq")
    for rule in rules:
        if rule.order == first:
            seq = F.col("__seq")
        else:
            numbered = gapless_number(numbered, sort_columns(rule.order), "__seq2")
            seq = F.col("__seq2")
        base = F.lit(base_value(current, rule.column)).cast("decimal(38,0)")
        value = (base + seq).cast("decimal(38,0)")
        value = pad_if_shorter(value, rule.pad) if rule.pad else value.cast("bigint")
        numbered = numbered.withColumn(rule.column, value)
        numbered = numbered.drop("__seq2")
    return numbered.drop("__seq")


def run_recipe(recipe: Recipe, source: TableSource, target: Target,
               lo: DateLike = None, hi: DateLike = None, lookups: TableSource | None = None,
               dry_run: bool = False, reject_path: str | None = None,
               count_source: bool = True, count_target: bool = True,
               charset: str | None = None) -> LoadResult:
    """Mapped load: extract, keep the first row per key, diff against the
    whole target, map, number, clean, validate and append.

    With ``dry_run`` nothing is written and only the counts are filled.
    ``count_source`` and ``count_target`` turn off the two reporting counts
    (rows extracted, target rows in range), each an extra pass.  ``charset``
    names the target's encoding (``windows-874``) when it cannot hold all of
    Unicode: text then loses the characters it cannot store.
    """
    started = dt.datetime.now()
    if charset:
        recipe = dataclasses.replace(recipe, target=dataclasses.replace(recipe.target,
                                                                        charset=charset))
    result = LoadResult(recipe.name)
    lookups = lookups or source
    for name in recipe.lookup_tables:
        if not lookups.has(name):
            result.warnings.append(f"lookup table {name} absent: its columns are NULL")
    plans = prepare_recipe(recipe, source, target, lookups, lo, hi)
    if count_target:
        result.target_rows = _range_rows(plans["current"], recipe.target.date_column, lo, hi)
    rows = plans["rows"]
    if dry_run:
        extracted, result.missing_rows = count_by_key(recipe, plans["extracted"], plans["current"], lookups)
        result.source_rows = extracted if count_source else None
        result.status = "dry-run"
        result.seconds = (dt.datetime.now() - started).total_seconds()
        return result
    if count_source:
        result.source_rows = plans["extracted"].count()
    validated, result.skipped = settle_collisions(
        validate_rows(rows, spec_constraints(recipe.target, lookups)), plans["current"], recipe.target)
    staged = stage_numbered(validated, recipe, plans["current"])
    _fill_counts(result, staged, recipe.target)
    result.missing_rows += result.skipped
    accepted = staged.filter(F.size("violations") == 0)
    rejected = staged.filter(F.size("violations") > 0)
    if result.inserted:
        with writing():
            target.append(accepted)
    if reject_path and result.rejected:
        _keep_rejects(rejected, reject_path, list(recipe.target.key))
    result.appended = target.conform(accepted)
    result.rejects = rejected
    result.candidates = staged
    result.status = "partial" if result.rejected else "ok"
    result.seconds = (dt.datetime.now() - started).total_seconds()
    return result


def _keep_rejects(rejected: DataFrame, path: str, keys: list[str]) -> None:
    """Append refused rows with their first reason, unless an earlier run did."""
    rows = rejected.withColumn("reason", F.get(F.col("violations"), 0).getField("reason")).drop("violations")
    held = ParquetTarget(rows.sparkSession, path, rows.schema).read()
    new = stage(missing_keys(rows, held, [*keys, "reason"], null_safe=True), "rejects")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)


def _range_rows(current: DataFrame, column: str | None, lo: DateLike, hi: DateLike) -> int | None:
    row = range_count(current, column, lo, hi).first()
    return None if row is None else row["rows"]


def _fill_counts(result: LoadResult, staged: DataFrame, spec: TargetSpec) -> None:
    aggs = [F.count(F.lit(1)).alias("__n"),
            F.count_if(F.size("violations") > 0).alias("__rej")]
    aggs += _truncation_counts(staged, spec)
    row = staged.agg(*aggs).first()
    result.missing_rows = row["__n"]
    result.rejected = row["__rej"]
    result.inserted = row["__n"] - result.rejected
    for name, n in sorted(_unmatched_counts(staged).items()):
        result.unmatched[name[len(MISS_PREFIX):]] = n
        result.warnings.append(f"{n} distinct {name[len(MISS_PREFIX):]} inputs unmatched")
    for name in row.asDict():
        if name.startswith("__cut_") and row[name]:
            result.truncated[name[6:]] = row[name]


def diagnose_recipe(recipe: Recipe, source: TableSource, target: Target,
                    lo: DateLike = None, hi: DateLike = None,
                    lookups: TableSource | None = None,
                    constraints: Sequence[Constraint] | None = None,
                    sample_key: str = "hos_guid") -> DataFrame:
    """Why the rows a load would append would be refused, grouped by reason.

    Nothing is written.  All candidate rows are checked, not a sample."""
    plans = prepare_recipe(recipe, source, target, lookups, lo, hi)
    checks = list(constraints) if constraints is not None else spec_constraints(recipe.target, lookups)
    return group_reasons(validate_rows(plans["rows"], checks), sample_key)


def diagnose_sync(source: DataFrame, target: Target, spec: TargetSpec,
                  source_date: str | None = None, lo: DateLike = None, hi: DateLike = None,
                  sample_key: str | None = None) -> DataFrame:
    """Why the rows a generic sync would append would be refused, grouped by
    reason with counts and samples.  The rows are built exactly as the sync
    builds them (aligned, cleaned); nothing is written."""
    keys = list(spec.key)
    in_range = date_range(source, source_date, lo, hi) if source_date and source_date in source.columns else source
    shared, _, _ = align_schema(in_range, spec.schema, defaults=spec.defaults)
    missing = missing_keys(shared, target.read(), keys, null_safe=True)
    cleaned = clean_columns(missing, spec)
    return group_reasons(validate_rows(cleaned, spec_constraints(spec)), sample_key or keys[0])


def diagnose_copy(source: DataFrame, target: Target, key: str,
                  constraints: Sequence[Constraint]) -> DataFrame:
    """Why a stricter target would refuse the rows it lacks, by reason with
    counts and samples.  Values are judged as the source holds them, before any
    conversion.  Nothing is written."""
    missing = missing_keys(source, target.read(), [key], null_safe=True)
    return group_reasons(validate_rows(missing, constraints), key)


def compare_table(src: DataFrame, tgt: DataFrame, src_keys: Sequence[str],
                  tgt_keys: Sequence[str] | None = None, src_date: str | None = None,
                  tgt_date: str | None = None, lo: DateLike = None,
                  hi: DateLike = None) -> DataFrame:
    """Dry run of a generic load: one row of source, target and missing
    counts; nothing is written.  The diff uses the whole target."""
    in_range = date_range(src, src_date, lo, hi) if src_date else src
    missing = missing_keys(in_range.select(*src_keys), tgt.select(*(tgt_keys or src_keys)),
                           src_keys, tgt_keys)
    source_rows = in_range.groupBy().agg(F.count(F.lit(1)).alias("source_rows"))
    target_rows = range_count(tgt, tgt_date, lo, hi).withColumnRenamed("rows", "target_rows")
    missing_rows = missing.groupBy().agg(F.count(F.lit(1)).alias("missing_rows"))
    return source_rows.select(
        "source_rows", target_rows.scalar().alias("target_rows"),
        missing_rows.scalar().alias("missing_rows"))


def without_collisions(rows: DataFrame, current: DataFrame, unique_keys: Sequence[Sequence[str]],
                       order: Sequence[Column]) -> DataFrame:
    """The rows that inserting one by one in ``order`` would accept.

    A row is refused when the target or an earlier accepted row has the same
    value of any unique key; NULL values never collide.  Each round accepts
    the rows that come first on all their keys and drops those that collide
    with them, until none are left.
    """
    left = rows
    for keys in unique_keys:
        left = missing_keys(left, current, list(keys))
    left = stage(left.withColumn("__row", F.monotonically_increasing_id()), "candidates")
    accepted = None
    while True:
        marked = left
        for i, keys in enumerate(unique_keys):
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            # rows with a NULL key value can't collide and must not share a window
            window = Window.partitionBy(*keys, F.when(~complete, F.col("__row"))).orderBy(*order, "__row")
            marked = marked.withColumn(f"__first{i}", F.row_number().over(window) == 1)
        flags = [f"__first{i}" for i in range(len(unique_keys))]
        marked = stage(marked.withColumn("__ok", reduce(lambda a, b: a & b, [F.col(f) for f in flags]))
                       .drop(*flags), "candidates")
        winners = marked.filter("__ok").drop("__ok")
        accepted = winners if accepted is None else accepted.unionByName(winners)
        left = marked.filter("not __ok").drop("__ok")
        for keys in unique_keys:
            left = missing_keys(left, winners, list(keys))
        left = stage(left, "candidates")
        if left.isEmpty():
            return accepted.drop("__row")


def append_missing(rows: DataFrame, target: Target, unique_keys: Sequence[Sequence[str]],
                   order: Sequence[Column]) -> LoadResult:
    """Insert rows in ``order``, skipping any that collide on any unique key
    with the target or with a row inserted before.  A second run inserts
    nothing.  The skipped count is reported."""
    result = LoadResult("append")
    accepted = without_collisions(rows, target.read(), unique_keys, order)
    staged = stage(target.conform(accepted), "append_rows")
    result.missing_rows = rows.count()
    result.inserted = staged.count()
    result.skipped = result.missing_rows - result.inserted
    if result.inserted:
        with writing():
            target.append(staged)
    result.appended = staged
    return result


def sync_table(source: DataFrame, target: Target, spec: TargetSpec,
               source_date: str | None = None, lo: DateLike = None, hi: DateLike = None,
               key: Sequence[str] | None = None, dry_run: bool = False,
               one_per_key: bool = False) -> LoadResult:
    """Generic copy of a same-named table.

    Columns both sides share are copied; source-only columns are reported and
    left out, target-only columns take their default, else NULL, and columns
    the target computes are never written.  The two sides are compared by their
    keys alone; whole rows are read only where the target lacks them.  Without a date column the whole
    table is compared.  Rows whose key the whole target lacks are cleaned
    (control characters, charset, lengths), validated and appended in key
    order; rows that repeat a value of a unique key are skipped.  ``one_per_key``
    writes full rows that the source repeats once.  ``dry_run`` only counts.
    """
    started = dt.datetime.now()
    keys = list(key or spec.key)
    if not keys:
        raise ValueError(f"{spec.name}: a table without a key cannot be synced")
    result = LoadResult(spec.name)
    _, source_only, target_only = align_schema(source, spec.schema, spec.generated)
    source_only = [c for c in source_only if c not in spec.generated]
    target_only = [c for c in target_only if c not in spec.defaults]
    if source_only:
        result.warnings.append("source-only columns not copied: " + ", ".join(source_only))
    if target_only:
        result.warnings.append("target-only columns left NULL: " + ", ".join(target_only))
    if source_date and source_date not in source.columns:
        result.warnings.append(f"date column {source_date} unknown: whole table compared")
        source_date = None
    in_range = date_range(source, source_date, lo, hi) if source_date else source
    shared, _, _ = align_schema(in_range, spec.schema, spec.generated, spec.defaults)
    current = target.read()
    result.source_rows = in_range.count()
    result.target_rows = _range_rows(current, spec.date_column, lo, hi)
    missing = missing_keys(shared.select(*keys), current.select(*keys), keys, null_safe=True)
    if dry_run:
        result.missing_rows = missing.count()
        result.status = "dry-run"
        result.seconds = (dt.datetime.now() - started).total_seconds()
        return result
    rows = fetch_missing_rows(shared, stage(missing.distinct(), f"{spec.name}_keys"), keys)
    if one_per_key:
        rows = rows.dropDuplicates(keys)
    settled, result.skipped = settle_collisions(
        validate_rows(clean_columns(rows, spec), spec_constraints(spec)), current, dataclasses.replace(spec, key=tuple(keys)))
    staged = stage(settled, f"{spec.name}_rows")
    _fill_counts(result, staged, spec)
    result.missing_rows += result.skipped
    accepted = staged.filter(F.size("violations") == 0)
    if result.inserted:
        with writing():
            target.append(accepted)
    result.appended = target.conform(accepted)
    result.rejects = staged.filter(F.size("violations") > 0)
    result.status = "partial" if result.rejected else "ok"
    result.seconds = (dt.datetime.now() - started).total_seconds()
    return result


def migrate_group(jobs: Mapping[str, callable], dry_run: bool = False,
                  depends_on: Mapping[str, Sequence[str]] | None = None,
                  parallelism: int = 1, cancellation: Cancellation | None = None) -> list[LoadResult]:
    """Run table jobs in the given (dependency) order.  One failure does not
    stop the rest; each table gets a status: ok, dry-run, partial or error.
    A table whose dependency failed is not run, because it would be loaded
    without the codes it looks up there; it gets the status error too.

    With ``parallelism`` > 1, tables whose dependencies (``depends_on``, among
    the jobs given) have finished run concurrently as separate Spark jobs,
    so small tables share the cluster instead of queueing; a table still
    starts only after every table it looks codes up in.  Results come back
    in the given order.

    ``cancellation`` lets another thread stop the run.  The tables in progress
    and those not started get the status cancelled and write nothing more; a
    later run of the same group completes the load."""
    names = list(jobs)
    deps = {n: [d for d in (depends_on or {}).get(n, ()) if d in jobs] for n in names}

    results: dict[str, LoadResult] = {}

    def run_one(name: str) -> LoadResult:
        started = dt.datetime.now()
        if cancellation and cancellation.requested:
            return LoadResult(name, status="cancelled")
        failed = [d for d in deps[name] if results[d].status == "error"]
        if failed:
            return LoadResult(name, status="error", error=f"not run: {', '.join(failed)} failed")
        try:
            with cancellation.watch() if cancellation else nullcontext():
                res = jobs[name](dry_run)
        except Exception as exc:  # a failed table is recorded, the group goes on
            stopped = cancellation is not None and cancellation.requested
            res = LoadResult(name, status="cancelled" if stopped else "error",
                             error=None if stopped else f"{type(exc).__name__}: {exc}")
        res.table = name
        if not res.seconds:
            res.seconds = (dt.datetime.now() - started).total_seconds()
        return res

    if parallelism <= 1:
        for name in names:
            results[name] = run_one(name)
        return list(results.values())
    from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

    running = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        pending = list(names)
        while pending or running:
            for name in [n for n in pending if all(d in results for d in deps[n])]:
                if len(running) >= parallelism:
                    break
                pending.remove(name)
                running[pool.submit(run_one, name)] = name
            done, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for fut in done:
                results[running.pop(fut)] = fut.result()
    return [results[n] for n in names]


def group_report(spark: SparkSession, results: Sequence[LoadResult],
                 keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table of a group run: the key it was compared on, its status
    and its counts, which are NULL for a table in error."""
    rows = [(r.table, None, r.status, None, None, None, None) if r.status == "error" else
            (r.table, ",".join(keys[r.table]), r.status, r.source_rows, r.missing_rows, r.inserted, r.rejected)
            for r in results]
    return spark.createDataFrame(rows, "table string, key string, status string, source_rows bigint, "
                                       "missing_rows bigint, inserted bigint, failed bigint")
