"""Joins: semi-join scoping, role joins, top-1 per parent, as-of backfill and
scalar picks.

Children are always reduced to at most one row per parent key *before* they
meet the parent, so a parent row is never multiplied and the shuffle carries
the reduced child rather than every child row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.functions.dates import ntz_micros


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str,
                              right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, with rows whose
    key is NULL spread over many shuffle partitions.

    A NULL key never matches, but a sort-merge join still hashes every
    NULL-key row to the same partition; when most links are NULL that one
    task would hold them all.  A second join column -- a row hash for NULL
    keys, 0 otherwise (and 0 for every real key on the right) -- spreads them
    without changing which rows match.  ``right_key`` is dropped from the
    result."""
    salt = F.when(F.col(left_key).isNull(), F.xxhash64(*[F.col(c) for c in left.columns])
                  ).otherwise(F.lit(0))
    lhs = left.withColumn("__spread", salt)
    # 0 for every key, but computed from it: a constant, also one that Spark infers
    # for keys that can't be NULL, would be folded into a filter and the join would
    # hash on the key alone.
    rhs = right.withColumn("__spread_r", F.least(F.length(F.col(right_key).cast("string")), F.lit(0)).cast("bigint"))
    cond = (lhs[left_key] == rhs[right_key]) & (lhs["__spread"] == rhs["__spread_r"])
    return lhs.join(rhs, cond, "left").drop("__spread", "__spread_r", right_key)


def _attach(parent: DataFrame, reduced: DataFrame, parent_key: str, child_key: str,
            null_links: bool) -> DataFrame:
    """Left join each parent row to its one reduced child row.

    A key that is never NULL needs no spreading.  The parent then stays
    partitioned by it, and further children join without another shuffle."""
    if null_links:
        return left_join_spreading_nulls(parent, reduced, parent_key, child_key)
    return parent.join(reduced, parent[parent_key] == reduced[child_key], "left").drop(child_key)


def semi_join_scope(child: DataFrame, parent: DataFrame, on: Sequence[str] | Column,
                    parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose parent passes the parent's filters (``IN`` subquery)."""
    if isinstance(on, Column):
        return child.join(parent, on, "left_semi")
    if parent_keys is None:
        return child.join(parent.select(*on), list(on), "left_semi")
    renamed = parent.select(*[F.col(p).alias(c) for c, p in zip(on, parent_keys)])
    return child.join(renamed, list(on), "left_semi")


def role_self_join(df: DataFrame, dim: DataFrame, dim_key: str,
                   roles: Mapping[str, tuple[str, Mapping[str, str]]]) -> DataFrame:
    """Join one dimension in several roles.

    ``roles`` maps a role name to ``(link column in df, {dim column: output
    column})``.  Each role is a left join on a reduced, aliased copy of the
    dimension, so unmatched or NULL links give NULLs and rows never multiply
    as long as ``dim_key`` is unique.  Links that are mostly NULL (parents)
    are spread over the shuffle rather than sent to one task.
    """
    out = df
    for role, (link, columns) in roles.items():
        sub = dim.select(F.col(dim_key).alias(f"__{role}_key"),
                         *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = left_join_spreading_nulls(out, sub, link, f"__{role}_key")
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (``row_number() = 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def top1_join(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
              order: Sequence[Column], columns: Mapping[str, str],
              where: Column | None = None, null_links: bool = True) -> DataFrame:
    """Left join each parent row to its first child in ``order``.

    The ``LATERAL (... ORDER BY ... LIMIT 1)`` of SQL, written as a ranked
    child (``row_number() = 1`` per key) joined once.  ``columns`` maps child
    columns to output names.  Pass ``null_links=False`` when ``parent_key`` is
    the parent's own id: several children then share one shuffle of the parent.
    Where none of the columns is used, as in a count, Spark leaves the join out.
    """
    c = child if where is None else child.filter(where)
    # the grouping changes no row, but tells Spark that a parent meets one child at most
    best = first_per_key(c, [child_key], order).groupBy(F.col(child_key).alias("__top1_key")).agg(
        *[F.first(src).alias(dst) for src, dst in columns.items()])
    return _attach(parent, best, parent_key, "__top1_key", null_links)


def first_and_last_by_time(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                           ts: str, column: str, first: str, last: str,
                           null_links: bool = True) -> DataFrame:
    """Left join each parent row to ``column`` of its earliest child (NULL
    times last) and of its latest child (a NULL time counts as latest); ties
    go to the smallest value, NULL last.

    One partial aggregate (``min_by`` with an ordering struct, combined in
    each map task before the shuffle) computes both ends, so a key with very
    many children costs one row per map task in the shuffle.  ``null_links`` is
    that of ``top1_join``."""
    t = F.col(ts)
    v = F.col(column)
    micros = ntz_micros(t)
    tie = [v.isNull(), v]
    first_key = F.struct(t.isNull(), micros, *tie)
    last_key = F.struct(t.isNotNull(), -micros, *tie)
    ends = child.groupBy(F.col(child_key).alias("__fl_key")).agg(
        F.min_by(v, first_key).alias(first), F.min_by(v, last_key).alias(last))
    return _attach(parent, ends, parent_key, "__fl_key", null_links)


def scalar_pick(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                column: str, out: str = "value", flag: str | None = None) -> DataFrame:
    """Attach any one child value (the smallest, for repeatability), NULL if
    none; ``flag`` names an optional 'has any child' column."""
    aggs = [F.min(column).alias(out)]
    if flag:
        aggs.append(F.lit(True).alias(flag))
    picked = child.groupBy(F.col(child_key).alias("__pick_key")).agg(*aggs)
    joined = left_join_spreading_nulls(parent, picked, parent_key, "__pick_key")
    if flag:
        joined = joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return joined


def asof_latest_before_day(probes: DataFrame, history: DataFrame, by: str,
                           probe_day: Column, history_ts: str, history_id: str,
                           out: str) -> DataFrame:
    """For each probe, the ``history_id`` of the latest history row of the
    same ``by`` key strictly before midnight of ``probe_day``; ties on time go
    to the largest id; NULL times never qualify.

    Skew-safe as-of join.  History is first reduced with a partial aggregate
    to its last row per (key, calendar day), and probes to their distinct
    (key, day) pairs, so the window that carries the latest value forward
    holds at most two rows per key and calendar day however many rows a hot
    key has.  Probes sort before history rows of the same day, which makes
    "before midnight" strict.
    """
    hist = (history.filter(F.col(history_ts).isNotNull() & F.col(by).isNotNull())
            .groupBy(F.col(by).alias("__by"), F.to_date(history_ts).alias("__day"))
            .agg(F.max(F.struct(F.col(history_ts), F.col(history_id))).alias("__best"))
            .select("__by", "__day", F.lit(1).alias("__side"),
                    F.col("__best").getField(history_id).alias("__val")))
    days = (probes.select(F.col(by).alias("__by"), probe_day.alias("__day"))
            .filter(F.col("__by").isNotNull() & F.col("__day").isNotNull())
            .distinct()
            .select("__by", "__day", F.lit(0).alias("__side"), F.lit(None).cast("string").alias("__val")))
    w = (Window.partitionBy("__by").orderBy("__day", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (days.unionByName(hist)
               .withColumn("__asof", F.last("__val", ignorenulls=True).over(w))
               .filter(F.col("__side") == 0)
               .select("__by", "__day", "__asof"))
    joined = probes.withColumn("__pday", probe_day)
    cond = (joined[by] == carried["__by"]) & (joined["__pday"] == carried["__day"])
    return (joined.join(carried, cond, "left")
            .withColumnRenamed("__asof", out)
            .drop("__by", "__day", "__pday"))
