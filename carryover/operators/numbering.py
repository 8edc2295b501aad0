"""Gapless numbering: queue numbers, running numbers and surrogate keys.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task, and ``monotonically_increasing_id`` leaves gaps.  ``gapless_number``
does neither:

1. range-partition on (group, order) -- the partitioner samples the sort key,
   so even a group holding a third of all rows is split over many tasks --
   and sort within partitions;
2. tag each row with ``monotonically_increasing_id`` (partition index in the
   high bits, position in the low bits) and stage the result as Parquet in
   the shared work area, so the tags never change on recomputation;
3. count rows per (partition, group) -- a table of at most partitions +
   groups rows -- and turn the counts into running offsets;
4. add each row's position to its offset.

The result is the same for any partitioning and any retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.operators.reconcile import numeric_max
from carryover.session import stage

_POSITION_BITS = 33


def _sort_column(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def tag_in_order(df: DataFrame, order: Sequence[Column | str], group: Sequence[Column] = (),
                 partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by (group, order) and tag every row
    with ``__mid`` (partition index in the high bits, position in the low
    bits) and its group values ``__g0..``.  Stage the result before handing
    it to ``number_from_tags``: the tags are only stable once written."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gnames = [f"__g{i}" for i in range(len(group))]
    tagged = df.select("*", *[g.alias(name) for g, name in zip(group, gnames)])
    sort = [F.col(g).asc_nulls_last() for g in gnames] + [_sort_column(o) for o in order]
    return (tagged.repartitionByRange(n, *sort)
            .sortWithinPartitions(*sort)
            .withColumn("__mid", F.monotonically_increasing_id()))


def number_from_tags(staged: DataFrame, out: str, groups: int = 0, start: int = 1) -> DataFrame:
    """Turn staged ``__mid`` tags into numbers ``start..`` per group: count
    rows per (partition, group) -- at most partitions + groups rows -- take
    running offsets over that small table and add each row's position."""
    gnames = [f"__g{i}" for i in range(groups)]
    pid = F.shiftright("__mid", _POSITION_BITS)
    pos = F.col("__mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    counts = staged.groupBy(pid.alias("__pid"), *gnames).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min(pos).alias("__first_pos"))
    w = Window.partitionBy(*gnames).orderBy("__pid") if gnames else Window.orderBy("__pid")
    offsets = counts.select(
        "__pid", *gnames, "__first_pos",
        F.coalesce(F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    if not gnames:
        # At most one row per partition: a proven bound, safe to broadcast.
        offsets = F.broadcast(offsets)
    tagged = staged.withColumn("__pid", pid).withColumn("__pos", pos)
    joined = tagged.join(offsets.withColumnsRenamed(
        {"__pid": "__opid", **{g: f"__o{g}" for g in gnames}}),
        (tagged["__pid"] == F.col("__opid")) & _all_eq(tagged, gnames), "inner")
    number = (F.col("__off") + (F.col("__pos") - F.col("__first_pos")) + F.lit(start)).cast("bigint")
    helpers = {"__mid", "__pid", "__pos", *gnames}
    keep = [c for c in staged.columns if c != out and c not in helpers]
    return joined.select(*keep, number.alias(out))


def gapless_number(df: DataFrame, order: Sequence[Column | str], out: str,
                   group: Sequence[Column] = (), start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, restarting per
    ``group`` (expressions).  ``order`` must be a total order (end it with a
    unique column) for the numbers to be repeatable."""
    staged = stage(tag_in_order(df, order, group, partitions), "numbered")
    return number_from_tags(staged, out, len(group), start)


def _all_eq(tagged: DataFrame, gnames: Sequence[str]) -> Column:
    cond = F.lit(True)
    for g in gnames:
        cond = cond & tagged[g].eqNullSafe(F.col(f"__o{g}"))
    return cond


def daily_queue_number(df: DataFrame, ts: str, tie: str, out: str = "oqueue") -> DataFrame:
    """Arrival rank within each calendar day of ``ts`` (ties by ``tie``)."""
    return gapless_number(df, [F.col(ts).asc(), F.col(tie).asc()], out,
                          group=[F.to_date(ts)])


def running_number(df: DataFrame, order: Sequence[Column | str], out: str = "running_no",
                   start: int = 1) -> DataFrame:
    """1..n over the whole frame in ``order``, without gaps or repeats."""
    return gapless_number(df, order, out, start=start)


def continue_numbers(df: DataFrame, numbered: DataFrame, order: Sequence[Column | str], group: str,
                     out: str) -> DataFrame:
    """Number the rows of each ``group`` value after the highest number it has
    in ``numbered``, in ``order``.  A former column ``out`` may be part of the order."""
    fresh = gapless_number(df, order, "__next", group=[F.col(group)]).drop(out)
    kind = numbered.schema[out].dataType
    highest = numbered.groupBy(F.col(group).alias("__in")).agg(F.max(out).alias("__highest"))
    return (fresh.join(highest, F.col(group).eqNullSafe(F.col("__in")), "left")
            .withColumn(out, (F.coalesce("__highest", F.lit(0)) + F.col("__next")).cast(kind))
            .drop("__in", "__highest", "__next"))


def duplicate_count(df: DataFrame, column: str, out: str = "dup_count", within: Sequence[str] = ()) -> DataFrame:
    """How many rows share each row's value, and that of ``within``; NULLs form one group.

    Counted with a partial aggregate and joined back, instead of a window
    whose partition would hold every row of a hot value in one task.
    """
    names = {c: f"__dv{i}" for i, c in enumerate([column, *within])}
    counts = df.groupBy(*[F.col(c).alias(n) for c, n in names.items()]).agg(F.count(F.lit(1)).alias(out))
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(counts[n]) for c, n in names.items()])
    return df.join(counts, same, "inner").drop(*names.values())


def base_of(target: DataFrame, column: str) -> Column:
    """Scalar subquery: numeric maximum of a target column, 0 when empty."""
    agg = target.groupBy().agg(numeric_max(column, target.schema[column].dataType).alias("b"))
    return agg.scalar()


def base_value(target: DataFrame, column: str):
    """The numeric maximum of a target column (0 when empty), read once.

    A load fixes its base before it appends, so frames built from the
    staged rows keep their numbers after the target has grown."""
    agg = numeric_max(column, target.schema[column].dataType)
    return target.groupBy().agg(agg.alias("b")).first()["b"]


def pad_if_shorter(c: Column, width: int | None) -> Column:
    """Zero-pad to ``width`` only when shorter; never cut."""
    text = c.cast("string")
    if not width:
        return text
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def sequence_from_max(df: DataFrame, target: DataFrame, target_column: str,
                      order: Sequence[Column | str], out: str, pad: int | None = None,
                      as_text: bool = False) -> DataFrame:
    """Surrogate key ``max(target) + 1 .. n`` over the rows to load, gapless,
    optionally zero-padded text."""
    numbered = gapless_number(df, order, "__seq")
    value = (base_of(target, target_column) + F.col("__seq")).cast("decimal(38,0)")
    value = pad_if_shorter(value, pad) if (as_text or pad) else value.cast("bigint")
    return numbered.withColumn(out, value).drop("__seq")


def renumber_duplicates(df: DataFrame, number: str, running: str, dups: str,
                        out: str = "rcpno") -> DataFrame:
    """Repeated numbers go to book 9 with the running number (``9:<n>``);
    unique ones to book 99 without leading zeros (``99;<n>``, ``99;0`` when
    nothing is left or the number is NULL)."""
    stripped = F.regexp_replace(F.col(number), "^0+", "")
    unique_no = F.concat(F.lit("99;"), F.coalesce(F.nullif(stripped, F.lit("")), F.lit("0")))
    repeated_no = F.concat(F.lit("9:"), F.col(running).cast("string"))
    return df.withColumn(out, F.when(F.col(dups) > 1, repeated_no).otherwise(unique_no))
