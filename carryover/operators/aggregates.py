"""Aggregations: list building, header roll-ups, child flags and reports.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so
a hot key is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.numbers import line_amount_or_zero


def sorted_list_text(column: str | Column, sep: str = ",") -> Column:
    """Aggregate: the non-NULL values sorted as text (binary order), repeats
    kept, joined by ``sep``; NULL when every input is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    values = F.array_sort(F.collect_list(c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def unordered_list_text(column: str | Column, sep: str = " , ") -> Column:
    """Aggregate: non-NULL values joined by ``sep`` in a fixed (sorted) order."""
    return sorted_list_text(column, sep)


def ordered_list_agg(df: DataFrame, keys: Sequence[str], column: str, out: str,
                     sep: str = ",", count: str | None = None) -> DataFrame:
    """One row per key with ``out`` = the sorted values joined by ``sep``."""
    aggs = [sorted_list_text(column, sep).alias(out)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def nested_list_agg(df: DataFrame, key: str, section: str, column: str, out: str,
                    item_sep: str = ", ", line_sep: str = "\r") -> DataFrame:
    """Per key: one ``section : a, b`` line per section (values sorted), the
    lines sorted and joined by ``line_sep``.  Two grouping steps, each with
    partial aggregation."""
    lines = (df.filter(F.col(section).isNotNull())
             .groupBy(key, section)
             .agg(sorted_list_text(column, item_sep).alias("__items"))
             .select(key, F.concat_ws(" : ", F.col(section), F.coalesce("__items", F.lit("")))
                     .alias("__line")))
    return lines.groupBy(key).agg(sorted_list_text("__line", line_sep).alias(out))


def rollup_lines(df: DataFrame, keys: Sequence[str | Column], staff: str, qty: str,
                 price: str, ids: str) -> DataFrame:
    """Line items to headers: smallest staff, line count, sum of price x qty
    with NULL as 0 (exact decimal), and the line ids sorted as text."""
    return df.groupBy(*keys).agg(
        F.min(staff).alias("entry_staff"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum(line_amount_or_zero(qty, price)).cast("decimal(38,4)").alias("amount"),
        sorted_list_text(ids, ",").alias("oldcode"))


def group_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``GROUP BY`` without aggregates."""
    return df.select(*cols).distinct()


def truncation_report(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per limited text column: its limit and the rows longer than it
    (code points).  One pass computes every count."""
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("max_length"),
                 F.col(c).cast("bigint").alias("rows_cut"))
        for c, n in limits.items()]))
    return counts.select(rows.alias("r")).select("r.*")


def table_counts(frames: Mapping[str, DataFrame], out: str = "rows") -> DataFrame:
    """One row per table with its exact row count (repeated rows included)."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias(out)).select(
        F.lit(name).alias("table_name"), out) for name, df in frames.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
