"""Code crosswalks: translating source codes through target lookup tables.

A lookup table is first reduced to one row per match value (smallest return
value wins), so a join never multiplies rows.  The reduced table is an
aggregate of a code table; adaptive execution broadcasts it when its measured
size is under the broadcast threshold and falls back to a shuffle join
otherwise, so nothing is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.joins import left_join_spreading_nulls


def reduce_lookup(table: DataFrame, match: str, ret: str) -> DataFrame:
    """One row per non-empty match value: ``__m``, ``__r`` (smallest) and a
    ``__hit`` marker, so a match whose value is NULL is still a match."""
    return (table.filter(F.col(match).isNotNull() & (F.col(match) != ""))
            .groupBy(F.col(match).alias("__m"))
            .agg(F.min(ret).alias("__r"), F.lit(True).alias("__hit")))


def reduce_list_lookup(table: DataFrame, match: str, ret: str, sep: str = ",") -> DataFrame:
    """Like ``reduce_lookup`` but ``match`` holds a delimited list: one row per
    trimmed, non-empty token."""
    tokens = table.select(F.explode(F.split(F.col(match), _quote(sep))).alias("__tok"),
                          F.col(ret).alias("__ret"))
    tokens = tokens.select(F.trim("__tok").alias("__tok"), "__ret").filter(F.col("__tok") != "")
    return tokens.groupBy(F.col("__tok").alias("__m")).agg(
        F.min("__ret").alias("__r"), F.lit(True).alias("__hit"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def _apply(df: DataFrame, key: Column, reduced: DataFrame, out: str, mode: str,
           default, miss_flag: str | None) -> DataFrame:
    tmp = f"__key_{out}"
    # An empty code matches no more than a NULL one does: as NULL, its rows are spread too.
    probe = df.withColumn(tmp, F.when(key.cast("string") != "", key))
    joined = left_join_spreading_nulls(probe, reduced, tmp, "__m")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    if mode == "null":
        value = F.when(hit, F.col("__r"))
    elif mode == "keep":
        value = F.when(hit, F.col("__r")).otherwise(F.col(tmp))
    elif mode == "default":
        value = F.when(hit, F.col("__r")).otherwise(F.lit(default))
    else:
        raise ValueError(f"unknown lookup mode {mode!r}")
    cols = [value.alias(out)]
    if miss_flag:
        cols.append(F.when(~hit, F.col(tmp).cast("string")).alias(miss_flag))
    keep = [c for c in df.columns if c != out and c != miss_flag]
    return joined.select(*[F.col(c) for c in keep], *cols)


def lookup(df: DataFrame, column: str | Column, table: DataFrame, match: str, ret: str,
           out: str, mode: str = "null", default=None,
           miss_flag: str | None = None) -> DataFrame:
    """Translate a code; first (smallest) match wins, rows never multiply.

    ``mode``: ``"null"`` -- NULL, '' or no match gives NULL; ``"keep"`` -- an
    unmatched non-empty input keeps its value; ``"default"`` -- an unmatched
    or empty input takes ``default``.  A match whose value is NULL gives NULL
    in every mode.  ``miss_flag`` names a column holding each non-empty input
    that found no match (NULL otherwise), for the unmatched report.
    """
    key = F.col(column) if isinstance(column, str) else column
    return _apply(df, key, reduce_lookup(table, match, ret), out, mode, default, miss_flag)


def lookup_absent(df: DataFrame, column: str | Column, out: str, mode: str = "null",
                  default=None, miss_flag: str | None = None) -> DataFrame:
    """What ``lookup`` gives when the lookup table does not exist: nothing
    matches, so no join is planned at all."""
    key = F.col(column) if isinstance(column, str) else column
    if mode == "null":
        value = F.lit(None).cast("string")
    elif mode == "keep":
        value = F.nullif(key, F.lit(""))
    elif mode == "default":
        value = F.lit(default)
    else:
        raise ValueError(f"unknown lookup mode {mode!r}")
    cols = {out: value}
    if miss_flag:
        cols[miss_flag] = F.when(key.isNotNull() & (key != ""), key.cast("string"))
    return df.withColumns(cols)


def lookup_list(df: DataFrame, column: str | Column, table: DataFrame, match: str, ret: str,
                out: str, sep: str = ",", miss_flag: str | None = None) -> DataFrame:
    """Translate through a table whose match column holds delimited lists."""
    key = F.col(column) if isinstance(column, str) else column
    return _apply(df, key, reduce_list_lookup(table, match, ret, sep), out, "null", None,
                  miss_flag)


def lookup_chain(df: DataFrame, column: str | Column,
                 hops: Sequence[tuple[DataFrame, str, str]], out: str,
                 miss_flag: str | None = None) -> DataFrame:
    """Multi-hop translation.  A miss, a NULL result or an empty value going
    into any hop gives NULL; ``miss_flag`` holds each non-empty input that
    did not reach a value."""
    key = F.col(column) if isinstance(column, str) else column
    cur = df.withColumn(f"__chain_in_{out}", key)
    value_col = f"__chain_in_{out}"
    for i, (table, match, ret) in enumerate(hops):
        nxt = f"__chain_{out}_{i}"
        cur = _apply(cur, F.col(value_col), reduce_lookup(table, match, ret), nxt, "null",
                     None, None)
        value_col = nxt
    cur = cur.withColumn(out, F.col(value_col))
    if miss_flag:
        src = F.col(f"__chain_in_{out}")
        reached = src.isNotNull() & (src != "") & F.col(out).isNull()
        cur = cur.withColumn(miss_flag, F.when(reached, src.cast("string")))
    return cur.drop(*[c for c in cur.columns if c.startswith(f"__chain_{out}_")],
                    f"__chain_in_{out}")


def unmatched_report(inputs: Mapping[str, tuple[DataFrame, str]], table: DataFrame,
                     match: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per lookup, the number of distinct non-empty inputs without a match.

    ``inputs`` maps a lookup name to ``(frame, input column)``.  The inputs
    are reduced to distinct (lookup, value) pairs by partial aggregation,
    diffed against the match values with one anti-join and counted per
    lookup.  ``approximate`` uses HyperLogLog++ with relative error ``rsd``.
    """
    values = None
    for name, (frame, column) in inputs.items():
        part = frame.select(F.lit(name).alias("lookup"), F.col(column).cast("string").alias("value"))
        values = part if values is None else values.unionByName(part)
    values = values.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    keys = table.select(F.col(match).alias("value")).filter(F.col("value").isNotNull())
    misses = values.join(keys, "value", "left_anti")
    agg = (F.approx_count_distinct("value", rsd).cast("double") if approximate
           else F.count(F.lit(1)))
    counted = misses.groupBy("lookup").agg(agg.alias("unmatched"))
    spark = values.sparkSession
    names = spark.createDataFrame([(n,) for n in inputs], "lookup string")
    zero = F.lit(0.0) if approximate else F.lit(0).cast("bigint")
    return names.join(counted, "lookup", "left").select(
        "lookup", F.coalesce("unmatched", zero).alias("unmatched"))


def unsettled_codes(df: DataFrame, column: str, codes: DataFrame, code_column: str) -> DataFrame:
    """Source values that a code table doesn't translate to exactly one row:
    ``value``, ``matches`` in the code table and ``affected_rows``.  NULL and
    empty values need no code.  Values are counted before they are compared."""
    values = df.filter(F.col(column) != "").groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("affected_rows"))
    known = codes.groupBy(F.col(code_column).alias("value")).agg(F.count(F.lit(1)).alias("matches"))
    return (values.join(known, "value", "left").select("value", F.coalesce("matches", F.lit(0)).alias("matches"), "affected_rows")
            .filter("matches <> 1"))
