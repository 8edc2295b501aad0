"""What tables don't declare, found in their rows: keys and links."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carryover.session import stage

#: Sketches of this size (as a power of two) are off by 1.6 %, and by 10 % practically never.
_SKETCH_SIZE, _TOLERANCE = 12, 0.1
_PER_PASS = 200


def _repeats(rows: DataFrame, columns: Sequence[str]) -> bool:
    return not rows.groupBy(*[F.col(f"`{c}`") for c in columns]).count().filter("count > 1").isEmpty()


def find_key(df: DataFrame, exclude: Sequence[str] = (), distinct: bool = False) -> tuple[str, ...]:
    """A smallest set of columns without NULLs whose combined values never
    repeat; of equally small sets the one whose columns stand earliest; () if
    there is none.  Full rows that repeat count once; ``distinct`` tells that none do.

    Sets are searched by size.  One pass over the table sketches how many
    distinct values the sets of a size have; only those that may have one for
    each row are then checked exactly.
    """
    rows = df if distinct else stage(df.distinct(), "distinct_rows")
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    filled = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == counts["n"] and c not in exclude]
    for size in range(1, len(filled)):
        # most keys are one column: all columns are compared only where none is
        if size == 2 and _repeats(rows, filled):  # then no part of them is unique either
            return ()
        sets = list(combinations(filled, size))
        for first in range(0, len(sets), _PER_PASS):
            some = sets[first:first + _PER_PASS]
            sketched = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(
                F.xxhash64(*[F.col(f"`{c}`") for c in s]), F.lit(_SKETCH_SIZE))) for s in some]).first()
            for i, columns in enumerate(some):
                if sketched[i] >= (1 - _TOLERANCE) * counts["n"] and not _repeats(rows, columns):
                    return columns
    if len(filled) < 3 and (not filled or _repeats(rows, filled)):
        return ()
    return tuple(filled)


def find_links(tables: Mapping[str, DataFrame], parents: Sequence[str], least: float = 0.5) -> DataFrame:
    """Text columns of ``tables`` of whose distinct values at least the share
    ``least`` occurs in the first column of one of ``parents``.

    NULL and empty values don't count.  Each column's values are counted before
    the shuffle, so a value on most rows is one row for each task.  Values longer
    than every parent key can't match and travel as a hash.
    """
    keys = {p: tables[p].columns[0] for p in parents}
    known = reduce(DataFrame.unionByName, [
        tables[p].select(F.col(f"`{c}`").cast("string").alias("value"), F.lit(p).alias("parent_table"))
        for p, c in keys.items()]).filter("value <> ''").distinct()
    longest = known.agg(F.coalesce(F.max(F.length("value")), F.lit(0))).first()[0]

    def values(name: str, df: DataFrame) -> DataFrame | None:
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not texts:
            return None
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("child_column"), F.col(f"`{c}`").alias("value"))
                                    for c in texts])).alias("cell")
        return df.select(F.lit(name).alias("child_table"), cells).select("child_table", "cell.*").filter("value <> ''")

    cells = reduce(DataFrame.unionByName, [v for v in (values(n, df) for n, df in tables.items()) if v is not None])
    fits = F.length("value") <= longest
    counted = (cells.select("child_table", "child_column", F.when(fits, F.col("value")).alias("value"),
                            F.when(~fits, F.sha2("value", 256)).alias("long_value"))
               .groupBy("child_table", "child_column", "value", "long_value").agg(F.count(F.lit(1)).alias("rows")))
    parents_of = known.groupBy("value").agg(F.collect_set("parent_table").alias("parents"))  # one entry a table at most
    column = ["child_table", "child_column"]
    met = counted.join(parents_of, "value", "left")
    totals = met.groupBy(*column).agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
    found = (met.select(*column, "rows", F.explode("parents").alias("parent_table"))
             .groupBy(*column, "parent_table").agg(F.count(F.lit(1)).alias("found"), F.sum("rows").alias("found_rows")))
    own = reduce(lambda a, b: a | b, [(F.col("child_table") == p) & (F.col("child_column") == c) &
                                      (F.col("parent_table") == p) for p, c in keys.items()])
    return (found.join(totals, column).filter(~own & (F.col("found") >= least * F.col("values")))
            .select(*column, "parent_table", "values", (F.col("values") - F.col("found")).alias("broken_values"),
                    (F.col("rows") - F.col("found_rows")).alias("broken_rows")))
