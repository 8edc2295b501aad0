"""Where two copies of a table differ, without comparing every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two independent hashes of a whole row.  NULLs are marked, since a hash
    passes over them."""
    cells = [c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return [F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)") for seed in (1, 2)]


def changed_parts(source: DataFrame, target: DataFrame, part: Column, name: str) -> DataFrame:
    """The parts (days, say) in which two tables don't hold the same rows.

    Row order doesn't matter and repeated rows count as often as they occur.
    Per part, ``source_rows`` and ``target_rows``, and the rows that one side
    has beyond the other's: ``only_source`` and ``only_target``.

    Each part is first reduced to its row count and two sums of row hashes,
    which need no shuffle of rows.  Only parts whose sums differ are compared
    row by row.
    """
    columns = source.columns
    target = target.select(*[F.col(f"`{c}`") for c in columns])

    def sums(df: DataFrame, sign: int) -> DataFrame:
        a, b = _row_hashes(df)
        return df.select(part.alias("__part"), F.lit(sign).alias("n"), (sign * a).alias("a"), (sign * b).alias("b"))

    different = (sums(source, 1).unionByName(sums(target, -1)).groupBy("__part")
                 .agg(*[F.sum(c).alias(c) for c in ("n", "a", "b")]).filter("n <> 0 or a <> 0 or b <> 0").select("__part"))
    wanted = different.withColumnRenamed("__part", "__wanted")

    def rows(df: DataFrame, side: str) -> DataFrame:
        marked = df.withColumn("__part", part)
        return (marked.join(wanted, F.col("__part").eqNullSafe(F.col("__wanted")), "left_semi")
                .groupBy("__part", *[F.col(f"`{c}`") for c in columns])
                .agg(F.sum(F.lit(int(side == "source"))).alias("__s"), F.sum(F.lit(int(side == "target"))).alias("__t")))

    both = (rows(source, "source").unionByName(rows(target, "target"))
            .groupBy("__part", *[F.col(f"`{c}`") for c in columns]).agg(F.sum("__s").alias("__s"), F.sum("__t").alias("__t")))
    return both.groupBy(F.col("__part").alias(name)).agg(
        F.sum("__s").alias("source_rows"), F.sum("__t").alias("target_rows"),
        F.sum(F.greatest(F.lit(0), F.col("__s") - F.col("__t"))).alias("only_source"),
        F.sum(F.greatest(F.lit(0), F.col("__t") - F.col("__s"))).alias("only_target"))
