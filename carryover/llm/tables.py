"""Shared steps of the text jobs: reading, staging and distributed totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carryover.session import work_path

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stage_compressed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work area, Zstandard-compressed, and
    read it back: later steps reread files instead of running the plan again."""
    path = work_path(df.sparkSession, name)
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """A 128-bit key of a row's id and text.  Rows equal in both share it."""
    return F.struct(F.xxhash64(F.col(id_col), F.col(text_col)).alias("a"),
                    F.xxhash64(F.lit(1), F.col(text_col), F.col(id_col)).alias("b"))


def keep_marked(df: DataFrame, marks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``df``, all columns, without those marked as not kept.

    ``marks`` holds a row key of a group, ``kept``, and ``rows``, how many rows
    share the key.  Of several rows with a kept key one stays.  Rows outside
    any group all stay.
    """
    marks = stage_compressed(marks.select(F.col("row_key").alias("_marked"), F.col("kept").alias("_kept"),
                                          F.col("rows").alias("_rows")), "marks")
    # whole rows travel as one column, so no column of theirs can clash
    keyed = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("_row"), row_key(id_col, text_col).alias("_row_key"))
    # the marks grow with the data, so they are merged rather than broadcast
    left = (keyed.join(marks.hint("merge"), F.col("_row_key") == F.col("_marked"), "left")
            .filter(F.coalesce("_kept", F.lit(True))))
    if not marks.filter("_kept and _rows > 1").isEmpty():
        shared = F.coalesce("_rows", F.lit(1)) > 1
        left = left.filter(~shared).unionByName(left.filter(shared).dropDuplicates(["_row_key"]))
    return left.select("_row.*")


def running_total(df: DataFrame, group: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its
    group, in the given order.

    A group may hold most of the rows, so no group is sorted in one task.
    Rows are range-partitioned by group and order, totalled per partition,
    and each partition then counts on from the totals before it.  Only one
    row per partition and group meets in one place.
    """
    ranged = stage_compressed(
        df.repartitionByRange(F.col(group), *[F.col(c) for c in order])
        .withColumn("_range", F.spark_partition_id()), "ranges")
    same_group = F.col(group).eqNullSafe(F.col("_group"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = (ranged.groupBy(F.col("_range").alias("_part"), F.col(group).alias("_group"))
             .agg(F.sum(value).alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
             .drop("_sum"))
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            # one row per partition and group: bounded by the partition count
            .join(F.broadcast(bases), (F.col("_range") == F.col("_part")) & same_group)
            .withColumn(name, F.col("_base") + F.col("_inside"))
            .drop("_range", "_part", "_group", "_base", "_inside"))
