"""Append-only targets.

A load never updates or deletes target rows; it appends rows whose keys the
target lacks.  Rows to append are always staged (written once as Parquet)
before the write, because re-evaluating an anti-join after the append would
see the new rows and compute nothing (a lazy plan is not a snapshot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Target:
    """A table that can be read and appended to."""

    spark: SparkSession
    schema: StructType | None
    #: Columns the target computes itself; they are read but never written.
    generated: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        raise NotImplementedError

    def append(self, df: DataFrame) -> None:
        raise NotImplementedError

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the target's columns in its order, cast to its types."""
        if self.schema is None:
            return df
        cols = []
        for field in self.schema.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        return df.select(*cols)

    def empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError("an empty target needs a declared schema")
        # the limit tells Spark before it plans that nothing is to be compared
        return self.spark.createDataFrame([], self.schema).limit(0)


class ParquetTarget(Target):
    """A target stored as a Parquet folder; a missing folder is an empty table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files: int | None = None, generated: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.generated = generated
        self.schema = schema
        self.max_files = max_files

    def read(self) -> DataFrame:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException as exc:
            # any other fault must stop the load: an unreadable target isn't empty
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.empty()
        return self.conform(df) if self.schema is not None else df

    def append(self, df: DataFrame) -> None:
        out = self.conform(df).drop(*self.generated)
        if self.max_files:
            out = out.coalesce(self.max_files)
        out.write.mode("append").parquet(self.path)


class TableTarget(Target):
    """A target registered in the catalog; appends with ``insertInto``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.schema = spark.table(name).schema

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        self.conform(df).write.insertInto(self.name)


class KeyedTarget(Target):
    """A catalog table stored in buckets by its key.

    Rows with equal keys lie in the same bucket, so a load that compares keys
    moves only the source's keys: the target is read where it lies.  ``key`` is
    one or more columns that the table never holds as NULL.  ``buckets`` is fixed
    when the table is made; choose it so that a bucket fits a task when the table
    has reached its full size.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType, key: Sequence[str],
                 buckets: int = 200, path: str | None = None):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.key = tuple(key)
        self.buckets = buckets
        self.path = path

    def read(self) -> DataFrame:
        return self.spark.table(self.name) if self.spark.catalog.tableExists(self.name) else self.empty()

    def append(self, df: DataFrame) -> None:
        # one file per bucket and load
        rows = self.conform(df).repartition(self.buckets, *self.key)
        writer = rows.write.mode("append").format("parquet").bucketBy(self.buckets, *self.key).sortBy(*self.key)
        if self.path:
            writer = writer.option("path", self.path)
        writer.saveAsTable(self.name)


class JdbcTarget(Target):
    """A PostgreSQL or MySQL table appended to over JDBC.

    Rows arrive already diffed against the table (anti-join), so a plain
    batched append is enough when one load writes to the table at a time.
    ``max_connections`` caps the write partitions -- each holds one database
    connection -- and ``batch_size`` the rows per ``INSERT`` batch.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str],
                 schema: StructType | None = None, max_connections: int = 6,
                 batch_size: int = 500):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.schema = schema
        self.max_connections = max_connections
        self.batch_size = batch_size

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        return self.conform(df) if self.schema is not None else df

    def append(self, df: DataFrame) -> None:
        props = {**self.properties, "batchsize": str(self.batch_size)}
        out = self.conform(df).drop(*self.generated).coalesce(self.max_connections)
        out.write.jdbc(self.url, self.table, mode="append", properties=props)
