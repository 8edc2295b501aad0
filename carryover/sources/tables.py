"""Table providers: one interface, name -> DataFrame, over several backends.

A side of a migration (source or target) is a ``TableSource``.  Reads are
lazy, so column pruning and filters reach the scan: a Parquet folder gets
``PushedFilters`` and a narrow ``ReadSchema``; a JDBC table gets its range
split into parallel partitioned reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


class TableSource:
    """Maps table names to DataFrames."""

    spark: SparkSession

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self._load(name)
        return df.select(*columns) if columns else df

    def has(self, name: str) -> bool:
        missing = self.__dict__.setdefault("_missing", set())
        if name in missing:
            return False
        try:
            self._load(name).schema
            return True
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            missing.add(name)
            return False

    def _load(self, name: str) -> DataFrame:
        raise NotImplementedError


class ParquetTables(TableSource):
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder)."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def stream_path(self, name: str) -> str:
        """The table's path as a one-item glob, which a file stream source
        accepts whether the table is a single file or a folder of files."""
        return f"{self.root}/{{{name}{self.suffix}}}"

    def _load(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def refresh(self) -> None:
        """Forget listed files and missing tables, so the next read sees
        files written since (a frame lists its files when created)."""
        self._cache.clear()
        self.__dict__.pop("_missing", None)


class CatalogTables(TableSource):
    """Tables registered in the session catalog, optionally in one database."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def _load(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}" if self.database else name)


class JdbcTables(TableSource):
    """Tables of a PostgreSQL or MySQL/MariaDB database read over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, parts)`` so
    that large tables are read by ``parts`` parallel range queries rather than
    one connection; ``fetchsize`` bounds the rows held per round trip.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 partitioning: dict[str, tuple[str, int, int, int]] | None = None,
                 fetchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.partitioning = partitioning or {}
        self.fetchsize = fetchsize

    def _load(self, name: str) -> DataFrame:
        props = {**self.properties, "fetchsize": str(self.fetchsize)}
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            return self.spark.read.jdbc(self.url, name, column=column, lowerBound=lower,
                                        upperBound=upper, numPartitions=parts,
                                        properties=props)
        return self.spark.read.jdbc(self.url, name, properties=props)


def view_all(source: TableSource, names: Iterable[str]) -> None:
    """Register each named table as a temporary view of the same name."""
    for name in names:
        source.table(name).createOrReplaceTempView(name)


def scan_query(source: TableSource, sql: str, tables: Iterable[str], **params) -> DataFrame:
    """Run a SQL extract over the side's tables with named parameters.

    The tables are registered as temporary views under their own names and
    the parameters bound as typed literals (``:lo``, ``:hi``), so the query
    runs in Spark -- joins, filters and pushdown included -- not in the
    database holding the tables."""
    view_all(source, tables)
    return source.spark.sql(sql, args=params)


class FrameTables(TableSource):
    """Tables given as DataFrames, falling back to another side for the rest
    (for example views prepared by an earlier job)."""

    def __init__(self, frames: dict[str, DataFrame], fallback: TableSource | None = None):
        self.frames = dict(frames)
        self.fallback = fallback
        self.spark = fallback.spark if fallback is not None else next(iter(frames.values())).sparkSession

    def has(self, name: str) -> bool:
        return name in self.frames or (self.fallback is not None and self.fallback.has(name))

    def _load(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback._load(name)
