from __future__ import annotations

from pyspark.sql import SparkSession

from carryover.sources.tables import ParquetTables


def tables(spark: SparkSession, source_dir: str) -> ParquetTables:
    """The tables of a source folder (``<source_dir>/<table>.parquet``)."""
    return ParquetTables(spark, source_dir)
