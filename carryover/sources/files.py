"""File sinks for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write a report as CSV: header row, every field in double quotes,
    quotes inside doubled, CR LF line ends, no byte-order mark, NULL as an
    empty quoted field, white space kept.  Each task writes its own part
    file (with its header) unless ``max_files`` bounds them."""
    out = df.select(*[F.coalesce(F.col(c).cast(StringType()), F.lit("")).alias(c)
                      for c in df.columns])
    if max_files:
        out = out.coalesce(max_files)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by ``export_csv`` back (empty fields as NULL)."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("quoteAll", "emptyValue")}
    return spark.read.schema(schema).options(**opts).csv(path)
