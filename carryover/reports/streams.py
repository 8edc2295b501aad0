"""Streaming jobs over source tables read as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time
from carryover.functions.identifiers import visit_number
from carryover.operators.ranges import status_filter
from carryover.operators.reconcile import dedupe_by_key, missing_keys
from carryover.plans.spec import schema_of
from carryover.reports._common import tables
from carryover.session import work_path
from carryover.sources.targets import ParquetTarget
from carryover.streaming.sync import dedupe_stream, queue_stream, sync_stream

VISIT_TIME = "visit_begin_visit_time"


def visit_rows(batch: DataFrame) -> DataFrame:
    """Target visit rows of a batch: non-cancelled visits with a key, one
    row per vn (earliest visit, then smallest id)."""
    rows = status_filter(batch, "f_visit_status_id", "4").select(
        visit_number(F.col(VISIT_TIME), F.col("visit_vn")).alias("vn"),
        F.col("visit_guid").alias("hos_guid"), F.col("visit_hn").alias("hn"),
        F.to_date(VISIT_TIME).alias("vstdate"), clock_time(VISIT_TIME).alias("vsttime"),
        F.col("t_visit_id").alias("oldcode"), VISIT_TIME)
    rows = rows.filter(F.col("vn").isNotNull() & (F.col("vn") != ""))
    return dedupe_by_key(rows, ["vn"], [F.col(VISIT_TIME).asc_nulls_last(),
                                        F.col("oldcode").asc()]).drop(VISIT_TIME)


def stream_visit_sync(spark: SparkSession, source_dir: str, visit_path: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Append visits arriving on a stream to a copy of the target visit
    table, then restart from the checkpoint and replay the whole stream to
    show neither appends anything again.  Returns the set of vn appended."""
    t = tables(spark, source_dir)
    ovst = t.table("ovst")
    target = ParquetTarget(spark, work_path(spark, "ovst_stream"), ovst.schema)
    target.append(ovst)
    path = visit_path or t.stream_path("t_visit")
    schema = t.table("t_visit").schema
    first_checkpoint = work_path(spark, "visit_sync_ckpt")
    # The first run, a restart from its checkpoint, and a full replay under a
    # new checkpoint; only the first may append.
    runs = (("first", first_checkpoint), ("restart", first_checkpoint),
            ("replay", work_path(spark, "visit_sync_ckpt_replay")))
    for attempt, checkpoint in runs:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(path)
        sync_stream(stream, target, ["vn"], visit_rows, checkpoint).awaitTermination()
        if attempt == "first":
            after_first = target.read().count()
        elif target.read().count() != after_first:
            raise AssertionError(f"the {attempt} run appended rows again")
    return missing_keys(target.read().select("vn"), ovst.select("vn"), ["vn"])


def stream_lab_result_dedup(spark: SparkSession, source_dir: str,
                            result_path: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Read lab results as a stream and keep one copy of each distinct row."""
    t = tables(spark, source_dir)
    schema = t.table("t_result_lab").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(result_path or t.stream_path("t_result_lab"))
    sink = work_path(spark, "lab_result_dedup")
    q = dedupe_stream(stream, sink, work_path(spark, "lab_result_dedup_ckpt"))
    q.awaitTermination()
    return spark.read.schema(schema).parquet(sink)


def stream_queue_numbers(spark: SparkSession, source_dir: str, visit_path: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Number non-cancelled visits within their day as they arrive on a stream."""
    t = tables(spark, source_dir)
    reader = spark.readStream.schema(t.table("t_visit").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    visits = status_filter(reader.parquet(visit_path or t.stream_path("t_visit")), "f_visit_status_id", "4")
    target = ParquetTarget(spark, work_path(spark, "visit_queue"), schema_of("t_visit_id string, day date, oqueue bigint"))
    queue_stream(visits.filter(F.col(VISIT_TIME).isNotNull()), target, "t_visit_id", VISIT_TIME,
                 work_path(spark, "visit_queue_ckpt")).awaitTermination()
    return target.read()


# Reference SQL (DuckDB): the visit keys a batch load of the whole span appends.
STREAM_VISIT_SYNC_SQL = r"""
SELECT DISTINCT vn FROM (
  SELECT strftime(visit_begin_visit_time, '%y') || lpad(visit_vn, 10, '0') AS vn
  FROM t_visit WHERE f_visit_status_id <> '4')
WHERE vn IS NOT NULL AND vn <> '' AND vn NOT IN (SELECT vn FROM ovst)
"""

# Reference SQL (DuckDB): the distinct lab result rows.
STREAM_LAB_RESULT_DEDUP_SQL = r"""
SELECT DISTINCT t_order_id, t_visit_id, b_item_id, b_item_lab_result_id, result_lab_value,
       result_lab_normal_flag, result_lab_active, default_values, user_record_id, record_date_time
FROM t_result_lab
"""

# Reference SQL (DuckDB): the numbers if all visits arrive in one batch.
STREAM_QUEUE_NUMBERS_SQL = r"""
SELECT t_visit_id, CAST(visit_begin_visit_time AS DATE) AS day,
       row_number() OVER (PARTITION BY CAST(visit_begin_visit_time AS DATE)
                          ORDER BY visit_begin_visit_time, t_visit_id) AS oqueue
FROM t_visit WHERE f_visit_status_id <> '4' AND visit_begin_visit_time IS NOT NULL
"""
