"""Exact duplicates: texts that are equal byte for byte after lower-casing A-Z.

Documents are grouped by a 128-bit hash first, which moves a few bytes a row.
Only texts whose hash occurs again are then fetched and compared themselves,
so a hash collision never merges two texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.tables import keep_marked, read_table, row_key, stage_compressed, text_or_empty


def normalised(text_col: str) -> Column:
    return F.translate(text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase)


def find_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: the group of equal texts and the row that stays.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` and ``row_key`` (id and text of the row).  NULL
    texts equal empty ones.  A NULL id ranks below all others.  Of rows that
    repeat id and text exactly one is kept.
    """
    text = normalised(text_col)
    rows = stage_compressed(df.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), text.alias("text"))
        .select("doc_id", "row_key", content_hash(F.col("text")).alias("hash"),
                F.unhex(F.sha2("text", 256)).alias("digest"),
                F.monotonically_increasing_id().alias("row")), "text-hashes")
    shared = stage_compressed(
        rows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "shared-hashes")
    suspects = rows.join(shared, "hash").select("row_key", "hash").distinct()
    equal_texts = (df.select(row_key(id_col, text_col).alias("row_key"), text.alias("text"))
                   .join(suspects, "row_key").groupBy("hash", "text")
                   .agg(F.count("*").alias("group_size"))
                   .select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "group_size"))
    stays = rows.groupBy("hash", "digest").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("n")).filter("n > 1")
    groups = stage_compressed(
        equal_texts.join(stays, ["hash", "digest"]).select("hash", "digest", "group_size", "stays"),
        "copy-groups")
    return rows.join(groups, ["hash", "digest"], "left").select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("stays").isNull() | (F.col("row") == F.col("stays.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row_key")


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df``, all columns, without exact copies.

    Of rows that repeat id and text, whichever comes first stays.
    """
    return keep_marked(df, find_copies(df, id_col, text_col).filter("group_size > 1")
                       .groupBy("row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), id_col, text_col)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return find_copies(read_table(spark, source_dir, "documents")).drop("row_key")


DOCUMENT_COPIES_SQL = """
with texts as (
  select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') as t
  from documents)
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       row_number() over (partition by t order by doc_id desc nulls last) = 1 as kept,
       sha256(t) as text_sha256
from texts
window w as (partition by t)
"""
