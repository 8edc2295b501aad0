"""Concatenate all documents and cut the stream into training sequences.

Nothing is sorted or gathered: every task counts its own tokens, the totals
per partition give each partition its place in the stream, and every document
then knows which windows it falls into.  A document over a window's edge
continues in the next sequence, so only the last sequence has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carryover.llm.encoding import read_definition, text_encoder
from carryover.llm.tables import read_table, stage_compressed
from carryover.llm.workers import ship_package


def tokenize(df: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Each document's ids, with ``end_id`` after the last, and its place in
    its partition: ``part`` and ``before``, the ids ahead of it there."""
    ship_package(df.sparkSession)
    definition, end = read_definition(tokenizer_path), end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                ids = [x + end for x in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                places = []
                for x in ids:
                    places.append(before)
                    before += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()),
                     pa.array(places, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "before", "ids"])

    documents = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(encode, f"doc_id {kind}, part int, before long, ids binary")


def pack(df: DataFrame, tokenizer_path: str, *, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    ``start`` is the piece's place in its document, ``sequence_id`` and
    ``offset`` its place in the output, ``ids`` the token ids themselves
    (little-endian, 32 bits each).  NULL and empty texts are documents of the
    end token alone; repeated rows are packed once each; NULL ids are kept;
    an empty table gives no rows.
    """
    tokens = stage_compressed(tokenize(df, tokenizer_path, end_id, id_col, text_col), "tokens")
    size = (F.octet_length("ids") / 4).cast("long")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    places = tokens.groupBy("part").agg(F.max(F.col("before") + size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    at = F.col("at")
    pieces = (tokens.join(F.broadcast(places), "part")
              .select("doc_id", "ids", size.alias("doc_tokens"), (F.col("base") + F.col("before")).alias("at"))
              .select("*", F.explode(F.sequence(F.floor(at / length),
                                                F.floor((at + F.col("doc_tokens") - 1) / length)))
                      .alias("sequence_id")))
    edge = F.col("sequence_id") * length
    return (pieces
            .withColumn("start", F.greatest(F.lit(0), edge - at))
            .withColumn("offset", F.greatest(F.lit(0), at - edge))
            .withColumn("length", F.least(F.col("doc_tokens") - F.col("start"), length - F.col("offset")))
            .select("doc_id", "start", "length",
                    F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
                    .alias("ids"), "doc_tokens", "sequence_id", "offset"))


def pack_documents(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack into sequences of 2048 byte-level BPE tokens and return, for each
    piece, its place and a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(df, os.path.join(folder, "byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document into training sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"))
