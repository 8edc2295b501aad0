"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, source_dir)`` that works on all
documents its predecessor kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.llm import compression_quality, copies, mixing, packing, similar_texts
from carryover.llm.tables import read_table, stage_compressed


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled bad."""
    return compression_quality.good_documents(docs, read_table(spark, source_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the copy with the largest id of each text."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_texts.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that sources reach their share of the words, good ones
    first; a document that is drawn several times has as many rows.  Quality is
    learnt from all documents, as few of those labelled bad are left here."""
    model = compression_quality.fit_on_labels(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "labels"))
    return mixing.draw(docs, mixing.five_two_one, quality=mixing.by_classifier(model))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the token stream of all documents into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_compressed(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
