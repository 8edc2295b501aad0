"""Text quality from compression: is a text closer to good or to bad examples?

One Zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text compresses better with the dictionary that resembles it.
The difference of the two compressed sizes, divided by the text's length, is
turned into a probability by a logistic curve fitted to labelled texts that
the dictionaries have not seen.

A dictionary helps mainly at the start of what is compressed; later on a text's
own history takes over.  Texts are therefore compressed in blocks of the length
of the examples, each with a fresh start, so that all of a long text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.tables import read_table, stage_compressed, text_or_empty
from carryover.llm.workers import ship_package

LEVEL = 3
SHORT = 200


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float
    block_chars: int = 4096

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        out = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))
        return out[0], out[1]

    def probability(self, difference: Column) -> Column:
        at = F.least(F.greatest(F.lit(self.slope) * difference + F.lit(self.offset), F.lit(-50.0)), F.lit(50.0))
        return 1 / (1 + F.exp(-at))


def differences(model: CompressionModel, texts: list[str]) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / length, the
    sizes being summed over all blocks of a text.

    ``SHORT`` bytes are added to the length: in a short text a few bytes of
    difference are chance.
    """
    bad, good = model.compressors()
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        difference = length = 0
        for at in range(0, len(text), model.block_chars):
            data = text[at:at + model.block_chars].encode("utf-8", "replace")
            difference += len(bad.compress(data)) - len(good.compress(data))
            length += len(data)
        out[i] = difference / (length + SHORT)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the most likely logistic curve, lightly held back so
    that examples that separate fully keep a finite slope."""
    scale = float(np.std(x)) or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -50, 50)))
        gradient = a.T @ (p - y) + 1e-2 * w
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), gradient)
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def _dictionary(texts: list[str], size: int, block_chars: int) -> bytes:
    """A dictionary from all blocks of the examples; with too few to train on,
    the blocks themselves."""
    samples = [t[at:at + block_chars].encode("utf-8", "replace") for t in texts for at in range(0, len(t), block_chars)]
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def learn(good: list[str], bad: list[str], *, dictionary_bytes: int = 112_640,
          block_chars: int = 4096) -> CompressionModel:
    """The two dictionaries, not yet calibrated.  Texts are cut into blocks of
    ``block_chars``, as they are when scored."""
    return CompressionModel(_dictionary(good, dictionary_bytes, block_chars), _dictionary(bad, dictionary_bytes, block_chars),
                            1.0, 0.0, block_chars)


def calibrate(model: CompressionModel, good: list[float], bad: list[float],
              share_good: float | None = None) -> CompressionModel:
    """Fit the curve to the size differences of texts that ``learn`` hasn't seen.
    ``share_good`` is the share of good texts to expect, if these don't have it."""
    slope, offset = _logistic(np.array(good + bad), np.array([1.0] * len(good) + [0.0] * len(bad)))
    if share_good is not None:
        offset += float(np.log(share_good / (1 - share_good)) - np.log(len(good) / len(bad)))
    return replace(model, slope=slope, offset=offset)


def compare(df: DataFrame, model: CompressionModel, text_col: str, columns: list[Column]) -> DataFrame:
    """``columns`` and ``difference``, the size difference of the whole text."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            found = differences(model, texts) if model.good else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.float64())],
                                             names=[*batch.schema.names[1:], "difference"])

    rows = df.select(F.col(text_col).alias("_text"), *columns)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(run, f"{kinds}, difference double")


def score(df: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text",
          extra: list[Column] | None = None) -> DataFrame:
    """``doc_id``, any ``extra`` columns and ``score``, the probability that
    the whole text is good.  NULL texts score as empty ones, which resemble
    neither side.  Repeated rows and NULL ids are kept."""
    found = compare(df, model, text_col, [F.col(id_col).alias("doc_id"), *(extra or [])])
    return found.withColumn("score", model.probability(F.col("difference"))).drop("difference")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, is never learnt from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame, *, per_label: int = 1500,
                  learn_chars: int = 4_000_000, **options) -> CompressionModel:
    """Fit on labelled documents outside the held-out fifth.

    Two dictionaries need no more than a bounded sample: ``per_label`` rows of
    each label, the first in the order of a hash of the id, with their whole
    texts.  Every third of them calibrates; their texts are compared where they
    lie.  The others build the dictionaries: as many whole texts of each label
    as fit into ``learn_chars`` characters are brought together for that.

    Empty texts teach nothing.  With no example on one side, every text scores
    as the other (good without any).
    """
    usable = labels.filter(~held_out() & F.col("quality").isin(0, 1))
    order = F.xxhash64(F.lit("example"), "doc_id")
    counts = {r.quality: r.n for r in usable.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = [usable.filter(F.col("quality") == label).select("doc_id", "quality")
              .orderBy(order).limit(per_label) for label in (1, 0)]
    # at most 2 * per_label rows are broadcast
    examples = stage_compressed(
        documents.select("doc_id", text_or_empty("text").alias("text")).filter("text <> ''")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select("quality", order.alias("order"), F.xxhash64("text").alias("hash"), "text"), "examples")
    rows = examples.select("quality", "order", "hash", F.length("text").alias("chars")).distinct().collect()
    learnt, unseen = {}, {}
    for label in (1, 0):
        ranked = sorted((r.order, r.hash, r.chars) for r in rows if r.quality == label)
        few, left = len(ranked) < 3, learn_chars
        learnt[label], unseen[label] = set(), {r[:2] for r in ranked[::3]}
        for i, (place, text, chars) in enumerate(ranked):
            if (few or i % 3) and chars <= left:
                learnt[label].add((place, text))
                left -= chars
    if not learnt[1] or not learnt[0]:
        return CompressionModel(b"", b"", 0.0, 50.0 if unseen[1] or not unseen[0] else -50.0)
    texts = {(r.quality, r.order, r.hash): r.text for r in examples.filter(F.col("order").isin(
        [place for label in (1, 0) for place, _ in learnt[label]])).collect() if (r.order, r.hash) in learnt[r.quality]}
    model = learn(*([texts[key] for key in sorted(texts) if key[0] == label] for label in (1, 0)), **options)
    found = sorted((r.order, r.hash, r.quality, r.difference) for r in compare(
        examples.filter(F.col("order").isin([place for label in (1, 0) for place, _ in unseen[label]])), model, "text",
        [F.col("quality"), F.col("order"), F.col("hash")]).collect())
    good, bad = ([d for place, text, quality, d in found if quality == label and (place, text) in unseen[label]]
                 for label in (1, 0))
    return calibrate(model, good, bad, counts[1] / (counts[0] + counts[1]))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns, that score at least ``threshold``."""
    model = fit_on_labels(documents, labels)
    whole = F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row")
    return score(documents, model, extra=[whole]).filter(F.col("score") >= threshold).select("row.*")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality; good means 0.3 or more."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_on_labels(documents, read_table(spark, source_dir, "labels"))
    return score(documents, model, extra=[held_out().alias("held_out")]).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
