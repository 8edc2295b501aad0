"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, shortened by its quality weight, so
that better documents tend to come first.  A source first gives all of its
documents as often as its target holds it whole.  The rest of the target is
filled in key order, up to the document that comes closest to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.compression_quality import CompressionModel, fit_on_labels, score
from carryover.llm.tables import WORD, read_table, row_key, running_total, stage_compressed, text_or_empty


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; no part exceeds ``most`` times its
    size, and what that cuts off is shared among the others by weight."""
    caps = [float(most * size) for size in sizes]
    parts, open_parts, left = list(caps), set(range(len(sizes))), float(sum(sizes))
    while open_parts:
        unit = left / sum(weights[i] for i in open_parts)
        full = {i for i in open_parts if caps[i] <= unit * weights[i]}
        if not full:
            for i in open_parts:
                parts[i] = unit * weights[i]
            break
        left -= sum(caps[i] for i in full)
        open_parts -= full
    return parts


def alike(df: DataFrame, columns: list[Column]) -> DataFrame:
    """All documents have the same quality."""
    return df.select(*columns, F.lit(1.0).alias("score"))


def by_classifier(model: CompressionModel, id_col: str = "doc_id",
                  text_col: str = "text") -> Callable[[DataFrame, list[Column]], DataFrame]:
    """Documents weigh as much as the classifier trusts them to be good."""
    return lambda df, columns: score(df, model, id_col, text_col, columns)


def mix(df: DataFrame, weights: Callable[[int], float], *, most: float = 3, seed: int = 0,
        quality: Callable[[DataFrame, list[Column]], DataFrame] = alike, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``weights`` gives the weight of the n-th source, in code-point order with
    NULL last.  Together the sources' targets hold as many words as all texts.
    ``quality`` returns the columns it is given of each row, and ``score``, the
    row's quality weight from 0 to 1 (under 0.01 counts as 0.01).
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's), ``copies`` and ``row_key``.
    Rows that repeat id, text and source are taken or left together.  NULL
    and empty texts have size 0.  An empty table gives no rows.

    One row per source is worked out on the driver, as for any list of
    weights; documents never are.
    """
    text = text_or_empty(text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) / 2.0 ** 53
    weighed = quality(df, [
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_key(id_col, text_col).alias("row_key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), (-F.log(uniform)).alias("draw")])
    rows = stage_compressed(weighed.select(
        F.col("id").alias("doc_id"), "source", "row_key", "size",
        (F.col("draw") / F.greatest("score", F.lit(0.01))).alias("key"))
        .groupBy("source", "row_key", "doc_id", "size", "key").agg(F.count("*").alias("n")), "mix-rows")

    totals = {r.source: r.size for r in
              rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_out([totals[s] for s in sources], [weights(i) for i in range(len(sources))], most)
    plan = []
    for source, target in zip(sources, targets, strict=True):
        whole = int(target // totals[source]) if totals[source] else 0
        plan.append((source, totals[source], target, whole, target - whole * totals[source]))
    plan_rows = df.sparkSession.createDataFrame(
        plan, "planned string, source_size long, target double, whole int, rest double")

    ordered = running_total(rows.withColumn("words", F.col("size") * F.col("n")), "source",
                            ["key", "row_key"], "words", "before")
    taken = F.col("before") + F.col("words") / 2 <= F.col("rest")
    return (ordered.join(F.broadcast(plan_rows), F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("copies", F.col("whole") + F.when(taken & (F.col("rest") > 0), 1).otherwise(0))
            .withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "row_key"))


def draw(df: DataFrame, weights: Callable[[int], float], **options) -> DataFrame:
    """The mixed rows themselves, all columns of ``df``, each as often as taken.

    Every document comes once before any comes again, so that repetitions lie
    far apart.
    """
    copies = stage_compressed(mix(df, weights, **options).filter("copies > 0")
                              .groupBy("row_key", "source").agg(F.max("copies").alias("copies"))
                              .select("row_key", F.col("source").alias("from"), "copies"), "mix-copies")
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    source = df[f"`{options.get('source_col', 'source')}`"]
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     row_key(id_col, text_col).alias("row_key"), source.alias("from"))
    taken = stage_compressed(rows.join(
        copies, (rows["row_key"] == copies["row_key"]) & rows["from"].eqNullSafe(copies["from"])).select("row", "copies"), "mixed")
    most = taken.agg(F.coalesce(F.max("copies"), F.lit(0))).first()[0]
    return reduce(DataFrame.unionByName, [
        taken.filter(F.col("copies") >= i).select("row.*") for i in range(1, max(1, most) + 1)])


def five_two_one(i: int) -> float:
    """Sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    return (5.0, 2.0, 1.0)[i % 3]


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2 and 1 in turn; of each
    source, good documents tend to be taken first."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_on_labels(documents, read_table(spark, source_dir, "labels"))
    return mix(documents, five_two_one, quality=by_classifier(model)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"))
