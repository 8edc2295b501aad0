"""Similarity join: all pairs of documents whose five-word shingles agree.

The candidates come from a chosen-path search.  A run sends every set down a
random tree: at each node the sets of a bucket are split by a shingle sampled
from each (the smallest in an order that belongs to the node), and now and
then by a second one.  Similar sets tend to sample the same shingle and stay
together.  Buckets are split until they are small enough to compare all their
sets, or until splitting leaves most of a bucket together.  One run can part a
similar pair, so runs are repeated until the target recall is reached.

Equal sets are one set from the start, with a count of its documents.
Candidates only decide which sets are looked at together: every pair within a
group of connected candidates is then compared shingle by shingle, in blocks
spread over the cluster.  Links are counted there and never written out pair
by pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.shingles import min_hashes, shingles
from carryover.llm.tables import keep_marked, read_table, row_key, stage_compressed
from carryover.llm.workers import ship_package
from carryover.operators.components import connected_components, with_group_values

#: Sampled shingles per set, and the sets that a bucket may hold to be compared.
SAMPLES, BUCKET = 64, 48
MAX_DEPTH = 8
#: Sets and shingles in one block of the exact comparison, and shingles in one of its tasks.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 21
TASK_SHINGLES = 1 << 24


def runs_needed(similarity: float, recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which a pair of this similarity has met with this probability.

    A node has 1 / similarity children on average, so a pair at the threshold
    keeps one common child per level.  The chance that it gets through all
    levels follows from the chance of losing every branch.
    """
    second = 1 / similarity - 1
    lost = 0.0
    for _ in range(depth):
        one = 1 - similarity + similarity * lost
        lost = (1 - second) * one + second * one * one
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def _sets(df: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per row: an id of its shingle set, the set's size and its samples."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, samples = [], [], []
            for text in batch.column(0).to_pylist():
                s = shingles(text or "", size)
                ids.append(np.array([s.sum(), (s * (s >> np.uint64(32))).sum()], dtype="<u8").tobytes())
                sizes.append(len(s))
                samples.append(min_hashes(s, SAMPLES).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(samples, pa.binary())],
                names=["doc_id", "row_a", "row_b", "set_id", "n", "samples"])

    key = row_key(id_col, text_col)
    rows = df.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"),
                     key["a"].alias("row_a"), key["b"].alias("row_b"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, row_a long, row_b long, set_id binary, n long, samples binary")


def _children(path: Column, samples: Column, similarity: float) -> Column:
    """The buckets below ``path`` that a set enters: one, at times two."""
    first = F.pmod(F.xxhash64(F.lit(1), path), F.lit(SAMPLES))
    second = F.pmod(first + 1 + F.pmod(F.xxhash64(F.lit(2), path), F.lit(SAMPLES - 1)), F.lit(SAMPLES))

    def bucket(sample: Column) -> Column:
        return F.xxhash64(path, sample, F.substring(samples, (4 * sample + 1).cast("int"), F.lit(4)))

    chance = int((1 / similarity - 1) * 1_000_000)
    return F.when(F.pmod(F.xxhash64(F.lit(3), path), F.lit(1_000_000)) < chance,
                  F.array(bucket(first), bucket(second))).otherwise(F.array(bucket(first)))


def _by_group(batches: Iterator[pa.RecordBatch], key: int,
              work: Callable[[pa.Table], list[tuple]]) -> Iterator[list[tuple]]:
    """Call ``work`` on each run of rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if held and held[-1].column(key)[0].as_py() != keys[first]:
                yield work(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(first, last - first))
    if held:
        yield work(pa.Table.from_batches(held))


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever a symmetric table of links connects."""
    left, out = np.ones(len(linked), dtype=bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start] = False
        queue = [start]
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(linked[i] & left).tolist():
                left[j] = False
                out.append((i, j))
                queue.append(j)
    return out


def _alike(buckets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a bucket whose samples agree about as often as required.

    The bar is four standard deviations below the threshold, as samples only
    estimate the similarity.
    """
    bar = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SAMPLES)

    def compare(table: pa.Table) -> list[tuple]:
        ids = table.column("set_id").to_pylist()
        samples = np.frombuffer(b"".join(table.column("samples").to_pylist()), "<u4").reshape(len(ids), -1)
        linked = (samples[:, None, :] == samples[None, :, :]).mean(axis=2) >= bar
        return [(ids[i], ids[j]) for i, j in _forest(linked)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for pairs in _by_group(batches, 0, compare):
            found += pairs
            if len(found) > 50_000:
                yield _columns(found, [pa.binary(), pa.binary()], ["a", "b"])
                found = []
        yield _columns(found, [pa.binary(), pa.binary()], ["a", "b"])

    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a binary, b binary"))


def _columns(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _candidates(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets that may be similar."""
    runs = F.explode(F.sequence(F.lit(1), F.lit(runs_needed(similarity, recall))))
    level = sets.select("set_id", "samples", runs.alias("run")).select(
        "set_id", F.lit(None).cast("long").alias("above"),
        F.explode(_children(F.xxhash64(F.lit("run"), "run"), F.col("samples"), similarity)).alias("bucket"))
    small, links = [], []
    for depth in range(1, MAX_DEPTH + 1):
        level = stage_compressed(level, "buckets")
        # with both sides read from files, adaptive execution can split a large bucket in the join
        sizes = stage_compressed(
            level.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "bucket-sizes")
        shared = stage_compressed(level.join(sizes, "bucket"), "shared-buckets")
        small.append(shared.filter(F.col("size") <= BUCKET).select("bucket", "set_id"))
        large = shared.filter(F.col("size") > BUCKET)
        # sets that a split leaves together mostly agree: connect them, the exact comparison follows
        dense = F.lit(depth == MAX_DEPTH) | F.coalesce(2 * F.col("size") >= F.col("above"), F.lit(False))
        together = large.filter(dense)
        links.append(with_group_values(together, "bucket", "set_id", a=(F.min, F.col("set_id")))
                     .select("a", F.col("set_id").alias("b")).filter("a != b"))
        split = large.filter(~dense)
        if split.isEmpty():
            break
        level = split.join(sets.select("set_id", "samples"), "set_id").select(
            "set_id", F.col("size").alias("above"),
            F.explode(_children(F.col("bucket"), F.col("samples"), similarity)).alias("bucket"))
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.unionByName(more)
    # the runs find most groups again and again; each is compared once
    groups = (buckets.groupBy("bucket").agg(F.sort_array(F.collect_set("set_id")).alias("members"))
              .filter(F.size("members") > 1).select("members").distinct()
              .select(F.xxhash64("members").alias("bucket"), F.explode("members").alias("set_id")))
    links.append(_alike(groups.join(sets.select("set_id", "samples"), "set_id")
                        .select("bucket", "set_id", "samples"), similarity))
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sorted, distinct arrays share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    use = times[place] > 1
    owner, place = owner[use], column[place[use]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(256, (1 << 22) // len(sets))
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [first, first + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], place[a:b] - first] = 1
        out += part @ part.T
    return out


def _comparison_tasks(placed: DataFrame) -> int:
    """Tasks for the exact comparison: three for each slot as far as there are
    blocks to compare, and more as the shingles to compare grow."""
    pairs, shingles = placed.groupBy("root", "block").agg(
        F.first("blocks").alias("blocks"), F.sum(F.col("n") * F.col("blocks")).alias("shingles")).agg(
        F.sum((F.col("blocks") + 1) / 2), F.sum("shingles")).first()
    slots = placed.sparkSession.sparkContext.defaultParallelism
    return int(max(1, min(pairs or 1, max(3 * slots, (shingles or 0) / TASK_SHINGLES))))


def _compare_blocks(rows: DataFrame, similarity: float, size: int, tasks: int) -> DataFrame:
    """Exact links within blocks: per set its number of linked documents
    (``links``), and links ``set_id``, ``other`` that connect the linked sets."""

    def compare(table: pa.Table) -> list[tuple]:
        ids, first = np.unique(np.array(table.column("set_id").to_pylist(), dtype=object), return_index=True)
        take = table.take(pa.array(first))
        sets = [shingles(t or "", size) for t in take.column("text").to_pylist()]
        n, copies = np.array([len(s) for s in sets]), np.array(take.column("copies").to_pylist())
        shared = shared_counts(sets)
        linked = shared / (n[:, None] + n[None, :] - shared) >= similarity
        np.fill_diagonal(linked, False)
        block = np.array(take.column("block").to_pylist())
        if take.column("across")[0].as_py():  # pairs inside a block belong to that block alone
            linked &= block[:, None] != block[None, :]
        links = linked @ copies
        return ([(ids[i], None, int(links[i])) for i in np.flatnonzero(links)]
                + [(ids[i], ids[j], 0) for i, j in _forest(linked)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _by_group(batches, 0, compare):
            if found:
                yield _columns(found, [pa.binary(), pa.binary(), pa.int64()], ["set_id", "other", "links"])

    return (rows.repartition(tasks, "pair").sortWithinPartitions("pair")
            .select("pair", "set_id", "copies", "block", "across", "text")
            .mapInArrow(run, "set_id binary, other binary, links long"))


def similarity_classes(df: DataFrame, *, similarity: float = 0.8, words: int = 5, recall: float = 0.99,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its class and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``.  ``class_id`` is the
    smallest id among the documents that links connect, ``n_links`` the number
    of other documents linked to this one, copies included.  ``recall`` is the
    least chance of a pair right at the threshold to be found.

    Texts without words, NULL ones included, have no links and a class of
    their own; shorter texts than a shingle are linked to equal ones.  Repeated
    rows are copies.  Also returns ``class_key`` and ``row_key`` (id and text).
    """
    rows = stage_compressed(_sets(df, id_col, text_col, words), "sets")
    sets = stage_compressed(
        rows.filter("n > 0").groupBy("set_id").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
            F.min(F.struct("row_a", "row_b")).alias("row_key"), F.max("n").alias("n"),
            F.max("samples").alias("samples")), "distinct-sets")
    near = connected_components(_candidates(sets, similarity, recall), "a", "b")
    members = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    groups = members.join(sets.select("set_id", "copies", "row_key", "n"), F.col("node") == F.col("set_id"))
    sized = with_group_values(groups, "root", "set_id", sets=(F.sum, F.lit(1)), words=(F.sum, F.col("n"))).withColumn(
        "blocks", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("words") / BLOCK_SHINGLES)))
    placed = stage_compressed(sized.select(
        "root", "set_id", "copies", "row_key", "n", "blocks",
        F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")), "candidate-sets")
    texts = df.select(row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    other = F.col("with")
    # a merge join moves every text once at any size; a hash table of the sets would not fit at scale
    paired = (texts.join(placed.hint("merge"), "row_key")
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("across", other != F.col("block"))
              .withColumn("pair", F.xxhash64("root", F.least("block", "with"), F.greatest("block", "with"))))
    found = stage_compressed(_compare_blocks(paired, similarity, words, _comparison_tasks(placed)), "links")

    links = found.filter("links > 0").groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.filter("other is not null"), "set_id", "other")
    classes = (sets.select("set_id", "copies", "first_id")
               .join(joined.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
               .join(links, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    by_set = stage_compressed(with_group_values(
        classes, "root", "set_id", class_id=(F.min, F.col("first_id"))).select(
        "set_id", F.col("root").alias("class_key"), "class_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    return (rows.withColumn("set_id", F.when(F.col("n") > 0, F.col("set_id")))
            .join(by_set, "set_id", "left")
            .select("doc_id", F.when(F.col("class_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
                    .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_key",
                    F.struct(F.col("row_a").alias("a"), F.col("row_b").alias("b")).alias("row_key")))


def one_of_each_class(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``df``, all columns, with one document of each class: that with the
    smallest id.  Texts without words all stay."""
    classes = stage_compressed(
        similarity_classes(df, id_col=id_col, text_col=text_col, **options)
        .filter("n_links > 0").groupBy("class_key", "doc_id", "row_key").agg(F.count("*").alias("rows")),
        "class-members")
    first = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    return keep_marked(df, classes.join(first, "class_key").select(
        "row_key", (F.col("row_key") == F.col("first.row_key")).alias("kept"), "rows"), id_col, text_col)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join all documents with themselves at a similarity of 0.8."""
    return similarity_classes(read_table(spark, source_dir, "documents")).select(
        "doc_id", "class_id", "n_links")
