"""Pack documents into as few fixed-size sequences as possible, uncut where they fit.

All sequences start empty and are filled in rounds.  Each round takes the
largest waiting documents, as many as there are places, and sorts them together
with the gaps by size.  Every task sweeps its range from large to small and gives
each document its successor, the smallest gap left that holds it.  What a range
can't match meets the larger gaps of other ranges by rank.  Then the gaps shrink
and the next round begins.  A gap several times as large as the largest waiting
document offers several places at once, so short documents don't add rounds.

No task holds more than its range of one round.  The driver sees counts per size
(at most one for each token of a sequence) and per range, never documents.
"""

from __future__ import annotations

import json
import math
import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carryover.llm.encoding import read_definition
from carryover.llm.pieces import VISIBLE, PieceTable, sum_runs, text_slices
from carryover.llm.tables import read_table, stage_compressed
from carryover.llm.workers import ship_package
from carryover.operators.numbering import gapless_number

_GAP, _DOCUMENT = 0, 1


def sweep_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the documents of one range, sorted from large to small with gaps
    before documents of their size.

    Returns ``gap`` for matched documents.  The others are numbered in order,
    and so are unused gaps, from the smallest on.
    """
    part, free, unmatched = TaskContext.get().partitionId(), [], 0
    names = ["kind", "id", "size", "part", "place", "gap"]

    def rows(kind: int, ids: list, sizes: list, places: list, gaps: list) -> pa.RecordBatch:
        n = len(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * n, pa.int32()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()),
             pa.array([part] * n, pa.int32()), pa.array(places, pa.int64()), pa.array(gaps, pa.int64())], names=names)

    for batch in batches:
        ids, sizes, places, gaps = [], [], [], []
        for kind, i, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if kind == _GAP:
                free.append((i, size))
                continue
            ids.append(i)
            sizes.append(size)
            gaps.append(free.pop()[0] if free else None)
            places.append(unmatched if gaps[-1] is None else None)
            unmatched += gaps[-1] is None
        yield rows(_DOCUMENT, ids, sizes, places, gaps)
    free.reverse()
    yield rows(_GAP, [i for i, _ in free], [s for _, s in free], list(range(len(free))), [None] * len(free))


def match_ranges(left: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Match what ranges have left over, given as (range, documents, gaps) from
    large to small: (range, first document, last, range of the gaps, shift)."""
    free, out = [], []  # ranges with unused gaps: [range, used, unused]
    for part, documents, gaps in left:
        done = 0
        while done < documents and free:
            top = free[-1]
            n = min(documents - done, top[2])
            out.append((part, done, done + n - 1, top[0], top[1] - done))
            done, top[1], top[2] = done + n, top[1] + n, top[2] - n
            if not top[2]:
                free.pop()
        if gaps:
            free.append([part, 0, gaps])
    return out


def _counts(df: DataFrame, column: str) -> Counter:
    return Counter({r[column]: r["count"] for r in df.groupBy(column).count().collect()})


def _match(offered: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame, Counter]:
    """Match documents and gaps (``id``, ``size``) best-fit, one document a gap.

    Returns the matched documents with their ``gap``, the others, and how many
    others there are of each size.
    """
    spark = documents.sparkSession
    order = [F.col("size").desc(), F.col("kind"), F.xxhash64("id")]
    swept = stage_compressed(
        offered.select(F.lit(_GAP).alias("kind"), "id", "size")
        .unionByName(documents.select(F.lit(_DOCUMENT).alias("kind"), "id", "size"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(sweep_range, "kind int, id long, size int, part int, place long, gap long"), "swept")
    unmatched = swept.filter("gap is null").drop("gap")
    left: dict[int, tuple[Counter, Counter]] = {}
    for r in unmatched.groupBy("part", "kind", "size").count().collect():
        left.setdefault(r["part"], (Counter(), Counter()))[r["kind"]][r["size"]] += r["count"]
    matches = match_ranges([(part, left[part][_DOCUMENT].total(), left[part][_GAP].total()) for part in sorted(left)])
    matched_in = {part: last + 1 for part, _, last, _, _ in matches}
    waiting: Counter = Counter()
    for part, counts in left.items():
        done = matched_in.get(part, 0)
        for size, n in sorted(counts[_DOCUMENT].items(), reverse=True):
            waiting[size] += max(0, n - done)
            done = max(0, done - n)
    others = unmatched.filter(F.col("kind") == _DOCUMENT)
    matched = swept.filter("gap is not null").select("id", "size", "gap")
    if matches:
        # at most two rows for each range
        across = F.broadcast(spark.createDataFrame(
            matches, "part int, first long, last long, gap_part int, shift long"))
        gaps = unmatched.filter(F.col("kind") == _GAP).select(
            F.col("part").alias("gap_part"), F.col("place").alias("gap_place"), F.col("id").alias("gap"))
        matched = matched.unionByName(
            others.join(across, "part").filter(F.col("place").between(F.col("first"), F.col("last")))
            .withColumn("gap_place", F.col("place") + F.col("shift"))
            .join(gaps, ["gap_part", "gap_place"]).select("id", "size", "gap"))
        ends = F.broadcast(spark.createDataFrame(list(matched_in.items()), "part int, done long"))
        others = others.join(ends, "part", "left").filter(F.col("place") >= F.coalesce("done", F.lit(0)))
    return stage_compressed(matched, "placed"), others.select("id", "size"), +waiting


def fill_sequences(df: DataFrame, capacity: int, size_col: str = "size") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``df``, whose sizes lie
    between 1 and ``capacity``.  Rows of a sequence follow each other without gaps.

    Repeated rows and ties are placed once each; an empty table stays empty.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = stage_compressed(df.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "sized")
    narrow = rows.select(F.col("_row").alias("id"), F.col(f"`{size_col}`").cast("int").alias("size"))
    ranked = stage_compressed(gapless_number(narrow.filter(F.col("size") < capacity),
                                             [F.col("size").desc(), F.col("id")], "rank", start=0), "ranked")
    sizes = sorted(_counts(ranked, "size").items(), reverse=True)
    ends = list(accumulate(n for _, n in sizes))
    n_rows, taken = sum(n for _, n in sizes), 0
    n_sequences = math.ceil(sum(s * n for s, n in sizes) / capacity)
    gaps = spark.range(n_sequences).select("id", F.lit(capacity).alias("size"))
    spaces, waiting, waiting_sizes, placed = Counter({capacity: n_sequences}), None, Counter(), []
    while taken < n_rows or waiting_sizes:
        next_sizes = [*waiting_sizes, *([sizes[bisect_right(ends, taken)][0], sizes[-1][0]] if taken < n_rows else [])]
        largest, smallest = max(next_sizes), min(next_sizes)
        # a gap offers several places, but all together not many more than there are documents
        roomy = sum(n for s, n in spaces.items() if s >= largest)
        most = math.ceil((n_rows - taken + waiting_sizes.total()) / max(1, roomy))
        n_places = sum(n * max(1, min(most, s // largest)) for s, n in spaces.items() if s >= smallest)
        upto = min(n_rows, taken + max(0, n_places - waiting_sizes.total()))
        places = F.greatest(F.lit(1), F.least(F.lit(most), F.floor(F.col("size") / largest))).cast("int")
        offered = gaps.filter(F.col("size") >= smallest).select(
            "id", F.floor(F.col("size") / places).cast("int").alias("size"), F.explode(F.sequence(F.lit(1), places)))
        documents = ranked.filter((F.col("rank") >= taken) & (F.col("rank") < upto)).select("id", "size")
        n_tried = upto - taken + waiting_sizes.total()
        matched, waiting, waiting_sizes = _match(
            offered, documents if waiting is None else documents.unionByName(waiting))
        placed.append(matched)
        taken = upto
        used = matched.groupBy(F.col("gap").alias("id")).agg(F.sum("size").alias("used"))
        gaps = gaps.join(used, "id", "left").select(
            "id", (F.col("size") - F.coalesce("used", F.lit(0))).cast("int").alias("size")).filter("size > 0")
        if waiting_sizes.total() == n_tried:  # nothing fits: open new sequences
            rest = waiting_sizes or Counter(
                {s: min(n, end - taken) for (s, n), end in zip(sizes, ends, strict=True) if end > taken})
            more = math.ceil(sum(s * n for s, n in rest.items()) / capacity)
            gaps = gaps.unionByName(spark.range(n_sequences, n_sequences + more).select(
                "id", F.lit(capacity).alias("size")))
            n_sequences += more
        gaps = stage_compressed(gaps, "gaps")
        spaces = _counts(gaps, "size")
    full = narrow.filter(F.col("size") == capacity).select("id", "size", (n_sequences + F.col("id")).alias("gap"))
    # a sequence holds at most one row for each of its tokens
    ahead = Window.partitionBy("gap").orderBy(F.col("size").desc(), "id").rowsBetween(Window.unboundedPreceding, -1)
    found = reduce(DataFrame.unionByName, placed, full).select(
        F.col("id").alias("_id"), F.col("gap").alias("sequence_id"),
        F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("offset"))
    return rows.join(found, F.col("_row") == F.col("_id")).drop("_row", "_id")


class _WordEncoder:
    """Encodes pieces of text for a tokenizer that drops white space.

    Pieces of letters alone are one word each, so many are encoded as one text
    and dealt out by the tokens that end a word.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a worker one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        mark = json.loads(definition)["model"].get("end_of_word_suffix")
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = bool(mark) and token.endswith(mark)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        words, alone, known = [p for p in pieces if p.isalpha()], [p for p in pieces if not p.isalpha()], {}
        for first in range(0, len(words), 2000):
            some = words[first:first + 2000]
            ids = self._encode([" ".join(some)])[0]
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(some) and ends[-1] == len(ids):
                known.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:  # some letters change into more than a word
                alone += some
        known.update(zip(alone, self._encode(alone), strict=True))
        return [known[p] for p in pieces]


@lru_cache(maxsize=1)
def _table(definition: str) -> PieceTable:
    return PieceTable(VISIBLE, [_WordEncoder(definition)])


def cut_documents(df: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text, closed by ``end_id``, in pieces of
    ``capacity``; only the last piece of a document may be shorter.

    The tokenizer must treat white space as a mere boundary.  NULL and empty
    texts give the end token alone; repeated rows and NULL ids are kept.
    """
    ship_package(df.sparkSession)
    definition = read_definition(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(definition)
        for batch in batches:
            for rows in text_slices(batch, 1):
                pieces, n_pieces = table.find([t or "" for t in rows.column(1).to_pylist()])
                ids, sizes = table.ids(0, pieces)
                n_ids = sum_runs(sizes, n_pieces)
                ids = np.insert(ids, np.cumsum(n_ids), end_id).astype("<u4")
                n_ids += 1
                row, piece, chunks, first = [], [], [], 0
                for i, n in enumerate(n_ids.tolist()):
                    for start in range(0, n, capacity):
                        row.append(i)
                        piece.append(start // capacity)
                        chunks.append(ids[first + start:first + min(n, start + capacity)].tobytes())
                    first += n
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(chunks, pa.binary())], names=["id", "piece", "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, ids binary")
            .select(F.col("id").alias(id_col), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def pack_whole_documents(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack into sequences of 4096 tokens and return, for each piece, its place
    and a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = cut_documents(df, os.path.join(folder, "word_bpe_49k.json"), 4096, 1)
    return fill_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096, "length").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document into as few training sequences as possible."""
    return pack_whole_documents(read_table(spark, source_dir, "documents"))
