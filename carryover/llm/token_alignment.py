"""Align the tokens of two tokenizers over the same text.

Tokens of both sides that overlap belong together; a group ends where both
sides have a token's end.  To find the groups, every token points to the
overlapping token that reaches farthest right.  Following two steps at once,
again and again, leads every token to the last one of its group.  This runs on
arrays of hundreds of thousands of tokens at a time.

Where groups end, a token of each side ends: the two are linked.  How often two
ids are linked in the whole corpus tells which counterpart a token usually has.
One of two linked tokens is the end of the other, so the two vocabularies alone
bound the number of linked id pairs (by the sum of their tokens' lengths), and
one count for each fits every worker.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from carryover.llm.encoding import read_definition
from carryover.llm.pieces import SPACED, PieceTable, sum_runs, text_slices
from carryover.llm.tables import read_table, stage_compressed
from carryover.llm.workers import ship_package

#: Stands for a piece whose tokens don't spell it.
_UNFAITHFUL = 0xFFFFFFFF


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.  Such vocabularies
    write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


def sentence_piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, with U+2581 as a blank and byte pieces as bytes."""
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]


def linkable_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """All pairs of ids of which one token is the end of the other, sorted, as
    ``left << 32 | right``."""
    pairs = []
    for tokens, others, flip in ((left, right, False), (right, left, True)):
        ids_of: dict[bytes, list[int]] = {}
        for i, token in enumerate(others):
            ids_of.setdefault(token, []).append(i)
        for i, token in enumerate(tokens):
            for first in range(len(token)):
                pairs += [(j << 32 | i) if flip else (i << 32 | j) for j in ids_of.get(token[first:], ())]
    return np.unique(np.array(pairs, np.int64))


class Aligner:
    """Both tokenizers, their shared table of pieces and the alignment itself."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a worker one core
        self.left = Tokenizer.from_str(definition)
        self.left.encode_special_tokens = True
        self.left.no_truncation()
        self.left.no_padding()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec.normalizer_spec.add_dummy_prefix = False  # every text gets its blank here
        self.right = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.tokens = byte_level_tokens(self.left), sentence_piece_tokens(self.right)
        self.sizes = tuple(np.array([len(t) for t in side], np.int64) for side in self.tokens)
        n = max(map(len, self.tokens))
        self.words = [f"{i}{mark}" for i in range(n) for mark in ",|;"]
        self.table = PieceTable(SPACED, (self._encode_left, self._encode_right))

    def _faithful(self, side: int, pieces: list[str], ids: list[list[int]]) -> list[list[int]]:
        token = self.tokens[side].__getitem__
        return [x if b"".join(map(token, x)) == piece.encode() else [_UNFAITHFUL]
                for piece, x in zip(pieces, ids, strict=True)]

    def _encode_left(self, pieces: list[str]) -> list[list[int]]:
        return self._faithful(0, pieces, [e.ids for e in self.left.encode_batch_fast(pieces, add_special_tokens=False)])

    def _encode_right(self, pieces: list[str]) -> list[list[int]]:
        return self._faithful(1, pieces, self.right.encode(pieces, num_threads=1))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per side, the ids of all texts and how many each text has.  Texts
        that are NULL, empty or not spelt by their tokens have none."""
        pieces, counts = self.table.find([f" {t}" if t else "" for t in texts])
        of_text = np.repeat(np.arange(len(texts)), counts)
        sides = [self.table.ids(side, pieces) for side in (0, 1)]
        bad = np.zeros(len(texts), bool)
        for ids, sizes in sides:
            bad[np.repeat(of_text, sizes)[ids == _UNFAITHFUL]] = True
        if bad.any():
            pieces, of_text = pieces[~bad[of_text]], of_text[~bad[of_text]]
            sides = [self.table.ids(side, pieces) for side in (0, 1)]
        return [(ids, np.bincount(of_text, sizes, len(texts)).astype(np.int64)) for ids, sizes in sides]


def group_ends(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of each side, the last right-hand token of its group.

    ``*_ends`` are the byte offsets at which the tokens end, over texts laid
    end to end.  A left token points to the right one that covers its last
    byte.  A right one points to the left one there if that reaches farther,
    else to itself.
    """
    n = len(left_ends)
    successor = np.empty(n + len(right_ends), np.int64)
    successor[:n] = n + np.searchsorted(right_ends, left_ends)
    over = np.searchsorted(left_ends, right_ends)
    own = n + np.arange(len(right_ends))
    successor[n:] = np.where(left_ends[over] > right_ends, over, own) if n else own
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor[:n] - n, successor[n:] - n
        successor = further


def align_texts(aligner: Aligner, texts: list[str | None]) -> dict[str, np.ndarray | list]:
    """Counts and group texts of every text; the linked ids of all in order."""
    (left, n_left), (right, n_right) = aligner.encode(texts)
    left_last, right_last = group_ends(np.cumsum(aligner.sizes[0][left]), np.cumsum(aligner.sizes[1][right]))
    is_last = right_last == np.arange(len(right))
    number = np.cumsum(is_last) - 1
    left_group, right_group = number[left_last], number[right_last]
    n = int(is_last.sum())
    lefts, rights = np.cumsum(np.bincount(left_group, minlength=n)), np.cumsum(np.bincount(right_group, minlength=n))
    left_end = np.zeros(len(left), bool)
    left_end[lefts - 1] = True
    # each group's ids: those of the left, then those of the right
    written = np.empty(len(left) + len(right), np.int64)
    written[np.arange(len(left)) + (rights[left_group - 1] * (left_group > 0) if n else 0)] = 3 * left.astype(np.int64) + left_end
    written[np.arange(len(right)) + (lefts[right_group] if n else 0)] = 3 * right.astype(np.int64) + 2 * is_last
    groups, words, first = [], aligner.words.__getitem__, 0
    for size in (n_left + n_right).tolist():
        groups.append("".join(map(words, written[first:first + size].tolist()))[:-1])
        first += size
    return {"n_left": n_left, "n_right": n_right, "n_groups": sum_runs(is_last, n_right), "groups": groups,
            "links": left[left_end].astype(np.int64) << 32 | right[is_last]}


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> tuple[Aligner, np.ndarray]:
    aligner = Aligner(definition, model)
    return aligner, linkable_pairs(*aligner.tokens)


def _whole(groups: Column) -> Column:
    return groups


def align(df: DataFrame, left_path: str, right_path: str, id_col: str = "doc_id", text_col: str = "text",
          keep: Callable[[Column], Column] = _whole) -> DataFrame:
    """Align every text of ``df`` between a byte-level tokenizer file and a
    SentencePiece model that puts a blank before the text.

    Per row: the number of tokens of each side (``n_left``, ``n_right``), of
    groups and of links; ``groups``, the ids as ``l1,l2|r1;l3|r2,r3``, or what
    ``keep`` makes of that text; ``count_sum``, how often the linked ids are
    linked in all texts, added up; and ``n_best``, the links whose left id is
    the most frequent counterpart of their right id (ties included).  NULL and
    empty texts, and texts that one tokenizer changes, have zeros and ''.
    Repeated rows count each time; NULL ids are kept.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(right_path, "rb") as f:
        files = spark.sparkContext.broadcast((read_definition(left_path), f.read()))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pairs = _aligner(*files.value)
        for batch in batches:
            for rows in text_slices(batch, 1):
                found = align_texts(aligner, rows.column(1).to_pylist())
                links = np.searchsorted(pairs, found["links"]).astype("<u4")
                ends = np.cumsum(found["n_groups"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(found[c]) for c in ("n_left", "n_right", "n_groups")),
                     pa.array(found["groups"], pa.string()),
                     pa.array([links[a:b].tobytes() for a, b in zip(ends - found["n_groups"], ends, strict=True)],
                              pa.binary())],
                    names=["id", "n_left", "n_right", "n_groups", "groups", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for links in batch.column(0).to_pylist():
                pairs = np.frombuffer(links, "<u4")
                if len(pairs) and pairs.max() >= len(total):
                    total = np.concatenate([total, np.zeros(int(pairs.max()) + 1 - len(total), np.int64)])
                np.add.at(total, pairs, 1)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["pair", "n"])

    kind = df.schema[id_col].dataType.simpleString()
    staged = stage_compressed(
        df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(tokens, f"id {kind}, n_left long, n_right long, n_groups long, groups string, links binary")
        .withColumn("groups", keep(F.col("groups"))), "aligned")
    # at most one row for each pair the vocabularies allow
    counted = (staged.select("links").mapInArrow(count, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = linkable_pairs(*Aligner(*files.value).tokens)
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max()) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    known = spark.sparkContext.broadcast((counts, counts == highest[pairs & 0xFFFFFFFF]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in batches:
            links = [np.frombuffer(x, "<u4") for x in batch.column("links").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "n_left", "n_right", "n_groups")), batch.column("n_groups"),
                 pa.array([int(best[x].sum()) for x in links], pa.int64()),
                 pa.array([int(counts[x].sum()) for x in links], pa.int64()), batch.column("groups")],
                names=["id", "n_left", "n_right", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    text = staged.schema["groups"].dataType.simpleString()
    return staged.mapInArrow(judge, f"id {kind}, n_left long, n_right long, n_groups long, n_links long, "
                                    f"n_best long, count_sum long, groups {text}").withColumnRenamed("id", id_col)


def align_documents(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align byte-level BPE with SentencePiece BPE tokens and return, for each
    document, its counts and a hash of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(df, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                 keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best",
        "count_sum", F.col("groups").alias("groups_sha256"))


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the tokens of every document between two tokenizers."""
    return align_documents(read_table(spark, source_dir, "documents"))
