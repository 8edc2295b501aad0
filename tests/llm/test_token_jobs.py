"""Token alignment, best-fit packing and run detection against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import bisect
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carryover.llm import best_fit, periodic, token_alignment
from carryover.llm.encoding import read_definition

PARTS = ["can't", "Größe", "x2", "3.14", "...", "?!", ",", "-", "дом", "ไทย", "日本", "é", "🙂", " ", "  ", "\n", "\t",
         ";\r", "　", "\x1c", "<|endoftext|>", "<s>", "<0x0A>", "word", "hello", "}\r"]


def odd_texts(seed: int, n: int) -> list[str | None]:
    """NULL, empty, blank and long texts, and random strings of odd parts."""
    rng = random.Random(seed)
    return [None, "", " ", " \n\t", "ä" * 20_000, "▁ is no blank", "one two", "one two",
            *("".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names a job might use for itself
    rows = [(None if i == 9 else i // 2, t, "x", 1, 2) for i, t in enumerate(odd_texts(1, 200))]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, size int, offset int")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_groups(aligner, model, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, walking over both token lists."""
    if not text:
        return []
    left, right = aligner.left.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    spelt = [[aligner.tokens[side][i] for i in ids] for side, ids in ((0, left), (1, right))]
    if any(b"".join(s) != (" " + text).encode() for s in spelt):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
    out, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        a, b = bisect.bisect(ends[0], cut), bisect.bisect(ends[1], cut)
        out.append((left[i:a], right[j:b]))
        i, j = a, b
    return out


def test_alignment_equals_a_walk_over_both_token_lists(docs):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    with open(paths[1], "rb") as f:
        aligner = token_alignment.Aligner(read_definition(paths[0]), f.read())
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    groups = [(r.doc_id, brute_groups(aligner, model, r.text)) for r in docs.collect()]
    links = Counter((a[-1], b[-1]) for _, g in groups for a, b in g)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    expected = []
    for doc_id, g in groups:
        ends = [(a[-1], b[-1]) for a, b in g]
        expected.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                         sum(links[e] == best[e[1]] for e in ends), sum(links[e] for e in ends),
                         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)))
    assert Counter(map(tuple, token_alignment.align(docs, *paths).collect())) == Counter(expected)


def test_pointers_lead_to_the_end_of_a_group():
    left, right = np.array([2, 4, 6, 9, 10]), np.array([1, 3, 5, 7, 9, 10])
    of_left, of_right = token_alignment.group_ends(left, right)
    assert of_left.tolist() == [4, 4, 4, 4, 5] and of_right.tolist() == [4, 4, 4, 4, 4, 5]


def test_documents_are_cut_only_if_too_long(docs):
    path = tokenizer("word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    pieces = best_fit.cut_documents(docs, path, 64, 1).collect()
    expected = []
    for r in docs.collect():
        ids = [*encoder.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected += [(r.doc_id, i // 64, i, len(ids[i:i + 64]), np.array(ids[i:i + 64], "<u4").tobytes())
                     for i in range(0, len(ids), 64)]
    assert Counter((p.doc_id, p.piece, p.start, p.length, bytes(p.ids)) for p in pieces) == Counter(expected)


def test_words_encoded_together_keep_their_ids():
    definition = read_definition(tokenizer("word_bpe_49k.json"))
    encode = best_fit._WordEncoder(definition)
    for words in (["Haus", "maison", "ª", "x1", "don't", "<|endoftext|>", "ไทย", "naïve", "日本"], ["straße", "İstanbul", "ﬁn"]):
        assert encode(words) == [encode.tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def best_fit_one_by_one(sizes: list[int], capacity: int) -> int:
    gaps: list[int] = []
    n = 0
    for size in sorted(sizes, reverse=True):
        i = bisect.bisect_left(gaps, size)
        n += i == len(gaps)
        gap = gaps.pop(i) if i < len(gaps) else capacity
        bisect.insort(gaps, gap - size)
    return n


@pytest.mark.parametrize("shape", ["mixed", "alike", "tiny", "full", "empty"])
def test_sequences_are_full_and_without_gaps(spark, shape):
    rng = random.Random(shape)
    sizes = {"mixed": [min(100, int(rng.expovariate(0.04)) + 1) for _ in range(3000)], "alike": [34] * 500,
             "tiny": [1] * 5000, "full": [100] * 7, "empty": []}[shape]
    df = spark.createDataFrame([(s, "x") for s in sizes], "size int, id string")
    rows = best_fit.fill_sequences(df, 100).collect()
    assert sorted(r["size"] for r in rows) == sorted(sizes)
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r["size"]
    assert all(n <= 100 for n in ends.values())
    assert len(ends) <= 1.01 * best_fit_one_by_one(sizes, 100) + 1


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(12, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 5, 50]))) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(3) if words else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 20)
        for i in range(start + period, min(len(words), start + period + rng.randrange(60))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(3)
    texts = {i: looping_words(rng) for i in range(600)} | {600: ["a"] * 30_000, 601: ["a", "b", "c"] * 5_000}
    rows = [*((i, "\n".join(w)) for i, w in texts.items()), (602, None), (603, " \t")]
    texts |= {602: [], 603: []}
    result = periodic.detect_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(result) == len(texts)
    for r in result:
        words = texts[r.doc_id]
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1 if r.doc_id == 600 else 3)]
        assert [tuple(x) for x in r.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_summary_of_runs(spark):
    text = "x " + "a b c " * 6 + "y " + "d e " * 9
    rows = periodic.summarize_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    first, second = rows.orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 18, 3, 6000)
    assert first.collapsed_sha256 == rows.select(F.sha2(F.lit("x a b c y d e"), 256)).first()[0]
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
