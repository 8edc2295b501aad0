"""Find stretches of text that repeat with a period, such as looping output.

All places where a text goes on with the same words form an interval of its
sorted suffixes, and these intervals form a tree.  Two places of an interval
whose words before and after the common part differ are a maximal pair.  If
they lie no farther apart than the common part is long, the words between them
repeat, and the pair shows the whole stretch: nothing has to be extended.  The
shortest period belongs to two places that follow each other in the text.

Texts without a repeated window of six words can't hold such a stretch and
aren't sorted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.llm.pieces import text_slices
from carryover.llm.tables import WORD
from carryover.llm.workers import ship_package

_WORDS = re.compile(WORD).findall
#: Stretches have at least this many words, so two places share at least half.
MIN_LENGTH = 12
_SHARED = MIN_LENGTH // 2


def repeats_window(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text, whether some window of six words occurs in it twice (or,
    rarely, only seems to)."""
    found = np.zeros(n_texts, bool)
    n = len(words) - _SHARED + 1
    if n < 2:
        return found
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    window = text[:n].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    for i in range(_SHARED):
        window = (window + mixed[i:i + n]) * np.uint64(0xBF58476D1CE4E5B9)
        window ^= window >> np.uint64(32)
    inside = text[:n] == text[_SHARED - 1:]
    window, owner = window[inside], text[:n][inside]
    order = np.argsort(window)
    found[owner[order[1:]][window[order[1:]] == window[order[:-1]]]] = True
    return found


def sort_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of several texts laid end to end in sorted order, and how
    many words each shares with the one before it.

    ``words`` must differ between texts; ``ends`` is, for every word, the end
    of its text.  Suffixes sorted by their first words are sorted by twice as
    many in each step; those already unique are left alone.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    starts = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = starts
    ranks, width = [rank.astype(np.int32)], 1
    open_ = np.flatnonzero(~new | ~np.append(new[1:], True))  # places in groups of several
    while len(open_):
        at = order[open_]
        next_at = at + width
        beyond = np.where(next_at < ends[at], rank[np.minimum(next_at, n - 1)] + 1, 0)
        group = rank[at]
        by = np.argsort(group * (n + 1) + beyond, kind="stable")
        at, group, beyond = at[by], group[by], beyond[by]
        order[open_] = at
        first = np.concatenate([[True], (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])])
        rank[at] = open_[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        open_ = open_[~first | ~np.append(first[1:], True)]
        width *= 2
        ranks.append(rank.astype(np.int32))
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        same = inside & (ranks[level][np.minimum(left, n - 1)] == ranks[level][np.minimum(right, n - 1)])
        shared[1:][same] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    return order, shared


def _split_interval(places: list[int], shared: list[int], before: list[int], pairs: list[tuple[int, int, int]]) -> None:
    """Add to ``pairs`` the maximal pairs of neighbours in one interval.

    ``places`` are in suffix order and ``shared[i]`` is what ``places[i]`` has in
    common with the place before it.  The interval tree is built from the leaves
    up.  Joining the lists of two branches, smaller into larger, would show which
    neighbours meet in an interval.  That is done in reverse, from the root down:
    taking a place out of a linked list costs one step, whatever the list's length.
    """
    n = len(places)
    left, right, stack = [0] * n, [0] * n, []
    for i in range(1, n):  # joints, nested by what they share
        last = 0
        while stack and shared[stack[-1]] > shared[i]:
            last = stack.pop()
        left[i] = last
        if stack:
            right[stack[-1]] = i
        stack.append(i)
    index = {place: i for i, place in enumerate(places)}
    ahead, behind = {}, {}

    def link(some: list[int]) -> None:
        some = sorted(some)
        behind.update(zip(some, [-1, *some]))
        ahead.update(zip(some, [*some[1:], -1], strict=True))

    link(places)
    todo = [(stack[0], 0, n)]
    while todo:
        joint, first, end = todo.pop()
        common = shared[joint]
        low, high = (first, joint) if joint - first <= end - joint else (joint, end)
        branch = places[low:high]
        for place in branch:
            a, b = behind[place], ahead[place]
            if a >= 0 and place - a <= common and not low <= index[a] < high and before[a] != before[place]:
                pairs.append((a, place, common))
            if b >= 0 and b - place <= common and not low <= index[b] < high and before[b] != before[place]:
                pairs.append((place, b, common))
        for place in branch:
            a, b = behind[place], ahead[place]
            if a >= 0:
                ahead[a] = b
            if b >= 0:
                behind[b] = a
        if len(branch) > 1:
            link(branch)
        if joint - first > 1:
            todo.append((left[joint], first, joint))
        if end - joint > 1:
            todo.append((right[joint], joint, end))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of texts laid end to end: rows of text, start, length, period,
    sorted by text, start and period.

    A run is a longest stretch of at least 12 words in which words one period
    apart are equal, with the smallest such period, at least twice as long as it.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    chosen = repeats_window(words, text, len(sizes))[text]
    words, text = words[chosen], text[chosen]
    if not len(words):
        return np.zeros((0, 4), np.int64)
    ends = np.searchsorted(text, text, "right")
    order, shared = sort_suffixes(text * (int(words.max()) + 1) + words, ends)
    first_of_text = np.searchsorted(text, text)
    # the word before each place; before the first one, a word like no other
    before = np.where(np.arange(len(words)) == first_of_text, -1, np.concatenate([[-1], words[:-1]]))
    deep = shared >= _SHARED
    firsts = np.flatnonzero(deep & ~np.concatenate([[False], deep[:-1]])) - 1
    lasts = np.flatnonzero(deep & ~np.append(deep[1:], False)) + 1
    two = firsts[lasts - firsts == 2]
    a, b = np.minimum(order[two], order[two + 1]), np.maximum(order[two], order[two + 1])
    good = (b - a <= shared[two + 1]) & (before[a] != before[b])
    pairs: list[tuple[int, int, int]] = []
    if (lasts - firsts > 2).any():
        before_list = before.tolist()
        for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
            if last - first > 2:
                _split_interval(order[first:last].tolist(), shared[first:last].tolist(), before_list, pairs)
    found = np.concatenate([np.stack([a[good], b[good], shared[two + 1][good]], axis=1),
                            np.array(pairs, np.int64).reshape(-1, 3)])
    start, period = found[:, 0], found[:, 1] - found[:, 0]
    length = found[:, 2] + period
    long = length >= MIN_LENGTH
    runs = np.stack([text[start], start - first_of_text[start], length, period], axis=1)[long]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # one stretch shows for every multiple of its period: keep the smallest
    again = np.concatenate([[False], (runs[1:, :3] == runs[:-1, :3]).all(axis=1)]) if len(runs) else np.zeros(0, bool)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def detect_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's runs, and the text with each run cut back to one period.

    ``runs`` holds start, length and period in words, by start and period;
    ``collapsed`` the words that no run repeats, joined by blanks.  NULL and
    blank texts have no runs and collapse to ''.  Repeated rows and NULL ids
    are kept.
    """
    ship_package(df.sparkSession)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1):
                texts = [_WORDS(t) if t else [] for t in rows.column(1).to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                number: defaultdict[str, int] = defaultdict(count().__next__)
                words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
                runs = find_runs(words, sizes)
                n_runs = np.bincount(runs[:, 0], minlength=len(texts)) if len(runs) else np.zeros(len(texts), np.int64)
                ends = np.cumsum(n_runs)
                for i in np.flatnonzero(n_runs).tolist():
                    repeated = np.zeros(len(texts[i]) + 1, np.int64)
                    of_text = runs[ends[i] - n_runs[i]:ends[i]]
                    np.add.at(repeated, of_text[:, 1] + of_text[:, 3], 1)
                    np.add.at(repeated, of_text[:, 1] + of_text[:, 2], -1)
                    texts[i] = [texts[i][k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
                parts = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), parts),
                     pa.array([" ".join(t) for t in texts], pa.string())], names=["id", "runs", "collapsed"])

    kind = df.schema[id_col].dataType.simpleString()
    return (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(detect, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def summarize_runs(df: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run (the first such one,
    with the smallest period) and hashes of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (detect_runs(df).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
