"""Token ids of many texts at once, from pieces that recur.

A text falls into pieces whose tokens don't depend on their neighbours.  Each
worker encodes a piece once per tokenizer and keeps the ids in one flat array,
so that the ids of whole batches are gathered without a loop over texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as tokenizers see it; Python also counts four control characters.
_SPACE, _VISIBLE, _LATIN = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]", r"[0-9A-Za-zÀ-ÖØ-öø-ɏ]"
#: Cut before a blank after visible text, and between a Latin word and
#: punctuation.  No white space is lost.
SPACED = re.compile(rf"{_SPACE}*{_LATIN}++(?=[.,;:!?])"
                    rf"|{_SPACE}*{_VISIBLE}+(?:(?! ){_SPACE}+{_VISIBLE}+)*(?:(?! ){_SPACE}+\Z)?|{_SPACE}+\Z").findall
#: The same cuts for tokenizers that drop white space.
VISIBLE = re.compile(rf"{_LATIN}++(?=[.,;:!?])|{_VISIBLE}+").findall

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every pair, joined."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class PieceTable:
    """The ids of known pieces, one flat array per tokenizer.

    The table starts afresh once it holds ``max_pieces`` pieces or ``max_chars``
    characters, so a worker's memory is bounded whatever the language.
    """

    def __init__(self, split: Callable[[str], list[str]], encoders: Sequence[Encode],
                 max_pieces: int = 500_000, max_chars: int = 10_000_000):
        self.split, self.encoders = split, encoders
        self.max_pieces, self.max_chars = max_pieces, max_chars
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._chars = 0
        self._ids = [np.empty(0, np.uint32) for _ in self.encoders]
        self._starts = [np.zeros(1, np.int64) for _ in self.encoders]

    def find(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of ``texts`` in order, and how many each
        text has.  They hold until the next call."""
        if len(self._known) > self.max_pieces or self._chars > self.max_chars:
            self._clear()
        split = [self.split(text) for text in texts]
        flat = list(chain.from_iterable(split))
        new = list(set(flat).difference(self._known))
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._chars += sum(map(len, new))
            for i, encode in enumerate(self.encoders):
                ids = encode(new)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                added = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
                self._starts[i] = np.concatenate([self._starts[i], len(self._ids[i]) + np.cumsum(sizes)])
                self._ids[i] = np.concatenate([self._ids[i], added])
        return (np.fromiter(map(self._known.__getitem__, flat), np.int64, len(flat)),
                np.fromiter(map(len, split), np.int64, len(split)))

    def ids(self, encoder: int, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``pieces`` by one tokenizer, and how many each piece has."""
        starts = self._starts[encoder]
        sizes = starts[pieces + 1] - starts[pieces]
        return _gather(self._ids[encoder], starts[pieces], sizes), sizes


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes; runs may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts have up to ``max_bytes`` bytes together.
    A longer text has a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    first = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)
