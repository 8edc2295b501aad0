"""Exact tokenization of whole texts at the speed of a table lookup.

With byte-level BPE, a token never crosses from a visible character to white
space after it.  A text therefore falls into pieces (white space and the
visible characters that follow) whose tokens don't depend on what surrounds
them, and so does punctuation after a word.  Most pieces recur, so each worker
encodes a piece once and looks it up afterwards.  Texts or vocabularies for
which this doesn't hold go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A Latin word up to white space or punctuation; other text up to white space.
_PIECES = re.compile(r"\s*[0-9A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\s.,;:!?])|\s*\S+|\s+\Z").findall
#: White space to Python only; these texts are encoded whole.
_DISPUTED = re.compile("[\x1c-\x1f]").search


def _has_pieces(definition: dict) -> bool:
    split = definition.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not definition.get("normalizer")
            and not any(re.search(r"\s", t["content"]) for t in definition.get("added_tokens", ())))


class TextEncoder:
    """Token ids as little-endian unsigned 32-bit integers, without added tokens.

    The table starts afresh once it holds ``max_pieces`` pieces or ``max_chars``
    characters.
    """

    def __init__(self, definition: str, max_pieces: int = 400_000, max_chars: int = 10_000_000):
        parsed = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in parsed.get("added_tokens", ())]
        self._by_piece = _has_pieces(parsed)
        self._max_pieces, self._max_chars, self._chars = max_pieces, max_chars, 0
        self._known: dict[str, bytes] = {}
        # a byte-level token has one character for each of its bytes
        self._n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self._n_bytes[i] = len(token)

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Add pieces to the table.  Those that begin with white space and end
        visibly don't affect each other, so many are encoded as one text, whose
        tokens are dealt out by their bytes."""
        inner = [p for p in pieces if p[0].isspace() and not p[-1].isspace()]
        alone = list(pieces.difference(inner))
        for first in range(0, len(inner), 2000):
            joined = inner[first:first + 2000]
            ids = self._encode(["".join(joined)])[0]
            token_ends = np.cumsum(self._n_bytes[np.frombuffer(ids, "<u4")])
            piece_ends = np.cumsum([len(p.encode()) for p in joined])
            last = np.searchsorted(token_ends, piece_ends)
            if last[-1] == len(token_ends) - 1 and (token_ends[last] == piece_ends).all():
                ends = (4 * (last + 1)).tolist()
                self._known.update(zip(joined, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:  # a vocabulary without some bytes
                alone += joined
        self._known.update(zip(alone, self._encode(alone), strict=True))

    def _needs_whole(self, text: str) -> bool:
        return (not self._by_piece or _DISPUTED(text) is not None
                or any(t in text for t in self.added))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every text, in order."""
        out: list[bytes] = [b""] * len(texts)
        whole = [i for i, text in enumerate(texts) if self._needs_whole(text)]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
            out[i] = ids
        rest = sorted(set(range(len(texts))) - set(whole))
        for first in range(0, len(rest), 256):
            split = [(i, _PIECES(texts[i])) for i in rest[first:first + 256]]
            if len(self._known) > self._max_pieces or self._chars > self._max_chars:
                self._known, self._chars = {}, 0
            new = set().union(*(pieces for _, pieces in split)).difference(self._known)
            self._chars += sum(map(len, new))
            self._learn(new)
            for i, pieces in split:
                out[i] = b"".join(map(self._known.__getitem__, pieces))
        return out


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and vocabulary.  Spark gives every worker
    a core, so the tokenizer starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer file, which jobs send to their workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()
