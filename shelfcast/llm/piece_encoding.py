"""Whole-column encoding with a public BPE tokenizer, each distinct piece of text encoded once.

Merges never cross white space, so a text's ids are those of its pieces in order.  A piece
is a word, with the white space before it where the vocabulary keeps spaces.  Every Python
worker remembers the pieces it has met, up to `REMEMBERED`.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfcast.llm.text_arrays import span_hashes, words

REMEMBERED = 2_000_000


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """JSON of a tokenizer file below `folder` (default: TOKENIZER_DIR), without truncation or padding."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return json.dumps(json.load(f) | {"truncation": None, "padding": None})


def keeps_spaces(tokenizer: str) -> bool:
    """Whether white space is part of the ids: only if no normalizer rewrites it and no split drops it."""
    return json.loads(tokenizer)["normalizer"] is None


def pieces(texts: pa.Array, spaces: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text column, start and end of every piece, and the n+1 row offsets into the pieces."""
    found = words(texts)
    if not spaces:
        return found.raw, found.start, found.end, found.first
    filled = np.flatnonzero(found.counts)
    start = np.r_[0, found.end[:-1]].astype(np.int64)[: len(found.end)]
    start[found.first[filled]] = found.row_at[filled]
    last = found.row_at[:-1].copy()
    last[filled] = found.end[found.first[filled + 1] - 1]
    tail = np.flatnonzero(last < found.row_at[1:])  # rows that end in white space
    where = found.first[tail + 1]
    grown = np.r_[0, np.cumsum(np.bincount(tail, minlength=len(found.counts)))]
    return found.raw, np.insert(start, where, last[tail]), np.insert(found.end, where, found.row_at[tail + 1]), found.first + grown


def ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indexes begin[0] .. begin[0]+size[0]-1, begin[1] .. and so on."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class Encoder:
    """Encodes text columns; `lexicon` answers for frequent pieces before the tokenizer is asked."""

    def __init__(self, tokenizer: str, lexicon: Callable | None = None, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        self.model, self.spaces, self.lexicon = Tokenizer.from_str(tokenizer), keeps_spaces(tokenizer), lexicon
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces and how many each has."""
        made = self.model.encode(texts, is_pretokenized=True, add_special_tokens=False)
        owner = np.array(made.word_ids, np.int64) if made.ids else np.zeros(0, np.int64)
        return np.array(made.ids, np.int32), np.bincount(owner, minlength=len(texts))

    def _learn(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        if len(self.known) > self.remembered:
            self.forget()
        data = raw.tobytes()
        spelled = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
        begin, size, ids = np.zeros(len(spelled), np.int64), np.zeros(len(spelled), np.int64), []
        unseen = np.arange(len(spelled))
        if self.lexicon:
            found, begin, size = self.lexicon.look_up(raw, start, end)
            hit = np.flatnonzero(found)
            ids.append(self.lexicon.ids[ragged(begin[hit], size[hit])])
            begin[hit], unseen = np.cumsum(size[hit]) - size[hit], np.flatnonzero(~found)
        for at in range(0, len(unseen), 50_000):
            some = unseen[at : at + 50_000]
            new, size[some] = self.merge([spelled[i].decode() for i in some])
            begin[some] = sum(map(len, ids)) + np.cumsum(size[some]) - size[some]
            ids.append(new)
        order = np.argsort(np.r_[self.known, hashes])
        self.begin = np.r_[self.begin, begin + len(self.ids)][order]
        self.known, self.size = np.r_[self.known, hashes][order], np.r_[self.size, size][order]
        self.ids = np.concatenate([self.ids, *ids])

    def encode_pieces(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces raw[start:end] in order, and how many each has."""
        distinct, example, each = np.unique(span_hashes(raw, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            if len(self.known) > self.remembered:
                new[:] = True
            self._learn(raw, start[example[new]], end[example[new]], distinct[new])
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][each]
        return self.ids[ragged(self.begin[at][each], size)], size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the n+1 offsets of the texts into them."""
        raw, start, end, first = pieces(texts, self.spaces)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
        ids, size = self.encode_pieces(raw, start, end)
        return ids, np.r_[0, np.cumsum(size)][first]


@functools.lru_cache(2)
def worker_encoder(tokenizer: str) -> Encoder:
    """One encoder for each tokenizer and Python worker, kept between tasks."""
    return Encoder(tokenizer)
