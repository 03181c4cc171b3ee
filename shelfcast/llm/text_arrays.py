"""Word boundaries and 64-bit word hashes of whole Arrow text columns, without per-row Python.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D), so no
word crosses a UTF-8 character.  Hashes are polynomial sums modulo 2**64 over a fixed
random byte table, taken from one running sum per batch and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and its n+1 row offsets into them; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text; a longer text gets a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, sized: str, size: int) -> Iterator[pa.Table]:
    """Rows sorted by `key` in tables that hold whole groups, each about `size` bytes of column `sized`."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(key).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        ends = np.cumsum(pc.binary_length(held.column(sized)).to_numpy().astype(np.int64))
        at = 0
        while True:
            enough = np.searchsorted(ends, (ends[at - 1] if at else 0) + size) + 1
            edge = np.searchsorted(edges, enough)
            if edge == len(edges):
                break
            yield held.slice(at, edges[edge] - at)
            at = edges[edge]
        held = held.slice(at)
    if held is not None and held.num_rows:
        yield held


@dataclass
class Words:
    """All words of a batch in order; words of row i are those from first[i] to first[i+1]."""

    raw: np.ndarray
    row_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end)."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTES)[raw] * powers(_BASE, len(raw)), out=total[1:])
    back = powers(pow(_BASE, -1, 2**64), len(raw) + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def words(texts: pa.Array, fold: bool = False) -> Words:
    """Words of a text column; fold: hashes ignore the case of A-Z."""
    raw, row_at = text_buffer(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = row_at[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    opens[edge] = inside[1:-1][edge]
    closes[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(raw, row_at, start, end, np.searchsorted(start, row_at), span_hashes(raw, start, end, fold))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values, by start; width - 1 fewer than the values."""
    if len(items) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(mix(items) * powers(_BASE, len(items)), out=total[1:])
    back = powers(pow(_BASE, -1, 2**64), len(items) + 1)
    return mix((total[width:] - total[:-width]) * back[: len(items) - width + 1])
