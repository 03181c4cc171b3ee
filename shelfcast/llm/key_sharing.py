"""Find, over a whole corpus, which 64-bit keys of each row also occur in other places.

Keys travel packed: each map task sends one row per key range and slice of texts, holding
the keys and their owners side by side, so billions of keys need no row each.  A key range
is the top of the hash space, so ranges are even whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SHIFT = np.uint64(32)


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def packed_schema(*names: str) -> str:
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def pack(parts: int, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per range of the hashes `by`, with the entries' `columns` as packed arrays."""
    part = (((by >> _SHIFT) * np.uint64(parts)) >> _SHIFT).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    cuts = np.r_[first, len(order)].astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), *(_binary(c[order], cuts) for c in columns.values())], names=["part", *columns])


def unpack(batches: Iterator[pa.RecordBatch], **types: type) -> tuple[np.ndarray, ...]:
    """All entries of one key range, by the names and types they were packed with."""
    held: dict[str, list[bytes]] = {n: [] for n in types}
    for batch in batches:
        for name in types:
            held[name] += batch.column(name).to_pylist()
    return tuple(np.frombuffer(b"".join(held[n]), t) for n, t in types.items())


def occurrences(keys: np.ndarray) -> np.ndarray:
    """How often each entry's key occurs among all entries."""
    order = np.argsort(keys)
    ranked = keys[order]
    cuts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1], True]) if len(keys) else np.zeros(1, int)
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(np.diff(cuts), np.diff(cuts))
    return counts
