"""Exact deduplication of long byte strings with a run-compressed Burrows-Wheeler transform.

The transform of a repetitive text has few runs of equal letters.  At the ends of its runs
the suffix positions and their common-prefix lengths are sampled; at every other text
position the match is one shorter than at the position before.  One pass over the samples
in text order therefore streams the longest match of every position with its neighbour in
suffix order, and a position that matches for `width` bytes starts a repeated string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.repeated_windows import Windows, covered, repeated_spans, row_key, runs
from shelfcast.llm.text_arrays import slices, text_buffer

WIDTH = 400
GRAM = 16
_FIRST = 4
_PLACE = 21  # bits of a text position: shorter texts sort as one packed number for each suffix


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes (of letters 0 to 511) in order, and their ranks by the first 4, 8, 16 ... letters."""
    n = len(text)
    padded = np.r_[text.astype(np.int64), np.zeros(_FIRST, np.int64)]
    key = np.zeros(n, np.int64)
    for k in range(_FIRST):
        key = (key << 9) | padded[k : k + n]
    ranks, reach = [], _FIRST
    while True:
        if n < 1 << _PLACE:
            packed = np.sort(key << _PLACE | np.arange(n))
            order, ranked = packed & (1 << _PLACE) - 1, packed >> _PLACE
        else:
            order = np.argsort(key)
            ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]]) + 1
        ranks.append(rank.astype(np.int32))
        if rank.max(initial=0) == n:
            return order, ranks
        key = rank << _PLACE if n < 1 << _PLACE else rank * (n + 1)
        key[: max(n - reach, 0)] += rank[reach:]
        reach *= 2


def common_prefix(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Common letters of the suffixes at a and b, in whole steps of 4 letters."""
    n, total, a, b = len(ranks[0]), np.zeros(len(a), np.int64), a.copy(), b.copy()
    for level in range(len(ranks) - 1, -1, -1):
        live = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[live] = ranks[level][a[live]] == ranks[level][b[live]]
        step = np.where(same, _FIRST << level, 0)
        total, a, b = total + step, a + step, b + step
    return total


def letters_from(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], text: np.ndarray) -> np.ndarray:
    """Exact common-prefix lengths: the rest below 4 letters is compared letter by letter."""
    total = common_prefix(a, b, ranks)
    open_ = np.ones(len(a), bool)
    for _ in range(_FIRST - 1):
        x, y = a + total, b + total
        open_ &= (x < len(text)) & (y < len(text))
        open_[open_] = text[x[open_]] == text[y[open_]]
        total = total + open_
    return total


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """Longest match of the suffix at every position with any other suffix."""
    order, ranks = suffix_order(text)
    before = text[order - 1]  # the letter before a suffix: the transform, in suffix order
    before[order == 0] = -1
    heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])[1:]  # runs after the first
    best = np.zeros(len(text), np.int64)
    sampled = letters_from(order[heads - 1], order[heads], ranks, text)
    for samples in (order[heads], order[heads - 1]):  # a run's head meets the suffix above it, a tail the one below
        reach = np.zeros(len(text), np.int64)
        reach[samples] = sampled + samples
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(text)))
    return best


def indexed_strings(packed: pa.Array, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts (row, first, last+1) whose `width` bytes also start elsewhere in these strings."""
    coded = packed.dictionary_encode()
    codes = coded.indices.to_numpy()
    copies = np.bincount(codes, minlength=len(coded.dictionary))
    raw, at = text_buffer(coded.dictionary.cast(pa.large_binary()).view(pa.large_string()))
    sizes = np.diff(at)
    text = np.zeros(len(raw) + len(sizes), np.int16)  # a 0 ends each string
    shift = np.repeat(np.arange(len(sizes)), sizes)
    text[np.arange(len(raw)) + shift] = raw.astype(np.int16) + 1
    begin = at[:-1] + np.arange(len(sizes))
    starts = np.maximum(sizes - kind.width + 1, 0)
    again = matching_statistics(text) >= kind.width
    valid = np.zeros(len(text) + 1, np.int64)
    np.add.at(valid, begin, 1)
    np.add.at(valid, begin + starts, -1)
    again &= np.cumsum(valid[:-1]) > 0
    again |= np.repeat(copies > 1, sizes + 1) & (np.cumsum(valid[:-1]) > 0)
    opens, closes = runs(again)
    owner = np.searchsorted(begin, opens, "right") - 1
    by_code = np.argsort(codes, kind="stable")
    first = np.searchsorted(codes[by_code], owner)
    n = copies[owner]
    each = np.repeat(np.arange(len(owner)), n)
    row = by_code[first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)]
    return row, (opens - begin[owner])[each], (closes - begin[owner])[each]


def _strip(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, at = text_buffer(batch.column("text"))
            gone = covered(batch.column("marks"), np.diff(at), width)
            total = np.r_[0, np.cumsum(gone)][at]
            starts = gone & np.r_[True, ~gone[:-1]] if len(gone) else gone
            edge = at[:-1][at[:-1] < len(raw)]
            starts[edge] = gone[edge]
            kept = raw[~gone].tobytes()
            cuts = (at - total).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(np.diff(at)), pa.array(np.diff(total).astype(np.int64)),
                 pa.array(np.diff(np.r_[0, np.cumsum(starts)][at]).astype(np.int64)),
                 pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=["rest", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Remove each UTF-8 byte covered by a `width`-byte string that also starts anywhere else.

    Returns the other columns of `docs` with n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining bytes, which may end inside a character).  Matches never
    cross rows and overlaps count.  Null text is empty; texts shorter than `width` are
    kept; equal rows are copies of each other and are both emptied; an empty table gives
    an empty result.
    """
    made = ("n_bytes", "n_removed", "n_spans", "kept")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("text", *made))).alias("rest"), "text",
                       row_key(id_column, "text").alias("owner"))
    marks = repeated_spans(rows.select("owner", "text"), Windows("byte", width, GRAM), indexed_strings)
    joined = rows.join(marks, "owner", "left").select("rest", "text", "marks")
    schema = joined.select("rest").schema
    for name in made[:3]:
        schema = schema.add(name, "long")
    return joined.mapInArrow(_strip(width), schema.add("kept", "binary")).select("rest.*", *made)


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document after its repeated 400-byte strings are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
