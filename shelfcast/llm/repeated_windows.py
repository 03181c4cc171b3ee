"""Windows of fixed width whose content also starts elsewhere in the corpus.

A window is `width` consecutive units (bytes or words) of one text.  Consecutive windows
with the same minimiser (smallest hashed run of `gram` units inside the window) form one
span, and equal windows always have equal minimisers.  So only spans whose minimiser
occurs again can hold repeats.  They travel as one packed string to the minimiser's
bucket, where a matcher compares them.  Minimisers that occur over `CROWDED` times
(a passage in countless documents) are not gathered: equal strings count as one, with
partial sums before the shuffle, and the windows of the distinct ones are then counted by
128-bit digest, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.key_sharing import occurrences, pack, packed_schema, unpack
from shelfcast.llm.piece_encoding import ragged
from shelfcast.llm.stages import shuffle_parts, write_stage
from shelfcast.llm.text_arrays import mix, slices, text_buffer, whole_groups, window_hashes, words

CROWDED = 1000
CHUNK_BYTES = 1 << 20
_MARK = "owner long, start int, stop int"


@dataclass(frozen=True)
class Windows:
    """What a window is: `unit` "byte" or "word", `width` units, minimisers of `gram` units."""

    unit: str
    width: int
    gram: int


def unit_hashes(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """A value per byte or a hash per word, and the n+1 row offsets into them."""
    if unit == "word":
        found = words(texts)
        return found.hash, found.first
    raw, at = text_buffer(texts)
    return raw.astype(np.uint64) + np.uint64(1), at


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, from minima of doubling widths."""
    low, have = values, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - have :][: len(values) - width + 1]) if have < width else low


def spans(hashes: np.ndarray, at: np.ndarray, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: row, first and last+1 window start in the row, minimiser.

    The end is negative where the minimiser lies at several places of the run, as in text
    that repeats itself: such a run can hold repeats even if no other has its minimiser.
    """
    none = np.zeros(0, np.int64)
    if len(hashes) < kind.width:
        return none, none, none, np.zeros(0, np.uint64)
    grams = window_hashes(hashes, kind.gram)
    bits = np.uint64(int(len(grams)).bit_length())
    placed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    chosen = (sliding_minimum(placed, kind.width - kind.gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(at) - kind.width + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    if not len(row):
        return none, none, none, np.zeros(0, np.uint64)
    start = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    least = chosen[start + at[row]]
    key = grams[least]
    opens = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])])
    stop = start[np.r_[opens[1:], len(row)] - 1] + 1
    moves = np.r_[0, np.cumsum(np.r_[True, least[1:] != least[:-1]])]
    periodic = moves[np.r_[opens[1:], len(row)]] - moves[np.minimum(opens + 1, len(row))] > 0
    return row[opens], start[opens], np.where(periodic, -stop, stop), key[opens]


def _pack_spans(kind: Windows, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, start, stop, key = spans(*unit_hashes(batch.column("text"), kind.unit), kind)
            if len(row):
                yield pack(parts, key, owners=batch.column("owner").to_numpy()[row], keys=key,
                           starts=start.astype(np.int32), stops=stop.astype(np.int32))
    return run


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owners, keys, starts, stops = unpack(batches, owners=np.int64, keys=np.uint64, starts=np.int32, stops=np.int32)
    counts = occurrences(keys)
    kept = (counts >= 2) | (stops < 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(owners[kept]), pa.array(keys[kept].view(np.int64)), pa.array(starts[kept]), pa.array(np.abs(stops[kept])),
         pa.array(counts[kept] > CROWDED)], names=["owner", "key", "start", "stop", "crowded"])


def _cut_spans(kind: Windows) -> Callable:
    """The listed spans as packed strings; stop is the end of a span's last window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            listed = batch.column("spans")
            flat = listed.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
            start, stop = (flat.field(n).to_numpy().astype(np.int64) for n in ("start", "stop"))
            stop = stop + kind.width - 1
            if kind.unit == "word":
                found = words(batch.column("text"))
                raw, begin, end = found.raw, found.start[found.first[row] + start], found.end[found.first[row] + stop - 1]
            else:
                raw, at = text_buffer(batch.column("text"))
                begin, end = at[row] + start, at[row] + stop
            data = raw.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("owner").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), flat.field("key"),
                 flat.field("crowded"), pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=["owner", "start", "stop", "key", "crowded", "packed"])
    return run


def _window_digests(packed: pa.Array, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of every packed string, and the 128-bit digests of all windows in order."""
    hashes, at = unit_hashes(packed.cast(pa.large_binary()).view(pa.large_string()), kind.unit)
    sizes = np.diff(at) - kind.width + 1
    first = ragged(at[:-1], sizes)
    one, two = (window_hashes(h, kind.width)[first].view(np.int64) for h in (hashes, mix(hashes + np.uint64(77))))
    return sizes, one, two


def _name_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name blocks of about CHUNK_BYTES of neighbouring strings after their first string."""
    for batch in slices(batches, "packed", CHUNK_BYTES):
        block = np.full(batch.num_rows, batch.column("d1")[0].as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array(block), *(batch.column(c) for c in ("owner", "start", "packed"))], names=["block", "owner", "start", "packed"])


def _block_windows(kind: Windows) -> Callable:
    """The distinct windows of each block, and how often each starts there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed", CHUNK_BYTES):
            sizes, one, two = _window_digests(batch.column("packed"), kind)
            found = pa.table({"block": np.repeat(batch.column("block").to_numpy(), sizes), "w1": one, "w2": two})
            yield from found.group_by(["block", "w1", "w2"]).aggregate([([], "count_all")]).rename_columns(["block", "w1", "w2", "n"]).to_batches()
    return run


def _mark_block(kind: Windows) -> Callable:
    """Unit spans of a block's strings that are covered by the listed windows."""
    def run(strings: pa.Table, listed: pa.Table) -> pa.Table:
        row = begin = end = np.zeros(0, np.int64)
        if strings.num_rows and listed.num_rows:
            sizes, one, two = _window_digests(strings.column("packed").combine_chunks(), kind)
            known = listed.sort_by("w1")
            first, second = known.column("w1").to_numpy(), known.column("w2").to_numpy()
            at = np.minimum(np.searchsorted(first, one), len(first) - 1)
            flags = np.zeros(len(one) + len(sizes), bool)  # a false ends each string
            flags[np.arange(len(one)) + np.repeat(np.arange(len(sizes)), sizes)] = (first[at] == one) & (second[at] == two)
            opens, closes = runs(flags)
            head = np.cumsum(sizes + 1) - sizes - 1
            row = np.searchsorted(head, opens, "right") - 1
            begin, end = opens - head[row], closes - head[row] + kind.width - 1
        start = strings.column("start").to_numpy()[row]
        return pa.table({"owner": strings.column("owner").to_numpy()[row], "start": (start + begin).astype(np.int32), "stop": (start + end).astype(np.int32)})
    return run


def _crowded_spans(strings: DataFrame, kind: Windows, parts: int) -> DataFrame:
    """Repeated windows among distinct strings that share few minimisers.

    Neighbours by minimiser form blocks.  Only a block's distinct windows are counted and
    looked up, so a passage in countless documents costs a row for each block, not for
    each document.
    """
    blocks = write_stage(
        strings.repartitionByRange(parts, "key", "d1").sortWithinPartitions("key", "d1").select("d1", "owner", "start", "packed")
        .mapInArrow(_name_blocks, "block long, owner long, start int, packed binary"), "crowded-blocks")
    windows = write_stage(blocks.mapInArrow(_block_windows(kind), "block long, w1 long, w2 long, n long"), "block-windows")
    again = windows.groupBy("w1", "w2").agg(F.sum("n").alias("n")).where("n > 1").select("w1", "w2")
    again = windows.join(again, ["w1", "w2"]).select("block", "w1", "w2")
    return blocks.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(_mark_block(kind), _MARK)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 index of every run of true values."""
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _match_buckets(kind: Windows, matcher: Callable) -> Callable:
    """Apply `matcher` to whole buckets, a bounded amount of text at a time; rows come sorted by key."""
    def marks(table: pa.Table) -> pa.RecordBatch:
        owner, start = table.column("owner").to_numpy(), table.column("start").to_numpy()
        row, begin, end = matcher(table.column("packed").combine_chunks(), kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(owner[row]), pa.array((start[row] + begin).astype(np.int32)),
             pa.array((start[row] + end + kind.width - 1).astype(np.int32))], names=["owner", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", "packed", CHUNK_BYTES):
            yield marks(table)

    return run


def row_key(*columns: str) -> Column:
    """64-bit key of a row from its id and text; equal rows share it, and share their result."""
    return F.xxhash64(*columns)


def repeated_spans(docs: DataFrame, kind: Windows, matcher: Callable) -> DataFrame:
    """Unit spans covered by repeated windows, per row of `docs` (columns owner, text).

    Returns owner and marks (array of start and stop units, unsorted, may overlap), for
    rows that have any.  Rows with the text of another row are covered whole; only one of
    them goes on to be compared with other texts.
    """
    spark, parts = docs.sparkSession, shuffle_parts(docs.sparkSession)
    docs = docs.select("owner", F.coalesce("text", F.lit("")).alias("text"))
    found = write_stage(
        docs.mapInArrow(_pack_spans(kind, parts), packed_schema("owners", "keys", "starts", "stops")).repartitionById(parts, "part")
        .mapInArrow(_repeated_spans, "owner long, key long, start int, stop int, crowded boolean"), "repeated-minimisers")
    texts = docs.where(F.octet_length("text") >= kind.width).select(
        "owner", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(7), "text").alias("t2"))
    copied = texts.groupBy("t1", "t2").agg(F.count("*").alias("n"), F.min("owner").alias("kept")).where("n > 1")
    copies = write_stage(texts.join(copied, ["t1", "t2"]).select("owner", (F.col("owner") != F.col("kept")).alias("spare")), "copied-texts")
    listed = (found.join(copies.where("spare").select("owner").distinct(), "owner", "left_anti")
              .groupBy("owner").agg(F.collect_list(F.struct("key", "start", "stop", "crowded")).alias("spans")))
    cut = write_stage(docs.join(listed, "owner").select("owner", "text", "spans").mapInArrow(
        _cut_spans(kind), "owner long, start int, stop int, key long, crowded boolean, packed binary"), "packed-spans")
    matched = (cut.where("NOT crowded").select("owner", "start", "key", "packed")
               .repartition(parts, "key").sortWithinPartitions("key").mapInArrow(_match_buckets(kind, matcher), _MARK))
    crowd = cut.where("crowded").withColumns({"d1": F.xxhash64("packed"), "d2": F.xxhash64(F.lit(7), "packed")})
    alike = crowd.groupBy("d1", "d2", "packed").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min(F.struct("owner", "start")).alias("head"))
    alike = write_stage(alike.select("d1", "d2", "n", "key", "head.owner", "head.start", "packed"), "crowded-spans")
    equal = crowd.join(alike.where("n > 1").select("d1", "d2"), ["d1", "d2"]).select("owner", "start", "stop")
    again = _crowded_spans(alike, kind, parts)
    whole = copies.select("owner", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop")).distinct()
    return (matched.unionByName(equal).unionByName(again).unionByName(whole)
            .groupBy("owner").agg(F.collect_list(F.struct("start", "stop")).alias("marks")))


def covered(marks: pa.Array, sizes: np.ndarray, width: int) -> np.ndarray:
    """True for every unit inside a mark; rows with fewer than `width` units have no windows."""
    at = np.r_[0, np.cumsum(sizes)]
    flat = marks.flatten()
    row = np.repeat(np.arange(len(sizes)), np.diff(marks.offsets.to_numpy()))
    start, stop = (np.minimum(flat.field(n).to_numpy().astype(np.int64), sizes[row]) + at[row] for n in ("start", "stop"))
    real = sizes[row] >= width
    depth = np.bincount(start[real], minlength=at[-1] + 1) - np.bincount(stop[real], minlength=at[-1] + 1)
    return np.cumsum(depth[:-1]) > 0
