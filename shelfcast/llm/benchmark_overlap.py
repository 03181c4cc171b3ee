"""Find passages of test sets inside training documents, to keep evaluation honest.

Wu-Manber search for many strings at once, over words instead of letters: a table tells for
each pair of words how far the search may skip before any test string can end there.  Where
it may not skip, the pair and the hash of the words before it select the test strings to
compare, letter by letter.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.piece_encoding import ragged
from shelfcast.llm.text_arrays import mix, slices

WIDTH = 10
BLOCK_BYTES = 8 << 20
STRETCH = 512
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class WordStream:
    """All words of a text column, lower-cased and each closed by a zero byte, with a code for each word.

    Word i is letters[at[i]:at[i+1]]; those of row r are first[r] to first[r+1].  Codes are
    taken from a word's length and its first and last eight bytes, so different words may share one.
    """

    def __init__(self, texts: pa.Array):
        empty, line = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        closed = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(empty), empty, line)
        row_at = np.frombuffer(closed.buffers()[1], np.int64)[: len(closed) + 1]
        low = _LETTERS[np.frombuffer(closed.buffers()[2] or b"", np.uint8)[: row_at[-1]]]
        inside = low > 0
        closing = np.r_[False, inside[:-1]] & ~inside
        self.first = np.searchsorted(np.flatnonzero(closing), row_at)
        self.letters = low[inside | closing]
        self.at = np.r_[0, np.flatnonzero(self.letters == 0) + 1]
        size = np.diff(self.at) - 1
        eight = np.ndarray(len(self.letters) + 1, "<u8", np.r_[self.letters, np.zeros(8, np.uint8)], strides=(1,))
        head = eight[self.at[:-1]] & _FIRST[np.minimum(size, 8)]
        tail = eight[self.at[:-1] + np.maximum(size - 8, 0)] & _FIRST[np.minimum(size, 8)]
        self.code = mix(mix(head + size.astype(np.uint64) * _PAIR) + tail)

    def window(self, start: np.ndarray, width: int) -> np.ndarray:
        """Hash of the `width` words from each start."""
        total = np.zeros(len(start), np.uint64)
        for k in range(width):
            total += self.code[start + k] * _ODD[k % 64]
            total = mix(total)
        return total

    def spelled(self, start: np.ndarray, width: int) -> list[bytes]:
        data = memoryview(self.letters)
        return [bytes(data[a:b]) for a, b in zip(self.at[start].tolist(), self.at[start + width].tolist())]


class WuManber:
    """Search tables for test strings of `width` words each, given by their starts in a stream."""

    def __init__(self, stream: WordStream, start: np.ndarray, item: np.ndarray, width: int):
        self.width, self.pair = width, min(2, width)
        self.bits = np.uint64(64 - max(12, int(len(start) * width).bit_length() + 3))
        self.shift = np.full(1 << (64 - int(self.bits)), width - self.pair + 1, np.uint8 if width < 256 else np.int64)
        for k in range(self.pair - 1, width):
            np.minimum.at(self.shift, self._block(stream, start + k) >> self.bits, width - 1 - k)
        key, spelled = self._key(stream, start), stream.spelled(start, width)
        order = sorted(range(len(start)), key=lambda i: (key[i], spelled[i]))
        new = np.array([i == 0 or spelled[order[i]] != spelled[order[i - 1]] for i in range(len(order))])
        head = np.flatnonzero(new)
        self.strings, self.keys = [spelled[order[i]] for i in head.tolist()], key[order][head]
        self.items, self.item_at = item[order], np.r_[head, len(order)]

    def _block(self, stream: WordStream, end: np.ndarray) -> np.ndarray:
        code = stream.code[end]
        return mix(code + stream.code[end - 1] * _PAIR) if self.pair == 2 else mix(code)

    def _key(self, stream: WordStream, start: np.ndarray) -> np.ndarray:
        """Bucket of the closing words in the upper half, hash of the whole string in the lower."""
        half = np.uint64(32)
        return (self._block(stream, start + self.width - 1) >> half << half) | (stream.window(start, self.width) >> half)

    def find(self, stream: WordStream) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences, and which string occurs there.  No occurrence crosses rows."""
        count = np.maximum(np.diff(stream.first) - self.width + 1, 0)
        lanes = -(-count // STRETCH)
        begin = np.repeat(stream.first[:-1], lanes) + ragged(np.zeros(len(lanes), np.int64), lanes) * STRETCH
        end = np.minimum(begin + STRETCH, np.repeat(stream.first[:-1] + count, lanes))
        stops = [np.zeros(0, np.int64)]
        while len(begin):  # every lane moves on by its own skip
            skip = self.shift[self._block(stream, begin + self.width - 1) >> self.bits]
            stops.append(begin[skip == 0])
            begin = begin + np.maximum(skip, 1)
            going = begin < end
            begin, end = begin[going], end[going]
        at = np.concatenate(stops)
        key = self._key(stream, at)
        low = np.searchsorted(self.keys, key)
        some = np.searchsorted(self.keys, key, "right") - low
        at, string = np.repeat(at, some), ragged(low, some)
        same = np.array([a == self.strings[b] for a, b in zip(stream.spelled(at, self.width), string.tolist())], bool)
        return at[same], string[same]


class TestStrings:
    """Every window of `width` words of the given items, and shorter items whole, ready to search for."""

    __test__ = False

    def __init__(self, ids: list[str], texts: list[str | None], width: int):
        self.ids = np.array(sorted(set(ids)), object)
        rank = {item: i for i, item in enumerate(self.ids)}
        stream, self.searches = WordStream(pa.array(texts, pa.large_string())), []
        size = np.diff(stream.first)
        owner = np.array([rank[i] for i in ids], np.int64)
        for m in sorted({min(n, width) for n in size.tolist()} - {0}):
            rows = np.flatnonzero(np.minimum(size, width) == m)
            windows = size[rows] - m + 1
            self.searches.append(WuManber(stream, ragged(stream.first[rows], windows), np.repeat(owner[rows], windows), m))

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """For each text its number of words, the runs of words inside test strings, and the ids of their items."""
        stream = WordStream(texts)
        edge, found = np.zeros(len(stream.at), np.int64), [np.zeros(0, np.int64)]
        for search in self.searches:
            at, string = search.find(stream)
            edge += np.bincount(at, minlength=len(edge)) - np.bincount(at + search.width, minlength=len(edge))
            row = np.searchsorted(stream.first[1:], at, "right")
            row, string = np.divmod(np.unique(row * len(search.strings) + string), max(1, len(search.strings)))
            some = np.diff(search.item_at)[string]
            found.append(np.unique(np.repeat(row, some) * len(self.ids) + search.items[ragged(search.item_at[string], some)]))
        hit = np.cumsum(edge)[:-1] > 0
        starts, ends = np.zeros(len(hit) + 1, bool), np.zeros(len(hit) + 1, bool)
        starts[stream.first] = ends[stream.first] = True
        opens = np.flatnonzero(hit & (starts[:-1] | ~np.r_[False, hit[:-1]]))
        closes = np.flatnonzero(hit & (ends[1:] | ~np.r_[hit[1:], False])) + 1
        of = np.searchsorted(stream.first[1:], opens, "right")
        runs = pa.StructArray.from_arrays([pa.array(opens - stream.first[of]), pa.array(closes - stream.first[of])], names=["first", "end"])
        rows = np.arange(len(texts) + 1)
        row, item = np.divmod(np.unique(np.concatenate(found)), max(1, len(self.ids)))
        return (np.diff(stream.first), pa.ListArray.from_arrays(pa.array(np.searchsorted(of, rows), pa.int32()), runs),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(row, rows), pa.int32()), pa.array(self.ids[item], pa.string())))


def _search(tests, id_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, runs, items = tests.value.overlaps(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (id_column, "digest")), pa.array(size), runs, items],
                                             names=[id_column, "digest", "n_words", "runs", "items"])
    return run


def _merged(runs: Column) -> Column:
    """Runs that overlap or touch joined into one, in order."""
    one = "array<struct<first:bigint,end:bigint>>"
    return F.aggregate(F.array_sort(runs), F.array().cast(one), lambda done, r: F.when(
        F.try_element_at(done, F.lit(-1)).end >= r.first,
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.try_element_at(done, F.lit(-1)).first.alias("first"), F.greatest(F.try_element_at(done, F.lit(-1)).end, r.end).alias("end")))))
        .otherwise(F.concat(done, F.array(r))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                       width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every run of `width` words of a benchmark item that also stands in a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared without the case
    of A-Z.  A shorter item is searched for whole; one without words, never.  Returns one row per
    document: id, n_words, runs (words `first` to `end`, exclusive, inside any such passage) and
    items (ids of the items found, as text, in order).  Null and empty texts have no words, a
    null item id counts as an empty one, repeated rows are searched each, other columns are
    ignored, and empty tables are allowed.

    The search tables are broadcast, so a benchmark of more than `block_bytes` of text is cut into
    blocks of about that size; each block is searched for in a pass of its own.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) // block_bytes)
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, "text", (F.xxhash64("text") if blocks > 1 else F.lit(0).cast("long")).alias("digest"))
    passes = []
    for b in range(blocks):
        some = items.where(block == b).toArrow()
        tests = spark.sparkContext.broadcast(TestStrings(some.column("item").to_pylist(), some.column("text").to_pylist(), width))
        passes.append(rows.mapInArrow(_search(tests, id_column), f"{id_column} {kind}, digest long, n_words long, runs array<struct<first:bigint,end:bigint>>, items array<string>"))
    if blocks == 1:
        return passes[0].drop("digest")
    every = functools.reduce(DataFrame.union, [p.withColumn("pass", F.lit(b)) for b, p in enumerate(passes)])
    together = every.groupBy(id_column, "digest", "n_words").agg(  # equal rows find the same, so the sets stay as small as the number of blocks
        F.count_if(F.col("pass") == 0).alias("copies"), _merged(F.flatten(F.collect_set("runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return together.select(id_column, "n_words", "runs", "items", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark every document that holds ten words in a row of a benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.end - r.first)
    return benchmark_overlaps(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))
