"""Token ids on disk in canonical Huffman codes, with blocks that decode on their own.

The format is a folder of two Parquet tables.  `codes` has the code length of every id that
occurs (at most 16 bits; lengths alone fix canonical codes).  `ids` has one row for each
run of documents: start (ids before it in the corpus), docs (id and number of ids of each
document), bits (the codes, most significant bit first) and checkpoints (the bit offset of
every 256th id, 32-bit).  Runs are in corpus order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.piece_encoding import read_tokenizer
from shelfcast.llm.stages import shuffle_parts, stage_path
from shelfcast.llm.text_arrays import slices
from shelfcast.llm.token_tables import token_table, unpack_ids

LIMIT = 16
BLOCK = 256
RUN_BYTES = 2 << 20
END_ID = 2


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most `limit` bits for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, kinds = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.r_[leaves, pairs]
        rank = np.argsort(merged, kind="stable")
        level, kinds = merged[rank], [*kinds, rank < n]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(kinds):
        chosen = int(leaf[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids by length and value, and their codes: each the next free one of its length."""
    order = np.lexsort((ids, lengths))
    spans = np.int64(1) << (LIMIT - lengths[order])
    return order, (np.cumsum(spans) - spans) >> (LIMIT - lengths[order])


def encode_bits(ids: np.ndarray, code: np.ndarray, length: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Codes of `ids` end to end, and the bit offset of every block."""
    size = length[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word, over = at >> 6, (at & 63) + size - 64
    value = code[ids].astype(np.uint64)
    out = np.zeros(int(at[-1] + size[-1] >> 6) + 2, np.uint64)
    fits = np.where(over > 0, value >> np.maximum(over, 0).astype(np.uint64), value << np.maximum(-over, 0).astype(np.uint64))
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    out[word[first]] = np.add.reduceat(fits, first)
    split = np.flatnonzero(over > 0)
    out[word[split] + 1] += value[split] << (64 - over[split]).astype(np.uint64)
    return out.byteswap().tobytes(), at[::BLOCK].astype(np.uint32)


def decode_bits(bits: bytes, checkpoints: np.ndarray, n: int, symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The n ids again: all blocks step together, one table look-up for each id."""
    raw = np.frombuffer(bits, np.uint8).astype(np.uint32)
    at, out = checkpoints.astype(np.int64), np.zeros((BLOCK, len(checkpoints)), np.uint32)
    top = 8 * len(raw) - 24
    for step in range(min(BLOCK, n)):
        byte = at >> 3
        window = (raw[byte] << 16 | raw[byte + 1] << 8 | raw[byte + 2]) >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[step] = symbol[window]
        at = np.minimum(at + length[window], top)
    return out.T.reshape(-1)[:n]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist()):
            found = np.bincount(unpack_ids(data, n), minlength=len(total))
            found[: len(total)] += total
            total = found
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["id", "n"])


def _one_part_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A scan task can read the files of several parts, whose documents don't follow on each other."""
    for batch in batches:
        cuts = np.r_[0, np.flatnonzero(np.diff(batch.column("part").to_numpy())) + 1, batch.num_rows].tolist()
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _write_runs(book, starts: dict[int, int], id_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, length = book.value
        for batch in slices(_one_part_each(batches), "ids", RUN_BYTES):
            n = batch.column("n_tokens")
            ids = np.concatenate([unpack_ids(d, k) for d, k in zip(batch.column("ids").to_pylist(), n.to_pylist())])
            bits, checkpoints = encode_bits(ids, code, length)
            docs = pa.StructArray.from_arrays([batch.column(id_column), n], names=["id", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([starts[batch.column("part")[0].as_py()] + batch.column("before")[0].as_py()]),
                 pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                 pa.array([checkpoints.tobytes()]), pa.array([bits])], names=["start", "docs", "checkpoints", "bits"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_column: str = "doc_id") -> None:
    """Encode every text, close it with `end_id`, and write the ids to `path` in ascending id order.

    Null and empty texts are a lone `end_id`; rows with equal ids keep any order; rows with a
    null id come first; an empty table gives a folder without rows.
    """
    spark = docs.sparkSession
    ordered = docs.select(id_column, "text").repartitionByRange(shuffle_parts(spark), id_column).sortWithinPartitions(id_column)
    table, starts = token_table(ordered, tokenizer, end_id, id_column)
    counts = np.array(table.mapInArrow(_count, "id long, n long").groupBy("id").sum("n").collect(), np.int64).reshape(-1, 2)
    lengths = code_lengths(counts[:, 1])
    order, codes = canonical_codes(counts[:, 0], lengths)
    code, length = (np.zeros(int(counts[:, 0].max(initial=0)) + 1, np.uint32) for _ in range(2))
    code[counts[order, 0]], length[counts[:, 0]] = codes, lengths
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(counts[:, 0], lengths)], "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    kind = docs.schema[id_column].dataType.simpleString()
    book = spark.sparkContext.broadcast((code, length))
    # a table read back comes in any order of its files
    table = table.repartitionByRange(shuffle_parts(spark), "part", "before").sortWithinPartitions("part", "before")
    table.mapInArrow(_write_runs(book, starts, id_column),
                     f"start long, docs array<struct<id: {kind}, n: long>>, checkpoints binary, bits binary").write.parquet(f"{path}/ids")


def _read_runs(table) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, length = table.value
        for batch in batches:
            for start, docs, points, bits in zip(*(batch.column(c) for c in ("start", "docs", "checkpoints", "bits"))):
                docs = docs.values
                n = docs.field("n").to_numpy()
                ids = decode_bits(bits.as_py(), np.frombuffer(points.as_py(), np.uint32), int(n.sum()), symbol, length)
                at = np.r_[0, np.cumsum(n)]
                data, cuts = ids.tobytes(), (4 * at).tolist()
                yield pa.RecordBatch.from_arrays(
                    [docs.field("id"), pa.array(start.as_py() + at[:-1]), pa.array(n),
                     pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], names=["id", "start", "n_tokens", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Documents of a written folder: id, start, n_tokens and ids as packed little-endian 32-bit integers."""
    known = np.array(spark.read.parquet(f"{path}/codes").collect(), np.int64).reshape(-1, 2)
    order, codes = canonical_codes(known[:, 0], known[:, 1])
    symbol, length = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.int64)
    spans = 1 << (LIMIT - known[order, 1])
    symbol[: spans.sum()], length[: spans.sum()] = np.repeat(known[order, 0], spans), np.repeat(known[order, 1], spans)
    rows = spark.read.parquet(f"{path}/ids")
    kind = rows.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    return (rows.mapInArrow(_read_runs(spark.sparkContext.broadcast((symbol, length))), f"id {kind}, start long, n_tokens long, ids binary")
            .withColumnRenamed("id", id_column))


def huffman_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as Huffman-coded token files and read them back."""
    path = stage_path(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, path, read_tokenizer("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
