"""BPE encoding through a compiled lexicon of frequent words, and decoding.

The most frequent pieces of the corpus become a minimal acyclic transducer: an automaton
that shares prefixes and suffixes and numbers its words, each number naming the piece's
ids.  Workers map the finished file into memory.  Pieces outside the lexicon are merged by
the tokenizer itself, so every text gets exactly the tokenizer's ids.
"""

from __future__ import annotations

import functools
import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfcast.llm.piece_encoding import Encoder, keeps_spaces, pieces, ragged, read_tokenizer
from shelfcast.llm.text_arrays import slices, span_hashes

FREQUENT = 50_000
REMEMBERED = 500_000  # pieces outside the lexicon that a worker keeps
SLICE_BYTES = 2 << 20
LEAST = 3  # occurrences in one slice of text that make a piece a candidate


def _count(tokenizer: str) -> Callable:
    """Pieces that are frequent within a slice, with their counts."""
    spaces = keeps_spaces(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, start, end, _ = pieces(batch.column("text"), spaces)
            _, example, n = np.unique(span_hashes(raw, start, end), return_index=True, return_counts=True)
            example, n, data = example[n >= LEAST], n[n >= LEAST], raw.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([data[a:b] for a, b in zip(start[example].tolist(), end[example].tolist())], pa.binary()), pa.array(n)], names=["piece", "n"])
    return run


def minimal_automaton(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arcs of the smallest automaton for sorted distinct words.

    Returns, by arc in order of (state, byte): that pair as one number, the next state and
    how many words lie before the arc; and for each state whether a word ends there.  State
    0 is the start.
    """
    known: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple]] = []
    words_from: list[int] = []
    path: list[list] = [[False, []]]  # open states from the start: ends a word, arcs so far

    def close(depth: int) -> None:
        while len(path) > depth:
            ends, arcs = path.pop()
            key = (ends, tuple(arcs))
            if key not in known:
                known[key] = len(nodes)
                nodes.append(key)
                words_from.append(ends + sum(words_from[to] for _, to in arcs))
            if path:
                path[-1][1][-1] = (path[-1][1][-1], known[key])

    last = b""
    for word in spelled:
        shared = len(os.path.commonprefix((last, word)))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    top = len(nodes) - 1  # the start closes last; number the states from it
    arcs = []
    for state, (ends, out) in enumerate(nodes):
        before = int(ends)
        for byte, to in out:
            arcs.append(((top - state) << 8 | byte, top - to, before))
            before += words_from[to]
    table = np.array(sorted(arcs), np.int32).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2], np.array([n[0] for n in reversed(nodes)], bool)


class Lexicon:
    """A compiled lexicon file, mapped into memory."""

    def __init__(self, file: str):
        parts = np.load(file, mmap_mode="r")
        sizes, at = parts[:5], 5
        found = []
        for size in sizes.tolist():
            found.append(parts[at : at + size])
            at += size
        self.arcs, self.next, self.before, self.offsets, self.ids = found
        self.ends = parts[at:]

    @staticmethod
    def write(file: str, spelled: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        arcs, next_, before, ends = minimal_automaton(spelled)
        parts = [arcs, next_, before, np.r_[0, np.cumsum(sizes)], ids]
        np.save(file, np.concatenate([[len(p) for p in parts], *parts, ends]).astype(np.int32))

    def look_up(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each byte span is in the lexicon, and where its ids begin and how many they are."""
        state, number, step = np.zeros(len(start), np.int32), np.zeros(len(start), np.int64), 0
        alive = np.flatnonzero(end > start) if len(self.arcs) else np.zeros(0, np.int64)
        found = np.zeros(len(start), bool)
        while len(alive):
            key = state[alive] << 8 | raw[start[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            good = self.arcs[at] == key
            alive, at, step = alive[good], at[good], step + 1
            state[alive], number[alive] = self.next[at], number[alive] + self.before[at]
            done = start[alive] + step == end[alive]
            found[alive[done]] = self.ends[state[alive[done]]] == 1
            alive = alive[~done]
        number[~found] = 0
        return found, self.offsets[number].astype(np.int64), np.where(found, self.offsets[number + 1] - self.offsets[number], 0).astype(np.int64)


def compile_lexicon(docs: DataFrame, tokenizer: str, size: int = FREQUENT) -> str:
    """Compile the `size` most frequent pieces of all texts and hand the file to the executors; returns its name."""
    counted = docs.select("text").mapInArrow(_count(tokenizer), "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    spelled = sorted(bytes(r[0]) for r in counted.orderBy(F.desc("n"), "piece").limit(size).select("piece").collect())
    ids, sizes = Encoder(tokenizer).merge([p.decode() for p in spelled]) if spelled else (np.zeros(1, np.int32), np.zeros(1, np.int64))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    file = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    Lexicon.write(file, spelled, ids, sizes)
    docs.sparkSession.sparkContext.addFile(file)
    return name


@functools.lru_cache(1)
def _lexicon_encoder(tokenizer: str, name: str) -> Encoder:
    return Encoder(tokenizer, Lexicon(SparkFiles.get(name)), REMEMBERED)


def _encode(tokenizer, name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _lexicon_encoder(tokenizer.value, name)
        for batch in slices(batches, size=SLICE_BYTES):
            ids, at = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))], names=["rest", "ids"])
    return run


def encode_texts(docs: DataFrame, tokenizer: str, size: int = FREQUENT) -> DataFrame:
    """Replace column text by ids, an array of the tokenizer's ids without special tokens added.

    Null and empty texts have no ids.  A column named ids is replaced; an empty table gives
    an empty result.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("text", "ids"))).alias("rest"), "text")
    name, shared = compile_lexicon(docs, tokenizer, size), docs.sparkSession.sparkContext.broadcast(tokenizer)
    return rows.mapInArrow(_encode(shared, name), rows.select("rest").schema.add("ids", ArrayType(IntegerType()))).select("rest.*", "ids")


@functools.lru_cache(1)
def token_bytes(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens end to end, and their offsets, for a byte-level vocabulary.

    Such vocabularies spell printable Latin-1 bytes as themselves and the others as the
    code points from 256 on, in order.
    """
    content = json.loads(tokenizer)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {b: b for b in plain} | {256 + i: b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    spelled = {i: bytes(byte[ord(c)] for c in t) for t, i in content["model"]["vocab"].items()}
    spelled |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    listed = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return np.frombuffer(b"".join(listed), np.uint8), np.r_[0, np.cumsum([len(t) for t in listed])]


def _decode(tokenizer) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, at = token_bytes(tokenizer.value)
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                listed = some.column("ids")
                ids, cuts = listed.flatten().to_numpy(), listed.offsets.to_numpy()
                size = at[ids + 1] - at[ids]
                data = raw[ragged(at[ids], size)].tobytes()
                ends = np.r_[0, np.cumsum(size)][cuts - cuts[0]].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([some.column("rest"), listed, pa.array(texts, pa.string())], names=["rest", "ids", "decoded"])
    return run


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add column decoded, the text of column ids, special tokens included; null ids are an empty text."""
    rows = encoded.select(F.struct(*(c for c in encoded.columns if c not in ("ids", "decoded"))).alias("rest"),
                          F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return rows.mapInArrow(_decode(shared), rows.select("*").schema.add("decoded", "string")).select("rest.*", "ids", "decoded")


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
