"""Align the tokens of two tokenizers on every text, and count which tokens match across a corpus.

Both token sequences of a text end at the same byte, so aligning them is merging two sorted
lists of token ends.  The merge is divided by merge path: a binary search on evenly spaced
diagonals finds where each of many equal stretches of the merge begins, all stretches advance
together, and what they emit, read in order, gives the links and closes the groups.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.piece_encoding import REMEMBERED, Encoder, ragged, read_tokenizer
from shelfcast.llm.stages import write_stage
from shelfcast.llm.text_arrays import slices, text_buffer

STRETCH = 64
SLICE_BYTES = 2 << 20
MERGED_AT_ONCE = 1 << 22
FREQUENT = 1 << 20
_SPACE, _CUT, _UNSURE = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CUT[[0x20, 0x0A]] = True
_UNSURE[[0x80, 0x81, 0x9A, 0xC2]] = True  # last byte but one of every non-ASCII white space


class PlainEncoder(Encoder):
    """Encodes texts piece by piece; a piece that its tokens do not spell exactly is the one id `differs`."""

    spelling: list[bytes]

    @property
    def differs(self) -> int:
        return len(self.spelling)

    def tokens(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        made = [ids if b"".join([self.spelling[i] for i in ids]) == text.encode() else [self.differs] for text, ids in zip(texts, self.tokens(texts))]
        return np.array([i for ids in made for i in ids], np.int32), np.array([len(ids) for ids in made], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each starting with a space, and the n+1 offsets of the texts into them.

        Pieces start at a space or line feed behind anything but white space, where neither
        tokenizer ever joins letters.
        """
        raw, row_at = text_buffer(texts)
        cut = _CUT[raw]
        cut[1:] &= ~_SPACE[raw[:-1]]
        cut[2:] &= ~_UNSURE[raw[:-2]]
        cut[row_at[:-1]] = True
        start = np.flatnonzero(cut)
        end, ids, sizes, at = np.r_[start[1:], len(raw)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        while at < len(start):
            to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES)))
            some, size = self.encode_pieces(raw[start[at] : end[to - 1]], start[at:to] - start[at], end[at:to] - start[at])
            ids.append(some)
            sizes.append(size)
            at = to
        return np.concatenate(ids), np.r_[0, np.cumsum(np.concatenate(sizes))][np.searchsorted(start, row_at)]


class ByteLevelEncoder(PlainEncoder):
    """Byte-level BPE; special tokens inside texts are ordinary text."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.model.encode_special_tokens = True
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        names = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        self.spelling = [bytes(letters.get(c, 0) for c in name) for name in names]

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return [made.ids for made in self.model.encode_batch(texts, add_special_tokens=False)]


class SentencePieceEncoder(PlainEncoder):
    """SentencePiece BPE, which puts a space before every text; no piece of its vocabulary may hold a line feed."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model, self.lexicon, self.remembered = SentencePieceProcessor(model_proto=model), None, REMEMBERED
        self.forget()
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("\n" in name for name in names):
            raise ValueError("pieces with line feeds are not supported")
        self.spelling = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                         else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def tokens(self, texts: list[str]) -> list[list[int]]:
        made = self.model.encode([text.removeprefix(" ") for text in texts], num_threads=1)
        return [[self.model.piece_to_id("▁")] if text == " " else ids if text[0] == " " else ids[1:] for text, ids in zip(texts, made)]


@functools.lru_cache(2)
def _encoders(tokenizer: str, model: bytes) -> tuple[PlainEncoder, PlainEncoder]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevelEncoder(tokenizer), SentencePieceEncoder(model)


def merge_path(a: np.ndarray, b: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """How many values of `a` are among the first `diagonal` values of `a` and `b` merged, ties from `a` first."""
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(a) - 1)
        more = (low < high) & (a[middle] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more | (low >= high), high, middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge two lists of token ends that finish at the same byte, a bounded number of stretches at a time.

    Yields, in order, the tokens of `a` and of `b` that overlap, and the number of tokens of
    `a` and of `b` up to each byte where both have an end.
    """
    total = len(a) + len(b)
    diagonals = np.arange(0, total, STRETCH)
    padded_a, padded_b = np.r_[a, np.iinfo(np.int64).max], np.r_[b, np.iinfo(np.int64).max]
    for at in range(0, len(diagonals), MERGED_AT_ONCE // STRETCH):
        begin = diagonals[at : at + MERGED_AT_ONCE // STRETCH]
        i = merge_path(a, b, begin)
        j = begin - i
        left, right = np.empty((2, STRETCH, len(begin)), np.int64)
        closes = np.empty((STRETCH, len(begin)), bool)
        for step in range(STRETCH):
            left[step], right[step] = i, j
            closes[step] = done = (i > 0) & (a[i - 1] == padded_b[j])
            from_a = ~done & (padded_a[i] <= padded_b[j])
            i = np.minimum(i + from_a, len(a))
            j = np.minimum(j + ~from_a, len(b))
        size = min(total - int(begin[0]), left.size)
        left, right, closes = (x.T.ravel()[:size] for x in (left, right, closes))
        yield left[~closes], right[~closes], left[closes], right[closes] + 1


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    head = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[head], np.add.reduceat(times, head) if len(head) else times


def _without(ids: np.ndarray, at: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets with the rows not in `keep` left empty."""
    size = np.where(keep, np.diff(at), 0)
    return ids[ragged(at[:-1], size)], np.r_[0, np.cumsum(size)]


def _align(shared, id_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _encoders(*shared.value)
        n_one, n_two = one.differs, two.differs
        names = np.array([f"{mark}{i}" for mark, n in ((";", n_one), (",", n_one), ("|", n_two), (",", n_two)) for i in range(n)], object)
        length_one, length_two = (np.array([len(s) for s in e.spelling] + [0], np.int64) for e in (one, two))
        number = TaskContext.get().partitionId() << 40
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        for batch in slices(batches, size=SLICE_BYTES):
            texts, rows = batch.column("text").cast(pa.large_string()).fill_null(empty), batch.num_rows
            spaced = pc.binary_join_element_wise(space, texts, empty)
            (a, a_at), (b, b_at) = one.encode(spaced), two.encode(spaced)
            good = pc.binary_length(texts).to_numpy() > 0
            for ids, at, encoder in ((a, a_at, one), (b, b_at, two)):
                good[np.searchsorted(at[1:], np.flatnonzero(ids == encoder.differs), "right")] = False
            (a, a_at), (b, b_at) = _without(a, a_at, good), _without(b, b_at, good)
            row = np.repeat(np.arange(rows), np.diff(a_at))
            links, keys, times = np.zeros(rows, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            a_group, b_group = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
            for left, right, a_close, b_close in overlaps(np.cumsum(length_one[a]), np.cumsum(length_two[b])):
                links += np.bincount(row[left], minlength=rows)
                found = _counted((row[left] * n_one + a[left]) * n_two + b[right], np.ones(len(left), np.int64))
                keys.append(found[0])
                times.append(found[1])
                a_group.append(a_close)
                b_group.append(b_close)
            a_group, b_group = np.concatenate(a_group), np.concatenate(b_group)
            key, count = _counted(np.concatenate(keys), np.concatenate(times)) if len(keys) > 2 else (keys[-1], times[-1])
            # every group is written as its tokens of one side, then those of the other
            first_a, first_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
            first_a[a_group[:-1]] = first_b[b_group[:-1]] = True
            written = np.empty(len(a) + len(b), np.int32)
            written[np.arange(len(a)) + np.repeat(b_group[:-1], np.diff(a_group))] = a + np.where(first_a, 0, n_one)
            written[np.arange(len(b)) + np.repeat(a_group[1:], np.diff(b_group))] = b + 2 * n_one + np.where(first_b, 0, n_two)
            both = (a_at + b_at).tolist()
            groups = ["".join(["".join(names[written[i : min(y, i + MERGED_AT_ONCE)]].tolist()) for i in range(x, y, MERGED_AT_ONCE)])[1:] for x, y in zip(both[:-1], both[1:])]
            pair_at = pa.array(np.searchsorted(key, np.arange(rows + 1) * n_one * n_two), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(number + np.arange(rows)), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)),
                 pa.array(np.diff(np.searchsorted(a_group[1:], a_at, "right"))), pa.array(links), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pair_at, pa.array(key % (n_one * n_two))), pa.ListArray.from_arrays(pair_at, pa.array(count))],
                names=[id_column, "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
            number += rows
    return run


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, id_column: str = "doc_id") -> DataFrame:
    """Encode a space and each text with a byte-level BPE (A) and a SentencePiece model (B), and align the tokens.

    Returns per document: the id, a unique `row`, n_a and n_b (tokens), n_groups (stretches
    between the bytes where tokens of both end), n_links (pairs of tokens that overlap), groups
    (`a1,a2|b1;a3|b2,b3`: ids of A and B by group), pairs (distinct linked ids, as A's id times
    the size of B's vocabulary plus B's id) and times (links of each pair).  Null and empty texts,
    and those that one of the tokenizers cannot spell exactly, have no tokens.  Repeated rows
    are aligned each, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(_align(shared, id_column), (
        f"{id_column} {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"))


def _look_up(shared, kept: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = batch.column("pairs").offsets.to_numpy().astype(np.int64)
            at -= at[0]
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.r_[0, np.cumsum(np.where(found, x[place] * times, 0) if len(known) else times * 0)] for x in (best, count)]
            rest = pa.array(np.r_[0, np.cumsum(~found)][at], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(np.diff(s[at])) for s in sums),
                 *(pa.ListArray.from_arrays(rest, pa.array(x[~found])) for x in (pairs, times))],
                names=[*kept, "n_best", "count_sum", "pairs", "times"])
    return run


def score_links(aligned: DataFrame, b_size: int, frequent: int = FREQUENT) -> DataFrame:
    """Weigh each document's links by how many documents of the corpus hold the same pair of ids linked.

    Replaces `pairs` and `times` by count_sum (that number, summed over the links) and n_best
    (links whose number is the highest of their A id).  `b_size` is the size of B's vocabulary.
    Counts of up to `frequent` of the commonest pairs are broadcast, which serves nearly every
    link and all hot pairs; the rare pairs left over are joined to their counts.
    """
    spark = aligned.sparkSession
    aligned = write_stage(aligned, "aligned-tokens")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = write_stage(counts.withColumn("a", F.floor(F.col("pair") / b_size)), "linked-pairs")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # one row for each id of a vocabulary
    counts = counts.join(F.broadcast(highest), "a").select(
        "pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"), F.floor(F.log2("n") * 8).alias("level"))
    levels, least, held = sorted(counts.groupBy("level").count().collect(), reverse=True), None, 0
    for level, n in levels:
        held += n
        if held > frequent:
            break
        least = level
    head = counts.where(F.col("level") >= least if least is not None else F.lit(False)).sort("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(head.column(c).to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    kinds = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    scored = aligned.mapInArrow(_look_up(shared, kept), f"{kinds}, n_best long, count_sum long, pairs array<long>, times array<long>")
    if held <= frequent:
        return scored.drop("pairs", "times")
    scored = write_stage(scored, "scored-links")
    rare = counts.where(F.col("level") < least if least is not None else F.lit(True))
    rest = (scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
            .join(rare, "pair").groupBy("row").agg(F.sum(F.col("best") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_count")))
    return scored.join(rest, "row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"))


def read_model(file: str, folder: str | None = None) -> bytes:
    """A SentencePiece model file below `folder` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two public tokenizers on every document and weigh the links over the corpus."""
    from sentencepiece import SentencePieceProcessor

    model = read_model("piece_bpe_32k.model")
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"), model)
    aligned = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return score_links(aligned, SentencePieceProcessor(model_proto=model).get_piece_size()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
