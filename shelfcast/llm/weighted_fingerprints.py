"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted words.  For every sample, each word draws two Gamma(2, 1)
values and one uniform value from its hash; the word that wins, with its quantised weight,
is the sample.  Two texts agree in a sample with a chance equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.stages import shuffle_parts
from shelfcast.llm.text_arrays import slices, words

SAMPLES = 128  # a standard error of 0.035 at a likeness of 0.8
BLOCK = 32  # samples drawn from one hash of a word
TEXT_BYTES = 2 << 20  # text signed at a time
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_HEX = np.frombuffer(b"0123456789ABCDEF", np.uint8)


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def xxhash64(data: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of every row of a byte matrix, as Spark's xxhash64 gives it, each with its own seed."""
    width, at = data.shape[1], 0
    if width >= 32:
        lanes = [seed + _P1 + _P2, seed + _P2, seed.copy(), seed - _P1]
        for at in range(0, width - 31, 32):
            part = np.ascontiguousarray(data[:, at:at + 32]).view("<u8")
            lanes = [_turn(lane + part[:, i] * _P2, 31) * _P1 for i, lane in enumerate(lanes)]
        at += 32
        h = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            h = (h ^ (_turn(lane * _P2, 31) * _P1)) * _P1 + _P4
    else:
        h = seed + _P5
    h = h + np.uint64(width)
    for at in range(at, width - 7, 8):
        h = _turn(h ^ (_turn(np.ascontiguousarray(data[:, at:at + 8]).view("<u8")[:, 0] * _P2, 31) * _P1), 27) * _P1 + _P4
    at = width - width % 8
    if width - at >= 4:
        h = _turn(h ^ (np.ascontiguousarray(data[:, at:at + 4]).view("<u4")[:, 0].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at += 4
    for at in range(at, width):
        h = _turn(h ^ (data[:, at].astype(np.uint64) * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def _seeds(n: int) -> np.ndarray:
    return np.full(n, 42, np.uint64)


def _numbered(terms: np.ndarray, number: int) -> np.ndarray:
    """Hashes of `number` seeded by `terms`."""
    return xxhash64(np.broadcast_to(np.array([number], "<u4").view(np.uint8), (len(terms), 4)), terms)


def _rehashed(terms: np.ndarray) -> np.ndarray:
    return xxhash64(terms.reshape(-1, 1).view(np.uint8), _seeds(len(terms)))


def _uniform(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
    """A value in (0, 1) from `width` bits of a hash."""
    return (((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.float64) + 0.5) / float(1 << width)


def sign_texts(texts: pa.Array, samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (a row of `samples` numbers for every text) and which texts have words at all.

    Words are split at white space and weigh their count times their squared length, so
    that the rarer long words tell texts apart.  Whatever a word draws is drawn once for all
    texts; only the weight differs from text to text.
    """
    found = words(texts)
    signed, has_words = np.zeros((len(texts), samples), np.int64), found.counts > 0
    if not len(found.hash):
        return signed, has_words
    _, first, term = np.unique(found.hash, return_index=True, return_inverse=True)
    start, width = found.start[first], (found.end - found.start)[first]
    names = np.empty(len(first), np.uint64)
    for w in np.unique(width):
        same = np.flatnonzero(width == w)
        for some in np.array_split(same, -(-len(same) * int(w) // TEXT_BYTES)):
            names[some] = xxhash64(found.raw[start[some, None] + np.arange(w)], _seeds(len(some)))
    letters = np.concatenate(([0], np.cumsum((found.raw & 0xC0) != 0x80)))
    pairs, n = np.unique(np.repeat(np.arange(len(texts)), found.counts) * len(first) + term, return_counts=True)
    row, term = np.divmod(pairs, len(first))
    log_weight = np.log(n) + 2 * np.log(letters[start + width] - letters[start])[term]
    opens = np.flatnonzero(np.diff(row, prepend=-1))
    for k in range(samples):
        if k % BLOCK == 0:
            drawn_from = _rehashed(_numbered(_rehashed(names), k // BLOCK))
        one, two = _numbered(drawn_from, 2 * (k % BLOCK)), _numbered(drawn_from, 2 * (k % BLOCK) + 1)
        step, shift = -np.log(_uniform(one, 0, 21) * _uniform(one, 21, 21)), _uniform(one, 42, 21)[term]
        reach = np.log(-np.log(_uniform(two, 0, 31) * _uniform(two, 31, 31)))[term]
        step = step[term]
        level = np.floor(log_weight / step + shift)
        rank = reach - step * (level - shift + 1)
        drawn = ((one & np.uint64(0xFFFFFF)).astype(np.int64)[term] + level.astype(np.int64) * 7_368_787) & 0xFFFFFF
        # the rank in the upper 39 bits, the word and its quantised weight in the lower 24
        signed[row[opens], k] = np.minimum.reduceat((((rank + 100) * float(1 << 32)).astype(np.int64) << 24) | drawn, opens) & 0xFFFFFF
    return signed, has_words


def likeness(a: np.ndarray, a_words: np.ndarray, b: np.ndarray, b_words: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row; two texts without words are alike, one such text is like no other."""
    return np.where(a_words & b_words, (a == b).mean(axis=1), (a_words == b_words).astype(np.float64))


def _hex(signed: np.ndarray, has_words: np.ndarray) -> pa.Array:
    """Six hex digits a sample; empty for texts without words."""
    digits = _HEX[(signed[has_words][:, :, None] >> np.arange(20, -1, -4)) & 15]
    ends = np.concatenate(([0], np.cumsum(has_words * (6 * signed.shape[1])))).astype(np.int32)
    return pa.StringArray.from_buffers(len(signed), pa.py_buffer(ends), pa.py_buffer(digits.tobytes()))


def _compare(batches: Iterator[pa.RecordBatch], samples: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of rows sorted by part and place; the last row of a slice waits for its successor."""
    held = None

    def finished(part, signed, has_words) -> pa.RecordBatch:
        fields, parts, own, own_words = held
        after, after_words = np.concatenate((own[1:], signed)), np.concatenate((own_words[1:], has_words))
        after_words = after_words & (np.concatenate((parts[1:], part)) == parts)
        return pa.RecordBatch.from_pydict({**fields, "near_next": pa.array(likeness(own, own_words, after, after_words))})

    for batch in slices(batches, size=TEXT_BYTES):
        parts = batch["part"].to_numpy()
        own, own_words = sign_texts(batch["text"], samples)
        changed, changed_words = sign_texts(batch["edited"], samples)
        if held:
            yield finished(parts[:1], own[:1], own_words[:1])
        fields = {c: batch[c] for c in ("guest", "id", "n_chars", "edited_sha256")} | {
            "fingerprint": _hex(own, own_words), "edited_fingerprint": _hex(changed, changed_words),
            "near_edited": pa.array(likeness(own, own_words, changed, changed_words))}
        held = fields, parts, own, own_words
    if held:
        yield finished(np.array([-1]), np.zeros((1, samples), np.int64), np.array([False]))


def in_order(docs: DataFrame, id_column: str) -> DataFrame:
    """Place all texts in descending id order: columns part, place and, after a part's own rows, its successor.

    Parts are id ranges from approximate quantiles.  The first row of the part below, which
    follows a part's last row, is copied to its end and marked `guest`; the last part is
    followed by the very first row.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce(F.col("id").cast("long"), F.lit(-(2**63)))
    n = 4 * shuffle_parts(docs.sparkSession)
    cuts = rows.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 100 * n)).first()[0] or []
    bounds = F.array(*(F.lit(c) for c in sorted(set(cuts)))).cast("array<long>")
    rows = rows.select("id", "text", order.alias("order"), F.size(F.filter(bounds, lambda b: b < order)).alias("part"))
    tops = sorted(rows.groupBy("part").agg(F.max(F.struct("order", F.xxhash64("text").alias("hash"))).alias("top")).collect())  # one row a part
    follows = [(tops[i].part, tops[i - 1].part, *tops[i - 1].top) for i in range(len(tops))]
    guests = docs.sparkSession.createDataFrame(follows, "host int, part int, order long, hash long")
    copies = (rows.withColumn("hash", F.xxhash64("text")).join(F.broadcast(guests), ["part", "order", "hash"])
              .select("id", "text", "order", F.col("host").alias("part"), F.lit(True).alias("guest")).dropDuplicates(["part"]))
    # a fixed count keeps the word counts of a task, many times the size of its texts, in memory
    every = rows.withColumn("guest", F.lit(False)).select("id", "text", "order", "part", "guest").unionByName(copies).repartition(n, "part")
    down = Window.partitionBy("part").orderBy("guest", F.desc("order"), F.desc(F.xxhash64("text")))
    return every.withColumns({"place": F.row_number().over(down), "next_text": F.lead("text").over(down)})


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and its edited text, and compare neighbours in descending id order.

    The edited text swaps the last half of the code points for the first as many of the
    next document (the first one's after the last).  Returns the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (six hex digits a sample), near_edited
    and near_next (likeness of the fingerprint to the edited and to the next one).  Null
    texts are empty; texts without words have an empty fingerprint; a single document is
    its own neighbour; rows with equal ids are in order of a hash of their texts.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = in_order(docs, id_column).withColumn("edited", edited).select(
        "part", "place", "guest", "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited")
    schema = (f"guest boolean, id {docs.schema[id_column].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    compared = rows.sortWithinPartitions("part", "place").mapInArrow(lambda batches: _compare(batches, samples), schema)
    return compared.where("NOT guest").withColumnRenamed("id", id_column).drop("guest")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
