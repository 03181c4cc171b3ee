"""Language identification that sums over all ways to cut a word into vocabulary pieces.

Each language has a probability for every piece of a fixed public vocabulary.  A forward
pass over a word adds up the probabilities of all its segmentations, so no single
tokenization decides.  A text's score for a language is the product over its words.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.piece_encoding import ragged
from shelfcast.llm.text_arrays import SLICE_BYTES, slices, words

SAMPLE = 5000  # distinct texts learnt from in each language
LONGEST = 32  # bytes: longer words are scored in runs of this length, which keeps products in range
SMOOTHING = 0.5
UNKNOWN = "und"


@functools.lru_cache(1)
def _model(file: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=file)


def vocabulary(file: bytes) -> list[bytes]:
    """Bytes of every piece; a word starts with a space, and control pieces are empty."""
    model = _model(file)
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else p.replace("▁", " ").encode() for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]


class PieceTrie:
    """Vocabulary as a byte trie, and the piece (or -1) that ends at each node."""

    def __init__(self, pieces: list[bytes]):
        nodes, piece, arcs = 1, {}, {}
        for i, spelled in enumerate(pieces):
            at = 0
            for byte in spelled:
                key = at << 8 | byte
                if key not in arcs:
                    arcs[key], nodes = nodes, nodes + 1
                at = arcs[key]
            if at:
                piece.setdefault(at, i)
        self.next = np.zeros(nodes << 8, np.int32)
        self.next[np.fromiter(arcs, np.int64, len(arcs))] = np.fromiter(arcs.values(), np.int32, len(arcs))
        self.piece = np.full(nodes, -1, np.int32)
        self.piece[list(piece)] = list(piece.values())


@functools.lru_cache(1)
def _trie(file: bytes) -> PieceTrie:
    return PieceTrie(vocabulary(file))


def word_likelihoods(raw: np.ndarray, begin: np.ndarray, size: np.ndarray, trie: PieceTrie, chances: np.ndarray) -> np.ndarray:
    """Log probability of every byte run under each language, over all its segmentations.

    chances: pieces x languages.  The forward value of a place is the sum, over the pieces
    that end there, of the piece's chance times the value where it starts.
    """
    at = np.r_[0, np.cumsum(size + 1)][:-1]
    forward = np.zeros((int((size + 1).sum()), chances.shape[1]))
    forward[at] = 1
    for start in range(int(size.max(initial=0))):
        live = np.flatnonzero(size > start)
        node, base, end = np.zeros(len(live), np.int64), forward[at[live] + start], start
        while len(live):
            node = trie.next[node << 8 | raw[begin[live] + end]]
            end += 1
            known = np.flatnonzero(trie.piece[node] >= 0)
            forward[at[live[known]] + end] += base[known] * chances[trie.piece[node[known]]]
            on = np.flatnonzero((node > 0) & (size[live] > end))
            live, node, base = live[on], node[on].astype(np.int64), base[on]
    return np.log(forward[at + size])


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, languages, chances = model.value
        trie = _trie(file)
        for batch in slices(batches, size=SLICE_BYTES // max(4, len(languages))):
            found = words(batch.column("text"))
            distinct, example, each = np.unique(found.hash, return_index=True, return_inverse=True)
            start, size = found.start[example], (found.end - found.start)[example] + 1
            raw, begin = np.r_[found.raw, np.uint8(32)], np.cumsum(size) - size
            spelled = np.where(np.isin(np.arange(size.sum()), begin, assume_unique=True), np.uint8(32), raw[ragged(start - 1, size)])
            runs = -(-size // LONGEST)
            part = ragged(np.zeros(len(size), np.int64), runs) * LONGEST
            logs = word_likelihoods(spelled, np.repeat(begin, runs) + part, np.minimum(np.repeat(size, runs) - part, LONGEST), trie, chances)
            totals = np.r_[np.zeros((1, len(languages))), np.cumsum(logs, 0)]
            ends = np.cumsum(runs)
            by_word = np.r_[np.zeros((1, len(languages))), np.cumsum((totals[ends] - totals[ends - runs])[each], 0)]
            score = by_word[found.first[1:]] - by_word[found.first[:-1]]
            score = np.exp(score - score.max(1, keepdims=True))
            score /= score.sum(1, keepdims=True)
            best, lettered = score.argmax(1), batch.column("lettered").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), batch.column("text"), pa.array(np.where(lettered, np.array(languages, object)[best], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, score[np.arange(len(best)), best], 0.0))], names=["rest", "text", "lang_pred", "score"])
    return run


def _count_pieces(file) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(file.value)
        for batch in slices(batches):
            ids = model.encode(batch.column("text").to_pylist(), num_threads=1)
            spoken = np.repeat(batch.column("lang").to_numpy(zero_copy_only=False), [len(i) for i in ids])
            flat = np.concatenate([np.array(i, np.int64) for i in ids])
            for language in set(spoken):
                found, n = np.unique(flat[spoken == language], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(n)], names=["lang", "piece", "n"])
    return run


def learn_languages(labelled: DataFrame, file: bytes, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the chance of every piece in each (pieces x languages).

    labelled: columns text and lang.  Every language in it is learnt, from about `sample`
    distinct texts chosen by hash, or from all if it has fewer.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("size"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("size") < sample * 1_000_000
    some = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("text", "lang").distinct()
    shared = labelled.sparkSession.sparkContext.broadcast(file)
    counts = some.mapInArrow(_count_pieces(shared), "lang string, piece long, n long").groupBy("lang", "piece").sum("n").collect()
    languages = sorted({r[0] for r in counts})
    chances = np.full((len(vocabulary(file)), len(languages)), SMOOTHING)
    for language, piece, n in counts:
        chances[piece, languages.index(language)] += n
    return languages, chances / chances.sum(0)


def predict_language(docs: DataFrame, labelled: DataFrame, vocabulary_file: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to `docs`, from column text alone.

    Texts that are null or have no letter get `und` and score 0.  If nothing was labelled,
    all other texts get `und` and a null score.  Columns of these names are replaced.  Equal
    texts get equal predictions; an empty table gives an empty result.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary_file), "rb") as f:
        file = f.read()
    languages, chances = learn_languages(labelled, file)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.when(~lettered, 0.0)})
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rest = F.struct(F.lit(0).alias("text"), *[c for c in kept if c != "text"])  # the text itself travels once, beside it
    rows = docs.select(rest.alias("rest"), "text", lettered.alias("lettered"))
    schema = rows.select("rest", "text").schema.add("lang_pred", "string").add("score", "double")
    model = docs.sparkSession.sparkContext.broadcast((file, languages, chances))
    return rows.mapInArrow(_predict(model), schema).select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in kept], "lang_pred", "score")


def held_out(id_column: str = "doc_id"):
    """One fifth of all ids, never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")), F.lit(0)) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labelled = docs.where(~held_out()).select("text", "lang")
    return predict_language(docs.select("doc_id", "text"), labelled).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
