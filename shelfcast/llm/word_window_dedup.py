"""Substring deduplication on words: drop every word inside a passage that occurs again.

Super-k-mer partitioning: runs of windows that share a minimiser travel as one packed
string to the minimiser's bucket, where sorting the windows counts them exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.key_sharing import occurrences
from shelfcast.llm.repeated_windows import Windows, covered, repeated_spans, row_key
from shelfcast.llm.text_arrays import slices, window_hashes, words

WIDTH = 35
GRAM = 5


def sorted_windows(packed: pa.Array, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts (row, first, last+1) whose words also start elsewhere in these strings."""
    found = words(packed.cast(pa.large_binary()).view(pa.large_string()))
    sizes = np.maximum(found.counts - kind.width + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    lead = np.cumsum(sizes) - sizes
    start = np.arange(len(row)) - lead[row]
    hashes = window_hashes(found.hash, kind.width)[found.first[row] + start] if len(row) else np.zeros(0, np.uint64)
    again = occurrences(hashes) >= 2
    opens = np.flatnonzero(again & np.r_[True, ~again[:-1] | (row[1:] != row[:-1])]) if len(row) else row
    closes = np.flatnonzero(again & np.r_[~again[1:] | (row[1:] != row[:-1]), True]) if len(row) else row
    return row[opens], start[opens], start[closes] + 1


def _strip(width: int, respace: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            gone = covered(batch.column("marks"), found.counts, width)
            removed = np.diff(np.r_[0, np.cumsum(gone)][found.first])
            data, kept = found.raw.tobytes(), np.flatnonzero(~gone)
            cuts = np.searchsorted(kept, found.first).tolist()
            begin, end = found.start[kept].tolist(), found.end[kept].tolist()
            texts = [b" ".join([data[a:b] for a, b in zip(begin[i:j], end[i:j])]) for i, j in zip(cuts[:-1], cuts[1:])]
            if not respace:
                for i in np.flatnonzero(removed == 0).tolist():
                    texts[i] = data[found.row_at[i] : found.row_at[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(found.counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["rest", "n_words", "n_removed", "kept_text"])
    return run


def drop_repeated_words(docs: DataFrame, id_column: str = "doc_id", width: int = WIDTH, respace: bool = True) -> DataFrame:
    """Remove each word covered by a `width`-word window that also starts anywhere else.

    Returns the other columns of `docs` with n_words, n_removed and kept_text (kept words
    joined by one space; without `respace`, texts that lose nothing stay as they are).  Windows are judged on the input.  Null text has no words; texts
    shorter than a window are kept; equal rows are copies of each other and are both
    emptied; an empty table gives an empty result.
    """
    taken = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "kept_text")]
    rows = docs.select(F.struct(*taken).alias("rest"), "text", row_key(id_column, "text").alias("owner"))
    marks = repeated_spans(rows.select("owner", "text"), Windows("word", width, GRAM), sorted_windows)
    joined = rows.join(marks, "owner", "left").select("rest", "text", "marks")
    schema = joined.select("rest").schema
    schema = schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(_strip(width, respace), schema).select("rest.*", "n_words", "n_removed", "kept_text")


def repeated_word_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document after its repeated 35-word passages are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
