"""Packing documents into training sequences: concatenate all tokens and cut at fixed length.

Two passes: token totals of the partitions give every document its exact place in the
concatenated corpus; then each document is cut, on its own, where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.piece_encoding import ragged, read_tokenizer
from shelfcast.llm.token_tables import token_table, unpack_ids

LENGTH = 2048
END_ID = 1


def _cut(starts: dict[int, int], length: int, id_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_tokens").to_numpy()
            place = batch.column("before").to_numpy() + np.array([starts[p] for p in batch.column("part").to_pylist()], np.int64)
            parts = (place + n - 1) // length - place // length + 1
            row = np.repeat(np.arange(len(n)), parts)
            sequence = ragged(place // length, parts)
            begin = np.maximum(sequence * length, place[row])
            end = np.minimum((sequence + 1) * length, (place + n)[row])
            ids = [memoryview(unpack_ids(d, k)) for d, k in zip(batch.column("ids").to_pylist(), n.tolist())]
            at = begin - place[row]
            pieces = [ids[r][a:b].tobytes() for r, a, b in zip(row.tolist(), at.tolist(), (end - place[row]).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(row)), pa.array(at), pa.array(end - begin), pa.array(n[row]),
                 pa.array(sequence), pa.array(begin % length), pa.array(pieces, pa.binary())],
                names=[id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, id_column: str = "doc_id") -> DataFrame:
    """Pack all texts into sequences of `length` tokens; only the very last one can be shorter.

    Returns one row for each piece of a document: the id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset in the sequence, and ids as packed
    little-endian 32-bit integers.  Null and empty texts are a lone `end_id`; equal rows
    are packed each; an empty table gives no rows.
    """
    table, starts = token_table(docs, tokenizer, end_id, id_column)
    kind = docs.schema[id_column].dataType.simpleString()
    return table.mapInArrow(_cut(starts, length, id_column), f"{id_column} {kind}, start long, length long, doc_tokens long, "
                            "sequence_id long, offset long, ids binary")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    packed = pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))
    return packed.selectExpr("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset")
