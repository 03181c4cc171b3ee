"""Documents as token ids in a written table, with exact places of every id in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfcast.llm.piece_encoding import worker_encoder
from shelfcast.llm.stages import write_stage
from shelfcast.llm.text_arrays import slices


def _encode(tokenizer, end_id: int, id_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = worker_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        kind = np.uint16 if max(encoder.model.get_vocab_size(), end_id) < 2**16 else np.uint32
        for batch in slices(batches):
            ids, at = encoder.encode(batch.column("text"))
            n = batch.num_rows
            data = np.insert(ids.astype(kind), at[1:], end_id).tobytes()
            at = at + np.arange(n + 1)
            cuts = (at * np.dtype(kind).itemsize).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(np.full(n, part)), pa.array(before + at[:-1]), pa.array(np.diff(at)),
                 pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                names=[id_column, "part", "before", "n_tokens", "ids"])
            before += int(at[-1])
    return run


def token_table(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """Encode every text (null: empty), close it with `end_id`, and write the rows in their order.

    Returns the written table (id, part, before, n_tokens, ids packed as 16 or 32-bit
    integers) and the number of ids in all earlier partitions, by part: the second pass of
    a prefix sum, over one total for each partition.  An id's place is that plus `before`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    table = write_stage(docs.select(id_column, "text").mapInArrow(
        _encode(shared, end_id, id_column), f"{id_column} {kind}, part long, before long, n_tokens long, ids binary"), "token-ids")
    totals = dict(table.groupBy("part").sum("n_tokens").collect())
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part], total = total, total + totals[part]
    return table, starts


def unpack_ids(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32).astype(np.uint32)
