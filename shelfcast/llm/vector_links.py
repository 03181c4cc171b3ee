"""Near-duplicate embeddings: every pair of vectors with a high cosine, without comparing all in full.

Vectors are compared along their principal axes, strongest first.  After the leading axes,
the rest of a dot product is at most the product of the two suffix lengths, so most pairs
stop there.  The same bound on the first three axes cuts space into cells as wide as the
largest gap that the threshold allows: only neighbouring cells form tiles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import Forest, connected_components
from shelfcast.llm.stages import shuffle_parts, write_stage
from shelfcast.llm.text_arrays import mix, whole_groups

COSINE = 0.95
AXES = 3
BLOCK = 4096
STRIP = 512
STEPS = (8, 24)
SAMPLE = 20_000


def principal_axes(vectors: DataFrame, size: int, sample: int = SAMPLE) -> np.ndarray:
    """Axes of about `sample` unit vectors by falling spread; any rotation gives right results."""
    share = min(1.0, sample / max(1, vectors.count()))
    some = vectors.where(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("vec").toArrow()
    found = _units(some.column("vec").combine_chunks(), size)
    return np.linalg.eigh(found.T @ found)[1][:, ::-1]


def _units(packed: pa.Array, size: int) -> np.ndarray:
    found = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(-1, size)
    found = found / np.abs(found).max(1, keepdims=True, initial=1e-300)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _pack(size: int) -> Callable:
    """Vectors as packed doubles, shorter ones filled with zeros; rows that can't have a cosine give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for listed in batch.column("embedding").to_pylist():
                v = np.array([math.nan if x is None else x for x in listed or []], np.float64)
                good = np.isfinite(v).all() and v.any()
                out.append(np.pad(v, (0, size - len(v))).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], names=["id", "vec"])
    return run


def _cells(axes: np.ndarray, width: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(_units(batch.column("vec"), len(axes)) @ axes[:, :AXES] / width).astype(np.int64) + 64
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell @ (128 ** np.arange(cell.shape[1])))], names=[*batch.schema.names, "cell"])
    return run


def _deal(blocks: dict[int, int], steps: int) -> Callable:
    """Send a vector to every tile it belongs to: its block against the blocks of its own and neighbouring cells."""
    near = [sum(s * 128**k for k, s in enumerate(shift)) for shift in itertools.product((-1, 0, 1), repeat=steps)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            own = batch.column("spread").to_numpy() % np.array([blocks[c] for c in cell.tolist()], np.int64)
            for other in {c + s for c in np.unique(cell).tolist() for s in near} & blocks.keys():
                rows = np.flatnonzero(np.isin(other - cell, near))
                for j in range(blocks[other]):
                    mine = cell[rows] * 2**20 + own[rows]
                    theirs = other * 2**20 + j
                    tile = mix(mix(np.minimum(mine, theirs).view(np.uint64)) + np.maximum(mine, theirs).view(np.uint64)).view(np.int64)
                    picked = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [picked.column("id"), picked.column("n"), picked.column("vec"), pa.array(tile), pa.array(mine)],
                        names=["id", "n", "vec", "tile", "side"])
    return run


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of a and b (unit vectors along falling axes) reach the cosine, as a boolean matrix."""
    rows, cols, start = np.arange(len(a)), np.arange(len(b)), 0
    product = np.zeros((len(a), len(b)))
    for stop in (*STEPS, a.shape[1]):
        product += a[rows, start:stop] @ b[cols, start:stop].T
        rest = np.outer(np.linalg.norm(a[rows, stop:], axis=1), np.linalg.norm(b[cols, stop:], axis=1))
        open_ = product + rest >= cosine - 1e-12
        keep, also = open_.any(1), open_.any(0)
        rows, cols, product, start = rows[keep], cols[also], product[np.ix_(keep, also)], stop
        if not len(rows) or stop >= a.shape[1]:
            break
    out = np.zeros((len(a), len(b)), bool)
    out[np.ix_(rows, cols)] = product >= cosine - 1e-15
    return out


def _compare(axes: np.ndarray, cosine: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", "vec", 1):
            ids, n, side = (table.column(c).to_numpy() for c in ("id", "n", "side"))
            order = np.lexsort((ids, side))
            ids, n, side = ids[order], n[order], side[order]
            found = _units(table.column("vec").combine_chunks(), len(axes))[order] @ axes
            half = int(np.searchsorted(side, side[0], "right"))
            left, right = np.arange(half), np.arange(half if half < len(ids) else 0, len(ids))
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for at in range(0, half, STRIP):
                some = left[at : at + STRIP]
                both = linked(found[some], found[right], cosine)
                if half == len(ids):
                    both[np.arange(len(some)), some] = False
                else:
                    links[right] += n[some] @ both
                links[some] += both @ n[right]
                for i in np.flatnonzero(both.any(1)):
                    forest.join(np.r_[some[i], right[both[i]]])
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[forest.label[hit]])], names=["id", "links", "root"])
    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is `cosine` or more and group them.

    Returns per row: the id, n_links (other vectors linked directly), component_id
    (smallest id reachable by links) and kept (whether that is its own id).  Vectors that
    are null, empty, zero or hold null or non-finite numbers link with nothing.  Shorter
    vectors count as filled with zeros.  Equal vectors are compared once and counted each.
    Rows with equal ids are vectors of their own; a null id counts as -2**63.
    """
    spark, parts = vectors.sparkSession, shuffle_parts(vectors.sparkSession)
    size = max(1, vectors.agg(F.max(F.size(column))).first()[0] or 0)
    source = vectors.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"), F.col(column).alias("embedding"))
    rows = write_stage(source.mapInArrow(_pack(size), "id long, vec binary").withColumn("key", F.xxhash64("vec")), "vectors")
    classes = rows.where("vec IS NOT NULL").groupBy("key", "vec").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    axes, width = principal_axes(rows.where("vec IS NOT NULL"), size), math.sqrt(2 - 2 * cosine) + 1e-9
    celled = write_stage(classes.select(F.col("key").alias("id"), "least", "n", "vec").mapInArrow(
        _cells(axes, width), "id long, least long, n long, vec binary, cell long"), "vector-cells")
    blocks = {c: -(-n // BLOCK) for c, n in celled.groupBy("cell").count().collect()}  # cells fill a small cube at most
    spread = F.pmod(F.xxhash64("id"), F.lit(2**40)).alias("spread")
    found = write_stage(
        celled.select("id", "n", "vec", "cell", spread).mapInArrow(_deal(blocks, min(AXES, size)), "id long, n long, vec binary, tile long, side long")
        .repartition(parts, "tile").sortWithinPartitions("tile").mapInArrow(_compare(axes, cosine), "id long, links long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (celled.select("id", "least", "n").join(groups, "id", "left")
               .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .select(F.col("id").alias("key"), "least", "n", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    known = classes.join(least, "component").select("key", "component_id", (F.col("links") + F.col("n") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", F.when(F.col("vec").isNotNull(), F.col("key")).alias("key")).join(known, "key", "left").select(
        F.when(F.col("id") != -(2**63), F.col("id")).alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
