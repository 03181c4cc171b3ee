"""Connected components of a link table, by rounds of star contraction on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.stages import write_stage


class Forest:
    """Union-find over the rows of one search block; a root is the smallest index of its tree."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        found = np.unique(self.label[members])
        if len(found) > 1:
            self.label[np.isin(self.label, found)] = found[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: columns id and component.

    links: long columns a and b, in any order and number.  Each round hangs every node's
    neighbours on the smallest of them, first the larger neighbours, then the smaller;
    it ends when all trees are stars.  Nothing is gathered on the driver but two sums.
    """
    arcs = write_stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = arcs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return arcs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                arcs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = arcs.unionByName(arcs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        arcs = write_stage(small.select("e.a", "e.b").where("a != b").distinct(), "links")
