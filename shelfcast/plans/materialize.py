"""Cutting lineage at stage boundaries on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A new, unique folder under the shared checkpoint folder for this run's ``name``."""
    root = checkpoint_dir(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/shelfcast/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the copy.

    Used for small stage results that several later steps read (for example the
    per-series forecast summary): the plan beneath runs exactly once, and a lost
    executor later recomputes from the written copy rather than from the raw tables.
    Without a checkpoint folder the plan is returned unchanged.
    """
    path = scratch_path(df.sparkSession, name)
    if path is None:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
