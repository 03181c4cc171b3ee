"""Stage results on shared storage, so a lost executor never recomputes or loses earlier work."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = 1 << 26


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder for one stage result, below spark.checkpoint.dir (else below the warehouse)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-stages/{name}-{uuid.uuid4().hex}"


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet and continue from the written copy."""
    path = stage_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_parts(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def maybe_listed(rows: DataFrame, listed: DataFrame, *keys: str | Column) -> DataFrame:
    """`rows` with a boolean column `maybe`: false only where `keys` stand in no row of `listed`.

    Lets rows that an exact join would drop stay where they are instead of being shuffled.
    Each listed key sets one of MARKS bits by its hash, so what is broadcast is at most 8 MB
    however long the list is.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(MARKS))
    bits = listed.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(bits), "bucket", "left")
    return joined.withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits")
