"""The boosted model learns from merged rows what it would learn from every single one."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT
from shelfcast.operators import forecast as fc


def test_merged_rows_give_the_trees_of_single_rows(spark):
    p = replace(DEFAULT, gbt_max_iter=3, gbt_max_depth=3)
    values = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(3)).alias(c) for c in fc.ENSEMBLE_FEATURES]
    train = (spark.range(6000).select(F.pmod("id", F.lit(700)).alias("id"), F.col("id").alias("n")).select("n", *values)
             .withColumn("target", F.expr("rolling_7d_avg * 5 + weekday * rolling_30d_avg + n % 4")))
    model = fc.fit_boosted(train, p)
    rows = PipelineModel(model.stages[:-1]).transform(train.withColumn("label", F.col("target").cast("double")))
    single = GBTRegressor(maxIter=3, maxDepth=3, maxBins=p.gbt_max_bins, seed=42).fit(rows)
    merged = model.stages[-1].transform(rows).withColumnRenamed("prediction", "merged")
    assert single.transform(merged).agg(F.max(F.abs(F.col("prediction") - F.col("merged")))).first()[0] < 1e-9
    assert model.stages[-1].getWeightCol() == "n_rows"
