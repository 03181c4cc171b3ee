"""Rebuild every layer of one batch, table by table, so that a stopped refresh can go on where it stopped."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import queries as q
from shelfcast.plans.materialize import scratch_path
from shelfcast.sources.bronze import BRONZE_INPUTS
from shelfcast.sources.sinks import finished_folders

LAYERS = {
    "silver": (q.silver_sales_normalize, q.price_normalize, q.purchase_order_upsert),
    "gold": (q.star_schema_build, q.product_dimension, q.store_dimension, q.inventory_fact, q.disruption_fact, q.action_fact),
    "features": (q.feature_store_build, q.training_set_build),
    "forecasting": (q.forecast_run, q.forecast_evaluation),
    "intelligence": (q.supplier_risk_run, q.inventory_risk_run, q.replenishment_run),
    "reporting": (q.reporting_refresh, q.stockout_risk_report, q.supplier_risk_report, q.replenishment_candidates),
}
# tables that hold a whole stage: what comes after them reads the written rows
WRITTEN_STAGES = {"training_set_build": "training"}
STAGE_RUN = ("pipeline string, stage string, batch_id string, started_at timestamp, finished_at timestamp, "
             "records_processed bigint, records_failed bigint, status string")


def finished_load(spark: SparkSession, root: str, layer: str, table: str, batch_id: str) -> str | None:
    """The folder with a batch's rows of one table, or None while no load of it is complete."""
    return next(iter(finished_folders(spark, f"{root.rstrip('/')}/{layer}/{table}/batch_id={batch_id}/load=*")), None)


def layered_refresh(spark: SparkSession, data_dir: str, batch_id: str = "batch-0001", root: str | None = None) -> DataFrame:
    """Write every table from bronze to reporting below ``root`` and return the rows of each from this batch.

    A table counts once Spark has marked its load as finished.  Running again under the
    same ``batch_id`` keeps finished tables, writes the others anew in a folder of their own,
    and so never doubles or loses a row.  Each layer logs one row to ``<root>/stage_runs``
    when it is complete, and a FAILED row with no counts if it breaks.  Without ``root`` a new
    folder is taken inside the shared checkpoint folder.

    The wide sales are packed once for all tables, and the forecasts are made from the written
    training set, so the cost of a stage does not come back with every table that needs it.
    """
    root = (root or scratch_path(spark, "layers") or "").rstrip("/")
    if not root:
        raise ValueError("give a root folder or set spark.checkpoint.dir")
    stages = q.pipeline(spark, data_dir)
    bronze = {name: (lambda name=name: stages.t.read(name)) for name in BRONZE_INPUTS}
    layers = {"bronze": bronze} | {layer: {f.__name__: (lambda f=f: f(spark, stages)) for f in found} for layer, found in LAYERS.items()}
    counts, packed = [], False
    for layer, tables in layers.items():
        started, log = datetime.now(UTC), f"{root}/stage_runs/batch_id={batch_id}/stage={layer}"

        def finish(status: str, processed: int | None, failed: int | None) -> None:
            row = ("layered_refresh", layer, batch_id, started, datetime.now(UTC), processed, failed, status)
            spark.createDataFrame([row], STAGE_RUN).drop("batch_id", "stage").coalesce(1).write.parquet(f"{log}/run={status}-{uuid.uuid4().hex}")

        try:
            rows = []
            for table, build in tables.items():
                done = finished_load(spark, root, layer, table, batch_id)
                if done is None:
                    if layer != "bronze" and not packed:
                        stages.pack_sales()
                        packed = True
                    done = f"{root}/{layer}/{table}/batch_id={batch_id}/load={uuid.uuid4().hex}"
                    build().write.parquet(done)
                written = spark.read.parquet(done)
                rows.append((layer, table, written.count()))
                if table in WRITTEN_STAGES:
                    setattr(stages, WRITTEN_STAGES[table], written)
        except Exception:
            finish("FAILED", None, None)
            raise
        if not finished_folders(spark, f"{log}/run=SUCCESS-*"):
            finish("SUCCESS", sum(n for *_, n in rows), 0)
        counts += rows
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
