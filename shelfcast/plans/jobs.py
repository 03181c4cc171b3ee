"""Batch jobs that write the pipeline's tables under one output root.

Each job writes its layer's tables as Parquet folders ``<root>/<table>``; derived
tables are overwritten, logs and predictions are appended.  Jobs take the
pipeline, an output root and explicit run identifiers; they never read the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import decisions as dec
from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.operators import normalize as norm
from shelfcast.operators import evaluation, hindsight, quality, reorder_simulation, reports, risk, stock_moves
from shelfcast.operators import warehouse as wh
from shelfcast.plans.materialize import materialize
from shelfcast.plans.pipeline import RetailPipeline, past_warnings
from shelfcast.sources.sinks import list_versions, path_exists, version_path, write_table


def _write(tables: dict[str, DataFrame], root: str, mode: str = "overwrite") -> list[str]:
    for name, df in tables.items():
        write_table(df, f"{root.rstrip('/')}/{name}", mode=mode)
    return list(tables)


def write_silver(p: RetailPipeline, root: str) -> list[str]:
    """Calendar without repeated days, products, stores with state, long sales and valid prices."""
    products = wh.scd2_init(norm.silver_products(p.wide), p.as_of).withColumn("product_key", F.xxhash64("item_id"))
    stores = wh.scd2_init(norm.silver_stores(p.wide), p.as_of).withColumn("store_key", F.xxhash64("store_id"))
    return _write({"silver_calendar": norm.clean_calendar(p.calendar), "silver_products": products,
                   "silver_stores": stores, "silver_sales": p.daily, "silver_prices": p.prices}, root)


def write_conformed_feeds(p: RetailPipeline, root: str) -> list[str]:
    """Typed supply feeds split into accepted rows and quarantined rows with their reasons."""
    items, stores = p.wide.select("item_id").distinct(), p.wide.select("store_id").distinct()
    sups = p.feed.select("supplier_code").distinct()
    out = {}
    for name, df in (("store_stock", p.stock), ("purchase_orders", p.orders), ("supplier_disruptions", p.disruptions)):
        c = norm.conform_feed(df, name, items, stores, sups)
        out[f"silver_{name}"] = c.filter("accepted").drop("accepted", "quarantine_reasons")
        out[f"quarantine_{name}"] = c.filter(~F.col("accepted")).drop("accepted")
    return _write(out, root)


def write_star_schema(p: RetailPipeline, root: str) -> list[str]:
    """Calendar, product, store, supplier and DC dimensions; sales, inventory, order, disruption and action facts."""
    return _write({
        "dim_calendar": wh.calendar_features(p.calendar), "dim_product": p.products, "dim_store": p.stores,
        "dim_supplier": wh.supplier_dimension(p.feed), "dim_dc": wh.dc_dimension(p.stock, p.orders),
        "fact_sales": wh.sales_fact(p.daily, p.prices), "fact_inventory": wh.inventory_fact(p.stock, p.wide),
        "fact_purchase_orders": wh.purchase_order_fact(p.po_current),
        "fact_disruptions": wh.disruption_fact(p.disruptions, p.feed, p.as_of),
        "fact_supplier_performance": wh.supplier_performance(p.po_current),
        "fact_actions": wh.action_fact(p.actions)}, root)


def write_supplier_versions(p: RetailPipeline, root: str) -> str:
    """Write the versioned supplier dimension as a new table version and return its folder; older ones stay."""
    base = f"{root.rstrip('/')}/dim_supplier_versions"
    path = version_path(base, max(list_versions(p.spark, base), default=0) + 1)
    write_table(wh.supplier_scd2(p.feed), path)
    return path


def write_features(p: RetailPipeline, root: str) -> list[str]:
    """Velocity and rolling sales, cover, turnover, stockout, delay, variability, price change, supplier risk."""
    recent = feat.recent_demand(p.daily, p.last_sales_date)
    return _write({
        "feature_sales_velocity": p.features.select("item_id", "store_id", "date", "sales_qty",
                                                    "previous_day_sales_qty", "sales_velocity"),
        "feature_rolling_sales": p.features.select(*feat.FEATURE_STORE_COLUMNS),
        "feature_days_of_cover": risk.days_of_cover_feature(p.latest_stock, recent, p.series),
        "feature_inventory_turnover": feat.inventory_turnover(p.daily, p.stock),
        "feature_stockout_probability": risk.stockout_probability(p.latest_stock),
        "feature_delay_frequency": p.delays,
        "feature_demand_variability": feat.demand_variability(p.daily),
        "feature_price_change": feat.price_change(p.prices),
        "feature_supplier_risk": p.supplier_risk.join(
            wh.disruption_counts(p.disruptions).select("supplier_code", "avg_delay_days"), "supplier_code", "left"),
    }, root)


def write_master_features(p: RetailPipeline, root: str) -> list[str]:
    """One wide row per series and day with every feature group, and the price elasticity of each series."""
    return _write({"feature_master": p.master_features, "feature_price_elasticity": p.price_elasticity}, root)


def write_backtests(p: RetailPipeline, root: str) -> list[str]:
    """Past forecasts with the demand that followed, and past risk levels with their outcome."""
    return _write({"forecast_backtest": fc.backtest_forecasts(p.daily, p.last_sales_date), "stockout_warnings": past_warnings(p)}, root)


def write_training_set(p: RetailPipeline, root: str) -> list[str]:
    return _write({"training_set": p.training}, root)


def write_forecasts(p: RetailPipeline, root: str, run_id: str) -> list[str]:
    """Append this run's predictions; ``prediction_id`` is unique across models and runs."""
    preds = p.predictions.withColumn("forecast_run_id", F.lit(run_id)).withColumn(
        "prediction_id", F.xxhash64(F.lit(run_id), "model_name", "item_id", "store_id", "forecast_date"))
    return _write({"forecast_predictions": preds}, root, mode="append")


def write_forecast_evaluation(p: RetailPipeline, root: str, run_id: str) -> list[str]:
    """Metrics per model, the model registry with the champion marked, and per-prediction errors."""
    registry = p.metrics.select("model_name", "rank", "is_active", "wmape").withColumn("forecast_run_id", F.lit(run_id))
    return _write({"forecast_metrics": p.metrics, "model_registry": registry,
                   "prediction_errors": fc.prediction_errors(p.predictions)}, root)


def write_risk(p: RetailPipeline, root: str) -> list[str]:
    return _write({"inventory_risk": p.inventory_risk, "supplier_snapshot": p.supplier_snapshot,
                   "supplier_delay_frequency": p.delays, "supplier_risk": p.supplier_risk}, root)


def write_recommendations(p: RetailPipeline, root: str) -> list[str]:
    """Registry (with generated_at and reason text), outcomes with a reason, scorecard and outcome metrics."""
    return _write({"recommendation_registry": p.registry, "recommendation_outcomes": p.outcomes,
                   "recommendation_scorecard": risk.recommendation_scorecard(p.replenishment),
                   "recommendation_outcome_metrics": risk.outcome_metrics(p.outcomes)}, root)


def write_reports(p: RetailPipeline, root: str) -> list[str]:
    return _write({"report_forecast_features": reports.forecast_feature_report(p.features, p.latest_stock),
                   "report_stockout_risk": risk.stockout_report(p.latest_stock),
                   "report_supplier_risk": p.supplier_report,
                   "report_replenishment": risk.replenishment_candidates(p.latest_stock),
                   "report_daily_status": p.daily_status}, root)


def write_stock_plans(p: RetailPipeline, root: str) -> list[str]:
    """Transfers between stores, and open orders with whether to expedite them."""
    return _write({"plan_store_transfers": stock_moves.transfer_plan(p.served_risk),
                   "plan_expedited_orders": stock_moves.orders_to_expedite(p.po_current, p.served_risk, p.as_of)}, root)


def write_reorder_simulation(p: RetailPipeline, root: str) -> list[str]:
    """Every series replayed under each reorder rule, and each rule's totals from the written rows."""
    names = _write({"reorder_simulation": p.reorder_simulation()}, root)
    written = p.spark.read.parquet(f"{root.rstrip('/')}/reorder_simulation")
    return names + _write({"reorder_policy_totals": reorder_simulation.policy_totals(written)}, root)


def write_hindsight(p: RetailPipeline, root: str) -> list[str]:
    """Sales lost to empty shelves, what disruptions did to orders, and how accurate logged actions were."""
    facts = wh.disruption_fact(p.disruptions, p.feed, p.as_of)
    return _write({"lost_sales": p.lost_sales(), "disruption_impact": hindsight.disruption_impact(facts, p.po_current),
                   "recommendation_accuracy": hindsight.action_outcomes(wh.action_fact(p.actions), p.stock, p.po_current)}, root)


def write_quality(p: RetailPipeline, root: str) -> list[str]:
    """The data-quality report, clean rows per table and failed rows with the checks they failed."""
    report, flagged = quality.quality_audit(p.wide, p.t.sell_prices, p.stock, p.orders, p.disruptions, p.feed,
                                            p.as_of)
    out = {"report_data_quality": report}
    for name, df in flagged.items():
        bad = F.col("value_failed") | F.col("ref_failed")
        out[f"clean_{name}"] = df.filter(~bad).drop("value_failed", "ref_failed", "failed_checks")
        out[f"failed_{name}"] = df.filter(bad).drop("value_failed", "ref_failed")
    return _write(out, root)


def write_policy_comparison(p: RetailPipeline, root: str) -> list[str]:
    """Both policies side by side for every scenario, and their agreement summed up from the written rows."""
    names = _write({"policy_comparison": p.comparison}, root)
    written = p.spark.read.parquet(f"{root.rstrip('/')}/policy_comparison")
    return names + _write({"agreement_summary": evaluation.agreement_summary(written)}, root)


def write_run_state(p: RetailPipeline, root: str) -> list[str]:
    """The current state of every agent run."""
    return _write({"agent_run_state": p.run_state}, root)


def write_policy_decisions(p: RetailPipeline, root: str, policies: dict[str, dec.Policy] | None = None) -> list[str]:
    """Every policy's decision per scenario, with the checks it failed."""
    return _write({"policy_decisions": p.policy_decisions(policies)}, root)


def write_model_replies(p: RetailPipeline, root: str, model: dec.Model | None = None) -> list[str]:
    """Ask a model about every complex scenario and keep each reply, error and latency."""
    return _write({"model_replies": dec.score_scenarios(p.context, model or dec.replayed_model(p.replies), p.p)}, root)


def _append_missing(rows: DataFrame, path: str, run_id: str, key: tuple[str, ...], partition_by: list[str] | None = None) -> None:
    """Append this run's ``rows`` to a log, without those whose key (NULLs included) it already has."""
    rows = rows.withColumn("run_id", F.lit(run_id))
    if path_exists(rows.sparkSession, path):
        done = rows.sparkSession.read.schema(rows.select("*").schema).parquet(path).filter(F.col("run_id") == run_id)
        done = done.select(*(F.col(k).alias(f"done_{k}") for k in key)).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"done_{k}")) for k in key]
        rows = rows.join(done, same, "left_anti")
    write_table(rows, path, mode="append", partition_by=partition_by)


def write_decision_history(p: RetailPipeline, root: str, run_id: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Append the explanations of every stock date's decisions to a log kept by date, and return this run's rows.

    A rerun adds only what is missing.  Readers that filter on ``decision_date`` open the files of those days only.
    """
    path = f"{root.rstrip('/')}/decision_history"
    rows = materialize(dec.explanation_rows(p.decision_history(start_date, end_date), p.run_at), "decision_history")
    _append_missing(rows, path, run_id, ("decision_date", *dec.SCENARIO), ["decision_date"])
    return p.spark.read.parquet(path).filter(F.col("run_id") == run_id)


def write_decision_run(p: RetailPipeline, root: str, run_id: str, run_at: str | None = None, version: str = "v1",
                       policy: tuple[str, dec.Policy] | None = None) -> DataFrame:
    """Decide every scenario and append the run, action, tool-call and explanation logs.

    Scenarios are decided once, by the hybrid policy or by ``policy`` (its name and rule).
    Each log is compared with its own rows of ``run_id``, so a rerun after a stop adds
    what is missing and nothing else.  The run log gets a RUNNING row at the start and a
    SUCCESS row with the number of decisions at the end; if anything fails, a FAILED row
    with the error, which is then raised again.
    """
    spark = p.spark
    at = F.lit(run_at).cast("timestamp") if run_at else p.run_at
    base = root.rstrip("/")
    agent = f"{policy[0]}_agent" if policy else "hybrid_agent"
    run_cols = "run_id string, agent_name string, trigger_type string, run_timestamp timestamp, " \
               "event_timestamp timestamp, run_status string, execution_duration_ms double, " \
               "recommendations_generated int, recommendations_accepted int, recommendations_rejected int, " \
               "error_message string"

    def log_run(status: str, decided: int | None = None, error: str | None = None) -> None:
        settled = None if decided is None else 0
        row = (run_id, agent, "batch", None, None, status, None, decided, settled, settled, error)
        rows = spark.createDataFrame([row], run_cols).withColumns({"run_timestamp": at, "event_timestamp": at})
        _append_missing(rows, f"{base}/agent_run_log", run_id, ("run_status", "error_message"))

    log_run("RUNNING")
    try:
        decided = p.hybrid if policy is None else dec.flatten_decisions(dec.decide_with(p.context, p.latest_replies, *policy, p.p))
        decided = materialize(decided, "decisions")
        explained = dec.explain_decisions(decided, version)
        log_path = f"{base}/decision_explanations"
        _append_missing(dec.explanation_rows(explained.withColumn("decision_date", p.as_of), at), log_path, run_id, dec.SCENARIO)
        _append_missing(dec.action_log_rows(decided, run_id, at), f"{base}/agent_action_log", run_id, ("action_id",))
        _append_missing(dec.tool_log_rows(explained, run_id, at), f"{base}/agent_tool_log", run_id, ("tool_execution_id",))
        logged = spark.read.parquet(log_path).filter(F.col("run_id") == run_id)
        log_run("SUCCESS", logged.count())
    except Exception as error:
        log_run("FAILED", error=f"{type(error).__name__}: {error}"[:2000])
        raise
    return logged


def read_decision_logs(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The action, tool-call and run log rows of one run in one shape; failures that a later success settled are left out."""
    def log(name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}").filter(F.col("run_id") == run_id)

    none = F.lit(None).cast("string")
    runs = log("agent_run_log")
    succeeded = runs.filter("run_status = 'SUCCESS'").select(F.count(F.lit(1)) > 0).scalar()
    actions = log("agent_action_log").select(
        F.lit("action").alias("log"), F.col("action_id").alias("log_id"), *dec.SCENARIO, F.col("action_type").alias("name"),
        F.col("action_status").alias("status"), "entity_type", "entity_id")
    tools = log("agent_tool_log").select(
        F.lit("tool_call").alias("log"), F.col("tool_execution_id").alias("log_id"), *dec.SCENARIO, F.col("tool_name").alias("name"),
        F.when(F.col("success_flag"), "SUCCESS").otherwise("FAILED").alias("status"), "entity_type", "entity_id")
    runs = runs.filter((F.col("run_status") != "FAILED") | ~succeeded).select(
        F.lit("run").alias("log"), F.xxhash64("run_id", "run_status", "error_message").alias("log_id"), *[none.alias(c) for c in dec.SCENARIO],
        F.col("agent_name").alias("name"), F.col("run_status").alias("status"), none.alias("entity_type"),
        F.lit(None).cast("bigint").alias("entity_id"), "recommendations_generated")
    return actions.unionByName(tools).withColumn("recommendations_generated", F.lit(None).cast("int")).unionByName(runs)
