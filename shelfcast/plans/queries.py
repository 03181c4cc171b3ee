"""The named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Every query reads the
whole tables (or what Spark derives from them) through ``RetailPipeline``; the few
that write tables as part of their job (ingest, streams) write under a new folder
inside the cluster's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT
from shelfcast.operators import audit, evaluation, features as feat, forecast as fc, normalize as norm
from shelfcast.operators import decisions as dec
from shelfcast.operators import hindsight, quality, reports, risk, stock_moves, warehouse as wh
from shelfcast.operators.features import FEATURE_STORE_COLUMNS
from shelfcast.plans import jobs
from shelfcast.plans.materialize import materialize, scratch_path
from shelfcast.plans.pipeline import RetailPipeline, past_warnings
from shelfcast.sources.tables import RetailTables


def pipeline(spark: SparkSession, data_dir: str | RetailPipeline, **kw) -> RetailPipeline:
    """The stages over one data folder; a pipeline given instead of a folder is used as it is, so queries can share stages."""
    return data_dir if isinstance(data_dir, RetailPipeline) else RetailPipeline(RetailTables(spark, data_dir), **kw)


def _work_dir(spark: SparkSession, name: str) -> str:
    path = scratch_path(spark, name)
    if path is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    return path


# ---------------------------------------------------------------- ingest and silver


def silver_sales_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).daily.select("item_id", "store_id", "date", "dept_id", "cat_id", "state_id",
                                                  "sales_qty")


def price_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).prices


def supply_feeds_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    items, stores = p.wide.select("item_id").distinct(), p.wide.select("store_id").distinct()
    sups = p.feed.select("supplier_code").distinct()
    conformed = {name: norm.conform_feed(df, name, items, stores, sups) for name, df in
                 (("store_stock", p.stock), ("purchase_orders", p.orders),
                  ("supplier_disruptions", p.disruptions))}
    return norm.conform_summary(conformed)


# ---------------------------------------------------------------- star schema

def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return wh.sales_fact(p.daily, p.prices)


def product_dimension(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return pipeline(spark, data_dir, as_of=as_of).products.select("item_id", "dept_id", "cat_id", "supplier_code",
                                                     "supplier_count")


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).stores.select("store_id", "state_id", "store_number", "dc_code", "dc_region",
                                                   "series_count")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.calendar_features(pipeline(spark, data_dir).calendar)


def inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return wh.inventory_fact(p.stock, p.wide)


def disruption_fact(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p = pipeline(spark, data_dir, as_of=as_of)
    return wh.disruption_fact(p.disruptions, p.feed, p.as_of)


def action_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.action_fact(pipeline(spark, data_dir).actions)


def inventory_health(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p = pipeline(spark, data_dir, as_of=as_of)
    return wh.inventory_health(p.latest_stock, p.as_of)


def supplier_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).supplier_snapshot.select(
        "supplier_code", "risk_score", "lead_time_days", "disruption_count", "disruption_probability",
        "lead_time_risk")


def supplier_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.supplier_scd2(pipeline(spark, data_dir).feed)


# ---------------------------------------------------------------- features

def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).features.select(*FEATURE_STORE_COLUMNS)


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).training


def lag_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_trend_features(pipeline(spark, data_dir).daily)


def master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).master_features


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).price_elasticity


def hierarchy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    grains = materialize(feat.hierarchy_grains(p.daily), "hierarchy_grains")
    return feat.hierarchy_stats(grains, p.products)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return feat.inventory_turnover(p.daily, p.stock)


def demand_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.demand_variability(pipeline(spark, data_dir).daily)


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.price_change(pipeline(spark, data_dir).prices)


def stockout_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stockout_probability(pipeline(spark, data_dir).latest_stock)


def supplier_delay_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).delays.select("supplier_code", "delayed_pos", "total_pos", "delay_frequency",
                                                   "avg_delay_days")


def supplier_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    counts = wh.disruption_counts(p.disruptions)
    return (p.supplier_risk.select("supplier_code", "risk_score", "supplier_risk_score")
            .join(counts, "supplier_code", "left").fillna(0, ["disruption_count"])
            .select("supplier_code", "risk_score", "disruption_count", "avg_delay_days", "supplier_risk_score"))


def days_of_cover_feature(spark: SparkSession, data_dir: str, days: int = DEFAULT.recent_demand_days) -> DataFrame:
    p = pipeline(spark, data_dir)
    recent = feat.recent_demand(p.daily, p.last_sales_date, days)
    return risk.days_of_cover_feature(p.latest_stock, recent, p.series)


# ---------------------------------------------------------------- forecasting

def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).predictions.select("item_id", "store_id", "forecast_date", "model_name",
                                                        "forecast_horizon_days", "predicted_demand")


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).metrics


def latest_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.latest_actuals(pipeline(spark, data_dir).training)


def forecast_mae_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.accuracy_by(pipeline(spark, data_dir).predictions, "item_id")


def forecast_mae_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.accuracy_by(pipeline(spark, data_dir).predictions, "store_id")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.prediction_errors(pipeline(spark, data_dir).predictions).select(
        "item_id", "store_id", "forecast_date", "model_name", "actual", "predicted_demand", "abs_error",
        "squared_error", "relative_error")


def forecast_backtest(spark: SparkSession, data_dir: str, origins: tuple[int, ...] = fc.BACKTEST_ORIGINS) -> DataFrame:
    """Accuracy of every model's 7, 14 and 30-day demand, forecast ``origins`` days before the last sales day."""
    p = pipeline(spark, data_dir)
    return fc.accuracy(fc.backtest_forecasts(p.daily, p.last_sales_date, origins), "model_name", "horizon_days")


def stockout_warning_backtest(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How often series ran out after each risk level given on ``as_of`` (default: 28 days before the last sales day)."""
    return risk.warning_rates(past_warnings(pipeline(spark, data_dir), as_of))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.seasonal_forecast(fc.seasonal_fit(pipeline(spark, data_dir).daily))


# ---------------------------------------------------------------- risk and replenishment

def inventory_risk_run(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return pipeline(spark, data_dir, as_of=as_of).inventory_risk


def supplier_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).supplier_risk.select(
        "supplier_code", "lead_time_days", "disruption_probability", "lead_time_risk", "delay_frequency",
        "reliability_score", "supplier_risk_score", "risk_level")


def replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).replenishment


def recommendation_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).outcomes.select(
        "item_id", "store_id", "supplier_code", "recommendation_type", "stockout_prevented", "inventory_reduced",
        "supplier_issue_mitigated", "outcome_status")


def recommendation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.recommendation_scorecard(pipeline(spark, data_dir).replenishment)


def outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.outcome_metrics(pipeline(spark, data_dir).outcomes)


def reorder_plan(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p = pipeline(spark, data_dir, as_of=as_of)
    return risk.reorder_plan(p.latest_stock, p.products, p.suppliers, p.as_of)


def dc_buffer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return risk.dc_buffer_stock(p.latest_stock, p.stores)


def reorder_policy_simulation(spark: SparkSession, data_dir: str, cover_days: int = DEFAULT.reorder_lead_time_buffer_days,
                              service_factor: float = 1.65) -> DataFrame:
    """Demand met, orders and stock held had every series followed each of two reorder rules."""
    return pipeline(spark, data_dir).reorder_simulation(cover_days, service_factor)


def store_transfer_plan(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Units to move from stores with surplus to stores of the same distribution centre that run out soon."""
    return stock_moves.transfer_plan(pipeline(spark, data_dir, as_of=as_of).served_risk)


def expedite_orders(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every open order with the days until its stores run out and whether it comes too late."""
    p = pipeline(spark, data_dir, as_of=as_of)
    return stock_moves.orders_to_expedite(p.po_current, p.served_risk, p.as_of)


def latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).latest_recommendation


def open_po_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).open_pos


def top_risk_suppliers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    snap = pipeline(spark, data_dir).supplier_snapshot
    w = Window.orderBy(F.col("risk_score").desc(), F.col("supplier_code").asc())
    top = snap.orderBy(F.col("risk_score").desc(), F.col("supplier_code").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "supplier_code", "risk_score")


# ---------------------------------------------------------------- looking back

def lost_sales_estimate(spark: SparkSession, data_dir: str, min_days: int = 7, min_units: float = 10.0) -> DataFrame:
    """Stretches without sales of series that sold before, with the units and revenue lost."""
    return pipeline(spark, data_dir).lost_sales(min_days, min_units)


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each disruption did to its supplier's orders, against the orders that none affected."""
    p = pipeline(spark, data_dir)
    any_day = F.lit(None).cast("date")
    return hindsight.disruption_impact(wh.disruption_fact(p.disruptions, p.feed, any_day), p.po_current)


def action_outcome_check(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Every logged action judged by the shelves or deliveries of the ``days`` after it."""
    p = pipeline(spark, data_dir)
    return hindsight.action_outcomes(wh.action_fact(p.actions), p.stock, p.po_current, days)


# ---------------------------------------------------------------- reports

def forecast_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:

    p = pipeline(spark, data_dir)
    return reports.forecast_feature_report(p.features, p.latest_stock)


def stockout_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stockout_report(pipeline(spark, data_dir).latest_stock)


def supplier_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).supplier_report


def replenishment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.replenishment_candidates(pipeline(spark, data_dir).latest_stock)


def reporting_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return pipeline(spark, data_dir, as_of=as_of).daily_status


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    parts = [risk.distribution(p.inventory_risk, "risk_level", "inventory_risk_level"),
             risk.distribution(p.supplier_risk, "risk_level", "supplier_risk_level"),
             risk.distribution(p.replenishment, "recommendation_type", "recommendation_type"),
             risk.distribution(p.outcomes, "outcome_status", "outcome_status")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def data_quality_audit(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    p = pipeline(spark, data_dir, as_of=as_of)
    report, _ = quality.quality_audit(p.wide, p.t.sell_prices, p.stock, p.orders, p.disruptions, p.feed, p.as_of)
    return report


# ---------------------------------------------------------------- decisions

def decision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).context


def rule_decisions(spark: SparkSession, data_dir: str) -> DataFrame:

    return dec.rule_decisions(pipeline(spark, data_dir).context)


def complexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:

    return dec.complexity_scores(pipeline(spark, data_dir).context)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:

    return dec.parse_model_replies(pipeline(spark, data_dir).replies)


def validate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:

    return dec.validate_decisions(dec.parse_model_replies(pipeline(spark, data_dir).replies))


def agent_decision_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).decisions


def explain_decisions(spark: SparkSession, data_dir: str, decision_version: str = "v1") -> DataFrame:
    return pipeline(spark, data_dir).explanations(decision_version)


def search_explanations(spark: SparkSession, data_dir: str, item_id: str | None = None,
                        store_id: str | None = None, decision_source: str | None = None,
                        limit: int = 100, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    log = pipeline(spark, data_dir).explanation_log(start_date, end_date)
    return audit.search_explanations(log, item_id, store_id, decision_source, limit)


def engine_usage(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    return audit.engine_usage(pipeline(spark, data_dir).explanation_log(start_date, end_date))


def complexity_by_action(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    return audit.complexity_by_action(pipeline(spark, data_dir).explanation_log(start_date, end_date))


def fallback_rate(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    return audit.fallback_rate(pipeline(spark, data_dir).explanation_log(start_date, end_date))


def policy_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline(spark, data_dir).comparison.select("item_id", "store_id", "supplier_code", "action_a",
                                                       "priority_a", "action_b", "priority_b", "b_failed", "agree")


def policy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.policy_metrics(pipeline(spark, data_dir).comparison)


def disagreement_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios on which the rule and model policies differ, with both actions and reasons."""
    return pipeline(spark, data_dir).comparison.filter(~F.col("agree")).select(
        "item_id", "store_id", "supplier_code", "action_a", "reasoning_a", "action_b", "reasoning_b", "b_failed")


def disagreement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.disagreements(pipeline(spark, data_dir).comparison)


def agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.agreement_summary(pipeline(spark, data_dir).comparison)


def agreement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.agreement_trend(pipeline(spark, data_dir).comparison)


def business_impact_run(spark: SparkSession, data_dir: str, unit_value: float = DEFAULT.unit_value,
                        carrying_rate: float = DEFAULT.carrying_rate) -> DataFrame:
    return evaluation.decision_impact(pipeline(spark, data_dir).hybrid, replace(DEFAULT, unit_value=unit_value, carrying_rate=carrying_rate))


def policy_impact_comparison(spark: SparkSession, data_dir: str, policies: dict[str, dec.Policy] | None = None) -> DataFrame:
    """Business impact of the rule, model and hybrid policies, and of any further ones, on the same scenarios."""
    decided = pipeline(spark, data_dir).policy_decisions(policies)
    return evaluation.decision_impact(decided, keys=("policy",)).select(
        "policy", "scenarios", "decisions", "stockouts_prevented", "revenue_protected", "excess_units_avoided", "annual_cost_change",
        "service_level", "fill_rate", "net_value")


def model_scoring_run(spark: SparkSession, data_dir: str, model: dec.Model | None = None) -> DataFrame:
    """Reply, error and latency of a model on every complex scenario; by default the recorded replies answer."""
    p = pipeline(spark, data_dir)
    return materialize(dec.score_scenarios(p.context, model or dec.replayed_model(p.replies), p.p), "model_replies")


def decision_history(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Engine use, complexity and confidence of the decisions on every weekly stock date in the range."""
    return audit.decision_summary(pipeline(spark, data_dir).decision_history(start_date, end_date))


def decision_log_rows(spark: SparkSession, data_dir: str, run_id: str = "run-0001", root: str | None = None) -> DataFrame:
    """The log rows of one decision run, written below ``root`` (default: a new folder)."""
    root = root or _work_dir(spark, "decision_logs")
    jobs.write_decision_run(pipeline(spark, data_dir), root, run_id)
    return jobs.read_decision_logs(spark, root, run_id)


# ---------------------------------------------------------------- audit logs

def _moment(as_of: str | None, newest: Column) -> Column:
    return F.lit(as_of).cast("timestamp") if as_of else newest


def run_state_compaction(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    events = pipeline(spark, data_dir).t.agent_runs
    return audit.run_state(events, _moment(as_of, events.select(F.max("event_timestamp")).scalar()))


def run_metrics(spark: SparkSession, data_dir: str, window: str = "all", as_of: str | None = None) -> DataFrame:
    p = pipeline(spark, data_dir)
    newest = p.t.agent_runs.select(F.max("event_timestamp")).scalar()
    return audit.run_metrics(p.run_state, window, _moment(as_of, newest))


def tool_metrics(spark: SparkSession, data_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    return audit.tool_metrics(pipeline(spark, data_dir).t.tool_calls, run_ids)


def action_history(spark: SparkSession, data_dir: str, limit: int = DEFAULT.history_limit) -> DataFrame:
    return dec.action_history(pipeline(spark, data_dir).actions, limit)


def open_recommendations(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    actions = pipeline(spark, data_dir).actions
    newest = actions.select(F.max("recommendation_timestamp")).scalar()
    return audit.open_recommendations(actions, _moment(as_of, newest))


def action_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.action_effectiveness(pipeline(spark, data_dir).actions)


def daily_agent_health(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return audit.daily_agent_health(p.run_state, p.t.tool_calls)


def tool_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.tool_latency_percentiles(pipeline(spark, data_dir).t.tool_calls)


def pipeline_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.pipeline_health(RetailTables(spark, data_dir).stage_runs)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.supplier_performance(pipeline(spark, data_dir).po_current)


def supplier_item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline(spark, data_dir)
    return audit.supplier_item_reach(p.orders, p.po_current)


# ---------------------------------------------------------------- streams


def boosted_forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted next-day demand blended 0.6/0.4 with the seasonal model, on a 28-day holdout.

    The model is fitted on training rows before the holdout only; the fitted model and
    its holdout metrics are saved under the shared checkpoint folder.
    """
    p = pipeline(spark, data_dir)
    holdout_start = F.date_sub(p.last_sales_date, DEFAULT.holdout_days - 1)
    training = materialize(p.training, "ensemble_training")
    train, holdout = fc.holdout_split(training, holdout_start)
    model = fc.fit_boosted(train)
    seasonal = fc.seasonal_forecast(fc.seasonal_fit(p.daily.filter(F.col("date") < holdout_start)),
                                    horizon=DEFAULT.holdout_days + 1)
    scored = materialize(fc.ensemble_predictions(model, holdout, seasonal), "ensemble_holdout")
    work = _work_dir(spark, "boosted_forecast_ensemble")
    model.write().overwrite().save(f"{work}/model")
    fc.holdout_wmape(scored).write.mode("overwrite").json(f"{work}/metrics")
    return scored.select("item_id", "store_id", "date", "target", "boosted_demand", "ensemble_demand")
