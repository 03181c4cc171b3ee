"""Agent run, tool-call and action logs: current run state and their health analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.operators.warehouse import seconds_between_days

FINAL_RUN_STATUSES = ("SUCCESS", "FAILED")


def run_state(run_events: DataFrame, as_of: Column | None = None) -> DataFrame:
    """One current row per run from its start and finish events.

    Identity fields come from the earliest event; status, duration, counts and error
    from the latest, where at equal times a final status beats RUNNING.  Both picks
    are ``min``/``max`` of structs, i.e. partial aggregates that pre-reduce each run
    in the map tasks; repeated events and file order do not change the result.
    ``is_stale`` flags runs still RUNNING more than one hour before ``as_of``
    (default: the newest event in the log).
    """
    rank = F.when(F.col("run_status").isin(*FINAL_RUN_STATUSES), 1).otherwise(0)
    agg = run_events.groupBy("run_id").agg(
        F.min(F.struct("event_timestamp", "run_timestamp", "agent_name", "trigger_type")).alias("_first"),
        F.max(F.struct(F.col("event_timestamp"), rank.alias("_r"), F.col("run_status"),
                       F.col("execution_duration_ms"), F.col("recommendations_generated"),
                       F.col("recommendations_accepted"), F.col("recommendations_rejected"),
                       F.col("error_message"))).alias("_last"))
    ref = as_of if as_of is not None else run_events.select(F.max("event_timestamp")).scalar()
    out = agg.select("run_id", "_first.agent_name", "_first.trigger_type", "_first.run_timestamp",
                     "_last.run_status", "_last.execution_duration_ms", "_last.recommendations_generated",
                     "_last.recommendations_accepted", "_last.recommendations_rejected", "_last.error_message")
    return out.withColumn("is_stale", (F.col("run_status") == "RUNNING")
                          & (F.col("run_timestamp") < ref - F.expr("INTERVAL 1 HOUR")))


def tool_metrics(tool_calls: DataFrame, run_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Calls, successes, failures, success rate and latency (NULL as 0) per lookup tool.

    ``run_ids`` may be a list or a DataFrame with a ``run_id`` column; a DataFrame is
    applied as a semi join so large run lists never pass through the driver.
    """
    calls = tool_calls
    if isinstance(run_ids, DataFrame):
        calls = calls.join(run_ids.select("run_id").distinct(), "run_id", "left_semi")
    elif run_ids is not None:
        calls = calls.filter(F.col("run_id").isin(list(run_ids)))
    lat = F.coalesce(F.col("execution_duration_ms"), F.lit(0.0))
    ok = F.coalesce(F.col("success_flag"), F.lit(False))
    return calls.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("total_calls"), F.count_if(ok).alias("successful_calls"),
        F.count_if(~ok).alias("failed_calls"), F.avg(lat).alias("avg_latency_ms"),
        F.min(lat).alias("min_latency_ms"), F.max(lat).alias("max_latency_ms")).withColumn(
        "success_rate", F.col("successful_calls") / F.col("total_calls")).select(
        "tool_name", "total_calls", "successful_calls", "failed_calls", "success_rate", "avg_latency_ms",
        "min_latency_ms", "max_latency_ms")


WINDOWS = {"all": None, "7d": "INTERVAL 7 DAYS", "24h": "INTERVAL 24 HOURS"}


def run_metrics(runs: DataFrame, window: str = "all", as_of: Column | None = None) -> DataFrame:
    """Per agent over runs started in the window ending at ``as_of``: counts, rates and acceptance."""
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {sorted(WINDOWS)}")
    rows = runs
    if WINDOWS[window] is not None:
        rows = rows.filter((F.col("run_timestamp") >= as_of - F.expr(WINDOWS[window]))
                           & (F.col("run_timestamp") <= as_of))
    gen = F.sum(F.coalesce(F.col("recommendations_generated"), F.lit(0))).cast("long")
    acc = F.sum(F.coalesce(F.col("recommendations_accepted"), F.lit(0))).cast("long")
    agg = rows.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("total_runs"), F.count_if(F.col("run_status") == "SUCCESS").alias("successful_runs"),
        F.count_if(F.col("run_status") == "FAILED").alias("failed_runs"),
        F.avg("execution_duration_ms").alias("avg_duration_ms"), gen.alias("recommendations_generated"),
        acc.alias("recommendations_accepted"))
    return agg.select("agent_name", "total_runs", "successful_runs", "failed_runs",
                      (F.col("successful_runs") / F.col("total_runs")).alias("success_rate"), "avg_duration_ms",
                      "recommendations_generated", "recommendations_accepted",
                      F.coalesce(F.try_divide(F.col("recommendations_accepted").cast("double"),
                                              F.col("recommendations_generated").cast("double")),
                                 F.lit(0.0)).alias("acceptance_rate"))


def open_recommendations(actions: DataFrame, as_of: Column) -> DataFrame:
    """Pending, unresolved actions with their age in whole days (UTC dates)."""
    rows = actions.filter((F.col("action_status") == "PENDING") & F.col("resolved_timestamp").isNull())
    return rows.select("action_id", "action_type", "entity_type", "entity_id", "recommendation_reason",
                       "recommendation_timestamp", "action_status",
                       F.datediff(F.to_date(as_of), F.to_date("recommendation_timestamp")).alias("age_days"))


def action_effectiveness(actions: DataFrame) -> DataFrame:
    """Generated, completed and successful actions per type with success rate and resolution days."""
    done = F.col("resolved_timestamp").isNotNull()
    ok = done & F.upper("action_status").isin("ACCEPTED", "APPROVED")
    days = seconds_between_days(F.col("recommendation_timestamp"), F.col("resolved_timestamp"))
    agg = actions.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("recommendations_generated"), F.count_if(done).alias("recommendations_completed"),
        F.count_if(ok).alias("recommendations_successful"), F.avg(F.when(done, days)).alias("avg_resolution_days"))
    return agg.select("action_type", "recommendations_generated", "recommendations_completed",
                      "recommendations_successful",
                      F.try_divide(F.col("recommendations_successful").cast("double"),
                                   F.col("recommendations_completed").cast("double")).alias("success_rate"),
                      "avg_resolution_days")


def daily_agent_health(runs: DataFrame, tool_calls: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per UTC day of run start: runs, recommendations, tool calls and latency, rates and status.

    Tool calls are first aggregated per run (a partial aggregate), then joined to
    runs on ``run_id`` and rolled up by day, so no day ever gathers raw call rows.
    """
    per_run = tool_calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_calls"), F.sum("execution_duration_ms").alias("_lat_sum"),
        F.count("execution_duration_ms").alias("_lat_n"))
    r = runs.withColumn("execution_date", F.to_date("run_timestamp")).join(per_run, "run_id", "left")

    def c(name: str) -> Column:
        return F.sum(F.coalesce(F.col(name), F.lit(0))).cast("long")

    agg = r.groupBy("execution_date").agg(
        F.count(F.lit(1)).alias("runs"), c("recommendations_generated").alias("recommendations_generated"),
        c("recommendations_accepted").alias("recommendations_accepted"),
        c("recommendations_rejected").alias("recommendations_rejected"),
        F.coalesce(F.sum("_calls"), F.lit(0)).cast("long").alias("tool_calls"),
        F.sum("_lat_sum").alias("_lat_sum"), F.sum("_lat_n").alias("_lat_n"),
        F.count_if(F.col("run_status") == "SUCCESS").alias("_ok"))
    rate = F.col("_ok") / F.col("runs")
    return agg.select(
        "execution_date", "runs", "recommendations_generated", "recommendations_accepted", "recommendations_rejected",
        "tool_calls", F.try_divide(F.col("_lat_sum"), F.col("_lat_n").cast("double")).alias("average_latency_ms"),
        rate.alias("success_rate"),
        F.coalesce(F.try_divide(F.col("recommendations_accepted").cast("double"),
                                F.col("recommendations_generated").cast("double")), F.lit(0.0)).alias("acceptance_rate"),
        F.when(rate >= p.healthy_success_rate, "HEALTHY").otherwise("DEGRADED").alias("health_status"))


def tool_latency_percentiles(tool_calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per tool (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    rows = tool_calls.filter(F.col("execution_duration_ms").isNotNull())
    q = F.percentile_approx("execution_duration_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("tool_name").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
    return agg.select("tool_name", "calls", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"))


def supplier_item_reach(orders: DataFrame, current_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items per supplier on all orders and on open orders (HyperLogLog++)."""
    allrows = orders.groupBy("supplier_code").agg(
        F.count_distinct("po_number").alias("order_count"),
        F.approx_count_distinct("item_id", rsd).alias("approx_items"))
    open_ = current_orders.filter("is_open").groupBy("supplier_code").agg(
        F.approx_count_distinct("item_id", rsd).alias("approx_open_items"))
    return allrows.join(open_, "supplier_code", "left").fillna(0, ["approx_open_items"])


# ---------------------------------------------------------------- explanation log analytics

def dated_between(log: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Log rows decided from ``start_date`` to ``end_date``, both inclusive; one not given limits nothing.

    On a log written by date the filter skips the files of other days.
    """
    if start_date is not None:
        log = log.filter(F.col("decision_date") >= F.lit(start_date).cast("date"))
    return log if end_date is None else log.filter(F.col("decision_date") <= F.lit(end_date).cast("date"))


def decision_summary(log: DataFrame) -> DataFrame:
    """Decisions with their mean complexity and confidence per day, engine, engine status and action."""
    return log.groupBy("decision_date", F.col("decision_source").alias("decision_engine"), "engine_status", "action").agg(
        F.count(F.lit(1)).alias("decisions"), F.avg("complexity_score").alias("avg_complexity"), F.avg("confidence").alias("avg_confidence"))


def search_explanations(log: DataFrame, item_id: str | None = None, store_id: str | None = None,
                        decision_source: str | None = None, limit: int = 100) -> DataFrame:
    """Explanation rows matching the given filters (an absent filter matches all), first ``limit`` by key."""
    rows = log
    for col, val in (("item_id", item_id), ("store_id", store_id), ("decision_source", decision_source)):
        if val is not None:
            rows = rows.filter(F.col(col) == F.lit(val))
    return (rows.orderBy(F.col("item_id").asc(), F.col("store_id").asc(), F.col("supplier_code").asc_nulls_first())
            .limit(limit).select("item_id", "store_id", "supplier_code", "decision_source", "action", "confidence",
                                 "complexity_score"))


def engine_usage(log: DataFrame) -> DataFrame:
    return (log.groupBy("decision_source", "engine_status").agg(F.count(F.lit(1)).alias("decision_count"))
            .orderBy(F.desc("decision_count"), "decision_source", "engine_status"))


def complexity_by_action(log: DataFrame) -> DataFrame:
    return (log.filter(F.col("complexity_score").isNotNull()).groupBy("action")
            .agg(F.avg("complexity_score").alias("avg_complexity"), F.avg("confidence").alias("avg_confidence"),
                 F.count(F.lit(1)).alias("decision_count")))


def fallback_rate(log: DataFrame, p: Params = DEFAULT) -> DataFrame:
    agg = log.agg(F.count(F.lit(1)).alias("total_decisions"),
                  F.count_if(F.col("decision_source") == "rule_fallback").alias("fallback_count"))
    pct = F.coalesce(F.try_divide(100.0 * F.col("fallback_count"), F.col("total_decisions").cast("double")), F.lit(0.0))
    return agg.select("total_decisions", "fallback_count", pct.alias("fallback_pct"),
                      (pct > p.fallback_flag_pct).alias("is_flagged"))


def pipeline_health(stage_runs: DataFrame, healthy_quality: float = 0.99) -> DataFrame:
    """Per pipeline and UTC day of start: records processed and failed, runtime, quality and a status.

    Repeated rows count once and missing counts as 0; a stage that never finished adds no
    runtime.  Quality is 1 - failed / processed; a day without records is DEGRADED.
    """
    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    agg = stage_runs.distinct().groupBy(F.col("pipeline").alias("pipeline_name"), F.to_date("started_at").alias("execution_date")).agg(
        total(F.col("records_processed")).alias("records_processed"), total(F.col("records_failed")).alias("failed_records"),
        (total(F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6).alias("runtime_seconds"))
    quality = 1 - F.try_divide(F.col("failed_records").cast("double"), F.col("records_processed").cast("double"))
    return agg.withColumn("quality_score", quality).withColumn(
        "health_status", F.when(F.col("quality_score") >= healthy_quality, "HEALTHY").otherwise("DEGRADED"))
