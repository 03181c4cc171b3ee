"""Side-by-side policy evaluation and the business impact of decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import struct_counts


def _rate(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def agreement_summary(comparison: DataFrame) -> DataFrame:
    """One row: runs, agreements and rate, errors and success rate per policy (rates 0 on empty input)."""
    a_failed = F.col("action_a").isNull()
    agg = comparison.agg(F.count(F.lit(1)).alias("total_runs"), F.count_if("agree").alias("agreements"),
                         F.count_if(a_failed).alias("rule_errors"), F.count_if("b_failed").alias("model_errors"),
                         F.count_if(~a_failed & ~F.col("b_failed")).alias("successful_runs"))
    n = F.col("total_runs")
    return agg.select("total_runs", "agreements", _rate(F.col("agreements"), n).alias("agreement_rate"),
                      "rule_errors", "model_errors", _rate(n - F.col("rule_errors"), n).alias("rule_success_rate"),
                      _rate(n - F.col("model_errors"), n).alias("model_success_rate"), "successful_runs")


def policy_metrics(comparison: DataFrame) -> DataFrame:
    """Per policy: scenarios, errors, success rate, confidence, latency and action/priority counts."""
    a = comparison.select(F.lit("rule").alias("policy"), F.col("action_a").alias("action"),
                          F.col("priority_a").alias("priority"), F.col("confidence_a").alias("confidence"),
                          F.lit(None).cast("double").alias("latency_ms"))
    b = comparison.select(F.lit("model").alias("policy"), F.col("action_b").alias("action"),
                          F.col("priority_b").alias("priority"), F.col("confidence_b").alias("confidence"),
                          F.when(~F.col("b_failed"), F.col("reply_latency_ms")).alias("latency_ms"))
    rows = a.unionByName(b)
    has = F.col("action").isNotNull()
    agg = rows.groupBy("policy").agg(
        F.count(F.lit(1)).alias("scenarios"), F.count_if(~has).alias("errors"),
        F.avg(F.when(has, F.col("confidence"))).alias("avg_confidence"),
        F.avg(F.when(has, F.col("latency_ms"))).alias("avg_latency_ms"),
        F.min(F.when(has, F.col("latency_ms"))).alias("min_latency_ms"),
        F.max(F.when(has, F.col("latency_ms"))).alias("max_latency_ms"))
    policies = rows.sparkSession.createDataFrame([("rule",), ("model",)], "policy string")
    empty_map = F.create_map().cast("map<string,bigint>")
    out = (policies.join(agg, "policy", "left")
           .join(struct_counts(rows, "policy", "action", "action_counts"), "policy", "left")
           .join(struct_counts(rows, "policy", "priority", "priority_counts"), "policy", "left"))
    n = F.coalesce(F.col("scenarios"), F.lit(0))
    return out.select("policy", n.alias("scenarios"), F.coalesce(F.col("errors"), F.lit(0)).alias("errors"),
                      _rate(n - F.coalesce(F.col("errors"), F.lit(0)), n).alias("success_rate"), "avg_confidence",
                      F.coalesce(F.col("action_counts"), empty_map).alias("action_counts"),
                      F.coalesce(F.col("priority_counts"), empty_map).alias("priority_counts"),
                      "avg_latency_ms", "min_latency_ms", "max_latency_ms")


def disagreements(comparison: DataFrame) -> DataFrame:
    """Counts and rates per (rule action, model action) pair where both exist and differ."""
    pairs = comparison.groupBy("action_a", "action_b").agg(F.count(F.lit(1)).alias("pair_count"))
    # one row per pair of actions, so the window over all of them stays small
    pairs = pairs.withColumn("total", F.sum("pair_count").over(Window.partitionBy(F.lit(1))))
    agg = pairs.filter(F.col("action_a") != F.col("action_b"))
    return agg.select("action_a", "action_b", "pair_count", (F.col("pair_count") / F.col("total")).alias("pair_rate"),
                      F.when(F.col("action_b") == "NO_ACTION", "more_conservative")
                      .when(F.col("action_a") == "NO_ACTION", "more_aggressive").otherwise("different")
                      .alias("direction"))


def agreement_trend(comparison: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Daily agreement rate over rows with a model reply, for the newest 30 days, with an alert flag."""
    rows = comparison.filter(F.col("reply_id").isNotNull()).withColumn(
        "comparison_date", F.to_date("reply_requested_at"))
    daily = rows.groupBy("comparison_date").agg(F.count(F.lit(1)).alias("comparisons"),
                                                F.count_if("agree").alias("agreements"))
    newest = daily.orderBy(F.col("comparison_date").desc()).limit(p.agreement_trend_days)
    rate = F.col("agreements") / F.col("comparisons")
    return newest.select("comparison_date", "comparisons", "agreements", rate.alias("agreement_rate"),
                         (rate < p.agreement_alert_rate).alias("is_alert"))


def business_impact(decisions: DataFrame, inventory_risk: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The impact of bare decisions, with the stock and demand of their series looked up."""
    inv = inventory_risk.select("item_id", "store_id", "inventory_qty", "forecast_7d", "projected_days_to_stockout",
                                F.col("risk_level").alias("inventory_risk_level"))
    return decision_impact(decisions.filter(F.col("action").isNotNull()).join(inv, ["item_id", "store_id"], "left"), p)


def decision_impact(decided: DataFrame, p: Params = DEFAULT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Stockouts prevented, excess avoided, carrying cost, service level, fill rate, net value, per ``keys``.

    ``decided`` holds the context of each scenario and its action.  Without an action the
    stock stays as it is and nothing is prevented, but the demand still counts.

    Net value sets revenue protected over one week against the annual change in
    carrying cost, and excess avoided only counts NO_ACTION rows at LOW risk; both
    are the defined business rules and are kept as such.
    """
    rows = decided.withColumns({"_stock": F.col("inventory_qty"), "_f7": F.col("forecast_7d"),
                                "_days": F.col("projected_days_to_stockout"), "_risk": F.col("inventory_risk_level")})
    stock = F.coalesce(F.col("_stock").cast("double"), F.lit(0.0))
    f7 = F.coalesce(F.col("_f7"), F.lit(0.0))
    act = F.col("action")
    ordering = act.isin("EXPEDITE_PO", "REORDER")
    at_risk = F.coalesce(F.col("_days") < 14, F.lit(False)) | F.coalesce(F.col("_risk").isin("HIGH", "CRITICAL"),
                                                                         F.lit(False))
    prevented = ordering & at_risk
    after = F.when(act == "REORDER", stock + 2 * f7).when(act == "EXPEDITE_PO", stock + f7).otherwise(stock)
    urgent = F.coalesce(F.col("_days") < 14, F.lit(False))
    uv, cr = float(p.unit_value), float(p.carrying_rate)

    def total(value: Column) -> Column:  # in decimals, so that the order of the rows does not change the last digits
        return F.sum(value.cast("decimal(28,9)")).cast("double")

    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scenarios"), F.count("action").alias("decisions"),
        F.count_if(prevented).alias("stockouts_prevented"),
        F.coalesce(total(F.when(prevented, f7 * uv)), F.lit(0.0)).alias("revenue_protected"),
        F.coalesce(total(F.when((act == "NO_ACTION") & (F.col("_risk") == "LOW"),
                                F.greatest(F.lit(0.0), 2 * f7 - stock))), F.lit(0.0)).alias("excess_units_avoided"),
        F.coalesce(total(stock), F.lit(0.0)).alias("_stock_before"),
        F.coalesce(total(after), F.lit(0.0)).alias("_stock_after"),
        F.count_if(urgent).alias("_urgent"), F.count_if(urgent & ordering).alias("_urgent_served"),
        total(F.when(f7 > 0, F.least(after, f7))).alias("_filled"), total(F.when(f7 > 0, f7)).alias("_demand"))
    before = F.col("_stock_before") * uv * cr / 52.0
    after_cost = F.col("_stock_after") * uv * cr / 52.0
    annual = 52.0 * (after_cost - before)
    return agg.select(
        *keys, *(["scenarios", "decisions"] if keys else []), "stockouts_prevented", "revenue_protected", "excess_units_avoided",
        (F.col("excess_units_avoided") * uv).alias("excess_value_avoided"),
        before.alias("weekly_cost_before"), after_cost.alias("weekly_cost_after"), annual.alias("annual_cost_change"),
        F.coalesce(F.try_divide(F.col("_urgent_served").cast("double"), F.col("_urgent").cast("double")),
                   F.lit(1.0)).alias("service_level"),
        F.coalesce(F.try_divide(F.col("_filled"), F.col("_demand")), F.lit(1.0)).alias("fill_rate"),
        (F.col("revenue_protected") - annual).alias("net_value"))
