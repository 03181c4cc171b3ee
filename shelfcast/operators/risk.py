"""Inventory and supplier risk, replenishment recommendations, outcomes and planning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import band_above, band_below, safe_div

SERIES = ("item_id", "store_id")


def inventory_risk(latest: DataFrame, outlook: DataFrame, p: Params = DEFAULT, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Projected days to stockout and risk band for every series with both stock and demand.

    ``keys`` names the columns that identify a stock row, if ``latest`` holds several days.

    Days are NULL unless demand is positive; they are rounded to 9 decimals before
    banding so values sitting on a bound band the same way in any engine.
    """
    d = F.col("forecast_daily_demand")
    days = F.when(d > 0, F.col("inventory_qty").cast("double") / d)
    out = (latest.select(*keys, "inventory_qty", "days_of_cover").join(outlook, list(SERIES))
           .withColumn("projected_days_to_stockout", days)
           .withColumn("safety_stock", F.lit(p.safety_stock_days) * d))
    banded = band_below(F.round("projected_days_to_stockout", p.band_round_digits), p.stockout_day_bands, "LOW")
    return out.withColumn("risk_level", banded).select(
        *keys, "inventory_qty", "days_of_cover", "forecast_daily_demand", "forecast_7d", "forecast_14d",
        "forecast_30d", "projected_days_to_stockout", "safety_stock", "risk_level")


def delay_frequency(current_orders: DataFrame) -> DataFrame:
    """Share of each supplier's orders delivered after the expected date (undelivered: not late)."""
    return current_orders.groupBy("supplier_code").agg(
        F.count_if(F.col("delay_days") > 0).alias("delayed_pos"), F.count(F.lit(1)).alias("total_pos"),
        F.avg("delay_days").alias("avg_delay_days")).withColumn(
        "delay_frequency", F.col("delayed_pos") / F.col("total_pos"))


def supplier_risk(snapshot: DataFrame, delays: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Composite supplier risk from disruption probability, delay frequency and lead-time risk."""
    out = snapshot.join(delays.select("supplier_code", "delay_frequency"), "supplier_code", "left")
    f = F.coalesce(F.col("delay_frequency"), F.lit(0.0))
    score = (F.lit(p.weight_disruption) * F.col("disruption_probability") + F.lit(p.weight_delay) * f
             + F.lit(p.weight_lead_time) * F.col("lead_time_risk"))
    out = (out.withColumn("delay_frequency", f).withColumn("reliability_score", 1 - f)
           .withColumn("supplier_risk_score", F.round(score, p.band_round_digits)))
    return out.withColumn("risk_level", band_above(F.col("supplier_risk_score"), p.supplier_score_bands, "LOW"))


def item_suppliers_from_orders(orders: DataFrame) -> DataFrame:
    """Distinct (item_id, supplier_code) pairs seen on purchase orders."""
    return orders.select("item_id", "supplier_code").distinct()


def rated_suppliers(item_suppliers: DataFrame, supplier_risk_df: DataFrame) -> DataFrame:
    """Each item's suppliers with their risk as one ``suppliers`` array, ordered by code (NULL last).

    The risk joins the item-supplier list, so a supplier of many items meets one row per
    item instead of one per item and store.
    """
    rated = item_suppliers.join(supplier_risk_df, "supplier_code", "left")
    return rated.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("supplier_code").isNull().alias("unnamed"), "supplier_code", F.col("risk_level").alias("supplier_risk_level"),
        "supplier_risk_score", "reliability_score", "lead_time_days"))).alias("suppliers"))


def _recommended(days: Column, supplier_level: Column) -> Column:
    return (F.when(days < 7, "EXPEDITE_PO").when(supplier_level.isin("HIGH", "CRITICAL"), "SUPPLIER_ALERT")
            .when(days < 30, "REORDER").otherwise("NO_ACTION"))


def recommendations(risk: DataFrame, item_suppliers: DataFrame, supplier_risk_df: DataFrame) -> DataFrame:
    """One recommendation per series and supplier of its item (NULL supplier when it has none).

    Days below 7 expedite; a HIGH or CRITICAL supplier gets an alert; days below 30
    reorder; otherwise no action.  Order quantity tops stock up to the 30-day forecast
    plus safety stock; urgency is 100 minus days, clamped to [0, 100], 0 for NULL days.
    All risk columns stay on the row, and ``previous_action`` is the recommendation that
    stands for the series (its first supplier's), so later steps join nothing back on.
    """
    out = risk.join(rated_suppliers(item_suppliers, supplier_risk_df), "item_id", "left")
    days = F.col("projected_days_to_stockout")
    out = out.withColumn("previous_action", _recommended(days, F.get("suppliers", F.lit(0))["supplier_risk_level"]))
    out = out.withColumn("_s", F.explode_outer("suppliers")).select("*", "_s.*").drop("_s", "suppliers", "unnamed")
    rtype = _recommended(days, F.col("supplier_risk_level"))
    qty = F.greatest(F.lit(0.0), F.col("forecast_30d") + F.col("safety_stock") - F.col("inventory_qty"))
    urgency = F.when(days.isNull(), F.lit(0.0)).otherwise(F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100 - days)))
    reason = (F.when(rtype == "EXPEDITE_PO", F.format_string("Stock runs out in %.1f days; expedite open orders.", days))
              .when(rtype == "SUPPLIER_ALERT", F.format_string("Supplier %s is rated %s (score %.3f).",
                                                               F.col("supplier_code"), F.col("supplier_risk_level"),
                                                               F.col("supplier_risk_score")))
              .when(rtype == "REORDER", F.format_string("Stock covers %.1f days, under the 30-day horizon.", days))
              .otherwise(F.lit("Stock and supplier risk are within limits.")))
    return out.withColumns({"recommendation_type": rtype, "recommended_order_qty": qty, "urgency_score": urgency,
                            "recommendation_status": F.lit("OPEN"), "recommendation_text": reason})


REPLENISHMENT_COLUMNS = ["item_id", "store_id", "supplier_code", "projected_days_to_stockout", "risk_level",
                         "recommendation_type", "recommended_order_qty", "urgency_score", "recommendation_status"]
REGISTRY_COLUMNS = [*REPLENISHMENT_COLUMNS, "recommendation_text", "supplier_risk_score"]


def recommendation_outcomes(recs: DataFrame) -> DataFrame:
    """Expected outcome flags of each recommendation and SUCCESS or NO_IMPACT with a reason."""
    t = F.col("recommendation_type")
    days = F.col("projected_days_to_stockout")
    prevented = F.coalesce(((t == "REORDER") & (days < 30)) | ((t == "EXPEDITE_PO") & (days < 14)), F.lit(False))
    mitigated = F.coalesce((t == "SUPPLIER_ALERT") & (F.col("supplier_risk_score") > 0.6), F.lit(False))
    out = recs.select(*SERIES, "supplier_code", "recommendation_type", "projected_days_to_stockout",
                      prevented.alias("stockout_prevented"), (t == "REORDER").alias("inventory_reduced"),
                      mitigated.alias("supplier_issue_mitigated"))
    success = F.col("stockout_prevented") | F.col("supplier_issue_mitigated")
    return (out.withColumn("outcome_status", F.when(success, "SUCCESS").otherwise("NO_IMPACT"))
            .withColumn("outcome_reason",
                        F.when(F.col("stockout_prevented"), "stockout risk addressed before it materialises")
                        .when(F.col("supplier_issue_mitigated"), "high-risk supplier flagged for follow-up")
                        .otherwise("no stockout or supplier issue addressed")))


def _count_type(t: str) -> Column:
    return F.count_if(F.col("recommendation_type") == t)


def recommendation_scorecard(recs: DataFrame) -> DataFrame:
    """One-row scorecard of a recommendation batch."""
    below30 = F.col("projected_days_to_stockout") < 30
    agg = recs.agg(F.count(F.lit(1)).alias("total_recommendations"),
                   _count_type("EXPEDITE_PO").alias("expedite_count"),
                   _count_type("SUPPLIER_ALERT").alias("alert_count"), _count_type("REORDER").alias("reorder_count"),
                   _count_type("NO_ACTION").alias("no_action_count"),
                   F.count_if((F.col("recommendation_type") == "REORDER") & below30).alias("stockouts_prevented"),
                   F.count_if(below30).alias("_at_risk"))
    return agg.select("total_recommendations", "expedite_count", "alert_count", "reorder_count", "no_action_count",
                      "stockouts_prevented",
                      (F.col("total_recommendations") - F.col("stockouts_prevented")).alias("false_positives"),
                      safe_div("stockouts_prevented", "total_recommendations").alias("precision"),
                      safe_div("stockouts_prevented", "_at_risk").alias("recall"))


def outcome_metrics(outcomes: DataFrame) -> DataFrame:
    """One-row metrics over recommendation outcomes."""
    below30 = F.col("projected_days_to_stockout") < 30
    agg = outcomes.agg(F.count(F.lit(1)).alias("total_recommendations"),
                       _count_type("REORDER").alias("reorder_count"), _count_type("EXPEDITE_PO").alias("expedite_count"),
                       _count_type("SUPPLIER_ALERT").alias("alert_count"),
                       F.count_if("stockout_prevented").alias("stockouts_prevented"),
                       F.count_if(F.col("outcome_status") == "NO_IMPACT").alias("false_positives"),
                       F.count_if(below30).alias("_at_risk"))
    return agg.select("total_recommendations", "reorder_count", "expedite_count", "alert_count",
                      "stockouts_prevented", "false_positives",
                      safe_div("stockouts_prevented", "total_recommendations").alias("precision"),
                      safe_div("stockouts_prevented", "_at_risk").alias("recall"))


def stockout_probability(latest: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stockout probability from days of cover (36/37/38 bands) and implied weekly demand."""
    cover = F.col("days_of_cover")
    prob = band_below(cover, p.feature_cover_probability, p.feature_cover_probability_default)
    return latest.select(*SERIES, "inventory_qty", "days_of_cover",
                         (safe_div("inventory_qty", cover) * 7).alias("forecast_demand"),
                         prob.cast("double").alias("stockout_probability"))


def stockout_report(latest: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stockout probability and risk level from days of cover (7/14/30 bands)."""
    cover = F.col("days_of_cover")
    prob = band_below(cover, [(b, pr) for b, pr, _ in p.report_cover_bands], p.report_cover_default[0])
    level = band_below(cover, [(b, lv) for b, _, lv in p.report_cover_bands], p.report_cover_default[1])
    return latest.select(*SERIES, "inventory_qty", (safe_div("inventory_qty", cover) * 7).alias("forecast_demand_7d"),
                         "days_of_cover", prob.cast("double").alias("stockout_probability"), level.alias("risk_level"))


def replenishment_candidates(latest: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Series with cover below 37 days, with the quantity that restores a 38-day reorder point."""
    cover = F.col("days_of_cover")
    rp = p.candidate_reorder_point
    qty = F.when(cover == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (F.lit(rp) - cover) * F.col("inventory_qty") / cover))
    return latest.filter(cover < p.candidate_cover_below).select(
        *SERIES, "dc_code", "inventory_qty", F.lit(float(rp)).alias("reorder_point"),
        qty.alias("recommended_order_qty"),
        F.when(cover < p.candidate_urgent_cover, 100.0).otherwise(50.0).alias("urgency_score"),
        F.lit("REORDER").alias("recommendation_type"))


def reorder_plan(latest: DataFrame, products: DataFrame, suppliers: DataFrame, as_of: Column,
                 p: Params = DEFAULT) -> DataFrame:
    """Planned purchase orders where stock is below a reorder point set by sales rate and lead time."""
    sup = products.select("item_id", "supplier_code").filter(F.col("supplier_code").isNotNull())
    lt = suppliers.select("supplier_code", "lead_time_days").filter(F.col("lead_time_days").isNotNull())
    rows = latest.join(sup, "item_id").join(lt, "supplier_code")
    rate = F.col("inventory_qty") / F.greatest(F.coalesce(F.col("days_of_cover"), F.lit(1.0)), F.lit(1.0))
    rp = rate * (F.col("lead_time_days") + p.reorder_lead_time_buffer_days)
    rows = rows.withColumn("reorder_point", rp).filter(F.col("inventory_qty") < F.col("reorder_point"))
    return rows.select(*SERIES, "supplier_code", "inventory_qty", "reorder_point",
                       F.floor(F.lit(p.reorder_multiple) * F.col("reorder_point")).cast("long").alias("order_qty"),
                       as_of.alias("order_date"), F.date_add(as_of, F.col("lead_time_days")).alias("expected_delivery_date"))


def dc_buffer_stock(latest: DataFrame, stores: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Buffer stock per DC and item: a fixed share of the latest stock at the stores it serves."""
    served = stores.select("store_id", "dc_code").filter(F.col("dc_code").isNotNull())
    rows = latest.select("item_id", "store_id", "inventory_qty").join(served, "store_id")
    agg = rows.groupBy("dc_code", "item_id").agg(F.sum("inventory_qty").cast("long").alias("store_stock_total"))
    return agg.withColumn("buffer_qty", F.floor(F.lit(p.dc_buffer_factor) * F.col("store_stock_total")).cast("long"))


def days_of_cover_feature(latest: DataFrame, recent: DataFrame, series: DataFrame) -> DataFrame:
    """Latest stock and stated cover beside recent mean daily sales and the cover they imply."""
    rows = latest.join(series, list(SERIES), "left_semi").join(recent, list(SERIES), "left")
    avg = F.coalesce(F.col("avg_daily_sales"), F.lit(0.0))
    return rows.select(*SERIES, "dc_code", "inventory_qty", "days_of_cover", avg.alias("avg_daily_sales"),
                       safe_div("inventory_qty", avg).alias("implied_days_of_cover"))


def distribution(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("distribution"), "value", "row_count")


def latest_recommendation(registry: DataFrame) -> DataFrame:
    """Newest recommendation per series; within one batch the smallest supplier code wins (NULL last)."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("generated_at").desc(), F.col("supplier_code").asc_nulls_last())
    return (registry.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*SERIES, "supplier_code", "recommendation_type", "urgency_score"))


def warning_outcomes(past_risk: DataFrame, stock: DataFrame, as_of: Column, last_date: Column) -> DataFrame:
    """Each series' past risk level and whether its shelf was found empty afterwards, up to ``last_date``.

    Series without a later stock count cannot be judged and are left out.
    """
    later = (stock.filter((F.col("snapshot_date") > as_of) & (F.col("snapshot_date") <= last_date))
             .groupBy(*SERIES).agg((F.min("inventory_qty") <= 0).alias("had_stockout")))
    return past_risk.select(*SERIES, "projected_days_to_stockout", "risk_level").join(later, list(SERIES))


def warning_rates(outcomes: DataFrame) -> DataFrame:
    """Per past risk level: series, those that ran out, their rate, and the level's share of all stockouts."""
    levels = outcomes.groupBy("risk_level").agg(F.count(F.lit(1)).alias("series_count"), F.count_if("had_stockout").alias("stockouts"))
    every = F.sum("stockouts").over(Window.partitionBy())  # one row per risk level
    return levels.select("*", safe_div("stockouts", "series_count").alias("stockout_rate"), safe_div("stockouts", every).alias("stockout_share"))
