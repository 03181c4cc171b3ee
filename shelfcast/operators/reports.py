"""Reporting tables: forecast features, supplier risk report and the one-row daily status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import band_above, one_row
from shelfcast.operators.warehouse import disruption_counts

SERIES = ("item_id", "store_id")


def forecast_feature_report(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily sales with trailing 7/30-day stats, plus the series' current stock and cover where known.

    The stock is hashed in each task, as a merge join would sort the daily rows.
    """
    stock = latest.select(*SERIES, "inventory_qty", "days_of_cover").hint("shuffle_hash")
    return features.select(*SERIES, "date", "sales_qty", "rolling_7d_avg", "rolling_7d_stddev", "rolling_30d_avg",
                           "rolling_30d_stddev").join(stock, list(SERIES), "left")


def supplier_risk_report(snapshot: DataFrame, disruptions: DataFrame, current_orders: DataFrame,
                         p: Params = DEFAULT) -> DataFrame:
    """Master risk band per supplier with disruption count and delay, open orders and products on them."""
    counts = disruption_counts(disruptions)
    open_ = current_orders.filter("is_open").groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("open_purchase_orders"), F.count_distinct("item_id").alias("impacted_products"))
    out = (snapshot.select("supplier_code", "risk_score").join(counts, "supplier_code", "left")
           .join(open_, "supplier_code", "left")
           .fillna(0, ["disruption_count", "open_purchase_orders", "impacted_products"]))
    return out.select("supplier_code", "risk_score", "disruption_count", "avg_delay_days", "open_purchase_orders",
                      "impacted_products",
                      band_above(F.col("risk_score"), p.master_score_bands, "LOW").alias("supplier_risk_level"))


def daily_status(as_of: Column, daily: DataFrame, stock: DataFrame, latest_per_series: DataFrame,
                 current_orders: DataFrame, disruptions: DataFrame, inventory_risk: DataFrame,
                 supplier_report: DataFrame) -> DataFrame:
    """The one-row daily supply-chain status."""
    at_risk = inventory_risk.filter(F.col("risk_level").isin("HIGH", "CRITICAL"))
    parts = [
        daily.agg(F.sum(F.coalesce(F.col("sales_qty"), F.lit(0))).cast("double").alias("total_sales")),
        latest_per_series.agg(F.sum("inventory_qty").cast("long").alias("total_inventory")),
        current_orders.agg(F.count_if("is_open").alias("total_open_purchase_orders")),
        disruptions.filter(F.col("disruption_status") == "ACTIVE").agg(
            F.count_distinct("disruption_id").alias("total_disruptions")),
        at_risk.agg(F.count_distinct("store_id").alias("stores_at_risk"),
                    F.count_distinct("item_id").alias("products_at_risk")),
        supplier_report.agg(F.count_if(F.col("supplier_risk_level").isin("HIGH", "CRITICAL"))
                            .alias("suppliers_at_risk")),
    ]
    row = one_row(parts)
    return row.select(as_of.alias("snapshot_date"), F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
                      F.coalesce("total_inventory", F.lit(0)).cast("long").alias("total_inventory"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("total_open_purchase_orders", "total_disruptions", "stores_at_risk", "products_at_risk",
                         "suppliers_at_risk")])
