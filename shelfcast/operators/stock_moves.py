"""Help for stores that run out soon: stock of sister stores, and orders worth expediting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import safe_div


def served_risk(inventory_risk: DataFrame, stores: DataFrame) -> DataFrame:
    """Inventory risk of the stores that a distribution centre serves, with its code."""
    return inventory_risk.join(stores.filter("dc_code IS NOT NULL").select("store_id", "dc_code"), "store_id")


def transfer_plan(served: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Units to move between stores of one distribution centre, from those with most to spare to the most urgent.

    Units given and units needed are each laid end to end.  Cutting the line wherever a
    giver or a receiver ends leaves pieces with one giver and one receiver, so the pairs
    come from one sort per item and centre instead of a join of givers with receivers.
    """
    balance = F.round(F.col("inventory_qty") - F.col("forecast_30d") - F.col("safety_stock"), p.band_round_digits)
    urgent = F.col("risk_level").isin("CRITICAL", "HIGH") & (balance < 0)
    sides = served.select(
        "dc_code", "item_id", "store_id", (balance > 0).alias("gives"),
        F.when(balance > 0, F.floor(balance)).when(urgent, F.ceil(-balance)).cast("long").alias("units"),
        F.round("projected_days_to_stockout", p.band_round_digits).alias("days")).filter("units > 0")
    rank = F.when(F.col("gives"), -F.col("units").cast("double")).otherwise(F.col("days"))
    line = Window.partitionBy("dc_code", "item_id", "gives").orderBy(rank, "store_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = sides.withColumn("upto", F.sum("units").over(line))
    back = Window.partitionBy("dc_code", "item_id").orderBy(F.desc("upto"), F.desc("gives"))

    def store_at(gives: Column) -> Column:
        return F.last(F.when(gives, F.col("store_id")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    pieces = cuts.select("dc_code", "item_id", store_at(F.col("gives")).alias("from_store_id"), store_at(~F.col("gives")).alias("to_store_id"),
                         (F.col("upto") - F.lead("upto", 1, 0).over(back)).alias("transfer_qty"))
    return pieces.filter("transfer_qty > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def orders_to_expedite(current_orders: DataFrame, served: DataFrame, as_of: Column, overdue_days: int = 7, p: Params = DEFAULT) -> DataFrame:
    """Open orders with the day their stores run out; an order that comes later is worth expediting.

    Stock counts for all stores that the order's distribution centre serves, plus what
    earlier open orders bring.  Overdue orders bring nothing and are expected in ``overdue_days``.
    """
    supplied = served.groupBy("item_id", "dc_code").agg(F.sum("inventory_qty").alias("stock"), F.sum("forecast_daily_demand").alias("demand"))
    earlier = Window.partitionBy("item_id", "dc_code").orderBy(F.unix_date("expected_delivery_date")).rangeBetween(Window.unboundedPreceding, -1)
    overdue = F.col("is_overdue")
    orders = (current_orders.filter("is_open").withColumn("is_overdue", F.col("expected_delivery_date") <= as_of)
              .withColumn("inbound_before", F.coalesce(F.sum(F.when(~overdue, F.col("ordered_qty"))).over(earlier), F.lit(0)).cast("long")))
    runs_out = F.round(safe_div(F.col("stock") + F.col("inbound_before"), "demand"), p.band_round_digits)
    due = F.when(overdue, F.lit(overdue_days)).otherwise(F.datediff("expected_delivery_date", as_of))
    return (orders.join(supplied, ["item_id", "dc_code"], "left").withColumns({"days_to_run_out": runs_out, "days_until_due": due})
            .select("po_number", "supplier_code", "dc_code", "item_id", "expected_delivery_date", "is_overdue", "inbound_before", "days_to_run_out",
                    "days_until_due", F.coalesce(F.col("days_to_run_out") < F.col("days_until_due"), F.lit(False)).alias("expedite")))
