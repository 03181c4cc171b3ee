"""What really happened: sales lost to empty shelves, the harm of disruptions, and how logged actions turned out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import item_number, safe_div, supplier_number
from shelfcast.operators.features import SERIES, series_window


# ---------------------------------------------------------------- lost sales

def lost_sales(features: DataFrame, prices: DataFrame, calendar_days: DataFrame, last_date: Column, min_days: int = 7, min_units: float = 10.0,
               p: Params = DEFAULT) -> DataFrame:
    """Stretches of days on which a series that sold before sold nothing, with the units and revenue lost.

    The number of selling days so far names a stretch, and the last of them holds the sales
    rate before it; a stretch that opens the series has none and is left out.  The grouping
    keeps the partitioning of the windows.  Only the days of the stretches that are returned
    meet the prices, in a merge join: price files are so small for their rows that Spark
    would send all prices to every executor.  ``calendar_days`` has one row per day (date, wm_yr_wk).
    """
    sold = F.col("sales_qty") > 0
    runs = features.withColumn("_run", F.count_if(sold).over(series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = runs.filter("_run > 0").groupBy(*SERIES, "_run").agg(
        F.min(F.when(~sold, F.col("date"))).alias("start_date"), F.max(F.when(~sold, F.col("date"))).alias("end_date"),
        F.count_if(~sold).cast("int").alias("days"), F.max(F.when(sold, F.col("rolling_30d_avg"))).alias("daily_rate"))
    found = (found.withColumn("lost_units", F.col("days") * F.col("daily_rate"))
             .filter((F.col("days") >= min_days) & (F.round("lost_units", p.band_round_digits) >= min_units)))
    keys = [*SERIES, "start_date", "end_date", "days", "daily_rate", "lost_units"]
    days = found.select(*keys, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    priced = days.join(F.broadcast(calendar_days), "date").join(prices.hint("merge"), [*SERIES, "wm_yr_wk"], "left")
    return (priced.groupBy(*keys).agg((F.col("daily_rate") * F.sum("sell_price")).alias("lost_revenue"))
            .select(*keys, "lost_revenue", (F.col("end_date") == last_date).alias("is_open")))


# ---------------------------------------------------------------- disruptions

def _points(orders: DataFrame) -> DataFrame:
    """Counts per supplier and pair of dates that add up to what any disruption affected.

    A disruption affects an order placed by its end and due from its start on.  Orders are
    counted at their own two dates.  Distinct items need a correction: of an item's orders
    placed by some day only the one due last matters, so each day on which an item is
    ordered counts +1 at the latest due date so far and -1 at the one that stood before.
    """
    came = F.col("actual_delivery_date").isNotNull()
    per_item = Window.partitionBy("supplier_code", "item_id").orderBy("placed")
    latest = (orders.groupBy("supplier_code", "item_id", F.col("order_date").alias("placed")).agg(F.max("expected_delivery_date").alias("due"))
              .withColumn("due", F.max("due").over(per_item)).withColumn("before", F.lag("due").over(per_item)))
    items = latest.filter("before IS NULL OR before < due").select(
        "supplier_code", "placed", F.inline(F.array_compact(F.array(
            F.struct(F.col("due"), F.lit(1).alias("items")),
            F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("due"), F.lit(-1).alias("items")))))))
    counted = orders.select(
        "supplier_code", F.col("order_date").alias("placed"), F.col("expected_delivery_date").alias("due"), F.lit(1).alias("orders"),
        F.col("ordered_qty").alias("qty"), came.cast("int").alias("delivered"), F.when(came, F.col("delay_days")).alias("delay"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "qty", "delivered", "delay", "items")]
    return counted.unionByName(items, allowMissingColumns=True).groupBy("supplier_code", "placed", "due").agg(*sums)


def disruption_impact(disruptions: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Orders, items and delays each disruption affected, against the supplier's orders that none affected.

    Cancelled orders do not count.  Orders and disruptions meet as one row per supplier and
    pair of dates, so a supplier with most of the orders costs no more than its days allow.
    """
    points = _points(current_orders.filter(F.col("po_status") != "CANCELLED"))
    period = ["supplier_code", "disruption_start_date", "disruption_end_date"]
    windows = disruptions.select(*period).distinct()
    p, w = points.alias("p"), windows.alias("w")
    meets = ((F.col("p.supplier_code") == F.col("w.supplier_code")) & (F.col("p.due") >= F.col("w.disruption_start_date"))
             & (F.col("w.disruption_end_date").isNull() | (F.col("p.placed") <= F.col("w.disruption_end_date"))))
    affected = w.join(p, meets).groupBy(*[F.col(f"w.{c}") for c in period]).agg(
        F.sum("orders").alias("affected_orders"), F.sum("items").alias("affected_items"), F.sum("qty").alias("affected_qty"),
        F.sum(F.col("orders") - F.col("delivered")).alias("undelivered_orders"), safe_div(F.sum("delay"), F.sum("delivered")).alias("avg_delay_days"))
    usual = p.join(w, meets, "left_anti").groupBy("supplier_code").agg(safe_div(F.sum("delay"), F.sum("delivered")).alias("usual_delay_days"))
    d, a = disruptions.alias("d"), affected.alias("a")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"a.{c}")) for c in period]
    counts = ("affected_orders", "affected_items", "affected_qty", "undelivered_orders")
    return (d.join(a, same, "left").select("disruption_id", "d.supplier_code", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                                           "avg_delay_days")
            .join(usual, "supplier_code", "left")
            .select("disruption_id", "supplier_code", *counts, "avg_delay_days", "usual_delay_days",
                    (F.col("avg_delay_days") - F.col("usual_delay_days")).alias("extra_delay_days")))


# ---------------------------------------------------------------- logged actions

def _utc_date(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def _daily_outcomes(stock: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per item or supplier number and day: stock counts with empty shelves, and orders due with those that came late."""
    counts = stock.groupBy(*SERIES, "snapshot_date").agg(F.max(F.struct("loaded_at", "inventory_qty")).alias("_last"))
    shelves = counts.select(F.lit("inventory").alias("entity_type"), F.lit(False).alias("deliveries"), item_number("item_id").alias("entity_id"),
                            F.col("snapshot_date").alias("day"), (F.col("_last.inventory_qty") <= 0).alias("problem"))
    due = current_orders.filter("actual_delivery_date IS NOT NULL").select(
        F.explode(F.array(F.struct(F.lit("inventory").alias("entity_type"), item_number("item_id").alias("entity_id")),
                          F.struct(F.lit("supplier").alias("entity_type"), supplier_number("supplier_code").alias("entity_id")))).alias("_e"),
        F.col("expected_delivery_date").alias("day"), (F.col("delay_days") > 0).alias("problem"))
    deliveries = due.select("_e.entity_type", F.lit(True).alias("deliveries"), "_e.entity_id", "day", "problem")
    return shelves.unionByName(deliveries).groupBy("entity_type", "deliveries", "entity_id", "day").agg(
        F.count(F.lit(1)).alias("observed"), F.count_if("problem").alias("problems"))


def action_outcomes(actions: DataFrame, stock: DataFrame, current_orders: DataFrame, days: int = 14) -> DataFrame:
    """Each action with what was observed in the ``days`` after it and a score from 0 (wrong) to 1 (right).

    A supplier alert was right if deliveries due then came late; any other action, if the
    shelves did not run empty.  ``actions`` are rows of the action fact.  Actions on one
    entity and day share their answer, so each is looked up once.
    """
    asked = actions.withColumns({"deliveries": F.coalesce(F.col("action_type") == "SUPPLIER_ALERT", F.lit(False)),
                                 "asked_on": _utc_date("recommendation_timestamp")})
    keys = ["entity_type", "deliveries", "entity_id", "asked_on"]
    windows = asked.select(*keys).distinct().select("*", F.explode(F.sequence(F.date_add("asked_on", 1), F.date_add("asked_on", days))).alias("day"))
    seen = (windows.join(_daily_outcomes(stock, current_orders), ["entity_type", "deliveries", "entity_id", "day"])
            .groupBy(*keys).agg(F.sum("observed").alias("observed"), F.sum("problems").alias("problems")))
    share = safe_div("problems", "observed")
    return (asked.join(seen, keys, "left").fillna(0, ["observed", "problems"])
            .select("action_id", "action_type", "action_status", "observed", "problems",
                    F.when(F.col("deliveries"), share).otherwise(1 - share).alias("evaluation_score")))
