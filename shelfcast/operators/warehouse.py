"""Gold layer: current-state tables, dimensions, facts and daily snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import (band_above, band_at_least, band_below, calendar_key, dc_region,
                                         first_per_group, store_number, surrogate_key)
from shelfcast.operators.normalize import silver_products

SERIES = ("item_id", "store_id")
FINAL_PO_STATUSES = ("RECEIVED", "PARTIAL", "CANCELLED")


# ---------------------------------------------------------------- current states

def po_status_rank(status: Column) -> Column:
    """Precedence of order events stamped at the same instant: final > SHIPPED > CREATED."""
    return (F.when(status.isin(*FINAL_PO_STATUSES), 2).when(status == "SHIPPED", 1).otherwise(0))


PO_COLUMNS = ["po_number", "supplier_code", "dc_code", "item_id", "ordered_qty", "received_qty", "lead_time_days",
              "order_date", "expected_delivery_date", "actual_delivery_date", "po_status", "updated_at"]


def with_po_derived(current: DataFrame) -> DataFrame:
    return (current.withColumn("delay_days", F.datediff("actual_delivery_date", "expected_delivery_date"))
            .withColumn("is_open", F.col("actual_delivery_date").isNull()
                        & ~F.coalesce(F.col("po_status") == "CANCELLED", F.lit(False))))


def purchase_order_current(orders: DataFrame) -> DataFrame:
    """Current state of every purchase order from its change feed.

    The latest row by ``updated_at`` wins; at equal times a final status beats SHIPPED,
    which beats CREATED; remaining ties go to the largest row, so the result does
    not depend on arrival order.  ``max`` of a struct is an ordinary partial
    aggregate: each map task pre-reduces its rows per order before the shuffle.
    """
    rest = [c for c in PO_COLUMNS if c not in ("po_number", "updated_at", "po_status")]
    latest = orders.groupBy("po_number").agg(F.max(F.struct(
        F.col("updated_at"), po_status_rank(F.col("po_status")).alias("_r"), F.col("po_status"),
        *[F.col(c) for c in rest])).alias("_s"))
    return with_po_derived(latest.select("po_number", *[F.col(f"_s.{c}").alias(c) for c in PO_COLUMNS[1:]]))


def latest_stock(stock: DataFrame, as_of: Column | None = None, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Each series' latest stock row with ``snapshot_date <= as_of``.

    Ties go to the latest ``loaded_at``, then the largest quantity, then the largest
    cover (NULL lowest), then the smallest DC code.
    """
    rows = stock if as_of is None else stock.filter(F.col("snapshot_date") <= as_of)
    return first_per_group(rows, keys, [F.col("snapshot_date").desc(), F.col("loaded_at").desc(),
                                          F.col("inventory_qty").desc(), F.col("days_of_cover").desc_nulls_last(),
                                          F.col("dc_code").asc_nulls_last()])


def stock_by_date(stock: DataFrame, last_date: Column, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """``latest_stock`` on every snapshot day up to ``last_date``, dated by ``decision_date``.

    Each series' stock row is repeated for the snapshot days until its next row, so all days
    come from one pass; the list of days is bounded by the calendar.  ``start_date`` and
    ``end_date`` (inclusive) keep a range of days.
    """
    rows = stock.filter(F.col("snapshot_date") <= last_date)
    days = rows.select(F.sort_array(F.collect_set("snapshot_date"))).scalar()
    newest = latest_stock(rows, keys=(*SERIES, "snapshot_date"))
    following = F.lead("snapshot_date").over(Window.partitionBy(*SERIES).orderBy("snapshot_date"))
    low = F.lit(start_date or "0001-01-01").cast("date")
    high = F.lit(end_date or "9999-12-31").cast("date")
    return newest.withColumns({"_next": following, "_days": days}).withColumn("decision_date", F.explode(F.filter(
        "_days", lambda d: (d >= F.col("snapshot_date")) & (F.col("_next").isNull() | (d < F.col("_next"))) & (d >= low) & (d <= high)))).drop("_next", "_days")


def current_suppliers(feed: DataFrame) -> DataFrame:
    """Suppliers of the latest supplier-feed snapshot, one row each.

    If a code has differing rows in that snapshot, the latest ``ingested_at`` wins,
    then the smallest risk score.
    """
    last = feed.select(F.max("feed_date")).scalar()
    snap = feed.filter(F.col("feed_date") == last)
    return first_per_group(snap, ["supplier_code"], [F.col("ingested_at").desc(), F.col("risk_score").asc(),
                                                     F.col("supplier_name").asc(), F.col("lead_time_days").asc()])


def disruption_counts(disruptions: DataFrame) -> DataFrame:
    """Distinct disruptions per supplier code (exact text) with their mean added delay."""
    distinct = disruptions.dropDuplicates(["disruption_id", "supplier_code", "delay_days"])
    per = distinct.groupBy("supplier_code", "disruption_id").agg(F.avg("delay_days").alias("_d"))
    return per.groupBy("supplier_code").agg(F.count(F.lit(1)).alias("disruption_count"),
                                            F.avg("_d").alias("avg_delay_days"))


def lead_time_risk(days: Column, p: Params = DEFAULT) -> Column:
    return band_above(days, p.lead_time_bands, p.lead_time_risk_default)


def supplier_snapshot(feed: DataFrame, disruptions: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Each current supplier's master risk score, disruption count and probability and lead-time risk."""
    sup = current_suppliers(feed).select("supplier_code", "risk_score", "lead_time_days")
    counts = disruption_counts(disruptions).select("supplier_code", "disruption_count")
    out = sup.join(counts, "supplier_code", "left").fillna(0, ["disruption_count"])
    return (out.withColumn("disruption_probability",
                           F.when(F.col("disruption_count") > 0, p.disruption_probability_any)
                           .otherwise(p.disruption_probability_none))
            .withColumn("lead_time_risk", lead_time_risk(F.col("lead_time_days"), p)))


# ---------------------------------------------------------------- dimensions

def product_dimension(wide: DataFrame, item_suppliers: DataFrame, as_of: Column) -> DataFrame:
    """One row per item: normalised department and category, main supplier and supplier count."""
    items = silver_products(wide)
    valid = item_suppliers.filter(F.col("valid_from") <= as_of)
    main = first_per_group(valid.filter(F.col("supplier_rank") == 1), ["item_id"],
                           [F.col("valid_from").desc(), F.col("supplier_code").asc()])
    counts = valid.groupBy("item_id").agg(F.count_distinct("supplier_code").alias("supplier_count"))
    return (items.join(main.select("item_id", "supplier_code"), "item_id", "left")
            .join(counts, "item_id", "left").fillna(0, ["supplier_count"])
            .withColumn("product_key", surrogate_key("item_id")))


def store_dimension(wide: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per store: state, store number, serving DC and its region, and series count."""
    stores = wide.groupBy("store_id").agg(F.min("state_id").alias("state_id"),
                                          F.count_distinct("item_id").alias("series_count"))
    dc = first_per_group(stock.filter(F.col("dc_code").isNotNull()), ["store_id"],
                         [F.col("snapshot_date").desc(), F.col("loaded_at").desc(), F.col("dc_code").asc()])
    return (stores.join(dc.select("store_id", "dc_code"), "store_id", "left")
            .withColumn("store_number", store_number("store_id"))
            .withColumn("dc_region", dc_region("dc_code"))
            .withColumn("store_key", surrogate_key("store_id")))


def calendar_features(calendar: DataFrame) -> DataFrame:
    """Calendar attributes per distinct date: weekday, ISO week, quarter, weekend, holiday, SNAP flags."""
    cal = calendar.dropDuplicates(["date"])
    dow = F.dayofweek("date")
    return cal.select(
        "date", calendar_key("date").alias("calendar_key"), "d", "wm_yr_wk",
        dow.alias("day_of_week"), F.weekofyear("date").alias("week_of_year"),
        F.month("date").alias("month"), F.quarter("date").alias("quarter"),
        dow.isin(1, 7).alias("is_weekend"),
        (F.col("event_name_1").isNotNull() | F.col("event_name_2").isNotNull()).alias("is_holiday"),
        (F.col("snap_CA") == 1).alias("snap_ca"), (F.col("snap_TX") == 1).alias("snap_tx"),
        (F.col("snap_WI") == 1).alias("snap_wi"))


def supplier_dimension(feed: DataFrame) -> DataFrame:
    return current_suppliers(feed).withColumn("supplier_key", surrogate_key("supplier_code"))


def dc_dimension(stock: DataFrame, orders: DataFrame) -> DataFrame:
    codes = stock.select("dc_code").unionByName(orders.select("dc_code")).filter(F.col("dc_code").isNotNull())
    return (codes.distinct().withColumn("dc_region", dc_region("dc_code"))
            .withColumn("dc_key", surrogate_key("dc_code")))


# ---------------------------------------------------------------- facts

def sales_fact(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily sales with ``calendar_key`` and revenue = quantity x that week's shelf price.

    Revenue is NULL when the week has no valid price or the quantity is NULL.  Prices
    are first collapsed to one ``week -> price`` map per series (its size is bounded by
    the weeks in the calendar), then left-joined on the series key: the daily rows,
    already partitioned by series, are not reshuffled on a three-column key.  The maps
    are hashed in each task: Spark takes a map for one value and would broadcast them all.
    """
    weekly = prices.groupBy("item_id", "store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("_prices"))
    fact = daily.join(weekly.hint("shuffle_hash"), ["item_id", "store_id"], "left")
    price = F.element_at(F.col("_prices"), F.col("wm_yr_wk"))
    return fact.select("item_id", "store_id", "date", calendar_key("date").alias("calendar_key"), "sales_qty",
                       (F.col("sales_qty") * price).alias("sales_revenue"))


def inventory_fact(stock: DataFrame, wide: DataFrame) -> DataFrame:
    """One stock row per (item, store, snapshot day), keyed to the calendar by ``yyyyMMdd``."""
    items = wide.select("item_id").distinct()
    stores = wide.select("store_id").distinct()
    known = stock.join(items, "item_id", "left_semi").join(stores, "store_id", "left_semi")
    one = first_per_group(known, ["item_id", "store_id", "snapshot_date"],
                          [F.col("loaded_at").desc(), F.col("inventory_qty").desc(),
                           F.col("days_of_cover").desc_nulls_last(), F.col("dc_code").asc_nulls_last()])
    return one.select("item_id", "store_id", "snapshot_date", calendar_key("snapshot_date").alias("calendar_key"),
                      "dc_code", "inventory_qty", "days_of_cover")


def purchase_order_fact(current: DataFrame) -> DataFrame:
    return current.withColumn("product_key", surrogate_key("item_id")).withColumn(
        "supplier_key", surrogate_key("supplier_code")).withColumn("dc_key", surrogate_key("dc_code"))


def supplier_performance(current_orders: DataFrame) -> DataFrame:
    """Per supplier and month of order: orders, cancellations, on-time share, lead time and share received.

    Rates cover delivered orders and are NULL where there are none.
    """
    came = F.col("actual_delivery_date").isNotNull()
    on_time = F.when(came, (F.col("actual_delivery_date") <= F.col("expected_delivery_date")).cast("double"))
    received = F.sum(F.when(came, F.coalesce("received_qty", F.lit(0)))).cast("double")
    return current_orders.groupBy("supplier_code", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("po_status") == "CANCELLED").alias("cancelled_orders"),
        F.count_if(came).alias("delivered_orders"), F.avg(on_time).alias("on_time_rate"),
        F.avg(F.when(came, F.datediff("actual_delivery_date", "order_date"))).alias("avg_lead_time_days"),
        F.try_divide(received, F.sum(F.when(came, F.col("ordered_qty"))).cast("double")).alias("received_share"))


def disruption_fact(disruptions: DataFrame, feed: DataFrame, as_of: Column) -> DataFrame:
    """One row per disruption of a known supplier, with duration and whether it is active at ``as_of``."""
    known = disruptions.join(feed.select("supplier_code").distinct(), "supplier_code", "left_semi")
    one = first_per_group(known, ["disruption_id"], [F.col("reported_at").desc(), F.col("severity_score").desc(),
                                                     F.col("delay_days").desc(), F.col("supplier_code").asc()])
    active = (F.col("disruption_start_date") <= as_of) & (
        F.col("disruption_end_date").isNull() | (F.col("disruption_end_date") >= as_of))
    return one.select("disruption_id", "supplier_code", "disruption_type", "disruption_start_date",
                      "disruption_end_date", "severity_score", "delay_days", "disruption_status",
                      F.datediff("disruption_end_date", "disruption_start_date").alias("duration_days"),
                      active.alias("active_at_as_of"))


def seconds_between_days(start: Column, end: Column) -> Column:
    """(end - start) in days as a double, exact to the microsecond."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("double") / 86_400_000_000.0


def action_fact(actions: DataFrame) -> DataFrame:
    """The action log without reason text, status normalised (APPROVED counts as ACCEPTED)."""
    status = F.upper("action_status")
    return actions.select(
        "action_id", "action_type", "entity_type", "entity_id",
        F.when(status == "APPROVED", "ACCEPTED").otherwise(status).alias("action_status"),
        "recommendation_timestamp", "resolved_timestamp",
        seconds_between_days(F.col("recommendation_timestamp"), F.col("resolved_timestamp")).alias("resolution_days"),
        calendar_key(F.to_date("recommendation_timestamp")).alias("calendar_key"))


# ---------------------------------------------------------------- snapshots

def inventory_health(latest: DataFrame, as_of: Column, p: Params = DEFAULT) -> DataFrame:
    """Health score and risk band of each series' latest stock by days of cover."""
    cover = F.col("days_of_cover")
    score = F.when(cover.isNotNull(), band_at_least(cover, p.health_cover_scores, p.health_cover_floor_score))
    return latest.select(as_of.alias("snapshot_date"), "item_id", "store_id", "inventory_qty", "days_of_cover",
                         score.cast("double").alias("inventory_health_score"),
                         band_below(cover, p.health_cover_bands, "LOW").alias("risk_level"))


# ---------------------------------------------------------------- versioned supplier dimension

TRACKED = ["supplier_name", "supplier_category", "lead_time_days", "risk_score", "supplier_status"]


def scd2_init(df: DataFrame, as_of: Column) -> DataFrame:
    """Open version one of every entity: starts at ``as_of``, no end, current, INSERT, not deleted."""
    return df.withColumns({"effective_start_date": as_of, "effective_end_date": F.lit(None).cast("date"),
                           "is_current": F.lit(True), "change_type": F.lit("INSERT"), "is_deleted": F.lit(False)})


def supplier_scd2(feed: DataFrame) -> DataFrame:
    """Replay monthly supplier snapshots into a versioned dimension.

    Each snapshot is numbered by its place in the sequence of feed dates.  Per code,
    consecutive present rows are compared with null-safe equality: the first
    appearance (or a return after a gap) opens an INSERT, a change opens an UPDATE,
    and the snapshot after a code's last consecutive appearance opens a DELETE
    carrying the last attributes.  Validity runs to the next version's start.  All
    windows are per supplier code, so work is spread by supplier; the snapshot-date
    list has one row per snapshot and is broadcast.
    """
    snap_dates = feed.select("feed_date").distinct()
    seq = snap_dates.withColumn("snap_idx", F.row_number().over(Window.orderBy("feed_date")))
    last_idx = seq.select(F.max("snap_idx")).scalar()
    rows = first_per_group(feed, ["supplier_code", "feed_date"],
                           [F.col("ingested_at").desc(), F.col("supplier_name").asc()])
    rows = rows.join(F.broadcast(seq), "feed_date")
    w = Window.partitionBy("supplier_code").orderBy("snap_idx")
    prev_idx = F.lag("snap_idx").over(w)
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    change = (F.when(prev_idx.isNull() | (prev_idx < F.col("snap_idx") - 1), "INSERT")
              .when(~same, "UPDATE"))
    marked = rows.withColumn("change_type", change).withColumn("_next_idx", F.lead("snap_idx").over(w))
    opened = marked.filter(F.col("change_type").isNotNull()).select(
        "supplier_code", F.col("feed_date").alias("effective_start_date"), *TRACKED, "change_type",
        F.lit(False).alias("is_deleted"))
    gone = marked.filter((F.col("snap_idx") < last_idx)
                         & (F.col("_next_idx").isNull() | (F.col("_next_idx") > F.col("snap_idx") + 1)))
    deletes = (gone.withColumn("del_idx", F.col("snap_idx") + 1).drop("feed_date", "snap_idx")
               .join(F.broadcast(seq.withColumnRenamed("snap_idx", "del_idx")), "del_idx")
               .select("supplier_code", F.col("feed_date").alias("effective_start_date"), *TRACKED,
                       F.lit("DELETE").alias("change_type"), F.lit(True).alias("is_deleted")))
    versions = opened.unionByName(deletes)
    vw = Window.partitionBy("supplier_code").orderBy("effective_start_date")
    return (versions.withColumn("effective_end_date", F.lead("effective_start_date").over(vw))
            .withColumn("is_current", F.col("effective_end_date").isNull())
            .select("supplier_code", "effective_start_date", "effective_end_date", *TRACKED, "change_type",
                    "is_current", "is_deleted"))


def scd2_merge(dim: DataFrame, snapshot: DataFrame, feed_date: Column | str) -> DataFrame:
    """Merge one snapshot (one row per code) into a versioned dimension dated ``feed_date``.

    A snapshot dated on or before a code's newest version start is already merged and
    changes nothing for that code, so merging twice is idempotent.
    """
    fd = F.lit(feed_date).cast("date") if isinstance(feed_date, str) else feed_date
    cur = dim.filter("is_current").select("supplier_code", *[F.col(c).alias(f"_o_{c}") for c in TRACKED],
                                          F.col("is_deleted").alias("_o_del"),
                                          F.col("effective_start_date").alias("_o_start"))
    snap = snapshot.select("supplier_code", *TRACKED).withColumn("_in", F.lit(True))
    j = cur.join(snap, "supplier_code", "full_outer").withColumn("_d", fd)
    fresh = F.col("_o_start").isNull() | (F.col("_d") > F.col("_o_start"))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    present = F.col("_in").isNotNull()
    existed_alive = F.col("_o_start").isNotNull() & ~F.col("_o_del")
    change = (F.when(~fresh, None)
              .when(present & ~existed_alive, "INSERT")
              .when(present & ~same, "UPDATE")
              .when(~present & existed_alive, "DELETE"))
    j = j.withColumn("change_type", change)
    new_rows = j.filter(F.col("change_type").isNotNull()).select(
        "supplier_code", F.col("_d").alias("effective_start_date"),
        *[F.when(F.col("change_type") == "DELETE", F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c) for c in TRACKED],
        "change_type", (F.col("change_type") == "DELETE").alias("is_deleted"))
    closing = new_rows.select("supplier_code", F.col("effective_start_date").alias("_close"))
    kept = (dim.join(closing, "supplier_code", "left")
            .withColumn("effective_end_date", F.when(F.col("is_current") & F.col("_close").isNotNull(),
                                                     F.col("_close")).otherwise(F.col("effective_end_date")))
            .withColumn("is_current", F.col("effective_end_date").isNull()).drop("_close"))
    added = new_rows.withColumn("effective_end_date", F.lit(None).cast("date")).withColumn("is_current", F.lit(True))
    return kept.unionByName(added).select(*dim.columns)

