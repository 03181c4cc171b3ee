"""Silver layer: clean calendar, long daily sales, products, stores, prices and supply feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import dc_region, store_number
from shelfcast.sources.schemas import DAY_COLUMN

SERIES = ("item_id", "store_id")
PRICES_PER_TASK = 2_000_000
DAYS_PER_TASK = 1_000_000  # daily rows that a task sorts in memory


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """One row per calendar date; ``day_num`` is the number in the ``d_<k>`` label.

    Repeated days are exact copies, so one row per date is kept.
    """
    return (calendar.dropDuplicates(["date"])
            .withColumn("day_num", F.regexp_extract("d", r"^d_(\d+)$", 1).try_cast("int")))


def day_numbers(day_cols: Sequence[str]) -> list[int]:
    return [int(DAY_COLUMN.match(c).group(1)) for c in day_cols]


def pack_days(wide: DataFrame, day_cols: Sequence[str]) -> DataFrame:
    """The wide rows with their day columns packed into one ``days`` array (in day order); packed rows stay as they are."""
    if "days" in wide.columns:
        return wide
    ids = [f"`{c}`" for c in wide.columns if not DAY_COLUMN.match(c)]
    days = ", ".join(f"`{c}`" for c in day_cols)
    return wide.selectExpr(*ids, f"array({days}) AS days")


def series_partitions(wide: DataFrame, day_cols: Sequence[str]) -> int:
    """Partitions for the daily rows: the session's number, or more where a task would get over DAYS_PER_TASK rows."""
    return max(int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-wide.count() * len(day_cols) // DAYS_PER_TASK))


def distinct_series_rows(wide: DataFrame, day_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The distinct packed wide rows, partitioned by series, with the number of rows of their series in ``_rows``."""
    rows = pack_days(wide, day_cols).repartition(partitions or series_partitions(wide, day_cols), *SERIES).dropDuplicates()
    return rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))


def long_sales(wide: DataFrame, calendar: DataFrame, day_cols: Sequence[str],
               partitions: int | None = None) -> DataFrame:
    """Unpivot wide sales into one row per (item_id, store_id, date).

    Exact repeated wide rows count once.  A day column with no calendar row is
    dropped.  Distinct rows that share a series are merged: quantities are summed
    (NULL when all are NULL) and text attributes take the smallest value.

    Right after the scan the day columns are packed into one array, so the exact
    whole-row distinct groups on seven columns instead of ~1,500, and the unpivot is a
    ``posexplode`` of that array.  The packed rows are hash-partitioned by series
    once; deduplication, the unpivot, the per-day merge and every later per-series
    window reuse that partitioning, so the feature chain runs on a single shuffle.
    The calendar is broadcast: it holds one row per day, so its size is bounded by
    the date range, not by the data.

    ``partitions`` fixes the series partition count (default: ``series_partitions``).
    It is set explicitly because each packed row expands about 1,500-fold after the
    shuffle, so sizing by shuffled bytes would under-split.
    """
    nums = day_numbers(day_cols)
    distinct_rows = distinct_series_rows(wide, day_cols, partitions)
    pos = F.col("_pos")
    contiguous = nums == list(range(1, len(nums) + 1))
    day_num = (pos + 1) if contiguous else F.element_at(F.array(*[F.lit(n) for n in nums]), pos + 1)
    days = F.broadcast(clean_calendar(calendar).select("day_num", "date", "wm_yr_wk", "wday"))
    cols = ["item_id", "store_id", "date", "sales_qty", "dept_id", "cat_id", "state_id", "day_num", "wm_yr_wk",
            "wday"]

    def explode(rows: DataFrame) -> DataFrame:
        long = (rows.select("item_id", "store_id", "dept_id", "cat_id", "state_id",
                            F.posexplode("days").alias("_pos", "sales_qty"))
                .withColumn("day_num", day_num.cast("int")).drop("_pos"))
        return long.join(days, "day_num")

    # almost every series has one distinct wide row: those rows are final as exploded
    single = explode(distinct_rows.filter(F.col("_rows") == 1)).select(*cols)
    # the few series with several distinct rows are merged per day
    merged = (explode(distinct_rows.filter(F.col("_rows") > 1))
              .groupBy("item_id", "store_id", "date")
              .agg(F.sum("sales_qty").cast("int").alias("sales_qty"),
                   F.min("dept_id").alias("dept_id"), F.min("cat_id").alias("cat_id"),
                   F.min("state_id").alias("state_id"), F.first("day_num").alias("day_num"),
                   F.first("wm_yr_wk").alias("wm_yr_wk"), F.first("wday").alias("wday")).select(*cols))
    return single.unionByName(merged)


def packed_series(wide: DataFrame, calendar: DataFrame, day_cols: Sequence[str]) -> DataFrame:
    """One row per series with its daily quantities in date order as one ``days`` array, NULL read as 0.

    Holds the days and quantities of ``long_sales`` without unpivoting them, for work that
    needs a whole series at once.
    """
    numbers = ", ".join(map(str, day_numbers(day_cols)))
    position = F.expr(f"CAST(array_position(array({numbers}), day_num) AS INT)")
    dated = clean_calendar(calendar).select("date", position.alias("position")).filter("position > 0")
    order = dated.agg(F.sort_array(F.collect_list(F.struct("date", "position"))).alias("days")).select("days.position").scalar()
    rows = pack_days(wide, day_cols).repartition(*SERIES).dropDuplicates().groupBy(*SERIES).agg(F.collect_list("days").alias("_rows"))
    quantity = F.transform("_order", lambda i: F.aggregate("_rows", F.lit(0), lambda total, row: total + F.coalesce(F.get(row, i - 1), F.lit(0))))
    return rows.withColumn("_order", order).select(*SERIES, quantity.alias("days"))


def dated_series(wide: DataFrame, calendar: DataFrame, day_cols: Sequence[str], until: Column | None = None) -> DataFrame:
    """One row per series: ``days`` with its quantities in date order, NULL read as 0, and their ``dates``.

    Holds the days and quantities of ``long_sales``, up to ``until`` if it is given, still
    packed and partitioned by series.  Arrays are changed element by element only where they
    must be: for a series with several rows or missing quantities, or a calendar in another order.
    """
    numbers = ", ".join(map(str, day_numbers(day_cols)))
    position = F.expr(f"CAST(array_position(array({numbers}), day_num) AS INT)")
    dated = clean_calendar(calendar).select("date", position.alias("position")).filter("position > 0")
    if until is not None:
        dated = dated.filter(F.col("date") <= until)
    order = dated.agg(F.sort_array(F.collect_list(F.struct("date", "position"))).alias("days"))
    rows = distinct_series_rows(wide, day_cols)
    total = F.transform("_order", lambda i: F.aggregate("_all", F.lit(0), lambda q, row: q + F.coalesce(F.get(row, i - 1), F.lit(0))))
    picked = F.transform("_order", lambda i: F.coalesce(F.get("days", i - 1), F.lit(0)))
    in_order = F.col("_order") == F.sequence(F.lit(1), F.greatest(F.size("_order"), F.lit(1)))
    # false only for an array without that value and without NULL
    complete = F.coalesce(~F.array_contains("days", F.lit(-1)), F.lit(False))
    positions = order.select("days.position").scalar()
    single = (rows.filter(F.col("_rows") == 1).select(*SERIES, "days").withColumn("_order", positions)
              .select(*SERIES, F.when(in_order & complete, F.slice("days", 1, F.size("_order"))).otherwise(picked).alias("days")))
    merged = (rows.filter(F.col("_rows") > 1).groupBy(*SERIES).agg(F.collect_list("days").alias("_all")).withColumn("_order", positions)
              .select(*SERIES, total.alias("days")))
    return single.unionByName(merged).withColumn("dates", order.select("days.date").scalar())


def series_keys(wide: DataFrame) -> DataFrame:
    """Distinct (item_id, store_id) series of the wide sales table."""
    return wide.select(*SERIES).distinct()


def sales_days(wide_day_cols: Sequence[str], calendar: DataFrame) -> DataFrame:
    """The calendar days that have a day column, one row each."""
    return clean_calendar(calendar).filter(F.col("day_num").isin(day_numbers(wide_day_cols))).select("date")


def last_sales_date(wide_day_cols: Sequence[str], calendar: DataFrame):
    """Scalar column: the calendar date of the last day column that has a calendar row."""
    return sales_days(wide_day_cols, calendar).select(F.max("date")).scalar()


def silver_products(wide: DataFrame) -> DataFrame:
    """One row per product with its normalised department and category codes."""
    return wide.groupBy("item_id").agg(F.min(F.upper(F.trim("dept_id"))).alias("dept_id"),
                                       F.min(F.upper(F.trim("cat_id"))).alias("cat_id"))


def silver_stores(wide: DataFrame) -> DataFrame:
    """Distinct stores with their state (smallest when a store shows several)."""
    return wide.groupBy("store_id").agg(F.min("state_id").alias("state_id"))


def normalize_prices(prices: DataFrame, wide: DataFrame) -> DataFrame:
    """One valid shelf price per (item_id, store_id, wm_yr_wk).

    Rows of series absent from the wide sales are dropped, as are NULL, zero and
    negative prices; of several distinct prices the highest is kept.

    Prices compress so well that one file split holds tens of millions of them.  They are
    dealt out by series first, so that no task groups more than about PRICES_PER_TASK.
    """
    parts = max(int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-prices.count() // PRICES_PER_TASK))
    valid = prices.filter(F.col("sell_price") > 0).repartition(parts, *SERIES)
    series = series_keys(wide.select(*SERIES).repartition(parts, *SERIES))
    known = valid.join(series.hint("shuffle_hash"), list(SERIES))
    return (known.groupBy("item_id", "store_id", "wm_yr_wk")
            .agg(F.max("sell_price").alias("sell_price")))


REQUIRED = {
    "store_stock": ("inventory_qty", "snapshot_date"),
    "purchase_orders": ("ordered_qty", "order_date", "expected_delivery_date"),
    "supplier_disruptions": ("disruption_start_date", "severity_score", "delay_days"),
}


def conform_feed(feed: DataFrame, name: str, items: DataFrame, stores: DataFrame,
                 suppliers: DataFrame) -> DataFrame:
    """Distinct rows of a supply feed with ``accepted`` and a quarantine ``reason``.

    A row is quarantined when a required value is NULL or it names an unknown item,
    store or supplier (exact text).  Code lookups are left joins against distinct
    code lists, so no row is lost or repeated.  Accepted rows gain the parsed store
    number and DC region where the feed carries those codes.
    """
    df = feed.dropDuplicates()
    checks = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED[name]]
    if "item_id" in df.columns:
        df = df.join(items.select("item_id", F.lit(True).alias("_item_ok")), "item_id", "left")
        checks.append((F.col("_item_ok").isNull(), "unknown item"))
    if "store_id" in df.columns:
        df = df.join(stores.select("store_id", F.lit(True).alias("_store_ok")), "store_id", "left")
        checks.append((F.col("_store_ok").isNull(), "unknown store"))
    if "supplier_code" in df.columns:
        df = df.join(suppliers.select("supplier_code", F.lit(True).alias("_sup_ok")), "supplier_code", "left")
        checks.append((F.col("_sup_ok").isNull(), "unknown supplier"))
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(msg)) for c, msg in checks]))
    out = (df.withColumn("quarantine_reasons", reasons)
           .withColumn("accepted", F.size("quarantine_reasons") == 0)
           .drop("_item_ok", "_store_ok", "_sup_ok"))
    if "store_id" in out.columns:
        out = out.withColumn("store_number", F.when(F.col("accepted"), store_number("store_id")))
    if "dc_code" in out.columns:
        out = out.withColumn("dc_region", F.when(F.col("accepted"), dc_region("dc_code")))
    return out


def conform_summary(conformed: dict[str, DataFrame]) -> DataFrame:
    """Accepted and quarantined row counts per feed."""
    parts = [df.groupBy().agg(F.count_if("accepted").alias("accepted_rows"),
                              F.count_if(~F.col("accepted")).alias("quarantined_rows"))
             .select(F.lit(name).alias("feed"), "accepted_rows", "quarantined_rows")
             for name, df in conformed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
