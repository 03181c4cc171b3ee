"""Demand features over the long daily sales.

All per-series windows share one ``Window.partitionBy(series).orderBy(date)`` spec,
so they plan as a single sort over data that is already hash-partitioned by series.
Rolling sums and standard deviations are computed from running integer sums
(``sum`` and ``sum of squares`` up to today, minus the same sums n rows earlier):
each row costs O(1) instead of re-scanning an n-row frame, and the integer
arithmetic is exact until the final division.  A series carries one row per
calendar day by construction (the wide input has one column per day), so n rows
back is n days back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import safe_div

SERIES = ("item_id", "store_id")


def series_window():
    return Window.partitionBy(*SERIES).orderBy("date")


def _running(c: Column) -> Column:
    return c.over(series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _sample_stddev(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; NULL for n < 2."""
    num = (n * ss - s * s).cast("double")
    var = num / (n * (n - 1)).cast("double")
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


def with_running_sums(daily: DataFrame) -> DataFrame:
    """Adds ``qty`` (NULL read as 0), the day index and running sums used by the features."""
    q = F.coalesce(F.col("sales_qty"), F.lit(0)).cast("long")
    # squared before the window, so that one pass over the sorted rows gives all three sums
    return (daily.withColumn("qty", q).withColumn("_qq", F.col("qty") * F.col("qty"))
            .withColumns({"_n": _running(F.count(F.lit(1))), "_cs": _running(F.sum("qty")), "_css": _running(F.sum("_qq"))})
            .withColumn("_cts", _running(F.sum(F.col("qty") * F.col("_n")))).drop("_qq"))


def _rolling(n_days: int) -> dict[str, Column]:
    w = series_window()
    return _rolling_stats(n_days, F.col("_cs") - F.coalesce(F.lag("_cs", n_days).over(w), F.lit(0)),
                          F.col("_css") - F.coalesce(F.lag("_css", n_days).over(w), F.lit(0)))


def _rolling_stats(n_days: int, s: Column, ss: Column) -> dict[str, Column]:
    cnt = F.least(F.col("_n"), F.lit(n_days))
    return {
        f"rolling_{n_days}d_sales": s.cast("double"),
        f"rolling_{n_days}d_avg": s / cnt.cast("double"),
        f"rolling_{n_days}d_stddev": _sample_stddev(cnt, s, ss),
    }


def daily_features(daily: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per series and day: velocity, rolling 7/30-day stats, expanding stats and next-day target.

    Columns: ``item_id, store_id, date, day_num, wday, sales_qty`` (NULL read as 0),
    ``previous_day_sales_qty``, ``sales_velocity``, ``rolling_<n>d_sales|avg|stddev``,
    ``expanding_avg``, ``expanding_stddev``, ``expanding_cv`` and ``target`` (the next
    day's quantity, NULL on the last day).  No column except ``target`` looks at a
    later day.
    """
    w = series_window()
    base = with_running_sums(daily)
    prev = F.lag("qty", 1).over(w)
    cols: dict[str, Column] = {
        "previous_day_sales_qty": prev.cast("int"),
        "sales_velocity": (F.col("qty") - prev).cast("double"),
    }
    for n in windows:
        cols.update(_rolling(n))
    cols.update(_expanding())
    cols["target"] = F.lead("qty", 1).over(w).cast("int")
    out = base.withColumns(cols)
    return out.withColumn("sales_qty", F.col("qty").cast("int"))


def _expanding() -> dict[str, Column]:
    exp_avg = F.col("_cs") / F.col("_n").cast("double")
    exp_sd = _sample_stddev(F.col("_n"), F.col("_cs"), F.col("_css"))
    return {"expanding_avg": exp_avg, "expanding_stddev": exp_sd, "expanding_cv": F.when(exp_avg != 0, exp_sd / exp_avg)}


def _sum_back(n_days: int, days_back: int, term: str = "{q}") -> Column:
    """Sum of ``term`` over the last ``n_days`` quantities ``{q}``; ``_led`` has ``days_back`` zeros before the first day."""
    return F.expr(" + ".join(term.format(q=f"CAST(_led[_pos + {days_back - k}] AS BIGINT)") for k in range(n_days)))


def series_features(series: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """The features of ``daily_features`` from one row per series with its ``days`` and their ``dates``.

    What looks a fixed number of days back is read from the packed days while they are
    unpacked, so the daily rows are sorted only for the expanding statistics.
    """
    back = max(windows)
    qty, previous = F.col("sales_qty").cast("long"), F.get("days", F.col("_pos") - 1)
    cols = {"previous_day_sales_qty": previous, "sales_velocity": (F.col("sales_qty") - previous).cast("double")}
    sums = {f"_s{n}": _sum_back(n, back) for n in windows} | {f"_ss{n}": _sum_back(n, back, "{q} * {q}") for n in windows}
    cols |= {"date": F.get("dates", F.col("_pos")), "target": F.get("days", F.col("_pos") + 1), "_n": (F.col("_pos") + 1).cast("long")}
    rows = (series.withColumn("_led", F.concat(F.array_repeat(F.lit(0), back), "days"))
            .select("*", F.posexplode("days").alias("_pos", "sales_qty"))
            .select(*SERIES, "sales_qty", *[c.alias(name) for name, c in (cols | sums).items()]))
    for n in windows:
        rows = rows.withColumns(_rolling_stats(n, F.col(f"_s{n}"), F.col(f"_ss{n}"))).drop(f"_s{n}", f"_ss{n}")
    return (rows.withColumns({"_cs": _running(F.sum(qty)), "_css": _running(F.sum(qty * qty))}).withColumns(_expanding())
            .drop("_n", "_cs", "_css"))


FEATURE_STORE_COLUMNS = ["item_id", "store_id", "date", "sales_qty", "previous_day_sales_qty", "sales_velocity",
                         "rolling_7d_sales", "rolling_7d_avg", "rolling_7d_stddev", "rolling_30d_sales",
                         "rolling_30d_avg", "rolling_30d_stddev"]

TRAINING_FEATURES = ["rolling_7d_avg", "rolling_7d_stddev", "rolling_30d_avg", "rolling_30d_stddev",
                     "sales_velocity", "expanding_avg", "expanding_stddev", "expanding_cv"]


def training_set(features: DataFrame) -> DataFrame:
    """One row per series and day with the next day's sales as ``target``; last days are dropped."""
    return (features.filter(F.col("target").isNotNull())
            .select("item_id", "store_id", "date", "target", *TRAINING_FEATURES))


LAG_TREND_COLUMNS = ["lag_7", "lag_14", "lag_30", "lag_90", "min_7d", "max_7d", "min_30d", "max_30d", "trend_30d", "momentum_7d"]


def with_lag_trend(base: DataFrame) -> DataFrame:
    """Adds lags of 7/14/30/90 days, rolling min/max, 30-day least-squares slope and 7-day momentum.

    ``base`` carries the running sums.  The slope uses running sums of q, t*q and the
    closed forms of sum(t) and sum(t^2) over the last m = min(30, n) day indexes;
    momentum is the 7-day mean minus the same mean 7 days earlier (NULL before day 14).
    """
    w = series_window()
    cols: dict[str, Column] = {f"lag_{k}": F.lag("qty", k).over(w).cast("int") for k in (7, 14, 30, 90)}
    for n in (7, 30):
        frame = w.rowsBetween(1 - n, 0)
        cols[f"min_{n}d"] = F.min("qty").over(frame).cast("int")
        cols[f"max_{n}d"] = F.max("qty").over(frame).cast("int")
    n = F.col("_n")
    m = F.least(n, F.lit(30))
    sq = F.col("_cs") - F.coalesce(F.lag("_cs", 30).over(w), F.lit(0))
    stq = F.col("_cts") - F.coalesce(F.lag("_cts", 30).over(w), F.lit(0))
    # day indexes run from n-m+1 to n
    st = (m * (2 * n - m + 1)).cast("double") / 2.0
    stt = (n * (n + 1) * (2 * n + 1) - (n - m) * (n - m + 1) * (2 * (n - m) + 1)).cast("double") / 6.0
    denom = m.cast("double") * stt - st * st
    cols["trend_30d"] = F.when(m > 1, (m.cast("double") * stq.cast("double") - st * sq.cast("double")) / denom)
    cols["_s7"] = F.col("_cs") - F.coalesce(F.lag("_cs", 7).over(w), F.lit(0))
    return base.withColumns(cols).withColumn("momentum_7d", F.when(
        F.col("_n") >= 14, (F.col("_s7") - F.lag("_s7", 7).over(w)).cast("double") / 7.0))


def lag_trend_features(daily: DataFrame) -> DataFrame:
    """Lags, rolling minimum and maximum, 30-day trend and 7-day momentum per series and day."""
    return with_lag_trend(with_running_sums(daily)).select("item_id", "store_id", "date", *LAG_TREND_COLUMNS)


def demand_variability(daily: DataFrame) -> DataFrame:
    """Mean, sample stddev and coefficient of variation of each series' daily sales (NULL as 0)."""
    q = F.coalesce(F.col("sales_qty"), F.lit(0))
    agg = daily.groupBy(*SERIES).agg(F.avg(q).alias("avg_daily_sales"), F.stddev_samp(q).alias("demand_stddev"))
    return agg.withColumn("coefficient_of_variation",
                          F.when(F.col("avg_daily_sales") != 0,
                                 F.col("demand_stddev") / F.col("avg_daily_sales")))


def units_sold(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*SERIES).agg(F.sum(F.coalesce(F.col("sales_qty"), F.lit(0))).cast("long")
                                      .alias("units_sold"))


def inventory_turnover(daily: DataFrame, stock: DataFrame) -> DataFrame:
    """Units sold over mean stock held, for series present in both sales and stock."""
    mean_stock = (stock.dropDuplicates().groupBy(*SERIES)
                  .agg(F.avg("inventory_qty").alias("avg_inventory_qty")))
    return (units_sold(daily).join(mean_stock, list(SERIES))
            .withColumn("inventory_turnover_ratio", safe_div("units_sold", "avg_inventory_qty")))


def recent_demand(daily: DataFrame, last_date, days: int = 30) -> DataFrame:
    """Mean daily units over the last ``days`` calendar days ending at ``last_date`` (NULL as 0)."""
    recent = daily.filter((F.col("date") > F.date_sub(last_date, days)) & (F.col("date") <= last_date))
    return recent.groupBy(*SERIES).agg(
        (F.sum(F.coalesce(F.col("sales_qty"), F.lit(0))).cast("double") / float(days)).alias("avg_daily_sales"))


def price_change(prices: DataFrame) -> DataFrame:
    """Week-over-week price change per series; gaps are skipped, not filled."""
    w = Window.partitionBy(*SERIES).orderBy("wm_yr_wk")
    return (prices.select(*SERIES, "wm_yr_wk", F.col("sell_price").alias("current_price"))
            .withColumn("previous_price", F.lag("current_price", 1).over(w))
            .withColumn("price_change_pct", safe_div(F.col("current_price") - F.col("previous_price"),
                                                     F.col("previous_price"))))


def hierarchy_grains(daily: DataFrame) -> DataFrame:
    """Item-day totals, store-day totals and the (item, store) series present, from one read of the daily rows.

    One ``GROUPING SETS`` aggregation with map-side partial sums; ``_gs``/``_gd`` tell
    the three grains apart.  The result is at item-day grain, far smaller than the
    daily rows, and is what the hierarchy roll-up reads.
    """
    q = F.coalesce(F.col("sales_qty"), F.lit(0)).cast("long")
    rows = daily.select("item_id", "store_id", "date", q.alias("q"))
    return (rows.groupingSets([["item_id", "date"], ["store_id", "date"], ["item_id", "store_id"]],
                              "item_id", "store_id", "date")
            .agg(F.sum("q").alias("units"), F.grouping("store_id").alias("_gs"), F.grouping("date").alias("_gd")))


def hierarchy_stats(grains: DataFrame, products: DataFrame) -> DataFrame:
    """Totals, mean daily units, volatility and product counts at item, category, store and total level.

    Reads ``hierarchy_grains``: category and grand totals are rolled up from the
    item-day totals, product counts from the series present.
    """
    cats = products.select("item_id", "cat_id")
    item_day = grains.filter((F.col("_gs") == 1) & (F.col("_gd") == 0)).select("item_id", "date", "units")
    store_day = grains.filter((F.col("_gs") == 0) & (F.col("_gd") == 0)).select("store_id", "date", "units")
    series = grains.filter(F.col("_gd") == 1).select("item_id", "store_id").join(cats, "item_id", "left")
    cat_day = item_day.join(cats, "item_id", "left").groupBy("cat_id", "date").agg(F.sum("units").alias("units"))
    total_day = item_day.groupBy("date").agg(F.sum("units").alias("units"))

    def level(df: DataFrame, name: str, col: str | None) -> DataFrame:
        value = F.col(col) if col else F.lit(None).cast("string")
        return df.select(F.lit(name).alias("level"), value.alias("level_value"),
                         *[c for c in df.columns if c != col])

    per_day = (level(item_day, "item", "item_id").unionByName(level(cat_day, "category", "cat_id"))
               .unionByName(level(store_day, "store", "store_id")).unionByName(level(total_day, "total", None)))
    stats = per_day.groupBy("level", "level_value").agg(
        F.sum("units").cast("long").alias("total_units"), F.avg("units").alias("mean_daily_units"),
        F.stddev_samp("units").alias("volatility"))
    counts = (level(series.select("item_id", F.col("item_id").alias("_i")), "item", "item_id")
              .unionByName(level(series.select("cat_id", F.col("item_id").alias("_i")), "category", "cat_id"))
              .unionByName(level(series.select("store_id", F.col("item_id").alias("_i")), "store", "store_id"))
              .unionByName(level(series.select(F.col("item_id").alias("_i")), "total", None))
              .groupBy("level", "level_value").agg(F.count_distinct("_i").alias("product_count")))
    s, c = stats.alias("s"), counts.alias("c")
    on = (F.col("s.level") == F.col("c.level")) & F.col("s.level_value").eqNullSafe(F.col("c.level_value"))
    return s.join(c, on).select("s.level", "s.level_value", "s.total_units", "s.mean_daily_units", "s.volatility",
                                "c.product_count")


def price_elasticity(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Least-squares slope of ln(weekly units) on ln(shelf price) per series, over weeks with a price and sales.

    The slope is NULL with fewer than two distinct prices.  Weeks are summed and regressed
    inside each series' own partition; the prices arrive as one map per series.
    """
    weekly = (daily.groupBy(*SERIES, "wm_yr_wk").agg(F.sum(F.coalesce(F.col("sales_qty"), F.lit(0))).alias("units"))
              .join(weekly_prices(prices, F.col("sell_price")), list(SERIES))
              .withColumn("price", F.element_at("by_week", F.col("wm_yr_wk")))
              .filter(F.col("price").isNotNull() & (F.col("units") > 0)))
    out = weekly.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("weeks_used"), F.size(F.collect_set("price")).cast("long").alias("distinct_prices"),
        F.regr_slope(F.log("units"), F.log("price")).alias("_slope"))
    return out.withColumn("elasticity", F.when(F.col("distinct_prices") >= 2, F.col("_slope"))).drop("_slope")


def weekly_prices(prices: DataFrame, value: Column) -> DataFrame:
    """One ``by_week`` map per series from retail week to ``value``; its size is bounded by the calendar.

    A map counts as one value in Spark's size estimates, so joins are told to hash the maps
    in each task instead of broadcasting those of all series.
    """
    return (prices.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct(F.col("wm_yr_wk"), value))).alias("by_week"))
            .hint("shuffle_hash"))


MASTER_COLUMNS = ["item_id", "store_id", "date", "sales_qty", "rolling_7d_avg", "rolling_7d_stddev", "rolling_30d_avg",
                  "rolling_30d_stddev", "lag_7", "lag_14", "lag_30", "lag_90", "trend_30d", "momentum_7d", "day_of_week",
                  "month", "quarter", "is_weekend", "is_holiday", "snap_ca", "snap_tx", "snap_wi", "current_price",
                  "price_change_pct", "category_avg_sales", "category_volatility", "store_avg_sales", "inventory_qty"]


def stock_known_day() -> Column:
    """The day a stock row could first be used: the later of its snapshot day and its (UTC) load day."""
    return F.greatest("snapshot_date", F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())))


def stock_by_known_day(stock: DataFrame, sales_days: DataFrame) -> DataFrame:
    """Per series a map from sales day to the newest stock row that became known on it.

    A day without sales rows counts as the next one that has some.  Newest means latest
    snapshot, then latest load, then largest quantity.
    """
    before = F.coalesce(F.lag("date").over(Window.orderBy("date")), F.lit("0001-01-01").cast("date"))
    days = sales_days.select("date", before.alias("before"))  # one row per calendar day
    rows = stock.withColumn("known", stock_known_day())
    on = (F.col("known") > F.col("before")) & (F.col("known") <= F.col("date"))
    newest = (rows.select("known").distinct().join(F.broadcast(days), on)  # distinct days only, so the range join stays small
              .select(F.col("known").alias("known_day"), "date"))
    return (rows.join(F.broadcast(newest), F.col("known") == F.col("known_day"))
            .groupBy(*SERIES, "date").agg(F.max(F.struct("snapshot_date", "loaded_at", "inventory_qty")).alias("row"))
            .groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("date", "row"))).alias("by_day")))


def running_level(daily: DataFrame, key: str) -> DataFrame:
    """Mean and sample deviation of the daily total sales per ``key``, over all days up to each day."""
    total = daily.groupBy(key, "date").agg(F.sum(F.coalesce(F.col("sales_qty"), F.lit(0))).alias("units"))
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return total.select(F.col(key), "date", F.avg("units").over(w).alias(f"{key}_avg"), F.stddev_samp("units").over(w).alias(f"{key}_stddev"))


def master_features(daily: DataFrame, sales_days: DataFrame, calendar: DataFrame, changes: DataFrame, stock: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Every feature group in one row per series and day; nothing on a row comes from a later day.

    Prices and stock counts are collapsed to one small map per series and looked up day by
    day before the windows run, so the daily rows are shuffled by series once and sorted
    once.  Category levels, one row per category and day, are broadcast; store levels are
    joined on their own day rows, which spread a large store over all days.
    """
    by_week = weekly_prices(changes, F.struct("current_price", "price_change_pct"))
    by_day = stock_by_known_day(stock, sales_days).hint("shuffle_hash")
    rows = daily.select(*SERIES, "date", "sales_qty", "wm_yr_wk")
    rows = (rows.join(by_week, list(SERIES), "left").withColumn("_price", F.element_at("by_week", F.col("wm_yr_wk"))).drop("by_week")
            .join(by_day, list(SERIES), "left").withColumn("_stock", F.element_at("by_day", F.col("date"))).drop("by_day"))
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = with_lag_trend(daily_features(rows)).withColumn("inventory_qty", F.max("_stock").over(w)["inventory_qty"])
    cats = products.select("item_id", "cat_id")
    category = running_level(daily.select("item_id", "date", "sales_qty").join(cats, "item_id"), "cat_id")
    store = running_level(daily, "store_id")
    return (out.join(cats, "item_id", "left").join(F.broadcast(category), ["cat_id", "date"], "left")
            .join(store.hint("shuffle_hash"), ["store_id", "date"], "left").join(F.broadcast(calendar.drop("wm_yr_wk")), "date", "left")
            .withColumns({"current_price": F.col("_price.current_price"), "price_change_pct": F.col("_price.price_change_pct"),
                          "category_avg_sales": F.col("cat_id_avg"), "category_volatility": F.col("cat_id_stddev"),
                          "store_avg_sales": F.col("store_id_avg")})
            .select(*MASTER_COLUMNS))
