"""Window features, seasonal fit and hierarchy totals against plain pandas/numpy recomputation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.plans.pipeline import RetailPipeline
from shelfcast.sources.tables import RetailTables


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return RetailPipeline(RetailTables(spark, small_dir))


@pytest.fixture(scope="module")
def daily_pdf(small):
    pdf = small.daily.select("item_id", "store_id", "date", "day_num", "sales_qty").toPandas()
    pdf["q"] = pdf["sales_qty"].fillna(0).astype(float)
    return pdf.sort_values(["item_id", "store_id", "date"]).reset_index(drop=True)


def _eq(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol * max(1, abs(b))


def test_lag_trend_features(small, daily_pdf):
    got = feat.lag_trend_features(small.daily).toPandas().sort_values(["item_id", "store_id", "date"])
    got = got.reset_index(drop=True)
    for (item, store), g in daily_pdf.groupby(["item_id", "store_id"]):
        q = g["q"].to_numpy()
        rows = got[(got.item_id == item) & (got.store_id == store)].reset_index(drop=True)
        for i in (0, 1, 6, 13, 29, 30, 200, len(q) - 1):
            r = rows.iloc[i]
            assert _eq(r.lag_7, q[i - 7] if i >= 7 else None)
            assert _eq(r.lag_90, q[i - 90] if i >= 90 else None)
            assert r.min_7d == q[max(0, i - 6):i + 1].min() and r.max_30d == q[max(0, i - 29):i + 1].max()
            win = q[max(0, i - 29):i + 1]
            slope = None if len(win) < 2 else np.polyfit(np.arange(len(win)), win, 1)[0]
            assert _eq(r.trend_30d, slope, 1e-6)
            mom = None if i < 13 else q[i - 6:i + 1].mean() - q[i - 13:i - 6].mean()
            assert _eq(r.momentum_7d, mom)
        break


def test_features_do_not_look_ahead(spark, small):
    base = small.daily
    cut = base.select(F.max("date")).collect()[0][0]
    changed = base.withColumn("sales_qty", F.when(F.col("date") == cut, F.lit(999)).otherwise(F.col("sales_qty")))
    cols = ["item_id", "store_id", "date", "rolling_7d_avg", "rolling_30d_stddev", "expanding_avg", "sales_velocity"]
    a = feat.daily_features(base).filter(F.col("date") < cut).select(*cols)
    b = feat.daily_features(changed).filter(F.col("date") < cut).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_seasonal_fit_against_least_squares(small, daily_pdf):
    fit = fc.seasonal_fit(small.daily).toPandas().set_index(["item_id", "store_id"])
    for n, ((item, store), g) in enumerate(daily_pdf.groupby(["item_id", "store_id"])):
        if n >= 5:
            break
        t, y = g["day_num"].to_numpy(float), g["q"].to_numpy()
        b, a = np.polyfit(t, y, 1)
        r = y - a - b * t
        dow = pd.to_datetime(g["date"]).dt.dayofweek.to_numpy()
        w = {k: r[dow == k].mean() for k in set(dow)}
        resid = r - np.array([w[k] for k in dow])
        sigma = resid.std(ddof=1)
        row = fit.loc[(item, store)]
        assert abs(row["b"] - b) < 1e-7 and abs(row["a"] - a) < 1e-5 and abs(row["sigma"] - sigma) < 1e-6


def test_hierarchy_totals(small, daily_pdf):
    got = {(r.level, r.level_value): r for r in feat.hierarchy_stats(feat.hierarchy_grains(small.daily), small.products).collect()}
    total = got[("total", None)]
    assert total.total_units == int(daily_pdf["q"].sum())
    per_day = daily_pdf.groupby("date")["q"].sum()
    assert abs(total.mean_daily_units - per_day.mean()) < 1e-9
    assert abs(total.volatility - per_day.std(ddof=1)) < 1e-7
    assert total.product_count == daily_pdf["item_id"].nunique()
    store = daily_pdf["store_id"].iloc[0]
    s = daily_pdf[daily_pdf.store_id == store]
    assert got[("store", store)].total_units == int(s["q"].sum())
    assert got[("store", store)].product_count == s["item_id"].nunique()


def test_unpivot_preserves_totals(small, spark, small_dir):
    wide = RetailTables(spark, small_dir).sales_wide.dropDuplicates()
    days = [c for c in wide.columns if c.startswith("d_")]
    arr = ", ".join(days)
    row_sum = F.expr(f"aggregate(array({arr}), 0L, (acc, x) -> acc + coalesce(x, 0))")
    total_wide = wide.select(row_sum.alias("s")).agg(F.sum("s")).collect()[0][0]
    total_long = small.daily.agg(F.sum("sales_qty")).collect()[0][0]
    assert total_wide == total_long
