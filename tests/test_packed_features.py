"""Features read from packed series equal those of windows over the daily rows, without sorting the daily rows."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as feat
from shelfcast.operators import normalize as norm
from shelfcast.plans import queries


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up sales: a plain series, one with gaps, one in two rows, one repeated row; d_3 has no calendar day and d_2 comes last."""
    numbers = range(1, 121)
    columns = [f"CAST(CASE WHEN gaps AND {n} % 5 = 0 THEN NULL ELSE pmod(hash(item_id, part, {n}), 9) END AS INT) AS d_{n}" for n in numbers]
    rows = [("a", "s", 1, False), ("b", "s", 1, True), ("c", "s", 1, True), ("c", "s", 2, True), ("d", "s", 1, False), ("d", "s", 1, False)]
    wide = spark.createDataFrame(rows, "item_id string, store_id string, part int, gaps boolean").selectExpr(
        "item_id", "store_id", "concat('dept', part) AS dept_id", "'c' AS cat_id", "'CA' AS state_id", *columns)
    start = date(2020, 1, 1).toordinal()
    days = [(date.fromordinal(start + (999 if n == 2 else n)), f"d_{n}", 1, 1) for n in numbers]
    plain = spark.createDataFrame([(date.fromordinal(start + n), f"d_{n}", 1, 1) for n in numbers], "date date, d string, wm_yr_wk int, wday int")
    mixed = spark.createDataFrame([d for d in days if d[1] != "d_3"], "date date, d string, wm_yr_wk int, wday int")
    return wide, {"plain": plain, "mixed": mixed}, [f"d_{n}" for n in numbers]


@pytest.mark.parametrize("order", ["plain", "mixed"])
@pytest.mark.parametrize("until", [None, "2020-03-01"])
def test_packed_series_give_the_features_of_the_daily_rows(tables, order, until):
    wide, calendars, day_columns = tables
    last = F.lit(until).cast("date") if until else None
    daily = norm.long_sales(wide, calendars[order], day_columns)
    daily = daily.filter(F.col("date") <= last) if until else daily
    series = norm.dated_series(wide, calendars[order], day_columns, last)
    columns = [*feat.FEATURE_STORE_COLUMNS, "expanding_avg", "expanding_stddev", "expanding_cv", "target"]
    found, wanted = feat.series_features(series).select(columns), feat.daily_features(daily).select(columns)
    assert found.dtypes == wanted.dtypes
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))


def test_daily_rows_are_not_sorted_for_fixed_windows(spark, small_dir):
    for query in (queries.forecast_run, queries.prediction_errors, queries.forecast_feature_report):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Sort \[item_id[^\n]*\bdate#", plan) and "SortMergeJoin [item_id" not in plan, query.__name__
