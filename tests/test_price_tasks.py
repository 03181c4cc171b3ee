"""Prices are grouped in tasks of bounded size, whatever the size of the files they come from."""

from shelfcast.operators import normalize as norm


def test_prices_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(norm, "PRICES_PER_TASK", 40)
    prices = spark.range(0, 1000, 1, 1).selectExpr("concat('i', id % 100) AS item_id", "concat('s', id % 1) AS store_id", "int(id / 200) AS wm_yr_wk", "double(id % 7) AS sell_price")
    wide = spark.range(99).selectExpr("concat('i', id) AS item_id", "concat('s', id % 1) AS store_id")
    found = norm.normalize_prices(prices, wide)
    assert found.rdd.getNumPartitions() == 25
    highest = {}
    for i in range(1000):
        if i % 7 and i % 100 < 99:
            key = (f"i{i % 100}", "s0", i // 200)
            highest[key] = max(highest.get(key, 0.0), float(i % 7))
    assert sorted(map(tuple, found.collect())) == sorted((*k, v) for k, v in highest.items())


def test_prices_meet_their_series_where_they_were_dealt(spark):
    """One shuffle of the prices serves the join with the known series and the grouping."""
    prices = spark.range(9).selectExpr("concat('i', id) AS item_id", "concat('s', id % 1) AS store_id", "1 AS wm_yr_wk", "1.5D AS sell_price")
    wide = spark.range(5).selectExpr("concat('i', id) AS item_id", "concat('s', id % 1) AS store_id")
    plan = norm.normalize_prices(prices, wide)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 2
