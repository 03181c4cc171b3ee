"""Daily rows and per-series maps stay in tasks of bounded size, however small their files are."""

from shelfcast.operators import normalize as norm
from shelfcast.plans import queries


def _joins(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [item_id" in line and "store_id" in line]


def test_daily_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    wide = spark.range(40).selectExpr("concat('i', id) AS item_id", "'s' AS store_id", "1 AS d_1", "2 AS d_2")
    assert norm.series_partitions(wide, ["d_1", "d_2"]) == 8
    monkeypatch.setattr(norm, "DAYS_PER_TASK", 5)
    assert norm.series_partitions(wide, ["d_1", "d_2"]) == 16


def test_maps_of_a_series_are_never_broadcast(spark, small_dir):
    for query in (queries.master_features, queries.star_schema_build, queries.price_elasticity):
        maps = [line for line in _joins(query(spark, small_dir)) if "LeftSemi" not in line]
        assert maps and all("ShuffledHashJoin" in line for line in maps), query.__name__


def test_more_tasks_for_daily_rows_keep_them_in_place(spark, small_dir, monkeypatch):
    """The prices move to the partitions of the daily rows, not the other way round."""
    monkeypatch.setattr(norm, "DAYS_PER_TASK", 5_000)
    plan = queries.star_schema_build(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    daily = plan[plan.index("ShuffledHashJoin"):plan.index("Union")]
    assert "Exchange" not in daily
