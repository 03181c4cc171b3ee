"""The replayed reorder rules equal a plain day-by-day loop over each series."""

import math
from datetime import date, timedelta

import pytest

from shelfcast.operators import normalize
from shelfcast.operators.reorder_simulation import policy_totals, reorder_simulation
from shelfcast.plans import queries

FIRST = date(2025, 1, 1)


def replay_one(sales, lead, policy, cover=25, factor=1.65):
    """One series under one rule, a day at a time."""
    def point(day):
        last = sales[day - 29:day + 1]
        mean = sum(last) / 30
        spread = math.sqrt(sum((x - mean) ** 2 for x in last) / 29)
        return round(mean * (lead + cover) if policy == "FIXED_COVER" else mean * lead + factor * spread * math.sqrt(lead), 6)

    stock, due, lost_units, empty, orders, closing = max(math.ceil(point(29)), 0), {}, 0, 0, 0, []
    for day in range(30, len(sales)):
        stock += due.pop(day, 0)
        wanted = max(sales[day], 0)
        lost = max(wanted - stock, 0)
        stock -= wanted - lost
        lost_units, empty = lost_units + lost, empty + (lost > 0)
        if stock + sum(due.values()) < point(day):
            units = math.floor(3 * point(day))
            orders += units >= 1
            due[day + lead] = due.get(day + lead, 0) + units
        closing.append(stock)
    return sum(max(x, 0) for x in sales[30:]), lost_units, empty, orders, sum(closing) / len(closing)


def series_of(spark, sales):
    days = [(i, s, q) for i, (s, q) in enumerate(sales.items())]
    return spark.createDataFrame([(f"I{i}", s, q) for i, s, q in days], "item_id string, store_id string, days array<int>")


def test_rules_equal_a_plain_loop(spark):
    sales = {"steady": [4] * 90, "bursts": [0, 0, 9, 0, 1] * 18, "rising": [i // 9 for i in range(90)], "none": [0] * 90,
             "returns": [3, -2, 5] * 30, "jump": [1] * 60 + [40] * 30}
    leads = {"steady": 3, "bursts": 14, "rising": 1, "none": 5, "returns": 7, "jump": 200}
    lead_times = spark.createDataFrame([(f"I{i}", leads[s]) for i, s in enumerate(sales)], "item_id string, lead_time_days int")
    rows = reorder_simulation(series_of(spark, sales), lead_times).collect()
    assert len(rows) == 12
    for r in rows:
        assert tuple(r)[3:] == pytest.approx(replay_one(sales[r.store_id], leads[r.store_id], r.policy)), (r.store_id, r.policy)
    totals = {r.policy: r for r in policy_totals(spark.createDataFrame(rows)).collect()}
    assert totals["FIXED_COVER"].series == 6 and 0 < totals["SAFETY_STOCK"].demand_met < 1


def test_short_series_give_no_row(spark):
    lead_times = spark.createDataFrame([("I0", 3)], "item_id string, lead_time_days int")
    assert reorder_simulation(series_of(spark, {"short": [5] * 30}), lead_times).count() == 0
    assert reorder_simulation(series_of(spark, {"next": [5] * 31}), lead_times).count() == 2


def test_series_are_packed_in_date_order(spark):
    """Days follow the calendar, copies count once, different rows of a series add up; days without a calendar row go."""
    wide = spark.createDataFrame([("a", "I", "S", 1, None, 3, 9), ("a", "I", "S", 1, None, 3, 9), ("b", "I", "S", 10, 20, None, 9), ("c", "J", "S", None, 5, 6, 9)],
                                 "id string, item_id string, store_id string, d_1 int, d_2 int, d_3 int, d_7 int")
    calendar = spark.createDataFrame([(f"d_{d}", FIRST + timedelta(i)) for i, d in enumerate((1, 3, 2, 4))], "d string, date date")
    found = {r.item_id: r.days for r in normalize.packed_series(wide, calendar, ["d_1", "d_2", "d_3", "d_7"]).collect()}
    assert found == {"I": [11, 3, 20], "J": [0, 6, 5]}


def test_simulation_covers_the_demand_of_the_daily_sales(spark, small_dir):
    rows = queries.reorder_policy_simulation(spark, small_dir).toPandas()
    daily = queries.silver_sales_normalize(spark, small_dir).toPandas().fillna({"sales_qty": 0}).sort_values("date")
    later = daily.groupby(["item_id", "store_id"]).sales_qty.apply(lambda q: int(q.iloc[30:].clip(lower=0).sum()))
    assert len(rows) and not rows.duplicated(["item_id", "store_id", "policy"]).any()
    for r in rows.itertuples():
        assert r.demand_units == later[r.item_id, r.store_id] and 0 <= r.lost_units <= r.demand_units


def test_series_are_never_broadcast(spark):
    """One array column holds all days of a series, far more than a planner expects of it."""
    lead_times = spark.createDataFrame([("I0", 3)], "item_id string, lead_time_days int")
    plan = reorder_simulation(series_of(spark, {"next": [5] * 31}), lead_times)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan
