"""Policy disagreements, the jobs that write plans and looks back, and cases worked out by hand on rows made up for the test."""

from datetime import date, datetime

from shelfcast.operators import hindsight, stock_moves
from shelfcast.plans import jobs, queries

ORDER = ("po_number string, supplier_code string, item_id string, ordered_qty int, order_date date, expected_delivery_date date, "
         "actual_delivery_date date, po_status string, delay_days int")


def test_disagreements_complete_the_comparison(spark, odd_dir):
    """Cases are the comparison's rows without agreement, and a failed model has neither action nor reason."""
    stages = queries.pipeline(spark, odd_dir)
    every = queries.policy_comparison_run(spark, stages).collect()
    cases = queries.disagreement_cases(spark, stages).collect()
    key = lambda r: (r.item_id, r.store_id, r.supplier_code, r.action_a, r.action_b, r.b_failed)
    order = lambda rows: sorted(map(key, rows), key=repr)
    assert cases and order(cases) == order(r for r in every if not r.agree)
    assert all(r.reasoning_a and (r.action_b is None) == r.b_failed and (not r.b_failed or r.reasoning_b is None) for r in cases)


def test_each_unit_moves_once(spark):
    """A gives 10 and B 4; D, more urgent, needs 6 and C 12, so 4 stay uncovered. Another centre has no receiver."""
    rows = [("DC_1", "I", "A", 47, 30.0, 7.0, 60.0, "LOW"), ("DC_1", "I", "B", 41, 30.0, 7.0, 60.0, "LOW"), ("DC_1", "I", "C", 25, 30.0, 7.0, 9.0, "HIGH"),
            ("DC_1", "I", "D", 31, 30.0, 7.0, 2.0, "CRITICAL"), ("DC_1", "I", "E", 30, 30.0, 7.0, 20.0, "MEDIUM"), ("DC_2", "I", "F", 99, 30.0, 7.0, 90.0, "LOW")]
    served = spark.createDataFrame(rows, "dc_code string, item_id string, store_id string, inventory_qty int, forecast_30d double, safety_stock double, "
                                         "projected_days_to_stockout double, risk_level string")
    moved = {(r.from_store_id, r.to_store_id): r.transfer_qty for r in stock_moves.transfer_plan(served).collect()}
    assert moved == {("A", "D"): 6, ("A", "C"): 4, ("B", "C"): 4}


def test_disruptions_count_distinct_items_and_compare_with_undisturbed_orders(spark):
    day = lambda d: date(2025, 3, d)
    orders = [("1", "S", "X", 5, day(1), day(9), day(12), "RECEIVED", 3), ("2", "S", "X", 5, day(2), day(6), None, "CREATED", None),
              ("3", "S", "Y", 7, day(8), day(10), day(9), "PARTIAL", -1), ("4", "S", "Y", 9, day(20), day(25), day(27), "RECEIVED", 2),
              ("5", "S", "Z", 1, day(5), day(9), None, "CANCELLED", None), ("6", "T", "X", 1, day(5), day(9), None, "CREATED", None)]
    disruptions = [(1, "S", day(7), day(8)), (2, "S", day(5), day(5)), (3, "S", day(26), None), (4, "S", day(7), day(8)), (5, "U", day(1), None)]
    found = hindsight.disruption_impact(spark.createDataFrame(disruptions, "disruption_id bigint, supplier_code string, disruption_start_date date, disruption_end_date date"),
                                        spark.createDataFrame(orders, ORDER))
    rows = {r.disruption_id: tuple(r)[2:] for r in found.collect()}
    assert rows[1] == rows[4] == (2, 2, 12, 0, 1.0, 2.0, -1.0)
    assert rows[2] == (2, 1, 10, 1, 3.0, 2.0, 1.0)
    assert rows[3] == (0, 0, 0, 0, None, 2.0, None) and rows[5] == (0, 0, 0, 0, None, None, None)


def test_actions_are_judged_by_the_days_after_them(spark):
    item, moment = "HOME_1_00000007", datetime(2025, 3, 1, 23, 30)
    stock = spark.createDataFrame([(item, "A", date(2025, 3, 1), 0, moment), (item, "A", date(2025, 3, 2), 0, moment), (item, "B", date(2025, 3, 15), 4, moment),
                                   (item, "B", date(2025, 3, 15), 4, moment), (item, "B", date(2025, 3, 16), 0, moment)],
                                  "item_id string, store_id string, snapshot_date date, inventory_qty int, loaded_at timestamp")
    due = [(str(n), "SUP-000003", item, 1, date(2025, 2, 1), date(2025, 3, d), date(2025, 3, d + late), "RECEIVED", late) for n, (d, late) in enumerate([(2, 1), (9, 0), (15, 2), (20, 5)])]
    actions = spark.createDataFrame([(1, "REORDER", "OPEN", "inventory", 7, moment), (2, "SUPPLIER_ALERT", "OPEN", "supplier", 3, moment),
                                     (3, "SUPPLIER_ALERT", "OPEN", "inventory", 7, moment), (4, "REORDER", "OPEN", "supplier", 3, moment)],
                                    "action_id bigint, action_type string, action_status string, entity_type string, entity_id bigint, recommendation_timestamp timestamp")
    rows = {r.action_id: tuple(r)[3:] for r in hindsight.action_outcomes(actions, stock, spark.createDataFrame(due, ORDER)).collect()}
    assert rows == {1: (2, 1, 0.5), 2: (3, 2, 2 / 3), 3: (3, 2, 2 / 3), 4: (0, 0, None)}


def test_plans_and_looks_back_are_written(spark, odd_dir, tmp_path):
    stages = queries.pipeline(spark, odd_dir)
    names = [n for job in (jobs.write_stock_plans, jobs.write_reorder_simulation, jobs.write_hindsight) for n in job(stages, str(tmp_path))]
    assert len(names) == 7
    totals = spark.read.parquet(f"{tmp_path}/reorder_policy_totals").collect()
    assert {r.policy for r in totals} == {"FIXED_COVER", "SAFETY_STOCK"} and all(0 <= r.demand_met <= 1 for r in totals)
    assert spark.read.parquet(f"{tmp_path}/recommendation_accuracy").count() == stages.actions.count()


def test_lost_sales_never_broadcast_the_prices(spark, small_dir):
    """The price files are small on disk, but one row a series and week fills the driver's memory."""
    plan = queries.lost_sales_estimate(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "wm_yr_wk" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
