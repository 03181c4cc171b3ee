"""Physical-plan shape: one series shuffle for the feature chain, no Python outside reply parsing."""

from shelfcast.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_chain_has_one_series_shuffle(spark, small_dir):
    """The only series shuffle is the explicit repartition of the packed wide rows.

    Both unpivot branches (single-row and merged series) read that same repartition;
    the per-series windows then need only a sort, no further exchange.
    """
    plan = _plan(queries.feature_store_build(spark, small_dir))
    series_exchanges = {ln.split("[plan_id")[0].strip().lstrip(":+- ").replace("#", "")
                        for ln in plan.splitlines() if "Exchange hashpartitioning(item_id" in ln}
    assert series_exchanges and all("REPARTITION_BY_NUM" in ln for ln in series_exchanges), plan
    assert "Window" in plan and "Generate" in plan


def test_replenishment_runs_no_python(spark, small_dir):
    plan = _plan(queries.replenishment_run(spark, small_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_latest_rows_are_prelimited_before_the_shuffle(spark, small_dir):
    plan = _plan(queries.inventory_health(spark, small_dir))
    lines = plan.splitlines()
    limits = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(item_id" in ln]
    assert len(limits) >= 2 and exchanges and limits[0] < exchanges[0] < limits[-1]
