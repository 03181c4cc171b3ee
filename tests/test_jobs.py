"""Table-writing jobs: every layer writes, predictions get unique ids, decision logs survive a rerun."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.operators import audit, decisions as dec, evaluation
from shelfcast.plans import jobs, queries
from shelfcast.plans.pipeline import RetailPipeline
from shelfcast.sources.tables import RetailTables, read_csv_table, table_counts


def test_layers_write(spark, small_dir):
    p = RetailPipeline(RetailTables(spark, small_dir))
    root = tempfile.mkdtemp(prefix="jobs-")
    names = (jobs.write_silver(p, root) + jobs.write_conformed_feeds(p, root) + jobs.write_star_schema(p, root)
             + jobs.write_features(p, root) + jobs.write_risk(p, root) + jobs.write_recommendations(p, root)
             + jobs.write_reports(p, root) + jobs.write_quality(p, root))
    counts = {r.table_name: r.row_count for r in
              table_counts({n: spark.read.parquet(f"{root}/{n}") for n in names}).collect()}
    assert counts["silver_sales"] == p.daily.count()
    assert counts["fact_sales"] == counts["silver_sales"]
    assert counts["report_daily_status"] == 1
    reg = spark.read.parquet(f"{root}/recommendation_registry")
    assert reg.filter(F.col("generated_at").isNull() | F.col("recommendation_text").isNull()).count() == 0


def test_odd_tables_give_versions_states_and_comparisons(spark, odd_dir):
    p = RetailPipeline(RetailTables(spark, odd_dir))
    root = tempfile.mkdtemp(prefix="odd-jobs-")
    first, second = jobs.write_supplier_versions(p, root), jobs.write_supplier_versions(p, root)
    versions = spark.read.parquet(second)
    assert first != second and spark.read.parquet(first).count() == versions.count() > 0
    assert versions.filter("is_current").groupBy("supplier_code").count().filter("count > 1").count() == 0

    jobs.write_silver(p, root)
    products = spark.read.parquet(f"{root}/silver_products").filter("is_current")
    assert products.count() == products.select("product_key").distinct().count() == p.items.count()

    jobs.write_run_state(p, root)
    states = spark.read.parquet(f"{root}/agent_run_state")
    assert states.count() == p.t.agent_runs.select("run_id").distinct().count()

    jobs.write_policy_comparison(p, root)
    rows = spark.read.parquet(f"{root}/policy_comparison").collect()
    summary = spark.read.parquet(f"{root}/agreement_summary").first()
    agreed = [r for r in rows if r.action_a is not None and r.action_a == r.action_b]
    assert (summary.total_runs, summary.agreements, summary.model_errors) == (len(rows), len(agreed), sum(r.b_failed for r in rows))
    found = {(r.action_a, r.action_b): r.pair_count for r in evaluation.disagreements(spark.read.parquet(f"{root}/policy_comparison")).collect()}
    assert found == Counter((r.action_a, r.action_b) for r in rows if r.action_b is not None and r.action_a != r.action_b)


def test_queries_take_dates_runs_and_limits(spark, small_dir):
    calls = RetailTables(spark, small_dir).tool_calls
    run = calls.filter("run_id IS NOT NULL").first().run_id
    found = queries.tool_metrics(spark, small_dir, run_ids=[run])
    assert found.agg(F.sum("total_calls")).first()[0] == calls.filter(F.col("run_id") == run).count()
    day = queries.inventory_health(spark, small_dir, as_of="2100-01-01").select("snapshot_date").distinct().collect()
    assert [str(r[0]) for r in day] == ["2100-01-01"]
    later = queries.run_state_compaction(spark, small_dir, as_of="2100-01-01 00:00:00")
    assert later.filter("is_stale != (run_status = 'RUNNING')").count() == 0
    assert queries.run_metrics(spark, small_dir, "7d", as_of="1990-01-01 00:00:00").count() == 0
    assert queries.open_recommendations(spark, small_dir, as_of="2100-01-01").filter("age_days < 20000").count() == 0


def test_prediction_ids_unique_across_runs(spark, small_dir):
    p = RetailPipeline(RetailTables(spark, small_dir))
    root = tempfile.mkdtemp(prefix="preds-")
    jobs.write_forecasts(p, root, "run-1")
    jobs.write_forecasts(p, root, "run-2")
    preds = spark.read.parquet(f"{root}/forecast_predictions")
    assert preds.select("prediction_id").distinct().count() == preds.count()


def test_decision_run_logs_each_scenario_once(spark, small_dir):
    p = RetailPipeline(RetailTables(spark, small_dir))
    root = tempfile.mkdtemp(prefix="decide-")
    first = jobs.write_decision_run(p, root, "run-7", "2026-01-31 06:00:00").count()
    again = jobs.write_decision_run(p, root, "run-7", "2026-01-31 06:00:00").count()
    n = p.replenishment.count()
    assert first == again == n
    assert spark.read.parquet(f"{root}/agent_action_log").filter("run_id = 'run-7'").count() == n
    runs = audit.run_state(spark.read.parquet(f"{root}/agent_run_log")).collect()
    assert len(runs) == 1 and runs[0].run_status == "SUCCESS" and runs[0].recommendations_generated == n


def test_csv_reader_uses_declared_types(spark, tmp_path):
    path = str(tmp_path / "prices.csv")
    # made-up price rows for the test, one with a price that is not a number
    with open(path, "w") as f:
        f.write("item_id,store_id,wm_yr_wk,sell_price\nGROCERY_1_00000001,CA_1,12201,2.5\nGROCERY_1_00000001,CA_1,12202,n/a\n")
    df = read_csv_table(spark, path, "sell_prices")
    rows = sorted(df.collect(), key=lambda r: r.wm_yr_wk)
    assert dict(df.dtypes)["sell_price"] == "double" and rows[0].sell_price == 2.5 and rows[1].sell_price is None
    assert rows[0].store_id == "CA_1" and rows[0].item_id == "GROCERY_1_00000001"


def test_prompts_and_batch_scoring(spark, small_dir):
    p = RetailPipeline(RetailTables(spark, small_dir))
    prompts = dec.render_prompts(p.context)

    def stub(texts):
        # deterministic stand-in for a hosted model: reorder when stock is under 20 units
        return ['{"action": "REORDER", "priority": "HIGH", "confidence": 0.8, "reasoning": "Stub rule reply."}'
                if "Stock on hand: 1" in t else '{"action": "NO_ACTION", "priority": "LOW", "confidence": 0.9, '
                '"reasoning": "Stub rule reply."}' for t in texts]

    scored = dec.score_with_model(prompts, stub)
    assert scored.count() == prompts.count()
    assert scored.filter(F.col("reply_text").isNull()).count() == 0

    def broken(texts):
        raise RuntimeError("model unavailable")

    failed = dec.score_with_model(prompts, broken)
    assert failed.filter(F.col("error_message").isNull()).count() == 0

    def picky(texts):
        if any("Stock on hand: 1" in t for t in texts):
            raise ValueError("refused")
        return ["{}" for _ in texts]

    refused = prompts.filter(F.col("prompt").contains("Stock on hand: 1")).count()
    answers = dec.score_with_model(prompts, picky)
    assert 0 < refused == answers.filter(F.col("error_message") == "ValueError: refused").count() < prompts.count()
    assert answers.filter(F.col("reply_text") == "{}").count() == prompts.count() - refused
