"""Policies, model scoring, decision logs and refreshes: laws that hold on any data, with stops in between."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import decisions as dec
from shelfcast.plans import jobs, queries, refresh
from shelfcast.plans.pipeline import RetailPipeline
from shelfcast.sources.tables import RetailTables


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return RetailPipeline(RetailTables(spark, odd_dir))


def rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def test_policies_are_compared_on_the_same_scenarios(spark, odd):
    def order_all():
        return F.struct(F.lit("REORDER").alias("action"), F.lit("LOW").alias("priority"), F.lit(0.5).alias("confidence"), F.lit("Always order more.").alias("reasoning"))

    def unsure():
        return F.struct(F.lit("REORDER").alias("action"), F.lit("LOW").alias("priority"), F.lit(1.5).alias("confidence"), F.lit("Always order more.").alias("reasoning"))

    built_in = {r.policy: r for r in queries.policy_impact_comparison(spark, odd).collect()}
    more = {r.policy: r for r in queries.policy_impact_comparison(spark, odd, {"order_all": order_all, "unsure": unsure}).collect()}
    assert set(built_in) == {"rule", "model", "hybrid"} and all(more[k] == v for k, v in built_in.items())
    total = odd.context.count()
    assert all(r.scenarios == total for r in more.values())
    assert more["order_all"].decisions == more["rule"].decisions == total and more["unsure"].decisions == 0
    assert more["model"].decisions == odd.comparison.filter("NOT b_failed").count() < total
    assert more["unsure"].annual_cost_change == 0 and more["unsure"].stockouts_prevented == 0
    impact = queries.business_impact_run(spark, odd).first()
    assert all(impact[c] == pytest.approx(more["hybrid"][c]) for c in ("stockouts_prevented", "revenue_protected", "service_level", "fill_rate", "net_value"))


def test_models_answer_complex_scenarios(spark, odd):
    complex_ones = dec.complexity_scores(odd.context).filter("complexity_assessment = 'COMPLEX'")
    found = queries.model_scoring_run(spark, odd).collect()
    recorded = {(r.item_id, r.store_id): r for r in dec.newest_replies(odd.replies).collect()}
    assert {tuple(r)[:3] for r in found} == {tuple(r)[:3] for r in complex_ones.collect()} and len({r.failed for r in found}) == 2
    for r in found:
        reply = recorded.get((r.item_id, r.store_id))
        good = reply is not None and reply.error_message is None and reply.reply_text is not None
        assert r.failed != good and r.reply_text == (reply.reply_text if good else None) and (r.error_message is None) == good
        assert r.latency_ms >= 0 and r.item_id in r.prompt

    def call(prompt, temperature, max_tokens):  # made up for the test
        if "CA_" in prompt:
            raise TimeoutError("too slow")
        return f"{temperature} {max_tokens}"

    for r in dec.score_scenarios(odd.context, dec.called_model(call)).collect():
        assert (r.reply_text, r.failed) == ((None, True) if "CA_" in r.store_id else ("0.1 500", False)) and r.latency_ms >= 0


def test_history_repeats_the_last_run_and_filters_by_date(spark, odd):
    every = queries.decision_history(spark, odd).collect()
    days = sorted({r.decision_date for r in every})
    assert len(days) > 3
    some = queries.decision_history(spark, odd, str(days[1]), str(days[2])).collect()
    assert Counter(some) == Counter(r for r in every if days[1] <= r.decision_date <= days[2])
    then = RetailPipeline(odd.t, as_of=str(days[-2]))
    expected = then.decisions.groupBy("decision_engine", "engine_status", "action").count()
    assert rows(expected) == rows(spark.createDataFrame([r for r in every if r.decision_date == days[-2]]).select("decision_engine", "engine_status", "action", "decisions"))
    root = tempfile.mkdtemp(prefix="history-")
    first = jobs.write_decision_history(odd, root, "run", str(days[0]), str(days[1])).count()
    both = jobs.write_decision_history(odd, root, "run", str(days[0]), str(days[2])).groupBy("decision_date").count().collect()
    assert first == sum(r["count"] for r in both if r.decision_date <= days[1])
    assert {r.decision_date: r["count"] for r in both} == {d: sum(r.decisions for r in every if r.decision_date == d) for d in days[:3]}


def test_a_refresh_reads_the_wide_sales_once_and_forecasts_from_the_written_training_set(spark, odd_dir, monkeypatch):
    read = {}

    def watched(build):
        def run(spark, stages):
            table = build(spark, stages)
            read[build.__name__] = " ".join(table.inputFiles())
            return table
        run.__name__ = build.__name__
        return run

    built = (queries.silver_sales_normalize, queries.store_dimension, queries.training_set_build, queries.forecast_run)
    monkeypatch.setattr(refresh, "LAYERS", {"all": tuple(watched(b) for b in built)})
    counts = {r.table_name: r.row_count for r in refresh.layered_refresh(spark, odd_dir, "b1", tempfile.mkdtemp(prefix="layers-")).collect()}
    assert all(counts[b.__name__] == b(spark, odd_dir).count() for b in built)
    assert not any("sales_wide" in files for files in read.values())
    assert "training_set_build" in read["forecast_run"] and "packed_sales" not in read["forecast_run"]
