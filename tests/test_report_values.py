"""Reports over decision logs and action logs, on rows made up for the test with values worked out by hand."""

from datetime import date, datetime

import pytest

from shelfcast.operators import audit, decisions as dec, evaluation


@pytest.fixture(scope="module")
def log(spark):
    rows = [(date(2025, 1, 6), "I1", "CA_1", "S2", "rule", "SUCCESS", "REORDER", 0.8, 1.0),
            (date(2025, 1, 6), "I1", "CA_1", None, "rule", "SUCCESS", "REORDER", 0.6, 2.0),
            (date(2025, 1, 13), "I1", "CA_1", "S1", "rule_fallback", "FAILED", "EXPEDITE_PO", 0.9, 5.0),
            (date(2025, 1, 13), "I2", "TX_1", "S1", "model", "SUCCESS", "NO_ACTION", 0.5, None),
            (date(2025, 1, 20), "", "TX_1", "S1", "model", "SUCCESS", "REORDER", 1.0, 3.0)]
    return spark.createDataFrame(rows, "decision_date date, item_id string, store_id string, supplier_code string, decision_source string, "
                                       "engine_status string, action string, confidence double, complexity_score double")


def test_date_ranges_include_both_ends(log):
    def days(*limits):
        return [r.decision_date.day for r in audit.dated_between(log, *limits).orderBy("decision_date").collect()]

    assert days() == [6, 6, 13, 13, 20] and days("2025-01-13") == [13, 13, 20] and days(None, "2025-01-13") == [6, 6, 13, 13]
    assert days("2025-01-13", "2025-01-13") == [13, 13] and days("2025-02-01") == []


def test_explanations_are_searched(log):
    found = audit.search_explanations(log, item_id="I1").collect()
    assert [r.supplier_code for r in found] == [None, "S1", "S2"]
    assert [r.store_id for r in audit.search_explanations(log, item_id="").collect()] == ["TX_1"]
    assert audit.search_explanations(log, store_id="TX_1", decision_source="model", limit=1).count() == 1


def test_engines_complexity_and_fallbacks_are_counted(log):
    assert [tuple(r) for r in audit.engine_usage(log).collect()] == [("model", "SUCCESS", 2), ("rule", "SUCCESS", 2), ("rule_fallback", "FAILED", 1)]
    found = {r.action: (r.avg_complexity, r.avg_confidence, r.decision_count) for r in audit.complexity_by_action(log).collect()}
    assert found == {"REORDER": (2.0, pytest.approx(0.8), 3), "EXPEDITE_PO": (5.0, 0.9, 1)}
    assert tuple(audit.fallback_rate(log).first()) == (5, 1, 20.0, True)
    assert tuple(audit.fallback_rate(log.limit(0)).first()) == (0, 0, 0.0, False)
    day = {r.action: tuple(r)[4:] for r in audit.decision_summary(log).collect() if r.decision_date.day == 6}
    assert day == {"REORDER": (2, 1.5, pytest.approx(0.7))}


def test_policies_and_their_agreement_over_time(spark):
    rows = [("REORDER", "HIGH", 0.8, "REORDER", "LOW", 0.6, False, True, 1, datetime(2025, 1, 1, 5), 10.0),
            ("REORDER", "HIGH", 0.8, "NO_ACTION", "LOW", 0.8, False, False, 2, datetime(2025, 1, 1, 9), 30.0),
            ("NO_ACTION", "LOW", 1.0, None, None, None, True, False, 3, datetime(2025, 1, 2, 9), 99.0),
            ("NO_ACTION", "LOW", 1.0, None, None, None, True, False, None, None, None)]
    both = spark.createDataFrame(rows, "action_a string, priority_a string, confidence_a double, action_b string, priority_b string, confidence_b double, "
                                       "b_failed boolean, agree boolean, reply_id bigint, reply_requested_at timestamp, reply_latency_ms double")
    found = {r.policy: r for r in evaluation.policy_metrics(both).collect()}
    model, rule = found["model"], found["rule"]
    assert (model.scenarios, model.errors, model.success_rate, model.avg_latency_ms, model.max_latency_ms) == (4, 2, 0.5, 20.0, 30.0)
    assert model.avg_confidence == pytest.approx(0.7) and model.action_counts == {"REORDER": 1, "NO_ACTION": 1} and model.priority_counts == {"LOW": 2}
    assert (rule.errors, rule.success_rate, rule.avg_latency_ms, rule.priority_counts) == (0, 1.0, None, {"HIGH": 2, "LOW": 2})
    trend = [tuple(r) for r in evaluation.agreement_trend(both).collect()]
    assert trend == [(date(2025, 1, 2), 1, 0, 0.0, True), (date(2025, 1, 1), 2, 1, 0.5, True)]


def test_newest_actions_come_first(spark):
    rows = [(i, "inventory", 7, f"A{i}", None, datetime(2025, 1, 1 + i // 2), f"S{i}") for i in range(8)] + [(99, "supplier", 7, "X", None, datetime(2026, 1, 1), "S")]
    actions = spark.createDataFrame(rows, "action_id bigint, entity_type string, entity_id bigint, action_type string, recommendation_reason string, "
                                          "recommendation_timestamp timestamp, action_status string")
    found = dec.action_history(actions).first()
    assert [h.action for h in found.history] == ["A7", "A6", "A5", "A4", "A3"] and (found.previous_outcome, found.action_count) == ("S7", 8)
