"""Rule policy, routing, reply parsing and validation on hand-built scenarios."""

import math

import pytest

from shelfcast.functions.replies import parse_object
from shelfcast.operators import decisions as dec
from shelfcast.operators import evaluation

CTX_SCHEMA = ("item_id string, store_id string, supplier_code string, inventory_qty double, forecast_7d double, "
              "forecast_14d double, forecast_30d double, projected_days_to_stockout double, "
              "inventory_risk_level string, supplier_risk_level string, supplier_risk_score double, "
              "reliability_score double, lead_time_days int, previous_action string, open_po_count bigint, "
              "history_actions array<string>, previous_outcome string")


def ctx(spark, rows):
    full = [(f"ITEM_{i:08d}", "CA_1", "SUP-000001", stock, 50.0, 100.0, 214.0, days, inv, sup, None, None, 7, None,
             pos, hist, None) for i, (days, stock, inv, sup, pos, hist) in enumerate(rows)]
    return spark.createDataFrame(full, CTX_SCHEMA)


def test_rule_policy_cases(spark):
    rows = [(5.0, 10.0, "CRITICAL", "LOW", 0, []), (20.0, 10.0, "LOW", "HIGH", 0, []),
            (10.0, 10.0, "HIGH", "LOW", 0, []), (45.0, 10.0, "LOW", "LOW", 0, []),
            (3.0, 10.0, "CRITICAL", "LOW", 0, []), (None, 10.0, "LOW", None, 0, [])]
    out = dec.rule_decisions(ctx(spark, rows)).orderBy("item_id").collect()
    assert [(r.action, r.priority) for r in out] == [
        ("EXPEDITE_PO", "CRITICAL"), ("SUPPLIER_ALERT", "HIGH"), ("REORDER", "HIGH"), ("NO_ACTION", "LOW"),
        ("EXPEDITE_PO", "CRITICAL"), ("NO_ACTION", "LOW")]
    assert [r.confidence for r in out] == [0.95, 0.90, 0.88, 0.99, 0.95, 0.99]
    assert all(len(r.reasoning) >= 10 for r in out)


def test_rule_thresholds_at_bounds(spark):
    rows = [(6.999, 1.0, "LOW", "LOW", 0, []), (7.0, 1.0, "LOW", "LOW", 0, []),
            (7.0, 1.0, "LOW", "CRITICAL", 0, [])]
    out = dec.rule_decisions(ctx(spark, rows)).orderBy("item_id").collect()
    assert [r.action for r in out] == ["EXPEDITE_PO", "NO_ACTION", "SUPPLIER_ALERT"]


def test_complexity_routing_cases(spark):
    rows = [(30.0, 500.0, "LOW", "LOW", 0, []), (3.0, 20.0, "CRITICAL", "LOW", 1, []),
            (15.0, 200.0, "MEDIUM", "CRITICAL", 0, []), (12.0, 100.0, "MEDIUM", "LOW", 1, ["REORDER"] * 3),
            (8.0, 50.0, "HIGH", "HIGH", 0, []), (None, None, None, None, None, ["A", "B", "A"]),
            (13.0, 1.0, "CRITICAL", "CRITICAL", 3, ["X", "X", "X", "Y"])]
    out = dec.complexity_scores(ctx(spark, rows)).orderBy("item_id").collect()
    assert [r.complexity_score for r in out] == [0.0, 5.0, 2.0, 3.5, 5.0, 0.0, 1.5 + 2 + 2 + 2 + 1.5 + 0.5]
    assert [r.complexity_assessment for r in out][:5] == ["SIMPLE", "COMPLEX", "SIMPLE", "COMPLEX", "COMPLEX"]


@pytest.mark.parametrize("span,expected", [
    ('{"action": "REORDER", "priority": "HIGH", "confidence": 0.88, "reasoning": "Cover is thin."}',
     (True, True, "REORDER", "HIGH", 0.88, "Cover is thin.")),
    ('{"action": "REORDER", "priority": "HIGH", "reasoning": "x"}', (True, False, "REORDER", "HIGH", None, "x")),
    ('{"action": "A", "priority": "B", "confidence": "0.79", "reasoning": "r"}', (True, True, "A", "B", 0.79, "r")),
    ('{"action": "A", "priority": "B", "confidence": "high", "reasoning": "r"}', (True, False, "A", "B", None, "r")),
    ('{"a": 1} and {"b": 2}', (False, False, None, None, None, None)),
    ('{"reasoning": "it"s"}', (False, False, None, None, None, None)),
    ("", (False, False, None, None, None, None)),
    ("[1, 2]", (False, False, None, None, None, None)),
])
def test_parse_object(span, expected):
    assert parse_object(span) == expected


def test_parse_nan_confidence():
    ok, complete, _, _, conf, _ = parse_object('{"action": "A", "priority": "B", "confidence": NaN, "reasoning": "r"}')
    assert ok and complete and math.isnan(conf)


def test_parse_and_validate_replies(spark):
    # made-up model replies for the test
    texts = [
        (1, '```json\n{"action": "REORDER", "priority": "HIGH", "confidence": 0.88, "reasoning": "Stock is low now."}\n```'),
        (2, 'Here you go: {"action": "CANCEL_ORDER", "priority": "HIGH", "confidence": 0.9, "reasoning": "0123456789"} thanks'),
        (3, '{"action": "NO_ACTION", "priority": "LOW", "confidence": 1.01, "reasoning": "123456789"}'),
        (4, None),
        (5, 'Decision: ```\n{"action": "SUPPLIER_ALERT", "priority": "HIGH", "confidence": "0.9", '
            '"reasoning": "Supplier\'s delays"}\n``` alt: {"action": "NO_ACTION"}'),
        (6, '{"action": "expedite_po", "priority": "CRITICAL", "confidence": NaN, "reasoning": "long enough text"}'),
        (7, '{"action": "REORDER", "priority": "HIGH", "reasoning": "missing confidence"'),
    ]
    texts.append((8, '{"action": "REORDER", "priority": "HIGH", "confidence": 0.5, "reasoning": "Failed call."}'))
    df = spark.createDataFrame([(i, "run", "ITEM_00000001", "CA_1", t, "timeout" if i == 8 else None) for i, t in texts],
                               "reply_id bigint, run_id string, item_id string, store_id string, reply_text string, "
                               "error_message string")
    parsed = dec.parse_model_replies(df)
    p = {r.reply_id: r for r in parsed.collect()}
    assert p[1].parsed_ok and p[1].action == "REORDER" and p[1].confidence == 0.88
    assert p[2].parsed_ok and p[2].action == "CANCEL_ORDER"
    assert p[4].parsed_ok is False and p[7].parsed_ok is False and p[8].parsed_ok is False
    assert p[5].action == "SUPPLIER_ALERT" and p[5].confidence == 0.9
    v = {r.reply_id: r for r in dec.validate_decisions(parsed).collect()}
    assert v[1].basic_valid and v[1].strict_valid and v[1].error_count == 0
    assert not v[2].basic_valid and v[2].error_count == 1
    assert v[3].basic_valid and not v[3].strict_valid and v[3].error_count == 2
    assert v[4].error_count == 5 and len(v[4].errors) == 5
    assert v[5].strict_valid
    assert not v[6].basic_valid and v[6].error_count == 2


def test_business_impact_hand_rows(spark):
    rows = [("I1", "CA_1", "S", "NO_ACTION", 30.0, 500.0, "LOW"), ("I2", "CA_1", "S", "EXPEDITE_PO", 3.0, 20.0, "CRITICAL"),
            ("I3", "CA_1", "S", "SUPPLIER_ALERT", 15.0, 200.0, "MEDIUM"), ("I4", "CA_1", "S", "NO_ACTION", 12.0, 100.0, "MEDIUM"),
            ("I5", "CA_1", "S", "SUPPLIER_ALERT", 8.0, 50.0, "HIGH")]
    decisions = spark.createDataFrame([(i, s, sup, a) for i, s, sup, a, *_ in rows],
                                      "item_id string, store_id string, supplier_code string, action string")
    risk = spark.createDataFrame([(i, s, int(stock), 50.0, days, lvl) for i, s, _, _, days, stock, lvl in rows],
                                 "item_id string, store_id string, inventory_qty int, forecast_7d double, "
                                 "projected_days_to_stockout double, risk_level string")
    r = evaluation.business_impact(decisions, risk).collect()[0]
    assert r.stockouts_prevented == 1 and r.revenue_protected == 2500.0
    assert r.excess_units_avoided == 0.0
    assert r.annual_cost_change == pytest.approx(625.0)
    assert r.service_level == pytest.approx(1 / 3)
    assert r.fill_rate == 1.0
    assert r.net_value == pytest.approx(1875.0)


def test_agreement_summary_empty(spark):
    empty = spark.createDataFrame([], "action_a string, action_b string, b_failed boolean, agree boolean")
    r = evaluation.agreement_summary(empty).collect()[0]
    assert r.total_runs == 0 and r.agreement_rate == 0.0 and r.model_success_rate == 0.0 and r.successful_runs == 0


def test_hybrid_routing_and_fallback(spark):
    c = ctx(spark, [(30.0, 500.0, "LOW", "LOW", 0, []), (3.0, 20.0, "CRITICAL", "LOW", 1, []),
                    (8.0, 50.0, "HIGH", "HIGH", 0, [])])
    # made-up model replies for the test: a valid one for the second scenario, an invalid one for the third
    replies = spark.createDataFrame(
        [(10, "ITEM_00000001", "CA_1", None, None, 5.0, None, True, True, "REORDER", "HIGH", 0.8, "Cover is thin here.",
          True, []),
         (11, "ITEM_00000002", "CA_1", None, None, 5.0, None, True, True, "REORDER", "HIGH", 1.5, "Too confident.",
          False, ["confidence outside [0, 1]"])],
        "reply_id bigint, item_id string, store_id string, requested_at timestamp, run_id string, latency_ms double, "
        "error_message string, parsed_ok boolean, has_all_fields boolean, action string, priority string, "
        "confidence double, reasoning string, strict_valid boolean, validation_errors array<string>")
    out = dec.flatten_decisions(dec.hybrid_decisions(c, replies)).orderBy("item_id").collect()
    assert [(r.decision_engine, r.engine_status, r.action) for r in out] == [
        ("rule", "SUCCESS", "NO_ACTION"), ("model", "SUCCESS", "REORDER"), ("rule_fallback", "FAILED", "SUPPLIER_ALERT")]
    expl = dec.explain_decisions(dec.flatten_decisions(dec.hybrid_decisions(c, replies)), "v-test")
    e = {r.item_id: r for r in expl.collect()}
    assert e["ITEM_00000002"].fallback_occurred and "confidence" in e["ITEM_00000002"].fallback_reason
    assert e["ITEM_00000000"].fallback_reason is None and e["ITEM_00000000"].decision_version == "v-test"
