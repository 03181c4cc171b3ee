"""Decision context, the rule and model policies, routing, validation and explanations.

Every scenario (a series and one of its suppliers) is decided in the same plan:
lookups are joins, a policy is a DataFrame transform, and the model's replies are
a table joined to the scenarios that need them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import first_per_group, item_number, supplier_number, top_per_group
from shelfcast.functions.replies import parse_reply

SCENARIO = ("item_id", "store_id", "supplier_code")
ACTIONS = ("EXPEDITE_PO", "REORDER", "SUPPLIER_ALERT", "NO_ACTION")
PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
AT_RISK = ("HIGH", "CRITICAL")
TOOLS = ("inventory_risk_lookup", "supplier_risk_lookup", "forecast_lookup", "recommendation_lookup",
         "open_po_lookup")


# ---------------------------------------------------------------- lookups

def open_po_counts(items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Open purchase orders per item; 0 for items with none."""
    counts = current_orders.filter("is_open").groupBy("item_id").agg(F.count(F.lit(1)).alias("open_po_count"))
    return items.join(counts, "item_id", "left").fillna(0, ["open_po_count"])


def action_history(actions: DataFrame, limit: int = 5) -> DataFrame:
    """Newest ``limit`` inventory actions per entity, newest first, plus the newest status.

    The per-entity top-k is a ``row_number`` filter, which Spark pre-limits in each
    map task before the shuffle, so an entity with a huge log ships at most ``limit``
    rows per task.  The full count comes from a separate partial aggregation.
    """
    inv = actions.filter(F.col("entity_type") == "inventory")
    top = top_per_group(inv, ["entity_id"], [F.col("recommendation_timestamp").desc(), F.col("action_id").desc()],
                        limit, "_pos")
    hist = top.groupBy("entity_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("_pos"), F.struct(F.col("action_type").alias("action"),
                                F.col("recommendation_reason").alias("reasoning"),
                                F.col("action_status").alias("status"),
                                F.col("recommendation_timestamp").alias("timestamp")).alias("a")))).alias("_h"))
    hist = hist.select("entity_id", F.transform("_h", lambda x: x.a).alias("history"))
    counts = inv.groupBy("entity_id").agg(F.count(F.lit(1)).alias("action_count"))
    return (hist.join(counts, "entity_id")
            .select("entity_id", "history", F.col("history")[0]["status"].alias("previous_outcome"), "action_count"))


CONTEXT_COLUMNS = ["inventory_qty", "forecast_7d", "forecast_14d", "forecast_30d", "projected_days_to_stockout", "inventory_risk_level",
                   "supplier_risk_level", "supplier_risk_score", "reliability_score", "lead_time_days", "previous_action",
                   "open_po_count", "history_actions", "previous_outcome"]


def decision_context(recommendations: DataFrame, open_pos: DataFrame, history: DataFrame, keys: tuple[str, ...] = SCENARIO) -> DataFrame:
    """Every scenario's facts: inventory and supplier risk, forecasts, previous action, open orders, history.

    The recommendations already carry the risk columns of their series and supplier; only
    the facts of the item are joined, so a missing part leaves NULL fields and the row stays.
    """
    facts = (open_pos.select("item_id", "open_po_count").withColumn("_item_number", item_number("item_id"))
             .join(history.select(F.col("entity_id").alias("_item_number"), F.transform("history", lambda h: h.action).alias("_actions"),
                                  "previous_outcome"), "_item_number", "left"))
    return recommendations.join(facts, "item_id", "left").withColumns({
        "inventory_qty": F.col("inventory_qty").cast("double"), "inventory_risk_level": F.col("risk_level"),
        "history_actions": F.coalesce(F.col("_actions"), F.array().cast("array<string>"))}).select(*keys, *CONTEXT_COLUMNS)


# ---------------------------------------------------------------- policies

def _decision(action: str, priority: str, confidence: float, reasoning: Column) -> Column:
    return F.struct(F.lit(action).alias("action"), F.lit(priority).alias("priority"),
                    F.lit(confidence).alias("confidence"), reasoning.alias("reasoning"))


def rule_decision() -> Column:
    """The fixed rule policy as one struct column; the first matching rule wins."""
    days = F.col("projected_days_to_stockout")
    sup = F.col("supplier_risk_level")
    inv = F.col("inventory_risk_level")
    return (F.when(days < 7, _decision("EXPEDITE_PO", "CRITICAL", 0.95, F.format_string(
                "Only %.1f days of stock are left, less than a week.", days)))
            .when(sup.isin(*AT_RISK), _decision("SUPPLIER_ALERT", "HIGH", 0.90, F.format_string(
                "Its supplier is rated %s with a score of %.2f.", sup, F.col("supplier_risk_score"))))
            .when(inv.isin(*AT_RISK), _decision("REORDER", "HIGH", 0.88, F.format_string(
                "Stock risk is %s with %.1f days left.", inv, days)))
            .otherwise(_decision("NO_ACTION", "LOW", 0.99, F.lit("No stockout, supplier or inventory risk found."))))


def rule_decisions(context: DataFrame) -> DataFrame:
    d = rule_decision()
    return context.select(*SCENARIO, d.action.alias("action"), d.priority.alias("priority"),
                          d.confidence.alias("confidence"), d.reasoning.alias("reasoning"))


def complexity_score(p: Params = DEFAULT) -> Column:
    """Sum of the routing terms; every NULL input adds 0 for its own term.  Range 0 to 12."""
    days = F.col("projected_days_to_stockout")
    inv, sup = F.col("inventory_risk_level"), F.col("supplier_risk_level")
    hist = F.col("history_actions")
    terms = [
        F.when(days < 7, 3.0).when(days < 14, 1.5).otherwise(0.0),
        F.when(inv == "CRITICAL", 2.0).when(inv == "HIGH", 1.0).otherwise(0.0),
        F.when(sup == "CRITICAL", 2.0).when(sup == "HIGH", 1.0).otherwise(0.0),
        F.when((F.size(hist) >= 3) & (F.size(F.array_distinct(F.slice(hist, 1, 3))) == 1), 2.0).otherwise(0.0),
        F.when(inv.isin(*AT_RISK) & sup.isin(*AT_RISK), 1.5).otherwise(0.0),
        F.when(F.col("open_po_count") >= 3, 0.5).otherwise(0.0),
        # forecast uncertainty is not available from the lookups, so its term adds 0
        F.lit(0.0),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def complexity_scores(context: DataFrame, p: Params = DEFAULT) -> DataFrame:
    s = complexity_score(p)
    return context.select(*SCENARIO, s.alias("complexity_score"),
                          F.when(s >= p.complexity_threshold, "COMPLEX").otherwise("SIMPLE")
                          .alias("complexity_assessment"))


# ---------------------------------------------------------------- model replies

def reply_of_successful_call() -> Column:
    """The reply text of calls that did not fail; a failed call has nothing to parse."""
    return F.when(F.col("error_message").isNull(), F.col("reply_text"))


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """One parsed row per reply: whether it holds one JSON object and its four decision fields."""
    parsed = replies.withColumn("_p", parse_reply(reply_of_successful_call()))
    return parsed.select("reply_id", "run_id", "item_id", "store_id", "_p.parsed_ok", "_p.has_all_fields",
                         "_p.action", "_p.priority", "_p.confidence", "_p.reasoning")


def validation_checks(field: Callable[[str], Column] = F.col) -> list[tuple[Column, str]]:
    """What a decision must keep, with the message if it does not; ``field`` gives its columns by name."""
    conf = field("confidence")
    return [
        (F.coalesce(field("has_all_fields"), F.lit(False)), "missing one of action, priority, confidence, reasoning"),
        (F.coalesce(field("action").isin(*ACTIONS), F.lit(False)), "unknown action"),
        (F.coalesce(field("priority").isin(*PRIORITIES), F.lit(False)), "unknown priority"),
        (F.coalesce(~F.isnan(conf) & (conf >= 0) & (conf <= 1), F.lit(False)), "confidence outside [0, 1]"),
        (F.coalesce(F.length(field("reasoning")) >= 10, F.lit(False)), "reasoning shorter than 10 characters"),
    ]


def decision_errors(decision: Column) -> Column:
    """The checks that a decision struct fails, as an array of messages; a NULL struct fails all."""
    def field(name: str) -> Column:
        if name != "has_all_fields":
            return decision[name]
        return functools.reduce(Column.__and__, [decision[c].isNotNull() for c in ("action", "priority", "confidence", "reasoning")])
    return F.array_compact(F.array(*[F.when(~ok, F.lit(message)) for ok, message in validation_checks(field)]))


def validate_decisions(parsed: DataFrame) -> DataFrame:
    """Basic and strict validity of each parsed decision, listing every failed check."""
    checks = validation_checks()
    ok = [c for c, _ in checks]
    errors = F.array_compact(F.array(*[F.when(~c, F.lit(msg)) for c, msg in checks]))
    return parsed.select(
        "reply_id", (ok[0] & ok[1]).alias("basic_valid"), (ok[0] & ok[1] & ok[2] & ok[3] & ok[4]).alias("strict_valid"),
        F.size(errors).cast("int").alias("error_count"), errors.alias("errors"))


def newest_replies(replies: DataFrame) -> DataFrame:
    """Each series' newest reply row (ties: largest reply id)."""
    return first_per_group(replies, ["item_id", "store_id"], [F.col("requested_at").desc(), F.col("reply_id").desc()])


def latest_replies(replies: DataFrame) -> DataFrame:
    """Each series' newest reply, parsed and strictly validated."""
    latest = newest_replies(replies)
    parsed = latest.withColumn("_p", parse_reply(reply_of_successful_call()))
    flat = parsed.select("reply_id", "item_id", "store_id", "requested_at", "latency_ms", "error_message",
                         "_p.parsed_ok", "_p.has_all_fields", "_p.action", "_p.priority", "_p.confidence",
                         "_p.reasoning")
    checks = validation_checks()
    strict = checks[0][0]
    for c, _ in checks[1:]:
        strict = strict & c
    errors = F.array_compact(F.array(*[F.when(~c, F.lit(msg)) for c, msg in checks]))
    return flat.withColumn("strict_valid", strict).withColumn("validation_errors", errors)


def _reply_decision() -> Column:
    return F.struct(F.col("r_action").alias("action"), F.col("r_priority").alias("priority"),
                    F.col("r_confidence").alias("confidence"), F.col("r_reasoning").alias("reasoning"))


def _with_replies(context: DataFrame, replies: DataFrame) -> DataFrame:
    r = replies.select("item_id", "store_id", F.col("reply_id"), F.col("requested_at").alias("reply_requested_at"),
                       F.col("latency_ms").alias("reply_latency_ms"), F.col("error_message").alias("reply_error"),
                       F.col("action").alias("r_action"), F.col("priority").alias("r_priority"),
                       F.col("confidence").alias("r_confidence"), F.col("reasoning").alias("r_reasoning"),
                       F.col("strict_valid").alias("reply_valid"), F.col("validation_errors").alias("reply_errors"))
    return context.join(r, ["item_id", "store_id"], "left")


def hybrid_decisions(context: DataFrame, replies: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Rules for simple scenarios, the model's reply for complex ones, rules again when the reply fails.

    Simple scenarios never touch the replies; complex ones take their series' newest
    reply when it passes the strict checks, else fall back to the rule decision.
    """
    score = complexity_score(p)
    ctx = _with_replies(context.withColumn("complexity_score", score), replies)
    complex_ = F.col("complexity_score") >= p.complexity_threshold
    valid = F.coalesce(F.col("reply_valid"), F.lit(False))
    engine = F.when(~complex_, "rule").when(valid, "model").otherwise("rule_fallback")
    status = F.when(~complex_ | valid, "SUCCESS").otherwise("FAILED")
    decision = F.when(complex_ & valid, _reply_decision()).otherwise(rule_decision())
    fallback_reason = F.when(complex_ & ~valid, F.when(F.col("reply_id").isNull(), F.lit("no model reply"))
                             .when(F.col("reply_error").isNotNull(), F.concat(F.lit("model call failed: "), F.col("reply_error")))
                             .otherwise(F.concat(F.lit("model reply rejected: "),
                                                 F.array_join(F.col("reply_errors"), "; "))))
    return ctx.withColumns({"decision_engine": engine, "engine_status": status, "_d": decision,
                            "fallback_reason": fallback_reason})


def model_decision() -> Column:
    """The model policy: the series' newest reply if it is valid, else no decision."""
    return F.when(F.col("reply_valid"), _reply_decision())


def hybrid_decision(p: Params = DEFAULT) -> Column:
    """The hybrid policy: valid replies decide complex scenarios, the rules all others."""
    use_reply = (complexity_score(p) >= p.complexity_threshold) & F.coalesce(F.col("reply_valid"), F.lit(False))
    return F.when(use_reply, _reply_decision()).otherwise(rule_decision())


Policy = Callable[[], Column]
POLICIES: dict[str, Policy] = {"rule": rule_decision, "model": model_decision, "hybrid": hybrid_decision}


def decide_by_policies(context: DataFrame, replies: DataFrame, policies: dict[str, Policy]) -> DataFrame:
    """Every policy's decision on every scenario, one row each, from a single pass over the scenarios.

    A policy is a function that returns a struct column (action, priority, confidence,
    reasoning) over the context columns.  A decision that fails a check counts as none: its
    fields are NULL and ``errors`` lists the checks.
    """
    made = F.array(*[F.struct(F.lit(name).alias("policy"), policy().alias("made")) for name, policy in policies.items()])
    rows = _with_replies(context, replies).withColumn("_p", F.explode(made)).select(*SCENARIO, *CONTEXT_COLUMNS, "_p.*")
    rows = rows.withColumn("errors", decision_errors(F.col("made")))
    return rows.select("policy", *SCENARIO, *CONTEXT_COLUMNS, "errors", *[
        F.when(F.size("errors") == 0, F.col("made")[c]).alias(c) for c in ("action", "priority", "confidence", "reasoning")])


def decide_with(context: DataFrame, replies: DataFrame, name: str, policy: Policy, p: Params = DEFAULT) -> DataFrame:
    """Decisions of one policy of your own, in the shape of ``hybrid_decisions``; the rules decide where it fails."""
    rows = _with_replies(context, replies).withColumn("complexity_score", complexity_score(p)).withColumn("_made", policy())
    errors = decision_errors(F.col("_made"))
    good = F.size(errors) == 0
    return rows.withColumns({
        "decision_engine": F.when(good, name).otherwise("rule_fallback"), "engine_status": F.when(good, "SUCCESS").otherwise("FAILED"),
        "_d": F.when(good, F.col("_made")).otherwise(rule_decision()),
        "fallback_reason": F.when(~good, F.concat(F.lit("decision rejected: "), F.array_join(errors, "; ")))}).drop("_made")


DECISION_COLUMNS = ["item_id", "store_id", "supplier_code", "complexity_score", "decision_engine", "engine_status",
                    "action", "priority", "confidence", "reasoning"]


def flatten_decisions(decided: DataFrame) -> DataFrame:
    return decided.select("*", "_d.action", "_d.priority", "_d.confidence", "_d.reasoning").drop("_d")


def compare_policies(context: DataFrame, replies: DataFrame) -> DataFrame:
    """Rule policy (A) and model policy (B) side by side for every scenario."""
    ctx = _with_replies(context, replies)
    a = rule_decision()
    valid = F.coalesce(F.col("reply_valid"), F.lit(False))
    return ctx.select(
        *SCENARIO, a.action.alias("action_a"), a.priority.alias("priority_a"),
        a.confidence.alias("confidence_a"), a.reasoning.alias("reasoning_a"),
        F.when(valid, F.col("r_action")).alias("action_b"), F.when(valid, F.col("r_priority")).alias("priority_b"),
        F.when(valid, F.col("r_confidence")).alias("confidence_b"), F.when(valid, F.col("r_reasoning")).alias("reasoning_b"),
        (~valid).alias("b_failed"),
        F.coalesce(valid & (a.action == F.col("r_action")), F.lit(False)).alias("agree"),
        "reply_id", "reply_requested_at", "reply_latency_ms")


def explain_decisions(decided: DataFrame, version: str, keys: tuple[str, ...] = SCENARIO) -> DataFrame:
    """An explanation record per decision: source, status, version, facts used and fallback detail.

    ``decided`` is the hybrid output, which still carries every context column.
    """
    facts = F.struct(
        F.struct("inventory_qty", "projected_days_to_stockout", "inventory_risk_level").alias("inventory"),
        F.struct("supplier_risk_level", "supplier_risk_score", "reliability_score", "lead_time_days").alias("supplier"),
        F.struct("forecast_7d", "forecast_14d", "forecast_30d").alias("forecast"),
        F.struct("previous_action").alias("recommendation"),
        F.struct("open_po_count").alias("purchase_orders"))
    tools = F.array_compact(F.array(
        F.when(F.col("inventory_risk_level").isNotNull(), F.lit(TOOLS[0])),
        F.when(F.col("supplier_risk_level").isNotNull(), F.lit(TOOLS[1])),
        F.when(F.col("forecast_7d").isNotNull(), F.lit(TOOLS[2])),
        F.when(F.col("previous_action").isNotNull(), F.lit(TOOLS[3])),
        F.when(F.col("open_po_count").isNotNull(), F.lit(TOOLS[4]))))
    src = F.coalesce(F.col("decision_engine"), F.lit("unknown"))
    return decided.select(
        *keys, src.alias("decision_source"),
        F.coalesce(F.col("engine_status"), F.lit("unknown")).alias("engine_status"),
        F.lit(version).alias("decision_version"), "complexity_score", "action", "confidence",
        F.slice(F.coalesce(F.col("history_actions"), F.array().cast("array<string>")), 1, 3).alias("recent_actions"),
        (src == "rule_fallback").alias("fallback_occurred"),
        F.when(src == "rule_fallback", F.coalesce(F.col("fallback_reason"), F.lit("model decision unavailable")))
        .alias("fallback_reason"),
        tools.alias("tools_used"), F.to_json(facts).alias("facts_json"))


# ---------------------------------------------------------------- prompts and batch scoring

PROMPT_TEMPLATE = (
    "Decide the replenishment action for item %s at store %s (supplier %s). "
    "Stock on hand: %s units. Forecast demand: %s units over 7 days, %s over 14 days, %s over 30 days. "
    "Projected days to stockout: %s. Inventory risk: %s. Supplier risk: %s (score %s, reliability %s). "
    "Open purchase orders: %s. Previous recommendation: %s. Recent actions: %s. "
    "Answer with a JSON object with the fields action (EXPEDITE_PO, REORDER, SUPPLIER_ALERT or NO_ACTION), "
    "priority (CRITICAL, HIGH, MEDIUM or LOW), confidence (0 to 1) and reasoning.")


def _show(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("unknown"))


def render_prompts(context: DataFrame) -> DataFrame:
    """One model prompt per scenario from its context values; missing values read 'unknown'."""
    fields = ["item_id", "store_id", "supplier_code", "inventory_qty", "forecast_7d", "forecast_14d", "forecast_30d",
              "projected_days_to_stockout", "inventory_risk_level", "supplier_risk_level", "supplier_risk_score",
              "reliability_score", "open_po_count", "previous_action"]
    recent = F.coalesce(F.nullif(F.array_join(F.slice("history_actions", 1, 3), ", "), F.lit("")), F.lit("none"))
    return context.select(*SCENARIO, F.format_string(PROMPT_TEMPLATE, *[_show(c) for c in fields], recent)
                          .alias("prompt"))


SCORED_SCHEMA = "item_id string, store_id string, supplier_code string, prompt string, reply_text string, error_message string, latency_ms double"


Model = Callable[[DataFrame], DataFrame]


def replayed_model(replies: DataFrame) -> Model:
    """A model that answers with the recorded newest reply of each series, and fails where there is none."""
    known = newest_replies(replies).select("item_id", "store_id", "reply_text", "latency_ms", F.col("error_message").alias("_error"),
                                           F.lit(True).alias("_known"))

    def answer(prompts: DataFrame) -> DataFrame:
        error = (F.when(F.col("_known").isNull(), "no recorded reply").when(F.col("_error").isNotNull(), F.col("_error"))
                 .when(F.col("reply_text").isNull(), "the reply is empty"))
        return prompts.join(known, ["item_id", "store_id"], "left").select(
            *SCENARIO, "prompt", F.when(error.isNull(), F.col("reply_text")).alias("reply_text"), error.alias("error_message"),
            F.greatest(F.coalesce("latency_ms", F.lit(0.0)), F.lit(0.0)).alias("latency_ms"))
    return answer


def called_model(call: Callable[..., str], temperature: float = 0.1, max_tokens: int = 500) -> Model:
    """A model called on the executors, once per prompt: ``call(prompt, temperature=..., max_tokens=...) -> reply``."""
    def predict(prompts: list[str]) -> list[str]:
        return [call(prompt, temperature=temperature, max_tokens=max_tokens) for prompt in prompts]
    return lambda prompts: score_with_model(prompts, predict, 1)


def score_scenarios(context: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """Ask ``model`` about every complex scenario; a failed call has an error and no reply, and spoils no other.

    Calls may differ from one time to the next, so write the result before using it twice.
    """
    rows = model(render_prompts(context.filter(complexity_score(p) >= p.complexity_threshold)))
    return rows.withColumn("failed", F.col("error_message").isNotNull()).select(
        *SCENARIO, "prompt", "failed", "reply_text", "error_message", "latency_ms")


def score_with_model(prompts: DataFrame, predict, batch_size: int | None = None) -> DataFrame:
    """Batch model inference: ``predict(list_of_prompts) -> list_of_replies`` per Arrow batch.

    Runs with ``mapInPandas`` so each executor calls the model once per batch.  A batch
    that fails, or returns another number of replies, is asked again prompt by prompt, so
    only the failing prompts get an ``error_message``.  ``batch_size`` limits the prompts of
    one call, which also makes ``latency_ms`` that of fewer prompts.
    Calls are not pure, so callers should materialise the result before reusing it.
    """
    import time

    import pandas as pd

    def ask(texts):
        """Reply, error and latency of every prompt."""
        start = time.perf_counter()
        try:
            replies, error = list(predict(texts)), None
            if len(replies) != len(texts):
                raise ValueError(f"{len(replies)} replies to {len(texts)} prompts")
            if len(texts) == 1 and replies[0] is None:
                raise ValueError("the model returned nothing")
        except Exception as exc:  # a model failure is data, not a job failure
            if len(texts) > 1:
                return [answer for text in texts for answer in ask([text])]
            replies, error = [None] * len(texts), f"{type(exc).__name__}: {exc}"
        per_row = 1000.0 * (time.perf_counter() - start) / max(len(texts), 1)
        return [(reply, error, per_row) for reply in replies]

    def run(batches):
        for pdf in batches:
            prompts, size = pdf["prompt"].tolist(), batch_size or max(1, len(pdf))
            answers = [answer for at in range(0, len(prompts), size) for answer in ask(prompts[at : at + size])]
            answers = pd.DataFrame(answers, columns=["reply_text", "error_message", "latency_ms"], index=pdf.index)
            yield pd.concat([pdf[[*SCENARIO, "prompt"]], answers], axis=1)

    return prompts.mapInPandas(run, SCORED_SCHEMA)


# ---------------------------------------------------------------- log rows of a decision run

def action_log_rows(decisions: DataFrame, run_id: str, recorded_at: Column) -> DataFrame:
    """One PENDING inventory action per decision, keyed by a deterministic action id."""
    return decisions.select(
        *SCENARIO, F.xxhash64(F.lit(run_id), *SCENARIO).alias("action_id"),
        F.lit("inventory").alias("entity_type"), item_number("item_id").alias("entity_id"),
        F.col("action").alias("action_type"), F.col("reasoning").alias("recommendation_reason"),
        recorded_at.alias("recommendation_timestamp"), F.lit("PENDING").alias("action_status"),
        F.lit(None).cast("timestamp").alias("resolved_timestamp"))


def tool_log_rows(explanations: DataFrame, run_id: str, recorded_at: Column) -> DataFrame:
    """One lookup-call row per scenario and lookup tool, also where a lookup found nothing."""
    rows = explanations.select(*SCENARIO, F.explode(F.array(*map(F.lit, TOOLS))).alias("tool_name"))
    supplier_tool = F.col("tool_name") == TOOLS[1]
    return rows.select(
        *SCENARIO, F.xxhash64(F.lit(run_id), *SCENARIO, "tool_name").alias("tool_execution_id"),
        F.lit(run_id).alias("run_id"), "tool_name",
        F.when(supplier_tool, "supplier").otherwise("product").alias("entity_type"),
        F.when(supplier_tool, supplier_number("supplier_code"))
        .otherwise(item_number("item_id")).alias("entity_id"),
        recorded_at.alias("execution_start_timestamp"), recorded_at.alias("execution_end_timestamp"),
        F.lit(None).cast("double").alias("execution_duration_ms"), F.lit(True).alias("success_flag"),
        F.lit(None).cast("string").alias("error_message"))


def explanation_rows(explanations: DataFrame, recorded_at: Column) -> DataFrame:
    """Explanations flattened for the append-only log: arrays and facts as JSON text."""
    return explanations.select(
        "decision_date", "item_id", "store_id", "supplier_code", "decision_source", "engine_status", "decision_version",
        "complexity_score", "action", "confidence", "fallback_occurred", "fallback_reason",
        F.to_json("recent_actions").alias("recent_actions_json"), F.to_json("tools_used").alias("tools_used_json"),
        "facts_json", recorded_at.alias("recorded_at"))
