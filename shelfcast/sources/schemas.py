"""Declared schemas of the raw retail tables.

Inputs are always read against these declarations, never by inference.  The wide
sales table has one INT column per sales day (``d_1`` ... ``d_N``); its schema is
built for the day labels a file actually carries.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

S, I, L, D, TS, DT, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
DAY_COLUMN = re.compile(r"^d_(\d+)$")

CALENDAR = _struct(("date", DT), ("wm_yr_wk", I), ("weekday", S), ("wday", I), ("month", I), ("year", I),
                   ("d", S), ("event_name_1", S), ("event_type_1", S), ("event_name_2", S),
                   ("event_type_2", S), ("snap_CA", I), ("snap_TX", I), ("snap_WI", I))
SELL_PRICES = _struct(("store_id", S), ("item_id", S), ("wm_yr_wk", I), ("sell_price", D))
SUPPLIER_FEED = _struct(("supplier_code", S), ("supplier_name", S), ("supplier_category", S),
                        ("lead_time_days", I), ("risk_score", D), ("supplier_status", S),
                        ("feed_date", DT), ("ingested_at", TS))
ITEM_SUPPLIERS = _struct(("item_id", S), ("supplier_code", S), ("supplier_rank", I), ("valid_from", DT))
STORE_STOCK = _struct(("item_id", S), ("store_id", S), ("dc_code", S), ("snapshot_date", DT),
                      ("inventory_qty", I), ("days_of_cover", D), ("loaded_at", TS))
PURCHASE_ORDERS = _struct(("po_number", S), ("supplier_code", S), ("dc_code", S), ("item_id", S),
                          ("ordered_qty", I), ("received_qty", I), ("lead_time_days", I), ("order_date", DT),
                          ("expected_delivery_date", DT), ("actual_delivery_date", DT), ("po_status", S),
                          ("updated_at", TS))
SUPPLIER_DISRUPTIONS = _struct(("disruption_id", L), ("supplier_code", S), ("disruption_type", S),
                               ("disruption_start_date", DT), ("disruption_end_date", DT),
                               ("severity_score", D), ("delay_days", I), ("disruption_status", S),
                               ("reported_at", TS))
AGENT_RUNS = _struct(("run_id", S), ("agent_name", S), ("trigger_type", S), ("run_timestamp", TS),
                     ("event_timestamp", TS), ("run_status", S), ("execution_duration_ms", D),
                     ("recommendations_generated", I), ("recommendations_accepted", I),
                     ("recommendations_rejected", I), ("error_message", S))
TOOL_CALLS = _struct(("tool_execution_id", L), ("run_id", S), ("tool_name", S), ("entity_type", S),
                     ("entity_id", L), ("execution_start_timestamp", TS), ("execution_end_timestamp", TS),
                     ("execution_duration_ms", D), ("success_flag", B), ("error_message", S))
AGENT_ACTIONS = _struct(("action_id", L), ("entity_type", S), ("entity_id", L), ("action_type", S),
                        ("recommendation_reason", S), ("recommendation_timestamp", TS), ("action_status", S),
                        ("resolved_timestamp", TS))
MODEL_REPLIES = _struct(("reply_id", L), ("run_id", S), ("item_id", S), ("store_id", S),
                        ("requested_at", TS), ("latency_ms", D), ("error_message", S), ("reply_text", S))

STAGE_RUNS = _struct(("stage_run_id", L), ("pipeline", S), ("stage", S), ("started_at", TS), ("finished_at", TS),
                     ("records_processed", L), ("records_failed", L), ("status", S))

FIXED = {
    "retail_calendar": CALENDAR,
    "sell_prices": SELL_PRICES,
    "supplier_feed": SUPPLIER_FEED,
    "item_suppliers": ITEM_SUPPLIERS,
    "store_stock": STORE_STOCK,
    "purchase_orders": PURCHASE_ORDERS,
    "supplier_disruptions": SUPPLIER_DISRUPTIONS,
    "agent_runs": AGENT_RUNS,
    "tool_calls": TOOL_CALLS,
    "agent_actions": AGENT_ACTIONS,
    "model_replies": MODEL_REPLIES,
    "stage_runs": STAGE_RUNS,
}


def day_columns(names: list[str]) -> list[str]:
    """The ``d_<k>`` day columns among ``names``, in day order."""
    days = [n for n in names if DAY_COLUMN.match(n)]
    return sorted(days, key=lambda n: int(DAY_COLUMN.match(n).group(1)))


def sales_wide_schema(names: list[str]) -> T.StructType:
    """Declared schema of the wide sales table for the day columns it carries."""
    return _struct(*[(c, S) for c in SALES_ID_COLUMNS], *[(d, I) for d in day_columns(names)])
