"""DuckDB SQL stating what queries return, over the raw tables registered as views by name.

These are independent, single-node statements of the queries' results, written in
plain SQL with window functions; the tests run them over small tables and compare
with the Spark plans.  Shared steps are CTE fragments composed per query.
"""

from __future__ import annotations

# silver: one row per item, store and calendar day from distinct wide rows
SILVER_SALES_CTES = """
cal AS (SELECT DISTINCT ON (date) * FROM retail_calendar ORDER BY date),
wide AS (SELECT DISTINCT * FROM sales_wide),
long_raw AS (SELECT item_id, store_id, dept_id, cat_id, state_id, d, sales_qty
             FROM wide UNPIVOT INCLUDE NULLS (sales_qty FOR d IN (COLUMNS('^d_[0-9]+$')))),
daily AS (SELECT l.item_id, l.store_id, c.date, CAST(SUM(l.sales_qty) AS INTEGER) AS sales_qty,
                 MIN(l.dept_id) AS dept_id, MIN(l.cat_id) AS cat_id, MIN(l.state_id) AS state_id,
                 ANY_VALUE(c.wm_yr_wk) AS wm_yr_wk
          FROM long_raw l JOIN cal c ON l.d = c.d
          GROUP BY l.item_id, l.store_id, c.date),
as_of AS (SELECT MAX(date) AS as_of FROM daily)
"""

# per-series daily features, next-day target and expanding statistics
FEATURE_CTES = """
q AS (SELECT item_id, store_id, date, COALESCE(sales_qty, 0) AS q FROM daily),
feat AS (
  SELECT item_id, store_id, date, q AS sales_qty,
         LAG(q) OVER w AS previous_day_sales_qty,
         CAST(q - LAG(q) OVER w AS DOUBLE) AS sales_velocity,
         CAST(SUM(q) OVER w7 AS DOUBLE) AS rolling_7d_sales, AVG(q) OVER w7 AS rolling_7d_avg,
         STDDEV_SAMP(q) OVER w7 AS rolling_7d_stddev,
         CAST(SUM(q) OVER w30 AS DOUBLE) AS rolling_30d_sales, AVG(q) OVER w30 AS rolling_30d_avg,
         STDDEV_SAMP(q) OVER w30 AS rolling_30d_stddev,
         AVG(q) OVER wx AS expanding_avg, STDDEV_SAMP(q) OVER wx AS expanding_stddev,
         LEAD(q) OVER w AS target
  FROM q
  WINDOW w AS (PARTITION BY item_id, store_id ORDER BY date),
         w7 AS (PARTITION BY item_id, store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY item_id, store_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         wx AS (PARTITION BY item_id, store_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
training AS (
  SELECT item_id, store_id, date, target, rolling_7d_avg, rolling_7d_stddev, rolling_30d_avg, rolling_30d_stddev,
         sales_velocity, expanding_avg, expanding_stddev,
         CASE WHEN expanding_avg <> 0 THEN expanding_stddev / expanding_avg END AS expanding_cv
  FROM feat WHERE target IS NOT NULL),
preds AS (
  SELECT item_id, store_id, date + INTERVAL 1 DAY AS forecast_date, 'BASELINE_7D_AVG' AS model_name,
         rolling_7d_avg AS predicted_demand, CAST(target AS DOUBLE) AS actual FROM training
  UNION ALL
  SELECT item_id, store_id, date + INTERVAL 1 DAY, 'WEIGHTED_7D_30D', 0.7 * rolling_7d_avg + 0.3 * rolling_30d_avg,
         CAST(target AS DOUBLE) FROM training),
metrics0 AS (
  SELECT model_name, COUNT(*) AS n, AVG(ABS(actual - predicted_demand)) AS mae,
         SQRT(AVG((actual - predicted_demand) * (actual - predicted_demand))) AS rmse,
         AVG(CASE WHEN actual <> 0 THEN ABS((actual - predicted_demand) / actual) END) AS mape,
         CASE WHEN SUM(ABS(actual)) <> 0 THEN SUM(ABS(actual - predicted_demand)) / SUM(ABS(actual)) END AS wmape
  FROM preds GROUP BY model_name),
metrics AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY wmape ASC NULLS LAST, model_name) AS INTEGER) AS rank
  FROM metrics0),
outlook AS (
  SELECT item_id, store_id, AVG(predicted_demand) AS forecast_daily_demand FROM preds
  WHERE model_name = (SELECT model_name FROM metrics WHERE rank = 1) GROUP BY item_id, store_id)
"""

# latest stock row per series on or before the reporting date
STOCK_CTES = """
latest_stock AS (
  SELECT * FROM (
    SELECT s.*, ROW_NUMBER() OVER (PARTITION BY item_id, store_id
                                   ORDER BY snapshot_date DESC, loaded_at DESC, inventory_qty DESC,
                                            days_of_cover DESC NULLS LAST, dc_code ASC NULLS LAST) AS rn
    FROM store_stock s WHERE snapshot_date <= (SELECT as_of FROM as_of)) WHERE rn = 1)
"""

# current order states, current suppliers and supplier risk
SUPPLY_CTES = """
po AS (
  SELECT *, actual_delivery_date - expected_delivery_date AS delay_days,
         actual_delivery_date IS NULL AND po_status <> 'CANCELLED' AS is_open
  FROM (SELECT p.*, ROW_NUMBER() OVER (
          PARTITION BY po_number ORDER BY updated_at DESC,
          CASE WHEN po_status IN ('RECEIVED', 'PARTIAL', 'CANCELLED') THEN 2 WHEN po_status = 'SHIPPED' THEN 1 ELSE 0 END DESC) AS rn
        FROM purchase_orders p) WHERE rn = 1),
delays AS (
  SELECT supplier_code, COUNT(*) FILTER (WHERE delay_days > 0) AS delayed_pos, COUNT(*) AS total_pos,
         COUNT(*) FILTER (WHERE delay_days > 0) / COUNT(*) AS delay_frequency, AVG(delay_days) AS avg_delay_days
  FROM po GROUP BY supplier_code),
sup AS (
  SELECT * FROM (
    SELECT f.*, ROW_NUMBER() OVER (PARTITION BY supplier_code ORDER BY ingested_at DESC, risk_score ASC,
                                   supplier_name ASC, lead_time_days ASC) AS rn
    FROM supplier_feed f WHERE feed_date = (SELECT MAX(feed_date) FROM supplier_feed)) WHERE rn = 1),
dis AS (SELECT supplier_code, COUNT(DISTINCT disruption_id) AS disruption_count,
               AVG(delay_days) AS avg_delay_days
        FROM (SELECT DISTINCT disruption_id, supplier_code, delay_days FROM supplier_disruptions)
        GROUP BY supplier_code),
snap AS (
  SELECT s.supplier_code, s.risk_score, s.lead_time_days, COALESCE(d.disruption_count, 0) AS disruption_count,
         CASE WHEN COALESCE(d.disruption_count, 0) > 0 THEN 0.8 ELSE 0.1 END AS disruption_probability,
         CASE WHEN s.lead_time_days > 10 THEN 0.8 WHEN s.lead_time_days > 7 THEN 0.5 ELSE 0.2 END AS lead_time_risk
  FROM sup s LEFT JOIN dis d USING (supplier_code)),
srisk AS (
  SELECT *, CASE WHEN supplier_risk_score > 0.8 THEN 'CRITICAL' WHEN supplier_risk_score > 0.6 THEN 'HIGH'
                 WHEN supplier_risk_score > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM (SELECT snap.*, COALESCE(dl.delay_frequency, 0.0) AS delay_frequency,
               1 - COALESCE(dl.delay_frequency, 0.0) AS reliability_score,
               ROUND(0.5 * disruption_probability + 0.3 * COALESCE(dl.delay_frequency, 0.0) + 0.2 * lead_time_risk, 9)
                 AS supplier_risk_score
        FROM snap LEFT JOIN delays dl USING (supplier_code)))
"""

RISK_CTES = """
irisk AS (
  SELECT s.item_id, s.store_id, s.inventory_qty, s.days_of_cover, o.forecast_daily_demand,
         o.forecast_daily_demand * 7 AS forecast_7d, o.forecast_daily_demand * 14 AS forecast_14d,
         o.forecast_daily_demand * 30 AS forecast_30d,
         CASE WHEN o.forecast_daily_demand > 0 THEN s.inventory_qty / o.forecast_daily_demand END
           AS projected_days_to_stockout,
         7 * o.forecast_daily_demand AS safety_stock
  FROM latest_stock s JOIN outlook o USING (item_id, store_id)),
inv_risk AS (
  SELECT *, CASE WHEN ROUND(projected_days_to_stockout, 9) < 7 THEN 'CRITICAL'
                 WHEN ROUND(projected_days_to_stockout, 9) < 14 THEN 'HIGH'
                 WHEN ROUND(projected_days_to_stockout, 9) < 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM irisk),
pairs AS (SELECT DISTINCT item_id, supplier_code FROM purchase_orders),
recs AS (
  SELECT r.item_id, r.store_id, p.supplier_code, r.projected_days_to_stockout, r.risk_level,
         CASE WHEN r.projected_days_to_stockout < 7 THEN 'EXPEDITE_PO'
              WHEN sr.risk_level IN ('HIGH', 'CRITICAL') THEN 'SUPPLIER_ALERT'
              WHEN r.projected_days_to_stockout < 30 THEN 'REORDER' ELSE 'NO_ACTION' END AS recommendation_type,
         GREATEST(0.0, r.forecast_30d + r.safety_stock - r.inventory_qty) AS recommended_order_qty,
         CASE WHEN r.projected_days_to_stockout IS NULL THEN 0.0
              ELSE LEAST(100.0, GREATEST(0.0, 100 - r.projected_days_to_stockout)) END AS urgency_score,
         'OPEN' AS recommendation_status, sr.supplier_risk_score
  FROM inv_risk r LEFT JOIN pairs p USING (item_id) LEFT JOIN srisk sr ON sr.supplier_code = p.supplier_code),
outcomes AS (
  SELECT item_id, store_id, supplier_code, recommendation_type, projected_days_to_stockout,
         COALESCE((recommendation_type = 'REORDER' AND projected_days_to_stockout < 30)
                  OR (recommendation_type = 'EXPEDITE_PO' AND projected_days_to_stockout < 14), FALSE)
           AS stockout_prevented,
         recommendation_type = 'REORDER' AS inventory_reduced,
         COALESCE(recommendation_type = 'SUPPLIER_ALERT' AND supplier_risk_score > 0.6, FALSE)
           AS supplier_issue_mitigated
  FROM recs)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


CHAIN = _with(SILVER_SALES_CTES, FEATURE_CTES, STOCK_CTES, SUPPLY_CTES, RISK_CTES)
SALES = _with(SILVER_SALES_CTES)
FEATURES = _with(SILVER_SALES_CTES, FEATURE_CTES)
STOCK = _with(SILVER_SALES_CTES, STOCK_CTES)
SUPPLY = _with(SUPPLY_CTES)

SILVER_SALES_SQL = SALES + "SELECT item_id, store_id, date, dept_id, cat_id, state_id, sales_qty FROM daily"

PRICE_NORMALIZE_SQL = """
SELECT p.item_id, p.store_id, p.wm_yr_wk, MAX(p.sell_price) AS sell_price
FROM sell_prices p SEMI JOIN (SELECT DISTINCT item_id, store_id FROM sales_wide) s
  ON p.item_id = s.item_id AND p.store_id = s.store_id
WHERE p.sell_price > 0
GROUP BY p.item_id, p.store_id, p.wm_yr_wk
"""

FEATURE_STORE_SQL = FEATURES + """SELECT item_id, store_id, date, CAST(sales_qty AS INTEGER) AS sales_qty,
  CAST(previous_day_sales_qty AS INTEGER) AS previous_day_sales_qty, sales_velocity, rolling_7d_sales,
  rolling_7d_avg, rolling_7d_stddev, rolling_30d_sales, rolling_30d_avg, rolling_30d_stddev FROM feat"""

TRAINING_SET_SQL = FEATURES + "SELECT * REPLACE (CAST(target AS INTEGER) AS target) FROM training"

FORECAST_RUN_SQL = FEATURES + """SELECT item_id, store_id, CAST(forecast_date AS DATE) AS forecast_date, model_name,
  1 AS forecast_horizon_days, predicted_demand FROM preds"""

FORECAST_EVALUATION_SQL = FEATURES + "SELECT *, rank = 1 AS is_active FROM metrics"

PREDICTION_ERRORS_SQL = FEATURES + """SELECT item_id, store_id, CAST(forecast_date AS DATE) AS forecast_date, model_name,
  actual, predicted_demand, ABS(actual - predicted_demand) AS abs_error,
  (actual - predicted_demand) * (actual - predicted_demand) AS squared_error,
  CASE WHEN actual <> 0 THEN ABS(actual - predicted_demand) / ABS(actual) END AS relative_error FROM preds"""

FORECAST_MAE_BY_ITEM_SQL = FEATURES + """SELECT item_id, model_name, COUNT(*) AS n,
  AVG(ABS(actual - predicted_demand)) AS mae FROM preds GROUP BY item_id, model_name"""

FORECAST_MAE_BY_STORE_SQL = FEATURES + """SELECT store_id, model_name, COUNT(*) AS n,
  AVG(ABS(actual - predicted_demand)) AS mae FROM preds GROUP BY store_id, model_name"""

LATEST_ACTUALS_SQL = FEATURES + """SELECT item_id, store_id, CAST(MAX(date) + INTERVAL 1 DAY AS DATE) AS target_date,
  CAST(ARG_MAX(target, date) AS INTEGER) AS actual FROM training GROUP BY item_id, store_id"""

DEMAND_VARIABILITY_SQL = SALES + """SELECT item_id, store_id, AVG(COALESCE(sales_qty, 0)) AS avg_daily_sales,
  STDDEV_SAMP(COALESCE(sales_qty, 0)) AS demand_stddev,
  CASE WHEN AVG(COALESCE(sales_qty, 0)) <> 0
       THEN STDDEV_SAMP(COALESCE(sales_qty, 0)) / AVG(COALESCE(sales_qty, 0)) END AS coefficient_of_variation
FROM daily GROUP BY item_id, store_id"""

INVENTORY_TURNOVER_SQL = SALES + """SELECT u.item_id, u.store_id, u.units_sold, s.avg_inventory_qty,
  CASE WHEN s.avg_inventory_qty <> 0 THEN u.units_sold / s.avg_inventory_qty END AS inventory_turnover_ratio
FROM (SELECT item_id, store_id, CAST(SUM(COALESCE(sales_qty, 0)) AS BIGINT) AS units_sold FROM daily
      GROUP BY item_id, store_id) u
JOIN (SELECT item_id, store_id, AVG(inventory_qty) AS avg_inventory_qty FROM (SELECT DISTINCT * FROM store_stock)
      GROUP BY item_id, store_id) s USING (item_id, store_id)"""

INVENTORY_RISK_SQL = CHAIN + """SELECT item_id, store_id, inventory_qty, days_of_cover, forecast_daily_demand, forecast_7d,
  forecast_14d, forecast_30d, projected_days_to_stockout, safety_stock, risk_level FROM inv_risk"""

SUPPLIER_RISK_SQL = SUPPLY + """SELECT supplier_code, lead_time_days, disruption_probability, lead_time_risk,
  delay_frequency, reliability_score, supplier_risk_score, risk_level FROM srisk"""

REPLENISHMENT_SQL = CHAIN + """SELECT item_id, store_id, supplier_code, projected_days_to_stockout, risk_level,
  recommendation_type, recommended_order_qty, urgency_score, recommendation_status FROM recs"""

RECOMMENDATION_EVALUATION_SQL = CHAIN + """SELECT item_id, store_id, supplier_code, recommendation_type,
  stockout_prevented, inventory_reduced, supplier_issue_mitigated,
  CASE WHEN stockout_prevented OR supplier_issue_mitigated THEN 'SUCCESS' ELSE 'NO_IMPACT' END AS outcome_status
FROM outcomes"""

RECOMMENDATION_SCORECARD_SQL = CHAIN + """SELECT COUNT(*) AS total_recommendations,
  COUNT(*) FILTER (WHERE recommendation_type = 'EXPEDITE_PO') AS expedite_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'SUPPLIER_ALERT') AS alert_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'REORDER') AS reorder_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'NO_ACTION') AS no_action_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'REORDER' AND projected_days_to_stockout < 30) AS stockouts_prevented,
  COUNT(*) - COUNT(*) FILTER (WHERE recommendation_type = 'REORDER' AND projected_days_to_stockout < 30)
    AS false_positives,
  CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE recommendation_type = 'REORDER'
    AND projected_days_to_stockout < 30) / COUNT(*) END AS precision,
  CASE WHEN COUNT(*) FILTER (WHERE projected_days_to_stockout < 30) > 0 THEN
    COUNT(*) FILTER (WHERE recommendation_type = 'REORDER' AND projected_days_to_stockout < 30)
    / COUNT(*) FILTER (WHERE projected_days_to_stockout < 30) END AS recall
FROM recs"""

OUTCOME_METRICS_SQL = CHAIN + """SELECT COUNT(*) AS total_recommendations,
  COUNT(*) FILTER (WHERE recommendation_type = 'REORDER') AS reorder_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'EXPEDITE_PO') AS expedite_count,
  COUNT(*) FILTER (WHERE recommendation_type = 'SUPPLIER_ALERT') AS alert_count,
  COUNT(*) FILTER (WHERE stockout_prevented) AS stockouts_prevented,
  COUNT(*) FILTER (WHERE NOT (stockout_prevented OR supplier_issue_mitigated)) AS false_positives,
  CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE stockout_prevented) / COUNT(*) END AS precision,
  CASE WHEN COUNT(*) FILTER (WHERE projected_days_to_stockout < 30) > 0 THEN
    COUNT(*) FILTER (WHERE stockout_prevented) / COUNT(*) FILTER (WHERE projected_days_to_stockout < 30) END AS recall
FROM outcomes"""

PURCHASE_ORDER_STATE_SQL = SUPPLY + """SELECT po_number, supplier_code, dc_code, item_id, ordered_qty, received_qty,
  lead_time_days, order_date, expected_delivery_date, actual_delivery_date, po_status, updated_at,
  CAST(delay_days AS INTEGER) AS delay_days, is_open FROM po"""

SUPPLIER_PERFORMANCE_SQL = SUPPLY + """SELECT supplier_code, CAST(DATE_TRUNC('month', order_date) AS DATE) AS order_month,
  COUNT(*) AS orders, COUNT(*) FILTER (po_status = 'CANCELLED') AS cancelled_orders, COUNT(actual_delivery_date) AS delivered_orders,
  AVG(CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1.0 ELSE 0.0 END) FILTER (actual_delivery_date IS NOT NULL) AS on_time_rate,
  AVG(actual_delivery_date - order_date) AS avg_lead_time_days,
  SUM(COALESCE(received_qty, 0)) FILTER (actual_delivery_date IS NOT NULL)
    / NULLIF(SUM(ordered_qty) FILTER (actual_delivery_date IS NOT NULL), 0)::DOUBLE AS received_share
FROM po GROUP BY ALL"""

PIPELINE_HEALTH_SQL = """WITH days AS (
  SELECT pipeline AS pipeline_name, CAST(started_at AS DATE) AS execution_date,
    CAST(COALESCE(SUM(records_processed), 0) AS BIGINT) AS records_processed,
    CAST(COALESCE(SUM(records_failed), 0) AS BIGINT) AS failed_records,
    COALESCE(SUM(EPOCH_US(finished_at) - EPOCH_US(started_at)), 0) / 1e6 AS runtime_seconds
  FROM (SELECT DISTINCT * FROM stage_runs) GROUP BY ALL)
SELECT *, 1 - failed_records / NULLIF(records_processed, 0)::DOUBLE AS quality_score,
  CASE WHEN records_processed > 0 AND 100 * failed_records <= records_processed THEN 'HEALTHY' ELSE 'DEGRADED' END AS health_status
FROM days"""

SUPPLIER_DELAY_SQL = SUPPLY + "SELECT supplier_code, delayed_pos, total_pos, delay_frequency, avg_delay_days FROM delays"

SUPPLIER_SNAPSHOT_SQL = SUPPLY + """SELECT supplier_code, risk_score, lead_time_days, disruption_count,
  disruption_probability, lead_time_risk FROM snap"""

SUPPLIER_RISK_REPORT_SQL = SUPPLY + """SELECT s.supplier_code, s.risk_score, COALESCE(d.disruption_count, 0) AS disruption_count,
  d.avg_delay_days, COALESCE(o.open_purchase_orders, 0) AS open_purchase_orders,
  COALESCE(o.impacted_products, 0) AS impacted_products,
  CASE WHEN s.risk_score > 0.8 THEN 'CRITICAL' WHEN s.risk_score > 0.6 THEN 'HIGH'
       WHEN s.risk_score > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS supplier_risk_level
FROM sup s LEFT JOIN dis d USING (supplier_code)
LEFT JOIN (SELECT supplier_code, COUNT(*) AS open_purchase_orders, COUNT(DISTINCT item_id) AS impacted_products
           FROM po WHERE is_open GROUP BY supplier_code) o USING (supplier_code)"""

TOP_RISK_SUPPLIERS_SQL = SUPPLY + """SELECT CAST(ROW_NUMBER() OVER (ORDER BY risk_score DESC, supplier_code) AS INTEGER) AS rank,
  supplier_code, risk_score FROM sup ORDER BY risk_score DESC, supplier_code LIMIT 10"""

INVENTORY_HEALTH_SQL = STOCK + """SELECT (SELECT as_of FROM as_of) AS snapshot_date, item_id, store_id, inventory_qty,
  days_of_cover,
  CASE WHEN days_of_cover IS NULL THEN NULL WHEN days_of_cover >= 38 THEN 100.0 WHEN days_of_cover >= 37 THEN 75.0
       WHEN days_of_cover >= 36 THEN 50.0 ELSE 25.0 END AS inventory_health_score,
  CASE WHEN days_of_cover < 36 THEN 'CRITICAL' WHEN days_of_cover < 37 THEN 'HIGH'
       WHEN days_of_cover < 38 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM latest_stock"""

STOCKOUT_PROBABILITY_SQL = STOCK + """SELECT item_id, store_id, inventory_qty, days_of_cover,
  CASE WHEN days_of_cover <> 0 THEN inventory_qty / days_of_cover * 7 END AS forecast_demand,
  CASE WHEN days_of_cover < 36 THEN 0.95 WHEN days_of_cover < 37 THEN 0.70 WHEN days_of_cover < 38 THEN 0.40
       ELSE 0.10 END AS stockout_probability
FROM latest_stock"""

STOCKOUT_RISK_REPORT_SQL = STOCK + """SELECT item_id, store_id, inventory_qty,
  CASE WHEN days_of_cover <> 0 THEN inventory_qty / days_of_cover * 7 END AS forecast_demand_7d, days_of_cover,
  CASE WHEN days_of_cover < 7 THEN 0.95 WHEN days_of_cover < 14 THEN 0.70 WHEN days_of_cover < 30 THEN 0.40
       ELSE 0.10 END AS stockout_probability,
  CASE WHEN days_of_cover < 7 THEN 'CRITICAL' WHEN days_of_cover < 14 THEN 'HIGH' WHEN days_of_cover < 30 THEN 'MEDIUM'
       ELSE 'LOW' END AS risk_level
FROM latest_stock"""

REPLENISHMENT_CANDIDATES_SQL = STOCK + """SELECT item_id, store_id, dc_code, inventory_qty, 38.0 AS reorder_point,
  CASE WHEN days_of_cover = 0 THEN 0.0 ELSE GREATEST(0.0, (38 - days_of_cover) * inventory_qty / days_of_cover) END
    AS recommended_order_qty,
  CASE WHEN days_of_cover < 36 THEN 100.0 ELSE 50.0 END AS urgency_score, 'REORDER' AS recommendation_type
FROM latest_stock WHERE days_of_cover < 37"""

PRICE_CHANGE_SQL = "WITH p AS (" + PRICE_NORMALIZE_SQL + """)
SELECT item_id, store_id, wm_yr_wk, sell_price AS current_price,
  LAG(sell_price) OVER w AS previous_price,
  (sell_price - LAG(sell_price) OVER w) / LAG(sell_price) OVER w AS price_change_pct
FROM p WINDOW w AS (PARTITION BY item_id, store_id ORDER BY wm_yr_wk)"""

CALENDAR_FEATURES_SQL = """SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS calendar_key, d, wm_yr_wk,
  CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  dayofweek(date) IN (0, 6) AS is_weekend, event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL AS is_holiday,
  snap_CA = 1 AS snap_ca, snap_TX = 1 AS snap_tx, snap_WI = 1 AS snap_wi
FROM (SELECT DISTINCT ON (date) * FROM retail_calendar ORDER BY date)"""

RUN_STATE_SQL = """SELECT f.run_id, f.agent_name, f.trigger_type, f.run_timestamp, l.run_status, l.execution_duration_ms,
  l.recommendations_generated, l.recommendations_accepted, l.recommendations_rejected, l.error_message,
  l.run_status = 'RUNNING' AND f.run_timestamp < (SELECT MAX(event_timestamp) FROM agent_runs) - INTERVAL 1 HOUR
    AS is_stale
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY event_timestamp,
        run_timestamp, agent_name, trigger_type) AS rn FROM agent_runs) WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY event_timestamp DESC,
        CASE WHEN run_status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC) AS rn FROM agent_runs) WHERE rn = 1) l
USING (run_id)"""

TOOL_METRICS_SQL = """SELECT tool_name, COUNT(*) AS total_calls, COUNT(*) FILTER (WHERE success_flag) AS successful_calls,
  COUNT(*) FILTER (WHERE NOT success_flag) AS failed_calls,
  COUNT(*) FILTER (WHERE success_flag) / COUNT(*) AS success_rate,
  AVG(COALESCE(execution_duration_ms, 0)) AS avg_latency_ms, MIN(COALESCE(execution_duration_ms, 0)) AS min_latency_ms,
  MAX(COALESCE(execution_duration_ms, 0)) AS max_latency_ms
FROM tool_calls GROUP BY tool_name"""

ACTION_EFFECTIVENESS_SQL = """SELECT action_type, COUNT(*) AS recommendations_generated,
  COUNT(resolved_timestamp) AS recommendations_completed,
  COUNT(*) FILTER (WHERE resolved_timestamp IS NOT NULL AND UPPER(action_status) IN ('ACCEPTED', 'APPROVED'))
    AS recommendations_successful,
  CASE WHEN COUNT(resolved_timestamp) > 0 THEN COUNT(*) FILTER (WHERE resolved_timestamp IS NOT NULL
    AND UPPER(action_status) IN ('ACCEPTED', 'APPROVED')) / COUNT(resolved_timestamp) END AS success_rate,
  AVG(epoch_us(resolved_timestamp) - epoch_us(recommendation_timestamp)) / 86400000000.0 AS avg_resolution_days
FROM agent_actions GROUP BY action_type"""

OPEN_RECOMMENDATIONS_SQL = """SELECT action_id, action_type, entity_type, entity_id, recommendation_reason,
  recommendation_timestamp, action_status,
  CAST(CAST((SELECT MAX(recommendation_timestamp) FROM agent_actions) AS DATE)
       - CAST(recommendation_timestamp AS DATE) AS INTEGER) AS age_days
FROM agent_actions WHERE action_status = 'PENDING' AND resolved_timestamp IS NULL"""

ACTION_FACT_SQL = """SELECT action_id, action_type, entity_type, entity_id,
  CASE WHEN UPPER(action_status) = 'APPROVED' THEN 'ACCEPTED' ELSE UPPER(action_status) END AS action_status,
  recommendation_timestamp, resolved_timestamp,
  (epoch_us(resolved_timestamp) - epoch_us(recommendation_timestamp)) / 86400000000.0 AS resolution_days,
  CAST(strftime(CAST(recommendation_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS calendar_key
FROM agent_actions"""

DISRUPTION_FACT_SQL = SALES + """SELECT disruption_id, supplier_code, disruption_type, disruption_start_date,
  disruption_end_date, severity_score, delay_days, disruption_status,
  CAST(disruption_end_date - disruption_start_date AS INTEGER) AS duration_days,
  disruption_start_date <= (SELECT as_of FROM as_of)
    AND (disruption_end_date IS NULL OR disruption_end_date >= (SELECT as_of FROM as_of)) AS active_at_as_of
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY disruption_id ORDER BY reported_at DESC, severity_score DESC,
        delay_days DESC, supplier_code) AS rn
      FROM supplier_disruptions WHERE supplier_code IN (SELECT supplier_code FROM supplier_feed)) WHERE rn = 1"""

INVENTORY_FACT_SQL = """SELECT item_id, store_id, snapshot_date,
  CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS calendar_key, dc_code, inventory_qty, days_of_cover
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id, store_id, snapshot_date ORDER BY loaded_at DESC,
        inventory_qty DESC, days_of_cover DESC NULLS LAST, dc_code NULLS LAST) AS rn
      FROM store_stock WHERE item_id IN (SELECT item_id FROM sales_wide) AND store_id IN (SELECT store_id FROM sales_wide))
WHERE rn = 1"""

PRODUCT_DIMENSION_SQL = SALES + """, items AS (SELECT item_id, MIN(UPPER(TRIM(dept_id))) AS dept_id,
  MIN(UPPER(TRIM(cat_id))) AS cat_id FROM sales_wide GROUP BY item_id),
valid AS (SELECT * FROM item_suppliers WHERE valid_from <= (SELECT as_of FROM as_of)),
main AS (SELECT item_id, supplier_code FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id
           ORDER BY valid_from DESC, supplier_code) AS rn FROM valid WHERE supplier_rank = 1) WHERE rn = 1),
cnt AS (SELECT item_id, COUNT(DISTINCT supplier_code) AS supplier_count FROM valid GROUP BY item_id)
SELECT i.item_id, i.dept_id, i.cat_id, m.supplier_code, COALESCE(c.supplier_count, 0) AS supplier_count
FROM items i LEFT JOIN main m USING (item_id) LEFT JOIN cnt c USING (item_id)"""

STORE_DIMENSION_SQL = """WITH stores AS (SELECT store_id, MIN(state_id) AS state_id,
  COUNT(DISTINCT item_id) AS series_count FROM sales_wide GROUP BY store_id),
dc AS (SELECT store_id, dc_code FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id
         ORDER BY snapshot_date DESC, loaded_at DESC, dc_code) AS rn FROM store_stock WHERE dc_code IS NOT NULL)
       WHERE rn = 1)
SELECT s.store_id, s.state_id, TRY_CAST(regexp_extract(s.store_id, '(\\d+)', 1) AS BIGINT) AS store_number,
  d.dc_code, regexp_replace(d.dc_code, '^DC_', '') AS dc_region, s.series_count
FROM stores s LEFT JOIN dc d USING (store_id)"""

REORDER_PLAN_SQL = STOCK + """, valid AS (SELECT * FROM item_suppliers WHERE valid_from <= (SELECT as_of FROM as_of)),
main AS (SELECT item_id, supplier_code FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id
           ORDER BY valid_from DESC, supplier_code) AS rn FROM valid WHERE supplier_rank = 1) WHERE rn = 1),
sup AS (SELECT * FROM (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY supplier_code ORDER BY ingested_at DESC,
          risk_score, supplier_name, lead_time_days) AS rn
        FROM supplier_feed f WHERE feed_date = (SELECT MAX(feed_date) FROM supplier_feed)) WHERE rn = 1),
base AS (SELECT s.item_id, s.store_id, m.supplier_code, s.inventory_qty, u.lead_time_days,
           s.inventory_qty / GREATEST(COALESCE(s.days_of_cover, 1.0), 1.0) * (u.lead_time_days + 25) AS reorder_point
         FROM latest_stock s JOIN main m USING (item_id) JOIN sup u ON u.supplier_code = m.supplier_code
         WHERE u.lead_time_days IS NOT NULL)
SELECT item_id, store_id, supplier_code, inventory_qty, reorder_point,
  CAST(FLOOR(3 * reorder_point) AS BIGINT) AS order_qty, (SELECT as_of FROM as_of) AS order_date,
  CAST((SELECT as_of FROM as_of) + lead_time_days * INTERVAL 1 DAY AS DATE) AS expected_delivery_date
FROM base WHERE inventory_qty < reorder_point"""

RUN_METRICS_SQL = "WITH runs AS (" + RUN_STATE_SQL + """)
SELECT agent_name, COUNT(*) AS total_runs, COUNT(*) FILTER (WHERE run_status = 'SUCCESS') AS successful_runs,
  COUNT(*) FILTER (WHERE run_status = 'FAILED') AS failed_runs,
  COUNT(*) FILTER (WHERE run_status = 'SUCCESS') / COUNT(*) AS success_rate,
  AVG(execution_duration_ms) AS avg_duration_ms,
  CAST(SUM(COALESCE(recommendations_generated, 0)) AS BIGINT) AS recommendations_generated,
  CAST(SUM(COALESCE(recommendations_accepted, 0)) AS BIGINT) AS recommendations_accepted,
  COALESCE(CAST(SUM(COALESCE(recommendations_accepted, 0)) AS DOUBLE)
           / NULLIF(SUM(COALESCE(recommendations_generated, 0)), 0), 0.0) AS acceptance_rate
FROM runs GROUP BY agent_name"""

STAR_SALES_FACT_SQL = _with(SILVER_SALES_CTES, "prices AS (" + PRICE_NORMALIZE_SQL + ")") + """
SELECT d.item_id, d.store_id, d.date, CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS calendar_key, d.sales_qty,
  d.sales_qty * p.sell_price AS sales_revenue
FROM daily d LEFT JOIN prices p ON p.item_id = d.item_id AND p.store_id = d.store_id AND p.wm_yr_wk = d.wm_yr_wk"""

HIERARCHY_STATS_SQL = SALES + """, cats AS (SELECT item_id, MIN(UPPER(TRIM(cat_id))) AS cat_id FROM sales_wide GROUP BY item_id),
rows AS (SELECT d.item_id, d.store_id, d.date, COALESCE(d.sales_qty, 0) AS q, c.cat_id
         FROM daily d LEFT JOIN cats c USING (item_id)),
per_day AS (
  SELECT CASE WHEN GROUPING(item_id) = 0 THEN 'item' WHEN GROUPING(cat_id) = 0 THEN 'category'
              WHEN GROUPING(store_id) = 0 THEN 'store' ELSE 'total' END AS level,
         COALESCE(item_id, cat_id, store_id) AS level_value, date, SUM(q) AS units
  FROM rows GROUP BY GROUPING SETS ((item_id, date), (cat_id, date), (store_id, date), (date))),
counts AS (
  SELECT CASE WHEN GROUPING(item_id) = 0 THEN 'item' WHEN GROUPING(cat_id) = 0 THEN 'category'
              WHEN GROUPING(store_id) = 0 THEN 'store' ELSE 'total' END AS level,
         COALESCE(item_id, cat_id, store_id) AS level_value, COUNT(DISTINCT item_id) AS product_count
  FROM (SELECT DISTINCT item_id, store_id, cat_id FROM rows)
  GROUP BY GROUPING SETS ((item_id), (cat_id), (store_id), ()))
SELECT p.level, p.level_value, CAST(SUM(units) AS BIGINT) AS total_units, AVG(units) AS mean_daily_units,
  STDDEV_SAMP(units) AS volatility, ANY_VALUE(c.product_count) AS product_count
FROM per_day p JOIN counts c ON p.level = c.level AND p.level_value IS NOT DISTINCT FROM c.level_value
GROUP BY p.level, p.level_value"""

DATA_QUALITY_SQL = SALES + """, sw AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM (SELECT DISTINCT * FROM sales_wide)),
sw_days AS (SELECT rid, v FROM sw UNPIVOT INCLUDE NULLS (v FOR d IN (COLUMNS('^d_[0-9]+$')))),
sw_flags AS (SELECT BOOL_OR(v IS NULL OR v < 0) AS vf, FALSE AS rf FROM sw_days GROUP BY rid),
series AS (SELECT DISTINCT item_id, store_id FROM sales_wide),
sp_flags AS (SELECT COALESCE(NOT (x.sell_price > 0), TRUE) AS vf,
                    NOT EXISTS (SELECT 1 FROM series s WHERE s.item_id = x.item_id AND s.store_id = x.store_id) AS rf
             FROM (SELECT DISTINCT * FROM sell_prices) x),
ss_flags AS (SELECT COALESCE(x.days_of_cover IS NULL OR x.inventory_qty < 0, TRUE) AS vf,
                    NOT EXISTS (SELECT 1 FROM series s WHERE s.item_id = x.item_id AND s.store_id = x.store_id) AS rf
             FROM (SELECT DISTINCT * FROM store_stock) x),
po_flags AS (SELECT FALSE AS vf,
                    NOT EXISTS (SELECT 1 FROM sales_wide s WHERE s.item_id = x.item_id)
                    OR NOT EXISTS (SELECT 1 FROM supplier_feed f WHERE f.supplier_code = x.supplier_code) AS rf
             FROM (SELECT DISTINCT * FROM purchase_orders) x),
sd_flags AS (SELECT FALSE AS vf, NOT EXISTS (SELECT 1 FROM supplier_feed f WHERE f.supplier_code = x.supplier_code) AS rf
             FROM (SELECT DISTINCT * FROM supplier_disruptions) x),
flags AS (
  SELECT 'sales_wide' AS table_name, (SELECT COUNT(*) FROM sales_wide) AS total_records, * FROM sw_flags
  UNION ALL SELECT 'sell_prices', (SELECT COUNT(*) FROM sell_prices), * FROM sp_flags
  UNION ALL SELECT 'store_stock', (SELECT COUNT(*) FROM store_stock), * FROM ss_flags
  UNION ALL SELECT 'purchase_orders', (SELECT COUNT(*) FROM purchase_orders), * FROM po_flags
  UNION ALL SELECT 'supplier_disruptions', (SELECT COUNT(*) FROM supplier_disruptions), * FROM sd_flags)
SELECT table_name, (SELECT as_of FROM as_of) AS validation_date, ANY_VALUE(total_records) AS total_records,
  COUNT(*) FILTER (WHERE vf OR rf) AS failed_records, ANY_VALUE(total_records) - COUNT(*) AS duplicate_records,
  COUNT(*) FILTER (WHERE vf) AS null_records, 1 - COUNT(*) FILTER (WHERE vf OR rf) / COUNT(*) AS quality_score
FROM flags GROUP BY table_name"""

OPEN_PO_COUNTS_SQL = SUPPLY + """SELECT i.item_id, COALESCE(c.n, 0) AS open_po_count
FROM (SELECT DISTINCT item_id FROM sales_wide) i
LEFT JOIN (SELECT item_id, COUNT(*) AS n FROM po WHERE is_open GROUP BY item_id) c USING (item_id)"""

SUPPLIER_RISK_FEATURES_SQL = SUPPLY + """SELECT r.supplier_code, r.risk_score, COALESCE(d.disruption_count, 0) AS disruption_count,
  d.avg_delay_days, r.supplier_risk_score FROM srisk r LEFT JOIN dis d USING (supplier_code)"""

DAYS_OF_COVER_FEATURE_SQL = STOCK + """, recent AS (
  SELECT item_id, store_id, SUM(COALESCE(sales_qty, 0)) / 30.0 AS avg_daily_sales FROM daily
  WHERE date > (SELECT as_of FROM as_of) - INTERVAL 30 DAY AND date <= (SELECT as_of FROM as_of)
  GROUP BY item_id, store_id)
SELECT s.item_id, s.store_id, s.dc_code, s.inventory_qty, s.days_of_cover, COALESCE(r.avg_daily_sales, 0.0) AS avg_daily_sales,
  CASE WHEN COALESCE(r.avg_daily_sales, 0.0) <> 0 THEN s.inventory_qty / r.avg_daily_sales END AS implied_days_of_cover
FROM latest_stock s LEFT JOIN recent r USING (item_id, store_id)
WHERE EXISTS (SELECT 1 FROM sales_wide w WHERE w.item_id = s.item_id AND w.store_id = s.store_id)"""

DC_BUFFER_STOCK_SQL = STOCK + """, dc AS (SELECT store_id, dc_code FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id
         ORDER BY snapshot_date DESC, loaded_at DESC, dc_code) AS rn FROM store_stock WHERE dc_code IS NOT NULL)
       WHERE rn = 1 AND store_id IN (SELECT store_id FROM sales_wide))
SELECT d.dc_code, s.item_id, CAST(SUM(s.inventory_qty) AS BIGINT) AS store_stock_total,
  CAST(FLOOR(0.3 * SUM(s.inventory_qty)) AS BIGINT) AS buffer_qty
FROM latest_stock s JOIN dc d USING (store_id) GROUP BY d.dc_code, s.item_id"""

RISK_LEVEL_DISTRIBUTION_SQL = CHAIN + """SELECT 'inventory_risk_level' AS distribution, risk_level AS value, COUNT(*) AS row_count
FROM inv_risk GROUP BY risk_level
UNION ALL SELECT 'supplier_risk_level', risk_level, COUNT(*) FROM srisk GROUP BY risk_level
UNION ALL SELECT 'recommendation_type', recommendation_type, COUNT(*) FROM recs GROUP BY recommendation_type
UNION ALL SELECT 'outcome_status', CASE WHEN stockout_prevented OR supplier_issue_mitigated THEN 'SUCCESS'
  ELSE 'NO_IMPACT' END, COUNT(*) FROM outcomes GROUP BY 2"""

REPORTING_REFRESH_SQL = CHAIN + """SELECT (SELECT as_of FROM as_of) AS snapshot_date,
  (SELECT CAST(SUM(COALESCE(sales_qty, 0)) AS DOUBLE) FROM daily) AS total_sales,
  (SELECT CAST(COALESCE(SUM(inventory_qty), 0) AS BIGINT) FROM latest_stock) AS total_inventory,
  (SELECT COUNT(*) FROM po WHERE is_open) AS total_open_purchase_orders,
  (SELECT COUNT(DISTINCT disruption_id) FROM supplier_disruptions WHERE disruption_status = 'ACTIVE') AS total_disruptions,
  (SELECT COUNT(DISTINCT store_id) FROM inv_risk WHERE risk_level IN ('HIGH', 'CRITICAL')) AS stores_at_risk,
  (SELECT COUNT(DISTINCT item_id) FROM inv_risk WHERE risk_level IN ('HIGH', 'CRITICAL')) AS products_at_risk,
  (SELECT COUNT(*) FROM sup WHERE risk_score > 0.6) AS suppliers_at_risk"""

DAILY_AGENT_HEALTH_SQL = "WITH runs AS (" + RUN_STATE_SQL + """),
calls AS (SELECT run_id, COUNT(*) AS n, SUM(execution_duration_ms) AS s, COUNT(execution_duration_ms) AS k
          FROM tool_calls GROUP BY run_id)
SELECT CAST(r.run_timestamp AS DATE) AS execution_date, COUNT(*) AS runs,
  CAST(SUM(COALESCE(recommendations_generated, 0)) AS BIGINT) AS recommendations_generated,
  CAST(SUM(COALESCE(recommendations_accepted, 0)) AS BIGINT) AS recommendations_accepted,
  CAST(SUM(COALESCE(recommendations_rejected, 0)) AS BIGINT) AS recommendations_rejected,
  CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS tool_calls, SUM(c.s) / NULLIF(SUM(c.k), 0) AS average_latency_ms,
  COUNT(*) FILTER (WHERE run_status = 'SUCCESS') / COUNT(*) AS success_rate,
  COALESCE(CAST(SUM(COALESCE(recommendations_accepted, 0)) AS DOUBLE)
           / NULLIF(SUM(COALESCE(recommendations_generated, 0)), 0), 0.0) AS acceptance_rate,
  CASE WHEN COUNT(*) FILTER (WHERE run_status = 'SUCCESS') / COUNT(*) >= 0.95 THEN 'HEALTHY' ELSE 'DEGRADED' END
    AS health_status
FROM runs r LEFT JOIN calls c USING (run_id) GROUP BY 1"""

MASTER_FEATURES_SQL = _with(SILVER_SALES_CTES, FEATURE_CTES, "pc AS (" + PRICE_CHANGE_SQL + ")") + """,
lagged AS (
  SELECT item_id, store_id, date, LAG(q, 7) OVER w AS lag_7, LAG(q, 14) OVER w AS lag_14, LAG(q, 30) OVER w AS lag_30,
         LAG(q, 90) OVER w AS lag_90, CASE WHEN i > 1 THEN REGR_SLOPE(q, i) OVER (PARTITION BY item_id, store_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS trend_30d
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id, store_id ORDER BY date) AS i FROM q) WINDOW w AS (PARTITION BY item_id, store_id ORDER BY date)),
momentum AS (
  SELECT item_id, store_id, date, CASE WHEN ROW_NUMBER() OVER w >= 14 THEN rolling_7d_avg - LAG(rolling_7d_avg, 7) OVER w END AS momentum_7d
  FROM feat WINDOW w AS (PARTITION BY item_id, store_id ORDER BY date)),
cats AS (SELECT item_id, MIN(UPPER(TRIM(cat_id))) AS cat FROM sales_wide GROUP BY item_id),
category AS (
  SELECT cat, date, AVG(u) OVER w AS category_avg_sales, STDDEV_SAMP(u) OVER w AS category_volatility
  FROM (SELECT cat, date, SUM(q) AS u FROM q JOIN cats USING (item_id) GROUP BY cat, date)
  WINDOW w AS (PARTITION BY cat ORDER BY date ROWS UNBOUNDED PRECEDING)),
store AS (
  SELECT store_id, date, AVG(u) OVER (PARTITION BY store_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS store_avg_sales
  FROM (SELECT store_id, date, SUM(q) AS u FROM q GROUP BY store_id, date)),
known AS (SELECT item_id, store_id, GREATEST(snapshot_date, CAST(loaded_at AS DATE)) AS known, snapshot_date, loaded_at, inventory_qty FROM store_stock),
held AS (
  SELECT f.item_id, f.store_id, f.date, ARG_MAX(k.inventory_qty, ROW(k.snapshot_date, k.loaded_at, k.inventory_qty)) AS inventory_qty
  FROM feat f JOIN known k ON f.item_id = k.item_id AND f.store_id = k.store_id AND k.known <= f.date GROUP BY ALL)
SELECT f.item_id, f.store_id, f.date, f.sales_qty, f.rolling_7d_avg, f.rolling_7d_stddev, f.rolling_30d_avg, f.rolling_30d_stddev,
       l.lag_7, l.lag_14, l.lag_30, l.lag_90, l.trend_30d, m.momentum_7d, DAYOFWEEK(f.date) + 1 AS day_of_week, MONTH(f.date) AS month,
       QUARTER(f.date) AS quarter, DAYOFWEEK(f.date) IN (0, 6) AS is_weekend,
       c.event_name_1 IS NOT NULL OR c.event_name_2 IS NOT NULL AS is_holiday,
       c.snap_CA = 1 AS snap_ca, c.snap_TX = 1 AS snap_tx, c.snap_WI = 1 AS snap_wi,
       pc.current_price, pc.price_change_pct, category_avg_sales, category_volatility, store_avg_sales, h.inventory_qty
FROM feat f JOIN lagged l USING (item_id, store_id, date) JOIN momentum m USING (item_id, store_id, date) JOIN cal c USING (date)
LEFT JOIN pc ON pc.item_id = f.item_id AND pc.store_id = f.store_id AND pc.wm_yr_wk = c.wm_yr_wk
JOIN cats ON cats.item_id = f.item_id JOIN category g ON g.cat = cats.cat AND g.date = f.date
JOIN store s ON s.store_id = f.store_id AND s.date = f.date
LEFT JOIN held h ON h.item_id = f.item_id AND h.store_id = f.store_id AND h.date = f.date"""

PRICE_ELASTICITY_SQL = _with(SILVER_SALES_CTES, "prices AS (" + PRICE_NORMALIZE_SQL + ")") + """,
weeks AS (SELECT item_id, store_id, wm_yr_wk, SUM(COALESCE(sales_qty, 0)) AS units FROM daily GROUP BY ALL)
SELECT item_id, store_id, COUNT(*) AS weeks_used, COUNT(DISTINCT sell_price) AS distinct_prices,
       CASE WHEN COUNT(DISTINCT sell_price) > 1 THEN REGR_SLOPE(LN(units), LN(sell_price)) END AS elasticity
FROM weeks JOIN prices USING (item_id, store_id, wm_yr_wk) WHERE units > 0 GROUP BY item_id, store_id"""

# seasonal fits by textbook regression on the days known at each origin, then forecasts day by day
FORECAST_BACKTEST_SQL = SALES + """,
origins AS (SELECT as_of - CAST(k AS INTEGER) AS origin FROM as_of, (SELECT UNNEST([30, 60, 90]) AS k)),
x AS (SELECT item_id, store_id, date, CAST(COALESCE(sales_qty, 0) AS DOUBLE) AS q, CAST(date - DATE '2000-01-01' AS DOUBLE) AS t, DAYOFWEEK(date) AS dow FROM daily),
known AS (SELECT x.*, origin FROM x JOIN origins ON date <= origin),
trend AS (SELECT item_id, store_id, origin, REGR_SLOPE(q, t) AS b, REGR_INTERCEPT(q, t) AS a, COUNT(*) AS days,
                 AVG(q) FILTER (WHERE date > origin - 7) AS m7, AVG(q) FILTER (WHERE date > origin - 30) AS m30 FROM known GROUP BY ALL HAVING COUNT(*) >= 30),
effect AS (SELECT item_id, store_id, origin, dow, AVG(q - a - b * t) AS w FROM known JOIN trend USING (item_id, store_id, origin) GROUP BY ALL),
ahead AS (
  SELECT t.item_id, t.store_id, t.origin, i, m7, m30, GREATEST(0, a + b * (t.origin + CAST(i AS INTEGER) - DATE '2000-01-01') + COALESCE(w, 0)) AS seasonal, x.q
  FROM trend t, (SELECT UNNEST(RANGE(1, 31)) AS i)
  LEFT JOIN effect e ON e.item_id = t.item_id AND e.store_id = t.store_id AND e.origin = t.origin AND e.dow = DAYOFWEEK(t.origin + CAST(i AS INTEGER))
  LEFT JOIN x ON x.item_id = t.item_id AND x.store_id = t.store_id AND x.date = t.origin + CAST(i AS INTEGER)),
pairs AS (
  SELECT item_id, store_id, origin, h AS horizon_days, SUM(q) AS actual, SUM(seasonal) AS "SEASONAL", SUM(m7) AS "BASELINE_7D_AVG",
         SUM(0.7 * m7 + 0.3 * m30) AS "WEIGHTED_7D_30D" FROM ahead JOIN (SELECT UNNEST([7, 14, 30]) AS h) ON i <= h GROUP BY ALL),
long AS (UNPIVOT pairs ON "SEASONAL", "BASELINE_7D_AVG", "WEIGHTED_7D_30D" INTO NAME model_name VALUE predicted)
SELECT model_name, horizon_days, COUNT(*) AS n, AVG(ABS(actual - predicted)) AS mae, SQRT(AVG((actual - predicted) ** 2)) AS rmse,
       AVG(CASE WHEN actual <> 0 THEN ABS((actual - predicted) / actual) END) AS mape,
       CASE WHEN SUM(actual) <> 0 THEN SUM(ABS(actual - predicted)) / SUM(actual) END AS wmape
FROM long GROUP BY model_name, horizon_days"""

# the usual risk steps over tables cut to what was known 28 days before the last sales day
STOCKOUT_WARNING_SQL = "WITH every_day AS (" + SALES + "SELECT * FROM daily)," + """
last AS (SELECT MAX(date) AS last_day FROM every_day), as_of AS (SELECT last_day - 28 AS as_of FROM last),
daily AS (SELECT * FROM every_day WHERE date <= (SELECT as_of FROM as_of)),
store_stock AS (SELECT * FROM main.store_stock WHERE GREATEST(snapshot_date, CAST(loaded_at AS DATE)) <= (SELECT as_of FROM as_of)),
""" + ",".join([FEATURE_CTES, STOCK_CTES, SUPPLY_CTES, RISK_CTES]) + """,
later AS (SELECT item_id, store_id, MIN(inventory_qty) <= 0 AS ran_out FROM main.store_stock, as_of, last
          WHERE snapshot_date > as_of AND snapshot_date <= last_day GROUP BY ALL),
levels AS (SELECT risk_level, COUNT(*) AS series_count, COUNT(*) FILTER (WHERE ran_out) AS stockouts FROM inv_risk JOIN later USING (item_id, store_id) GROUP BY ALL)
SELECT *, stockouts / series_count AS stockout_rate, stockouts / NULLIF(SUM(stockouts) OVER (), 0) AS stockout_share FROM levels"""


SERVED_CTES = """
dc AS (SELECT store_id, dc_code FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC, loaded_at DESC, dc_code) AS rn
                                      FROM store_stock WHERE dc_code IS NOT NULL) WHERE rn = 1 AND store_id IN (SELECT store_id FROM sales_wide)),
served AS (SELECT r.*, d.dc_code FROM inv_risk r JOIN dc d USING (store_id))
"""
SERVED = _with(SILVER_SALES_CTES, FEATURE_CTES, STOCK_CTES, SUPPLY_CTES, RISK_CTES, SERVED_CTES)

STORE_TRANSFER_SQL = SERVED + """, b AS (SELECT *, ROUND(inventory_qty - forecast_30d - safety_stock, 9) AS balance FROM served),
give AS (SELECT *, SUM(units) OVER (PARTITION BY dc_code, item_id ORDER BY units DESC, store_id ROWS UNBOUNDED PRECEDING) AS upto
         FROM (SELECT dc_code, item_id, store_id, FLOOR(balance) AS units FROM b WHERE balance >= 1)),
need AS (SELECT *, SUM(units) OVER (PARTITION BY dc_code, item_id ORDER BY days, store_id ROWS UNBOUNDED PRECEDING) AS upto
         FROM (SELECT dc_code, item_id, store_id, CEIL(-balance) AS units, ROUND(projected_days_to_stockout, 9) AS days
               FROM b WHERE balance < 0 AND risk_level IN ('CRITICAL', 'HIGH')))
SELECT dc_code, item_id, g.store_id AS from_store_id, n.store_id AS to_store_id,
  CAST(LEAST(g.upto, n.upto) - GREATEST(g.upto - g.units, n.upto - n.units) AS BIGINT) AS transfer_qty
FROM give g JOIN need n USING (dc_code, item_id) WHERE LEAST(g.upto, n.upto) > GREATEST(g.upto - g.units, n.upto - n.units)"""

EXPEDITE_ORDERS_SQL = SERVED + """, o AS (SELECT *, expected_delivery_date <= (SELECT as_of FROM as_of) AS is_overdue FROM po WHERE is_open),
supplied AS (SELECT item_id, dc_code, SUM(inventory_qty) AS stock, SUM(forecast_daily_demand) AS demand FROM served GROUP BY item_id, dc_code),
r AS (SELECT o.*, (SELECT COALESCE(SUM(e.ordered_qty), 0) FROM o e WHERE e.item_id = o.item_id AND e.dc_code = o.dc_code AND NOT e.is_overdue
                   AND e.expected_delivery_date < o.expected_delivery_date) AS inbound_before FROM o),
t AS (SELECT r.*, ROUND((s.stock + r.inbound_before) / NULLIF(s.demand, 0), 9) AS days_to_run_out,
        CASE WHEN is_overdue THEN 7 ELSE expected_delivery_date - (SELECT as_of FROM as_of) END AS days_until_due
      FROM r LEFT JOIN supplied s USING (item_id, dc_code))
SELECT po_number, supplier_code, dc_code, item_id, expected_delivery_date, is_overdue, CAST(inbound_before AS BIGINT) AS inbound_before,
  days_to_run_out, CAST(days_until_due AS INTEGER) AS days_until_due, COALESCE(days_to_run_out < days_until_due, FALSE) AS expedite FROM t"""

LOST_SALES_SQL = _with(SILVER_SALES_CTES, FEATURE_CTES, "prices AS (" + PRICE_NORMALIZE_SQL + ")") + """,
f AS (SELECT feat.*, wm_yr_wk, feat.sales_qty <= 0 AS empty, ROW_NUMBER() OVER w AS n, LAG(rolling_30d_avg) OVER w AS rate_before
      FROM feat JOIN daily USING (item_id, store_id, date) WINDOW w AS (PARTITION BY item_id, store_id ORDER BY date)),
g AS (SELECT *, n - ROW_NUMBER() OVER (PARTITION BY item_id, store_id ORDER BY date) AS stretch FROM f WHERE empty),
s AS (SELECT item_id, store_id, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days, FIRST(rate_before ORDER BY date) AS daily_rate,
        SUM(sell_price) AS price_sum
      FROM g LEFT JOIN prices USING (item_id, store_id, wm_yr_wk) GROUP BY item_id, store_id, stretch)
SELECT item_id, store_id, start_date, end_date, days, daily_rate, days * daily_rate AS lost_units, daily_rate * price_sum AS lost_revenue,
  end_date = (SELECT as_of FROM as_of) AS is_open
FROM s WHERE days >= 7 AND ROUND(days * daily_rate, 9) >= 10"""

DISRUPTION_IMPACT_SQL = SUPPLY + """, fact AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY disruption_id ORDER BY reported_at DESC, severity_score DESC, delay_days DESC, supplier_code) AS rn
    FROM supplier_disruptions WHERE supplier_code IN (SELECT supplier_code FROM supplier_feed)) WHERE rn = 1),
o AS (SELECT * FROM po WHERE po_status <> 'CANCELLED'),
hit AS (SELECT f.disruption_id, o.* FROM fact f JOIN o ON o.supplier_code = f.supplier_code AND o.expected_delivery_date >= f.disruption_start_date
          AND (f.disruption_end_date IS NULL OR o.order_date <= f.disruption_end_date)),
a AS (SELECT disruption_id, COUNT(*) AS n, COUNT(DISTINCT item_id) AS items, SUM(ordered_qty) AS qty,
        COUNT(*) FILTER (WHERE actual_delivery_date IS NULL) AS undelivered, AVG(delay_days) AS delay FROM hit GROUP BY disruption_id),
u AS (SELECT supplier_code, AVG(delay_days) AS delay FROM o WHERE po_number NOT IN (SELECT po_number FROM hit) GROUP BY supplier_code)
SELECT f.disruption_id, f.supplier_code, COALESCE(a.n, 0) AS affected_orders, COALESCE(a.items, 0) AS affected_items,
  CAST(COALESCE(a.qty, 0) AS BIGINT) AS affected_qty, COALESCE(a.undelivered, 0) AS undelivered_orders, a.delay AS avg_delay_days,
  u.delay AS usual_delay_days, a.delay - u.delay AS extra_delay_days
FROM fact f LEFT JOIN a USING (disruption_id) LEFT JOIN u ON u.supplier_code = f.supplier_code"""

ACTION_OUTCOME_SQL = SUPPLY + """, acts AS (SELECT *, CAST(recommendation_timestamp AS DATE) AS day, action_type = 'SUPPLIER_ALERT' AS alert FROM agent_actions),
counts AS (SELECT *, TRY_CAST(regexp_extract(item_id, '(\\d{8})$', 1) AS BIGINT) AS item_no FROM (SELECT *, ROW_NUMBER() OVER (
    PARTITION BY item_id, store_id, snapshot_date ORDER BY loaded_at DESC, inventory_qty DESC) AS rn FROM store_stock) WHERE rn = 1),
due AS (SELECT *, TRY_CAST(regexp_extract(item_id, '(\\d{8})$', 1) AS BIGINT) AS item_no,
          TRY_CAST(regexp_extract(supplier_code, '(\\d{6})$', 1) AS BIGINT) AS supplier_no FROM po WHERE actual_delivery_date IS NOT NULL),
seen AS (
  SELECT a.action_id, c.inventory_qty <= 0 AS problem FROM acts a JOIN counts c ON NOT a.alert AND a.entity_type = 'inventory' AND c.item_no = a.entity_id
    AND c.snapshot_date > a.day AND c.snapshot_date <= a.day + 14
  UNION ALL SELECT a.action_id, d.delay_days > 0 FROM acts a JOIN due d ON a.alert AND a.entity_type = 'inventory' AND d.item_no = a.entity_id
    AND d.expected_delivery_date > a.day AND d.expected_delivery_date <= a.day + 14
  UNION ALL SELECT a.action_id, d.delay_days > 0 FROM acts a JOIN due d ON a.alert AND a.entity_type = 'supplier' AND d.supplier_no = a.entity_id
    AND d.expected_delivery_date > a.day AND d.expected_delivery_date <= a.day + 14),
n AS (SELECT action_id, COUNT(*) AS observed, COUNT(*) FILTER (WHERE problem) AS problems FROM seen GROUP BY action_id)
SELECT a.action_id, a.action_type, CASE WHEN UPPER(a.action_status) = 'APPROVED' THEN 'ACCEPTED' ELSE UPPER(a.action_status) END AS action_status,
  COALESCE(n.observed, 0) AS observed, COALESCE(n.problems, 0) AS problems,
  CASE WHEN a.alert THEN n.problems / n.observed ELSE 1 - n.problems / n.observed END AS evaluation_score
FROM acts a LEFT JOIN n USING (action_id)"""


ORACLE_SQL: dict[str, str] = {
    "master_features": MASTER_FEATURES_SQL,
    "store_transfer_plan": STORE_TRANSFER_SQL,
    "expedite_orders": EXPEDITE_ORDERS_SQL,
    "lost_sales_estimate": LOST_SALES_SQL,
    "disruption_impact": DISRUPTION_IMPACT_SQL,
    "action_outcome_check": ACTION_OUTCOME_SQL,
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "stockout_warning_backtest": STOCKOUT_WARNING_SQL,
    "open_po_counts": OPEN_PO_COUNTS_SQL,
    "supplier_risk_features": SUPPLIER_RISK_FEATURES_SQL,
    "days_of_cover_feature": DAYS_OF_COVER_FEATURE_SQL,
    "dc_buffer_stock": DC_BUFFER_STOCK_SQL,
    "risk_level_distribution": RISK_LEVEL_DISTRIBUTION_SQL,
    "reporting_refresh": REPORTING_REFRESH_SQL,
    "daily_agent_health": DAILY_AGENT_HEALTH_SQL,
    "star_schema_build": STAR_SALES_FACT_SQL,
    "hierarchy_stats": HIERARCHY_STATS_SQL,
    "data_quality_audit": DATA_QUALITY_SQL,
    "silver_sales_normalize": SILVER_SALES_SQL,
    "price_normalize": PRICE_NORMALIZE_SQL,
    "feature_store_build": FEATURE_STORE_SQL,
    "training_set_build": TRAINING_SET_SQL,
    "forecast_run": FORECAST_RUN_SQL,
    "forecast_evaluation": FORECAST_EVALUATION_SQL,
    "prediction_errors": PREDICTION_ERRORS_SQL,
    "forecast_mae_by_item": FORECAST_MAE_BY_ITEM_SQL,
    "forecast_mae_by_store": FORECAST_MAE_BY_STORE_SQL,
    "latest_actuals": LATEST_ACTUALS_SQL,
    "demand_variability": DEMAND_VARIABILITY_SQL,
    "inventory_turnover": INVENTORY_TURNOVER_SQL,
    "inventory_risk_run": INVENTORY_RISK_SQL,
    "supplier_risk_run": SUPPLIER_RISK_SQL,
    "replenishment_run": REPLENISHMENT_SQL,
    "recommendation_evaluation": RECOMMENDATION_EVALUATION_SQL,
    "recommendation_scorecard": RECOMMENDATION_SCORECARD_SQL,
    "outcome_metrics": OUTCOME_METRICS_SQL,
    "supplier_delay_frequency": SUPPLIER_DELAY_SQL,
    "supplier_snapshot": SUPPLIER_SNAPSHOT_SQL,
    "supplier_risk_report": SUPPLIER_RISK_REPORT_SQL,
    "top_risk_suppliers": TOP_RISK_SUPPLIERS_SQL,
    "inventory_health": INVENTORY_HEALTH_SQL,
    "stockout_probability": STOCKOUT_PROBABILITY_SQL,
    "stockout_risk_report": STOCKOUT_RISK_REPORT_SQL,
    "replenishment_candidates": REPLENISHMENT_CANDIDATES_SQL,
    "price_change": PRICE_CHANGE_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "run_state_compaction": RUN_STATE_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "tool_metrics": TOOL_METRICS_SQL,
    "action_effectiveness": ACTION_EFFECTIVENESS_SQL,
    "open_recommendations": OPEN_RECOMMENDATIONS_SQL,
    "action_fact": ACTION_FACT_SQL,
    "disruption_fact": DISRUPTION_FACT_SQL,
    "inventory_fact": INVENTORY_FACT_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "store_dimension": STORE_DIMENSION_SQL,
    "reorder_plan": REORDER_PLAN_SQL,
    "pipeline_health": PIPELINE_HEALTH_SQL,
    "supplier_performance": SUPPLIER_PERFORMANCE_SQL,
}
