"""The staged retail pipeline: every stage is a lazy DataFrame built from the raw tables.

``RetailPipeline`` wires the operators together once; each property is a plan that
later stages and reports reuse.  Nothing runs until an action is taken on a result,
and identical sub-plans (for example the shuffle of the wide sales by series)
are shared by Spark's exchange reuse within one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.operators import audit
from shelfcast.operators import decisions as dec
from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.operators import normalize as norm
from shelfcast.operators import hindsight, reorder_simulation, reports, risk, stock_moves
from shelfcast.operators import warehouse as wh
from shelfcast.plans.materialize import materialize
from shelfcast.sources.tables import RetailTables


class RetailPipeline:
    """Stages of the batch pipeline over one set of raw tables.

    ``as_of`` (a date string or column) fixes the reporting date; by default it is the
    last sales day, found by a scalar subquery over the calendar.  ``run_at`` stamps the
    recommendation batch (defaults to midnight of ``as_of``).  With ``known_only`` sales
    after ``as_of`` and stock rows not yet loaded by then are left out, so every stage
    gives what it would have given on that day.
    """

    def __init__(self, tables: RetailTables, params: Params = DEFAULT, as_of: str | Column | None = None,
                 run_at: str | None = None, known_only: bool = False):
        self.t = tables
        self.spark = tables.spark
        self.p = params
        self._as_of = as_of
        self._run_at = run_at
        self._known_only = known_only

    # ------------------------------------------------------------ raw inputs
    @cached_property
    def calendar(self) -> DataFrame:
        return self.t.retail_calendar

    @cached_property
    def wide(self) -> DataFrame:
        return self.t.sales_wide

    @cached_property
    def day_columns(self) -> list[str]:
        return self.t.day_columns

    def pack_sales(self) -> None:
        """Write the wide sales once with their days in one array, and read them from there in every later stage.

        Worth it where several results are written from one pipeline, as each would read some
        1,500 day columns again.
        """
        self.wide = materialize(norm.pack_days(self.wide, self.day_columns), "packed_sales")

    @cached_property
    def last_sales_date(self) -> Column:
        return norm.last_sales_date(self.day_columns, self.calendar)

    @cached_property
    def as_of(self) -> Column:
        if self._as_of is None:
            return self.last_sales_date
        return self._as_of if isinstance(self._as_of, Column) else F.lit(self._as_of).cast("date")

    @cached_property
    def run_at(self) -> Column:
        return F.lit(self._run_at).cast("timestamp") if self._run_at else self.as_of.cast("timestamp")

    # ------------------------------------------------------------ silver
    @cached_property
    def daily(self) -> DataFrame:
        rows = norm.long_sales(self.wide, self.calendar, self.day_columns)
        return rows.filter(F.col("date") <= self.as_of) if self._known_only else rows

    @cached_property
    def packed(self) -> DataFrame:
        """The daily sales as one row per series."""
        return norm.dated_series(self.wide, self.calendar, self.day_columns, self.as_of if self._known_only else None)

    @cached_property
    def series(self) -> DataFrame:
        return norm.series_keys(self.wide)

    @cached_property
    def prices(self) -> DataFrame:
        return norm.normalize_prices(self.t.sell_prices, self.wide)

    # ------------------------------------------------------------ features and forecasts
    @cached_property
    def features(self) -> DataFrame:
        return feat.series_features(self.packed, self.p.rolling_windows)

    @cached_property
    def training(self) -> DataFrame:
        return feat.training_set(self.features)

    def lost_sales(self, min_days: int = 7, min_units: float = 10.0) -> DataFrame:
        weeks = norm.clean_calendar(self.calendar).select("date", "wm_yr_wk")
        features = self.features.select("item_id", "store_id", "date", "sales_qty", "rolling_30d_avg")
        return hindsight.lost_sales(features, self.prices, weeks, self.last_sales_date, min_days, min_units, self.p)

    def reorder_simulation(self, cover_days: int = DEFAULT.reorder_lead_time_buffer_days, service_factor: float = 1.65) -> DataFrame:
        series = norm.packed_series(self.wide, self.calendar, self.day_columns)
        lead_times = reorder_simulation.series_lead_times(self.products, self.suppliers)
        return reorder_simulation.reorder_simulation(series, lead_times, cover_days, service_factor, self.p)

    @cached_property
    def master_features(self) -> DataFrame:
        return feat.master_features(self.daily, norm.sales_days(self.day_columns, self.calendar), wh.calendar_features(self.calendar),
                                    feat.price_change(self.prices), self.stock, norm.silver_products(self.wide))

    @cached_property
    def price_elasticity(self) -> DataFrame:
        return feat.price_elasticity(self.daily, self.prices)

    @cached_property
    def predictions(self) -> DataFrame:
        return fc.forecast_run(self.training, self.p)

    @cached_property
    def forecast_summary(self) -> DataFrame:
        """Per-series mean predictions and error sums, materialised once for all readers."""
        return materialize(fc.forecast_summary(self.training, self.p), "forecast_summary")

    @cached_property
    def metrics(self) -> DataFrame:
        return fc.metrics_from_summary(self.forecast_summary)

    @cached_property
    def champion(self) -> Column:
        return fc.champion_name(self.metrics)

    @cached_property
    def outlook(self) -> DataFrame:
        return fc.outlook_from_summary(self.forecast_summary, self.champion)

    # ------------------------------------------------------------ stock, orders, suppliers
    @cached_property
    def stock(self) -> DataFrame:
        return self.t.store_stock.filter(feat.stock_known_day() <= self.as_of) if self._known_only else self.t.store_stock

    @cached_property
    def latest_stock(self) -> DataFrame:
        return wh.latest_stock(self.stock, self.as_of)

    @cached_property
    def orders(self) -> DataFrame:
        return self.t.purchase_orders

    @cached_property
    def po_current(self) -> DataFrame:
        return wh.purchase_order_current(self.orders)

    @cached_property
    def feed(self) -> DataFrame:
        return self.t.supplier_feed

    @cached_property
    def disruptions(self) -> DataFrame:
        return self.t.supplier_disruptions

    @cached_property
    def suppliers(self) -> DataFrame:
        return wh.current_suppliers(self.feed)

    @cached_property
    def supplier_snapshot(self) -> DataFrame:
        return wh.supplier_snapshot(self.feed, self.disruptions, self.p)

    @cached_property
    def delays(self) -> DataFrame:
        return risk.delay_frequency(self.po_current)

    @cached_property
    def supplier_risk(self) -> DataFrame:
        return risk.supplier_risk(self.supplier_snapshot, self.delays, self.p)

    # ------------------------------------------------------------ risk and recommendations
    @cached_property
    def inventory_risk(self) -> DataFrame:
        return risk.inventory_risk(self.latest_stock, self.outlook, self.p)

    @cached_property
    def served_risk(self) -> DataFrame:
        return stock_moves.served_risk(self.inventory_risk, self.stores)

    @cached_property
    def recommendations(self) -> DataFrame:
        pairs = risk.item_suppliers_from_orders(self.orders)
        return risk.recommendations(self.inventory_risk, pairs, self.supplier_risk)

    @cached_property
    def replenishment(self) -> DataFrame:
        return self.recommendations.select(*risk.REPLENISHMENT_COLUMNS)

    @cached_property
    def registry(self) -> DataFrame:
        """The recommendation registry rows of this batch, stamped with ``generated_at``."""
        return self.recommendations.select(*risk.REGISTRY_COLUMNS).withColumn("generated_at", self.run_at)

    @cached_property
    def outcomes(self) -> DataFrame:
        return risk.recommendation_outcomes(self.recommendations)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def products(self) -> DataFrame:
        return wh.product_dimension(self.wide, self.t.item_suppliers, self.as_of)

    @cached_property
    def stores(self) -> DataFrame:
        return wh.store_dimension(self.wide, self.stock)

    # ------------------------------------------------------------ reports
    @cached_property
    def supplier_report(self) -> DataFrame:
        return reports.supplier_risk_report(self.supplier_snapshot, self.disruptions, self.po_current, self.p)

    @cached_property
    def daily_status(self) -> DataFrame:
        return reports.daily_status(self.as_of, self.daily, self.stock, self.latest_stock, self.po_current,
                                    self.disruptions, self.inventory_risk, self.supplier_report)

    # ------------------------------------------------------------ decisions
    @cached_property
    def latest_recommendation(self) -> DataFrame:
        return risk.latest_recommendation(self.registry)

    @cached_property
    def items(self) -> DataFrame:
        return self.wide.select("item_id").distinct()

    @cached_property
    def open_pos(self) -> DataFrame:
        return dec.open_po_counts(self.items, self.po_current)

    @cached_property
    def actions(self) -> DataFrame:
        return self.t.agent_actions

    @cached_property
    def history(self) -> DataFrame:
        return dec.action_history(self.actions, self.p.history_limit)

    @cached_property
    def context(self) -> DataFrame:
        return dec.decision_context(self.recommendations, self.open_pos, self.history)

    @cached_property
    def replies(self) -> DataFrame:
        return self.t.model_replies

    @cached_property
    def latest_replies(self) -> DataFrame:
        """Each series' newest reply, parsed and validated, materialised once.

        The parse runs Python on executors; writing its result keeps a retried or
        recomputed task from parsing again and keeps every reader on the same rows.
        """
        return materialize(dec.latest_replies(self.replies), "latest_replies")

    @cached_property
    def hybrid(self) -> DataFrame:
        return dec.flatten_decisions(dec.hybrid_decisions(self.context, self.latest_replies, self.p))

    @cached_property
    def decisions(self) -> DataFrame:
        return self.hybrid.select(*dec.DECISION_COLUMNS)

    @cached_property
    def comparison(self) -> DataFrame:
        return dec.compare_policies(self.context, self.latest_replies)

    def explanations(self, version: str = "v1") -> DataFrame:
        return dec.explain_decisions(self.hybrid, version)

    def explanation_log(self, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
        """This run's explanations dated by its reporting day, if that lies in the range."""
        return audit.dated_between(self.explanations().withColumn("decision_date", self.as_of), start_date, end_date)

    def decision_history(self, start_date: str | None = None, end_date: str | None = None, version: str = "v1") -> DataFrame:
        """Explanations of the decisions that each stock snapshot day would have led to, all days in one plan."""
        keys = ("decision_date", *dec.SCENARIO)
        stock = wh.stock_by_date(self.stock, self.last_sales_date, start_date, end_date)
        inventory = risk.inventory_risk(stock, self.outlook, self.p, ("decision_date", "item_id", "store_id"))
        recommended = risk.recommendations(inventory, risk.item_suppliers_from_orders(self.orders), self.supplier_risk)
        context = dec.decision_context(recommended, self.open_pos, self.history, keys)
        decided = dec.flatten_decisions(dec.hybrid_decisions(context, self.latest_replies, self.p))
        return dec.explain_decisions(decided, version, keys)

    def policy_decisions(self, policies: dict[str, dec.Policy] | None = None) -> DataFrame:
        """Every scenario decided by the rule, model and hybrid policies and by any further ``policies``."""
        return dec.decide_by_policies(self.context, self.latest_replies, dec.POLICIES | (policies or {}))

    # ------------------------------------------------------------ audit logs
    @cached_property
    def run_state(self) -> DataFrame:
        return audit.run_state(self.t.agent_runs)


def past_warnings(now: RetailPipeline, as_of: str | None = None, days_back: int = 28) -> DataFrame:
    """Risk levels as they would have been given on ``as_of``, with what the shelves showed later."""
    day = F.lit(as_of).cast("date") if as_of else F.date_sub(now.last_sales_date, days_back)
    past = RetailPipeline(now.t, now.p, as_of=day, known_only=True)
    return risk.warning_outcomes(past.inventory_risk, now.stock, day, now.last_sales_date)
