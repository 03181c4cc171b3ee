"""Replaying daily sales under reorder rules, to compare the stock each holds with the sales it loses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.functions.columns import safe_div

SIMULATION_SCHEMA = ("item_id string, store_id string, policy string, demand_units bigint, lost_units bigint, stockout_days bigint, "
                     "orders bigint, avg_stock double")
WINDOW = 30   # days behind each reorder point
SLICE = 1024  # series replayed together


def series_lead_times(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each item with the lead time of its main supplier, at least one day."""
    return products.join(suppliers.filter("lead_time_days IS NOT NULL"), "supplier_code").select(
        "item_id", F.greatest("lead_time_days", F.lit(1)).alias("lead_time_days"))


def replay(sales: np.ndarray, points: np.ndarray, lead: np.ndarray, multiple: float) -> dict[str, np.ndarray]:
    """Run one rule over all rows at once, day by day; ``sales`` and ``points`` have a row per series and a column per day."""
    rows, days = np.arange(len(sales)), sales.shape[1]
    stock = np.maximum(np.ceil(points[:, 0]), 0).astype(np.int64)
    arriving = np.zeros(sales.shape, np.int64)
    on_order, lost_units, stockout_days, orders, held = (np.zeros(len(sales), np.int64) for _ in range(5))
    for day in range(1, days):
        stock += arriving[:, day]
        on_order -= arriving[:, day]
        wanted = np.maximum(sales[:, day], 0)
        lost = np.maximum(wanted - stock, 0)
        stock -= wanted - lost
        lost_units += lost
        stockout_days += lost > 0
        units = np.where(stock + on_order < points[:, day], np.floor(multiple * points[:, day]), 0).astype(np.int64)
        orders += units >= 1
        on_order += units
        in_time = day + lead < days
        arriving[rows[in_time], day + lead[in_time]] += units[in_time]
        held += stock
    return {"demand_units": np.maximum(sales[:, 1:], 0).sum(axis=1), "lost_units": lost_units, "stockout_days": stockout_days,
            "orders": orders, "avg_stock": held / (days - 1)}


def _trailing_sums(values: np.ndarray) -> np.ndarray:
    total = np.cumsum(values, axis=1)
    return total[:, WINDOW - 1:] - np.pad(total[:, :-WINDOW], ((0, 0), (1, 0)))


def reorder_simulation(series: DataFrame, lead_times: DataFrame, cover_days: int = DEFAULT.reorder_lead_time_buffer_days, service_factor: float = 1.65,
                       p: Params = DEFAULT) -> DataFrame:
    """Demand, lost sales, orders and mean stock of every series under each rule.

    FIXED_COVER reorders below the mean daily sales times lead time plus ``cover_days``;
    SAFETY_STOCK below the demand of the lead time plus ``service_factor`` standard
    deviations.  Both use the 30 days up to the day, so series of 30 days or fewer give no
    row.  ``series`` holds one row per series with its ``days`` array: a day depends on the
    one before, so each task replays its own series, many at a time.  Spark takes a whole array
    for a single value when it sizes a join; the hint keeps it from broadcasting all series.
    """
    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                sales = batch["days"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
                if sales.shape[1] <= WINDOW:
                    continue
                lead = batch["lead_time_days"].to_numpy().astype(np.int64)
                total, squares = _trailing_sums(sales), _trailing_sums(sales * sales)
                mean = total / WINDOW
                deviation = np.sqrt(np.maximum(WINDOW * squares - total * total, 0) / (WINDOW * (WINDOW - 1)))
                ahead = lead[:, None]
                rules = {"FIXED_COVER": mean * (ahead + cover_days), "SAFETY_STOCK": mean * ahead + service_factor * deviation * np.sqrt(ahead)}
                for policy, points in rules.items():
                    found = replay(sales[:, WINDOW - 1:], np.round(points, 6), lead, p.reorder_multiple)
                    yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"], "store_id": batch["store_id"],
                                                      "policy": pa.array([policy] * batch.num_rows), **{k: pa.array(v) for k, v in found.items()}})

    return series.join(lead_times.hint("shuffle_hash"), "item_id").select("item_id", "store_id", "lead_time_days", "days").mapInArrow(simulate, SIMULATION_SCHEMA)


def policy_totals(simulated: DataFrame) -> DataFrame:
    """Per rule: series, share of demand met, mean stock of a series, and orders."""
    return simulated.groupBy("policy").agg(
        F.count(F.lit(1)).alias("series"), (1 - safe_div(F.sum("lost_units"), F.sum("demand_units"))).alias("demand_met"),
        F.avg("avg_stock").alias("avg_stock"), F.sum("orders").alias("orders"))
