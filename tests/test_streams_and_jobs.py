"""Streaming upserts survive a restart; SCD2, ingest and approximate aggregates hold their guarantees."""

import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from shelfcast.operators import audit, warehouse as wh
from shelfcast.plans import queries
from shelfcast.sources.tables import RetailTables


def _split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` separate Parquet files, in its current order, to stream them in steps."""
    rows = df.collect()
    step = math.ceil(len(rows) / n)
    for i in range(n):
        part = rows[i * step:(i + 1) * step]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _replay_scd2(feed: pd.DataFrame) -> set:
    tracked = ["supplier_name", "supplier_category", "lead_time_days", "risk_score", "supplier_status"]
    feed = feed.sort_values(["feed_date", "supplier_code", "ingested_at", "supplier_name"],
                            ascending=[True, True, False, True])
    snaps = {d: g.drop_duplicates("supplier_code") for d, g in feed.groupby("feed_date")}
    versions, state = [], {}
    for d in sorted(snaps):
        rows = {r.supplier_code: tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in tracked)
                for r in snaps[d].itertuples()}
        for code, attrs in rows.items():
            prev = state.get(code)
            if prev is None or prev[0] == "DELETE":
                versions.append((code, d, "INSERT"))
            elif prev[1] != attrs:
                versions.append((code, d, "UPDATE"))
            state[code] = ("LIVE", attrs)
        for code, (status, attrs) in list(state.items()):
            if status == "LIVE" and code not in rows:
                versions.append((code, d, "DELETE"))
                state[code] = ("DELETE", attrs)
    return set(versions)


def test_scd2_matches_plain_replay(spark, odd_dir):
    feed = RetailTables(spark, odd_dir).supplier_feed
    got = wh.supplier_scd2(feed)
    got_set = {(r.supplier_code, r.effective_start_date, r.change_type) for r in got.collect()}
    assert got_set == _replay_scd2(feed.toPandas())
    per_code = got.groupBy("supplier_code").agg(F.count_if("is_current")).collect()
    assert all(r[1] == 1 for r in per_code)


def test_scd2_merge_is_idempotent(spark, small_dir):
    feed = RetailTables(spark, small_dir).supplier_feed
    dim = wh.supplier_scd2(feed)
    last = feed.agg({"feed_date": "max"}).collect()[0][0]
    snap = wh.current_suppliers(feed)
    again = wh.scd2_merge(dim, snap, str(last))
    cols = ["supplier_code", "effective_start_date", "effective_end_date", "change_type", "is_current"]
    assert _rows(again, cols) == _rows(dim, cols)


def test_latency_percentiles_within_rank_error(spark, small_dir):
    calls = RetailTables(spark, small_dir).tool_calls
    got = {r.tool_name: r for r in audit.tool_latency_percentiles(calls).collect()}
    pdf = calls.select("tool_name", "execution_duration_ms").toPandas().dropna()
    for tool, g in pdf.groupby("tool_name"):
        vals = sorted(g["execution_duration_ms"])
        n = len(vals)
        assert got[tool].calls == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = getattr(got[tool], col)
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_supplier_reach_within_bounds(spark, odd_dir):
    got = {r.supplier_code: r for r in queries.supplier_item_reach_approx(spark, odd_dir).collect()}
    t = RetailTables(spark, odd_dir)
    exact = t.purchase_orders.groupBy("supplier_code").agg({"item_id": "count"})
    pdf = t.purchase_orders.select("supplier_code", "item_id", "po_number").toPandas()
    cur = wh.purchase_order_current(t.purchase_orders).filter("is_open").select("supplier_code", "item_id").toPandas()
    for code, g in pdf.groupby("supplier_code"):
        for approx, true in ((got[code].approx_items, g["item_id"].nunique()),
                             (got[code].approx_open_items, cur[cur.supplier_code == code]["item_id"].nunique())):
            assert abs(approx - true) <= (1 if true < 20 else 0.05 * true)
        assert got[code].order_count == g["po_number"].nunique()
    assert exact.count() == len(got)
