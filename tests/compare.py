"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = ("retail_calendar", "sales_wide", "sell_prices", "supplier_feed", "item_suppliers", "store_stock",
          "purchase_orders", "supplier_disruptions", "agent_runs", "tool_calls", "agent_actions", "model_replies", "stage_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _sorted_columns(table: pa.Table, like: pa.Table) -> dict[str, np.ndarray] | None:
    """Columns in key order as numpy arrays, or None if the columns that are not floats do not identify a row."""
    table = pa.table({f.name: table.column(f.name).cast(f.type, safe=False) for f in like.schema})
    keys = [f.name for f in like.schema if not pa.types.is_floating(f.type)]
    if not keys or table.select(keys).group_by(keys).aggregate([]).num_rows < table.num_rows:
        return None
    table = table.take(pc.sort_indices(table, [(k, "ascending") for k in keys]))
    return {c: table.column(c).to_numpy() if c not in keys else table.column(c).combine_chunks() for c in table.column_names}


def assert_same(spark_df, con, sql):
    """Spark rows equal DuckDB rows (as multisets, floats to 1e-9 relative)."""
    found, wanted = spark_df.toArrow(), con.execute(sql).to_arrow_table()
    missing = set(found.column_names) - set(wanted.column_names)
    assert not missing, f"reference SQL lacks columns {missing}"
    assert found.num_rows == wanted.num_rows, f"row count {found.num_rows} != {wanted.num_rows}"
    if any(pa.types.is_nested(f.type) for f in found.schema) or (a := _sorted_columns(found, found)) is None or (b := _sorted_columns(wanted, found)) is None:
        return _assert_same_rows(found.to_pylist(), wanted.to_pylist(), found.column_names)
    for name in found.column_names:
        if isinstance(a[name], np.ndarray):
            where = np.flatnonzero(~np.isclose(a[name].astype(float), b[name].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True))
            assert not len(where), f"column {name}: {a[name][where[0]]!r} != {b[name][where[0]]!r} in {len(where)} rows"
        else:
            assert a[name].equals(b[name]), f"column {name} differs"


def _assert_same_rows(s_rows, d_rows, cols):
    a = sorted(rows_of(s_rows, cols), key=_key)
    b = sorted(rows_of(d_rows, cols), key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y), f"column {c}: {x!r} != {y!r} in rows {ra} / {rb}"
