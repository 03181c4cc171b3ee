"""Loading the raw tables of one data folder against their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources import schemas

TABLES = ("retail_calendar", "sales_wide", "sell_prices", "supplier_feed", "item_suppliers", "store_stock",
          "purchase_orders", "supplier_disruptions", "agent_runs", "tool_calls", "agent_actions",
          "model_replies", "stage_runs")


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types.

    A value that does not fit its declared type becomes NULL (``try_cast``) and its
    row is kept; a declared column the input lacks is a typed NULL.  When the input
    already has the declared names and types the input is returned as is, and the
    projection is otherwise one SQL expression list, so a table with thousands of
    columns costs a single call into the JVM.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    names = [f.name for f in schema.fields]
    if not keep and list(have) == names and all(have[f.name] == f.dataType for f in schema.fields):
        return df
    exprs = []
    for f in schema.fields:
        q = f"`{f.name}`"
        if f.name not in have:
            exprs.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {q}")
        elif have[f.name] == f.dataType:
            exprs.append(q)
        else:
            exprs.append(f"TRY_CAST({q} AS {f.dataType.simpleString()}) AS {q}")
    exprs.extend(keep)
    return df.selectExpr(*exprs)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class RetailTables:
    """The raw tables of one folder (``<root>/<name>.parquet``), read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        raw = self.spark.read.parquet(self.path(name))
        if name == "sales_wide":
            return conform(raw, schemas.sales_wide_schema(raw.columns))
        return conform(raw, schemas.FIXED[name])

    def read_with_metadata(self, name: str) -> DataFrame:
        """Like ``read``, also keeping the file source's hidden ``_metadata`` column for lineage."""
        raw = self.spark.read.parquet(self.path(name))
        schema = schemas.sales_wide_schema(raw.columns) if name == "sales_wide" else schemas.FIXED[name]
        return conform(raw, schema, keep=("_metadata",))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)

    @cached_property
    def day_columns(self) -> list[str]:
        """Day columns of the wide sales table (read from the file footer only)."""
        return schemas.day_columns(self.spark.read.parquet(self.path("sales_wide")).columns)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export (with header) against its declared schema, never inferring types.

    Columns are taken by their name in the header, in any order; a file whose header
    differs from the first one's fails instead of mixing columns.  Values that do not
    parse as their declared type become NULL and the row is kept.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    return conform(raw, schemas.sales_wide_schema(raw.columns) if name == "sales_wide" else schemas.FIXED[name])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row-count audit: one ``(table_name, row_count)`` row per table, from partial counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
