"""Data-quality audit of the raw feeds: repeated rows, failed value checks and orphan references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import one_row
from shelfcast.operators.normalize import pack_days
from shelfcast.sources.schemas import DAY_COLUMN


def _flagged(distinct: DataFrame, value_check: Column | None, refs: Sequence[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct rows with ``value_failed``, ``ref_failed`` and the list of failed checks."""
    df = distinct.withColumn("value_failed", F.coalesce(value_check, F.lit(False)) if value_check is not None
                             else F.lit(False))
    ref_flags = []
    for i, (keys_df, keys) in enumerate(refs):
        flag = f"_ref{i}"
        df = df.join(keys_df.select(*keys).distinct().withColumn(flag, F.lit(True)), keys, "left")
        ref_flags.append((F.col(flag).isNull(), f"unknown {'/'.join(keys)}"))
    ref_failed = F.lit(False)
    for c, _ in ref_flags:
        ref_failed = ref_failed | c
    checks = F.array_compact(F.array(F.when(F.col("value_failed"), F.lit("value check")),
                                     *[F.when(c, F.lit(m)) for c, m in ref_flags]))
    return (df.withColumn("ref_failed", ref_failed).withColumn("failed_checks", checks)
            .drop(*[f"_ref{i}" for i in range(len(refs))]))


def audit_table(name: str, raw: DataFrame, value_check: Column | None,
                refs: Sequence[tuple[DataFrame, list[str]]], as_of: Column) -> tuple[DataFrame, DataFrame]:
    """(report row, flagged distinct rows) of one table."""
    flagged = _flagged(raw.dropDuplicates(), value_check, refs)
    total = raw.agg(F.count(F.lit(1)).alias("total_records"))
    dist = flagged.agg(F.count(F.lit(1)).alias("_distinct"), F.count_if("value_failed").alias("null_records"),
                       F.count_if(F.col("value_failed") | F.col("ref_failed")).alias("failed_records"))
    row = one_row([total, dist])
    report = row.select(F.lit(name).alias("table_name"), as_of.alias("validation_date"), "total_records",
                        "failed_records", (F.col("total_records") - F.col("_distinct")).alias("duplicate_records"),
                        "null_records",
                        (1 - F.try_divide(F.col("failed_records").cast("double"), F.col("_distinct").cast("double")))
                        .alias("quality_score"))
    return report, flagged


def any_day_bad() -> Column:
    """True when any day value of a packed wide sales row is NULL or negative."""
    return F.expr("exists(days, x -> x IS NULL OR x < 0)")


def quality_audit(wide: DataFrame, prices: DataFrame, stock: DataFrame, orders: DataFrame,
                  disruptions: DataFrame, feed: DataFrame, as_of: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Quality report of the five checked feeds and each feed's flagged distinct rows."""
    day_cols = [c for c in wide.columns if DAY_COLUMN.match(c)]
    # whole-row checks on the wide table run on its packed form (ids + one day array):
    # the same distinct rows, grouped on 7 columns instead of ~1,500
    packed = pack_days(wide, day_cols)
    series = wide.select("item_id", "store_id")
    items = wide.select("item_id")
    sups = feed.select("supplier_code")
    specs = {
        "sales_wide": (packed, any_day_bad(), []),
        "sell_prices": (prices, F.col("sell_price").isNull() | ~(F.col("sell_price") > 0), [(series, ["item_id", "store_id"])]),
        "store_stock": (stock, F.col("days_of_cover").isNull() | (F.col("inventory_qty") < 0),
                        [(series, ["item_id", "store_id"])]),
        "purchase_orders": (orders, None, [(items, ["item_id"]), (sups, ["supplier_code"])]),
        "supplier_disruptions": (disruptions, None, [(sups, ["supplier_code"])]),
    }
    reports, flagged = [], {}
    for name, (df, check, refs) in specs.items():
        r, f = audit_table(name, df, check, refs, as_of)
        reports.append(r)
        flagged[name] = f
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out, flagged
