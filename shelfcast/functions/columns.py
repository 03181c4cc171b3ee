"""Column expressions for codes, keys, bands and safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_key(date: str | Column) -> Column:
    """The date as the integer ``yyyyMMdd``; defined for any date, in the calendar or not."""
    d = col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def item_number(item_id: str | Column) -> Column:
    """The 8-digit number that ends an item code, as a BIGINT (NULL if absent)."""
    return F.regexp_extract(col(item_id), r"(\d{8})$", 1).try_cast("bigint")


def store_number(store_id: str | Column) -> Column:
    """The first run of digits in a store code, as a BIGINT (NULL if none)."""
    return F.regexp_extract(col(store_id), r"(\d+)", 1).try_cast("bigint")


def supplier_number(supplier_code: str | Column) -> Column:
    """The 6-digit number that ends a supplier code, as a BIGINT (NULL if absent)."""
    return F.regexp_extract(col(supplier_code), r"(\d{6})$", 1).try_cast("bigint")


def dc_region(dc_code: str | Column) -> Column:
    """A distribution-centre code without its ``DC_`` prefix."""
    return F.regexp_replace(col(dc_code), r"^DC_", "")


def surrogate_key(*cols: str | Column) -> Column:
    """A deterministic BIGINT key from natural-key columns (stable across runs)."""
    return F.xxhash64(*[col(c) for c in cols])


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def band_below(value: Column, bands: Sequence[tuple[float, object]], default: object) -> Column:
    """First band whose bound the value is strictly below; ``default`` otherwise (and for NULL)."""
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def band_above(value: Column, bands: Sequence[tuple[float, object]], default: object) -> Column:
    """First band whose bound the value is strictly above; ``default`` otherwise (and for NULL)."""
    expr = None
    for bound, label in bands:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def band_at_least(value: Column, bands: Sequence[tuple[float, object]], default: object) -> Column:
    """First band whose bound the value reaches; ``default`` otherwise (NULL stays NULL-safe via caller)."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial ``WindowGroupLimit``
    before the shuffle: each map task keeps one row per key, so a hot key ships one
    row per task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "_rn") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their position in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def struct_counts(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``key -> map(value -> count)`` built from grouped counts (no per-row Python)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).count()
    return counts.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(value), F.col("count"))))).alias(out))


def one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into a single row without a cross join.

    Each part contributes its own columns (others NULL) to a union, and a global
    ``max`` per column folds the union into one row.
    """
    u = parts[0]
    for part in parts[1:]:
        u = u.unionByName(part, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])
