"""Grouped aggregates.

Each function returns one row per group.  The algebraic ones (count, sum, mean,
min, max, variance) combine partially on the map side, so a key holding a large
share of the rows never gathers its raw rows in one task.  Order statistics that
need more than a running state (mode, second-largest) are written as two
partial aggregations instead of collecting the group.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators.quantiles import exact_group_quantiles
from ridewise.functions.scalar import safe_divide

_FUNCS: dict[str, Callable[[str], Column]] = {
    "count": lambda c: F.count(c),
    "mean": lambda c: F.avg(c),
    "sum": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "std": lambda c: F.stddev_samp(c),
    "median": lambda c: F.median(c),
    "nunique": lambda c: F.count_distinct(c),
}


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def group_mean(df: DataFrame, keys, cols: list[str], suffix: str = "") -> DataFrame:
    """Mean of several columns per key (rows with a null key form no group)."""
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(*[F.avg(c).alias(c + suffix) for c in cols])


def group_multi_agg(df: DataFrame, keys, cols: list[str], funcs: list[str]) -> DataFrame:
    """Every function on every column in one aggregate, named ``{col}_{func}``."""
    keys = _keys(keys)
    aggs = [_FUNCS[f](c).alias(f"{c}_{f}") for c in cols for f in funcs]
    return _non_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def group_named_agg(df: DataFrame, keys, **specs: tuple[str, str | Callable[[Column], Column]]) -> DataFrame:
    """Named ``(column, function)`` pairs; a function may be a name or any Column -> Column."""
    keys = _keys(keys)
    aggs = []
    for name, (col, fn) in specs.items():
        expr = _FUNCS[fn](col) if isinstance(fn, str) else fn(F.col(col))
        if fn == "sum":
            expr = F.coalesce(expr, F.lit(0))
        aggs.append(expr.alias(name))
    return _non_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def group_nunique(df: DataFrame, keys, col: str, approx: bool = False, rsd: float = 0.05) -> DataFrame:
    """Distinct non-null values per key; exact, or HyperLogLog++ on request."""
    keys = _keys(keys)
    expr = F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)
    return _non_null_keys(df, keys).groupBy(*keys).agg(expr.alias(f"{col}_nunique"))


def group_percentile(df: DataFrame, keys, col: str, q: float = 0.9, skip_missing: bool = False,
                     approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Interpolated percentile per key.

    By default a group holding a missing value gets null (NumPy's form); with
    ``skip_missing`` missing values are ignored.  ``approx`` uses the
    Greenwald-Khanna sketch; the exact form sorts the values across tasks
    (``ridewise.operators.quantiles``), so neither holds a whole group in one task.
    """
    keys = _keys(keys)
    name = f"{col}_p{int(round(q * 100))}"
    if not approx:
        return exact_group_quantiles(_non_null_keys(df, keys), keys, {name: (col, q, not skip_missing)})
    expr = F.percentile_approx(col, q, accuracy)
    if not skip_missing:
        expr = F.when(F.count(col) == F.count(F.lit(1)), expr)
    return _non_null_keys(df, keys).groupBy(*keys).agg(expr.alias(name))


def group_median(df: DataFrame, keys, col: str) -> DataFrame:
    """Median that skips missing values."""
    keys = _keys(keys)
    return exact_group_quantiles(_non_null_keys(df, keys), keys, {f"{col}_median": (col, 0.5, False)})


def group_std(df: DataFrame, keys, col: str) -> DataFrame:
    """Sample standard deviation (null for a single value)."""
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.stddev_samp(col).alias(f"{col}_std"))


def group_nth_largest(df: DataFrame, keys, col: str, n: int = 2, out: str | None = None) -> DataFrame:
    """The ``n``-th value from the top, missing values ranking above every number.

    Duplicates count (9, 9, 5 gives 9 as the second); a group of fewer than ``n`` rows gives null.  Equal values
    are counted first; the counts are added up from the top until they reach ``n``.  The top ``n``
    distinct values are enough for that, so a key ships at most ``n`` rows per task.
    """
    keys = _keys(keys)
    value = F.col(col).cast("double").alias("__v")
    counts = _non_null_keys(df, keys).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    down = Window.partitionBy(*keys).orderBy(F.col("__v").desc_nulls_first())
    upto = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = (counts.withColumn("__rank", F.row_number().over(down)).filter(F.col("__rank") <= n)
           .withColumn("__reached", F.sum("__n").over(upto) >= n))
    return top.groupBy(*keys).agg(
        F.min_by("__v", F.when(F.col("__reached"), F.col("__rank"))).alias(out or f"{col}_top{n}"))


def group_min_max_ratio(df: DataFrame, keys, col: str) -> DataFrame:
    """``min / max`` of non-missing values, null when the maximum is 0 or absent."""
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(
        safe_divide(F.min(col), F.max(col)).alias(f"{col}_min_max_ratio"))


def group_mode(df: DataFrame, keys, col: str, out: str | None = None) -> DataFrame:
    """Most frequent non-missing value per key, the smallest on ties.

    Counted per (key, value) first, so the per-key state is one row per distinct
    value rather than the group's rows.
    """
    keys = _keys(keys)
    counts = (_non_null_keys(df, keys).filter(F.col(col).isNotNull())
              .groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n")))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(col), F.struct((-F.col("__n")).alias("n"), F.col(col).alias("v"))).alias(out or f"{col}_mode"))


def group_exceeds(df: DataFrame, keys, col: str, cut: float = 100, out: str | None = None) -> DataFrame:
    """1 if the group's largest non-missing value is above ``cut``, else 0."""
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(
        F.when(F.coalesce(F.max(col) > cut, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias(out or f"{col}_exceeds"))


def daily_means(df: DataFrame, key: str, date: str, cols: list[str]) -> DataFrame:
    """Mean per entity and day, named ``{col}_avg_1d``."""
    return _non_null_keys(df, [key, date]).groupBy(key, date).agg(
        *[F.avg(c).alias(f"{c}_avg_1d") for c in cols])


def daily_mean_stats(df: DataFrame, key: str, date: str, cols: list[str]) -> DataFrame:
    """Mean, sample std, min and max of the daily means, so each day weighs the same."""
    daily = daily_means(df, key, date, cols)
    aggs = []
    for stat, fn in (("avg", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max)):
        aggs += [fn(f"{c}_avg_1d").alias(f"{c}_avg_{stat}") for c in cols]
    return daily.groupBy(key).agg(*aggs)


def group_count_near_zero(df: DataFrame, keys, col: str, eps: float = 0.05) -> DataFrame:
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(
        F.count_if(F.abs(F.col(col)) < eps).alias(f"{col}_near_zero"))


def group_first(df: DataFrame, keys, col: str, order_by: list[str]) -> DataFrame:
    """Value in the first row of the group by ``order_by`` (kept even if missing)."""
    keys = _keys(keys)
    return _non_null_keys(df, keys).groupBy(*keys).agg(
        F.min_by(F.col(col), F.struct(*order_by)).alias(f"{col}_first"))


def value_counts(df: DataFrame, cols: list[str], value_name: str = "value") -> DataFrame:
    """Frequency of each non-missing value of several columns, as one long table.

    The columns are unpivoted (cast to text) and counted in a single aggregate.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", value_name)
    return (long.filter(F.col(value_name).isNotNull())
            .groupBy("column_name", value_name).agg(F.count(F.lit(1)).alias("count")))


def distinct_values(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Distinct combinations (missing included), optionally alongside ``by`` columns."""
    return df.select(*(list(by or []) + list(cols))).distinct()


def target_mean_by_category(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Mean target and row count per level of each categorical column (one long table)."""
    long = df.select(target, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [target], cols, "column_name", "level")
    return (long.filter(F.col("level").isNotNull())
            .groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias("cars"), F.avg(target).alias(f"{target}_mean")))
