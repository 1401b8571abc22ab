"""Group statistics on every row, and order-dependent features.

"Same-size" group statistics (the group's count, max, mean, percentile, ...) are
computed as one aggregate per group and joined back to the rows.  That keeps a
very large group from being sorted in a single task, which a window over the
whole group would do; the joined side has one row per group and is broadcast
when a count proves it small.  Order-dependent features (ordinals, lags, first
rows) use windows over already-reduced tables, such as one row per entity and
day, or per-key limits that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators.quantiles import exact_group_quantiles
from ridewise.functions.scalar import safe_divide


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_group_aggregates(df: DataFrame, keys, aggs: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row (rows with a missing key get nulls)."""
    keys = _keys(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    stats = df.filter(cond).groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    return df.join(stats, keys, "left")


def with_group_stat(df: DataFrame, keys, col: str, func: str, out: str | None = None) -> DataFrame:
    """A group's count of non-missing values, max, min or mean on every row."""
    fn = {"count": F.count, "max": F.max, "min": F.min, "mean": F.avg, "sum": F.sum}[func]
    return with_group_aggregates(df, keys, {out or f"{col}_{func}": fn(col)})


def with_group_percentile(df: DataFrame, keys, col: str, q: float = 0.75, out: str | None = None) -> DataFrame:
    """The group's interpolated ``q`` percentile of non-missing values on every row.

    The percentile comes from the distributed sort of ``exact_group_quantiles``,
    so a key holding most rows is not merged in one task.
    """
    keys = _keys(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    stats = exact_group_quantiles(df.filter(cond), keys, {out or f"{col}_p{int(q * 100)}": (col, q, False)})
    return df.join(stats, keys, "left")


def with_group_relative_range(df: DataFrame, keys, col: str, out: str | None = None) -> DataFrame:
    """``(max - min) / mean`` of non-missing values, null when the mean is 0 or absent."""
    return with_group_aggregates(df, keys, {
        out or f"{col}_relative_range": safe_divide(F.max(col) - F.min(col), F.avg(col))})


def with_group_count_above(df: DataFrame, keys, col: str, cut: float = 40, out: str | None = None) -> DataFrame:
    return with_group_aggregates(df, keys, {out or f"{col}_count_above": F.count_if(F.col(col) > cut)})


def with_group_sum_above(df: DataFrame, keys, col: str, cut: float = 40, out: str | None = None) -> DataFrame:
    """Sum of the group's values above ``cut``; 0 when there are none."""
    return with_group_aggregates(df, keys, {
        out or f"{col}_sum_above": F.coalesce(F.sum(F.when(F.col(col) > cut, F.col(col))), F.lit(0))})


def with_ordinal(df: DataFrame, key: str, order_by: list[str], out: str = "ordinal") -> DataFrame:
    """Zero-based position of each row within its key by ``order_by`` (must end in a unique column)."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w) - 1)


def keep_first(df: DataFrame, keys, order_by: list[str]) -> DataFrame:
    """First row per key by ``order_by``; a per-key limit Spark applies before the shuffle."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def with_diff(df: DataFrame, key: str, order_by: list[str], col: str, periods: int = 1,
              out: str | None = None) -> DataFrame:
    """Value minus the value ``periods`` rows earlier within the key."""
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn(out or f"{col}_diff", F.col(col) - F.lag(col, periods).over(w))


def edge_day_values(daily: DataFrame, key: str, date: str, cols: list[str]) -> DataFrame:
    """Daily value on the first and last observed day, even if missing."""
    aggs = []
    for c in cols:
        aggs += [F.min_by(c, date).alias(f"{c}_first_1d"), F.max_by(c, date).alias(f"{c}_last_1d")]
    return daily.groupBy(key).agg(*aggs)


def edge_day_means(daily: DataFrame, key: str, date: str, cols: list[str], n: int = 3) -> DataFrame:
    """Mean of the non-missing values among the first and last ``n`` observed days."""
    w = Window.partitionBy(key).orderBy(date)
    ranked = daily.withColumns({"__pos": F.row_number().over(w),
                                "__days": F.count(F.lit(1)).over(Window.partitionBy(key))})
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(F.col("__pos") <= n, F.col(c))).alias(f"{c}_first_{n}d"),
                 F.avg(F.when(F.col("__days") - F.col("__pos") < n, F.col(c))).alias(f"{c}_last_{n}d")]
    return ranked.groupBy(key).agg(*aggs)


def tail_median(df: DataFrame, key: str, order_by: list[Column], col: str, n: int = 30,
                out: str | None = None) -> DataFrame:
    """Median of ``col`` over the last ``n`` rows of each key by ``order_by`` (ascending order given).

    The ``row_number() <= n`` filter becomes a per-key limit before the shuffle,
    so a large key ships at most ``n`` rows per input partition.
    """
    desc = [c.desc_nulls_first() if isinstance(c, Column) else F.col(c).desc_nulls_first() for c in order_by]
    w = Window.partitionBy(key).orderBy(*desc)
    return (df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
            .groupBy(key).agg(F.median(col).alias(out or f"{col}_last_{n}")))


def max_daily_jump(daily: DataFrame, key: str, date: str, col: str, cut: float = 5) -> DataFrame:
    """Largest rise between consecutive day values if at least ``cut``, else 0; and
    the zero-based index of the day ending the largest rise (earliest on ties, no
    threshold, -1 without any rise)."""
    w = Window.partitionBy(key).orderBy(date)
    d = F.col(col) - F.lag(col).over(w)
    ranked = daily.withColumns({"__rise": d, "__pos": F.row_number().over(w) - 1})
    rise, pos = F.col("__rise"), F.col("__pos")
    return ranked.groupBy(key).agg(
        F.coalesce(F.when(F.max(rise) >= cut, F.max(rise)), F.lit(0.0)).alias(f"{col}_max_shift"),
        F.coalesce(F.min_by(pos, F.when(rise.isNotNull(), F.struct(-rise, pos))), F.lit(-1))
        .cast("long").alias(f"{col}_day_max_shift"))


def _day_firsts(df: DataFrame, key: str, date: str, order_col: str, col: str) -> DataFrame:
    """Per (key, date): rides, first ride's value, day mean, and the ordinal of the day's first
    ride (rides of the key on earlier dates), without a window over the key's rows."""
    days = (df.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
            .groupBy(key, date)
            .agg(F.count(F.lit(1)).alias("__rides"),
                 F.min_by(col, order_col).alias("__first_value"),
                 F.avg(col).alias("__mean")))
    wd = Window.partitionBy(key).orderBy(date)
    return days.withColumns({
        "__first_ordinal": F.coalesce(F.sum("__rides").over(wd.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)),
        "__first_rise": F.col("__first_value") - F.lag("__first_value").over(wd),
        "__mean_rise": F.col("__mean") - F.lag("__mean").over(wd),
    })


def first_ride_jump(df: DataFrame, key: str, date: str, order_col: str, col: str, cut: float = 5,
                    out: str = "gold_feature_1") -> DataFrame:
    """Largest rise of each day's first-ride value over the previous day's, if strictly above
    ``cut``, else 0 (rides ordered by ``(date, order_col)``)."""
    top = F.max("__first_rise")
    return _day_firsts(df, key, date, order_col, col).groupBy(key).agg(
        F.when(top > cut, top).otherwise(F.lit(0.0)).alias(out))


def jump_ride_ordinal(df: DataFrame, key: str, date: str, order_col: str, col: str, cut: float = 5,
                      out: str = "gold_feature_2") -> DataFrame:
    """Zero-based ordinal of the first ride on the day whose mean rises most over the
    previous day (earliest on ties), if that rise is at least ``cut``, else 0."""
    rise = F.col("__mean_rise")
    best = F.min_by(F.struct(rise.alias("rise"), F.col("__first_ordinal").alias("ordinal")),
                    F.when(rise.isNotNull(), F.struct((-rise).alias("r"), F.col(date).alias("d"))))
    return (_day_firsts(df, key, date, order_col, col).groupBy(key).agg(best.alias("__best"))
            .select(key, F.when(F.col("__best.rise") >= cut, F.col("__best.ordinal")).otherwise(F.lit(0))
                    .cast("long").alias(out)))


def change_point_frame(df: DataFrame, key: str, date: str, order_col: str, col: str, cut: float = 5) -> DataFrame:
    """Both change-point features from one day table (one aggregate and one small window)."""
    days = _day_firsts(df, key, date, order_col, col)
    top = F.max("__first_rise")
    rise = F.col("__mean_rise")
    best = F.min_by(F.struct(rise.alias("rise"), F.col("__first_ordinal").alias("ordinal")),
                    F.when(rise.isNotNull(), F.struct((-rise).alias("r"), F.col(date).alias("d"))))
    return (days.groupBy(key)
            .agg(F.when(top > cut, top).otherwise(F.lit(0.0)).alias("gold_feature_1"), best.alias("__best"))
            .select(key, "gold_feature_1",
                    F.when(F.col("__best.rise") >= cut, F.col("__best.ordinal")).otherwise(F.lit(0))
                    .cast("long").alias("gold_feature_2")))
