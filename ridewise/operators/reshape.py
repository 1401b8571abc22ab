"""Reshaping: pivot counts, grouped statistics with flat names, and wide-to-long melts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, index: str, column: str, levels: list[str] | None = None,
                suffix: str = "_count") -> DataFrame:
    """Rows per (index, level), one zero-filled column per level named ``{level}_count``.

    Written as one conditional count per level in a single aggregate.  Spark's
    ``pivot`` would need a pass to find the levels when they are not given, and
    it leaves empty cells null.
    """
    if levels is None:
        # The distinct levels of a categorical column: a bounded list.
        levels = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
    return df.filter(F.col(index).isNotNull()).groupBy(index).agg(
        *[F.count_if(F.col(column) == lvl).alias(f"{lvl}{suffix}") for lvl in levels])


_FUNCS = {"min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum, "std": F.stddev_samp, "count": F.count}


def pivot_stats(df: DataFrame, index: str, values: list[str], funcs: list[str]) -> DataFrame:
    """Each function of each value column per index, named ``{value}_{func}`` and ordered by
    function first (all mins, then all maxes, ...)."""
    return df.filter(F.col(index).isNotNull()).groupBy(index).agg(
        *[_FUNCS[f](v).alias(f"{v}_{f}") for f in funcs for v in values])


def melt_signals(df: DataFrame, id_cols: list[str], value_cols: list[str], position: str = "orders",
                 value: str = "value") -> DataFrame:
    """Wide readings to long rows ``(ids..., position, value)``, missing values kept.

    The position is the integer inside each column name (``p10`` -> 10), so
    readings sort numerically rather than as text.
    """
    def pos(c: str) -> int:
        m = re.search(r"(\d+)$", c)
        return int(m.group(1)) if m else value_cols.index(c) + 1

    entries = F.array(*[F.struct(F.lit(pos(c)).alias(position), F.col(c).cast("double").alias(value))
                        for c in value_cols])
    return df.select(*id_cols, F.inline(entries))
