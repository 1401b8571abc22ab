"""Running totals over groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition should hold.
CHUNK_ROWS = 50_000


def with_running_total(df: DataFrame, key: str, chunk: Column, order: list[str], amount: str,
                       start: str = "start") -> DataFrame:
    """Add ``start``, the total of ``amount`` over the earlier rows of the same ``key``.

    Rows are ordered by ``chunk`` and, within it, by ``order``.  Only the chunk totals meet in
    one window for each key; the rows themselves are numbered chunk by chunk.  ``df`` is read
    twice and must give the same rows both times.  Keys must not be null.
    """
    df = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(key, "_chunk").agg(F.sum(amount).alias("_sum"))
              .select(key, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    return (df.join(before, [key, "_chunk"])
            .withColumn(start, F.col("_before") + F.sum(amount).over(within) - F.col(amount))
            .drop("_chunk", "_before"))
