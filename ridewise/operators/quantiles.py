"""Exact per-group quantiles that spread one large group over many tasks.

Spark's ``percentile`` and ``median`` aggregates merge a group's whole value
histogram in one task, so for a key that holds a large share of the rows that
task holds every distinct value of the key.  Here the values are sorted
globally instead:

1. every wanted column becomes rows ``(measure, key, value)``, and repeated
   values collapse into one weighted row (combined before the shuffle);
2. a range-partitioned sort on ``(measure, key, value)``, nulls first, splits a
   large group over as many partitions as its volume needs, and every row gets
   its place from ``monotonically_increasing_id`` (sort partition in the high
   bits, position inside it in the low bits).  The sorted rows are
   checkpointed, so every later pass reads the same rows and lineage is cut;
3. one aggregate gives the weight of each group in each sort partition (at most
   partitions + groups rows); a window over that small table gives the rows of
   the group in earlier partitions;
4. a window over those segments and the wanted ranks finds the sort partition
   that holds each rank;
5. a window over each (measure, key, sort partition) chunk, which the range sort
   bounds to one partition of rows, gives every weighted row its starting rank
   and hands each wanted rank the value of the row that covers it.

No join pairs rows within a group and nothing is broadcast.
The interpolation is the linear one of Spark's ``percentile`` (and NumPy's
default): position ``q * (n - 1)`` among the ``n`` non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.session import work_dir

# Low bits of monotonically_increasing_id that hold the place inside a partition.
_PLACE_BITS = 33


def exact_group_quantiles(df: DataFrame, keys: str | list[str],
                          specs: dict[str, tuple[str, float, bool]]) -> DataFrame:
    """One row per group of ``keys`` with one column per entry of ``specs``.

    ``specs`` maps an output name to ``(column, q, strict)``: the linearly
    interpolated ``q`` quantile of ``column`` in the group.  With ``strict`` the
    result is null when any value of the group is null (NumPy's form); without
    it nulls are skipped (Spark's ``percentile``).  A group with no non-null
    value gets null.  Rows with a null key form their own group.
    """
    if isinstance(keys, str):
        return _quantiles_by_key(df, keys, specs)
    if len(keys) == 1:
        return _quantiles_by_key(df, keys[0], specs)
    packed = _quantiles_by_key(df.withColumn("__g", F.struct(*keys)), "__g", specs)
    return packed.select(*[F.col("__g")[k].alias(k) for k in keys], *specs)


def _quantiles_by_key(df: DataFrame, key: str, specs: dict[str, tuple[str, float, bool]]) -> DataFrame:
    spark = df.sparkSession
    cols = list(dict.fromkeys(c for c, _, _ in specs.values()))
    measure = {c: i for i, c in enumerate(cols)}
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(i).alias("__m"), F.col(c).cast("double").alias("__v")) for c, i in measure.items()
    ])))

    # Repeated readings collapse before the sort: one weighted row per distinct
    # (measure, key, value), combined partially before the shuffle.
    weighted = long.groupBy("__m", key, "__v").agg(F.count(F.lit(1)).alias("__w"))
    work_dir(spark)
    ranked = (weighted.orderBy("__m", key, F.col("__v").asc_nulls_first())
              .withColumn("__i", F.monotonically_increasing_id())
              .withColumn("__p", F.shiftright("__i", _PLACE_BITS))
              .checkpoint())

    part = Window.partitionBy("__m", key).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    segments = (ranked.groupBy("__p", "__m", key)
                .agg(F.sum("__w").alias("__c"), F.sum(F.when(F.col("__v").isNotNull(), F.col("__w"))).alias("__cv"))
                .withColumn("__before", F.coalesce(F.sum("__c").over(part), F.lit(0))))
    counts = segments.groupBy("__m", key).agg(F.sum("__c").alias("__n_all"),
                                               F.coalesce(F.sum("__cv"), F.lit(0)).alias("__n"))

    # One row per (group, output): the interpolation position among the non-null
    # values and the two ranks around it, counted in the sorted group, where the
    # nulls come first.
    wanted = F.array(*[F.struct(F.lit(name).alias("__s"), F.lit(measure[c]).alias("__sm"),
                                F.lit(float(q)).alias("__q"), F.lit(bool(strict)).alias("__strict"))
                       for name, (c, q, strict) in specs.items()])
    nulls = F.col("__n_all") - F.col("__n")
    asks = (counts.select(key, "__m", "__n", "__n_all", F.inline(wanted))
            .filter(F.col("__sm") == F.col("__m"))
            .withColumn("__pos", F.col("__q") * (F.col("__n") - 1))
            .withColumns({"__lo": F.floor("__pos").cast("long"), "__hi": F.ceil("__pos").cast("long")})
            .withColumns({"__r_lo": nulls + F.col("__lo"), "__r_hi": nulls + F.col("__hi")}))

    # The sort partition holding each wanted rank: the last segment starting at
    # or before it (a window over segments and ranks; no pairs are formed).
    ranks = (asks.filter(F.col("__n") > 0)
             .select("__m", key, F.explode(F.array_distinct(F.array("__r_lo", "__r_hi"))).alias("__r"))
             .distinct())
    marks = segments.select("__m", key, F.col("__before").alias("__at"), F.lit(0).alias("__kind"),
                            "__p", "__before", F.lit(None).cast("long").alias("__r"))
    calls = ranks.select("__m", key, F.col("__r").alias("__at"), F.lit(1).alias("__kind"),
                         F.lit(None).cast("long").alias("__p"), F.lit(None).cast("long").alias("__before"),
                         "__r")
    upto = (Window.partitionBy("__m", key).orderBy("__at", "__kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (marks.unionByName(calls)
              .withColumns({"__seg_p": F.last("__p", ignorenulls=True).over(upto),
                            "__seg_before": F.last("__before", ignorenulls=True).over(upto)})
              .filter(F.col("__kind") == 1)
              .select("__m", key, F.col("__seg_p").alias("__p"), "__r",
                      (F.col("__r") - F.col("__seg_before")).alias("__at")))

    # Inside one (measure, key, sort partition) chunk, which the range sort keeps
    # to at most one partition of rows: each weighted row starts where the rows
    # before it end, and a rank takes the value of the last row starting at or
    # before it.
    within = (Window.partitionBy("__m", key, "__p").orderBy("__i")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = ranked.select("__m", key, "__p", (F.sum("__w").over(within) - F.col("__w")).alias("__at"),
                           F.lit(0).alias("__kind"), "__v", F.lit(None).cast("long").alias("__r"))
    lookups = placed.select("__m", key, "__p", "__at", F.lit(1).alias("__kind"),
                            F.lit(None).cast("double").alias("__v"), "__r")
    chunk = (Window.partitionBy("__m", key, "__p").orderBy("__at", "__kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = (starts.unionByName(lookups)
              .withColumn("__found", F.last("__v", ignorenulls=True).over(chunk))
              .filter(F.col("__kind") == 1)
              .select(F.col("__m").alias("__vm"), F.col(key).alias("__key"), "__r", F.col("__found").alias("__v")))

    same_group = (F.col("__m") == F.col("__vm")) & F.col(key).eqNullSafe(F.col("__key"))
    bounds = (asks.join(values, same_group, "left")
              .groupBy(key, "__s", "__pos", "__lo", "__hi", "__n", "__n_all", "__strict")
              .agg(F.max(F.when(F.col("__r") == F.col("__r_lo"), F.col("__v"))).alias("__v_lo"),
                   F.max(F.when(F.col("__r") == F.col("__r_hi"), F.col("__v"))).alias("__v_hi")))
    lo, hi, pos = F.col("__lo"), F.col("__hi"), F.col("__pos")
    value = (F.when((F.col("__n") == 0) | (F.col("__strict") & (F.col("__n") < F.col("__n_all"))), F.lit(None))
             .when(lo == hi, F.col("__v_lo"))
             .otherwise((hi - pos) * F.col("__v_lo") + (pos - lo) * F.col("__v_hi")))
    return (bounds.withColumn("__q_value", value.cast("double"))
            .groupBy(key)
            .agg(*[F.max(F.when(F.col("__s") == name, F.col("__q_value"))).alias(name) for name in specs]))
