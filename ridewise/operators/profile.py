"""Column profiling: summaries, missing values, cardinality, correlation, histograms.

Each profile covers all requested columns in one pass, so the number of Spark jobs does not grow with
the number of columns.  Counts are one wide aggregate, turned into rows afterwards.  Correlations
and densities are sums of small arrays that each task keeps for its rows.  Other profiles read a long
``(column_name, value)`` view built with ``unpivot``.  Per-column side tables (one row per column, a
bound set by the schema) are broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ridewise.functions.scalar import safe_divide
from ridewise.operators.quantiles import exact_group_quantiles


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def long_values(df: DataFrame, cols: list[str], cast: str = "double") -> DataFrame:
    """``(column_name, value)`` rows for every listed column, nulls kept, ``NaN`` as null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = []
    for c in cols:
        src = F.col(c)
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            # Adding 0.0 turns -0.0 into 0.0, so both spell the same value as text.
            src = F.when(~F.isnan(src), src + F.lit(0.0))
        vals.append(src.cast(cast).alias(c))
    return df.select(*vals).unpivot([], cols, "column_name", "value")


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ordinal, name, Spark SQL type, and the table's row and column counts."""
    spark = df.sparkSession
    fields = [(table_name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(fields, "table_name string, ordinal int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("table_rows")).withColumn("table_name", F.lit(table_name))
    return (cols.join(F.broadcast(rows), "table_name")
            .withColumn("table_columns", F.lit(len(fields)).cast("int")))


def describe_columns(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, p25, p50, p75 and max of each numeric column.

    Quantiles are exact and linearly interpolated, or with ``approx`` taken from a
    bounded-size sketch whose answers are values of the column.
    """
    cols = cols or numeric_columns(df)
    v = F.col("value")
    values = long_values(df, cols)
    stats = values.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    if approx:
        qs = (values.groupBy("column_name")
              .agg(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("__q"))
              .select("column_name", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"),
                      F.col("__q")[2].alias("p75")))
    else:
        # Each group is a whole column: the exact quartiles come from a sort spread over tasks.
        qs = exact_group_quantiles(values, "column_name", {
            "p25": ("value", 0.25, False), "p50": ("value", 0.5, False), "p75": ("value", 0.75, False)})
    out = stats.join(qs, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50",
                      "p75", "max")


def missing_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing count and percentage of rows per column."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols], F.count(F.lit(1)).alias("__rows"))
    return counts.unpivot("__rows", cols, "column_name", "missing").filter("__rows > 0").select(
        "column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("__rows")).alias("missing_pct"))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """All rows and rows repeating an earlier row (null equals null), in one shuffle.

    Rows are told apart by the SHA-256 digest of all their values, so that wide rows need no more memory than narrow ones.
    """
    def exact(name: str, kind: str):
        # Negative zero equals zero.
        return (F.col(f"`{name}`") + F.lit(0).cast(kind) if kind in ("double", "float") else F.col(f"`{name}`")).cast("string")

    values = F.to_json(F.array(*[exact(name, kind) for name, kind in df.dtypes]))
    per_row = df.groupBy(F.unhex(F.sha2(values, 256)).alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.lit(table_name).alias("table_name"),
                       F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                       F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("repeated_rows"))


def cardinality_profile(df: DataFrame, cols: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Distinct non-null values per column, share of rows, and rank (most distinct first, then name)."""
    cols = cols or df.columns
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    distinct = (long_values(df, cols, cast="string").filter(F.col("value").isNotNull())
                .groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = (names.join(distinct, "column_name", "left").fillna({"distinct_values": 0})
           .join(F.broadcast(total), how="inner"))
    w = Window.orderBy(F.col("distinct_values").desc(), F.col("column_name"))
    return out.select(
        "column_name", F.col("distinct_values").cast("long").alias("distinct_values"),
        F.round(safe_divide(F.col("distinct_values"), F.col("__rows")), digits).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def zero_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Values equal to 0 per column."""
    cols = cols or numeric_columns(df)
    return (df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in cols], F.count(F.lit(1)).alias("__rows"))
            .unpivot("__rows", cols, "column_name", "zeros").filter("__rows > 0").select("column_name", "zeros"))


#: What is summed over the rows that have both columns of a pair, and the ranges of both.
PAIR_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
PAIR_RANGES = ["x_lo", "x_hi", "y_lo", "y_hi"]


def _pair_moments(centres: list[float]):
    """Moments of all ordered column pairs of one task's rows, around fixed centres, as one row per pair."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centres)
        sums = np.zeros((len(PAIR_SUMS), k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = ~np.isnan(values)
            x, one = np.where(there, values - centres, 0.0), there.astype(float)
            both = one.T @ one
            sums += [both, x.T @ one, one.T @ x, (x * x).T @ one, one.T @ (x * x), x.T @ x]
            for j in range(k):
                beside = values[there[:, j]]
                if len(beside):
                    low[:, j] = np.fmin(low[:, j], np.fmin.reduce(beside, axis=0))
                    high[:, j] = np.fmax(high[:, j], np.fmax.reduce(beside, axis=0))
        columns = [*sums, low, high, low.T, high.T]
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), *[pa.array(c.ravel()) for c in columns]],
                                         ["pair", *PAIR_SUMS, *PAIR_RANGES])
    return moments


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r over pairwise-complete rows for every ordered pair, diagonal included.

    One aggregate finds the column means.  Each task then sums the moments of all pairs around
    them in small matrices, and the tasks' sums are added up.  r is null for a constant column or fewer
    than two complete rows.
    """
    cols = cols or numeric_columns(df)
    values = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(f"v{i}")
                         for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    parts = values.mapInArrow(_pair_moments([float(m or 0.0) for m in means]),
                              "pair int, " + ", ".join(f"{c} double" for c in PAIR_SUMS + PAIR_RANGES))
    total = parts.groupBy("pair").agg(*[F.sum(c).alias(c) for c in PAIR_SUMS],
                                      *[(F.min if c.endswith("lo") else F.max)(c).alias(c) for c in PAIR_RANGES])
    # Rounding can leave a constant column a variance above 0, so its range decides.
    r = F.expr("""if(x_lo < x_hi and y_lo < y_hi,
        try_divide(sxy - sx * sy / n, sqrt((sxx - sx * sx / n) * (syy - sy * sy / n))), null)""")
    names = df.sparkSession.createDataFrame(
        [(i * len(cols) + j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "pair int, col_a string, col_b string")
    # One row per column pair on both sides: a table bounded by the schema.
    out = names.join(F.broadcast(total.select("pair", "n", r.alias("r"))), "pair", "left")
    return out.select(
        "col_a", "col_b",
        # greatest/least skip nulls, so only present values are clamped to [-1, 1].
        F.when(F.col("r").isNotNull(), F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0))).alias("r"),
        F.coalesce("n", F.lit(0)).cast("long").alias("pairs"))


def correlated_pairs(corr: DataFrame, cut: float = 0.8) -> DataFrame:
    """Unordered pairs of distinct columns (``col_a < col_b``) with ``|r| >= cut``."""
    return corr.filter((F.col("col_a") < F.col("col_b")) & (F.abs("r") >= cut)).select("col_a", "col_b", "r")


def _bin_index(v, lo, width, bins: int):
    """The bin whose reported edges hold ``v``.

    The division may round a value on an edge to the wrong side, so its result is compared
    with the edges as they are reported and moved by one where needed.
    """
    at = F.floor((v - lo) / width).cast("int") + 1
    moved = at - (v < lo + (at - 1) * width).cast("int") + (v >= lo + at * width).cast("int")
    return F.greatest(F.lit(1), F.least(moved, F.lit(bins)))


def _edges(lo_col: str = "__lo", hi_col: str = "__hi"):
    """Range of a column; a constant column spans value - 0.5 to value + 0.5."""
    lo = F.when(F.col(lo_col) == F.col(hi_col), F.col(lo_col) - 0.5).otherwise(F.col(lo_col))
    hi = F.when(F.col(lo_col) == F.col(hi_col), F.col(hi_col) + 0.5).otherwise(F.col(hi_col))
    return lo, hi


def histogram(df: DataFrame, cols: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width counts from min to max of each column, last bin closed, all bins listed."""
    cols = cols or numeric_columns(df)
    long = long_values(df, cols).filter(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    lo, hi = _edges()
    ranges = ranges.select("column_name", lo.alias("lo"), ((hi - lo) / bins).alias("width"))
    # One row per column: a broadcast bounded by the column count.
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name", _bin_index(F.col("value"), F.col("lo"), F.col("width"), bins).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_by_class(df: DataFrame, value: str, label: str, bins: int = 30) -> DataFrame:
    """Counts per (label, bin) on edges shared by all labels; every label-bin pair is listed."""
    data = df.select(F.col(value).cast("double").alias("__v"), F.col(label).alias("label")).filter(
        F.col("__v").isNotNull())
    rng = data.agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    lo, hi = _edges()
    rng = rng.select(lo.alias("lo"), ((hi - lo) / bins).alias("width"))
    # A single-row range table.
    binned = data.join(F.broadcast(rng), how="inner").select(
        "label", _bin_index(F.col("__v"), F.col("lo"), F.col("width"), bins).alias("bin"))
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("count"))
    labels = data.select("label").distinct()
    grid = (labels.join(F.broadcast(rng), how="inner")
            .select("label", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (grid.join(counts, ["label", "bin"], "left")
            .select("label", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def pair_density(df: DataFrame, x: str, y: str, label: str | None = None, bins: int = 20) -> DataFrame:
    """2-D equal-width bin counts of two columns (per label), non-empty cells only."""
    keep = [F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")]
    if label:
        keep.append(F.col(label).alias("label"))
    data = df.select(*keep).filter(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    rng = data.agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"),
                   F.min("__y").alias("__ylo"), F.max("__y").alias("__yhi"))
    xlo, xhi = _edges("__lo", "__hi")
    ylo, yhi = _edges("__ylo", "__yhi")
    rng = rng.select(xlo.alias("xlo"), ((xhi - xlo) / bins).alias("xw"),
                     ylo.alias("ylo"), ((yhi - ylo) / bins).alias("yw"))
    binned = data.join(F.broadcast(rng), how="inner").select(
        *(["label"] if label else []),
        _bin_index(F.col("__x"), F.col("xlo"), F.col("xw"), bins).alias("bin_x"),
        _bin_index(F.col("__y"), F.col("ylo"), F.col("yw"), bins).alias("bin_y"))
    return binned.groupBy(*(["label"] if label else []), "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


def box_stats(df: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier count.

    Quartiles come from the distributed sort of ``exact_group_quantiles`` (a
    group may be the whole column); the whiskers need a second pass over the
    values with the group's fences joined back (one row per group).
    """
    keys = [by] if by else []
    data = df.select(*keys, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    if by:
        data = data.filter(F.col(by).isNotNull())
    quartiles = {"q1": ("__v", 0.25, False), "median": ("__v", 0.5, False), "q3": ("__v", 0.75, False)}
    if by:
        sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("cars"))
        qs = sizes.join(exact_group_quantiles(data, keys, quartiles), keys, "inner")
    else:
        whole = data.withColumn("__all", F.lit(0))
        sizes = whole.groupBy("__all").agg(F.count(F.lit(1)).alias("cars"))
        qs = sizes.join(exact_group_quantiles(whole, "__all", quartiles), "__all").drop("__all")
    qs = qs.withColumns({"__low": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                         "__high": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = data.join(qs.select(*keys, "__low", "__high"), keys) if by else \
        data.join(F.broadcast(qs.select("__low", "__high")), how="inner")
    v = F.col("__v")
    whisk = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("__low"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__high"), v)).alias("whisker_high"),
        F.count_if((v < F.col("__low")) | (v > F.col("__high"))).alias("outliers"))
    out = qs.join(whisk, keys, "left") if by else qs.join(F.broadcast(whisk), how="inner")
    return out.select(*keys, F.col("cars").cast("long").alias("cars"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers"))


def kernel_density(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth ``s * n^(-1/5)``.

    The four scalars (n, s, min, max) come from one aggregate.  Each task then sums the kernels of its
    values on the whole grid in one array, and the tasks' arrays are added up.
    """
    data = df.select(F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    st = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("__v").alias("s"),
                  F.min("__v").alias("lo"), F.max("__v").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n or s is None or s == 0:
        return df.sparkSession.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    grid = lo + np.arange(points) * ((hi - lo) / (points - 1) if points > 1 else 0.0)

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            total += np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(points), pa.int32()), pa.array(grid), pa.array(total)],
                                         ["point", "x", "k"])

    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (data.mapInArrow(kernels, "point int, x double, k double").groupBy("point", "x")
            .agg((F.sum("k") * norm).alias("density")))
