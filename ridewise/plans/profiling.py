"""Profiling jobs over the car-sharing tables: one long result table per profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.scalar import squared_radius
from ridewise.operators import profile as prof
from ridewise.operators.aggregates import target_mean_by_category
from ridewise.session import run_dir
from ridewise.sources.tables import NOISE_CATEGORICAL, PROJECT_TABLES, TRIP_NUMERIC, read_table

CAR_CATEGORIES = ["model", "car_type", "fuel_type"]
NOISE_NUMERIC = [f"feature_{i}" for i in range(20) if i not in NOISE_CATEGORICAL]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table's row count, column count, and each column's name and Spark SQL type."""
    return _union([prof.table_overview(read_table(spark, data_dir, t), t) for t in PROJECT_TABLES]).select(
        "table_name", "ordinal", "column_name", "data_type", "table_rows", "table_columns")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and rows repeating an earlier row, per table."""
    return _union([prof.duplicate_count(read_table(spark, data_dir, t), t) for t in PROJECT_TABLES])


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "trips")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric trip column."""
    return prof.describe_columns(_trips(spark, data_dir), list(TRIP_NUMERIC))


def approx_describe_columns(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with sketch quartiles of every numeric trip column, in one pass.

    The sketch keeps a bounded summary per column (rank error at most count / accuracy).
    """
    return prof.describe_columns(_trips(spark, data_dir), list(TRIP_NUMERIC), approx=True,
                                 accuracy=accuracy).select("column_name", "count", "min", "p25", "p50", "p75", "max")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_profile(_trips(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.cardinality_profile(_trips(spark, data_dir))


def zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.zero_profile(_trips(spark, data_dir), list(TRIP_NUMERIC))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_trips(spark, data_dir), list(TRIP_NUMERIC))


def correlated_pairs(spark: SparkSession, data_dir: str, cut: float = 0.8) -> DataFrame:
    """Pairs of distinct numeric trip columns with ``|r| >= cut``: removal candidates."""
    return prof.correlated_pairs(correlation_matrix(spark, data_dir), cut)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric noise-task features ranked by correlation with ``target_reg`` on complete rows."""
    from ridewise.operators.relational import drop_incomplete

    noise = drop_incomplete(read_table(spark, data_dir, "noise_task"))
    corr = prof.correlation_matrix(noise, NOISE_NUMERIC + ["target_reg"])
    ranked = corr.filter((F.col("col_b") == "target_reg") & (F.col("col_a") != "target_reg")).select(
        F.col("col_a").alias("feature"), F.round("r", 3).alias("r"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    # One row per feature: the window's input is bounded by the column count.
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return prof.histogram(_trips(spark, data_dir), list(TRIP_NUMERIC), bins)


def histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of the squared radius of the points per label, on shared edges."""
    pts = read_table(spark, data_dir, "ring_points").select(squared_radius().alias("r_2"), "label")
    return prof.histogram_by_class(pts, "r_2", "label", bins)


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return prof.pair_density(read_table(spark, data_dir, "ring_points"), "feature_1", "feature_2", "label", bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ``target_reg`` per car type."""
    return prof.box_stats(read_table(spark, data_dir, "car_train"), "target_reg", "car_type")


def kernel_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    return prof.kernel_density(read_table(spark, data_dir, "car_train"), "target_reg", points)


def column_profile_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Profile every numeric column of the wide task and write it as a header CSV.

    Summary statistics and the distinct-value share come from two long
    aggregates joined on the column name; the report has one row per column, so
    it is written as a single CSV file.
    """
    from ridewise.sources.files import write_csv

    wide = read_table(spark, data_dir, "wide_task")
    cols = prof.numeric_columns(wide, exclude=("row_id",))
    desc = prof.describe_columns(wide, cols)
    rows = wide.agg(F.count(F.lit(1)).alias("__rows"))
    distinct = (prof.long_values(wide, cols).filter(F.col("value").isNotNull())
                .groupBy("column_name").agg(F.count_distinct("value").alias("__d")))
    report = (desc.join(distinct, "column_name", "left").join(F.broadcast(rows), how="inner")
              .select(*desc.columns, (F.coalesce("__d", F.lit(0)) / F.col("__rows")).alias("distinct_share")))
    output = output or run_dir(spark, "column_profile_report")
    write_csv(report, output, single_file=True)
    return spark.read.schema(report.schema).csv(output, header=True)


def category_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ``target_reg`` and car count per level of model, car_type and fuel_type."""
    return target_mean_by_category(read_table(spark, data_dir, "car_train"), CAR_CATEGORIES, "target_reg")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every categorical value in both car tables."""
    frames = []
    for t in ("car_train", "car_test"):
        df = read_table(spark, data_dir, t)
        long = (df.select(*CAR_CATEGORIES).unpivot([], CAR_CATEGORIES, "column", "value")
                .filter(F.col("value").isNotNull())
                .withColumn("column_name", F.concat(F.lit(t + "."), F.col("column"))))
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cars"))
        from pyspark.sql import Window
        frames.append(counts.withColumn(
            "share", F.col("cars") / F.sum("cars").over(Window.partitionBy("column_name"))))
    return _union(frames).select("column_name", "value", "cars", "share")


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of ``bin_cars`` whose non-null values are all equal (at least one present)."""
    df = read_table(spark, data_dir, "bin_cars")
    long = prof.long_values(df, df.columns, cast="string").filter(F.col("value").isNotNull())
    return (long.groupBy("column_name").agg(F.count_distinct("value").alias("__d"))
            .filter(F.col("__d") == 1).select("column_name"))


def standard_noise_columns(spark: SparkSession, data_dir: str, mean_cut: float = 0.09,
                           std_cut: float = 1.09) -> DataFrame:
    """Mean and sample std of each wide-task feature; ``dropped`` marks ones that look like standard noise."""
    wide = read_table(spark, data_dir, "wide_task")
    cols = [c for c in wide.columns if c.startswith("feature_")]
    stats = prof.long_values(wide, cols).groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    return stats.select(F.col("column_name").alias("feature"), "mean", "std",
                        F.coalesce((F.abs("mean") < mean_cut) & (F.col("std") < std_cut), F.lit(False)).alias("dropped"))


# -- DuckDB statements --------------------------------------------------------------

def _duck_long(cols, table: str = "trips", cast: str = "DOUBLE") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS {cast}) AS value FROM {table}" for c in cols)


DESCRIBE_COLUMNS_SQL = f"""
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM ({_duck_long(TRIP_NUMERIC)}) GROUP BY column_name
"""

_TRIP_ALL = ["ride_id", "car_id", "user_id", "ride_date", "rating", "ride_duration", "ride_cost", "speed_avg",
             "speed_max", "stop_times", "distance", "refueling", "user_ride_quality", "deviation_normal", "loaded_at"]

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS missing, "
    f"100.0 * (count(*) - count({c})) / count(*) AS missing_pct FROM trips" for c in _TRIP_ALL)

ZERO_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zeros FROM trips"
    for c in TRIP_NUMERIC)

CARDINALITY_PROFILE_SQL = "SELECT column_name, distinct_values, round(distinct_values / rows, 2) AS share, " \
    "CAST(row_number() OVER (ORDER BY distinct_values DESC, column_name) AS INTEGER) AS rank FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) AS rows FROM trips"
        for c in _TRIP_ALL) + ")"


def _duck_corr_pairs(cols, table="trips"):
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
                f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r, "
                f"CAST(regr_count({b}, {a}) AS BIGINT) AS pairs FROM {table}")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _duck_corr_pairs(TRIP_NUMERIC)

CORRELATED_PAIRS_SQL = f"SELECT col_a, col_b, r FROM ({CORRELATION_MATRIX_SQL}) WHERE col_a < col_b AND abs(r) >= 0.8"

TARGET_CORRELATION_RANKING_SQL = f"""
WITH complete AS (SELECT * FROM noise_task WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['row_id'] + [f'feature_{i}' for i in range(20)] + ['target_reg', 'target_class'])}),
r AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, round(CASE WHEN regr_sxx(target_reg, {c}) * regr_syy(target_reg, {c}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(target_reg, {c}) / sqrt(regr_sxx(target_reg, {c}) * regr_syy(target_reg, {c})))) END, 3) AS r FROM complete" for c in NOISE_NUMERIC)})
SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM r
"""

HISTOGRAM_SQL = f"""
WITH long AS (SELECT * FROM ({_duck_long(TRIP_NUMERIC)}) WHERE value IS NOT NULL),
rng AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM long GROUP BY column_name),
r AS (SELECT column_name, lo, (hi - lo) / 10 AS width FROM rng),
counts AS (SELECT l.column_name, len(list_filter(range(1, 11), lambda i: l.value >= r.lo + (i - 1) * r.width)) AS bin, count(*) AS n
           FROM long l JOIN r USING (column_name) GROUP BY 1, 2),
grid AS (SELECT column_name, lo, width, CAST(b AS INTEGER) AS bin FROM r, range(1, 11) t(b))
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.column_name = c.column_name AND g.bin = c.bin
"""

HISTOGRAM_BY_CLASS_SQL = """
WITH pts AS (SELECT feature_1 * feature_1 + feature_2 * feature_2 AS v, label FROM ring_points WHERE feature_1 * feature_1 + feature_2 * feature_2 IS NOT NULL),
rng AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM pts),
r AS (SELECT lo, (hi - lo) / 30 AS width FROM rng),
counts AS (SELECT label, len(list_filter(range(1, 31), lambda i: v >= lo + (i - 1) * width)) AS bin, count(*) AS n FROM pts, r GROUP BY 1, 2),
grid AS (SELECT DISTINCT label, lo, width, CAST(b AS INTEGER) AS bin FROM pts, r, range(1, 31) t(b))
SELECT g.label, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.label = c.label AND g.bin = c.bin
"""

PAIR_DENSITY_SQL = """
WITH rng AS (SELECT CASE WHEN min(feature_1) = max(feature_1) THEN min(feature_1) - 0.5 ELSE min(feature_1) END AS xlo,
                    CASE WHEN min(feature_1) = max(feature_1) THEN max(feature_1) + 0.5 ELSE max(feature_1) END AS xhi,
                    CASE WHEN min(feature_2) = max(feature_2) THEN min(feature_2) - 0.5 ELSE min(feature_2) END AS ylo,
                    CASE WHEN min(feature_2) = max(feature_2) THEN max(feature_2) + 0.5 ELSE max(feature_2) END AS yhi
             FROM ring_points WHERE feature_1 IS NOT NULL AND feature_2 IS NOT NULL)
SELECT label, CAST(len(list_filter(range(1, 21), lambda i: feature_1 >= xlo + (i - 1) * ((xhi - xlo) / 20))) AS INTEGER) AS bin_x,
       CAST(len(list_filter(range(1, 21), lambda i: feature_2 >= ylo + (i - 1) * ((yhi - ylo) / 20))) AS INTEGER) AS bin_y, count(*) AS count
FROM ring_points, rng WHERE feature_1 IS NOT NULL AND feature_2 IS NOT NULL GROUP BY 1, 2, 3
"""

BOX_STATS_SQL = """
WITH q AS (SELECT car_type, count(*) AS cars, quantile_cont(target_reg, 0.25) AS q1, quantile_cont(target_reg, 0.5) AS median,
                  quantile_cont(target_reg, 0.75) AS q3
           FROM car_train WHERE car_type IS NOT NULL AND target_reg IS NOT NULL GROUP BY car_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.car_type, f.cars, f.q1, f.median, f.q3,
       min(c.target_reg) FILTER (WHERE c.target_reg >= f.lo) AS whisker_low,
       max(c.target_reg) FILTER (WHERE c.target_reg <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE c.target_reg < f.lo OR c.target_reg > f.hi) AS BIGINT) AS outliers
FROM f JOIN car_train c ON c.car_type = f.car_type AND c.target_reg IS NOT NULL
GROUP BY f.car_type, f.cars, f.q1, f.median, f.q3
"""

KERNEL_DENSITY_SQL = """
WITH v AS (SELECT target_reg AS v FROM car_train WHERE target_reg IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99 AS x, n, s * pow(n, -0.2) AS h FROM s, range(0, 100) t(p))
SELECT g.point, g.x, sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.point, g.x, g.n, g.h
"""

CATEGORY_TARGET_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS cars, avg(target_reg) AS target_reg_mean "
    f"FROM car_train WHERE {c} IS NOT NULL GROUP BY {c}" for c in CAR_CATEGORIES)

VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*) AS cars, "
    f"count(*) / sum(count(*)) OVER () AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t in ("car_train", "car_test") for c in CAR_CATEGORIES)

_BIN_CARS_COLS = ["car_id", "model", "car_type", "fuel_type", "car_rating", "year_to_start", "riders", "mean_rating",
                  "distance_sum", "speed_max", "deviation_normal_max", "deviation_normal_count", "target_bin"]
DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM bin_cars HAVING count(DISTINCT {c}) = 1" for c in _BIN_CARS_COLS)

STANDARD_NOISE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT 'feature_{i}' AS feature, avg(feature_{i}) AS mean, stddev_samp(feature_{i}) AS std, "
    f"coalesce(abs(avg(feature_{i})) < 0.09 AND stddev_samp(feature_{i}) < 1.09, false) AS dropped FROM wide_task"
    for i in range(310))

DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in PROJECT_TABLES)


# Spark SQL type names of the DuckDB types these tables use.
_DUCK_TYPE = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
              "WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' "
              "WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END")

TABLE_OVERVIEW_SQL = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS table_rows FROM {t}" for t in PROJECT_TABLES) + f""")
SELECT c.table_name, CAST(c.ordinal_position - 1 AS INTEGER) AS ordinal, c.column_name, {_DUCK_TYPE} AS data_type,
       n.table_rows, CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS table_columns
FROM information_schema.columns c JOIN counts n ON c.table_name = n.table_name
"""
