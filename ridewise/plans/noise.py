"""Noise-task association jobs: Phi-K matrix, dependence significance, weakest features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.operators.association import g_test_z, pair_cells, phik_matrix as phik_frame
from ridewise.sources.tables import read_table

NOISE_FEATURES = [f"feature_{i}" for i in range(20)]
NOISE_TARGETS = ["target_reg", "target_class"]


def association_significance(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Z-score (1 place) of the dependence between each noise feature and each target."""
    noise = read_table(spark, data_dir, "noise_task")
    pairs = [(f, t) for f in NOISE_FEATURES for t in NOISE_TARGETS]
    z = g_test_z(pair_cells(noise, pairs, bins))
    return z.select(F.col("col_a").alias("feature"), F.col("col_b").alias("target"), "z")


def weakest_associated_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` features least associated with each target (lowest z, ties by name)."""
    z = association_significance(spark, data_dir)
    # One row per (feature, target): the window input is bounded by the column count.
    w = Window.partitionBy("target").orderBy(F.col("z").asc_nulls_last(), F.col("feature"))
    return (z.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("target", "rank", "feature", "z"))


def phik_matrix(spark: SparkSession, data_dir: str, target: str = "target_reg", digits: int = 2) -> DataFrame:
    """Phi-K between every pair of noise-task columns (features and both targets), rounded,
    with each column's association with ``target`` as the sort key."""
    noise = read_table(spark, data_dir, "noise_task")
    cols = NOISE_FEATURES + NOISE_TARGETS
    m = phik_frame(noise, cols).withColumn("phik", F.round("phik", digits))
    key = m.filter(F.col("col_b") == target).select(F.col("col_a"), F.col("phik").alias("__key"))
    return (m.join(key, "col_a", "left")
            .orderBy(F.col("__key").desc_nulls_last(), "col_a", "col_b").drop("__key"))


def _duck_level(c, numeric, other):
    if numeric:
        return (f"CAST(CASE WHEN max({c}) OVER () > min({c}) OVER () THEN least(CAST(floor(({c} - min({c}) OVER ()) / "
                f"((max({c}) OVER () - min({c}) OVER ()) / 10)) AS INTEGER) + 1, 10) ELSE 1 END AS VARCHAR)")
    return f"CAST({c} AS VARCHAR)"


_NOISE_NUMERIC = {f"feature_{i}" for i in range(20) if i not in (0, 2, 3, 8, 9, 10, 12, 14, 16, 17, 18)} | {"target_reg"}


def _duck_pair(f, t):
    return f"""SELECT '{f}' AS feature, '{t}' AS target, a, b, count(*) AS n FROM (
  SELECT {_duck_level(f, f in _NOISE_NUMERIC, t)} AS a, {_duck_level(t, t in _NOISE_NUMERIC, f)} AS b
  FROM noise_task WHERE {f} IS NOT NULL AND {t} IS NOT NULL) GROUP BY a, b"""


ASSOCIATION_SIGNIFICANCE_SQL = f"""
WITH cells AS ({' UNION ALL '.join(_duck_pair(f, t) for f in NOISE_FEATURES for t in NOISE_TARGETS)}),
m AS (SELECT *, sum(n) OVER (PARTITION BY feature, target) AS total,
             sum(n) OVER (PARTITION BY feature, target, a) AS ra, sum(n) OVER (PARTITION BY feature, target, b) AS cb
      FROM cells),
g AS (SELECT feature, target, 2 * sum(n * ln(n / (ra * cb / total))) AS G,
             (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS k FROM m GROUP BY feature, target)
SELECT feature, target,
       CASE WHEN k > 0 THEN round((pow(greatest(G, 0) / k, 1.0 / 3) - (1 - 2 / (9.0 * k))) / sqrt(2 / (9.0 * k)), 1)
            ELSE 0.0 END AS z
FROM g
"""

WEAKEST_ASSOCIATED_FEATURES_SQL = f"""
SELECT target, CAST(rank AS INTEGER) AS rank, feature, z FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY z NULLS LAST, feature) AS rank
  FROM ({ASSOCIATION_SIGNIFICANCE_SQL})) WHERE rank <= 5
"""
