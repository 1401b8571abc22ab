"""2-D points: the radius feature, the squared-radius rule and its P4 score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.scalar import radial_feature, squared_radius
from ridewise.operators.metrics import confusion_counts, p4_from_counts
from ridewise.sources.tables import read_table

# Squared-radius cut of the rule.
RADIUS_CUT = 2.25


def _rule():
    return F.coalesce(squared_radius() < RADIUS_CUT, F.lit(False))


def radius_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the origin rounded half-even to 2 places, and the squared-radius flag."""
    return read_table(spark, data_dir, "ring_points").select(
        "point_id", radial_feature().alias("killer_feature"), _rule().alias("killer_feat"))


RADIUS_FEATURE_SQL = """
SELECT point_id, round_even(sqrt(feature_1 * feature_1 + feature_2 * feature_2) * 100, 0) / 100 AS killer_feature,
       coalesce(feature_1 * feature_1 + feature_2 * feature_2 < 2.25, false) AS killer_feat
FROM ring_points
"""


def radius_rule_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels on each side of the squared-radius rule, with counts."""
    return (read_table(spark, data_dir, "ring_points").select(_rule().alias("killer_feat"), "label")
            .groupBy("killer_feat", "label").agg(F.count(F.lit(1)).alias("points")))


RADIUS_RULE_SIDES_SQL = """
SELECT coalesce(feature_1 * feature_1 + feature_2 * feature_2 < 2.25, false) AS killer_feat, label, count(*) AS points
FROM ring_points GROUP BY 1, 2
"""


def radius_rule_p4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and P4 score of the rule as a predictor of the label."""
    pts = read_table(spark, data_dir, "ring_points").select(
        F.col("label").alias("y"), F.when(_rule(), F.lit(1)).otherwise(F.lit(0)).alias("p"))
    return p4_from_counts(confusion_counts(pts, "y", "p"))


RADIUS_RULE_P4_SQL = """
WITH c AS (SELECT CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS BIGINT) AS tp,
                  CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS BIGINT) AS tn,
                  CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS BIGINT) AS fp,
                  CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS BIGINT) AS fn
           FROM (SELECT label AS y, CASE WHEN coalesce(feature_1 * feature_1 + feature_2 * feature_2 < 2.25, false)
                                      THEN 1 ELSE 0 END AS p FROM ring_points))
SELECT tp, tn, fp, fn,
       CASE WHEN 4.0 * tp * tn + (tp + tn) * (fp + fn) > 0
            THEN 4.0 * tp * tn / (4.0 * tp * tn + (tp + tn) * (fp + fn)) END AS p4
FROM c
"""
