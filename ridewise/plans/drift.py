"""Drift: whether the cars to predict still look like the cars a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.plans.car_features import CAR_FEATURE_COLUMNS, CAR_FEATURES_SQL, car_features
from ridewise.plans.cars import CAR_CATEGORIES, LOAD_CAR_PAIR_SQL, load_car_pair
from ridewise.session import work_dir

#: Columns of the model input that are no features.
NOT_FEATURES = ["car_id", "split", "target_reg", "target_class"]


def drift_between(table: DataFrame, in_train: Column, features: list[str]) -> DataFrame:
    """``feature, train_missing, test_missing, drift`` for each of ``features``.

    Numbers are compared by the largest gap between the two cumulative distributions, texts by
    half the summed difference of their shares; both lie between 0 and 1.  Equal values are
    counted before anything is sorted.  The sorted counts are cut into the partitions of the
    sort, whose totals carry the running sums from one to the next, so no task holds a feature.
    """
    text = {name for name, kind in table.dtypes if kind == "string"}
    values = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.lit(c in text).alias("is_text"),
        (F.lit(None) if c in text else F.round(F.col(c).cast("double"), 6) + 0.0).cast("double").alias("number"),
        (F.col(c) if c in text else F.lit(None)).cast("string").alias("word")) for c in features])
    work_dir(table.sparkSession)
    counts = (table.select(in_train.alias("in_train"), F.inline(values))
              .groupBy("feature", "is_text", "number", "word")
              .agg(F.count_if("in_train").alias("train"), F.count_if(~F.col("in_train")).alias("test"))
              .orderBy("feature", "number", "word").withColumn("part", F.spark_partition_id()).checkpoint())
    known = F.col("number").isNotNull() | F.col("word").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in ("train", "test")],
        *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_known") for s in ("train", "test")])

    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (counts.filter(known).groupBy("feature", "part").agg(F.sum("train").alias("a"), F.sum("test").alias("b"))
              .select("feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"]))
    upto = Window.partitionBy("feature", "part").orderBy("number", "word").rowsBetween(Window.unboundedPreceding, 0)

    def gap(a: Column, b: Column) -> Column:
        return F.abs(F.try_divide(a, F.col("train_known")) - F.try_divide(b, F.col("test_known")))

    gaps = (counts.filter(known).join(before, ["feature", "part"])
            .withColumns({"a": F.col("a_before") + F.sum("train").over(upto), "b": F.col("b_before") + F.sum("test").over(upto)})
            .join(totals, "feature").groupBy("feature")
            .agg(F.when(F.first("is_text"), F.sum(gap(F.col("train"), F.col("test"))) / 2)
                 .otherwise(F.max(gap(F.col("a"), F.col("b")))).alias("drift")))
    return totals.join(gaps, "feature", "left").select(
        "feature", *[(1 - F.try_divide(f"{s}_known", f"{s}_rows")).alias(f"{s}_missing") for s in ("train", "test")], "drift")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every feature of the model input between the training cars and the test cars."""
    table = load_car_pair(spark, data_dir).join(car_features(spark, data_dir), "car_id", "left")
    return drift_between(table, F.col("split") == "train", [c for c in table.columns if c not in NOT_FEATURES])


_NUMBERS = ["car_rating", "year_to_start", "riders", "year_to_work", *[c for c in CAR_FEATURE_COLUMNS if c != "car_id"]]
_LONG = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, split, round(CAST({c} AS DOUBLE), 6) AS number, NULL AS word FROM input" for c in _NUMBERS]
    + [f"SELECT '{c}', split, NULL, {c} FROM input" for c in CAR_CATEGORIES])

FEATURE_DRIFT_SQL = f"""
WITH features AS ({CAR_FEATURES_SQL}), pair AS ({LOAD_CAR_PAIR_SQL}),
input AS (SELECT * FROM pair LEFT JOIN features USING (car_id)), long AS ({_LONG}),
totals AS (SELECT feature, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
                  count(coalesce(word, CAST(number AS VARCHAR))) FILTER (split = 'train') AS a,
                  count(coalesce(word, CAST(number AS VARCHAR))) FILTER (split = 'test') AS b FROM long GROUP BY feature),
counts AS (SELECT feature, number, word, count(*) FILTER (split = 'train') AS x, count(*) FILTER (split = 'test') AS y
           FROM long WHERE number IS NOT NULL OR word IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(x) OVER w AS sx, sum(y) OVER w AS sy FROM counts WINDOW w AS (PARTITION BY feature ORDER BY number)),
gaps AS (SELECT feature, CASE WHEN count(word) > 0 THEN sum(abs(x / nullif(a, 0) - y / nullif(b, 0))) / 2
                              ELSE max(abs(sx / nullif(a, 0) - sy / nullif(b, 0))) END AS drift
         FROM running JOIN totals USING (feature) GROUP BY feature)
SELECT feature, 1 - a / train_rows AS train_missing, 1 - b / test_rows AS test_missing, drift
FROM totals LEFT JOIN gaps USING (feature)
"""
