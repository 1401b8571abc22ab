"""Sensor signals: long form, first-difference features and the two-threshold rule.

A signal is a row of 128 readings ``p1..p128``.  First differences are taken
within the row (no shuffle): the 127 differences become an array, and the
features are array aggregates, so each signal is handled in one pass whatever
the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.scalar import rule_classify
from ridewise.operators.relational import rows_of_sampled_entities
from ridewise.session import run_dir
from ridewise.sources.files import write_predictions
from ridewise.sources.tables import SIGNAL_POINTS, read_table
from ridewise.functions.scalar import safe_divide

POINTS = [f"p{j}" for j in range(1, SIGNAL_POINTS + 1)]
FLAT_EPS = 0.05
# Rule thresholds: a signal is labelled 1 when diff_0 < 57 and diff_std < 0.11.
DIFF_0_CUT = 57
DIFF_STD_CUT = 0.11


def _diffs(points: list[str] = POINTS) -> Column:
    """Array of non-null first differences ``p(j+1) - p(j)``."""
    arr = F.array(*[F.col(b) - F.col(a) for a, b in zip(points[:-1], points[1:])])
    return F.filter(arr, lambda d: d.isNotNull() & ~F.isnan(d))


def diff_features(df: DataFrame, points: list[str] = POINTS, eps: float = FLAT_EPS) -> DataFrame:
    """``diff_std`` (sample std of the non-null differences) and ``diff_0`` (near-flat steps)."""
    d = F.col("__d")
    n = F.size(d)
    mean = F.aggregate(d, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(d, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return (df.withColumn("__d", _diffs(points))
            .withColumn("diff_std", F.when(n >= 2, F.sqrt(ss / (n - 1))))
            .withColumn("diff_0", F.size(F.filter(d, lambda x: F.abs(x) < eps)).cast("long"))
            .drop("__d"))


def rule_label(diff_0_cut: float = DIFF_0_CUT, diff_std_cut: float = DIFF_STD_CUT) -> Column:
    return rule_classify([F.col("diff_0") < diff_0_cut, F.col("diff_std") < diff_std_cut])


def _both(spark, data_dir):
    train = read_table(spark, data_dir, "signal_train").withColumn("split", F.lit("train"))
    test = read_table(spark, data_dir, "signal_test").withColumns(
        {"label": F.lit(None).cast("long"), "split": F.lit("test")})
    return train.unionByName(test)


def signal_diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff_features(_both(spark, data_dir)).select("signal_id", "split", "diff_std", "diff_0", "label")


def signal_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the two-threshold rule on the labelled signals."""
    feats = diff_features(read_table(spark, data_dir, "signal_train"))
    hit = (rule_label() == F.col("label")).cast("long")
    return feats.agg(F.count(F.lit(1)).alias("signals"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")) \
        .withColumn("accuracy", safe_divide(F.col("correct").cast("double"), F.col("signals")))


def classify_signals(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Label test signals with the rule and write ``(signal_id, label)`` as a header CSV.

    The rule's accuracy on the labelled signals is computed with the same
    features and logged with the output location.
    """
    acc = signal_rule_accuracy(spark, data_dir).first()
    labels = diff_features(read_table(spark, data_dir, "signal_test")).select(
        "signal_id", rule_label().alias("label"))
    output = output or run_dir(spark, "classify_signals")
    write_predictions(labels, "signal_id", "label", output, single_file=False)
    spark.createDataFrame([(acc["signals"], acc["correct"], acc["accuracy"])],
                          "signals long, correct long, accuracy double").write.mode("overwrite").parquet(
        f"{output}_train_accuracy")
    return labels


def best_rule(feats: DataFrame) -> DataFrame:
    """The cuts that label the most rows of ``feats(diff_0, diff_std, label)`` right, as one row.

    Rows are first counted by ``diff_0`` and by the smallest hundredth above ``diff_std``.  Running
    sums over the hundredths then give the gain of every pair of cuts over labelling everything 0.
    Ties go to the smaller ``diff_0`` cut, then to the smaller ``diff_std`` cut.
    """
    std, near = F.col("diff_std"), F.floor(F.col("diff_std") * 100)
    above = F.when(std < (near / 100), near).when(std < (near + 1) / 100, near + 1).otherwise(near + 2)
    gain = F.when(F.col("label") == 1, 1).when(F.col("label") == 0, -1).otherwise(0)
    cells = feats.filter(std.isNotNull()).groupBy("diff_0", above.alias("step")).agg(F.sum(gain).alias("gain"))
    upto = Window.partitionBy("cut").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    sums = (cells.withColumn("cut", F.explode(F.sequence(F.col("diff_0") + 1, F.lit(SIGNAL_POINTS).cast("long"))))
            .groupBy("cut", "step").agg(F.sum("gain").alias("gain")).withColumn("gain", F.sum("gain").over(upto)))
    none = feats.sparkSession.sql("select 0L as cut, 1L as step, 0L as gain")
    best = sums.union(none).agg(F.max(F.struct("gain", (-F.col("cut")).alias("cut"), (-F.col("step")).alias("step"))).alias("m"))
    base = feats.agg(F.count("*").alias("signals"), F.count_if(F.col("label") == 0).alias("zeros"))
    correct = F.col("zeros") + F.col("m.gain")
    return best.join(base).select(
        (-F.col("m.cut")).alias("diff_0_cut"), (-F.col("m.step") / 100).alias("diff_std_cut"), "signals",
        correct.alias("correct"), safe_divide(correct, F.col("signals")).alias("accuracy"))


def fit_signal_rule(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Learn the rule's two cuts from the labelled signals, then label the test signals with them.

    The labels are written as a header CSV of ``(signal_id, label)``; the chosen rule is returned.
    """
    rule = best_rule(diff_features(read_table(spark, data_dir, "signal_train"))).collect()
    labels = diff_features(read_table(spark, data_dir, "signal_test")).select(
        "signal_id", rule_label(rule[0]["diff_0_cut"], rule[0]["diff_std_cut"]).alias("label"))
    write_predictions(labels, "signal_id", "label", output or run_dir(spark, "fit_signal_rule"))
    return spark.createDataFrame(rule, "diff_0_cut long, diff_std_cut double, signals long, correct long, accuracy double")


def signal_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per signal and reading position (1..128), value kept even if null."""
    both = _both(spark, data_dir)
    arr = F.array(*[F.col(p) for p in POINTS])
    return both.select("signal_id", "label", "split", F.posexplode(arr).alias("__pos", "value")).select(
        "signal_id", (F.col("__pos") + 1).cast("int").alias("orders"), "value", "label", "split")


def sample_signal_rows(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 42) -> DataFrame:
    """All readings of ``n`` random labelled signals per label."""
    train = read_table(spark, data_dir, "signal_train")
    arr = F.array(*[F.col(p) for p in POINTS])
    long = train.select("signal_id", "label", F.posexplode(arr).alias("__pos", "value")).select(
        "signal_id", (F.col("__pos") + 1).cast("int").alias("orders"), "value", "label")
    return rows_of_sampled_entities(long, train, "signal_id", "label", n, seed)


def _duck_diff_cte(table: str) -> str:
    diffs = " UNION ALL ".join(f"SELECT signal_id, p{j + 1} - p{j} AS d FROM {table}" for j in range(1, SIGNAL_POINTS))
    return f"""SELECT s.signal_id, f.diff_std, coalesce(f.diff_0, 0) AS diff_0 FROM {table} s LEFT JOIN (
  SELECT signal_id, stddev_samp(d) AS diff_std, CAST(count(*) FILTER (WHERE abs(d) < 0.05) AS BIGINT) AS diff_0
  FROM ({diffs}) WHERE d IS NOT NULL GROUP BY signal_id) f USING (signal_id)"""


SIGNAL_DIFF_FEATURES_SQL = f"""
SELECT f.signal_id, 'train' AS split, f.diff_std, f.diff_0, t.label
FROM ({_duck_diff_cte('signal_train')}) f JOIN signal_train t USING (signal_id)
UNION ALL
SELECT signal_id, 'test' AS split, diff_std, diff_0, CAST(NULL AS BIGINT) AS label FROM ({_duck_diff_cte('signal_test')})
"""

SIGNAL_RULE_ACCURACY_SQL = f"""
SELECT count(*) AS signals,
       CAST(sum(CASE WHEN (CASE WHEN f.diff_0 < 57 AND coalesce(f.diff_std < 0.11, false) THEN 1 ELSE 0 END) = t.label
                THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN (CASE WHEN f.diff_0 < 57 AND coalesce(f.diff_std < 0.11, false) THEN 1 ELSE 0 END) = t.label
                THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ({_duck_diff_cte('signal_train')}) f JOIN signal_train t USING (signal_id)
"""

CLASSIFY_SIGNALS_SQL = f"""
SELECT signal_id, CASE WHEN diff_0 < 57 AND coalesce(diff_std < 0.11, false) THEN 1 ELSE 0 END AS label
FROM ({_duck_diff_cte('signal_test')})
"""

FIT_SIGNAL_RULE_SQL = f"""
WITH feats AS (SELECT f.diff_0, f.diff_std, t.label FROM ({_duck_diff_cte('signal_train')}) f JOIN signal_train t USING (signal_id)),
tried AS (SELECT a, b / 100 AS b, count(*) AS signals,
                 count(*) FILTER ((CASE WHEN diff_0 < a AND coalesce(diff_std < b / 100, false) THEN 1 ELSE 0 END) = label) AS correct
          FROM feats, range(0, 129) r(a), range(1, 400) s(b) GROUP BY ALL)
SELECT a AS diff_0_cut, b AS diff_std_cut, signals, correct, correct / signals AS accuracy
FROM tried ORDER BY correct DESC, a, b LIMIT 1
"""

SIGNAL_LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT signal_id, {j} AS orders, p{j} AS value, label, 'train' AS split FROM signal_train UNION ALL "
    f"SELECT signal_id, {j} AS orders, p{j} AS value, CAST(NULL AS BIGINT) AS label, 'test' AS split FROM signal_test"
    for j in range(1, SIGNAL_POINTS + 1))
