"""Seeded random jobs: invariance to row order and partitioning, and their statistical laws."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from ridewise.functions.random import hash_choice, hash_normal, hash_uniform
from ridewise.operators.encoding import assign_folds, holdout_split
from ridewise.operators.relational import rows_of_sampled_entities, sample_rows
from ridewise.plans import signals


def _ids(spark, n):
    return spark.range(n).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("car_id"))


def test_splits_do_not_depend_on_partitioning(spark):
    ids = _ids(spark, 5000)
    a = holdout_split(ids, "car_id").toPandas().sort_values("car_id").reset_index(drop=True)
    b = holdout_split(ids.repartition(7).orderBy(F.rand(3)), "car_id").toPandas() \
        .sort_values("car_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    f1 = assign_folds(ids, "car_id").toPandas().sort_values("car_id").reset_index(drop=True)
    f2 = assign_folds(ids.repartition(5), "car_id").toPandas().sort_values("car_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(f1, f2)


def test_split_sizes_follow_their_probabilities(spark):
    n = 20000
    ids = _ids(spark, n)
    valid = holdout_split(ids, "car_id").filter("split = 'valid'").count()
    assert abs(valid - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    sizes = assign_folds(ids, "car_id", k=3).groupBy("fold").count().toPandas()
    assert sorted(sizes["fold"]) == [0, 1, 2]
    for c in sizes["count"]:
        assert abs(c - n / 3) <= 4 * math.sqrt(n / 3 * (2 / 3))


def test_sample_rows_exact_size_and_stable(spark):
    ids = _ids(spark, 1000)
    a = sorted(r[0] for r in sample_rows(ids, 17, "car_id", seed=5).collect())
    b = sorted(r[0] for r in sample_rows(ids.repartition(9), 17, "car_id", seed=5).collect())
    assert a == b and len(set(a)) == 17
    assert sample_rows(ids, 5000, "car_id").count() == 1000
    c = sorted(r[0] for r in sample_rows(ids, 17, "car_id", seed=6).collect())
    assert c != a


def test_probe_distributions(spark):
    n = 40000
    ids = spark.range(n).withColumnRenamed("id", "row_id")
    df = ids.select("row_id", hash_normal("row_id", 7, "n", 4.0, 1.5).alias("x"),
                    hash_choice("row_id", 7, ["A", "B", "C", "D"], [0.2, 0.3, 0.45, 0.05], "c").alias("c"))
    st = df.agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).first()
    assert abs(st["m"] - 4) <= 6 * 1.5 / math.sqrt(n)
    assert abs(st["s"] - 1.5) <= 6 * 1.5 / math.sqrt(2 * n)
    shares = {r["c"]: r["count"] / n for r in df.groupBy("c").count().collect()}
    for level, p in zip("ABCD", [0.2, 0.3, 0.45, 0.05]):
        assert abs(shares[level] - p) <= 6 * math.sqrt(p * (1 - p) / n)


def test_uniform_is_in_unit_interval(spark):
    u = spark.range(10000).select(hash_uniform("id", 3).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 <= u[0] and u[1] < 1


def test_sampled_entities_return_all_their_rows(spark):
    # Made-up long table: 6 entities with 3 rows each, labels 0/1.
    long = spark.createDataFrame([(e, e % 2, j) for e in range(6) for j in range(3)], "id long, label long, pos long")
    ents = long.select("id", "label").distinct()
    got = rows_of_sampled_entities(long, ents, "id", "label", n=2, seed=1).toPandas()
    assert got.groupby("label")["id"].nunique().tolist() == [2, 2]
    assert (got.groupby("id").size() == 3).all()


def test_sample_signal_rows(spark, sf001):
    got = signals.sample_signal_rows(spark, sf001, n=2, seed=9).toPandas()
    per_label = got.groupby("label")["signal_id"].nunique()
    assert (per_label <= 2).all() and len(per_label) >= 1
    assert (got.groupby("signal_id").size() == 128).all()
