"""Boosted trees with few jobs: the same as Spark ML's, whether one task holds the rows or several."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ridewise.models import trees as T
from ridewise.models.boosting import BoostParams
from ridewise.models.prepare import fit_feature_pipeline
from tests.test_models import _planted


@pytest.mark.parametrize("kind", [GBTRegressor, GBTClassifier])
def test_trees_equal_those_of_spark_ml(spark, monkeypatch, kind):
    df, roles = _planted(spark, 400)
    rows = fit_feature_pipeline(df, roles).transform(df).select(
        "id", "features", (F.col("y") > 1).cast("double").alias("y") if kind is GBTClassifier else F.col("y"))
    watched = F.expr("crc32(id) % 4 = 0")
    like = kind(labelCol="y", maxDepth=2, maxIter=5, minInstancesPerNode=5, seed=3)
    want = like.fit(rows.filter(~watched))
    held = rows.filter(watched)
    curve = want.evaluateEachIteration(held) if kind is GBTClassifier else [
        math.sqrt(v) for v in want.evaluateEachIteration(held, "squared")]
    monkeypatch.setattr(T, "STORE_EVERY", 2)
    for most, tasks in ((400, 1), (399, 2)):
        monkeypatch.setattr(T, "TASK_ROWS", most)
        data = T.learning_rows(rows, "y", like.getMaxBins(), ~watched, watched)
        assert data.blocks.getNumPartitions() == tasks
        run = T.grow(data, like, patience=5)
        assert run.curve == pytest.approx(curve)
        model = run.model()
        assert [r["prediction"] for r in model.transform(held).collect()] == pytest.approx(
            [r["prediction"] for r in want.transform(held).collect()])
        assert np.allclose(model.featureImportances.toArray(), want.featureImportances.toArray())
        data.release()


def test_a_run_of_many_trees_needs_few_jobs(spark):
    df, roles = _planted(spark, 100)
    rows = T.learning_rows(fit_feature_pipeline(df, roles).transform(df), "y", 32)
    spark.sparkContext.setJobGroup("trees", "trees of one run")
    run = T.grow(rows, GBTRegressor(maxIter=40, maxDepth=4))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("trees")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(run.trees) == 40 and len(jobs) <= 2


@pytest.mark.parametrize("together", [1, 10_000])
def test_sums_by_bin_do_not_depend_on_how_many_features_are_counted_together(monkeypatch, together):
    draw, none = np.random.default_rng(1), np.zeros(60)
    codes, y, used = draw.integers(0, 4, (60, 3)), draw.normal(size=60), draw.random(60) < 0.7
    tree = T.Tree({"n": [0, 0, 0], "feature": [0, -1, -1], "left": [1, -1, -1], "right": [2, -1, -1]},
                  np.array([[True, True, False, False]] * 3), 1.0)
    settings = T.Settings(1, 0.1, 2, 1, 1.0, 1, False, None, False, None, 0.0)
    monkeypatch.setattr(T, "COUNTED_BINS", together)
    block = T.Block(codes, y, used, ~used, none, none)
    found = T.level_sums(block, settings, T.Bins([np.arange(3)] * 3, {}), tree, 0, [1, 2])[9:].reshape(2, 2, 3, 4)
    for node, inside in enumerate((codes[:, 0] < 2, codes[:, 0] >= 2)):
        for feature in range(3):
            for code in range(4):
                mine = used & inside & (codes[:, feature] == code)
                assert found[:, node, feature, code] == pytest.approx([mine.sum(), y[mine].sum()])
