"""Model invariants on small made-up tables: planted signal, attributions, early stopping,
save and load, and truncated scoring."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ridewise.models import boosting as B
from ridewise.models import rounds as R
from ridewise.models.prepare import Roles, fit_feature_pipeline, side_by_side
from ridewise.operators.encoding import holdout_split


def _planted(spark, n=400, seed=0):
    """Made-up regression rows: y depends on x1 and the category, x2 is noise."""
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    cat = rng.choice(["a", "b", "c"], size=n)
    y = 3 * x1 + np.where(cat == "b", 4.0, 0.0) + 0.1 * rng.normal(size=n)
    x2[::17] = np.nan
    pdf = pd.DataFrame({"id": [f"r{i}" for i in range(n)], "x1": x1, "x2": x2, "cat": cat, "y": y})
    df = spark.createDataFrame(pdf).withColumn("x2", F.when(~F.isnan("x2"), F.col("x2")))
    return df, Roles("id", "y", ("cat",), ("x1", "x2"))


def test_regressor_beats_mean_on_planted_target(spark):
    df, roles = _planted(spark)
    train, valid = df.filter(F.col("id") < "r3"), df.filter(F.col("id") >= "r3")
    model = B.fit_regressor(train, roles, B.BoostParams(rounds=20, depth=3))
    pred = model.transform(valid)
    mean = train.agg(F.avg("y")).first()[0]
    r = pred.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)))).first()[0]
    base = valid.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.lit(mean), 2)))).first()[0]
    assert r < 0.5 * base


def test_patience_rule():
    curve = [5.0, 4.0, 4.5, 3.9, 4.0, 4.1, 4.2]
    assert R.patience_stop(curve, 2) == (4, 6, True)
    assert R.patience_stop(curve, 10) == (4, 7, False)
    assert R.patience_stop([3.0, 3.0, 3.0], 1) == (1, 2, True)


def test_prefix_of_longer_run_equals_shorter_run(spark):
    df, roles = _planted(spark, 200)
    short = B.fit_regressor(df, roles, B.BoostParams(rounds=4, depth=3))
    long = B.fit_regressor(df, roles, B.BoostParams(rounds=8, depth=3))
    a = short.transform(df).select("id", "prediction").toPandas().sort_values("id")["prediction"].to_numpy()
    b = B.predict(long, df, rounds=4).select("id", "prediction").toPandas().sort_values("id")["prediction"].to_numpy()
    assert np.allclose(a, b, rtol=1e-12, atol=1e-12)
    full = B.predict(long, df, rounds=8).select("id", "prediction").toPandas().sort_values("id")["prediction"]
    plain = long.transform(df).select("id", "prediction").toPandas().sort_values("id")["prediction"]
    assert np.allclose(full.to_numpy(), plain.to_numpy())


def test_save_and_load_keep_predictions(spark, scratch):
    df, roles = _planted(spark, 200)
    model = B.fit_regressor(df, roles, B.BoostParams(rounds=5, depth=3))
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(df).select("id", "prediction").toPandas().sort_values("id")["prediction"].to_numpy()
    b = loaded.transform(df).select("id", "prediction").toPandas().sort_values("id")["prediction"].to_numpy()
    assert np.array_equal(a, b)


@pytest.mark.parametrize("kind", [GBTRegressor, GBTClassifier])
def test_continued_run_equals_one_long_run(spark, monkeypatch, kind):
    monkeypatch.setattr(R, "STORE_EVERY", 4)
    df, roles = _planted(spark, 200)
    rows = fit_feature_pipeline(df, roles).transform(df).select(
        "id", "features", (F.col("y") > 1).cast("double").alias("y") if kind is GBTClassifier else F.col("y"))
    train, valid = rows.filter("crc32(id) % 4 > 0").persist(), rows.filter("crc32(id) % 4 = 0")
    estimator = kind(labelCol="y", maxDepth=3, seed=3)
    run = R.BoostingRun(estimator, train, valid)
    for rounds in (2, 5, 7):
        run.extend(rounds)
    long = estimator.copy({estimator.maxIter: 14}).fit(train)
    curve = long.evaluateEachIteration(valid) if kind is GBTClassifier else [
        math.sqrt(v) for v in long.evaluateEachIteration(valid, "squared")]
    assert run.curve == pytest.approx(curve)
    best, stop = R.BoostingRun(estimator, train, valid).until_patience(3, 14)
    assert (best, stop) == R.patience_stop(curve, 3)[:2]
    for rounds in (1, 9, 14):
        want = estimator.copy({estimator.maxIter: rounds}).fit(train).transform(valid)
        for model in (run.model(rounds), R.cut(long, rounds)):
            assert [r["prediction"] for r in model.transform(valid).collect()] == pytest.approx(
                [r["prediction"] for r in want.collect()])


@pytest.mark.parametrize("rows", [1, 2, 60])
def test_classifier_finds_its_rounds_on_the_train_part_of_a_holdout(spark, rows):
    df, roles = _planted(spark, rows)
    df = df.withColumn("label", F.when(F.col("y") > 0, "high").otherwise("low"))
    part = holdout_split(df, "id", 0.2, 42).filter("split = 'train'").drop("split") if rows > 2 else df
    trained, watched = B.watched_part(part, "id", 42)
    assert part.filter(trained).count() > 0 and part.filter(watched).count() > 0
    if rows > 2:
        model = B.fit_classifier(part, Roles("id", "label", ("cat",), ("x1", "x2"), ("y",)), "label",
                                 B.BoostParams(rounds=3, depth=2, seed=42), patience=1)
        assert {r[0] for r in model.transform(df).select("predicted_label").collect()} <= {"high", "low"}


def test_models_trained_side_by_side_share_the_tasks(spark):
    rows = spark.range(100).repartition(12)
    assert [side_by_side(rows, runs).rdd.getNumPartitions() for runs in (1, 5, 30)] == [12, 3, 1]
    assert side_by_side(rows, 5).count() == 100
