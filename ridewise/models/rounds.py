"""Boosting runs that can be continued, and models cut to their first trees.

Spark ML trains a boosted model in one go: one more round means starting again.  A
:class:`BoostingRun` begins with such a model and then goes on tree by tree.  Each new tree is fitted to
what the trees so far leave open, which follows from scores stored with the rows, so a
round costs the same at any point of the run.  After every few trees the held-out rows are scored, and the
run ends by the patience rule.  The kept model is made of the first trees of the run; nothing
is trained twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.session import run_dir

#: Most trees between two looks at the held-out rows, unless a tenth of the trees so far is more.
CHECK_EVERY = 10
#: Trees after which the scores are stored with the rows, so that no pass applies more trees than this.
STORE_EVERY = 50


def open_part(label: Column, score: Column, classes: bool) -> Column:
    """What the next tree is fitted to: the falling gradient of Spark ML's squared or logistic loss."""
    if not classes:
        return 2 * (label - score)
    signed = 2 * label - 1
    return 4 * signed / (1 + F.exp(2 * signed * score))


def boosted(trees: list, weights: list[float], like: GBTRegressor | GBTClassifier):
    """A boosted model of the given trees (Java objects), with the columns of the estimator ``like``."""
    sc = SparkSession.active().sparkContext
    ml = sc._jvm.org.apache.spark.ml
    members = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    shares = sc._gateway.new_array(sc._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        members[i], shares[i] = tree, float(weight)
    if isinstance(like, GBTClassifier):
        model = GBTClassificationModel(ml.classification.GBTClassificationModel(f"{like.uid}_{len(trees)}", members, shares))
    else:
        model = GBTRegressionModel(ml.regression.GBTRegressionModel(f"{like.uid}_{len(trees)}", members, shares))
    return model.setFeaturesCol(like.getFeaturesCol()).setPredictionCol(like.getPredictionCol())


def cut(model, rounds: int):
    """The model made of the first ``rounds`` trees of a boosted one."""
    if rounds >= len(model.treeWeights):
        return model
    like = GBTClassifier() if isinstance(model, GBTClassificationModel) else GBTRegressor()
    like.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())
    return boosted(list(model._java_obj.trees())[:rounds], model.treeWeights[:rounds], like)


def patience_stop(curve: list[float], patience: int, least_gain: float = 0.0) -> tuple[int, int, bool]:
    """Best round b (earliest lowest value), the stopping round and whether patience fired.

    Training stops at round ``b + patience``; if the curve ends first, at its end.  A value is lower if it
    is so by more than the share ``least_gain`` of the first value.
    """
    best_r, best_v = 1, curve[0]
    gain = least_gain * abs(best_v) if math.isfinite(best_v) else 0.0
    for r in range(2, len(curve) + 1):
        v = curve[r - 1]
        if v < best_v - gain:
            best_r, best_v = r, v
        if r - best_r >= patience:
            return best_r, r, True
    return best_r, len(curve), False


@dataclass
class BoostingRun:
    """Boosting of ``estimator`` on ``train``, watched on ``valid``; both hold its features and label.

    ``curve`` has the held-out value after each round: the RMSE of a regressor, the log-loss of a binary
    classifier (labels 0 and 1), or any aggregate ``held_out`` of label and score that should be low.
    """

    estimator: GBTRegressor | GBTClassifier
    train: DataFrame
    valid: DataFrame
    held_out: Callable[[Column, Column], Column] | None = None
    curve: list[float] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.classes = isinstance(self.estimator, GBTClassifier)
        self.trees: list = []
        self.weights: list[float] = []
        self._stored = 0
        columns = [self.estimator.getFeaturesCol(), F.col(self.estimator.getLabelCol()).cast("double").alias("label"),
                   F.lit(0.0).alias("score")]
        self._rows, self._held = self.train.select(columns).toDF("features", "label", "score"), \
            self.valid.select(columns).toDF("features", "label", "score")
        self._kept: list[DataFrame] = []

    def until_patience(self, patience: int, limit: int, least_gain: float = 0.0) -> tuple[int, int]:
        """Train until the patience rule ends the run, or for ``limit`` rounds; the best and the last round."""
        try:
            # No run ends before its patience.  Most end soon after, and trees trained in one go cost a fraction of
            # trees added one by one.
            self.extend(min(limit, patience + max(CHECK_EVERY, patience // 2)))
            while True:
                best, stop, fired = patience_stop(self.curve, patience, least_gain)
                if fired or len(self.trees) >= limit:
                    return best, stop
                step = max(min(CHECK_EVERY, patience + 1), len(self.trees) // 10)
                self.extend(min(step, limit - len(self.trees)))
        finally:
            self._release()

    def extend(self, rounds: int) -> None:
        """Train further rounds and look at the held-out rows."""
        if not self.trees:
            first = self.estimator.copy({self.estimator.maxIter: rounds}).fit(self.train)
            self.trees, self.weights = list(first._java_obj.trees()), list(first.treeWeights)
        else:
            if len(self.trees) - self._stored >= STORE_EVERY:
                self._store()
            for _ in range(rounds):
                self._grow()
        self._watch()

    def model(self, rounds: int):
        """The first ``rounds`` trees as a Spark ML model."""
        return boosted(self.trees[:rounds], self.weights[:rounds], self.estimator)

    def _scored(self, rows: DataFrame, upto: int) -> DataFrame:
        """Rows with the score of the first ``upto`` trees, from the stored one and the trees since."""
        if upto == self._stored:
            return rows
        since = boosted(self.trees[self._stored:upto], self.weights[self._stored:upto],
                        GBTRegressor(featuresCol="features", predictionCol="since"))
        return since.transform(rows).select("features", "label", (F.col("score") + F.col("since")).alias("score"))

    def _grow(self) -> None:
        e = self.estimator
        rows = self._scored(self._rows, len(self.trees))
        rows = rows.select("features", open_part(F.col("label"), F.col("score"), self.classes).alias("open"))
        tree = RandomForestRegressor(
            labelCol="open", numTrees=1, bootstrap=False, featureSubsetStrategy="all", maxDepth=e.getMaxDepth(),
            subsamplingRate=e.getSubsamplingRate(), minInstancesPerNode=e.getMinInstancesPerNode(),
            maxBins=e.getMaxBins(), seed=e.getSeed() + len(self.trees)).fit(rows)
        self.trees.append(tree._java_obj.trees()[0])
        self.weights.append(e.getStepSize())

    def _watch(self) -> None:
        """Extend the curve by the trees that are new since the last look."""
        known = len(self.curve)
        if self.held_out is not None:
            self.curve += self._measured(known)
        elif self.classes:
            every = boosted(self.trees, self.weights, GBTClassifier())
            self.curve += every.evaluateEachIteration(self._held.select("features", "label"))[known:]
        else:
            left = self._scored(self._held, known).select("features", (F.col("label") - F.col("score")).alias("label"))
            since = boosted(self.trees[known:], self.weights[known:], GBTRegressor())
            self.curve += [math.sqrt(max(v, 0.0)) for v in since.evaluateEachIteration(left, "squared")]

    def _measured(self, known: int) -> list[float]:
        """The chosen aggregate after each new tree, all in one pass."""
        rows, scores = self._scored(self._held, known), [F.col("score")]
        for i in range(known, len(self.trees)):
            rows = boosted([self.trees[i]], [self.weights[i]],
                           GBTRegressor(featuresCol="features", predictionCol=f"tree_{i}")).transform(rows)
            scores.append(scores[-1] + F.col(f"tree_{i}"))
        found = rows.agg(*[self.held_out(F.col("label"), s).alias(f"v{i}") for i, s in enumerate(scores[1:])]).first()
        return [math.inf if v is None else float(v) for v in found]

    def _store(self) -> None:
        """Write the scores with the rows, which also keeps the plan of a long run short."""
        spark, folder = self.train.sparkSession, run_dir(self.train.sparkSession, "boosting")
        tables = []
        for name, rows in (("train", self._rows), ("valid", self._held)):
            self._scored(rows, len(self.trees)).write.parquet(f"{folder}/{name}")
            tables.append(spark.read.parquet(f"{folder}/{name}").persist())
        self._release()
        self._kept = tables
        self._rows, self._held = tables
        self._stored = len(self.trees)

    def _release(self) -> None:
        for df in self._kept:
            df.unpersist()
