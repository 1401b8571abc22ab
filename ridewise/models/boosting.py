"""Boosted trees on Spark ML: parameters, fitting, early stopping and scoring.

Training follows Spark ML's gradient-boosted trees with fewer jobs (:mod:`ridewise.models.trees`), and the models are
Spark ML's.  Where the number of rounds is not given, a run goes on until the patience rule ends it.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRestModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions.random import hash_uniform
from ridewise.models.prepare import Roles, fit_feature_pipeline, max_categories, vector_feature_names
from ridewise.models.rounds import cut, patience_stop
from ridewise.models.trees import Grown, grow, learning_rows


@dataclass(frozen=True)
class BoostParams:
    """Boosting parameters; immutable, so every run works on its own copy."""

    rounds: int = 500
    learning_rate: float = 0.1
    depth: int = 6
    min_rows_leaf: int = 1
    subsample: float = 1.0
    seed: int = 42
    max_bins: int = 32

    def replace(self, **changes) -> "BoostParams":
        return dataclasses.replace(self, **changes)

    def label(self) -> str:
        return (f"gbt_depth{self.depth}_lr{self.learning_rate:g}_leaf{self.min_rows_leaf}"
                f"_sub{self.subsample:g}_rounds{self.rounds}")


# Names other boosting libraries use for the same parameters.
PARAM_ALIASES = {
    "rounds": "rounds", "iterations": "rounds", "n_estimators": "rounds", "num_iterations": "rounds",
    "num_boost_round": "rounds",
    "learning_rate": "learning_rate", "eta": "learning_rate",
    "depth": "depth", "max_depth": "depth",
    "min_rows_leaf": "min_rows_leaf", "min_data_in_leaf": "min_rows_leaf", "min_child_samples": "min_rows_leaf",
    "subsample": "subsample",
    "seed": "seed", "random_seed": "seed", "random_state": "seed",
    "max_bins": "max_bins", "max_bin": "max_bins",
}


def params_from(mapping: dict, base: BoostParams | None = None) -> BoostParams:
    """Translate a parameter dict; a parameter without a counterpart is rejected, not ignored."""
    out = {}
    for k, v in mapping.items():
        if k not in PARAM_ALIASES:
            raise ValueError(f"boosting parameter {k!r} has no Spark ML counterpart")
        out[PARAM_ALIASES[k]] = v
    return (base or BoostParams()).replace(**out)


def _common(params: BoostParams, max_bins: int, rounds: int | None) -> dict:
    return dict(maxIter=int(rounds or params.rounds), stepSize=float(params.learning_rate),
                maxDepth=int(params.depth), minInstancesPerNode=int(params.min_rows_leaf),
                subsamplingRate=float(params.subsample), seed=int(params.seed),
                maxBins=int(max(params.max_bins, max_bins)), featuresCol="features")


def regressor(params: BoostParams, label: str, max_bins: int, rounds: int | None = None) -> GBTRegressor:
    return GBTRegressor(lossType="squared", labelCol=label, predictionCol="prediction",
                        **_common(params, max_bins, rounds))


def binary_classifier(params: BoostParams, max_bins: int, rounds: int | None = None) -> GBTClassifier:
    return GBTClassifier(lossType="logistic", labelCol="__label", **_common(params, max_bins, rounds))


# -- regression ---------------------------------------------------------------------

def _design(train: DataFrame, roles: Roles):
    feats = fit_feature_pipeline(train, roles)
    bins = max_categories(train, roles)
    return feats, bins


def fit_regressor(train: DataFrame, roles: Roles, params: BoostParams = BoostParams(),
                  rounds: int | None = None) -> PipelineModel:
    """Boosted trees with squared-error loss; the returned pipeline scores raw rows."""
    feats, bins = _design(train, roles)
    like = regressor(params, roles.target, bins, rounds)
    rows = learning_rows(feats.transform(train), roles.target, like.getMaxBins())
    try:
        gbt = grow(rows, like).model()
    finally:
        rows.release()
    return PipelineModel(stages=feats.stages + [gbt])


def booster(model: PipelineModel):
    return model.stages[-1]


@dataclass
class EarlyStopResult:
    """A run ended by the patience rule; its model, made of the trees up to the best round, is built when asked for."""

    feats: PipelineModel
    run: Grown
    curve: list[float]
    best_round: int
    stop_round: int

    @cached_property
    def model(self) -> PipelineModel:
        return PipelineModel(stages=self.feats.stages + [self.run.model(self.best_round)])


def fit_regressor_early_stopped(train: DataFrame, valid: DataFrame, roles: Roles,
                                params: BoostParams = BoostParams(), patience: int = 20,
                                least_gain: float = 0.0) -> EarlyStopResult:
    """Regressor whose rounds are chosen on ``valid`` by the patience rule (RMSE curve), up to ``params.rounds``."""
    feats, bins = _design(train, roles)
    like = regressor(params, roles.target, bins)
    both = train.withColumn("__watched", F.lit(False)).unionByName(valid.withColumn("__watched", F.lit(True)))
    rows = learning_rows(feats.transform(both), roles.target, like.getMaxBins(), ~F.col("__watched"), F.col("__watched"))
    try:
        run = grow(rows, like, patience, least_gain)
    finally:
        rows.release()
    best, stop, _ = patience_stop(run.curve, patience, least_gain)
    return EarlyStopResult(feats, run, run.curve[:stop], best, stop)


def predict(model: PipelineModel, df: DataFrame, rounds: int | None = None, out: str = "prediction") -> DataFrame:
    """Score rows; with ``rounds`` only the first ``rounds`` trees of a regressor are used."""
    if rounds is not None:
        model = PipelineModel(stages=model.stages[:-1] + [cut(booster(model), rounds)])
    return model.transform(df).withColumnRenamed("prediction", out)


# -- classification -----------------------------------------------------------------

def watched_part(rows: DataFrame, key: str, seed: int, share: float = 0.2) -> tuple[Column, Column]:
    """Conditions for the rows to train on and those to watch; both parts have rows if the keys differ.

    The draw is independent of :func:`ridewise.operators.encoding.holdout_split` with any seed, so rows left by
    such a split are divided again.  A single key is in both parts.
    """
    place = hash_uniform(key, seed, "watched")
    low, high = rows.agg(F.min(place), F.max(place)).first()
    if low == high:
        return F.lit(True), F.lit(True)
    watched = (place <= max(share, low)) & (place < high)
    return ~watched, watched


def fit_classifier(train: DataFrame, roles: Roles, label: str, params: BoostParams = BoostParams(),
                   rounds: int | None = None, valid: DataFrame | None = None, patience: int = 10, least_gain: float = 0.01,
                   parallelism: int = 8, pred_col: str = "predicted_label") -> PipelineModel:
    """Boosted classifier of a text (or integer) label, binary or multiclass.

    Spark's boosted classifier is binary, so more than two classes are fitted as one-vs-rest members,
    trained concurrently; the predicted index is mapped back to the training labels.

    With ``rounds`` every member has exactly so many trees.  Otherwise the patience rule on log-loss ends
    each member's run, after ``params.rounds`` at most: on ``valid`` if given, else on a fifth of the
    training rows, after which the member is trained on all of them for the rounds found.  A round is better if
    it lowers the loss by the share ``least_gain`` of the first round's: a class that the held-out rows
    lack would otherwise gain for ever.
    """
    known = train.filter(F.col(label).isNotNull())
    feats, bins = _design(train, roles)
    indexer = StringIndexer(inputCol=label, outputCol="__label", stringOrderType="alphabetAsc").fit(known)

    if valid is None:
        trained, watched = watched_part(known, roles.key, params.seed)
        both = known.withColumns({"__trained": trained, "__watched": watched})
    else:
        both = known.withColumns({"__trained": F.lit(True), "__watched": F.lit(False)}).unionByName(
            valid.filter(F.col(label).isNotNull()).withColumns({"__trained": F.lit(False), "__watched": F.lit(True)}))
    base = binary_classifier(params, bins, rounds)
    rows = learning_rows(indexer.transform(feats.transform(both)), "__label", base.getMaxBins(), F.col("__trained"),
                         F.col("__watched"), binned_by=F.lit(True) if valid is None else F.col("__trained"))

    def member(index: int):
        own = base.copy()
        if rounds is not None:
            return grow(rows, own, positive=index, watched_too=valid is None).model()
        run = grow(rows, own, patience, least_gain, positive=index)
        best = patience_stop(run.curve, patience, least_gain)[0]
        return run.model(best) if valid is not None else grow(rows, own, rounds=best, positive=index, watched_too=True).model()

    try:
        if len(indexer.labels) > 2:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                members = list(pool.map(member, range(len(indexer.labels))))
            clf = OneVsRestModel(members).setFeaturesCol("features").setPredictionCol("prediction")
        else:
            clf = member(1)
    finally:
        rows.release()
    back = IndexToString(inputCol="prediction", outputCol=pred_col, labels=indexer.labels)
    return PipelineModel(stages=feats.stages + [clf, back])


def class_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def member_boosters(model: PipelineModel) -> list:
    clf = model.stages[-2] if isinstance(model.stages[-1], IndexToString) else model.stages[-1]
    return list(clf.models) if hasattr(clf, "models") else [clf]


# -- importances ---------------------------------------------------------------------

def feature_importances(model: PipelineModel, roles: Roles) -> dict[str, float]:
    """Impurity-gain importances per input feature, summing to 100 (missing flags fold into their feature)."""
    members = member_boosters(model) if not hasattr(booster(model), "treeWeights") else [booster(model)]
    slots = vector_feature_names(roles, model)
    totals = {f: 0.0 for f in roles.features}
    for m in members:
        imp = m.featureImportances.toArray()
        for name, v in zip(slots, imp):
            base = name[: -len("_missing")] if name.endswith("_missing") and name not in totals else name
            totals[base] = totals.get(base, 0.0) + float(v) / len(members)
    s = sum(totals.values())
    return {k: (100.0 * v / s if s > 0 else 0.0) for k, v in totals.items()}
