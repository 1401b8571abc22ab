"""Modelling jobs on the car tables: learner input, boosted regressors and
classifiers, early stopping, cross-validation, searches, saved models,
importances, comparison, blending and the two end-to-end workflows.

Model input is ``car_train`` (``car_test`` for scoring) left-joined to the car
feature table on ``car_id``, materialised once per job.  Features are model,
car_type and fuel_type as categories and every other numeric column except
``car_id`` and the targets; gaps are allowed (imputed inside the pipeline).
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.models import boosting as B
from ridewise.models import tuning as T
from ridewise.models.prepare import car_model_input, fit_feature_pipeline, vector_feature_names
from ridewise.models.rounds import BoostingRun
from ridewise.operators.encoding import holdout_split
from ridewise.operators.metrics import accuracy, p4_of_logits
from ridewise.session import run_dir
from ridewise.sources.files import write_csv
from ridewise.sources.tables import table_path

# Boosting ends after this many rounds, or earlier by the patience rule.
ROUND_LIMIT = T.ROUND_LIMIT
PATIENCE = 20


def _split(train: DataFrame, seed: int = 42, test_size: float = 0.2):
    s = holdout_split(train, "car_id", test_size, seed)
    return s.filter(F.col("split") == "train").drop("split"), s.filter(F.col("split") == "valid").drop("split")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner's input per car: feature vector fitted on training cars only, both tables.

    ``categorical_positions`` lists the vector's places (from 0) that hold category codes.
    """
    train, test, roles = car_model_input(spark, data_dir)
    feats = fit_feature_pipeline(train, roles)
    places = [i for i, name in enumerate(vector_feature_names(roles, feats)) if name in roles.categorical]
    out = []
    for name, df in (("train", train), ("test", test)):
        out.append(feats.transform(df).select("car_id", F.lit(name).alias("split"),
                                              vector_to_array("features").alias("features"),
                                              F.array(*map(F.lit, places)).alias("categorical_positions")))
    return out[0].unionByName(out[1])


def fit_regressor(spark: SparkSession, data_dir: str, rounds: int = 500, learning_rate: float = 0.1,
                  depth: int = 6, seed: int = 42) -> DataFrame:
    """Boosted regressor of ``target_reg`` on all training cars; predictions for every test car."""
    train, test, roles = car_model_input(spark, data_dir)
    model = B.fit_regressor(train, roles, B.BoostParams(rounds=rounds, learning_rate=learning_rate,
                                                        depth=depth, seed=seed))
    return model.transform(test).select("car_id", F.col("prediction").alias("target_reg"))


def fit_classifier(spark: SparkSession, data_dir: str, rounds: int | None = None,
                   learning_rate: float = 0.1, depth: int = 6, seed: int = 42) -> DataFrame:
    """Boosted multiclass classifier of ``target_class``; a training label for every test car.

    Without ``rounds`` each class's booster is trained for the rounds that the patience rule finds.
    """
    train, test, roles = car_model_input(spark, data_dir)
    model = B.fit_classifier(train, roles, "target_class",
                             B.BoostParams(learning_rate=learning_rate, depth=depth, seed=seed), rounds)
    return model.transform(test).select("car_id", F.col("predicted_label").alias("target_class"))


def best_iteration(spark: SparkSession, data_dir: str, patience: int = 20, limit: int = 500,
                   seed: int = 42) -> DataFrame:
    """Validation RMSE after each boosting round and the round the patience rule keeps."""
    train, _, roles = car_model_input(spark, data_dir)
    tr, va = _split(train, seed)
    res = B.fit_regressor_early_stopped(tr, va, roles, B.BoostParams(rounds=limit, seed=seed), patience)
    rows = [(r, float(v), r == res.best_round) for r, v in enumerate(res.curve, start=1)]
    return spark.createDataFrame(rows, "boost_round int, valid_rmse double, is_best boolean")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 3, patience: int = 20, limit: int = 500,
                   seed: int = 42, output: str | None = None) -> DataFrame:
    """k-fold early-stopped regressors; the best fold's model is saved unchanged (no refit)."""
    train, _, roles = car_model_input(spark, data_dir)
    cv = T.cross_validate(train, roles, B.BoostParams(rounds=limit, seed=seed), k, patience, seed)
    output = output or run_dir(spark, "cross_validate")
    cv.best.model.write().overwrite().save(f"{output}/best_model")
    return spark.createDataFrame(cv.rows(), "fold int, rows long, rounds int, rmse double, is_best boolean, "
                                            "mean_rmse double, std_rmse double")


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 10, seed: int = 42, k: int = 3,
                  limit: int = ROUND_LIMIT, patience: int = T.SEARCH_PATIENCE) -> DataFrame:
    """Random search over the default grid, each candidate scored by mean 3-fold RMSE."""
    train, _, roles = car_model_input(spark, data_dir)
    res = T.random_search(train, roles, None, T.DEFAULT_GRID, n_iter, k, seed, seed, limit, patience)
    best = res.best_index
    rows = [(i + 1, int(c["depth"]), float(c["learning_rate"]), int(c["min_rows_leaf"]), float(c["subsample"]),
             float(res.mean_rmse[i]), i == best) for i, c in enumerate(res.candidates)]
    return spark.createDataFrame(rows, "candidate int, depth int, learning_rate double, min_rows_leaf int, "
                                       "subsample double, mean_rmse double, is_best boolean")


def _nested_rows(folds: list[T.NestedFold]) -> list[tuple]:
    best = min(folds, key=lambda f: (f.valid_rmse, f.fold)).fold
    return [(f.fold, int(f.params["depth"]), float(f.params["learning_rate"]), int(f.params["min_rows_leaf"]),
             float(f.params["subsample"]), f.valid_rmse, f.train_rmse, f.fold == best) for f in folds]


NESTED_SCHEMA = ("fold int, depth int, learning_rate double, min_rows_leaf int, subsample double, "
                 "valid_rmse double, train_rmse double, is_best boolean")


def nested_search(spark: SparkSession, data_dir: str, n_iter: int = 10, k: int = 3, seed: int = 42,
                  limit: int = ROUND_LIMIT, patience: int = T.SEARCH_PATIENCE,
                  output: str | None = None) -> DataFrame:
    """Nested tuning with honest outer-fold RMSE; saves the best fold's model and a summary."""
    train, _, roles = car_model_input(spark, data_dir)
    folds = T.nested_search(train, roles, None, T.DEFAULT_GRID, n_iter, k, seed, limit=limit, patience=patience)
    output = output or run_dir(spark, "nested_search")
    best = min(folds, key=lambda f: (f.valid_rmse, f.fold))
    best.model.write().overwrite().save(f"{output}/best_model")
    scores = [f.valid_rmse for f in folds]
    spark.createDataFrame([(min(scores), statistics.fmean(scores), statistics.pstdev(scores))],
                          "best_rmse double, mean_rmse double, std_rmse double").write.mode("overwrite") \
        .parquet(f"{output}/summary")
    return spark.createDataFrame(_nested_rows(folds), NESTED_SCHEMA)


def predict_saved_model(spark: SparkSession, data_dir: str, rounds: int | None = None,
                        output: str | None = None, **params) -> DataFrame:
    """Fit as :func:`fit_regressor`, save the model, load it in a new session and score test cars.

    With ``rounds`` only the first ``rounds`` trees of both models are used.
    """
    train, test, roles = car_model_input(spark, data_dir)
    model = B.fit_regressor(train, roles, B.BoostParams(**params) if params else B.BoostParams())
    output = output or run_dir(spark, "predict_saved_model")
    model.write().overwrite().save(f"{output}/model")
    # Both models score one stored table: features built twice could differ in the last digit.
    test.write.mode("overwrite").parquet(f"{output}/test")
    before = B.predict(model, spark.read.parquet(f"{output}/test"), rounds).select("car_id", "prediction")
    # A new session (same cluster, fresh SQL state) reads the saved model and the test cars.
    other = spark.newSession()
    loaded = PipelineModel.load(f"{output}/model")
    B.predict(loaded, other.read.parquet(f"{output}/test"), rounds).select(
        "car_id", F.col("prediction").alias("prediction_loaded")).write.mode("overwrite").parquet(f"{output}/scored")
    return before.join(spark.read.parquet(f"{output}/scored"), "car_id")


def feature_importance(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Impurity importances of the breakdown classifier, scaled to sum to 100, ranked."""
    train, _, roles = car_model_input(spark, data_dir)
    model = B.fit_classifier(train, roles, "target_class", rounds=rounds)
    return importance_frame(spark, B.feature_importances(model, roles))


def importance_frame(spark: SparkSession, imp: dict[str, float], col: str = "importance") -> DataFrame:
    rows = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
                                 f"feature string, {col} double, rank int")


# -- runs, comparison and blending ------------------------------------------------

@dataclass
class Run:
    name: str
    tuned: bool
    fold_scores: list[float]
    model: PipelineModel
    external_score: float | None = None


def compare_frame(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """One row per run: tuned flag, fold count, best, mean and population std of fold scores."""
    rows = [(r.name, r.tuned, len(r.fold_scores), min(r.fold_scores), statistics.fmean(r.fold_scores),
             statistics.pstdev(r.fold_scores), r.external_score) for r in runs]
    return spark.createDataFrame(rows, "run string, tuned boolean, folds int, best_rmse double, mean_rmse double, "
                                       "std_rmse double, external_score double")


def blend_frame(test: DataFrame, models: list[PipelineModel], key: str = "car_id",
                out: str = "target_reg") -> DataFrame:
    """Unweighted row-wise mean of several models' predictions, joined on the key."""
    blended = None
    for i, m in enumerate(models, start=1):
        p = m.transform(test).select(key, F.col("prediction").alias(f"member_{i}"))
        blended = p if blended is None else blended.join(p, key)
    members = [F.col(f"member_{i}") for i in range(1, len(models) + 1)]
    total = members[0]
    for c in members[1:]:
        total = total + c
    return blended.withColumn(out, total / len(models))


@dataclass
class WorkflowResult:
    runs: list[Run]
    blend: DataFrame
    kept_features: list[str]


def run_regression_workflow(spark: SparkSession, data_dir: str, output: str, n_iter: int = 10, keep: int = 10,
                            steps: int = 5, seed: int = 42, limit: int = ROUND_LIMIT) -> WorkflowResult:
    """Plain cross-validation, nested search and feature-reduced cross-validation; compare,
    save the chosen models and blend the reduced and tuned models on the test cars."""
    from ridewise.models.explain import eliminate_features as eliminate

    train, test, roles = car_model_input(spark, data_dir)
    plain_params = B.BoostParams(rounds=limit, seed=seed)
    plain = T.cross_validate(train, roles, plain_params, 3, PATIENCE, seed)
    nested = T.nested_search(train, roles, None, T.DEFAULT_GRID, n_iter, 3, seed, limit=limit)
    tr, va = _split(train, seed)
    removed = eliminate(tr, va, roles, keep=keep, steps=steps, params=plain_params, least_gain=T.LEAST_GAIN)
    kept = [f for f in roles.features if removed.get(f) is None]
    reduced_roles = roles.only(kept)
    reduced_params = plain_params.replace(depth=4)
    reduced = T.cross_validate(train, reduced_roles, reduced_params, 3, PATIENCE, seed)
    best_nested = min(nested, key=lambda f: (f.valid_rmse, f.fold))
    runs = [
        Run(f"cv_{plain_params.label()}", False, [f.rmse for f in plain.folds], plain.best.model),
        Run("nested_" + B.params_from(best_nested.params, plain_params.replace(rounds=best_nested.rounds)).label(),
            True, [f.valid_rmse for f in nested], best_nested.model),
        Run(f"cv_top{len(kept)}_{reduced_params.label()}", False, [f.rmse for f in reduced.folds], reduced.best.model),
    ]
    compare_frame(spark, runs).write.mode("overwrite").parquet(f"{output}/compare_models")
    for i, r in enumerate(runs):
        r.model.write().overwrite().save(f"{output}/models/{i}_{r.name}")
    blend = blend_frame(test, [runs[2].model, runs[1].model])
    return WorkflowResult(runs, blend, kept)


# Output folders of finished workflow runs, by (session, data folder, input files, parameters).
_WORKFLOW_RUNS: dict[tuple, str] = {}


def input_version(spark: SparkSession, data_dir: str) -> int:
    """A checksum over the names, sizes and times of the workflow's input files, not their contents."""
    paths = [table_path(data_dir, name) for name in ("car_train", "car_test", "trips", "driver_info")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return int(files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0])


def _workflow_output(spark: SparkSession, data_dir: str, n_iter: int) -> str:
    """Run the regression workflow once per session, input and parameters; later jobs read its tables."""
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir), n_iter)
    if key not in _WORKFLOW_RUNS:
        output = run_dir(spark, "regression_workflow")
        res = run_regression_workflow(spark, data_dir, output, n_iter)
        res.blend.select("car_id", "member_1", "member_2", "target_reg").write.mode("overwrite") \
            .parquet(f"{output}/blend")
        _WORKFLOW_RUNS[key] = output
    return _WORKFLOW_RUNS[key]


def regression_workflow(spark: SparkSession, data_dir: str, n_iter: int = 10) -> DataFrame:
    """Entry job: encode, train plain, tuned and feature-reduced regressors, compare, save,
    blend and write ``(car_id, target_reg)`` as a header CSV."""
    output = _workflow_output(spark, data_dir, n_iter)
    preds = spark.read.parquet(f"{output}/blend").select("car_id", "target_reg")
    write_csv(preds, f"{output}/submission", single_file=False)
    return spark.read.schema(preds.schema).csv(f"{output}/submission", header=True)


def compare_models(spark: SparkSession, data_dir: str, n_iter: int = 10) -> DataFrame:
    """The comparison table of the regression workflow's runs."""
    return spark.read.parquet(f"{_workflow_output(spark, data_dir, n_iter)}/compare_models")


def blend_predictions(spark: SparkSession, data_dir: str, n_iter: int = 10) -> DataFrame:
    """Blend of the workflow's feature-reduced and tuned regressors on every test car."""
    return spark.read.parquet(f"{_workflow_output(spark, data_dir, n_iter)}/blend")


def classify_breakdowns(spark: SparkSession, data_dir: str, rounds: int | None = None,
                        output: str | None = None, seed: int = 42) -> DataFrame:
    """Entry job: breakdown type of every test car from three feature sets.

    Per set ('cars', 'recent', 'full'): a classifier trained on the 'train' part
    of the holdout split, its accuracy on the 'valid' part and its importances;
    the same model labels every test car, written as a header CSV per set.
    """
    output = output or run_dir(spark, "classify_breakdowns")
    frames, report = [], []
    for name in ("cars", "recent", "full"):
        train, test, roles = car_model_input(spark, data_dir, name)
        tr, va = _split(train, seed)
        model = B.fit_classifier(tr, roles, "target_class", B.BoostParams(seed=seed), rounds)
        acc = model.transform(va).agg(accuracy("target_class", "predicted_label").alias("a")).first()["a"]
        imp = B.feature_importances(model, roles)
        report.append((name, float(acc) if acc is not None else None))
        importance_frame(spark, imp).write.mode("overwrite").parquet(f"{output}/importances/{name}")
        preds = model.transform(test).select("car_id", F.col("predicted_label").alias("target_class"))
        write_csv(preds, f"{output}/submission_{name}", single_file=False)
        frames.append(spark.read.schema(preds.schema).csv(f"{output}/submission_{name}", header=True)
                      .withColumn("feature_set", F.lit(name)))
    spark.createDataFrame(report, "feature_set string, holdout_accuracy double").write.mode("overwrite") \
        .parquet(f"{output}/holdout_accuracy")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("feature_set", "car_id", "target_class")


# -- explanation and feature selection ------------------------------------------------

def shap_values(spark: SparkSession, data_dir: str, rounds: int = 500, learning_rate: float = 0.1,
                depth: int = 6, seed: int = 42) -> DataFrame:
    """Per test car and feature: the TreeSHAP contribution to the regressor's prediction."""
    from ridewise.models.explain import shap_frame

    train, test, roles = car_model_input(spark, data_dir)
    model = B.fit_regressor(train, roles, B.BoostParams(rounds=rounds, learning_rate=learning_rate,
                                                        depth=depth, seed=seed))
    return shap_frame(model, test, roles).select("car_id", "feature", "contribution", "base_value")


def shap_summary(spark: SparkSession, data_dir: str, top: int = 22, **params) -> DataFrame:
    """Features ranked by mean absolute attribution over the test cars; the top 22."""
    from ridewise.models.explain import shap_summary as summary

    return summary(shap_values(spark, data_dir, **params), top)


def eliminate_features(spark: SparkSession, data_dir: str, keep: int = 10, steps: int = 5,
                       limit: int = ROUND_LIMIT, patience: int = PATIENCE, seed: int = 42) -> DataFrame:
    """Removal step (1..steps) of each starting feature, null for the ``keep`` kept ones."""
    from ridewise.models.explain import eliminate_features as eliminate

    train, _, roles = car_model_input(spark, data_dir)
    tr, va = _split(train, seed)
    removed = eliminate(tr, va, roles, keep, steps, B.BoostParams(rounds=limit, seed=seed), patience, T.LEAST_GAIN)
    return spark.createDataFrame([(f, removed[f]) for f in roles.features], "feature string, removed_at_step int")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 1066,
                           rounds: int | None = None) -> DataFrame:
    """Mean drop in holdout accuracy of the breakdown classifier when a feature is shuffled."""
    from ridewise.models.explain import permutation_importance as perm

    train, _, roles = car_model_input(spark, data_dir)
    tr, va = _split(train)
    model = B.fit_classifier(tr, roles, "target_class", rounds=rounds)
    return perm(model, va, roles, "target_class", repeats=repeats, seed=seed).select(
        "feature", "importance_mean", "importance_std", "rank")


def wide_feature_selection(spark: SparkSession, data_dir: str, top: int = 22, seed: int = 42,
                           patience: int = 20, limit: int = 500, output: str | None = None) -> DataFrame:
    """Screen out standard-noise features of the wide task, fit an early-stopped classifier on
    the rest and keep the ``top`` features by mean |attribution| on the held rows.

    The screened-out list and the holdout accuracy are written beside the result.
    """
    from ridewise.models.explain import shap_frame, shap_summary as summary
    from ridewise.models.prepare import Roles, spread, stable
    from ridewise.operators.encoding import standard_noise_columns
    from ridewise.sources.tables import read_table

    wide = read_table(spark, data_dir, "wide_task")
    cols = [c for c in wide.columns if c.startswith("feature_")]
    dropped = set(standard_noise_columns(wide, cols))
    kept = [c for c in cols if c not in dropped]
    data = stable(spread(wide.select("row_id", "target", *kept).withColumn("label", F.col("target").cast("string")),
                         "row_id", wide.count()))
    roles = Roles("row_id", "target", (), tuple(kept), ("label",))
    split = holdout_split(data, "row_id", 0.2, seed)
    tr, va = split.filter("split = 'train'").drop("split"), split.filter("split = 'valid'").drop("split")
    model = B.fit_classifier(tr, roles, "label", B.BoostParams(rounds=limit, seed=seed), valid=va, patience=patience)
    output = output or run_dir(spark, "wide_feature_selection")
    acc = model.transform(va).agg(accuracy("label", "predicted_label").alias("a")).first()["a"]
    spark.createDataFrame([(sorted(dropped), float(acc) if acc is not None else None)],
                          "screened_out array<string>, holdout_accuracy double").write.mode("overwrite") \
        .parquet(f"{output}/report")
    contrib = shap_frame(model, va, roles, scale=2.0, members=B.member_boosters(model), magnitude=True)
    return summary(contrib, top)


def noise_feature_search(spark: SparkSession, data_dir: str, seed: int = 42, patience: int = 100,
                         limit: int = 500, repeats: int = 10) -> DataFrame:
    """Flag noise-task features that matter no more than injected random probes, by model
    importance, permutation importance and mean |attribution|."""
    from ridewise.models.explain import permutation_importance as perm
    from ridewise.models.explain import shap_frame
    from ridewise.models.prepare import Roles, spread, stable
    from ridewise.plans.cars import add_random_probes
    from ridewise.sources.tables import NOISE_CATEGORICAL, read_table

    noise = read_table(spark, data_dir, "noise_task")
    data = stable(spread(noise.join(add_random_probes(spark, data_dir, seed), "row_id"), "row_id", noise.count()))
    features = [f"feature_{i}" for i in range(20)]
    cats = tuple([f"feature_{i}" for i in NOISE_CATEGORICAL] + ["probe_cat"])
    nums = tuple([f for f in features if f not in cats] + ["probe_normal"])
    roles = Roles("row_id", "target_class", cats, nums, ("target_reg",))
    split = holdout_split(data, "row_id", 0.2, seed)
    tr, va = split.filter("split = 'train'").drop("split"), split.filter("split = 'valid'").drop("split")
    model = B.fit_classifier(tr, roles, "target_class", B.BoostParams(rounds=limit, seed=seed), valid=va,
                             patience=patience)
    scores = {"model": B.feature_importances(model, roles)}
    pi = perm(model, va, roles, "target_class", repeats=repeats, seed=seed).collect()
    scores["permutation"] = {r["feature"]: float(r["importance_mean"]) for r in pi}
    contrib = shap_frame(model, va, roles, scale=2.0, members=B.member_boosters(model), magnitude=True)
    scores["shapley"] = {r["feature"]: float(r["s"]) for r in
                         contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("s")).collect()}
    rows = []
    for method, s in scores.items():
        probe = max(s.get("probe_normal", 0.0), s.get("probe_cat", 0.0))
        for f in features:
            rows.append((f, method, float(s.get(f, 0.0)), float(s.get(f, 0.0)) <= probe))
    return spark.createDataFrame(rows, "feature string, method string, score double, below_probes boolean")


def fit_with_metric(spark: SparkSession, data_dir: str, limit: int = ROUND_LIMIT, patience: int = 100,
                    seed: int = 42, depth: int = 6, learning_rate: float = 0.1,
                    metric: Callable[[Column, Column], Column] = p4_of_logits, name: str = "p4",
                    higher_is_better: bool = True) -> DataFrame:
    """Pick the boosting round of the binary car task by any metric on a holdout, P4 by default.

    A binary classifier of ``bin_cars.target_bin`` (constant columns dropped) is
    trained on the 'train' part; its logits on the 'valid' part give the metric after every round,
    and the kept round is the earliest best one under the patience rule.

    ``metric`` takes the 0/1 label and the logit as columns and returns an aggregate of them,
    which goes to the column ``name``.  A round without a value is never the best.
    """
    from ridewise.models.prepare import Roles, max_categories, roles_of, stable
    from ridewise.operators.encoding import constant_columns
    from ridewise.sources.tables import read_table

    cars = read_table(spark, data_dir, "bin_cars")
    cars = stable(cars.drop(*[c for c in constant_columns(cars) if c not in ("car_id", "target_bin")])
                  .withColumn("label", F.col("target_bin").cast("string")))
    roles = roles_of(cars, "car_id", "target_bin", [c for c in ("model", "car_type", "fuel_type") if c in cars.columns])
    roles = Roles(roles.key, roles.target, roles.categorical, tuple(c for c in roles.numeric), ("label",))
    tr, va = _split(cars, seed)
    params = B.BoostParams(depth=depth, learning_rate=learning_rate, seed=seed)
    sign = -1.0 if higher_is_better else 1.0
    feats = fit_feature_pipeline(tr, roles)
    # Half of a logit is what Spark's boosted classifier adds up.
    run = BoostingRun(B.binary_classifier(params, max_categories(tr, roles)).setLabelCol("target_bin"),
                      feats.transform(tr).select("features", "target_bin").persist(),
                      feats.transform(va).select("features", "target_bin").persist(),
                      lambda label, score: sign * metric(label.cast("int"), 2 * score))
    best, stop = run.until_patience(patience, limit)
    run.train.unpersist()
    run.valid.unpersist()
    rows = [(r, None if math.isinf(v) else float(sign * v), r == best) for r, v in enumerate(run.curve[:stop], start=1)]
    return spark.createDataFrame(rows, f"boost_round int, {name} double, is_best boolean")
