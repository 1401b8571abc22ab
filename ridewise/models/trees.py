"""Boosted trees with few Spark jobs.

Spark ML runs several jobs for each level of each tree.  On tables with one row per car nearly all of the time goes
into starting them.  Here the rows are kept as bins, and their counts and sums by node, feature and bin decide the
splits.  A table of up to :data:`TASK_ROWS` rows is one task's share: that task grows all trees of a model, and models
train side by side.  A larger table is dealt over more tasks, and each level of a tree is one job that adds up their sums.

The trees follow Spark ML's learner: its candidate thresholds, variance gain, ordering of categories, losses and
weights.  They are handed over as a Spark ML model.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.models.rounds import patience_stop
from ridewise.session import run_dir, work_dir

#: Most rows that one task trains on alone; a larger table is dealt over tasks of so many rows, or over all cores.
TASK_ROWS, DEALT_ROWS = 50_000, 15_000
#: Rows that the candidate thresholds are taken from, as in Spark ML (there also at least the squared bin number).
THRESHOLD_ROWS = 10_000
#: Bins counted at a time: all features of a few rows, or one feature of many, so that its sums stay in the cache.
COUNTED_BINS = 50_000
#: Trees after which the scores of a dealt table are stored.
STORE_EVERY = 10

NODES = ("tree int, id int, feature int, threshold double, categories array<double>, arity int, left int, right int, "
         "n double, total double, squares double, gain double")


@dataclass(frozen=True)
class Settings:
    """How the trees of one model are grown."""

    rounds: int
    rate: float
    depth: int
    least_rows: int
    subsample: float
    seed: int
    classes: bool
    positive: int | None
    watched_too: bool
    patience: int | None
    least_gain: float


@dataclass
class Tree:
    """A tree as lists by node; ``goes_left`` tells for each node and bin where its rows go."""

    nodes: dict[str, list]
    goes_left: np.ndarray
    weight: float

    def leaves(self, codes: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
        """The lowest node that each row reaches, from the nodes ``place`` or else from the root."""
        place = np.zeros(len(codes), dtype=np.int64) if place is None else place.copy()
        feature, left, right = (np.array(self.nodes[k]) for k in ("feature", "left", "right"))
        moving = np.flatnonzero(feature[place] >= 0)
        while len(moving):
            at = place[moving]
            place[moving] = np.where(self.goes_left[at, codes[moving, feature[at]]], left[at], right[at])
            moving = moving[feature[place[moving]] >= 0]
        return place

    def scores(self, codes: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
        return self.weight * (np.array(self.nodes["total"]) / np.maximum(self.nodes["n"], 1))[self.leaves(codes, place)]


@dataclass
class Block:
    """The rows of one task: bins by feature, label, what they are used for, a hash each, and the score so far.

    ``place`` has the nodes that the rows have reached in the tree that is growing.
    """

    codes: np.ndarray
    y: np.ndarray
    learned: np.ndarray
    watched: np.ndarray
    draw: np.ndarray
    score: np.ndarray
    place: np.ndarray | None = None

    def label(self, s: Settings) -> np.ndarray:
        y = self.y if s.positive is None else self.y == s.positive
        return 2.0 * y - 1.0 if s.classes else y

    def target(self, s: Settings, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """What the given tree is fitted to (the falling gradient of the loss), and on which rows."""
        used = self.learned | self.watched if s.watched_too else self.learned
        if s.subsample < 1:
            used = used & (uniform(self.draw, s.seed + tree + 1) < s.subsample)
        y = self.label(s)
        return (y if tree == 0 else 4 * y / (1 + np.exp(2 * y * self.score)) if s.classes else 2 * (y - self.score)), used

    def loss(self, s: Settings) -> np.ndarray:
        """Summed loss and number of the watched rows."""
        y, score = self.label(s)[self.watched], self.score[self.watched]
        return np.array([(2 * np.logaddexp(0, -2 * y * score) if s.classes else (y - score) ** 2).sum(), len(y)])

    def after(self, trees: Iterable[Tree]) -> "Block":
        return replace(self, score=sum((t.scores(self.codes) for t in trees), self.score), place=None)


def uniform(draw: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each row's hash and a seed (the finaliser of SplitMix64)."""
    z = draw.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))) / 2.0 ** 64


def thresholds(values: np.ndarray, most: int) -> np.ndarray:
    """Candidate thresholds of a numeric feature: between all its values, or ``most`` at about equal counts."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2.0
    if len(between) <= most:
        return between
    stride, kept = counts.sum() / (most + 1), []
    seen = np.cumsum(counts)
    target = stride
    for i in range(len(between)):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            kept.append(between[i])
            target += stride
    return np.array(kept)


# -- growing ------------------------------------------------------------------------

@dataclass(frozen=True)
class Bins:
    """Thresholds of the numeric features (None for categories), the categories' numbers of levels, and the most bins."""

    cuts: list
    arity: dict[int, int]

    @cached_property
    def most(self) -> int:
        return max(self.arity[f] if c is None else len(c) + 1 for f, c in enumerate(self.cuts))


def level_sums(block: Block, s: Settings, bins: Bins, tree: Tree, number: int, level: list[int]) -> np.ndarray:
    """Count, sum and squares of the target by lowest node; then counts and sums by node of the level, feature and bin."""
    target, used = block.target(s, number)
    place = block.place = tree.leaves(block.codes, block.place)
    own, mine = place[used], target[used]
    found = [np.bincount(own, weights, len(tree.nodes["n"])) for weights in (np.ones(len(own)), mine, mine ** 2)]
    if not level:
        return np.concatenate(found)
    # Rows that are not used or have reached a leaf count for one more node, which is dropped.
    slots = np.full(len(tree.nodes["n"]), len(level))
    slots[level] = np.arange(len(level))
    first = np.where(used, slots[place], len(level)) * bins.most
    features, size = len(bins.cuts), (len(level) + 1) * bins.most
    out = np.empty((2, len(level), features, bins.most))
    together = max(1, COUNTED_BINS // max(1, len(first)))
    for start in range(0, features, together):
        keys = block.codes.T[start:start + together] + first
        if len(keys) > 1:
            keys += np.arange(len(keys))[:, None] * size
        for sums, weights in zip(out, (None, np.broadcast_to(target, keys.shape).ravel())):
            counted = np.bincount(keys.ravel(), weights, len(keys) * size).reshape(len(keys), -1, bins.most)
            sums[:, start:start + together] = counted[:, :-1].swapaxes(0, 1)
    return np.concatenate([*found, out.ravel()])


def best_splits(sums: np.ndarray, bins: Bins, least_rows: int) -> Iterable[tuple]:
    """For each node its best split: gain, feature, the bins that go left."""
    categorical, order = sorted(bins.arity), {}
    if categorical:
        n, total = sums[:, :, categorical]
        by_mean = np.argsort(np.where(n > 0, total / np.maximum(n, 1), np.inf), axis=2, kind="stable")
        order = {f: by_mean[:, i] for i, f in enumerate(categorical)}
        sums = sums.copy()
        sums[:, :, categorical] = np.take_along_axis(sums[:, :, categorical], by_mean[None], axis=3)
    n, total = np.cumsum(sums, axis=3)
    rest_n, rest = n[:, :, -1:] - n, total[:, :, -1:] - total
    gain = n * rest_n * (total / np.maximum(n, 1) - rest / np.maximum(rest_n, 1)) ** 2 / n[:, :, -1:] ** 2
    gain[(n < least_rows) | (rest_n < least_rows)] = -1.0
    for i, best in enumerate(gain.reshape(len(gain), -1).argmax(axis=1)):
        feature, last = divmod(int(best), bins.most)
        yield float(gain[i, feature, last]), feature, order[feature][i, :last + 1] if feature in order else np.arange(last + 1)


def grow_tree(added: Callable, s: Settings, bins: Bins, number: int) -> Tree:
    """One tree; ``added`` applies a function to the rows of all tasks and adds up the results."""
    names = ("feature", "threshold", "categories", "arity", "left", "right", "gain", "n", "total", "squares")
    tree = Tree({name: [] for name in names}, np.zeros((2 ** (s.depth + 1), bins.most), dtype=bool),
                1.0 if number == 0 else s.rate)
    nodes = tree.nodes

    def add() -> int:
        for name, value in zip(names, (-1, None, [], -1, -1, -1, -1.0, 0.0, 0.0, 0.0)):
            nodes[name].append(value)
        return len(nodes["n"]) - 1

    level = [add()]
    for depth in range(s.depth + 1):
        split = level if depth < s.depth else []
        found = added(lambda block: level_sums(block, s, bins, tree, number, split))
        known = 3 * len(nodes["n"])
        stats = found[:known].reshape(3, -1)
        for i in level:
            nodes["n"][i], nodes["total"][i], nodes["squares"][i] = stats[:, i].tolist()
        if not split:
            break
        # A node whose rows all have the same target, up to rounding, stays a leaf.
        n, total, squares = stats[:, level]
        mixed = (n >= 2 * s.least_rows) & (squares - total ** 2 / np.maximum(n, 1) > 1e-13 * squares)
        sums = found[known:].reshape(2, len(level), len(bins.cuts), bins.most)[:, mixed]
        level = [i for i, split in zip(level, mixed) if split]
        following = []
        for i, (gain, feature, left) in zip(level, best_splits(sums, bins, s.least_rows)):
            if gain <= 0:
                continue
            nodes["gain"][i], nodes["feature"][i] = gain, feature
            tree.goes_left[i, left] = True
            if bins.cuts[feature] is None:
                nodes["categories"][i], nodes["arity"][i] = left.astype(float).tolist(), bins.arity[feature]
            else:
                nodes["threshold"][i] = float(bins.cuts[feature][left[-1]])
            nodes["left"][i], nodes["right"][i] = add(), add()
            following += [nodes["left"][i], nodes["right"][i]]
        level = following
    return tree


def boost(rows: "Held | Dealt", s: Settings, bins: Bins) -> tuple[list[dict], list[float]]:
    """The nodes of all trees of a run, and the loss of the watched rows after each tree."""
    trees, curve = [], []
    for number in range(s.rounds):
        tree = grow_tree(rows.added, s, bins, number)
        rows.keep(tree)
        trees.append(tree.nodes)
        if s.patience is not None:
            loss, n = rows.added(lambda block: block.loss(s))
            curve.append(float(np.inf if n == 0 else loss / n if s.classes else np.sqrt(loss / n)))
            if patience_stop(curve, s.patience, s.least_gain)[2]:
                break
    return trees, curve


class Held:
    """Rows that one task holds."""

    def __init__(self, block: Block):
        self.block = block

    def added(self, function: Callable[[Block], np.ndarray]) -> np.ndarray:
        return function(self.block)

    def keep(self, tree: Tree) -> None:
        block = self.block
        self.block = replace(block, score=block.score + tree.scores(block.codes, block.place), place=None)


class Dealt:
    """Rows dealt over several tasks; every sum is a Spark job."""

    def __init__(self, blocks: RDD):
        self.blocks, self.since, self.stored = blocks, [], None

    def added(self, function: Callable[[Block], np.ndarray]) -> np.ndarray:
        since = self.since
        # Up to 32 tasks the sums are small enough to be added up without a shuffle.
        depth = 1 if self.blocks.getNumPartitions() <= 32 else 2
        return self.blocks.map(lambda block: function(block.after(since))).treeReduce(np.add, depth)

    def keep(self, tree: Tree) -> None:
        self.since = [*self.since, tree]
        if len(self.since) >= STORE_EVERY:
            since, former = self.since, self.stored
            self.blocks = self.stored = self.blocks.map(lambda block: block.after(since)).persist(StorageLevel.MEMORY_AND_DISK)
            self.blocks.checkpoint()
            self.blocks.count()
            self.since = []
            if former is not None:
                former.unpersist()

    def release(self) -> None:
        if self.stored is not None:
            self.stored.unpersist()


# -- from and to Spark --------------------------------------------------------------

@dataclass
class LearningRows:
    """Binned rows to learn from and to watch, one block for each task."""

    blocks: RDD
    bins: Bins

    def release(self) -> None:
        self.blocks.unpersist()


def learning_rows(df: DataFrame, label: str, max_bins: int, learned: Column | None = None,
                  watched: Column | None = None, binned_by: Column | None = None) -> LearningRows:
    """Bin the column ``features``; by default every row is learned from and none is watched.

    The thresholds come from the rows ``binned_by``, by default those learned from.
    """
    learned, watched = F.lit(True) if learned is None else learned, F.lit(False) if watched is None else watched
    nominal = df.schema["features"].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    arity = {a["idx"]: len(a["vals"]) if "vals" in a else a["num_vals"] for a in nominal}
    rows = df.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), learned.alias("learned"),
                     watched.alias("watched"), (learned if binned_by is None else binned_by).alias("binned"))
    rows = rows.withColumn("draw", F.xxhash64("x", "y"))
    count, known, open_labels = rows.agg(F.count("*"), F.count_if("binned"), F.count_if(F.col("y").isNull() | F.isnan("y"))).first()
    if open_labels > 0:
        raise ValueError(f"{open_labels} rows have no label")
    if known == 0:
        raise ValueError("there are no rows to train on")
    share = max(max_bins ** 2, THRESHOLD_ROWS) / known
    seen = rows.filter("binned")
    if share < 1:
        seen = seen.filter(F.pmod(F.xxhash64("draw"), F.lit(1_000_000)) < int(share * 1_000_000))

    def cut(part: Iterable) -> list:
        x = np.array([row[0] for row in part])
        return [[None if f in arity else thresholds(x[:, f], min(max_bins, known) - 1) for f in range(x.shape[1])]]

    bins = Bins(seen.select("x").repartition(1).rdd.mapPartitions(cut).first(), arity)

    def binned(part: Iterable) -> list[Block]:
        part = list(part)
        x = np.array([row[0] for row in part]).reshape(len(part), len(bins.cuts))
        codes = [x[:, f] if c is None else np.searchsorted(c, x[:, f]) for f, c in enumerate(bins.cuts)]
        columns = [np.array([row[i] for row in part], dtype=kind) for i, kind in ((1, float), (2, bool), (3, bool), (4, np.int64))]
        return [Block(np.stack(codes).astype(np.min_scalar_type(bins.most)).T, *columns, np.zeros(len(part)))]

    tasks = 1 if count <= TASK_ROWS else max(2, min(-(-count // DEALT_ROWS), df.sparkSession.sparkContext.defaultParallelism))
    dealt = rows.select("x", "y", "learned", "watched", "draw").repartition(tasks)
    return LearningRows(dealt.rdd.mapPartitions(binned).persist(StorageLevel.MEMORY_AND_DISK), bins)


@dataclass
class Grown:
    """The trees of a run, and the value of the watched rows after each of them."""

    trees: list[dict]
    curve: list[float]
    features: int
    like: GBTRegressor | GBTClassifier

    def model(self, rounds: int | None = None):
        """The first ``rounds`` trees as a Spark ML model with the parameters of its estimator."""
        return as_model(self.trees[:rounds], self.features, self.like)


def grow(data: LearningRows, like: GBTRegressor | GBTClassifier, patience: int | None = None, least_gain: float = 0.0,
         rounds: int | None = None, positive: int | None = None, watched_too: bool = False) -> Grown:
    """Train with the parameters of the estimator ``like``, for all its rounds or until the patience rule ends the run.

    ``positive`` is the label value that a classifier tells from all others.  With ``watched_too`` the watched rows are
    learned from as well.
    """
    s = Settings(rounds or like.getMaxIter(), like.getStepSize(), like.getMaxDepth(), like.getMinInstancesPerNode(),
                 like.getSubsamplingRate(), like.getSeed(), isinstance(like, GBTClassifier), positive, watched_too,
                 patience, least_gain)
    bins = data.bins
    if data.blocks.getNumPartitions() == 1:
        trees, curve = data.blocks.map(lambda block: boost(Held(block), s, bins)).first()
    else:
        work_dir(SparkSession.active())
        rows = Dealt(data.blocks)
        try:
            trees, curve = boost(rows, s, bins)
        finally:
            rows.release()
    return Grown(trees, curve, len(bins.cuts), like)


# -- as a Spark ML model ------------------------------------------------------------

def as_model(grown: list[dict], features: int, like: GBTRegressor | GBTClassifier):
    """Write the trees in Spark ML's model format below the work folder and load them."""
    spark = SparkSession.active()
    path, trees = run_dir(spark, "model"), len(grown)
    nodes = pd.concat([pd.DataFrame(t).assign(tree=i, id=range(len(t["n"]))) for i, t in enumerate(grown)])
    nodes = nodes[[c.split()[0] for c in NODES.split(", ")]].astype({"threshold": float})
    kind = GBTClassificationModel if isinstance(like, GBTClassifier) else GBTRegressionModel
    package = "classification" if kind is GBTClassificationModel else "regression"
    params = {p.name: v for p, v in like.extractParamMap().items()}

    def described(name: str, uid: str, values: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": values, "defaultParamMap": {}, **more})

    spark.createDataFrame([(described(f"{package}.{kind.__name__}", f"{like.uid}_{trees}", params, numFeatures=features,
                                      numTrees=trees),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    own = {"impurity": "variance", "maxDepth": like.getMaxDepth()}
    spark.createDataFrame([(i, described("regression.DecisionTreeRegressionModel", f"{like.uid}_tree_{i}", own),
                            1.0 if i == 0 else like.getStepSize()) for i in range(trees)], "_1 int, _2 string, _3 double") \
        .coalesce(1).write.parquet(f"{path}/treesMetadata")
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(F.col("arity") > 0, F.col("categories")).when(F.col("left") >= 0, F.array("threshold"))
                     .otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.col("arity").alias("numCategories"))
    mean = F.col("total") / F.greatest("n", F.lit(1.0))
    spark.createDataFrame(nodes, NODES).select(F.col("tree").alias("treeID"), F.struct(
        "id", mean.alias("prediction"),
        F.greatest(F.lit(0.0), F.col("squares") / F.greatest("n", F.lit(1.0)) - mean * mean).alias("impurity"),
        F.array("n", "total", "squares").alias("impurityStats"), F.col("n").cast("long").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")) \
        .coalesce(1).write.parquet(f"{path}/data")
    return kind.load(path)
