"""Quality classifier: a sparse ensemble of readable rules over text statistics.

A small random forest is grown on labelled texts.  Every path from a root to a node is a
conjunction of comparisons ("symbols > 0.04 and words <= 80"); lasso-penalised logistic
regression keeps the few rules that matter.  The result is compiled into one Spark column, so
scoring needs no model object.

Training uses about ``max_rows`` labelled rows, chosen by a hash of their id, so the model costs
the same on any corpus; all texts are scored, whole.  The chosen labels go to the texts, which
are never shuffled.

Results: a missing text counts as empty and is scored like any other.  Without labels of both
kinds every score is the share of label 1 (0.5 with no labels).  Equal texts get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.words import slices, windows, words

TRAINING_ROWS = 40_000
#: Partitions of the training rows, which every step of the learners reads.
TRAINING_PARTS = 6
TREES = 24
TREE_DEPTH = 3
LASSO = 0.001

#: Kinds of bytes whose share of a text is a statistic.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "space": b" \t\n\r",
    "symbols": b"#$%&*+/<=>@[]^_`{|}~\\",
    "stops": b".,;:?",
    "shouts": b"!",
}
STATISTICS = (*KINDS, "words", "word_bytes", "distinct_words", "repeated_runs", "line_words")


class Comparison(NamedTuple):
    statistic: str
    above: bool
    value: float


class RuleModel(NamedTuple):
    """``intercept`` plus ``weights[i]`` for each rule that holds, through the logistic function."""

    intercept: float
    rules: list[tuple[Comparison, ...]]
    weights: list[float]


def _statistics(texts: pa.Array) -> np.ndarray:
    out = np.zeros((len(texts), len(STATISTICS)))
    for part in slices(texts):
        size = np.maximum(np.diff(part.offsets), 1)
        rows = out[part.first:part.first + len(size)]
        for k, members in enumerate(KINDS.values()):
            table = np.zeros(256, np.int64)
            table[list(members)] = 1
            sums = np.concatenate([[0], np.cumsum(table[part.data])])
            rows[:, k] = np.diff(sums[part.offsets]) / size
        lines = np.concatenate([[0], np.cumsum(part.data == 10)])
        found = words(part)
        count = np.diff(found.first)
        length = np.concatenate([[0], np.cumsum(found.end - found.start)])
        k = len(KINDS)
        rows[:, k] = count
        rows[:, k + 1] = np.diff(length[found.first]) / np.maximum(count, 1)
        rows[:, k + 4] = count / (np.diff(lines[part.offsets]) + 1)
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
            runs = windows(found.hash[a:b], 3)
            rows[i, k + 2] = len(np.unique(found.hash[a:b])) / max(b - a, 1)
            rows[i, k + 3] = 1 - len(np.unique(runs)) / max(len(runs), 1)
    return out


def with_statistics(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``stats``, with one number for each of ``STATISTICS``; ``text`` goes unless it is kept."""
    kept = [c for c in docs.columns if c != "stats" and (keep_text or c != "text")]
    schema = docs.select(*kept, F.array(F.lit(0.0)).alias("stats")).schema

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _statistics(batch.column("text").cast(pa.string()))
            offsets = pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                [*kept, "stats"])

    return docs.mapInArrow(computed, schema)


def _paths(tree: str) -> Iterator[tuple[Comparison, ...]]:
    """Conjunctions of a printed decision tree, one for each node below the root."""
    path: list[Comparison] = []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, Comparison(STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            yield tuple(c for _, c in path)


def holds(rule: tuple[Comparison, ...]) -> Column:
    """A rule as a condition on the column ``stats``."""
    terms = []
    for c in rule:
        value = F.col("stats")[STATISTICS.index(c.statistic)]
        terms.append(value > c.value if c.above else value <= c.value)
    return reduce(lambda a, b: a & b, terms)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, seed: int = 8) -> RuleModel:
    """Learn rules from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Labels are 0 and 1; others, and labels without a document, are ignored.
    """
    known = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # About max_rows pairs of numbers at most, so the broadcast never grows.
    rows = texts.join(F.broadcast(known), "doc_id").select("text", "label")
    rows = (with_statistics(rows).repartition(TRAINING_PARTS)
            .withColumn("features", array_to_vector("stats")).persist())
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(shares) < 2:
        rows.unpersist()
        share = 0.5 if not shares else min(max(next(iter(shares)), 0.01), 0.99)
        return RuleModel(float(np.log(share / (1 - share))), [], [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=64, seed=seed,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree.toDebugString)))
    found = F.array(*[holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    matches = rows.select("label", array_to_vector(found).alias("features")).persist()
    fitted = lasso.fit(matches)
    matches.unpersist()
    rows.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleModel(float(fitted.intercept), [r for r, _ in kept], [w for _, w in kept])


def compile_rules(model: RuleModel) -> Column:
    """The model's probability of label 1, as a column over ``stats``."""
    total = F.lit(model.intercept)
    for rule, weight in zip(model.rules, model.weights):
        total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Replace ``text`` by its ``score`` (0 to 1) and ``predicted`` label."""
    return (with_statistics(docs).withColumn("score", compile_rules(model)).drop("stats")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
