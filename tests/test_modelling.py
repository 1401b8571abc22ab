"""Modelling jobs on the small tables, with few boosting rounds."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from ridewise.plans import modelling as M


def test_assembled_features_declare_categories(spark, sf0001):
    rows = M.assemble_features(spark, sf0001).collect()
    places = rows[0]["categorical_positions"]
    assert len(places) == 3 and {r["split"] for r in rows} == {"train", "test"}
    assert all(r["features"][p] == int(r["features"][p]) >= 0 for r in rows for p in places)


def test_search_scores_each_candidate_at_its_best_round(spark, sf0001):
    rows = M.random_search(spark, sf0001, n_iter=2, limit=4, patience=2).collect()
    assert [r["candidate"] for r in rows] == [1, 2]
    best = min(rows, key=lambda r: (r["mean_rmse"], r["candidate"]))
    assert [r["candidate"] for r in rows if r["is_best"]] == [best["candidate"]]


def test_boosting_round_chosen_by_any_metric(spark, sf0001):
    def accuracy(label, logit):
        return F.avg((label == (logit > 0).cast("int")).cast("double"))

    rows = M.fit_with_metric(spark, sf0001, limit=6, patience=3, depth=3, metric=accuracy, name="accuracy").collect()
    scores = [r["accuracy"] for r in rows]
    assert all(0 <= s <= 1 for s in scores)
    assert [r["boost_round"] for r in rows if r["is_best"]] == [scores.index(max(scores)) + 1]


def test_input_version_follows_the_files(spark, sf0001, scratch):
    for name in ("car_train", "car_test", "trips", "driver_info"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), scratch)
    before = M.input_version(spark, scratch)
    assert before == M.input_version(spark, scratch)
    os.utime(os.path.join(scratch, "trips.parquet"), (1_000_000_000, 1_000_000_000))
    assert before != M.input_version(spark, scratch)
