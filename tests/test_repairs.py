"""Rides known before a repair visit, on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridewise.plans.repairs import REPAIR_TRAINING_SET_SQL, repair_training_set, sums_at_visits
from tests.oracle import assert_matches_sql


def test_spans_around_visits_are_summed_without_pairs(spark):
    draw = random.Random(5)
    begins = [draw.randrange(-90, 300) for _ in range(400)]
    spans = [("a", b, b + draw.choice([0, 1, 2, 7, 30, 64]), 0.1 * i) for i, b in enumerate(begins)]
    minutes = range(-100, 400, 3)
    visits = spark.createDataFrame([("a", m) for m in minutes] + [("b", 5)], "car_id string, minute long")
    found = sums_at_visits(spark.createDataFrame(spans, "car_id string, begin long, end long, n double"),
                           visits.withColumn("fix_ts", F.col("minute")), ["n"], 64)
    got = {(r["car_id"], r["fix_ts"]): r["n"] for r in found.collect()}
    want = {m: [n for _, b, e, n in spans if b < m <= e] for m in minutes}
    assert got.keys() == {("a", m) for m, held in want.items() if held}
    assert all(abs(got["a", m] - sum(held)) < 1e-9 for m, held in want.items() if held)
    # One row for each piece and each block length of a visit meet; pairs of spans and visits would be a join.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_cars_with_many_visits_get_the_same_rows(spark, sf001):
    assert_matches_sql(repair_training_set(spark, sf001, few_visits=3), sf001, REPAIR_TRAINING_SET_SQL)
