"""Operators on small hand-made tables, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ridewise.functions import scalar as S
from ridewise.models.prepare import spread
from ridewise.operators import aggregates as A
from ridewise.operators import profile as P
from ridewise.operators import reshape as R
from ridewise.operators import windows as W
from ridewise.operators.encoding import label_encode_frames, replace_unseen_frames


def test_parse_timestamp(spark):
    # Made-up repair times, some deliberately malformed.
    df = spark.createDataFrame([("2021-3-7 4:05",), ("junk",), ("2021-02-30 1:00",), ("2021-3-7 4:5",),
                                (" 2021-3-7 4:05",), (None,)], "t string")
    got = [r[0] for r in df.select(S.parse_timestamp("t")).collect()]
    assert got == [dt.datetime(2021, 3, 7, 4, 5), None, None, None, None, None]


def test_signed_log_and_price(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (-10.0,)], "x double")
    got = [r[0] for r in df.select(S.signed_log("x")).collect()]
    assert got[0] is None and math.isclose(got[1], -0.693147, abs_tol=1e-6)
    assert math.isclose(got[2], -2.302585, abs_tol=1e-6)
    p = spark.createDataFrame([(101, 7.0, 119.0), (101, 6.0, 119.0), (101, None, 119.0)],
                              "c long, r double, s double")
    assert [r[0] for r in p.select(S.adjust_price("c", "r", "s")).collect()] == [95, 106, 106]


def test_percentile_median_and_second_largest(spark):
    # Made-up groups with hand-computed answers.
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 10.0), ("b", 1.0), ("b", 2.0), ("b", 10.0),
                                ("b", None)], "k string, v double")
    p = {r["k"]: r["v_p90"] for r in A.group_percentile(df, "k", "v", 0.9).collect()}
    assert math.isclose(p["a"], 8.4) and p["b"] is None
    m = {r["k"]: r["v_median"] for r in A.group_median(df, "k", "v").collect()}
    assert m["b"] == 2.0
    s = spark.createDataFrame([("a", 9.0), ("a", 9.0), ("a", 5.0), ("b", 9.0), ("b", 5.0), ("b", None),
                               ("c", 9.0), ("d", None), ("d", None), ("d", 3.0)], "k string, v double")
    values = {"a": [9.0, 9.0, 5.0], "b": [None, 9.0, 5.0], "c": [9.0], "d": [None, None, 3.0]}
    for n in (1, 2, 3, 4):
        got = {r["k"]: r["top"] for r in A.group_nth_largest(s, "k", "v", n, "top").collect()}
        assert got == {k: v[n - 1] if len(v) >= n else None for k, v in values.items()}


def test_mode_and_sum_above(spark):
    df = spark.createDataFrame([("a", x) for x in [3, 3, 1, 1, 2]], "k string, v long")
    assert A.group_mode(df, "k", "v").first()["v_mode"] == 1
    w = spark.createDataFrame([("a", 10), ("a", 40)], "k string, v long")
    assert W.with_group_sum_above(w, "k", "v", 40).first()["v_sum_above"] == 0


def test_edge_days_and_jumps(spark):
    daily = spark.createDataFrame([("A", dt.date(2025, 1, d), v) for d, v in [(1, 1.0), (2, 3.0), (3, None)]],
                                  "car string, day date, m double")
    e = W.edge_day_values(daily, "car", "day", ["m"]).first()
    assert e["m_last_1d"] is None and e["m_first_1d"] == 1.0
    assert W.edge_day_means(daily, "car", "day", ["m"]).first()["m_last_3d"] == 2.0
    # Day means of the hand-made change-point cars.
    days = [("A", [1.0, 2.0, 7.0]), ("B", [3.0]), ("C", [9.0, 5.0, 4.0]), ("D", [0.0, 6.0, 12.0])]
    rows = [(c, dt.date(2025, 1, i + 1), v) for c, vals in days for i, v in enumerate(vals)]
    got = {r["car"]: (r["m_max_shift"], r["m_day_max_shift"]) for r in
           W.max_daily_jump(spark.createDataFrame(rows, "car string, day date, m double"), "car", "day", "m").collect()}
    assert got == {"A": (5.0, 2), "B": (0.0, -1), "C": (0.0, 2), "D": (6.0, 1)}


def test_correlation_of_constant_is_null_and_histogram(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None
    h = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    counts = [x["count"] for x in P.histogram(h, ["x"], bins=2).orderBy("bin").collect()]
    assert counts == [1, 2]


def test_unseen_and_label_codes(spark):
    train = spark.createDataFrame([("t1", "10"), ("t2", "2"), ("t3", "2")], "id string, c string")
    test = spark.createDataFrame([("s1", "10"), ("s2", "7")], "id string, c string")
    fixed = replace_unseen_frames(train, test, ["c"])
    assert {r["id"]: r["c"] for r in fixed.collect()} == {"s1": "10", "s2": "2"}
    tr, te = label_encode_frames(train, fixed, ["c"])
    assert {r["id"]: r["c"] for r in tr.collect()} == {"t1": 0, "t2": 1, "t3": 1}
    assert {r["id"]: r["c"] for r in te.collect()} == {"s1": 0, "s2": 1}


def test_reshape(spark):
    df = spark.createDataFrame([("u", "economy", 1.0), ("u", "premium", 3.0), ("v", "economy", 2.0)],
                               "user string, t string, d double")
    pc = {r["user"]: (r["economy_count"], r["premium_count"]) for r in
          R.pivot_count(df, "user", "t", ["economy", "premium"]).collect()}
    assert pc == {"u": (1, 1), "v": (1, 0)}
    assert R.pivot_stats(df, "user", ["d"], ["min", "max"]).columns == ["user", "d_min", "d_max"]
    wide = spark.createDataFrame([(1, 1.0, None, 3.0)], "id long, p1 double, p2 double, p10 double")
    long = R.melt_signals(wide, ["id"], ["p1", "p2", "p10"]).orderBy("orders").collect()
    assert [r["orders"] for r in long] == [1, 2, 10] and long[1]["value"] is None


def test_change_point_operators_on_hand_made_cars(spark):
    # Made-up rides: each bracket is one day's deviation values in ride order.
    days = {"A": [[0, 2], [1, 3], [6, 8]], "B": [[3]], "C": [[9], [5], [4]], "D": [[0], [6], [12]]}
    rows = []
    for car, ds in days.items():
        n = 0
        for d, vals in enumerate(ds):
            for v in vals:
                rows.append((car, dt.date(2025, 1, d + 1), f"r{n:03d}", float(v)))
                n += 1
    df = spark.createDataFrame(rows, "car string, day date, ride string, dev double")
    g1 = {r["car"]: r["gold_feature_1"] for r in W.first_ride_jump(df, "car", "day", "ride", "dev").collect()}
    g2 = {r["car"]: r["gold_feature_2"] for r in W.jump_ride_ordinal(df, "car", "day", "ride", "dev").collect()}
    assert g1 == {"A": 0.0, "B": 0.0, "C": 0.0, "D": 6.0}
    assert g2 == {"A": 4, "B": 0, "C": 0, "D": 1}


def test_repeated_rows_compare_every_value_exactly(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (0.0D, 'a', null, timestamp_ntz '2025-01-01 00:00:00.000001'), (-0.0D, 'a', null, timestamp_ntz '2025-01-01 00:00:00.000001'),
        (0.0D, 'a', null, timestamp_ntz '2025-01-01 00:00:00.000002'), (0.0D, null, 'a', timestamp_ntz '2025-01-01 00:00:00.000001'),
        (1.0D, 'a","b', 'c', null), (1.0D, 'a', 'b","c', null), (double('NaN'), 'null', '', null), (double('NaN'), null, '', null),
        (double('NaN'), null, '', null), (0.1D, '', '', null), (0.1D + 1e-17D, '', '', null), (0.1D + 2e-17D, '', '', null)
        AS t(x, y, z, at)""")
    found = P.duplicate_count(rows, "t").first()
    assert (found["rows"], found["repeated_rows"]) == (12, 12 - rows.distinct().count())
    # Rows of any width are grouped by a key of one size.
    keys = P.duplicate_count(rows, "t")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [x" not in keys


def test_modelling_rows_are_dealt_over_tasks(spark):
    rows = spark.range(1000, numPartitions=1)
    assert spread(rows, "id", 1000, 300).rdd.getNumPartitions() == 4
    assert spread(rows, "id", 1000).rdd.getNumPartitions() == 1
