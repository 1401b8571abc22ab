"""Phi-K and G-test invariants on small made-up tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ridewise.operators.association import g_test_z, pair_cells, phik_from_cells, phik_matrix


def test_phik_is_zero_for_independent_and_high_for_dependent(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=3000)
    pdf = pd.DataFrame({"x": x, "y": x + 0.1 * rng.normal(size=3000), "z": rng.normal(size=3000),
                        "c": np.where(x > 0, "pos", "neg")})
    df = spark.createDataFrame(pdf)
    m = {(r["col_a"], r["col_b"]): r["phik"] for r in phik_matrix(df, ["x", "y", "z", "c"]).collect()}
    assert m[("x", "y")] > 0.8
    assert m[("x", "c")] > 0.5
    assert m[("x", "z")] < 0.15
    assert m[("x", "x")] == 1.0
    assert all(0.0 <= v <= 1.0 for v in m.values())
    assert abs(m[("x", "y")] - m[("y", "x")]) < 1e-12


def test_phik_single_level_is_zero():
    cells = pd.DataFrame({"pair": [0, 0], "col_a": ["a", "a"], "col_b": ["b", "b"],
                          "level_a": ["1", "1"], "level_b": ["1", "2"], "n": [5, 7]})
    assert phik_from_cells(cells)["phik"].iloc[0] == 0.0


def test_g_test_matches_direct_formula(spark):
    # Made-up 2x2 table: counts 30, 10, 10, 30.
    rows = [("a", "u")] * 30 + [("a", "v")] * 10 + [("b", "u")] * 10 + [("b", "v")] * 30
    df = spark.createDataFrame(rows, "f string, t string")
    got = g_test_z(pair_cells(df, [("f", "t")])).first()
    o = np.array([[30, 10], [10, 30]], dtype=float)
    e = np.outer(o.sum(1), o.sum(0)) / o.sum()
    g = 2 * (o * np.log(o / e)).sum()
    assert abs(got["G"] - g) < 1e-9
    z = ((g / 1) ** (1 / 3) - (1 - 2 / 9)) / np.sqrt(2 / 9)
    assert got["z"] == round(z, 1)
