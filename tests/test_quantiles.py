"""Distributed exact quantiles against NumPy on every group."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ridewise.operators.quantiles import exact_group_quantiles


def _rows(n: int = 6000, seed: int = 3):
    """Made-up rows: one key holds most of them, values repeat, some are null and
    some rows have no key; one group has only nulls and one a single row."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.7 else rnd.randint(2, 30)
        if i < 5:
            key = None
        a = None if rnd.random() < 0.02 else round(rnd.gauss(0, 1), 1)
        b = float(rnd.randint(0, 4))
        rows.append((key, a, b))
    rows += [(99, None, None), (98, 2.5, 7.0)]
    return rows


def _expected(rows, col: int, q: float, strict: bool):
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r[col])
    out = {}
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        if not present or (strict and len(present) < len(vals)):
            out[k] = None
        else:
            out[k] = float(np.percentile(present, q * 100))
    return out


@pytest.mark.parametrize("parts", [1, 6])
def test_exact_group_quantiles_match_numpy(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, a double, b double").repartition(parts)
    specs = {"a_p90": ("a", 0.9, True), "a_med": ("a", 0.5, False),
             "b_p25": ("b", 0.25, False), "b_max": ("b", 1.0, True), "a_min": ("a", 0.0, False)}
    got = {r["k"]: r for r in exact_group_quantiles(df, "k", specs).collect()}
    assert set(got) == {r[0] for r in rows}
    for name, (c, q, strict) in specs.items():
        want = _expected(rows, {"a": 1, "b": 2}[c], q, strict)
        for k, w in want.items():
            g = got[k][name]
            assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, abs_tol=1e-9)), \
                (name, k, g, w)


def test_large_group_spans_partitions(spark):
    """The key holding most rows is sorted across several partitions and still exact.

    Coalescing is off so that the small test table keeps all eight sort partitions.
    """
    from pyspark.sql import functions as F

    n = 40000
    df = spark.range(n).selectExpr("CASE WHEN id % 10 = 0 THEN id % 7 ELSE 100 END AS k",
                                   "CAST((id * 7919) % 10007 AS DOUBLE) AS v")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = (df.orderBy("k", "v").withColumn("p", F.spark_partition_id())
                  .filter("k = 100").select("p").distinct().count())
        out = {r["k"]: r["p"] for r in exact_group_quantiles(df, "k", {"p": ("v", 0.37, False)}).collect()}
    finally:
        spark.conf.set(key, before)
    assert spread > 1
    ids = np.arange(n)
    hot = ((ids * 7919) % 10007)[ids % 10 != 0].astype(float)
    assert math.isclose(out[100], float(np.percentile(hot, 37)), abs_tol=1e-9)
    for k in range(7):
        sel = (ids % 10 == 0) & (ids % 7 == k)
        assert math.isclose(out[k], float(np.percentile(((ids * 7919) % 10007)[sel].astype(float), 37)),
                            abs_tol=1e-9)
