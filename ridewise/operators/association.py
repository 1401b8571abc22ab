"""Association between mixed-type columns from contingency counts.

All row-level work is one Spark aggregation: every row emits one cell key per
column pair (numeric columns cut into equal-width bins, text taken as is) and
cells are counted with partial aggregation.  Per-pair statistics then come from
the cell table, whose size is bounded by pairs x bins^2, not by the rows.

* ``g_test_z``: G statistic ``2 * sum o ln(o / e)`` turned into a Z-score with
  the Wilson-Hilferty transform.
* ``phik``: Phi-K (Baak et al., 2020): the correlation of a bivariate normal
  which, binned on the observed margins, reproduces the observed chi-square
  between a noise floor and its maximum.  The inversion runs per pair in
  ``applyInPandas`` over that pair's cells.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def pair_cells(df: DataFrame, pairs: list[tuple[str, str]], bins: int = 10) -> DataFrame:
    """Contingency cells ``(col_a, col_b, level_a, level_b, n)`` of each pair over the rows
    where both columns are present.  Numeric columns are binned 1..bins between the
    pair-complete min and max (max in the last bin); text values are levels."""
    cols = sorted({c for p in pairs for c in p})
    num = {c for c in cols if _is_numeric(df, c)}
    slot = {c: i for i, c in enumerate(cols)}
    # Each column's numeric value (NaN as missing) or text value, computed once per row.
    pre = []
    for c in cols:
        if c in num:
            v = F.col(c).cast("double")
            pre.append(F.when(~F.isnan(v), v).alias(f"__x{slot[c]}"))
        else:
            pre.append(F.col(c).cast("string").alias(f"__s{slot[c]}"))
    none_x, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")

    def side(c):
        j = slot[c]
        return (F.col(f"__x{j}"), none_s) if c in num else (none_x, F.col(f"__s{j}"))

    entries = []
    for i, (a, b) in enumerate(pairs):
        ax, as_ = side(a)
        bx, bs = side(b)
        entries.append(F.struct(F.lit(i).alias("pair"), ax.alias("ax"), as_.alias("as"),
                                bx.alias("bx"), bs.alias("bs")))
    names = F.create_map(*[x for i, (a, b) in enumerate(pairs) for x in (F.lit(i), F.struct(
        F.lit(a).alias("col_a"), F.lit(b).alias("col_b")))])
    long = (df.select(*pre).select(F.inline(F.array(*entries)))
            .filter((F.col("ax").isNotNull() | F.col("as").isNotNull())
                    & (F.col("bx").isNotNull() | F.col("bs").isNotNull()))
            .select("pair", F.struct(F.col("ax").alias("x"), F.col("as").alias("s")).alias("a"),
                    F.struct(F.col("bx").alias("x"), F.col("bs").alias("s")).alias("b")))
    ranges = long.groupBy("pair").agg(F.min("a.x").alias("alo"), F.max("a.x").alias("ahi"),
                                      F.min("b.x").alias("blo"), F.max("b.x").alias("bhi"))

    def level(side, lo, hi):
        x = F.col(f"{side}.x")
        width = (F.col(hi) - F.col(lo)) / bins
        b = F.when(width > 0, F.least(F.floor((x - F.col(lo)) / width).cast("int") + 1, F.lit(bins))).otherwise(1)
        return F.when(x.isNotNull(), b.cast("string")).otherwise(F.col(f"{side}.s"))

    # One row per pair: a broadcast bounded by the number of pairs.
    binned = long.join(F.broadcast(ranges), "pair").select(
        "pair", level("a", "alo", "ahi").alias("level_a"), level("b", "blo", "bhi").alias("level_b"))
    cells = binned.groupBy("pair", "level_a", "level_b").agg(F.count(F.lit(1)).alias("n"))
    return cells.select("pair", names[F.col("pair")]["col_a"].alias("col_a"),
                        names[F.col("pair")]["col_b"].alias("col_b"), "level_a", "level_b", "n")


def _with_margins(cells: DataFrame) -> DataFrame:
    p = Window.partitionBy("pair")
    return cells.withColumns({
        "__total": F.sum("n").over(p),
        "__row_total": F.sum("n").over(Window.partitionBy("pair", "level_a")),
        "__col_total": F.sum("n").over(Window.partitionBy("pair", "level_b")),
    })


def g_test_z(cells: DataFrame, digits: int = 1) -> DataFrame:
    """Per pair: G, degrees of freedom k = (rows - 1)(cols - 1) and the Wilson-Hilferty Z (0 when k = 0)."""
    m = _with_margins(cells)
    e = F.col("__row_total") * F.col("__col_total") / F.col("__total")
    g = m.groupBy("pair", "col_a", "col_b").agg(
        (F.lit(2.0) * F.sum(F.col("n") * F.log(F.col("n") / e))).alias("G"),
        F.count_distinct("level_a").alias("r"), F.count_distinct("level_b").alias("c"))
    k = (F.col("r") - 1) * (F.col("c") - 1)
    kk = k.cast("double")
    z = (F.pow(F.greatest(F.col("G"), F.lit(0.0)) / kk, 1.0 / 3) - (F.lit(1.0) - F.lit(2.0) / (9 * kk))) \
        / F.sqrt(F.lit(2.0) / (9 * kk))
    return g.select("pair", "col_a", "col_b", "G", k.alias("dof"),
                    F.when(k > 0, F.round(z, digits)).otherwise(F.lit(0.0)).alias("z"))


# -- Phi-K -----------------------------------------------------------------------

_STD = NormalDist()
_GL_X, _GL_W = np.polynomial.legendre.leggauss(64)


def _bvn_cdf(a: np.ndarray, b: np.ndarray, rho: float) -> np.ndarray:
    """P(X <= a, Y <= b) for a standard bivariate normal with correlation ``rho``.

    Integrates ``phi(x) * Phi((b - rho x) / sqrt(1 - rho^2))`` over x in (-8, a]
    with 64-point Gauss-Legendre quadrature, vectorised over the grid.
    """
    a = np.clip(a, -8.0, 8.0)
    b = np.clip(b, -8.0, 8.0)
    lo = -8.0
    half = (a - lo) / 2.0
    x = lo + half[..., None] * (_GL_X + 1.0)
    s = math.sqrt(max(1.0 - rho * rho, 1e-12))
    phi_x = np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    inner = 0.5 * (1.0 + _erf((b[..., None] - rho * x) / (s * math.sqrt(2.0))))
    return (half[..., None] * _GL_W * phi_x * inner).sum(axis=-1)


def _erf(x: np.ndarray) -> np.ndarray:
    """Vectorised error function (Abramowitz and Stegun 7.1.26, absolute error below 1.5e-7)."""
    sign = np.sign(x)
    x = np.abs(x)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return sign * (1.0 - poly * np.exp(-x * x))


def _edges(p: np.ndarray) -> np.ndarray:
    cum = np.concatenate([[0.0], np.cumsum(p)])
    cum = np.clip(cum, 1e-12, 1 - 1e-12)
    z = np.array([_STD.inv_cdf(float(c)) for c in cum])
    z[0], z[-1] = -8.0, 8.0
    return z


def _bvn_chi2(pa: np.ndarray, pb: np.ndarray, n: float, rho: float) -> float:
    ea, eb = _edges(pa), _edges(pb)
    A, B = np.meshgrid(ea, eb, indexing="ij")
    cdf = _bvn_cdf(A, B, rho)
    cell = cdf[1:, 1:] - cdf[:-1, 1:] - cdf[1:, :-1] + cdf[:-1, :-1]
    cell = np.clip(cell, 0.0, None)
    exp = np.outer(pa, pb)
    return float(n * ((cell - exp) ** 2 / exp).sum())


def phik_from_cells(pdf: pd.DataFrame) -> pd.DataFrame:
    """Phi-K of one pair from its contingency cells (one pandas frame per pair)."""
    tab = pdf.pivot_table(index="level_a", columns="level_b", values="n", aggfunc="sum", fill_value=0)
    o = tab.to_numpy(dtype=float)
    n = o.sum()
    r, c = o.shape
    out = {"pair": int(pdf["pair"].iloc[0]), "col_a": pdf["col_a"].iloc[0], "col_b": pdf["col_b"].iloc[0]}
    if r < 2 or c < 2 or n == 0:
        return pd.DataFrame([{**out, "chi2": 0.0, "phik": 0.0}])
    pa, pb = o.sum(axis=1) / n, o.sum(axis=0) / n
    chi2 = float(n * ((o / n - np.outer(pa, pb)) ** 2 / np.outer(pa, pb)).sum())
    floor, top = float((r - 1) * (c - 1)), float(n * (min(r, c) - 1))
    if chi2 <= floor:
        phik = 0.0
    elif chi2 >= top:
        phik = 1.0
    else:
        target = (chi2 - floor) / (top - floor) * _bvn_chi2(pa, pb, n, 0.999)
        lo, hi = 0.0, 0.999
        for _ in range(40):
            mid = (lo + hi) / 2
            if _bvn_chi2(pa, pb, n, mid) < target:
                lo = mid
            else:
                hi = mid
        phik = (lo + hi) / 2
    return pd.DataFrame([{**out, "chi2": chi2, "phik": phik}])


def phik_matrix(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Phi-K for every unordered pair of ``cols`` (both orders returned, diagonal 1)."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = pair_cells(df, pairs, bins)
    res = cells.groupBy("pair").applyInPandas(
        phik_from_cells, "pair long, col_a string, col_b string, chi2 double, phik double")
    both = res.select("col_a", "col_b", "phik").unionByName(
        res.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "phik"))
    diag = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols], "col_a string, col_b string, phik double")
    return both.unionByName(diag)
