"""Whitening of embeddings through the singular values of a bidiagonal matrix.

Whitened vectors have independent components of variance 1, strongest direction first.

1. Entries become whole numbers, so that counts and sums are exact on any number of tasks.
   Every distinct vector takes part in the fit once.
2. Every task reduces its centred rows to one small triangle, block by block (QR); triangles
   are then stacked and reduced in groups until one is left.  Covariances are never formed,
   so small variances keep their digits.
3. On the driver, where only that triangle arrives, reflections turn it into a bidiagonal matrix.
   The differential quotient-difference algorithm with shifts (dqds) finds its singular values, and
   twisted factorisations of the shifted matrix give the directions.
4. One more pass measures how far the whitened covariance is from the identity.

Results: vectors that are missing, or hold a missing or non-finite entry, take no part.  Vectors
should share one length; if they don't, those of the most frequent length among the distinct
ones (the longer of equals) are used.  Entries beyond ``2**34`` count as that bound.  Directions without
variance are left out, so equal vectors alone, or an empty table, give an empty result.  Repeated
ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.session import run_dir

SCALE = 64
SHIFT = 1_000_000
BOUND = 2.0**40
COMPONENTS = 16
#: Triangles that one task stacks.
FAN_IN = 16
#: Values closer than this share get directions that are made orthogonal to each other.
CLOSE = 1e-3
EPS = np.finfo(float).eps

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


# -- singular values and directions of a small triangle ------------------------------

def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection maps ``x`` to a multiple of the first axis (zero if ``x`` is zero)."""
    v = x.copy()
    norm = np.linalg.norm(x)
    v[0] += norm if x[0] >= 0 else -norm
    size = np.linalg.norm(v)
    return v / size if size > 0 else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal (both not negative) and right factor of ``r = U B right.T``."""
    a, d = r.copy(), len(r)
    right = np.eye(d)
    for k in range(d):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    main, upper = np.diag(a).copy(), np.diag(a, 1).copy()
    sign = 1.0
    for k in range(d - 1):
        row = sign * (1.0 if main[k] >= 0 else -1.0)
        sign = row * (1.0 if upper[k] >= 0 else -1.0)
        right[:, k + 1] *= sign
    return np.abs(main), np.abs(upper), right


def dqds(main: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first.

    A pass without shift gives the diagonal of the inverse, whose sum bounds the smallest value from
    below.  Shifting by that bound therefore keeps all numbers positive while the last
    off-diagonal entry vanishes.
    """
    floor = (EPS * max(main.max(initial=0), upper.max(initial=0))) ** 2 + np.finfo(float).tiny
    q, e = np.maximum(main**2, floor).tolist(), (upper**2).tolist()
    shift, found = 0.0, []

    def step(s: float) -> tuple[list, list, list]:
        d, ds, qs, es = q[0] - s, [], [], []
        for k in range(len(q) - 1):
            ds.append(d)
            qs.append(d + e[k])
            ratio = q[k + 1] / qs[-1]
            es.append(e[k] * ratio)
            d = d * ratio - s
        return qs + [d], es, ds + [d]

    while q:
        if len(q) == 1 or e[-1] <= (EPS * EPS) * (shift + q[-1]):
            found.append(shift + q.pop())
            del e[len(q) - 1:]
            continue
        plain_q, plain_e, ds = step(0.0)
        s = (1 - 1e-12) / sum(1 / max(d, floor * EPS) for d in ds)
        if shift + s > shift:
            shifted_q, shifted_e, ds = step(s)
            if min(ds) > 0:
                q, e, shift = shifted_q, shifted_e, shift + s
                continue
        q, e = plain_q, plain_e
    return np.sort(found)[::-1]


def _twisted(main: np.ndarray, upper: np.ndarray, value: float) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Factor ``B.T B - value`` from both ends to the row where they meet best, and solve with it."""
    n, tiny = len(main), EPS * EPS * max(value, np.finfo(float).tiny)
    diag = np.maximum(main**2, tiny)
    low = upper / np.sqrt(diag[:-1])
    down, below = np.empty(n), np.empty(n - 1)
    up, above = np.empty(n), np.empty(n - 1)
    s = np.empty(n)
    s[0] = -value
    for i in range(n):
        down[i] = (s[i] + diag[i]) or tiny
        if i < n - 1:
            below[i] = diag[i] * low[i] / down[i]
            s[i + 1] = below[i] * low[i] * s[i] - value
    p = diag[-1] - value
    meet = np.empty(n)
    meet[-1] = s[-1] + diag[-1]
    for i in range(n - 2, -1, -1):
        up[i + 1] = (diag[i] * low[i] ** 2 + p) or tiny
        ratio = diag[i] / up[i + 1]
        above[i] = low[i] * ratio
        meet[i] = s[i] + ratio * p
        p = p * ratio - value
    k = int(np.argmin(np.abs(meet)))
    centre = meet[k] or tiny

    def solve(rhs: np.ndarray) -> np.ndarray:
        y = rhs.copy()
        for i in range(k):
            y[i + 1] -= below[i] * y[i]
        for i in range(n - 1, k, -1):
            y[i - 1] -= above[i - 1] * y[i]
        y[:k] /= down[:k]
        y[k + 1:] /= up[k + 1:]
        y[k] /= centre
        for i in range(k - 1, -1, -1):
            y[i] -= below[i] * y[i + 1]
        for i in range(k, n - 1):
            y[i + 1] -= above[i] * y[i]
        return y

    return k, solve


def principal_directions(r: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of ``r.T r``, without those that are only rounding, and unit eigenvectors as columns."""
    if not r.any():
        return np.zeros(0), np.zeros((len(r), 0))
    main, upper, right = bidiagonalise(r)
    values = dqds(main, upper)
    values = values[values > values[0] * (len(r) * EPS) ** 2][:most]
    rng = np.random.default_rng(13)
    found: list[np.ndarray] = []
    for j, value in enumerate(values):
        near = [v for v, other in zip(found, values) if other - value <= CLOSE * other]
        k, solve = _twisted(main, upper, float(value))
        z = np.zeros(len(r))
        z[k] = 1.0
        for _ in range(4):
            with np.errstate(over="ignore", invalid="ignore"):
                y = solve(z)
                y = y / np.abs(y).max()
            y = y / np.linalg.norm(y) if np.isfinite(y).all() else rng.normal(size=len(r))
            for _ in range(2):
                for v in near:
                    y -= (v @ y) * v
            size = np.linalg.norm(y)
            z = y / size if size > 1e-6 else rng.normal(size=len(r))
        found.append(z)
    return values, right @ np.array(found).T if found else np.zeros((len(r), 0))


# -- passes over the rows ------------------------------------------------------------

class Centre(NamedTuple):
    """Exact mean of ``count`` vectors: whole parts, and what is left of the sums."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(count * x - sum) ** 2`` for each row; missing where a long can't hold it."""
        steps = x - self.whole
        far = (np.abs(steps).max(initial=0) + 1.0) * self.count
        if far**2 * x.shape[1] < 2.0**62:
            return ((self.count * steps - self.rest) ** 2).sum(axis=1).tolist()
        sums = ((self.count * steps.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in sums]


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        ids, found = [], []
        for i, v in zip(batch.column("vec_id").to_pylist(), vectors):
            entries = v.values
            if entries is None or entries.null_count or not len(entries):
                continue
            entries = entries.to_numpy(zero_copy_only=False).astype(float)
            if np.isfinite(entries).all():
                ids.append(i)
                found.append((np.floor(np.clip(entries * SCALE, -BOUND, BOUND)).astype("<i8") + SHIFT).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "x"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch.column("x").to_pylist()
    return np.frombuffer(b"".join(rows), "<i8").reshape(len(rows), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            own = _matrix(batch).sum(axis=0).astype(object)
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array([str(v) for v in total])], ["place", "total"])


def _triangles(centre: Centre):
    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(centre.whole)
        r = np.zeros((0, d))
        for batch in batches:
            if batch.num_rows:
                r = np.linalg.qr(np.vstack([r, centre.centred(_matrix(batch))]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          pa.array([r.tobytes()], pa.binary())], ["part", "r"])
    return triangles


def _stacked(d: int):
    def stacked(table: pa.Table) -> pa.Table:
        rows = np.vstack([np.frombuffer(r).reshape(-1, d) for r in table.column("r").to_pylist()])
        return pa.table({"part": pa.array([table.column("part")[0].as_py() // FAN_IN], pa.int64()),
                         "r": pa.array([np.linalg.qr(rows, mode="r").tobytes()], pa.binary())})
    return stacked


def _products(centre: Centre, axes: np.ndarray):
    """Sums of the whitened rows and of their products, as ``(place, value)`` for each task."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = axes.shape[1]
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                w = centre.centred(_matrix(batch)) @ axes
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["place", "total"])
    return products


def _projected(centre: Centre, axes: np.ndarray, explained: np.ndarray, error: float):
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = axes.shape[1]
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(centre.whole)), np.int64)
            every = np.repeat(np.arange(len(x)), k)
            size = len(every)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(size, centre.count), pa.int64()),
                 pa.array(centre.deviation(x), pa.int64()).take(pa.array(every)),
                 pa.array((centre.centred(x) @ axes).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return projected


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: see ``SCHEMA``.

    ``n`` counts the distinct vectors of the fit, ``deviation`` is the squared distance from their mean in
    units of ``1 / n``, ``explained`` the component's share of the total variance, and
    ``identity_error`` the largest entry by which the whitened covariance misses the identity.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                                 F.col(column).cast("array<double>").alias("vector"))
                  .mapInArrow(_whole_numbers, "vec_id long, x binary"), "rows")
    fit = stored(rows.select("x").distinct(), "fit")
    lengths = fit.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    d, n = lengths["bytes"] // 8, lengths["count"]
    same = F.octet_length("x") == lengths["bytes"]
    rows, fit = rows.filter(same), fit.filter(same)

    sums = fit.mapInArrow(_sums, "place int, total string").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = [int(r["total"]) for r in sums.orderBy("place").collect()]
    centre = Centre(n, np.array([t // n for t in total], np.int64), np.array([t % n for t in total], np.int64))

    triangles = stored(fit.mapInArrow(_triangles(centre), "part long, r binary"), "triangles-0")
    level = 0
    while triangles.count() > 1:
        level += 1
        triangles = stored(triangles.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(
            _stacked(d), "part long, r binary"), f"triangles-{level}")
    r = np.frombuffer(triangles.first()["r"]).reshape(-1, d)
    r = np.vstack([r, np.zeros((d - len(r), d))])
    values, directions = principal_directions(r, components)
    if not len(values):
        return spark.createDataFrame([], SCHEMA)
    axes = directions / np.sqrt(values / n)

    places = fit.mapInArrow(_products(centre, axes), "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([p["total"] for p in places.orderBy("place").collect()]).reshape(-1, len(values)) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())
    return rows.mapInArrow(_projected(centre, axes, values / (r**2).sum(), error), SCHEMA)
