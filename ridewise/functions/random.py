"""Seeded randomness that depends only on a seed and a row key.

A value drawn here never depends on row order, partitioning or retries, so a
split, a sample or a probe column is the same on every run and on every
cluster size.  Uniforms come from the 64-bit xxHash of ``(seed, stream, key)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def hash_uniform(keys: list[Column | str] | Column | str, seed: int | str, stream: str = "") -> Column:
    """A uniform double in [0, 1) determined by ``seed``, ``stream`` and the key columns."""
    if not isinstance(keys, (list, tuple)):
        keys = [keys]
    h = F.xxhash64(F.lit(f"{seed}:{stream}"), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / float(_MANTISSA)


def hash_normal(keys, seed, stream: str = "normal", mean: float = 0.0, std: float = 1.0) -> Column:
    """A normal draw by the Box-Muller transform of two independent hash uniforms."""
    u1 = F.lit(1.0) - hash_uniform(keys, seed, stream + ":u1")  # in (0, 1]
    u2 = hash_uniform(keys, seed, stream + ":u2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(std) * z


def hash_choice(keys, seed, levels: list, weights: list[float], stream: str = "choice") -> Column:
    """One of ``levels`` drawn with the given probabilities (normalised to sum to 1)."""
    total = float(sum(weights))
    u = hash_uniform(keys, seed, stream)
    expr = None
    acc = 0.0
    for level, w in zip(levels[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(level)) if expr is None else expr.when(u < acc, F.lit(level)))
    last = F.lit(levels[-1])
    return last if expr is None else expr.otherwise(last)


def hash_integer(keys, seed, low: int, high: int, stream: str = "int") -> Column:
    """An integer uniform in [low, high)."""
    return (F.floor(hash_uniform(keys, seed, stream) * (high - low)) + low).cast("long")


def hash_order(keys, seed, stream: str = "order") -> Column:
    """A random sort key; ordering rows by it gives a uniformly random permutation."""
    if not isinstance(keys, (list, tuple)):
        keys = [keys]
    return F.xxhash64(F.lit(f"{seed}:{stream}"), *[F.col(k) if isinstance(k, str) else k for k in keys])


def probe_columns(keys, seed, kinds: tuple[str, ...] = ("normal", "category")) -> dict[str, Column]:
    """Random probe columns for benchmarking feature importance, by kind.

    ``normal``: Normal(4, 1.5); ``category``: A/B/C/D with weights .20/.30/.45/.05;
    ``integer``: uniform integer in [-20, 200); ``uniform``: uniform in [0, 1);
    ``magnitude``: 1/10/100/1000 with weights .4/.3/.2/.1.
    """
    makers = {
        "normal": lambda: hash_normal(keys, seed, "probe_normal", 4.0, 1.5),
        "category": lambda: hash_choice(keys, seed, ["A", "B", "C", "D"], [0.20, 0.30, 0.45, 0.05], "probe_cat"),
        "integer": lambda: hash_integer(keys, seed, -20, 200, "probe_int"),
        "uniform": lambda: hash_uniform(keys, seed, "probe_uniform"),
        "magnitude": lambda: hash_choice(keys, seed, [1, 10, 100, 1000], [0.4, 0.3, 0.2, 0.1], "probe_magnitude"),
    }
    names = {"normal": "probe_normal", "category": "probe_cat", "integer": "probe_int",
             "uniform": "probe_uniform", "magnitude": "probe_magnitude"}
    return {names[k]: makers[k]() for k in kinds}
