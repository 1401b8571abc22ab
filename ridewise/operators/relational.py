"""Projections, filters, joins, sorts and row selection.

Joins are plain equi-joins; adaptive execution picks broadcast or sort-merge from
runtime sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.random import hash_order
from ridewise.functions.scalar import is_true


# -- projection ---------------------------------------------------------------

def columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    """Split columns into text (categorical) and numeric, in table order."""
    text, numeric = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            text.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
    return {"categorical": text, "numeric": numeric}


def select_features(df: DataFrame, targets: list[str], drop: list[str] = (),
                    categorical: list[str] | None = None) -> dict[str, list[str]]:
    """Feature roles: every column except targets and dropped ones, in table order.

    ``categorical`` defaults to the text columns; numeric features are the rest.
    The same lists apply unchanged to a test table.
    """
    excluded = set(targets) | set(drop)
    features = [c for c in df.columns if c not in excluded]
    if categorical is None:
        categorical = [c for c in columns_by_type(df)["categorical"] if c in features]
    cat = [c for c in features if c in set(categorical)]
    num = [c for c in features if c not in set(categorical)]
    return {"features": features, "categorical": cat, "numeric": num, "targets": list(targets)}


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop (absent columns are ignored) and rename columns."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*[c for c in drop if c in df.columns])
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns; casting a double to an integer truncates toward zero."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


# -- filters ------------------------------------------------------------------

def filter_rows(df: DataFrame, condition: Column, negate: bool = False) -> DataFrame:
    """Keep rows where the condition holds; a missing result counts as false, also when negated."""
    cond = is_true(condition)
    return df.filter(~cond if negate else cond)


def filter_in(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any (or any listed) column; NaN counts as missing."""
    cols = cols or df.columns
    cond = F.lit(True)
    for f in df.select(*cols).schema.fields:
        c = F.col(f.name).isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c & ~F.isnan(F.col(f.name))
        cond = cond & c
    return df.filter(cond)


def sample_rows(df: DataFrame, n: int, key: str | list[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by seed and key only.

    Rows are ranked by a seeded hash of the key, so every subset of size n is
    (up to hash collisions) equally likely and the pick never depends on order or
    partitioning.  ``orderBy().limit()`` keeps only n rows per partition before
    the final merge.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = hash_order(keys, seed, "sample")
    return df.withColumn("__order", order).orderBy("__order", *keys).limit(n).drop("__order")


# -- de-duplication -----------------------------------------------------------

def latest_per_key(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``version_col``.

    Written as ``row_number() = 1``, which Spark turns into a partial per-key
    limit before the shuffle, so repeats and superseded versions are dropped
    map-side.  Rows sharing a key and a version are exact copies, so any of
    them is the answer; ordering by the version alone keeps column pruning
    intact (only the columns a job uses are read and shuffled).
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


# -- joins ----------------------------------------------------------------------

def enrich_left(fact: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Add dimension columns to every fact row, keeping unmatched rows (null columns)."""
    return fact.join(dim, on, "left")


def attach_features(df: DataFrame, features: DataFrame, on: str = "car_id",
                    marker: str | None = None) -> DataFrame:
    """Left-join per-entity features; a no-op if ``marker`` (a feature column) is already present."""
    marker = marker or next(c for c in features.columns if c != on)
    if marker in df.columns:
        return df
    return df.join(features, on, "left")


def lookup_inner(fact: DataFrame, dim: DataFrame, on: str, cols: list[str]) -> DataFrame:
    """Add only ``cols`` of the dimension, dropping fact rows without a match."""
    return fact.join(dim.select(on, *cols), on, "inner")


def merge_feature_tables(tables: list[DataFrame], on: str | list[str]) -> DataFrame:
    """Inner join of several per-key tables."""
    return reduce(lambda a, b: a.join(b, on, "inner"), tables)


def rows_of_sampled_entities(long: DataFrame, entities: DataFrame, key: str, label: str,
                             n: int = 1, seed: int = 42) -> DataFrame:
    """Pick ``n`` random ids per label and return all their rows from ``long``.

    The pick ranks ids by a seeded hash inside each label (a per-label limit
    Spark applies before the shuffle); the picked ids are a bounded set
    (n per label) joined back as a semi-join.
    """
    w = Window.partitionBy(label).orderBy(hash_order([key], seed, "entity"), key)
    picked = (entities.select(key, label).dropDuplicates([key])
              .withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
              .select(key))
    return long.join(picked, key, "left_semi")


# -- order and sets -----------------------------------------------------------

def sort_rows(df: DataFrame, by: list[str] | str, ascending: bool | list[bool] = True) -> DataFrame:
    """Sort on one or more keys; missing values go last in both directions."""
    by = [by] if isinstance(by, str) else list(by)
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
                        for c, a in zip(by, asc)])


def head_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, score: str, name: str, k: int = 5, ascending: bool = True,
          rank_col: str = "rank") -> DataFrame:
    """The k lowest (or highest) scores, ties broken by name, with a 1-based rank.

    ``orderBy().limit(k)`` keeps k rows per partition before one small merge; the
    rank is then numbered over those k rows only.
    """
    order = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    top = df.orderBy(order, F.col(name)).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(order, F.col(name))))


def concat_rows(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
