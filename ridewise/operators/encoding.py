"""Category encoding, column screening and random splits.

Vocabularies, modes and imputation values are learned from the training table
only and applied to both tables through joins with small per-column tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.random import hash_uniform


def category_vocabulary(train: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, count, code)``: distinct non-null training values per column,
    coded 0..k-1 in ascending code-point order."""
    long = (train.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def category_modes(vocab: DataFrame) -> DataFrame:
    """Most frequent training value per column, the smallest on ties."""
    return vocab.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))).alias("mode"))


def replace_unseen_frames(train: DataFrame, test: DataFrame, cols: list[str]) -> DataFrame:
    """Test values outside the training vocabulary (nulls included) become the training mode."""
    vocab = category_vocabulary(train, cols)
    modes = category_modes(vocab)
    out = test
    for c in cols:
        seen = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(f"__seen_{c}"))
        mode = modes.filter(F.col("column_name") == c).select(F.col("mode").alias(f"__mode_{c}"))
        out = (out.join(seen, out[c] == seen[f"__seen_{c}"], "left")
               .join(F.broadcast(mode), how="left")
               .withColumn(c, F.when(F.col(f"__seen_{c}").isNotNull(), F.col(c)).otherwise(F.col(f"__mode_{c}")))
               .drop(f"__seen_{c}", f"__mode_{c}"))
    return out


def label_encode_frames(train: DataFrame, test: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Replace each category by its training code (null stays null, unseen test values become null)."""
    vocab = category_vocabulary(train, cols)

    def apply(df: DataFrame) -> DataFrame:
        for c in cols:
            codes = vocab.filter(F.col("column_name") == c).select(
                F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}"))
            df = (df.join(codes, df[c].cast("string") == codes[f"__v_{c}"], "left")
                  .withColumn(c, F.col(f"__code_{c}")).drop(f"__v_{c}", f"__code_{c}"))
        return df

    return apply(train), apply(test)


def constant_columns(df: DataFrame) -> list[str]:
    """Columns whose non-null values are all equal (with at least one value)."""
    from ridewise.operators.profile import long_values

    long = long_values(df, df.columns, cast="string").filter(F.col("value").isNotNull())
    rows = long.groupBy("column_name").agg(F.count_distinct("value").alias("d")).filter("d = 1").collect()
    return sorted(r["column_name"] for r in rows)


def drop_constant_columns(df: DataFrame) -> DataFrame:
    return df.drop(*constant_columns(df))


def standard_noise_columns(df: DataFrame, cols: list[str], mean_cut: float = 0.09, std_cut: float = 1.09) -> list[str]:
    """Numeric columns with ``|mean| < mean_cut`` and ``std < std_cut`` (look like standard noise)."""
    from ridewise.operators.profile import long_values

    stats = long_values(df, cols).groupBy("column_name").agg(
        F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    rows = stats.filter((F.abs("m") < mean_cut) & (F.col("s") < std_cut)).select("column_name").collect()
    return sorted(r[0] for r in rows)


def drop_standard_noise(df: DataFrame, cols: list[str], mean_cut: float = 0.09, std_cut: float = 1.09) -> DataFrame:
    return df.drop(*standard_noise_columns(df, cols, mean_cut, std_cut))


def holdout_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                  out: str = "split") -> DataFrame:
    """Unstratified random split: 'valid' with probability ``test_size`` by seeded hash of the key."""
    return df.withColumn(out, F.when(hash_uniform(key, seed, "holdout") < test_size, F.lit("valid"))
                         .otherwise(F.lit("train")))


def assign_folds(df: DataFrame, key: str, k: int = 3, seed: int = 42, out: str = "fold") -> DataFrame:
    """Shuffled k-fold assignment by seeded hash of the key; usable as ``CrossValidator(foldCol=...)``."""
    return df.withColumn(out, F.floor(hash_uniform(key, seed, "folds") * k).cast("int"))
