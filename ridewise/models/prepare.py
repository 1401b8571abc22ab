"""Model input: car tables joined to the car features, and the learner's feature vector.

The feature vector is built by a Spark ML pipeline fitted on training rows only:
categories are indexed in ascending code-point order (the index carries nominal
metadata, so the trees split on them as categories; unseen or missing values
get the extra index), numeric gaps are imputed with the training median, and a
0/1 flag marks each numeric column that has gaps in training.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.operators.encoding import replace_unseen_frames
from ridewise.session import work_dir
from ridewise.sources.tables import read_table

CAR_CATEGORIES = ["model", "car_type", "fuel_type"]
CAR_TARGETS = ["target_reg", "target_class"]

#: Rows that one task trains on, and rows that one task scores and explains, which costs far more for each row.
TRAIN_ROWS = 15_000
SCORE_ROWS = 3_000


@dataclass(frozen=True)
class Roles:
    """Column roles of a modelling table; immutable, so runs never share a changed list."""

    key: str
    target: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    other_targets: tuple[str, ...] = field(default=())

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def without(self, drop) -> "Roles":
        drop = set(drop)
        return Roles(self.key, self.target, tuple(c for c in self.categorical if c not in drop),
                     tuple(c for c in self.numeric if c not in drop), self.other_targets)

    def only(self, keep) -> "Roles":
        keep = set(keep)
        return Roles(self.key, self.target, tuple(c for c in self.categorical if c in keep),
                     tuple(c for c in self.numeric if c in keep), self.other_targets)


def roles_of(df: DataFrame, key: str, target: str, categorical: list[str],
             exclude: list[str] = ()) -> Roles:
    """Features: ``categorical`` plus every other numeric column except key, targets and ``exclude``."""
    skip = {key, target, *exclude, *categorical}
    numeric = [f.name for f in df.schema.fields
               if f.name not in skip and isinstance(f.dataType, T.NumericType)]
    return Roles(key, target, tuple(c for c in df.columns if c in categorical), tuple(numeric),
                 tuple(e for e in exclude if e != target))


def stable(df: DataFrame) -> DataFrame:
    """Materialise a table in the shared checkpoint folder (reliable across executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str, rows: int, rows_per_task: int = TRAIN_ROWS) -> DataFrame:
    """Deal a table of ``rows`` rows over tasks by their number.

    Modelling tables are small in bytes, so Spark would leave them in one or two partitions, while each row
    costs hundreds of rounds of work.
    """
    tasks = -(-rows // rows_per_task)
    return df.repartition(tasks, key) if tasks > 1 else df


def side_by_side(df: DataFrame, runs: int) -> DataFrame:
    """A prepared table in fewer, larger tasks, for ``runs`` models trained on it at the same time.

    Every task of every round sends its counts for all features, so one model needs no more tasks than its
    share of the cores.
    """
    return df.coalesce(max(1, -(-df.rdd.getNumPartitions() // max(1, runs))))


def car_model_input(spark: SparkSession, data_dir: str, feature_set: str = "full") -> tuple[DataFrame, DataFrame, Roles]:
    """Training and test cars left-joined to per-car features, materialised once.

    ``feature_set``: 'cars' (car columns only), 'recent' (with the baseline ride
    statistics) or 'full' (with the 51-feature car table).
    """
    from ridewise.plans.car_features import car_features_frame, ride_summary_recent

    train = read_table(spark, data_dir, "car_train")
    test = read_table(spark, data_dir, "car_test")
    train_rows, test_rows = train.count(), test.count()
    if feature_set == "full":
        feats = car_features_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "driver_info"))
    elif feature_set == "recent":
        feats = ride_summary_recent(spark, data_dir)
    elif feature_set == "cars":
        feats = None
    else:
        raise ValueError(f"unknown feature set {feature_set!r}")
    if feats is not None:
        feats = stable(feats)
        train = train.join(feats, "car_id", "left")
        test = test.join(feats, "car_id", "left")
    # Test categories never seen in training become the training mode, so that the
    # alphabetical index the pipeline learns is the training label code for every test car.
    test = replace_unseen_frames(train, test, CAR_CATEGORIES)
    train = stable(spread(train, "car_id", train_rows))
    test = stable(spread(test, "car_id", test_rows, SCORE_ROWS))
    roles = roles_of(train, "car_id", "target_reg", CAR_CATEGORIES, exclude=CAR_TARGETS)
    return train, test, roles


def feature_stages(train: DataFrame, roles: Roles, features_col: str = "features") -> list:
    """Unfitted pipeline stages that build the feature vector (fit them on training rows)."""
    stages = []
    cat_idx = [f"{c}__idx" for c in roles.categorical]
    if roles.categorical:
        stages.append(StringIndexer(inputCols=list(roles.categorical), outputCols=cat_idx,
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
    num = list(roles.numeric)
    gaps: list[str] = []
    if num:
        row = train.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
                          for c in num], F.count(F.lit(1)).alias("__rows")).first()
        gaps = [c for c in num if row[c] > 0]
        # A column without any training value carries no information; it is filled with 0.
        empty = [c for c in num if row[c] == row["__rows"]]
        casts = ", ".join([f"CAST(`{c}` AS DOUBLE) AS `{c}__num`" for c in num if c not in empty]
                          + [f"CAST(0.0 AS DOUBLE) AS `{c}__imp`" for c in empty]
                          + [f"CAST(`{c}` IS NULL AS DOUBLE) AS `{c}__missing`" for c in gaps])
        stages.append(SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"))
        present = [c for c in num if c not in empty]
        if present:
            stages.append(Imputer(inputCols=[f"{c}__num" for c in present],
                                  outputCols=[f"{c}__imp" for c in present], strategy="median"))
    inputs = cat_idx + [f"{c}__imp" for c in num] + [f"{c}__missing" for c in gaps]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=features_col, handleInvalid="keep"))
    return stages


def vector_feature_names(roles: Roles, model: PipelineModel | None = None, train: DataFrame | None = None) -> list[str]:
    """Names of the vector slots, in order: categories, numeric columns, missing flags."""
    names = list(roles.categorical) + list(roles.numeric)
    if model is not None:
        for stage in model.stages:
            if isinstance(stage, VectorAssembler):
                names = [c.replace("__idx", "").replace("__imp", "").replace("__missing", "_missing")
                         for c in stage.getInputCols()]
    return names


def max_categories(train: DataFrame, roles: Roles) -> int:
    if not roles.categorical:
        return 2
    row = train.agg(*[F.count_distinct(c).alias(c) for c in roles.categorical]).first()
    return max(row[c] for c in roles.categorical) + 1


def fit_feature_pipeline(train: DataFrame, roles: Roles) -> PipelineModel:
    return Pipeline(stages=feature_stages(train, roles)).fit(train)
