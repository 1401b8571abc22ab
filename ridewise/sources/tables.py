"""Declared schemas for the car-sharing tables and a reader that enforces them.

Jobs never infer types: each table is read with the schema below, so a file
whose columns drift fails at read time instead of producing silently different
features.  Wide tables (signals, feature-selection tasks) are declared by rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIPS = _struct(
    ("ride_id", S), ("car_id", S), ("user_id", S), ("ride_date", S), ("rating", D),
    ("ride_duration", L), ("ride_cost", L), ("speed_avg", D), ("speed_max", D),
    ("stop_times", L), ("distance", D), ("refueling", L), ("user_ride_quality", D),
    ("deviation_normal", D), ("loaded_at", T.TimestampNTZType()),
)

CAR_TEST = _struct(
    ("car_id", S), ("model", S), ("car_type", S), ("fuel_type", S), ("car_rating", D),
    ("year_to_start", L), ("riders", L), ("year_to_work", L),
)

CAR_TRAIN = T.StructType(CAR_TEST.fields + _struct(("target_reg", D), ("target_class", S)).fields)

DRIVER_INFO = _struct(
    ("user_id", S), ("age", L), ("user_rating", D), ("user_rides", L),
    ("user_time_accident", D), ("sex", S), ("first_ride_date", T.DateType()),
)

FIX_INFO = _struct(
    ("car_id", S), ("worker_id", S), ("fix_date", S), ("work_type", S),
    ("destroy_degree", D), ("work_duration", L),
)

SIGNAL_POINTS = 128
SIGNAL_TEST = _struct(("signal_id", L), *[(f"p{j}", D) for j in range(1, SIGNAL_POINTS + 1)])
SIGNAL_TRAIN = T.StructType(SIGNAL_TEST.fields + _struct(("label", L)).fields)

# Features of the noise task that hold text categories; the rest are doubles.
NOISE_CATEGORICAL = (0, 2, 3, 8, 9, 10, 12, 14, 16, 17, 18)
NOISE_TASK = _struct(
    ("row_id", L),
    *[(f"feature_{i}", S if i in NOISE_CATEGORICAL else D) for i in range(20)],
    ("target_reg", D), ("target_class", S),
)

WIDE_FEATURES = 310
WIDE_TASK = _struct(("row_id", L), *[(f"feature_{i}", D) for i in range(WIDE_FEATURES)], ("target", L))

BIN_CARS = _struct(
    ("car_id", S), ("model", S), ("car_type", S), ("fuel_type", S), ("car_rating", D),
    ("year_to_start", L), ("riders", L), ("mean_rating", D), ("distance_sum", D),
    ("speed_max", D), ("deviation_normal_max", D), ("deviation_normal_count", L),
    ("target_bin", L),
)

RING_POINTS = _struct(("point_id", L), ("feature_1", D), ("feature_2", D), ("label", L))

SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIPS,
    "car_train": CAR_TRAIN,
    "car_test": CAR_TEST,
    "driver_info": DRIVER_INFO,
    "fix_info": FIX_INFO,
    "signal_train": SIGNAL_TRAIN,
    "signal_test": SIGNAL_TEST,
    "noise_task": NOISE_TASK,
    "wide_task": WIDE_TASK,
    "bin_cars": BIN_CARS,
    "ring_points": RING_POINTS,
}

# The tables a data-quality or overview report walks, in report order.
PROJECT_TABLES = (
    "car_train", "car_test", "driver_info", "trips", "fix_info", "signal_train",
    "signal_test", "noise_task", "wide_task", "bin_cars", "ring_points",
)

TRIP_NUMERIC = (
    "rating", "ride_duration", "ride_cost", "speed_avg", "speed_max", "stop_times",
    "distance", "refueling", "user_ride_quality", "deviation_normal",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (or ``schema`` when given).

    Raises ``ValueError`` when the files lack a declared column; Spark alone would fill it with nulls.
    """
    schema = schema or SCHEMAS.get(name)
    found = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return found
    missing = [c for c in schema.fieldNames() if c not in found.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
