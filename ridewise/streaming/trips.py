"""Trip-feed streaming: upserted latest trips, day statistics, jump alerts and
incrementally maintained car features.

All jobs share one storage layout and one merge.  The latest-trip store holds
each ride once, in its latest version, partitioned by a hash bucket of
``car_id``.  A micro-batch is merged by rewriting only the buckets it touches
(the buckets of its rows and of the versions they replace): the touched buckets
are read, unioned with the batch, reduced to the latest version per ride,
materialised with a reliable ``checkpoint()`` and written back with dynamic
partition overwrite.  The merge is idempotent and independent of arrival
order, so a batch replayed after a failure, or a restart from the stream's
checkpoint, leaves the same table.  Per-car outputs (day statistics, alerts,
features) live in the same buckets and are recomputed for touched cars only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.operators.relational import latest_per_key
from ridewise.plans.trips import TRIP_COLUMNS, typed_trips, with_distance_delta
from ridewise.session import run_dir, work_dir
from ridewise.sources.tables import TRIPS, read_table, table_path

DEFAULT_BUCKETS = 64
#: Parts of a ride bucket, each sorted by one task.
BUCKET_PARTS = 8
LATE_LIMIT_HOURS = 48


def car_bucket(buckets: int = DEFAULT_BUCKETS, col: str = "car_id") -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def cut_off(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that it no longer reads the table it will replace."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def overwrite_buckets(df: DataFrame, path: str, partition_col: str = "car_bucket") -> None:
    """Replace the partitions present in ``df`` and leave all others untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def overwrite_car_buckets(df: DataFrame, touched: list[int], path: str) -> None:
    """Replace the touched buckets of a table of cars.

    A bucket that lost its last row gets a row without a car, because only partitions that
    are written replace the old ones.  Readers skip such rows.
    """
    df = cut_off(df)
    empty = [(b,) for b in sorted(set(touched) - set(_distinct_ints(df, "car_bucket")))]
    if empty:
        df = df.unionByName(df.sparkSession.createDataFrame(empty, "car_bucket int"), allowMissingColumns=True)
    # Rebalancing by the folder column gives each folder few files, however large it is.
    overwrite_buckets(df.hint("rebalance", "car_bucket"), path)


def _distinct_ints(df: DataFrame, col: str) -> list[int]:
    # At most ``buckets`` values reach the driver.
    return sorted(r[0] for r in df.select(col).distinct().collect())


def latest_by_bucket(records: DataFrame) -> DataFrame:
    """Each ride in its latest version, dealt over tasks as its folder ``ride_bucket`` is written.

    The rows are shuffled once: a part of a bucket holds all versions of its rides and goes to few files.
    """
    part = ["ride_bucket", "ride_part"]
    records = records.withColumn("ride_part", F.pmod(F.xxhash64("ride_id", F.lit("part")), F.lit(BUCKET_PARTS)))
    return latest_per_key(records.repartition(*part), [*part, "ride_id"], "loaded_at").drop("ride_part")


def merge_latest(spark: SparkSession, records: DataFrame, target: str,
                 buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Upsert trip records into the latest-trip store at ``target``.

    Each ride keeps its version with the greatest ``loaded_at``; exact repeats
    and replays change nothing.  The store is bucketed by ride, so a correction meets
    the version it replaces even when it names another car.  Returns the buckets of all
    cars that gained, changed or lost a ride.  ``records`` are read several times, mostly a column or two.
    """
    recs = records.select(*TRIP_COLUMNS)
    if dict(recs.dtypes)["ride_date"] != "date":
        recs = typed_trips(recs)
    recs = recs.withColumns({"car_bucket": car_bucket(buckets), "ride_bucket": car_bucket(buckets, "ride_id")})
    if recs.isEmpty():
        return []
    current = read_if_exists(spark, target)
    if current is None:
        latest_by_bucket(recs).write.mode("overwrite").partitionBy("ride_bucket").parquet(target)
        return _distinct_ints(recs, "car_bucket")
    replaced = current.select("ride_id", "car_bucket").join(recs.select("ride_id").distinct(), "ride_id", "left_semi")
    touched = sorted(set(_distinct_ints(recs, "car_bucket")) | set(_distinct_ints(replaced, "car_bucket")))
    base = current.filter(F.col("ride_bucket").isin(_distinct_ints(recs, "ride_bucket")))
    overwrite_buckets(cut_off(latest_by_bucket(base.unionByName(recs))), target, "ride_bucket")
    return touched


def trip_stream(spark: SparkSession, data_dir: str, name: str = "trips",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the trip table's files with the declared schema, oldest files first."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        # A single-file table: stream its folder, restricted to that file.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _paths(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_dir(spark, job)


def _public(df: DataFrame) -> DataFrame:
    return df.drop("car_bucket", "ride_bucket")


# -- latest trips ------------------------------------------------------------------

def run_latest_trips(spark: SparkSession, stream: DataFrame, root: str,
                     buckets: int = DEFAULT_BUCKETS) -> str:
    """Consume ``stream`` into the latest-trip store below ``root``; restartable."""
    target = f"{root}/latest"
    _run(stream, lambda df, batch_id: merge_latest(spark, df, target, buckets), f"{root}/_checkpoint")
    return target


def stream_latest_trips(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read trips as a stream and keep an upserted table with one current row per ride."""
    root = _paths(spark, "stream_latest_trips", root)
    target = run_latest_trips(spark, trip_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), root)
    return _public(spark.read.parquet(target)).select(*TRIP_COLUMNS)


# -- day statistics with a lateness limit --------------------------------------------

def used_rows(hours: int = LATE_LIMIT_HOURS) -> Column:
    """A record counts when dated and loaded at most ``hours`` after the start of its day."""
    limit = F.col("ride_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.coalesce(F.col("ride_date").isNotNull() & (F.col("loaded_at") <= limit), F.lit(False))


def day_stats_frame(latest: DataFrame) -> DataFrame:
    """Statistics for each car and day of rides that are there once."""
    return (latest.groupBy("car_bucket", "car_id", "ride_date")
            .agg(F.count("ride_id").alias("rides"),
                 F.avg("deviation_normal").alias("deviation_normal_mean"),
                 F.avg("rating").alias("rating_mean"),
                 F.sum("distance").alias("distance_sum")))


def run_car_day_stats(spark: SparkSession, stream: DataFrame, root: str,
                      buckets: int = DEFAULT_BUCKETS, hours: int = LATE_LIMIT_HOURS) -> str:
    latest, stats, late = f"{root}/used_latest", f"{root}/day_stats", f"{root}/late_rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_trips(batch.select(*TRIP_COLUMNS)).withColumn("__used", used_rows(hours))
        (typed.filter(~F.col("__used")).agg(F.count(F.lit(1)).alias("late_rows"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(late))
        used = typed.filter(F.col("__used")).drop("__used")
        touched = merge_latest(spark, used, latest, buckets)
        if touched:
            rows = spark.read.parquet(latest).filter(F.col("car_bucket").isin(touched))
            overwrite_car_buckets(day_stats_frame(rows), touched, stats)

    _run(stream, handle, f"{root}/_checkpoint")
    return stats


def stream_car_day_stats(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-car daily ride statistics from the trip stream, ignoring records that arrive
    more than 48 hours after the start of their ride date (counted in ``late_rows``)."""
    root = _paths(spark, "stream_car_day_stats", root)
    stats = run_car_day_stats(spark, trip_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), root)
    out = read_if_exists(spark, stats)
    if out is None:
        return spark.createDataFrame([], "car_id string, ride_date date, rides bigint, deviation_normal_mean double, "
                                         "rating_mean double, distance_sum double")
    return out.filter(F.col("car_id").isNotNull()).select(
        "car_id", "ride_date", "rides", "deviation_normal_mean", "rating_mean", "distance_sum")


# -- jump alerts -------------------------------------------------------------------

def jump_alerts_frame(latest: DataFrame, cut: float = 5.0) -> DataFrame:
    """Car days whose mean deviation rises at least ``cut`` over the car's previous dated day."""
    days = (latest.filter(F.col("ride_date").isNotNull())
            .groupBy("car_bucket", "car_id", "ride_date").agg(F.avg("deviation_normal").alias("__mean")))
    w = Window.partitionBy("car_id").orderBy("ride_date")
    days = days.withColumns({"previous_date": F.lag("ride_date").over(w),
                             "rise": F.col("__mean") - F.lag("__mean").over(w)})
    return days.filter(F.col("rise") >= cut).select("car_bucket", "car_id", "ride_date", "previous_date", "rise")


def run_jump_alerts(spark: SparkSession, stream: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> str:
    latest, alerts = f"{root}/latest", f"{root}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_latest(spark, batch, latest, buckets)
        if touched:
            rows = spark.read.parquet(latest).filter(F.col("car_bucket").isin(touched))
            overwrite_car_buckets(jump_alerts_frame(rows), touched, alerts)

    _run(stream, handle, f"{root}/_checkpoint")
    return alerts


def stream_jump_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on each car day whose mean deviation rises at least 5 over the car's previous
    observed day; the alert table of touched cars is recomputed, so late data can add
    or withdraw alerts and the final table is the same for any arrival order."""
    root = _paths(spark, "stream_jump_alerts", root)
    alerts = run_jump_alerts(spark, trip_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), root)
    out = read_if_exists(spark, alerts)
    if out is None:
        return spark.createDataFrame([], "car_id string, ride_date date, previous_date date, rise double")
    return out.filter(F.col("car_id").isNotNull()).select("car_id", "ride_date", "previous_date", "rise")


# -- incremental car features --------------------------------------------------------

def run_incremental_features(spark: SparkSession, stream: DataFrame, drivers: DataFrame, root: str,
                             buckets: int = DEFAULT_BUCKETS) -> str:
    from ridewise.plans.car_features import features_of_rides

    latest, features = f"{root}/latest", f"{root}/features"

    def affected_cars(batch: DataFrame, batch_id: int) -> DataFrame:
        """Cars that the batch names, and those whose rides it takes over.

        The list is written before the merge, so a replay after a crash still has it.
        """
        path = f"{root}/affected/{batch_id}"
        if read_if_exists(spark, path) is None:
            cars, current = batch.select("car_id"), read_if_exists(spark, latest)
            if current is not None:
                cars = cars.union(current.join(batch.select("ride_id").distinct(), "ride_id", "left_semi").select("car_id"))
            cars.distinct().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cars = affected_cars(batch, batch_id)
        merge_latest(spark, batch, latest, buckets)
        touched = _distinct_ints(cars.select(car_bucket(buckets).alias("car_bucket")), "car_bucket")
        rows = spark.read.parquet(latest).filter(F.col("car_bucket").isin(touched))
        fresh = features_of_rides(with_distance_delta(rows.join(cars, "car_id", "left_semi")), drivers)
        fresh = fresh.withColumn("car_bucket", car_bucket(buckets))
        current = read_if_exists(spark, features)
        if current is not None:
            kept = current.filter(F.col("car_bucket").isin(touched)).join(cars, "car_id", "left_anti")
            fresh = fresh.unionByName(kept)
        overwrite_car_buckets(fresh, touched, features)

    _run(stream, handle, f"{root}/_checkpoint")
    return features


def incremental_car_features(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the car feature table current, recomputing only cars touched by new trips."""
    from ridewise.plans.car_features import CAR_FEATURE_COLUMNS

    root = _paths(spark, "incremental_car_features", root)
    drivers = read_table(spark, data_dir, "driver_info")
    features = run_incremental_features(
        spark, trip_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), drivers, root)
    return spark.read.parquet(features).filter(F.col("car_id").isNotNull()).select(*CAR_FEATURE_COLUMNS)


def merge_latest_once(spark: SparkSession, records: DataFrame, target: str | None = None) -> str:
    """Batch form of the latest-trip merge into ``target`` (a new folder by default)."""
    target = target or f"{work_dir(spark)}/ridewise-runs/latest-{uuid.uuid4().hex[:12]}"
    merge_latest(spark, records, target)
    return target


# -- DuckDB statements of the final tables ------------------------------------------

_DUCK_DATE = ("CASE WHEN regexp_matches(ride_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
              "THEN try_cast(ride_date AS DATE) END")

STREAM_CAR_DAY_STATS_SQL = f"""
WITH typed AS (SELECT *, {_DUCK_DATE} AS day FROM trips),
used AS (SELECT * FROM typed WHERE day IS NOT NULL AND loaded_at <= CAST(day AS TIMESTAMP) + INTERVAL 48 HOUR),
latest AS (SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at DESC) = 1)
SELECT car_id, day AS ride_date, count(DISTINCT ride_id) AS rides, avg(deviation_normal) AS deviation_normal_mean,
       avg(rating) AS rating_mean, sum(distance) AS distance_sum
FROM latest GROUP BY car_id, day
"""

STREAM_JUMP_ALERTS_SQL = f"""
WITH latest AS (SELECT *, {_DUCK_DATE} AS day FROM trips
                QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at DESC) = 1),
days AS (SELECT car_id, day, avg(deviation_normal) AS m FROM latest WHERE day IS NOT NULL GROUP BY car_id, day),
rises AS (SELECT car_id, day AS ride_date, lag(day) OVER (PARTITION BY car_id ORDER BY day) AS previous_date,
                 m - lag(m) OVER (PARTITION BY car_id ORDER BY day) AS rise FROM days)
SELECT * FROM rises WHERE rise >= 5
"""
