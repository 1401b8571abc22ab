"""Trip records: latest versions, typed ride rows, ingestion and data-quality checks.

The raw feed repeats some records byte for byte and re-sends others later as
corrections with the same ``ride_id``.  Every ride-level job first keeps each
ride once, in its version with the greatest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.scalar import distance_delta, nan_to_null, parse_iso_date, signed_log
from ridewise.operators.relational import latest_per_key
from ridewise.session import run_dir
from ridewise.sources.tables import TRIPS, read_table

TRIP_COLUMNS = [f.name for f in TRIPS.fields]
TRIP_DOUBLES = [f.name for f in TRIPS.fields if f.dataType.typeName() == "double"]

# Each ride once, in its latest version (DuckDB; shared by the ride-level checks).
LATEST_TRIPS_CTE = """latest AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at DESC) = 1
)"""

# ride_date text to a date, null unless written exactly as YYYY-MM-DD (DuckDB).
DUCKDB_RIDE_DATE = ("CASE WHEN regexp_matches(ride_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                    "THEN try_cast(ride_date AS DATE) END")


def latest_trips_frame(trips: DataFrame) -> DataFrame:
    """Each ``ride_id`` once, in its version with the greatest ``loaded_at``."""
    return latest_per_key(trips, "ride_id", "loaded_at")


def typed_trips(trips: DataFrame) -> DataFrame:
    """Trips with ``ride_date`` as a date and ``NaN`` readings as null, columns in table order."""
    return trips.withColumns({
        "ride_date": parse_iso_date("ride_date"),
        **{c: nan_to_null(c) for c in TRIP_DOUBLES},
    })


def ride_rows(trips: DataFrame) -> DataFrame:
    """Latest ride versions with the row features the car features use.

    ``distance_delta = speed_avg * ride_duration - distance`` and its signed log.
    """
    return with_distance_delta(typed_trips(latest_trips_frame(trips)))


def with_distance_delta(rides: DataFrame) -> DataFrame:
    dd = distance_delta()
    return rides.withColumns({"distance_delta": dd, "log_distance_delta": signed_log(dd)})


def load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_rows(read_table(spark, data_dir, "trips"))


# -- jobs -----------------------------------------------------------------------

def latest_trips(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge every trip record into a table with one current row per ride.

    The merge is an upsert keyed by ``ride_id`` where the later ``loaded_at``
    wins; see :func:`ridewise.streaming.trips.merge_latest` for the table logic,
    which is idempotent and order-independent.  Returns the merged table.
    """
    from ridewise.streaming.trips import merge_latest

    target = target or run_dir(spark, "latest_trips")
    merge_latest(spark, read_table(spark, data_dir, "trips"), target)
    return spark.read.parquet(target).select(*TRIP_COLUMNS)


LATEST_TRIPS_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT ride_id, car_id, user_id, {DUCKDB_RIDE_DATE} AS ride_date, rating, ride_duration, ride_cost,
       speed_avg, speed_max, stop_times, distance, refueling, user_ride_quality, deviation_normal,
       loaded_at
FROM latest
"""


def distance_log_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row features of each distinct trip record: distance_delta and its signed log."""
    trips = read_table(spark, data_dir, "trips").select(
        "ride_id", "loaded_at", "speed_avg", "ride_duration", "distance").distinct()
    dd = distance_delta()
    return trips.select("ride_id", "loaded_at", dd.alias("distance_delta"),
                        signed_log(dd).alias("log_distance_delta"))


DISTANCE_LOG_DELTA_SQL = """
SELECT ride_id, loaded_at, d AS distance_delta,
       CASE WHEN d <> 0 THEN ln(abs(d)) * sign(d) END AS log_distance_delta
FROM (SELECT DISTINCT ride_id, loaded_at, speed_avg * ride_duration - distance AS d FROM trips)
"""


def ingest_trips(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate raw trip records, quarantine bad rows and write a clean typed table.

    A row is bad when ``ride_date`` is null or not a real date written exactly as
    ``YYYY-MM-DD``; bad rows go to ``<output>/quarantine`` with a reason.  Exact
    repeats collapse to one row; corrections stay as separate rows.  The clean
    table is written to ``<output>/clean`` partitioned by ``ride_date``; both
    writes overwrite, so a rerun on the same input gives the same tables.
    """
    from ridewise.functions.scalar import ISO_DATE_PATTERN

    output = output or run_dir(spark, "ingest_trips")
    raw = read_table(spark, data_dir, "trips")
    parsed = raw.withColumn("__date", parse_iso_date("ride_date"))
    reason = (F.when(F.col("ride_date").isNull(), F.lit("null ride_date"))
              .when(~F.col("ride_date").rlike(ISO_DATE_PATTERN), F.lit("ride_date not YYYY-MM-DD"))
              .when(F.col("__date").isNull(), F.lit("ride_date not a calendar date")))
    checked = parsed.withColumn("__reason", reason)
    (checked.filter(F.col("__reason").isNotNull())
     .select(*TRIP_COLUMNS, F.col("__reason").alias("reason"))
     .write.mode("overwrite").parquet(f"{output}/quarantine"))
    clean = (checked.filter(F.col("__reason").isNull())
             .withColumn("ride_date", F.col("__date")).select(*TRIP_COLUMNS).distinct())
    clean.hint("rebalance", "ride_date").write.mode("overwrite").partitionBy("ride_date").parquet(f"{output}/clean")
    return spark.read.parquet(f"{output}/clean").select(*TRIP_COLUMNS)


INGEST_TRIPS_SQL = f"""
SELECT DISTINCT ride_id, car_id, user_id, {DUCKDB_RIDE_DATE} AS ride_date, rating, ride_duration, ride_cost,
       speed_avg, speed_max, stop_times, distance, refueling, user_ride_quality, deviation_normal, loaded_at
FROM trips WHERE {DUCKDB_RIDE_DATE} IS NOT NULL
"""


def trips_quality_report(spark: SparkSession, data_dir: str, late_hours: int = 48) -> DataFrame:
    """Count each data-quality problem of the raw trip feed, one row per check.

    Row-level checks are conditional counts in one aggregate; repeats and
    superseded versions come from one grouping by the whole row; unknown cars and
    users are found by left joins to the (deduplicated) id sets.
    """
    raw = read_table(spark, data_dir, "trips")
    cars = (read_table(spark, data_dir, "car_train").select("car_id")
            .unionByName(read_table(spark, data_dir, "car_test").select("car_id"))
            .distinct().withColumn("__car", F.lit(True)))
    users = read_table(spark, data_dir, "driver_info").select("user_id").distinct().withColumn("__user", F.lit(True))
    date = parse_iso_date("ride_date")
    late_limit = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(late_hours))
    flagged = raw.join(cars, "car_id", "left").join(users, "user_id", "left")
    counts = flagged.agg(
        F.count_if(F.col("ride_date").isNull()).alias("null_ride_date"),
        F.count_if(date.isNotNull() & (F.col("loaded_at") > late_limit)).alias("late_arrival"),
        F.count_if(F.col("__car").isNull()).alias("unknown_car"),
        F.count_if(F.col("__user").isNull()).alias("unknown_user"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("speed_max").isNull()).alias("null_speed_max"),
        F.count_if(F.col("user_ride_quality").isNull()).alias("null_user_ride_quality"))
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    versions = distinct_rows.agg(
        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).alias("exact_repeat"),
        (F.count(F.lit(1)) - F.count_distinct("ride_id")).alias("superseded"))
    checks = ["null_ride_date", "exact_repeat", "superseded", "late_arrival", "unknown_car", "unknown_user",
              "null_rating", "null_speed_max", "null_user_ride_quality"]
    row = counts.join(F.broadcast(versions), how="inner")
    return row.select(*[F.col(c).cast("long").alias(c) for c in checks]).unpivot(
        [], checks, "check_name", "rows")


TRIPS_QUALITY_REPORT_SQL = f"""
WITH cars AS (SELECT car_id FROM car_train UNION SELECT car_id FROM car_test),
t AS (SELECT *, {DUCKDB_RIDE_DATE} AS day FROM trips),
d AS (SELECT count(*) AS distinct_rows, count(DISTINCT ride_id) AS ids FROM (SELECT DISTINCT * FROM trips))
SELECT 'null_ride_date' AS check_name, CAST(count(*) FILTER (WHERE ride_date IS NULL) AS BIGINT) AS rows FROM t
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM trips) - (SELECT distinct_rows FROM d)
UNION ALL SELECT 'superseded', (SELECT distinct_rows - ids FROM d)
UNION ALL SELECT 'late_arrival', CAST(count(*) FILTER (WHERE day IS NOT NULL AND loaded_at > CAST(day AS TIMESTAMP) + INTERVAL 48 HOUR) AS BIGINT) FROM t
UNION ALL SELECT 'unknown_car', CAST(count(*) FILTER (WHERE car_id NOT IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL) OR car_id IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'unknown_user', CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM driver_info WHERE user_id IS NOT NULL) OR user_id IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'null_rating', CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'null_speed_max', CAST(count(*) FILTER (WHERE speed_max IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'null_user_ride_quality', CAST(count(*) FILTER (WHERE user_ride_quality IS NULL) AS BIGINT) FROM t
"""
