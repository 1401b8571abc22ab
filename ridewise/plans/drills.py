"""Ride-level group-by, lookup and reprice jobs over the latest trip versions.

Every job here starts from :func:`ridewise.plans.trips.load_rides` (each ride
once, in its latest version).  Group statistics put on every ride are computed
once per group and joined back, never by sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.scalar import adjust_price as adjust_price_expr
from ridewise.functions.scalar import threshold_label
from ridewise.operators.aggregates import group_mode, group_nth_largest
from ridewise.operators.relational import lookup_inner
from ridewise.operators.windows import with_group_aggregates, with_group_percentile
from ridewise.plans.trips import DUCKDB_RIDE_DATE, LATEST_TRIPS_CTE, TRIP_COLUMNS, load_rides
from ridewise.session import stored
from ridewise.sources.tables import read_table
from ridewise.functions.scalar import safe_divide


def car_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating (non-null), ride duration and ride cost per car."""
    return load_rides(spark, data_dir).groupBy("car_id").agg(
        F.avg("rating").alias("rating"), F.avg("ride_duration").alias("ride_duration"),
        F.avg("ride_cost").alias("ride_cost"))


CAR_MEANS_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT car_id, avg(rating) AS rating, avg(ride_duration) AS ride_duration, avg(ride_cost) AS ride_cost
FROM latest GROUP BY car_id"""


def car_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-null values and mean of rating and ride cost per car, named ``{col}_{func}``."""
    return load_rides(spark, data_dir).groupBy("car_id").agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("rating_mean"),
        F.count("ride_cost").alias("ride_cost_count"), F.avg("ride_cost").alias("ride_cost_mean"))


CAR_COUNT_MEAN_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT car_id, count(rating) AS rating_count, avg(rating) AS rating_mean,
       count(ride_cost) AS ride_cost_count, avg(ride_cost) AS ride_cost_mean
FROM latest GROUP BY car_id"""


def car_stop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car: distinct stop counts, second-highest top speed (missing ranks highest),
    rating min/max ratio, most common stop count (smallest on ties), cost spread."""
    rides = stored(load_rides(spark, data_dir).select("car_id", "stop_times", "speed_max", "rating", "ride_cost"),
                   "latest-rides")
    base = rides.groupBy("car_id").agg(
        F.count_distinct("stop_times").alias("feature_1"),
        safe_divide(F.min("rating"), F.max("rating")).alias("feature_3"),
        F.stddev_samp("ride_cost").alias("feature_5"))
    second = group_nth_largest(rides, "car_id", "speed_max", 2, "feature_2")
    mode = group_mode(rides, "car_id", "stop_times", "feature_4")
    return (base.join(second, "car_id", "left").join(mode, "car_id", "left")
            .select("car_id", "feature_1", "feature_2", "feature_3", "feature_4", "feature_5"))


CAR_STOP_STATS_SQL = f"""WITH {LATEST_TRIPS_CTE},
ranked AS (
  SELECT car_id, speed_max, row_number() OVER (PARTITION BY car_id ORDER BY speed_max DESC NULLS FIRST) AS rn
  FROM latest
),
modes AS (
  SELECT car_id, arg_min(stop_times, (-n, stop_times)) AS feature_4 FROM (
    SELECT car_id, stop_times, count(*) AS n FROM latest WHERE stop_times IS NOT NULL GROUP BY 1, 2)
  GROUP BY car_id
)
SELECT a.car_id, a.feature_1, s.speed_max AS feature_2, a.feature_3, m.feature_4, a.feature_5
FROM (SELECT car_id, count(DISTINCT stop_times) AS feature_1,
             CASE WHEN max(rating) <> 0 THEN min(rating) / max(rating) END AS feature_3,
             stddev_samp(ride_cost) AS feature_5
      FROM latest GROUP BY car_id) a
LEFT JOIN (SELECT car_id, speed_max FROM ranked WHERE rn = 2) s USING (car_id)
LEFT JOIN modes m USING (car_id)"""


def trips_with_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride of a car with a known breakdown, with that car's ``target_class``."""
    rides = load_rides(spark, data_dir).select("ride_id", "car_id", "rating", "ride_duration", "ride_cost")
    cars = read_table(spark, data_dir, "car_train")
    return lookup_inner(rides, cars, "car_id", ["target_class"]).select(
        "ride_id", "car_id", "rating", "ride_duration", "ride_cost", "target_class")


TRIPS_WITH_BREAKDOWN_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT l.ride_id, l.car_id, l.rating, l.ride_duration, l.ride_cost, c.target_class
FROM latest l JOIN car_train c ON l.car_id = c.car_id"""


def adjust_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each ride: 5% off when rating > 6 and speed_max < 120, else 5% more, truncated."""
    return load_rides(spark, data_dir).select(
        "ride_id", "ride_cost", adjust_price_expr().alias("final_ride_cost"))


ADJUST_PRICE_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT ride_id, ride_cost,
       CAST(trunc(CASE WHEN coalesce(rating > 6 AND speed_max < 120, false) THEN ride_cost * 0.95
                       ELSE ride_cost * 1.05 END) AS BIGINT) AS final_ride_cost
FROM latest"""


def speed_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per speed label: 'more_30' when speed_avg > 30, else 'no_more_30'."""
    return (load_rides(spark, data_dir).select(threshold_label("speed_avg", 30).alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("rides")))


SPEED_BAND_COUNTS_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT CASE WHEN coalesce(speed_avg > 30, false) THEN 'more_30' ELSE 'no_more_30' END AS label,
       count(*) AS rides
FROM latest GROUP BY 1"""


def trip_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statistics on every ride: the car's rated rides, the user's best rating
    and the user's mean cost (each aggregated once per group, then joined back)."""
    rides = stored(load_rides(spark, data_dir).select("ride_id", "car_id", "user_id", "rating", "ride_cost"),
                   "latest-rides")
    out = with_group_aggregates(rides, "car_id", {"car_ride_count": F.count("rating")})
    out = with_group_aggregates(out, "user_id", {"user_rating_max": F.max("rating"),
                                                 "user_ride_cost_mean": F.avg("ride_cost")})
    return out.select("ride_id", "car_id", "user_id", "car_ride_count", "user_rating_max", "user_ride_cost_mean")


TRIP_GROUP_STATS_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT ride_id, car_id, user_id,
       count(rating) OVER (PARTITION BY car_id) AS car_ride_count,
       max(rating) OVER (PARTITION BY user_id) AS user_rating_max,
       avg(ride_cost) OVER (PARTITION BY user_id) AS user_ride_cost_mean
FROM latest"""


def trip_window_features(spark: SparkSession, data_dir: str, cut: int = 40) -> DataFrame:
    """Per-user cost percentile and rating spread, per-car long-ride count and sum, on every ride."""
    rides = stored(load_rides(spark, data_dir).select("ride_id", "car_id", "user_id", "rating", "ride_cost",
                                                      "ride_duration"), "latest-rides")
    long = F.col("ride_duration") > cut
    out = with_group_percentile(rides, "user_id", "ride_cost", 0.75, out="feature_1")
    out = with_group_aggregates(out, "user_id", {
        "feature_2": safe_divide(F.max("rating") - F.min("rating"), F.avg("rating")),
    })
    out = with_group_aggregates(out, "car_id", {
        "feature_3": F.count_if(long),
        "feature_4": F.coalesce(F.sum(F.when(long, F.col("ride_duration"))), F.lit(0)),
    })
    return out.select("ride_id", "feature_1", "feature_2", "feature_3", "feature_4")


TRIP_WINDOW_FEATURES_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT ride_id,
       quantile_cont(ride_cost, 0.75) OVER (PARTITION BY user_id) AS feature_1,
       CASE WHEN avg(rating) OVER (PARTITION BY user_id) <> 0 THEN
         (max(rating) OVER (PARTITION BY user_id) - min(rating) OVER (PARTITION BY user_id))
         / avg(rating) OVER (PARTITION BY user_id) END AS feature_2,
       CAST(count(*) FILTER (WHERE ride_duration > 40) OVER (PARTITION BY car_id) AS BIGINT) AS feature_3,
       CAST(coalesce(sum(ride_duration) FILTER (WHERE ride_duration > 40) OVER (PARTITION BY car_id), 0) AS BIGINT) AS feature_4
FROM latest"""

# Car types counted per user, in output order.
CAR_TYPES = ["economy", "standard", "business", "premium"]


def user_profile(spark: SparkSession, data_dir: str, levels: list[str] = CAR_TYPES) -> DataFrame:
    """Per user: rides per car type, distance and cost ranges, distinct cars, and
    ``crazy_driver`` (1 if the top speed ever exceeded 100).

    The pivot counts, ranges and distinct count are fused into one aggregate.
    Car types come from both car tables (a bounded dimension); rides of unknown
    cars are dropped.
    """
    cars = (read_table(spark, data_dir, "car_train").select("car_id", "car_type")
            .unionByName(read_table(spark, data_dir, "car_test").select("car_id", "car_type")))
    rides = load_rides(spark, data_dir).select("user_id", "car_id", "distance", "ride_cost", "speed_max")
    rides = rides.join(cars, "car_id", "inner").filter(F.col("user_id").isNotNull())
    counts = [F.count_if(F.col("car_type") == lvl).cast("double").alias(f"{lvl}_count") for lvl in levels]
    return rides.groupBy("user_id").agg(
        *counts,
        F.min("distance").alias("distance_min"), F.min("ride_cost").alias("ride_cost_min"),
        F.max("distance").alias("distance_max"), F.max("ride_cost").alias("ride_cost_max"),
        F.avg("distance").alias("distance_mean"), F.avg("ride_cost").alias("ride_cost_mean"),
        F.count_distinct("car_id").alias("car_id_nunique"),
        F.when(F.coalesce(F.max("speed_max") > 100, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias("crazy_driver"))


USER_PROFILE_SQL = f"""WITH {LATEST_TRIPS_CTE},
cars AS (SELECT car_id, car_type FROM car_train UNION ALL SELECT car_id, car_type FROM car_test)
SELECT user_id,
       CAST(count(*) FILTER (WHERE car_type = 'economy') AS DOUBLE) AS economy_count,
       CAST(count(*) FILTER (WHERE car_type = 'standard') AS DOUBLE) AS standard_count,
       CAST(count(*) FILTER (WHERE car_type = 'business') AS DOUBLE) AS business_count,
       CAST(count(*) FILTER (WHERE car_type = 'premium') AS DOUBLE) AS premium_count,
       min(distance) AS distance_min, min(ride_cost) AS ride_cost_min,
       max(distance) AS distance_max, max(ride_cost) AS ride_cost_max,
       avg(distance) AS distance_mean, avg(ride_cost) AS ride_cost_mean,
       count(DISTINCT l.car_id) AS car_id_nunique,
       CASE WHEN max(speed_max) > 100 THEN 1 ELSE 0 END AS crazy_driver
FROM latest l JOIN cars c ON l.car_id = c.car_id
WHERE user_id IS NOT NULL
GROUP BY user_id"""


def trips_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride (latest version) with its driver's attributes; unknown drivers give nulls."""
    rides = load_rides(spark, data_dir).select(*TRIP_COLUMNS)
    drivers = read_table(spark, data_dir, "driver_info")
    return rides.join(drivers, "user_id", "left").select(
        *TRIP_COLUMNS, "age", "user_rating", "user_rides", "user_time_accident", "sex", "first_ride_date")


TRIPS_WITH_DRIVERS_SQL = f"""WITH {LATEST_TRIPS_CTE}
SELECT l.ride_id, l.car_id, l.user_id, {DUCKDB_RIDE_DATE.replace('ride_date', 'l.ride_date')} AS ride_date,
       l.rating, l.ride_duration, l.ride_cost, l.speed_avg, l.speed_max, l.stop_times, l.distance,
       l.refueling, l.user_ride_quality, l.deviation_normal, l.loaded_at,
       d.age, d.user_rating, d.user_rides, d.user_time_accident, d.sex, d.first_ride_date
FROM latest l LEFT JOIN driver_info d ON l.user_id = d.user_id"""


def approx_car_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact ride count and approximate percentiles per car, with bounded state per car.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose size depends on
    ``accuracy``, not on the number of rides, and merges partial summaries; its
    answer is one of the car's values with rank error at most n / accuracy.
    """
    return load_rides(spark, data_dir).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("speed_max", 0.5, accuracy).alias("speed_max_p50"),
        F.percentile_approx("speed_max", 0.9, accuracy).alias("speed_max_p90"),
        F.percentile_approx("deviation_normal", 0.5, accuracy).alias("deviation_normal_p50"))


def approx_distinct_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact ride count and a HyperLogLog estimate of distinct riders per car.

    The sketch lists its first entries one by one, so small sets are counted exactly; at
    2**14 registers larger ones have a standard error below 1%.
    """
    return load_rides(spark, data_dir).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_approx"))
