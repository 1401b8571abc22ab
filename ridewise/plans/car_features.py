"""Per-car features from rides and drivers: the flagship feature table.

Shape of the computation (one pass per level, no per-car loops):

1. rides: latest version of each ride, typed, with ``log_distance_delta``
2. day roll-up: mean of each measure per ``(car_id, ride_date)``, rides joined
   to drivers first (one shuffle on the pair key, partial aggregation map-side)
3. per-car statistics of the day means, the first/last days and the largest
   jump, from one window and one aggregate over the (small) day table
4. per-car ride statistics (means, distinct users) from the rides directly, and
   exact percentiles from a distributed sort of the ride values, joined to 3 on
   ``car_id``

Ride-level aggregates are algebraic and combine partially before the shuffle,
so a car holding a large share of all rides does not overload one task; the
day table has at most one row per car and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.operators.quantiles import exact_group_quantiles
from ridewise.plans.trips import DUCKDB_RIDE_DATE, LATEST_TRIPS_CTE, load_rides
from ridewise.session import run_dir, stored
from ridewise.sources.tables import read_table

# Behaviour measures averaged per car and day, in output order.
DAILY_MEASURES = [
    "user_rating", "user_time_accident", "rating", "speed_max", "speed_avg",
    "user_ride_quality", "deviation_normal", "log_distance_delta",
]
DAY_STATS = ["avg", "std", "min", "max"]
# Measures that also get first/last-day features.
EDGE_MEASURES = ["deviation_normal", "user_ride_quality"]
JUMP_CUT = 5.0

DAILY_COLUMNS = (
    [f"{m}_avg_{s}" for s in DAY_STATS for m in DAILY_MEASURES]
    + [f"{m}_avg_{e}" for m in EDGE_MEASURES for e in ("last_1d", "first_1d", "last_3d", "first_3d")]
)
RIDE_STAT_COLUMNS = [
    "mean_rating", "rating_min", "distance_sum", "speed_max", "speed_max_p90", "speed_avg_p90",
    "user_ride_quality_median", "deviation_normal_median", "user_uniq",
]
JUMP_COLUMNS = ["deviation_normal_max_shift", "deviation_normal_day_max_shift"]
CAR_FEATURE_COLUMNS = ["car_id"] + DAILY_COLUMNS + RIDE_STAT_COLUMNS + JUMP_COLUMNS


# Exact per-car quantiles of the ride statistics: output -> (column, q, null if any value
# is missing).  They come from a distributed sort, so a car with most of the rides is
# split across tasks (see ``ridewise.operators.quantiles``).
RIDE_QUANTILES = {
    "speed_max_p90": ("speed_max", 0.9, True),
    "speed_avg_p90": ("speed_avg", 0.9, True),
    "user_ride_quality_median": ("user_ride_quality", 0.5, False),
    "deviation_normal_median": ("deviation_normal", 0.5, False),
}


# -- building blocks ------------------------------------------------------------

def with_drivers(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rides with the driver's rating and accident time; unknown drivers give nulls.

    ``driver_info`` is keyed by ``user_id``; the planner broadcasts it when its
    runtime size is under the broadcast threshold and shuffles otherwise.
    """
    return rides.join(drivers.select("user_id", "user_rating", "user_time_accident"), "user_id", "left")


def day_means(rides: DataFrame, measures: list[str] = DAILY_MEASURES) -> DataFrame:
    """One row per ``(car_id, ride_date)``: ride count and the mean of each measure."""
    return (rides.filter(F.col("ride_date").isNotNull())
            .groupBy("car_id", "ride_date")
            .agg(F.count(F.lit(1)).alias("rides"),
                 *[F.avg(m).alias(f"{m}_avg_1d") for m in measures]))


def _day_window(daily: DataFrame, jump_measure: str | None) -> DataFrame:
    """Day position from both ends and the rise over the previous observed day."""
    w = Window.partitionBy("car_id").orderBy("ride_date")
    out = daily.withColumns({
        "__pos": F.row_number().over(w) - 1,
        "__days": F.count(F.lit(1)).over(Window.partitionBy("car_id")),
    })
    if jump_measure:
        v = F.col(f"{jump_measure}_avg_1d")
        out = out.withColumn("__rise", v - F.lag(v).over(w))
    return out


def jump_aggregates(measure: str = "deviation_normal", cut: float = JUMP_CUT) -> list[Column]:
    """Largest rise between consecutive day means (if at least ``cut``, else 0) and
    the zero-based index of the day ending the largest rise (earliest on ties,
    no threshold, -1 when there is no rise at all)."""
    rise, pos = F.col("__rise"), F.col("__pos")
    top = F.max(rise)
    return [
        F.when(top >= cut, top).otherwise(F.lit(0.0)).alias(f"{measure}_max_shift"),
        F.coalesce(F.min_by(pos, F.when(rise.isNotNull(), F.struct((-rise).alias("r"), pos.alias("p")))),
                   F.lit(-1)).cast("long").alias(f"{measure}_day_max_shift"),
    ]


def daily_features_frame(daily: DataFrame, with_jump: bool = True) -> DataFrame:
    """Per car: statistics of the day means, edge-day features and (optionally) the jump."""
    ranked = _day_window(daily, "deviation_normal" if with_jump else None)
    aggs: list[Column] = []
    for stat in DAY_STATS:
        fn = {"avg": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}[stat]
        aggs += [fn(f"{m}_avg_1d").alias(f"{m}_avg_{stat}") for m in DAILY_MEASURES]
    last_pos = F.col("__days") - 1 - F.col("__pos")
    for m in EDGE_MEASURES:
        v = F.col(f"{m}_avg_1d")
        aggs += [
            F.max_by(v, F.col("ride_date")).alias(f"{m}_avg_last_1d"),
            F.min_by(v, F.col("ride_date")).alias(f"{m}_avg_first_1d"),
            F.avg(F.when(last_pos < 3, v)).alias(f"{m}_avg_last_3d"),
            F.avg(F.when(F.col("__pos") < 3, v)).alias(f"{m}_avg_first_3d"),
        ]
    if with_jump:
        aggs += jump_aggregates()
    return ranked.groupBy("car_id").agg(*aggs)


def ride_stats(rides: DataFrame) -> DataFrame:
    """The nine per-car ride statistics.

    The algebraic ones (means, sums, extremes, distinct users) aggregate
    partially before the shuffle; the exact percentiles and medians come from
    the distributed quantile operator.  Both sides hold one row per car.
    """
    algebraic = rides.groupBy("car_id").agg(
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("rating_min"),
        F.sum("distance").alias("distance_sum"),
        F.max("speed_max").alias("speed_max"),
        F.count_distinct("user_id").alias("user_uniq"),
    )
    quantiles = exact_group_quantiles(rides, "car_id", RIDE_QUANTILES)
    on = algebraic["car_id"].eqNullSafe(quantiles["car_id"])
    return algebraic.join(quantiles, on, "left").select(algebraic["car_id"], *[
        (quantiles[c] if c in RIDE_QUANTILES else algebraic[c]).alias(c) for c in RIDE_STAT_COLUMNS])


def jump_features_frame(daily: DataFrame) -> DataFrame:
    ranked = _day_window(daily.select("car_id", "ride_date", "deviation_normal_avg_1d"), "deviation_normal")
    return ranked.groupBy("car_id").agg(*jump_aggregates())


def _fill_jump(df: DataFrame) -> DataFrame:
    return df.fillna({"deviation_normal_max_shift": 0.0, "deviation_normal_day_max_shift": -1})


def latest_once(rides: DataFrame, measures: list[str]) -> DataFrame:
    """The latest ride versions with the columns of the ride statistics and ``measures``, stored.

    Finding them shuffles all trips, so it is done once for all the groupings that follow.
    """
    needed = {"ride_id", "car_id", "user_id", "ride_date", "rating", "distance", "speed_max", *measures,
              *(c for c, _, _ in RIDE_QUANTILES.values())}
    return stored(rides.select([c for c in rides.columns if c in needed]), "latest-rides")


def car_features_frame(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """The 51-feature car table from raw trips and drivers (see module docstring)."""
    from ridewise.plans.trips import ride_rows

    return features_of_rides(ride_rows(trips), drivers)


def features_of_rides(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """The car table from typed rides that are there once, in their latest version."""
    rides = latest_once(rides, DAILY_MEASURES)
    daily = day_means(with_drivers(rides.filter(F.col("ride_date").isNotNull()), drivers))
    per_car_daily = daily_features_frame(daily, with_jump=True)
    return _fill_jump(ride_stats(rides).join(per_car_daily, "car_id", "left")).select(*CAR_FEATURE_COLUMNS)


# -- jobs -------------------------------------------------------------------------

def car_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flagship job: build the per-car feature table and write it keyed by ``car_id``.

    Reads ``trips`` and ``driver_info`` with declared schemas, writes Parquet to
    ``output`` (a new folder under the shared work folder by default) and returns
    the written table, so later steps start from storage, not from the lineage.
    """
    feats = car_features_frame(read_table(spark, data_dir, "trips"),
                               read_table(spark, data_dir, "driver_info"))
    output = output or run_dir(spark, "car_features")
    feats.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def daily_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, statistics of its daily mean behaviour and of its first and last days."""
    rides = load_rides(spark, data_dir)
    daily = day_means(with_drivers(rides.filter(F.col("ride_date").isNotNull()),
                                   read_table(spark, data_dir, "driver_info")))
    return daily_features_frame(daily, with_jump=False).select("car_id", *DAILY_COLUMNS)


def ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car ride statistics plus the largest jump in daily mean deviation."""
    rides = latest_once(load_rides(spark, data_dir), ["deviation_normal"])
    stats = ride_stats(rides)
    jumps = jump_features_frame(day_means(rides, ["deviation_normal"]))
    return _fill_jump(stats.join(jumps, "car_id", "left")).select("car_id", *RIDE_STAT_COLUMNS, *JUMP_COLUMNS)


def ride_summary_recent(spark: SparkSession, data_dir: str, last_n: int = 30) -> DataFrame:
    """Per car ride statistics plus the median deviation over its last ``last_n`` rides.

    Rides are ordered by ``(ride_date, ride_id)`` with undated rides after all
    dated ones; the window keeps only the last ``last_n`` per car before the median.
    """
    rides = latest_once(load_rides(spark, data_dir), ["deviation_normal"])
    stats = ride_stats(rides)
    w = Window.partitionBy("car_id").orderBy(F.col("ride_date").desc_nulls_first(), F.col("ride_id").desc())
    recent = (rides.select("car_id", "ride_id", "ride_date", "deviation_normal")
              .withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= last_n)
              .groupBy("car_id").agg(F.median("deviation_normal").alias(f"deviation_normal_last_{last_n}")))
    return stats.join(recent, "car_id", "left").select("car_id", *RIDE_STAT_COLUMNS, f"deviation_normal_last_{last_n}")


def car_day_means(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Materialise the per-car, per-day means that the daily features reuse.

    Written partitioned by ``ride_date`` so that later jobs prune to the days they need.
    """
    rides = load_rides(spark, data_dir)
    daily = day_means(with_drivers(rides.filter(F.col("ride_date").isNotNull()),
                                   read_table(spark, data_dir, "driver_info")))
    output = output or run_dir(spark, "car_day_means")
    daily.hint("rebalance", "ride_date").write.mode("overwrite").partitionBy("ride_date").parquet(output)
    out = spark.read.parquet(output)
    return out.select("car_id", "ride_date", "rides", *[f"{m}_avg_1d" for m in DAILY_MEASURES])


def change_point_features(spark: SparkSession, data_dir: str, cut: float = JUMP_CUT) -> DataFrame:
    """Per car: the jump in first-ride deviation between days, and the ride position
    where the daily mean jumps most.

    Rides are ordered by ``(ride_date, ride_id)``.  gold_feature_1: largest rise of
    a day's first-ride ``deviation_normal`` over the previous day's, if strictly
    above ``cut``, else 0.  gold_feature_2: zero-based ordinal of the first ride on
    the day whose mean rises most (earliest on ties), if that rise is at least
    ``cut``, else 0.

    No window runs over a car's rides: one aggregate per (car, day) yields the
    day's ride count, first-ride value and mean, and the ordinal of a day's first
    ride is the number of the car's rides on earlier days, a running sum over the
    small day table.
    """
    from ridewise.operators.windows import change_point_frame

    rides = load_rides(spark, data_dir).select("car_id", "ride_date", "ride_id", "deviation_normal")
    return change_point_frame(rides, "car_id", "ride_date", "ride_id", "deviation_normal", cut)


# -- DuckDB statements of the same results ----------------------------------------

def _duck_daily_cte(with_drivers_join: bool = True) -> str:
    measures = ", ".join(f"avg({m}) AS {m}_avg_1d" for m in DAILY_MEASURES)
    return f"""{LATEST_TRIPS_CTE},
rides AS (
  SELECT l.car_id, {DUCKDB_RIDE_DATE.replace('ride_date', 'l.ride_date')} AS ride_date, l.rating, l.speed_max,
         l.speed_avg, l.user_ride_quality, l.deviation_normal,
         CASE WHEN l.d <> 0 THEN ln(abs(l.d)) * sign(l.d) END AS log_distance_delta,
         dr.user_rating, dr.user_time_accident
  FROM (SELECT *, speed_avg * ride_duration - distance AS d FROM latest) l
  LEFT JOIN driver_info dr ON l.user_id = dr.user_id
),
daily AS (
  SELECT car_id, ride_date, count(*) AS rides, {measures}
  FROM rides WHERE ride_date IS NOT NULL GROUP BY car_id, ride_date
)"""


def _duck_daily_features() -> str:
    stats = []
    for s, fn in (("avg", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max")):
        stats += [f"{fn}({m}_avg_1d) AS {m}_avg_{s}" for m in DAILY_MEASURES]
    for m in EDGE_MEASURES:
        stats += [
            f"arg_max_null({m}_avg_1d, ride_date) AS {m}_avg_last_1d",
            f"arg_min_null({m}_avg_1d, ride_date) AS {m}_avg_first_1d",
            f"avg({m}_avg_1d) FILTER (WHERE rn_desc <= 3) AS {m}_avg_last_3d",
            f"avg({m}_avg_1d) FILTER (WHERE rn_asc <= 3) AS {m}_avg_first_3d",
        ]
    return f"""daily_features AS (
  SELECT car_id, {', '.join(stats)}
  FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY ride_date) AS rn_asc,
               row_number() OVER (PARTITION BY car_id ORDER BY ride_date DESC) AS rn_desc FROM daily)
  GROUP BY car_id
)"""


_DUCK_RIDE_STATS = """ride_stats AS (
  SELECT car_id, avg(rating) AS mean_rating, min(rating) AS rating_min, sum(distance) AS distance_sum,
         max(speed_max) AS speed_max,
         CASE WHEN count(speed_max) = count(*) THEN quantile_cont(speed_max, 0.9) END AS speed_max_p90,
         CASE WHEN count(speed_avg) = count(*) THEN quantile_cont(speed_avg, 0.9) END AS speed_avg_p90,
         median(user_ride_quality) AS user_ride_quality_median,
         median(deviation_normal) AS deviation_normal_median,
         count(DISTINCT user_id) AS user_uniq
  FROM latest GROUP BY car_id
)"""

_DUCK_JUMPS = """jumps AS (
  SELECT car_id,
         CASE WHEN max(d) >= 5 THEN max(d) ELSE 0 END AS deviation_normal_max_shift,
         coalesce(min(CASE WHEN d = maxd THEN pos END), -1) AS deviation_normal_day_max_shift
  FROM (
    SELECT *, max(d) OVER (PARTITION BY car_id) AS maxd FROM (
      SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ride_date) - 1 AS pos,
             deviation_normal_avg_1d - lag(deviation_normal_avg_1d) OVER (PARTITION BY car_id ORDER BY ride_date) AS d
      FROM daily))
  GROUP BY car_id
)"""

DAILY_BEHAVIOUR_SQL = f"""
WITH {_duck_daily_cte()},
{_duck_daily_features()}
SELECT car_id, {', '.join(DAILY_COLUMNS)} FROM daily_features
"""

RIDE_SUMMARY_SQL = f"""
WITH {_duck_daily_cte()},
{_DUCK_RIDE_STATS},
{_DUCK_JUMPS}
SELECT s.car_id, {', '.join('s.' + c for c in RIDE_STAT_COLUMNS)},
       coalesce(j.deviation_normal_max_shift, 0) AS deviation_normal_max_shift,
       coalesce(j.deviation_normal_day_max_shift, -1) AS deviation_normal_day_max_shift
FROM ride_stats s LEFT JOIN jumps j USING (car_id)
"""

CAR_FEATURES_SQL = f"""
WITH {_duck_daily_cte()},
{_duck_daily_features()},
{_DUCK_RIDE_STATS},
{_DUCK_JUMPS}
SELECT s.car_id, {', '.join('f.' + c for c in DAILY_COLUMNS)},
       {', '.join('s.' + c for c in RIDE_STAT_COLUMNS)},
       coalesce(j.deviation_normal_max_shift, 0) AS deviation_normal_max_shift,
       coalesce(j.deviation_normal_day_max_shift, -1) AS deviation_normal_day_max_shift
FROM ride_stats s LEFT JOIN daily_features f USING (car_id) LEFT JOIN jumps j USING (car_id)
"""

CAR_DAY_MEANS_SQL = f"""
WITH {_duck_daily_cte()}
SELECT car_id, ride_date, rides, {', '.join(f'{m}_avg_1d' for m in DAILY_MEASURES)} FROM daily
"""

RIDE_SUMMARY_RECENT_SQL = f"""
WITH {LATEST_TRIPS_CTE},
{_DUCK_RIDE_STATS},
recent AS (
  SELECT car_id, median(deviation_normal) AS deviation_normal_last_30 FROM (
    SELECT car_id, deviation_normal,
           row_number() OVER (PARTITION BY car_id ORDER BY ride_date DESC NULLS FIRST, ride_id DESC) AS rn
    FROM latest) WHERE rn <= 30 GROUP BY car_id
)
SELECT s.*, r.deviation_normal_last_30 FROM ride_stats s LEFT JOIN recent r USING (car_id)
"""

CHANGE_POINT_FEATURES_SQL = f"""
WITH {LATEST_TRIPS_CTE},
ordered AS (
  SELECT car_id, {DUCKDB_RIDE_DATE} AS ride_date, ride_id, deviation_normal,
         row_number() OVER (PARTITION BY car_id ORDER BY {DUCKDB_RIDE_DATE}, ride_id) - 1 AS ordinal
  FROM latest WHERE {DUCKDB_RIDE_DATE} IS NOT NULL
),
days AS (
  SELECT car_id, ride_date, arg_min(deviation_normal, ordinal) AS first_value, min(ordinal) AS first_ordinal,
         avg(deviation_normal) AS mean
  FROM ordered GROUP BY car_id, ride_date
),
rises AS (
  SELECT *, first_value - lag(first_value) OVER (PARTITION BY car_id ORDER BY ride_date) AS first_rise,
         mean - lag(mean) OVER (PARTITION BY car_id ORDER BY ride_date) AS mean_rise
  FROM days
),
best AS (
  SELECT car_id, arg_min(first_ordinal, (-mean_rise, ride_date)) FILTER (WHERE mean_rise IS NOT NULL) AS best_ordinal,
         max(mean_rise) AS best_rise, max(first_rise) AS first_top
  FROM rises GROUP BY car_id
)
SELECT car_id, CASE WHEN first_top > 5 THEN first_top ELSE 0 END AS gold_feature_1,
       CASE WHEN best_rise >= 5 THEN best_ordinal ELSE 0 END AS gold_feature_2
FROM best
"""
