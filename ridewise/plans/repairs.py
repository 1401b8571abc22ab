"""Repairs beside rides: what follows a behaviour alert, and training rows for each repair visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.scalar import parse_timestamp
from ridewise.plans.trips import load_rides
from ridewise.session import stored
from ridewise.sources.tables import read_table
from ridewise.streaming.trips import STREAM_JUMP_ALERTS_SQL, jump_alerts_frame

#: How long before a visit a ride still tells something about it.
KNOWN_DAYS = 30
#: Cars with at most this many visits meet their rides one by one, which is cheaper than running sums.
FEW_VISITS = 200


def repair_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``fix_info`` with a readable date, as ``fix_ts``."""
    return (read_table(spark, data_dir, "fix_info").withColumn("fix_ts", parse_timestamp("fix_date"))
            .filter(F.col("fix_ts").isNotNull()))


def jump_alert_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behaviour-jump alert with the car's first repair on a later date.

    Alerts and repairs are both reduced to one row per car and day, then meet in one window
    over the car's days, so a car with many rides or repairs forms no pairs.
    """
    alerts = (jump_alerts_frame(load_rides(spark, data_dir).withColumn("car_bucket", F.lit(0)))
              .filter(F.col("car_id").isNotNull())
              .select("car_id", "ride_date", "rise", F.lit(None).cast("timestamp_ntz").alias("fix_ts")))
    repairs = (repair_visits(spark, data_dir).filter((F.col("work_type") == "repair") & F.col("car_id").isNotNull())
               .groupBy("car_id", F.to_date("fix_ts").alias("ride_date")).agg(F.min("fix_ts").alias("fix_ts"))
               .select("car_id", "ride_date", F.lit(None).cast("double").alias("rise"), "fix_ts"))
    later = Window.partitionBy("car_id").orderBy(F.unix_date("ride_date")).rangeBetween(1, Window.unboundedFollowing)
    return (alerts.union(repairs).withColumn("repaired_at", F.min("fix_ts").over(later))
            .filter(F.col("rise").isNotNull())
            .select("car_id", "ride_date", "rise", "repaired_at",
                    F.datediff(F.to_date("repaired_at"), "ride_date").alias("days_to_repair")))


JUMP_ALERT_REPAIRS_SQL = rf"""
WITH alerts AS ({STREAM_JUMP_ALERTS_SQL}),
repairs AS (SELECT car_id, try_strptime(fix_date, '%Y-%m-%d %H:%M') AS fix_ts FROM fix_info WHERE work_type = 'repair'
            AND regexp_matches(fix_date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}$'))
SELECT a.car_id, a.ride_date, a.rise, min(fix_ts) AS repaired_at,
       date_diff('day', a.ride_date, CAST(min(fix_ts) AS DATE)) AS days_to_repair
FROM alerts a LEFT JOIN repairs r ON r.car_id = a.car_id AND CAST(fix_ts AS DATE) > a.ride_date
GROUP BY a.car_id, a.ride_date, a.rise
"""


def _minute(at: str) -> Column:
    """Whole minutes from 1970 to a moment."""
    days = F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(at) * 60 + F.minute(at)


def sums_at_visits(spans: DataFrame, visits: DataFrame, sums: list[str], longest: int) -> DataFrame:
    """Add up ``sums`` over the ``spans(car_id, begin, end)`` that hold each of the ``visits(car_id, fix_ts, minute)``.

    A span holds the minutes after ``begin`` up to ``end``, at most ``longest``.  It is cut once, at the minute in it that
    the highest power of two divides.  Its first piece reaches to the end of a block of that length and its second one
    begins a block, so the pieces around a visit are a running sum within the visit's block of each length.  No span
    meets a visit one by one, and nothing is subtracted.
    """
    top = longest.bit_length()
    length = F.least(F.length(F.bin(F.col("begin").bitwiseXOR(F.col("end")))) - 1, F.lit(top))
    pieces = F.array(F.struct(F.lit(False).alias("opens"), F.call_function("shiftright", "begin", "length").alias("block"),
                              (F.col("begin") + 1).alias("place")),
                     F.struct(F.lit(True).alias("opens"), F.call_function("shiftright", "end", "length").alias("block"),
                              (-F.col("end")).alias("place")))
    block = ["car_id", "length", "opens", "block"]
    pieces = (spans.filter("begin < end").withColumn("length", length).withColumn("piece", F.explode(pieces))
              .select("car_id", "length", "piece.*", *sums)
              .groupBy(*block, "place").agg(*[F.sum(c).alias(c) for c in sums]))

    def asked(bits: int, opens: Column) -> Column:
        return F.struct(F.lit(bits).alias("length"), opens.alias("opens"), F.shiftright("minute", bits).alias("block"),
                        F.when(opens, -F.col("minute")).otherwise(F.col("minute")).alias("place"))

    # Only blocks of the greatest length hold pieces of both kinds.
    asks = [asked(bits, F.shiftright("minute", bits) % 2 != 0) for bits in range(top)]
    asks += [asked(top, F.lit(False)), asked(top, F.lit(True))]
    visits = visits.select("car_id", "fix_ts", F.explode(F.array(*asks)).alias("ask")).select("car_id", "fix_ts", "ask.*")
    so_far = Window.partitionBy(*block).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (pieces.unionByName(visits, allowMissingColumns=True).withColumns({c: F.sum(c).over(so_far) for c in sums})
            .filter(F.col("fix_ts").isNotNull() & F.coalesce(*sums).isNotNull())
            .groupBy("car_id", "fix_ts").agg(*[F.sum(c).alias(c) for c in sums]))


def pair_sums(spans: DataFrame, visits: DataFrame, sums: list[str], longest: int) -> DataFrame:
    """The result of :func:`sums_at_visits` from pairs of spans and visits."""
    # A visit looks back into its own period and the one before.
    period = F.floor(F.col("minute") / longest)
    visits = visits.select("car_id", "fix_ts", "minute", F.explode(F.array(period, period - 1)).alias("period"))
    return (spans.withColumn("period", F.floor(F.col("begin") / longest)).join(visits, ["car_id", "period"])
            .filter("begin < minute and minute <= end").groupBy("car_id", "fix_ts").agg(*[F.sum(c).alias(c) for c in sums]))


def repair_training_set(spark: SparkSession, data_dir: str, days: int = KNOWN_DAYS,
                        few_visits: int = FEW_VISITS) -> DataFrame:
    """One row per repair visit with its outcome and only what was known before it.

    A delivered version of a ride is what one knows of it from its arrival until the next version
    arrives, and it counts for ``days`` days.  So it belongs to the visits in one span of time.  Of repeated
    rows only the last has a span that is not empty.  A car with more than ``few_visits`` visits forms no pairs of them
    and its rides (:func:`sums_at_visits`).
    """
    order, car = Window.partitionBy("car_id").orderBy("fix_ts"), Window.partitionBy("car_id")
    visits = stored(repair_visits(spark, data_dir).groupBy("car_id", "fix_ts")
                    .agg(F.sort_array(F.collect_set("work_type")).alias("work_types"),
                         F.max("destroy_degree").alias("destroy_degree"))
                    .withColumns({"earlier_visits": F.row_number().over(order).cast("long") - 1,
                                  "days_since_visit": F.datediff("fix_ts", F.lag("fix_ts").over(order)),
                                  "minute": _minute("fix_ts"), "many": F.count("*").over(car) > few_visits}), "repair-visits")
    versions = Window.partitionBy("ride_id").orderBy("loaded_at")
    rides = (read_table(spark, data_dir, "trips")
             .select("ride_id", "car_id", "loaded_at", "distance", "rating", "deviation_normal")
             .withColumn("replaced_at", F.lead("loaded_at").over(versions))
             .withColumn("until", F.least(F.col("loaded_at") + F.make_dt_interval(F.lit(days)), "replaced_at"))
             .join(visits.select("car_id", "many").distinct(), "car_id")
             .select("car_id", "many", _minute("loaded_at").alias("begin"), _minute("until").alias("end"),
                     F.lit(1).alias("rides"), "distance", "rating", F.col("rating").isNotNull().cast("int").alias("ratings"),
                     "deviation_normal", F.col("deviation_normal").isNotNull().cast("int").alias("deviations")))
    rides = stored(rides, "ride-spans")
    sums = ["rides", "distance", "rating", "ratings", "deviation_normal", "deviations"]
    known = (pair_sums(rides.filter("not many"), visits.filter("not many"), sums, days * 1440)
             .unionByName(sums_at_visits(rides.filter("many"), visits.filter("many"), sums, days * 1440)))
    return visits.join(known, ["car_id", "fix_ts"], "left").select(
        "car_id", "fix_ts", "work_types", "destroy_degree", F.coalesce("rides", F.lit(0)).alias("rides"),
        F.coalesce("distance", F.lit(0.0)).alias("distance_sum"), F.try_divide("rating", "ratings").alias("rating_mean"),
        F.try_divide("deviation_normal", "deviations").alias("deviation_normal_mean"), "earlier_visits", "days_since_visit")


REPAIR_TRAINING_SET_SQL = r"""
WITH jobs AS (SELECT *, try_strptime(fix_date, '%Y-%m-%d %H:%M') AS fix_ts FROM fix_info
              WHERE regexp_matches(fix_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$')),
visits AS (SELECT car_id, fix_ts, list_sort(list(DISTINCT work_type)) AS work_types, max(destroy_degree) AS destroy_degree
           FROM jobs WHERE fix_ts IS NOT NULL GROUP BY car_id, fix_ts),
numbered AS (SELECT *, row_number() OVER w - 1 AS earlier_visits,
                    date_diff('day', CAST(lag(fix_ts) OVER w AS DATE), CAST(fix_ts AS DATE)) AS days_since_visit
             FROM visits WINDOW w AS (PARTITION BY car_id ORDER BY fix_ts)),
moments AS (SELECT DISTINCT fix_ts FROM visits),
known AS (SELECT fix_ts, ride_id, max_by(t, loaded_at) AS ride FROM moments
          JOIN trips t ON loaded_at < fix_ts AND loaded_at >= fix_ts - INTERVAL 30 DAY GROUP BY fix_ts, ride_id),
sums AS (SELECT fix_ts, ride.car_id AS car_id, count(*) AS rides, sum(ride.distance) AS distance_sum,
                avg(ride.rating) AS rating_mean, avg(ride.deviation_normal) AS deviation_normal_mean
         FROM known GROUP BY ALL)
SELECT car_id, fix_ts, work_types, destroy_degree, coalesce(rides, 0) AS rides, coalesce(distance_sum, 0) AS distance_sum,
       rating_mean, deviation_normal_mean, earlier_visits, days_since_visit
FROM numbered LEFT JOIN sums USING (car_id, fix_ts)
"""
