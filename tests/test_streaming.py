"""Streaming jobs: batches in arrival order, a stop and restart, and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridewise.plans import car_features as cf
from ridewise.plans import trips as pt
from ridewise.sources.tables import read_table
from ridewise.streaming import trips as st
from tests.oracle import assert_same, duck


def _slices(spark, data_dir, n):
    """The trip table cut into ``n`` loaded_at ranges, in arrival order."""
    trips = read_table(spark, data_dir, "trips")
    ranked = trips.withColumn("__slice", F.ntile(n).over(Window.orderBy("loaded_at", "ride_id")))
    return [ranked.filter(F.col("__slice") == i + 1).drop("__slice") for i in range(n)]


def test_stream_latest_trips_restart_and_replay(spark, odd_dir, scratch):
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "out")
    parts = _slices(spark, odd_dir, 4)
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(feed)
    first = st.run_latest_trips(spark, spark.readStream.schema(read_table(spark, odd_dir, "trips").schema)
                                .option("maxFilesPerTrigger", 1).parquet(feed), root)
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(feed)
    st.run_latest_trips(spark, spark.readStream.schema(read_table(spark, odd_dir, "trips").schema)
                        .option("maxFilesPerTrigger", 1).parquet(feed), root)
    # A batch replayed after a failure changes nothing.
    st.merge_latest(spark, parts[1], first)
    got = spark.read.parquet(first).select(*pt.TRIP_COLUMNS).toPandas()
    assert_same(got, duck(odd_dir, pt.LATEST_TRIPS_SQL), key=["ride_id"])


def test_batch_merge_in_any_split_matches_one_merge(spark, odd_dir, scratch):
    target = os.path.join(scratch, "latest")
    parts = _slices(spark, odd_dir, 3)
    for part in reversed(parts):
        st.merge_latest(spark, part, target)
    got = spark.read.parquet(target).select(*pt.TRIP_COLUMNS).toPandas()
    assert_same(got, duck(odd_dir, pt.LATEST_TRIPS_SQL), key=["ride_id"])


def test_day_stats_alerts_and_features_from_batches(spark, odd_dir, scratch):
    feed = os.path.join(scratch, "feed")
    for part in _slices(spark, odd_dir, 3):
        part.coalesce(1).write.mode("append").parquet(feed)
    schema = read_table(spark, odd_dir, "trips").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)

    stats = st.run_car_day_stats(spark, stream(), os.path.join(scratch, "stats"))
    got = spark.read.parquet(stats).drop("car_bucket").select(
        "car_id", "ride_date", "rides", "deviation_normal_mean", "rating_mean", "distance_sum").toPandas()
    assert_same(got, duck(odd_dir, st.STREAM_CAR_DAY_STATS_SQL), key=["car_id", "ride_date"])

    alerts = st.run_jump_alerts(spark, stream(), os.path.join(scratch, "alerts"))
    got = (spark.read.parquet(alerts).filter(F.col("car_id").isNotNull())
           .select("car_id", "ride_date", "previous_date", "rise").toPandas())
    assert_same(got, duck(odd_dir, st.STREAM_JUMP_ALERTS_SQL), key=["car_id", "ride_date"])

    feats = st.run_incremental_features(spark, stream(), read_table(spark, odd_dir, "driver_info"),
                                        os.path.join(scratch, "features"))
    got = spark.read.parquet(feats).select(*cf.CAR_FEATURE_COLUMNS).toPandas()
    assert_same(got, duck(odd_dir, cf.CAR_FEATURES_SQL), key=["car_id"], rel=1e-9, abs_=1e-9)


def test_ride_moved_to_another_car(spark, odd_dir, scratch):
    """Made-up correction: the only ride of one car turns out to be another car's."""
    trips = read_table(spark, odd_dir, "trips").filter("ride_date is not null and rating is not null").limit(1)
    first = trips.withColumns({"ride_id": F.lit("r1"), "car_id": F.lit("old"), "distance": F.lit(7.0)})
    moved = first.withColumns({"car_id": F.lit("new"), "loaded_at": F.expr("loaded_at + interval 1 hour")})
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    drivers = read_table(spark, odd_dir, "driver_info")
    for part, cars in ((first, ["old"]), (moved, ["new"])):
        part.coalesce(1).write.mode("append").parquet(feed)
        features = st.run_incremental_features(spark, spark.readStream.schema(trips.schema).parquet(feed), drivers, root)
        kept = spark.read.parquet(features).filter("car_id is not null")
        assert [r["car_id"] for r in kept.select("car_id").collect()] == cars
        assert [r["car_id"] for r in spark.read.parquet(f"{root}/latest").select("car_id").collect()] == cars


def test_latest_rides_are_shuffled_once_for_their_folders(spark, sf0001):
    rows = read_table(spark, sf0001, "trips").withColumn("ride_bucket", st.car_bucket(4, "ride_id"))
    latest = st.latest_by_bucket(rows)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert latest.count() == rows.select("ride_id").distinct().count()
