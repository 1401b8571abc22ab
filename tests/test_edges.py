"""Cases at the edge: constant columns, values on bin edges, malformed files and small counts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.functions.scalar import parse_iso_date, parse_timestamp
from ridewise.operators.profile import correlation_matrix, histogram
from ridewise.plans.drills import approx_distinct_users
from ridewise.sources.tables import  TRIPS, read_table


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(0, 1000, 1, 7).select(F.lit(0.1).alias("still"), F.sin("id").alias("moves"))
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(rows).collect()}
    assert found["still", "still"] is None and found["still", "moves"] is None
    assert found["moves", "moves"] == pytest.approx(1.0)


def test_histogram_counts_equal_numpy(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    ratings = np.array([r[0] for r in trips.select("rating").dropna().collect()])
    found = histogram(trips, ["rating"]).orderBy("bin").collect()
    assert [r["count"] for r in found] == np.histogram(ratings, 10)[0].tolist()


def test_dates_with_a_trailing_newline_are_malformed(spark):
    row = spark.createDataFrame([("2025-3-7 4:05\n", "2025-03-07\n")], "a string, b string")
    assert row.select(parse_timestamp("a"), parse_iso_date("b")).first() == (None, None)


def test_ten_riders_are_counted_exactly(spark, scratch):
    rides = spark.range(30_000).select(
        F.col("id").cast("string").alias("ride_id"), (F.col("id") / 10).cast("long").cast("string").alias("car_id"),
        F.concat(F.lit("u"), "id").alias("user_id"))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in TRIPS if f.name not in rides.columns}
    rides.withColumns(missing).select(TRIPS.fieldNames()).write.parquet(f"{scratch}/trips.parquet")
    assert approx_distinct_users(spark, scratch).filter("users_approx != 10").count() == 0
