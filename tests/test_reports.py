"""Reports: SQL equivalence on the sample and odd tables, plus plan and accuracy checks."""

import pytest
from pyspark.sql import functions as F

from farebox.plans import reports as R
from tests.compare import assert_same, plan_text

NAMES = [
    "trips_by_service", "trips_on_day", "short_trip_count", "zero_fare_count",
    "trip_row_count", "distinct_pickup_locations", "longest_trips", "least_frequent_zones",
    "longest_distance_by_day", "top_pickup_zone", "top_tip_dropoff", "best_zone_of_year",
    "monthly_trip_total", "hourly_zone_revenue", "hourly_service_comparison",
    "labelled_hourly_revenue", "monthly_revenue_report", "service_distance_rollup",
    "rows_by_source_file", "unmatched_locations", "source_freshness", "base_codes",
    "vendors_in_period",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(R, name)(spark, small_dir), small_dir, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["least_frequent_zones", "unmatched_locations", "base_codes",
                                  "rows_by_source_file", "monthly_revenue_report"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(R, name)(spark, odd_dir), odd_dir, getattr(R, name.upper() + "_SQL"))


def test_approx_daily_pickup_zones_within_five_percent(spark, medium_dir):
    approx = R.approx_daily_pickup_zones(spark, medium_dir)
    exact = (spark.read.parquet(f"{medium_dir}/yellow_trips.parquet")
             .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
             .agg(F.count_distinct("PULocationID").alias("exact")))
    joined = approx.join(exact, "pickup_date", "full_outer").collect()
    assert joined
    for row in joined:
        assert row.approx_locations is not None and row.exact is not None
        low, high = int(row.exact * 0.95), -int(-row.exact * 1.05 // 1)
        assert low <= row.approx_locations <= high


def test_vendors_in_period_copy_prunes_partitions(spark, small_dir):
    result = R.vendors_in_period(spark, small_dir)
    plan = plan_text(result)
    assert "PartitionFilters" in plan and "dropoff_date" in plan
    plain = R.vendors_in_period_plain(spark, small_dir)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr)


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(R.trips_on_day(spark, small_dir))
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1]


def test_base_code_examples(spark):
    from farebox.functions.codes import base_code
    df = spark.createDataFrame([("B02884",), ("B02682",), ("B00021",), ("B04096",), ("b03150 ",),
                                ("Bxx",), ("B",), ("B\t21\n",), ("B0000000000000000000021",),
                                ("B1234567890123456789012345",)], "b string")
    got = [r.c for r in df.select(base_code("b").alias("c")).collect()]
    big = 1234567890123456789012345
    assert got == ["s/b44", "a/a7a", "s/015", "e/1000", "s/c4e", None, None, "s/015", "s/015",
                   {0: "s/", 1: "a/", 2: "e/"}[0 if big % 7 == 0 else 1 if big % 3 == 0 else 2]
                   + f"{big:x}"]


def test_freshness_thresholds(spark, tmp_path):
    rows = [("2021-01-01 00:00:00",), ("2020-12-31 11:00:00",), ("2020-12-30 11:00:00",)]
    statuses = []
    for (newest,) in rows:
        d = tmp_path / newest[:10]
        d.mkdir()
        for name, col in (("yellow_trips", "tpep_pickup_datetime"),
                          ("green_trips", "lpep_pickup_datetime")):
            (spark.createDataFrame([(newest,)], "t string")
             .select(F.to_timestamp("t").alias(col)).write.parquet(str(d / f"{name}.parquet")))
        out = R.source_freshness(spark, str(d), as_of="2021-01-01 12:00:00").collect()
        statuses.append({r.source: r.status for r in out}["yellow_trips"])
    # 12, 25 and 49 hours old
    assert statuses == ["pass", "warn", "error"]
