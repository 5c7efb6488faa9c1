"""Report functions of SQL give the rows of the Python jobs, and filter in the scan."""

import pytest

from farebox.plans import reports as R
from farebox.plans import sql_reports as Q
from tests.compare import assert_same, plan_text, rows_of_spark


def test_matches_sql(spark, small_dir):
    assert_same(Q.top_pickup_zone_by_sql(spark, small_dir), small_dir, R.TOP_PICKUP_ZONE_SQL)


@pytest.mark.parametrize("call, job, arguments", [
    ("trips_on_day(DATE '2020-03-15')", R.trips_on_day, ["2020-03-15"]),
    ("trips_on_day(DATE '2019-07-01')", R.trips_on_day, ["2019-07-01"]),
    ("short_trip_count(DATE '2019-11-01')", R.short_trip_count, ["2019-11"]),
    ("short_trip_count(DATE '2020-02-01', 2.5)", R.short_trip_count, ["2020-02", 2.5]),
    ("top_pickup_zone(DATE '2020-01-20')", R.top_pickup_zone, ["2020-01-20"]),
    ("top_pickup_zone(DATE '1950-01-01')", R.top_pickup_zone, ["1950-01-01"]),
])
def test_function_equals_the_python_job(spark, medium_dir, call, job, arguments):
    Q.register_reports(spark, medium_dir)
    by_sql = spark.sql(f"SELECT * FROM {call}")
    by_python = job(spark, medium_dir, *arguments)
    assert by_sql.columns == by_python.columns
    assert rows_of_spark(by_sql) == rows_of_spark(by_python)


def test_parameters_reach_the_scan(spark, small_dir):
    plan = plan_text(Q.top_pickup_zone_by_sql(spark, small_dir))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-11-18" in plan
