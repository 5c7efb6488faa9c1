"""Distinct counts from daily summaries, and copies clustered by several columns."""

import datetime as dt
import glob
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.operators import distinct_counts as D
from farebox.plans.active_routes import rolling_active_routes, route_summaries
from farebox.plans.clustered_trips import clustered_scan_shares


def exact_routes(trips, first, last):
    return len({r for day, r in trips if first <= day <= last})


def routes_by_day(spark, data_dir):
    rows = (spark.read.parquet(f"{data_dir}/yellow_trips.parquet")
            .select(F.to_date("tpep_pickup_datetime"), "PULocationID", "DOLocationID")
            .distinct().collect())
    return [(day, (a, b)) for day, a, b in rows]


def test_rolling_routes_are_within_five_percent_of_the_exact_number(spark, medium_dir):
    trips = routes_by_day(spark, medium_dir)
    got = {r.pickup_date: r.approx_routes for r in rolling_active_routes(spark, medium_dir).collect()}
    assert set(got) == {day for day, _ in trips}
    for day, approx in got.items():
        exact = exact_routes(trips, day - dt.timedelta(27), day)
        assert math.floor(exact * 0.95) <= approx <= math.ceil(exact * 1.05), (day, approx, exact)


def test_added_trips_change_only_their_own_days(spark, small_dir, tmp_path):
    trips = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    cut = "tpep_pickup_datetime < '2020-03-10 12:00:00'"
    path = str(tmp_path / "summaries")
    D.add_to_summaries(spark, route_summaries(trips.filter(cut)), path, str(tmp_path / "s1"))
    before = {r.day: bytes(r.summary) for r in spark.read.parquet(path).collect()}
    late = trips.filter(f"NOT ({cut})")
    D.add_to_summaries(spark, route_summaries(late), path, str(tmp_path / "s2"))
    D.add_to_summaries(spark, route_summaries(late), path, str(tmp_path / "s3"))
    stored = spark.read.parquet(path)
    after = {r.day: bytes(r.summary) for r in stored.collect()}
    touched = {r[0] for r in late.select(F.to_date("tpep_pickup_datetime")).distinct().collect()}
    assert all(after[day] == summary for day, summary in before.items() if day not in touched)
    first, last = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
    exact = exact_routes(routes_by_day(spark, small_dir), first, last)
    assert abs(D.count_between(stored, first, last).first()[0] - exact) <= exact * 0.05
    assert D.count_between(stored, dt.date(1900, 1, 1), dt.date(1900, 1, 2)).first()[0] == 0


def test_null_is_a_value_of_its_own(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (None, None), (1, None)], "a int, b int")
    day = F.lit("2020-01-01").cast("date")
    assert D.count_between(D.daily_summaries(rows, day, ["a", "b"]), dt.date(2020, 1, 1),
                           dt.date(2020, 1, 1)).first()[0] == 3


def test_shares_follow_from_the_footers_of_the_copy(spark, medium_dir, tmp_path):
    path = str(tmp_path / "copy")
    shares = clustered_scan_shares(spark, medium_dir, path).collect()
    trips = spark.read.parquet(f"{medium_dir}/yellow_trips.parquet")
    copy = spark.read.parquet(path)
    assert copy.schema == trips.schema
    assert copy.exceptAll(trips).isEmpty() and copy.count() == trips.count()

    files = []
    for name in glob.glob(f"{path}/*.parquet"):
        with open(name, "rb") as f:
            size = len(f.read())
        meta = pq.read_metadata(name)
        assert meta.num_row_groups <= 1
        if meta.num_rows:
            stats = {c.path_in_schema: c.statistics for c in
                     (meta.row_group(0).column(i) for i in range(meta.num_columns))}
            files.append((size, stats["PULocationID"], stats["tpep_pickup_datetime"]))
    total = sum(f[0] for f in files)
    for column, place in (("PULocationID", 1), ("pickup_date", 2)):
        rows = [r for r in shares if r.filter_column == column]
        assert sum(r.num_trips for r in rows) == trips.count()
        assert sum(r.share_read for r in rows) / len(rows) < 0.4
        for row in rows:
            if place == 1:
                read = sum(f[0] for f in files if f[1].min <= int(row.filter_value) <= f[1].max)
            else:
                day = dt.date.fromisoformat(row.filter_value)
                read = sum(f[0] for f in files if f[2].min.date() <= day <= f[2].max.date())
            assert math.isclose(row.share_read, read / total), row
