"""Warehouse models: SQL equivalence on the sample tables and the edge cases by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.models import warehouse as wh
from farebox.plans import warehouse as W
from tests.compare import assert_same, plan_text

CASES = [
    ("stage_green", W.stage_green, W.STAGE_GREEN_SQL),
    ("stage_yellow", W.stage_yellow, W.STAGE_YELLOW_SQL),
    ("union_trips", W.union_trips, W.UNION_TRIPS_SQL),
    ("clean_trips", W.clean_trips, W.CLEAN_TRIPS_SQL),
    ("trip_fact", W.trip_fact, W.TRIP_FACT_SQL),
    ("zone_dimension", W.zone_dimension, W.ZONE_DIMENSION_SQL),
    ("vendor_dimension", W.vendor_dimension, W.VENDOR_DIMENSION_SQL),
    ("monthly_zone_revenue", W.monthly_zone_revenue, W.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES[3:], ids=[c[0] for c in CASES[3:]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _union_row(**kw):
    base = {c: None for c in S.names(S.UNION_COLUMNS)}
    base.update(vendor_id=1, pickup_location_id=1, service_type="Green",
                pickup_datetime=_ts("2020-01-01 10:00:00"))
    base.update(kw)
    return Row(**base)


def _union_frame(spark, rows):
    return spark.createDataFrame(rows, S.struct(S.UNION_COLUMNS))


def test_dedup_tie_break_is_partitioning_independent(spark):
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type int, description string")
    rows = [_union_row(dropoff_datetime=_ts("2020-01-01 10:05:00"), rate_code_id=r,
                       total_amount=Decimal(t)) for r, t in ((2, "5"), (1, "9"), (1, "3"))]
    rows.append(_union_row(dropoff_datetime=None, rate_code_id=9))
    for parts in (1, 3, 7):
        out = wh.clean_trips(_union_frame(spark, rows).repartition(parts), payments).collect()
        assert len(out) == 1
        assert out[0].dropoff_datetime is None and out[0].rate_code_id == 9
    rows = rows[:3]
    for parts in (1, 3):
        out = wh.clean_trips(_union_frame(spark, rows).repartition(parts), payments).collect()
        assert (out[0].rate_code_id, out[0].total_amount) == (1, Decimal("3"))


def test_payment_defaults(spark):
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type int, description string")
    rows = [_union_row(pickup_location_id=1, payment_type=None),
            _union_row(pickup_location_id=2, payment_type=7),
            _union_row(pickup_location_id=3, payment_type=1)]
    out = {r.pickup_location_id: (r.payment_type, r.payment_type_description)
           for r in wh.clean_trips(_union_frame(spark, rows), payments).collect()}
    assert out == {1: (0, "Unknown"), 2: (7, "Unknown"), 3: (1, "Credit card")}


def test_duration_counts_minute_boundaries(spark):
    from farebox.functions.time import duration_minutes
    df = spark.createDataFrame([(_ts("2020-01-01 00:00:50"), _ts("2020-01-01 00:01:10"))],
                               "a timestamp, b timestamp")
    row = df.select(duration_minutes("a", "b").alias("f"), duration_minutes("b", "a").alias("r")
                    ).first()
    assert (row.f, row.r) == (1, -1)


def test_unknown_zone_groups_with_unmatched(spark):
    zones = spark.createDataFrame([(1, "B", "Unknown Zone", "S")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type int, description string")
    rows = [_union_row(pickup_location_id=1, total_amount=Decimal("1")),
            _union_row(pickup_location_id=99, total_amount=Decimal("2"))]
    fact = wh.trip_fact(wh.clean_trips(_union_frame(spark, rows), payments), zones)
    mart = wh.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1
    assert mart[0].pickup_zone == "Unknown Zone" and mart[0].total_monthly_trips == 2


def test_yellow_defaults_and_green_nulls(spark, small_dir):
    out = W.union_trips(spark, small_dir)
    yellow = out.filter("service_type = 'Yellow'").select("trip_type", "ehail_fee").distinct()
    assert [tuple(r) for r in yellow.collect()] == [(1, Decimal("0E-9"))]
    assert out.filter("service_type = 'Green' AND ehail_fee IS NULL").count() > 0


def test_green_rate_code_text_is_lenient_and_yellow_strict(spark):
    green = spark.createDataFrame(
        [(1, "x", _ts("2020-01-01 00:00:00"))],
        "VendorID int, RatecodeID string, lpep_pickup_datetime timestamp")
    for name, kind in S.GREEN_COLUMNS:
        if name not in green.columns:
            green = green.withColumn(name, F.lit(None).cast(kind))
    assert wh.stage_green(green).first().rate_code_id is None
    yellow = green.withColumnRenamed("lpep_pickup_datetime", "tpep_pickup_datetime") \
        .withColumnRenamed("lpep_dropoff_datetime", "tpep_dropoff_datetime")
    with pytest.raises(Exception):
        wh.stage_yellow(yellow).collect()


def test_fact_contract_is_enforced(spark):
    df = spark.createDataFrame([(1,)], "trip_id int")
    with pytest.raises(wh.ContractViolation):
        wh.enforce_contract(df, S.TRIP_FACT_COLUMNS)


def test_lookups_are_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_text(W.build_trip_fact(spark, small_dir))
