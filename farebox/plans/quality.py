"""Full warehouse build with data tests, the quality report and the contract check.

``build_warehouse`` runs the models in dependency order: staged services become
views (re-read on use), clean trips, the fact (after its column contract passes),
both dimensions and the mart become stored tables. The data tests then read the
stored tables, and the report is written beside them.

Run from the command line to get a failing exit status when any test fails::

    python -m farebox.plans.quality --data-dir <tables>

The run folder is created below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas as S
from farebox.models import warehouse as wh
from farebox.operators import quality as Q
from farebox.plans.common import run_dir, table
from farebox.plans.loads import loaded_fhv
from farebox.plans.warehouse import (CLEAN_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL,
                                     STAGE_GREEN_SQL, STAGE_YELLOW_SQL, TRIP_FACT_SQL,
                                     VENDOR_DIMENSION_SQL, ZONE_DIMENSION_SQL, build_trip_fact)

SERVICES = ["Green", "Yellow"]


@dataclass
class Warehouse:
    """Where one build stored its models, and the stored models themselves."""
    work: str
    stage_green: DataFrame
    stage_yellow: DataFrame
    stage_fhv: DataFrame
    clean_trips: DataFrame
    trip_fact: DataFrame
    zone_dimension: DataFrame
    vendor_dimension: DataFrame
    monthly_zone_revenue: DataFrame
    payment_types: DataFrame


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_warehouse(spark: SparkSession, data_dir: str, work: str | None = None) -> Warehouse:
    """Build every model, storing the tables below ``work`` (a fresh run folder by default)."""
    work = work or run_dir(spark, "warehouse")
    green = wh.stage_green(table(spark, data_dir, "green_trips"))
    yellow = wh.stage_yellow(table(spark, data_dir, "yellow_trips"))
    fhv = wh.stage_fhv(loaded_fhv(spark, data_dir))
    for name, view in (("stage_green", green), ("stage_yellow", yellow), ("stage_fhv", fhv)):
        view.createOrReplaceTempView(name)
    payments = table(spark, data_dir, "payment_types")
    zones = table(spark, data_dir, "taxi_zones")
    clean = _store(wh.clean_trips(wh.union_trips(green, yellow), payments),
                   f"{work}/clean_trips")
    fact = wh.enforce_contract(wh.trip_fact(clean, zones), S.TRIP_FACT_COLUMNS)
    fact = wh.enforce_contract(_store(fact, f"{work}/trip_fact"), S.TRIP_FACT_COLUMNS)
    zone_dim = _store(wh.zone_dimension(zones), f"{work}/zone_dimension")
    vendor_dim = _store(wh.vendor_dimension(fact), f"{work}/vendor_dimension")
    mart = _store(wh.monthly_zone_revenue(fact), f"{work}/monthly_zone_revenue")
    return Warehouse(work, green, yellow, fhv, clean, fact, zone_dim, vendor_dim, mart, payments)


def warehouse_tests(w: Warehouse) -> list[Q.DataTest]:
    """The warehouse's 33 declared data tests."""
    T = Q.DataTest
    tests = []
    for name, frame in (("stage_green", w.stage_green), ("stage_yellow", w.stage_yellow)):
        tests += [T(name, frame, Q.NOT_NULL, ["vendor_id"]),
                  T(name, frame, Q.NOT_NULL, ["pickup_datetime"])]
    for name, frame in (("clean_trips", w.clean_trips), ("trip_fact", w.trip_fact)):
        tests += [T(name, frame, Q.UNIQUE, ["trip_id"])]
        tests += [T(name, frame, Q.NOT_NULL, [c]) for c in
                  ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")]
        tests += [T(name, frame, Q.ACCEPTED, ["service_type"], SERVICES)]
    for col in ("pickup_location_id", "dropoff_location_id"):
        tests.append(T("trip_fact", w.trip_fact, Q.RELATIONSHIPS, [col],
                       parent=w.zone_dimension, parent_key="location_id"))
    for name, frame, key in (("zone_dimension", w.zone_dimension, "location_id"),
                             ("vendor_dimension", w.vendor_dimension, "vendor_id"),
                             ("payment_types", w.payment_types, "payment_type")):
        tests += [T(name, frame, Q.UNIQUE, [key]), T(name, frame, Q.NOT_NULL, [key])]
    mart = w.monthly_zone_revenue
    tests += [T("monthly_zone_revenue", mart, Q.NOT_NULL, [c]) for c in
              ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
               "total_monthly_trips")]
    tests += [T("monthly_zone_revenue", mart, Q.ACCEPTED, ["service_type"], SERVICES),
              T("monthly_zone_revenue", mart, Q.UNIQUE_COMBINATION,
                ["pickup_zone", "revenue_month", "service_type"])]
    return tests


def run_warehouse_tests(w: Warehouse, fail: bool = False) -> DataFrame:
    """Run the data tests, write the report next to the models, and read it back.

    With ``fail``, a failing test raises ``DataTestFailure`` after the report is written.
    """
    report = _store(Q.run_tests(warehouse_tests(w)), f"{w.work}/quality_report")
    if fail:
        failed = Q.failed_tests(report)
        if failed:
            raise Q.DataTestFailure(failed)
    return report


def warehouse_build(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Build all models and run all data tests; return the mart as written.

    The report is always written; with ``fail`` the run ends in ``DataTestFailure``
    when any test fails (the command line always sets it).
    """
    w = build_warehouse(spark, data_dir)
    run_warehouse_tests(w, fail=fail)
    return w.monthly_zone_revenue


def fact_quality_report(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Failures and status of each of the 33 data tests over a fresh build."""
    return run_warehouse_tests(build_warehouse(spark, data_dir), fail=fail)


def fact_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's column names and types against its declared contract; no trip is read."""
    return Q.check_contract(build_trip_fact(spark, data_dir), S.TRIP_FACT_COLUMNS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Build the warehouse and run its data tests")
    parser.add_argument("--data-dir", required=True, help="folder of <table>.parquet inputs")
    args = parser.parse_args(argv)
    from farebox.session import build_session
    spark = build_session("warehouse-build")
    try:
        warehouse_build(spark, args.data_dir, fail=True)
    except Q.DataTestFailure as err:
        print(err, file=sys.stderr)
        return 1
    return 0


# ---------------------------------------------------------------------------
# The report in SQL over the raw tables (DuckDB dialect).

def _nn(model: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, 'not_null' AS test, '{col}' AS column_name, "
            f"CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures FROM {model}")


def _uq(model: str, cols: str, test: str = "unique") -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols.split(","))
    return (f"SELECT '{model}', '{test}', '{cols}', CAST(COUNT(*) AS BIGINT) FROM "
            f"(SELECT {cols} FROM {model} WHERE {present} GROUP BY {cols} HAVING COUNT(*) > 1)")


def _acc(model: str) -> str:
    return (f"SELECT '{model}', 'accepted_values', 'service_type', CAST(COUNT(*) FILTER "
            f"(WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow')) "
            f"AS BIGINT) FROM {model}")


def _rel(col: str) -> str:
    return (f"SELECT 'trip_fact', 'relationships', '{col}', CAST(COUNT(*) AS BIGINT) FROM "
            f"trip_fact WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT location_id FROM zone_dimension WHERE location_id IS NOT NULL)")


_TESTS_SQL = [
    _nn("stage_green", "vendor_id"), _nn("stage_green", "pickup_datetime"),
    _nn("stage_yellow", "vendor_id"), _nn("stage_yellow", "pickup_datetime"),
]
for _m in ("clean_trips", "trip_fact"):
    _TESTS_SQL += [_uq(_m, "trip_id")] + [_nn(_m, c) for c in (
        "trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")] + [_acc(_m)]
_TESTS_SQL += [_rel("pickup_location_id"), _rel("dropoff_location_id")]
for _m, _k in (("zone_dimension", "location_id"), ("vendor_dimension", "vendor_id"),
               ("payment_types", "payment_type")):
    _TESTS_SQL += [_uq(_m, _k), _nn(_m, _k)]
_TESTS_SQL += [_nn("monthly_zone_revenue", c) for c in (
    "pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
    "total_monthly_trips")]
_TESTS_SQL += [_acc("monthly_zone_revenue"),
               _uq("monthly_zone_revenue", "pickup_zone,revenue_month,service_type",
                   "unique_combination")]

FACT_QUALITY_REPORT_SQL = f"""
WITH stage_green AS ({STAGE_GREEN_SQL}),
stage_yellow AS ({STAGE_YELLOW_SQL}),
clean_trips AS ({CLEAN_TRIPS_SQL}),
trip_fact AS ({TRIP_FACT_SQL}),
zone_dimension AS ({ZONE_DIMENSION_SQL}),
vendor_dimension AS ({VENDOR_DIMENSION_SQL}),
monthly_zone_revenue AS ({MONTHLY_ZONE_REVENUE_SQL}),
r AS ({' UNION ALL '.join(_TESTS_SQL)})
SELECT model, test, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM r
"""

WAREHOUSE_BUILD_SQL = MONTHLY_ZONE_REVENUE_SQL


if __name__ == "__main__":
    sys.exit(main())
