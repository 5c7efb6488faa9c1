"""The warehouse built from raw monthly CSV files, and an account of what became of their lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.models import warehouse as wh
from farebox.operators.merge import path_exists
from farebox.operators.relational import union_all
from farebox.plans import loads as LD
from farebox.plans.common import run_dir, table
from farebox.plans.warehouse import MONTHLY_ZONE_REVENUE_SQL
from farebox.sinks.tables import ensure_table
from farebox.sources import csv_lines as L

SERVICES = ("green", "yellow")


def load_history(spark: SparkSession, data_dir: str, work: str) -> dict[str, DataFrame]:
    """Load all monthly files into one raw table per service and pickup month, kept in ``work``.

    With the same ``work`` again, only files and fingerprints not loaded before add rows.
    """
    lines = table(spark, data_dir, "trip_csv_lines")
    raw = {}
    for service in SERVICES:
        name = re.sub(r"\W", "_", f"raw_{service}_{work.rsplit('/', 1)[-1]}")
        layout = LD.raw_layout(service, False, True) + [("pickup_month", "date")]
        ensure_table(spark, name, layout, f"{work}/{name}", ["pickup_month"], LD.RAW_COMMENTS)
        if path_exists(spark, f"{work}/{name}"):
            # The catalog may be new while the folder holds the months of earlier runs.
            spark.catalog.recoverPartitions(name)
        files = (F.col("file_name").startswith(f"{service}_tripdata_")
                 & F.col("file_name").rlike(L.FILE_NAME_PATTERN))
        LD.load_files(spark, lines, files, service, name, work, ids_as_text=False,
                      fields=LD.WAREHOUSE_FINGERPRINT_FIELDS[service], binary=True,
                      partition_by="pickup_month")
        raw[service] = spark.table(name)
    return raw


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def files_to_revenue_mart(spark: SparkSession, data_dir: str, work: str | None = None
                          ) -> DataFrame:
    """Monthly revenue per pickup zone and service, from the raw CSV files alone.

    Loads the files, then stores the trip fact and the mart built from the raw tables. Give the
    ``work`` folder of an earlier run to add only what is new.
    """
    work = work or run_dir(spark, "files_to_revenue_mart")
    raw = load_history(spark, data_dir, work)
    unioned = wh.union_trips(wh.stage_green(raw["green"]), wh.stage_yellow(raw["yellow"]))
    clean = wh.clean_trips(unioned, table(spark, data_dir, "payment_types"))
    fact = stored(wh.trip_fact(clean, table(spark, data_dir, "taxi_zones")), f"{work}/trip_fact")
    return stored(wh.monthly_zone_revenue(fact), f"{work}/monthly_zone_revenue")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the data lines of each monthly file: each line counts in one column.

    A line is blank, rejected, already loaded from an earlier file, without a vendor, a duplicate
    of a trip that stays, or in the trip fact.
    """
    work = run_dir(spark, "load_reconciliation")
    raw = load_history(spark, data_dir, work)
    per_file = [table(spark, data_dir, "trip_csv_lines").groupBy("file_name").agg(
        F.count_if(F.col("line_number") > 1).alias("data_lines"))]
    for service in SERVICES:
        checked = spark.read.parquet(f"{work}/staging/{service}")
        per_file.append(checked.groupBy("file_name").agg(
            F.count_if(F.col("problem") == L.PROBLEM_EMPTY).alias("blank_lines"),
            F.count_if(F.col("problem").isin(L.PROBLEM_MISSING, L.PROBLEM_BAD))
            .alias("rejected_lines")))
        per_file.append(raw[service].groupBy(F.col("filename").alias("file_name")).agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(F.col("VendorID").isNull()).alias("no_vendor")))
    keep = ("filename",)
    trips = wh.surviving_trips(wh.union_trips(
        wh.stage_green(raw["green"], keep), wh.stage_yellow(raw["yellow"], keep), keep), keep)
    per_file.append(trips.groupBy(F.col("filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("in_fact")))
    counted = ["data_lines", "blank_lines", "rejected_lines", "loaded", "no_vendor", "in_fact"]
    totals = union_all(per_file, allow_missing=True).groupBy("file_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])
    return totals.select(
        "file_name", "data_lines", "blank_lines", "rejected_lines",
        F.expr("data_lines - blank_lines - rejected_lines - loaded").alias("already_loaded"),
        "no_vendor", F.expr("loaded - no_vendor - in_fact").alias("duplicates"), "in_fact")


def _history_sql(service: str) -> str:
    files = [f"{service}_tripdata_{y}-{m:02d}.csv" for y in (2019, 2020) for m in range(1, 13)]
    return LD.loaded_sql(service, files, LD.WAREHOUSE_FINGERPRINT_FIELDS[service], True, False)


FILES_TO_REVENUE_MART_SQL = f"""
WITH green_trips AS ({_history_sql("green")}), yellow_trips AS ({_history_sql("yellow")})
SELECT * FROM ({MONTHLY_ZONE_REVENUE_SQL})
"""
