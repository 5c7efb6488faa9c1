"""Scorecard of the monthly trip files, extended month by month.

Two tables are kept, both partitioned by file month: the scorecard itself, and the keys of the
trips that each month sent, which tell whether a later file sends them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.operators.merge import in_values, partition_values, read_if_exists
from farebox.plans.common import run_dir, table
from farebox.sinks.files import rebalance

# A trip is sent again if an earlier month's file of its service has these values.
TRIP_KEY = ["service", "vendor", "pickup", "dropoff", "pickup_location", "dropoff_location"]
CHECKS = ["no_vendor", "unknown_zone", "other_month", "ends_early", "repeats", "resent"]


def sent_trips(trips: DataFrame, service: str) -> DataFrame:
    """One row per trip key and file, with its number of rows and of exact repeats.

    Equal rows are counted before they are shuffled, so a row repeated very often costs no more
    than others.
    """
    pickup, dropoff = S.SERVICE_TIMES[service]
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    different = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    return (different
            .groupBy(F.lit(service).alias("service"), F.col("VendorID").alias("vendor"),
                     F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"),
                     F.col("PULocationID").alias("pickup_location"),
                     F.col("DOLocationID").alias("dropoff_location"), "source_file")
            .agg(F.sum("copies").alias("num_rows"),
                 F.sum(F.col("copies") - 1).alias("repeats"))
            .withColumns({"file_month": month, "pickup_date": F.to_date("pickup")}))


def judge_files(sent: DataFrame, known: DataFrame | None, zones: DataFrame) -> DataFrame:
    """Scorecard rows of the files in ``sent``; ``known`` holds the trip keys of earlier months."""
    judged = sent.withColumn("first_month", F.col("file_month"))
    if known is not None:
        judged = judged.unionByName(known.select(*TRIP_KEY, F.col("file_month").alias("first_month")),
                                    allowMissingColumns=True)
    # A key has one row per file at most.
    judged = (judged.withColumn("first_month",
                                F.min("first_month").over(Window.partitionBy(*TRIP_KEY)))
              .filter("source_file IS NOT NULL"))
    for side in ("pickup", "dropoff"):
        known_zone = zones.select(F.col("LocationID").alias(f"{side}_location"),
                                  F.lit(True).alias(f"{side}_known")).distinct()
        judged = judged.join(known_zone, f"{side}_location", "left")
    applies = {
        "no_vendor": F.col("vendor").isNull(),
        "unknown_zone": F.col("pickup_known").isNull() | F.col("dropoff_known").isNull(),
        "other_month": F.trunc("pickup", "month") != F.col("file_month"),
        "ends_early": F.col("dropoff") < F.col("pickup"),
        "resent": F.col("file_month") > F.col("first_month"),
    }
    counts = {name: F.sum(F.when(rule, F.col("num_rows")).otherwise(0))
              for name, rule in applies.items()}
    counts["repeats"] = F.sum("repeats")
    return judged.groupBy("source_file", "file_month").agg(
        F.sum("num_rows").alias("num_rows"), *[counts[name].alias(name) for name in CHECKS])


def replace_months(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_month").parquet(path))


def extend_scorecard(spark: SparkSession, trips: dict[str, DataFrame], zones: DataFrame,
                     folder: str) -> DataFrame:
    """Judge new monthly files and store their rows; return the whole scorecard.

    ``trips`` maps a service to the rows of its new files. Only these are checked. Of earlier
    months the job reads the trip keys with pickup days that the new files have. Months are loaded
    in order, all files of a month together; the newest may be loaded again, which replaces it.
    An older one fails the job, as later files were judged without it.
    """
    card, keys = f"{folder}/scorecard", f"{folder}/sent_trips"
    staging = f"{folder}/staging/{uuid.uuid4().hex}"
    new = None
    for service, rows in trips.items():
        part = sent_trips(rows, service)
        new = part if new is None else new.unionByName(part)
    new.write.parquet(staging)
    new = spark.read.parquet(staging)
    stored, known = read_if_exists(spark, card), read_if_exists(spark, keys)
    if stored is not None:
        first = new.agg(F.min("file_month")).first()[0]
        newest = stored.agg(F.max("file_month")).first()[0]
        if first is not None and newest is not None and first < newest:
            raise ValueError(f"files of {first:%Y-%m} come after those of {newest:%Y-%m}")
        # Sorted by day in its files, the table is read only where the new files' days are.
        known = known.filter((F.col("file_month") < F.lit(first))
                             & in_values("pickup_date", partition_values(new, "pickup_date")))
    replace_months(judge_files(new, known, zones), card)
    sent = new.select(*TRIP_KEY, "pickup_date", "file_month").distinct()
    replace_months(rebalance(sent, ["file_month"]).sortWithinPartitions("file_month", "pickup_date"),
                   keys)
    return spark.read.parquet(card)


def monthly_file_scorecard(spark: SparkSession, data_dir: str, folder: str | None = None
                           ) -> DataFrame:
    """One row per monthly file of yellow and green trips, with how many rows fail each check.

    The checks: no vendor, a location outside the zone table, a pickup outside the file's month,
    a drop-off before the pickup, exact repeats in the file, and trips that an earlier month sent.
    """
    trips = {s: table(spark, data_dir, f"{s}_trips") for s in ("yellow", "green")}
    card = extend_scorecard(spark, trips, table(spark, data_dir, "taxi_zones"),
                            folder or run_dir(spark, "monthly_file_scorecard"))
    return card.select("source_file", "num_rows", *CHECKS)


MONTHLY_FILE_SCORECARD_SQL = """
WITH trips AS (
    SELECT 'yellow' AS service, source_file, VendorID AS vendor, tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS dropoff_location
    FROM yellow_trips
    UNION ALL
    SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
           PULocationID, DOLocationID
    FROM green_trips
), dated AS (
    SELECT *, regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS file_month FROM trips
), ranked AS (
    SELECT *, min(file_month) OVER (
        PARTITION BY service, vendor, pickup, dropoff, pu, dropoff_location) AS first_month
    FROM dated
), different AS (
    SELECT source_file, count(*) AS num FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL
    UNION ALL
    SELECT source_file, count(*) FROM (SELECT DISTINCT * FROM green_trips) GROUP BY ALL
)
SELECT source_file, count(*) AS num_rows,
       count(*) FILTER (vendor IS NULL) AS no_vendor,
       count(*) FILTER (pu NOT IN (SELECT LocationID FROM taxi_zones)
                        OR dropoff_location NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_zone,
       count(*) FILTER (strftime(pickup, '%Y-%m') <> file_month) AS other_month,
       count(*) FILTER (dropoff < pickup) AS ends_early,
       count(*) - any_value(num) AS repeats,
       count(*) FILTER (file_month > first_month) AS resent
FROM ranked JOIN different USING (source_file)
GROUP BY source_file
"""
