"""Reports over the raw trip tables and the revenue mart.

Parameters default to the values the analysts ask about; every job also accepts its
own. Filters on pickup time are written as timestamp ranges so they reach the
Parquet scan, and every aggregate runs partially before its shuffle, so a hot pickup
location adds at most one row per map task to the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.codes import base_code, upper_label
from farebox.functions.time import (calendar_date, duration_hours, hour_start, in_month,
                                    month_start, on_dates, ts_literal)
from farebox.models import warehouse as wh
from farebox.operators.relational import (compare_side_by_side, number_rows, top_k,
                                          union_all, union_common)
from farebox.plans.common import prepare, run_dir, table
from farebox.plans.warehouse import MONTHLY_ZONE_REVENUE_SQL, build_trip_fact
from farebox.sinks.files import write_partitioned, write_single_file
from farebox.sources.tables import table_path

# ---------------------------------------------------------------------------
# Counts


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per service over green and yellow, repeats and NULL vendors included."""
    parts = [table(spark, data_dir, f"{s}_trips").agg(F.count(F.lit(1)).alias("num_trips"))
             .select(F.lit(s).alias("service_type"), "num_trips") for s in ("green", "yellow")]
    return parts[0].unionByName(parts[1])


# Trip table, pickup time and pickup location of each service.
PICKUPS = {"yellow": ("yellow_trips", "tpep_pickup_datetime", "PULocationID"),
           "green": ("green_trips", "lpep_pickup_datetime", "PULocationID"),
           "fhv": ("fhv_trips", "pickup_datetime", "PUlocationID"),
           "high_volume": ("fhvhv_trips", "pickup_datetime", "PULocationID")}


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of all raw trips per pickup borough and month.

    Trips are counted per location before zones are looked up, so the join and the shares work
    on a few rows per location and month. Trips without a known location are 'Unknown'.
    """
    per_location = union_all([
        table(spark, data_dir, name)
        .groupBy(F.col(location).alias("LocationID"),
                 F.trunc(pickup, "month").alias("trip_month"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
        .withColumn("service_type", F.lit(service))
        for service, (name, pickup, location) in PICKUPS.items()])
    boroughs = table(spark, data_dir, "taxi_zones").select("LocationID", "Borough")
    counts = (per_location.join(boroughs, "LocationID", "left")
              .groupBy(F.coalesce("Borough", F.lit("Unknown")).alias("pickup_borough"),
                       "trip_month", "service_type")
              .agg(F.sum("num_trips").alias("num_trips")))
    all_services = F.sum("num_trips").over(Window.partitionBy("pickup_borough", "trip_month"))
    return counts.withColumn("share", F.col("num_trips") / all_services)


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2020-03-15") -> DataFrame:
    """Yellow trips whose pickup falls on one UTC calendar day."""
    trips = table(spark, data_dir, "yellow_trips")
    return (trips.filter(on_dates("tpep_pickup_datetime", day))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def short_trip_count(spark: SparkSession, data_dir: str, month: str = "2019-11",
                     max_miles: float = 1.0) -> DataFrame:
    """Green trips in a month of at most ``max_miles`` (zero included, NULL excluded)."""
    trips = table(spark, data_dir, "green_trips")
    return (trips.filter(in_month("lpep_pickup_datetime", month)
                         & (F.col("trip_distance") <= F.lit(max_miles)))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero."""
    trips = table(spark, data_dir, "yellow_trips")
    return trips.filter(F.col("fare_amount") == F.lit(0.0)).agg(
        F.count(F.lit(1)).alias("num_trips"))


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yellow rows, and those with a passenger count."""
    trips = table(spark, data_dir, "yellow_trips")
    return trips.agg(F.count(F.lit(1)).alias("num_rows"),
                     F.count("passenger_count").alias("num_with_passengers"))


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct pickup location ids in the yellow trips."""
    trips = table(spark, data_dir, "yellow_trips")
    return trips.agg(F.count_distinct("PULocationID").alias("num_locations"))


def approx_daily_pickup_zones(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pickup locations per pickup day (HyperLogLog++ sketches).

    Each task keeps one fixed-size sketch per day and the shuffle merges sketches, so
    the cost does not grow with the number of distinct locations. ``rsd`` 0.01 keeps
    the estimate well inside 5% of the exact count.
    """
    trips = table(spark, data_dir, "yellow_trips")
    return (trips.groupBy(calendar_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct("PULocationID", rsd).cast("bigint")
                 .alias("approx_locations")))


# ---------------------------------------------------------------------------
# Rankings


def longest_trips(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` longest yellow trips by duration in hours."""
    trips = table(spark, data_dir, "yellow_trips").select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime",
        duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))
    order = [F.col("trip_duration").desc_nulls_last(), F.col("tpep_pickup_datetime").asc(),
             F.col("tpep_dropoff_datetime").asc()]
    return top_k(trips, order, k)


def least_frequent_zones(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` pickup zone names with the fewest yellow trips.

    Trips are counted per location first, then labelled; unmatched locations form
    one NULL group and zones without trips are absent.
    """
    per_location = (table(spark, data_dir, "yellow_trips")
                    .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n")))
    zones = table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias("PULocationID"), "Zone")
    labelled = per_location.join(zones, "PULocationID", "left")
    per_zone = labelled.groupBy("Zone").agg(F.sum("n").cast("bigint").alias("num_trips"))
    order = [F.col("num_trips").asc(), F.col("Zone").asc_nulls_last()]
    return top_k(per_zone, order, k).select("position", "Zone", "num_trips")


def longest_distance_by_day(spark: SparkSession, data_dir: str,
                            below_miles: float = 100.0) -> DataFrame:
    """Largest green distance under ``below_miles`` per pickup day, ranked longest first."""
    trips = table(spark, data_dir, "green_trips")
    per_day = (trips.filter(F.col("trip_distance") < F.lit(below_miles))
               .groupBy(calendar_date("lpep_pickup_datetime").alias("pickup_date"))
               .agg(F.max("trip_distance").alias("max_distance")))
    return number_rows(per_day, [F.col("max_distance").desc(), F.col("pickup_date").asc()])


def top_pickup_zone(spark: SparkSession, data_dir: str, day: str = "2019-11-18") -> DataFrame:
    """Pickup zone with the largest summed green total amount on one day."""
    trips = table(spark, data_dir, "green_trips").filter(on_dates("lpep_pickup_datetime", day))
    per_location = trips.groupBy("PULocationID").agg(F.sum("total_amount").alias("sum_amount"))
    zones = table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias("PULocationID"), "Zone")
    matched = per_location.join(zones, "PULocationID")
    order = [F.col("sum_amount").desc(), F.col("PULocationID").asc()]
    return top_k(matched, order, 1).select("PULocationID", "Zone", "sum_amount")


def top_tip_dropoff(spark: SparkSession, data_dir: str, month: str = "2019-11",
                    pickup_zone: str | None = None) -> DataFrame:
    """Drop-off zone of the largest single tip among green trips from one pickup zone.

    Without ``pickup_zone`` the zone is that of the busiest pickup location of the
    month (ties to the smaller id). Both ends must have a zone.
    """
    trips = table(spark, data_dir, "green_trips").filter(in_month("lpep_pickup_datetime", month))
    zones = table(spark, data_dir, "taxi_zones")
    if pickup_zone is None:
        busiest = top_k(trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n")),
                        [F.col("n").desc(), F.col("PULocationID").asc()], 1)
        target = busiest.join(zones.select(F.col("LocationID").alias("PULocationID"),
                                           F.col("Zone").alias("target_zone")), "PULocationID").select("target_zone")
    else:
        target = trips.sparkSession.createDataFrame([(pickup_zone,)], "target_zone string")
    pz = zones.select(F.col("LocationID").alias("PULocationID"),
                      F.col("Zone").alias("pickup_zone_name"))
    dz = zones.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    matched = (trips.filter(F.col("tip_amount").isNotNull()).join(pz, "PULocationID")
               .join(dz, "DOLocationID"))
    chosen = matched.join(F.broadcast(target),
                          matched["pickup_zone_name"] == target["target_zone"], "inner")
    per_zone = chosen.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, [F.col("max_tip").desc(), F.col("dropoff_zone").asc()], 1).select(
        "dropoff_zone", "max_tip")


# ---------------------------------------------------------------------------
# The revenue mart, asked again


def best_zone_of_year(spark: SparkSession, data_dir: str, service_type: str = "Green",
                      year: int = 2019) -> DataFrame:
    """Pickup zone with the highest yearly revenue for one service, from the mart."""
    mart = wh.monthly_zone_revenue(build_trip_fact(spark, data_dir))
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    yearly = (mart.filter((F.col("service_type") == service_type)
                          & (F.col("revenue_month") >= F.lit(start))
                          & (F.col("revenue_month") < F.lit(end)))
              .groupBy("pickup_zone")
              .agg(F.sum("revenue_monthly_total_amount").alias("yearly_revenue")))
    return top_k(yearly, [F.col("yearly_revenue").desc(), F.col("pickup_zone").asc()], 1).select(
        "pickup_zone", "yearly_revenue")


def monthly_trip_total(spark: SparkSession, data_dir: str, service_type: str = "Green",
                       revenue_month: str = "2019-10-01") -> DataFrame:
    """Trips of one service in one month, summed from the mart; 0 if none."""
    mart = wh.monthly_zone_revenue(build_trip_fact(spark, data_dir))
    month = dt.date.fromisoformat(revenue_month)
    return (mart.filter((F.col("service_type") == service_type)
                        & (F.col("revenue_month") == F.lit(month)))
            .agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint")
                 .alias("num_trips")))


# ---------------------------------------------------------------------------
# Hourly and monthly revenue reports over raw trips

HOURLY_SINCE = "2020-01-01 00:00:00"


def _hourly(trips: DataFrame, pickup: str, since: str) -> DataFrame:
    return (trips.filter(F.col(pickup) >= ts_literal(since))
            .groupBy(hour_start(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
            .agg(F.sum("total_amount").alias("amount"),
                 F.count(F.lit(1)).alias("number_records")))


def hourly_revenue_by_service(spark: SparkSession, data_dir: str,
                              since: str = HOURLY_SINCE) -> dict[str, DataFrame]:
    """Lazy hourly revenue per pickup location for each service."""
    return {
        "green": _hourly(table(spark, data_dir, "green_trips"), "lpep_pickup_datetime", since),
        "yellow": _hourly(table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", since),
    }


def hourly_zone_revenue(spark: SparkSession, data_dir: str,
                        since: str = HOURLY_SINCE) -> DataFrame:
    """Revenue and trip count per pickup hour and location, one written report per service."""
    base = run_dir(spark, "hourly_zone_revenue")
    parts = []
    for service, report in hourly_revenue_by_service(spark, data_dir, since).items():
        path = f"{base}/{service}"
        report.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(service).alias("service"), "*"))
    return parts[0].unionByName(parts[1])


def compare_services(spark: SparkSession, data_dir: str,
                     since: str = HOURLY_SINCE) -> DataFrame:
    """Green and yellow hourly revenue side by side (lazy); a missing side stays NULL."""
    reports = hourly_revenue_by_service(spark, data_dir, since)
    return compare_side_by_side(reports["green"], reports["yellow"], ["hour", "zone"],
                                "green_", "yellow_")


def hourly_service_comparison(spark: SparkSession, data_dir: str,
                              since: str = HOURLY_SINCE) -> DataFrame:
    """Write the side-by-side hourly report and read it back."""
    path = f"{run_dir(spark, 'hourly_service_comparison')}/report"
    compare_services(spark, data_dir, since).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_hourly_revenue(spark: SparkSession, data_dir: str,
                            since: str = HOURLY_SINCE) -> DataFrame:
    """The hourly comparison with borough and zone names; locations without a zone dropped.

    The lookup's columns are renamed before the join, so the report's integer
    ``zone`` and the lookup's ``Zone`` name never collide.
    """
    zones = table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias("zone"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"))
    labelled = compare_services(spark, data_dir, since).join(zones, "zone")
    return labelled.select("hour", "zone", "borough", "zone_name", "green_amount",
                           "green_number_records", "yellow_amount", "yellow_number_records")


REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def monthly_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per (pickup location, month, service) over raw trips: eight sums and two means.

    The services are aligned on their shared columns (pickup and drop-off under
    common names) and tagged 'green' and 'yellow'.
    """
    g = green.withColumnsRenamed({"lpep_pickup_datetime": "pickup_datetime",
                                  "lpep_dropoff_datetime": "dropoff_datetime"})
    y = yellow.withColumnsRenamed({"tpep_pickup_datetime": "pickup_datetime",
                                   "tpep_dropoff_datetime": "dropoff_datetime"})
    trips = union_common([g, y], tags=["green", "yellow"], tag_column="service_type")
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start("pickup_datetime").alias("revenue_month"),
                          "service_type")
            .agg(*[F.sum(src).alias(dst) for src, dst in REVENUE_SUMS],
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def run_revenue_report(spark: SparkSession, green_path: str, yellow_path: str,
                       output_path: str, replace: bool = False) -> DataFrame:
    """The batch report job: read both services, aggregate, write one file, read it back.

    With ``replace`` an earlier report at ``output_path`` is replaced; otherwise an
    existing path fails the job.
    """
    report = monthly_revenue(spark.read.parquet(green_path), spark.read.parquet(yellow_path))
    write_single_file(report, output_path, mode="overwrite" if replace else "errorifexists")
    return spark.read.parquet(output_path)


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup location id and service, written as a single-file report."""
    prepare(spark)
    out = f"{run_dir(spark, 'monthly_revenue_report')}/report"
    return run_revenue_report(spark, table_path(data_dir, "green_trips"),
                              table_path(data_dir, "yellow_trips"), out, replace=True)


def service_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-aggregate the written monthly report by upper-cased service label.

    The monthly average distances are summed as they are, deliberately unweighted.
    """
    report = monthly_revenue_report(spark, data_dir)
    rolled = (report.groupBy(upper_label("service_type").alias("service_type_fmt"))
              .agg(F.sum("avg_monthly_trip_distance").alias("sum_avg_trip_distance")))
    return number_rows(rolled, [F.col("service_type_fmt").desc()])


# ---------------------------------------------------------------------------
# Loading and source checks


def rows_by_source_file(spark: SparkSession, data_dir: str,
                        pattern: str = "%_tripdata_2020%") -> DataFrame:
    """Rows per (service, source file) matching a SQL LIKE pattern, plus service totals.

    '_' matches one character and '%' any run; matching is case-sensitive. Totals
    carry a NULL ``source_file``.
    """
    files = union_common([
        table(spark, data_dir, f"{s}_trips").select(F.lit(s).alias("service"), "source_file")
        for s in ("yellow", "green")])
    matched = files.filter(F.col("source_file").like(pattern))
    rolled = (matched.rollup("service", "source_file")
              .agg(F.count(F.lit(1)).alias("num_rows"), F.grouping_id().alias("_level")))
    return rolled.filter(F.col("_level") < 3).select("service", "source_file", "num_rows")


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off ids in raw trips with no zone in the lookup, with row counts.

    The anti join against the broadcast lookup runs before the aggregate, so the
    matched majority (including any hot location) never reaches the shuffle.
    """
    zones = table(spark, data_dir, "taxi_zones").select(F.col("LocationID").alias("location_id"))
    parts = []
    for service in ("yellow", "green"):
        trips = table(spark, data_dir, f"{service}_trips")
        parts.append(trips.select(
            F.lit(service).alias("service"),
            F.expr("stack(2, 'pickup', PULocationID, 'dropoff', DOLocationID) "
                   "AS (role, location_id)")))
    ids = parts[0].unionByName(parts[1]).filter(F.col("location_id").isNotNull())
    unmatched = ids.join(zones, "location_id", "left_anti")
    return unmatched.groupBy("service", "role", "location_id").agg(
        F.count(F.lit(1)).alias("num_rows"))


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: str = "2021-01-01 12:00:00",
                     warn_after_hours: float = 24.0,
                     error_after_hours: float = 48.0) -> DataFrame:
    """Age of the newest pickup of each raw source at ``as_of``, with a status.

    'error' beyond ``error_after_hours``, 'warn' beyond ``warn_after_hours``, else
    'pass'. Only ``as_of`` and the data decide; the clock is never read.
    """
    parts = []
    for source, pickup in (("yellow_trips", "tpep_pickup_datetime"),
                           ("green_trips", "lpep_pickup_datetime")):
        parts.append(table(spark, data_dir, source).agg(F.max(pickup).alias("max_pickup"))
                     .select(F.lit(source).alias("source"), "max_pickup"))
    newest = parts[0].unionByName(parts[1])
    age = ((F.unix_micros(ts_literal(as_of)) - F.unix_micros(F.col("max_pickup")))
           / F.lit(3_600_000_000.0))
    return (newest.withColumn("age_hours", age)
            .withColumn("status",
                        F.when(F.col("age_hours") > error_after_hours, F.lit("error"))
                        .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
                        .otherwise(F.lit("pass"))))


def base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code and trip count per distinct dispatching base number (text kept exactly)."""
    trips = table(spark, data_dir, "fhv_trips").filter(F.col("dispatching_base_num").isNotNull())
    counted = trips.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("num_trips"))
    return counted.select("dispatching_base_num",
                          base_code("dispatching_base_num").alias("base_code"), "num_trips")


def distinct_vendors(trips: DataFrame, date_col: str, first: str, last: str) -> DataFrame:
    return (trips.filter((F.col(date_col) >= F.lit(dt.date.fromisoformat(first)))
                         & (F.col(date_col) <= F.lit(dt.date.fromisoformat(last))))
            .select("VendorID").distinct())


def vendors_in_period(spark: SparkSession, data_dir: str, first: str = "2020-03-01",
                      last: str = "2020-03-15") -> DataFrame:
    """Distinct vendors with drop-offs in a date range, answered from a partitioned copy.

    The job writes yellow trips partitioned by drop-off date and sorted by vendor
    within the files, then asks the copy: the date filter prunes to the partitions
    in range and never opens the others.
    """
    trips = table(spark, data_dir, "yellow_trips").withColumn(
        "dropoff_date", calendar_date("tpep_dropoff_datetime"))
    path = f"{run_dir(spark, 'vendors_in_period')}/yellow_by_dropoff_date"
    write_partitioned(trips, path, ["dropoff_date"], ["VendorID"])
    return distinct_vendors(spark.read.parquet(path), "dropoff_date", first, last)


def vendors_in_period_plain(spark: SparkSession, data_dir: str, first: str = "2020-03-01",
                            last: str = "2020-03-15") -> DataFrame:
    """The same question on the unpartitioned table: a filtered full scan."""
    trips = table(spark, data_dir, "yellow_trips")
    return (trips.filter(on_dates("tpep_dropoff_datetime", first, last))
            .select("VendorID").distinct())


# ---------------------------------------------------------------------------
# The same reports in SQL over the raw tables (DuckDB dialect).

TRIPS_BY_SERVICE_SQL = """
SELECT 'green' AS service_type, CAST(COUNT(*) AS BIGINT) AS num_trips FROM green_trips
UNION ALL
SELECT 'yellow', CAST(COUNT(*) AS BIGINT) FROM yellow_trips
"""

TRIPS_ON_DAY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS num_trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2020-03-15'
"""

SHORT_TRIP_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS num_trips FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) >= DATE '2019-11-01'
  AND CAST(lpep_pickup_datetime AS DATE) < DATE '2019-12-01'
  AND trip_distance <= 1
"""

ZERO_FARE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS num_trips FROM yellow_trips WHERE fare_amount = 0
"""

TRIP_ROW_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS num_rows,
       CAST(COUNT(passenger_count) AS BIGINT) AS num_with_passengers
FROM yellow_trips
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT CAST(COUNT(DISTINCT PULocationID) AS BIGINT) AS num_locations FROM yellow_trips
"""

LONGEST_TRIPS_SQL = """
WITH d AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 3600.0
           AS trip_duration
  FROM yellow_trips)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trip_duration DESC, tpep_pickup_datetime,
                                        tpep_dropoff_datetime) AS INTEGER) AS position,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration
FROM d ORDER BY position LIMIT 3
"""

LEAST_FREQUENT_ZONES_SQL = """
WITH z AS (
  SELECT z.Zone, CAST(COUNT(*) AS BIGINT) AS num_trips
  FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY z.Zone)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_trips, Zone NULLS LAST) AS INTEGER) AS position,
       Zone, num_trips
FROM z ORDER BY position LIMIT 3
"""

LONGEST_DISTANCE_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, MAX(trip_distance) AS max_distance
  FROM green_trips WHERE trip_distance < 100 GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_distance DESC, pickup_date) AS INTEGER) AS position,
       pickup_date, max_distance
FROM d
"""

TOP_PICKUP_ZONE_SQL = """
SELECT t.PULocationID, z.Zone, SUM(t.total_amount) AS sum_amount
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2019-11-18'
GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 1
"""

TOP_TIP_DROPOFF_SQL = """
WITH m AS (
  SELECT * FROM green_trips
  WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'),
busiest AS (SELECT PULocationID FROM m GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
target AS (SELECT z.Zone FROM busiest b JOIN taxi_zones z ON b.PULocationID = z.LocationID)
SELECT dz.Zone AS dropoff_zone, MAX(m.tip_amount) AS max_tip
FROM m JOIN taxi_zones pz ON m.PULocationID = pz.LocationID
       JOIN taxi_zones dz ON m.DOLocationID = dz.LocationID
WHERE pz.Zone IN (SELECT Zone FROM target) AND m.tip_amount IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

BEST_ZONE_OF_YEAR_SQL = f"""
WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT pickup_zone, SUM(revenue_monthly_total_amount) AS yearly_revenue
FROM mart
WHERE service_type = 'Green' AND revenue_month >= DATE '2019-01-01'
  AND revenue_month < DATE '2020-01-01'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT CAST(COALESCE(SUM(total_monthly_trips), 0) AS BIGINT) AS num_trips
FROM mart WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

_HOURLY_GREEN_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
       SUM(total_amount) AS amount, CAST(COUNT(*) AS BIGINT) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
GROUP BY 1, 2
"""

_HOURLY_YELLOW_SQL = _HOURLY_GREEN_SQL.replace("lpep_", "tpep_").replace("green_", "yellow_")

HOURLY_ZONE_REVENUE_SQL = f"""
SELECT 'green' AS service, * FROM ({_HOURLY_GREEN_SQL})
UNION ALL
SELECT 'yellow' AS service, * FROM ({_HOURLY_YELLOW_SQL})
"""

HOURLY_SERVICE_COMPARISON_SQL = f"""
WITH g AS ({_HOURLY_GREEN_SQL}), y AS ({_HOURLY_YELLOW_SQL})
SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
"""

LABELLED_HOURLY_REVENUE_SQL = f"""
WITH c AS ({HOURLY_SERVICE_COMPARISON_SQL})
SELECT c.hour, c.zone, z.Borough AS borough, z.Zone AS zone_name, c.green_amount,
       c.green_number_records, c.yellow_amount, c.yellow_number_records
FROM c JOIN taxi_zones z ON c.zone = z.LocationID
"""

_REVENUE_COLS = ("PULocationID, {pickup} AS pickup_datetime, fare_amount, extra, mta_tax, "
                 "tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                 "congestion_surcharge, passenger_count, trip_distance")

MONTHLY_REVENUE_REPORT_SQL = f"""
WITH t AS (
  SELECT {_REVENUE_COLS.format(pickup="lpep_pickup_datetime")}, 'green' AS service_type
  FROM green_trips
  UNION ALL
  SELECT {_REVENUE_COLS.format(pickup="tpep_pickup_datetime")}, 'yellow' AS service_type
  FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       SUM(fare_amount) AS revenue_monthly_fare,
       SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax,
       SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       SUM(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       AVG(passenger_count) AS avg_monthly_passenger_count,
       AVG(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""

SERVICE_DISTANCE_ROLLUP_SQL = f"""
WITH r AS ({MONTHLY_REVENUE_REPORT_SQL}),
s AS (SELECT upper(service_type) AS service_type_fmt,
             SUM(avg_monthly_trip_distance) AS sum_avg_trip_distance
      FROM r GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY service_type_fmt DESC) AS INTEGER) AS position,
       service_type_fmt, sum_avg_trip_distance
FROM s
"""

ROWS_BY_SOURCE_FILE_SQL = """
WITH m AS (
  SELECT 'yellow' AS service, source_file FROM yellow_trips
  WHERE source_file LIKE '%_tripdata_2020%'
  UNION ALL
  SELECT 'green', source_file FROM green_trips WHERE source_file LIKE '%_tripdata_2020%')
SELECT service, source_file, CAST(COUNT(*) AS BIGINT) AS num_rows FROM m GROUP BY 1, 2
UNION ALL
SELECT service, NULL, CAST(COUNT(*) AS BIGINT) FROM m GROUP BY 1
"""

SERVICE_MARKET_SHARE_SQL = f"""
WITH trips AS ({' UNION ALL '.join(
    f"SELECT '{service}' AS service_type, {pickup} AS pickup, {location} AS location FROM {name}"
    for service, (name, pickup, location) in PICKUPS.items())}),
counts AS (
  SELECT COALESCE(z.Borough, 'Unknown') AS pickup_borough,
         CAST(date_trunc('month', pickup) AS DATE) AS trip_month, service_type,
         COUNT(*) AS num_trips
  FROM trips LEFT JOIN taxi_zones z ON location = z.LocationID GROUP BY 1, 2, 3)
SELECT *, num_trips / SUM(num_trips) OVER (PARTITION BY pickup_borough, trip_month) AS share
FROM counts
"""

UNMATCHED_LOCATIONS_SQL = """
WITH ids AS (
  SELECT 'yellow' AS service, 'pickup' AS role, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips)
SELECT service, role, location_id, CAST(COUNT(*) AS BIGINT) AS num_rows
FROM ids
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
"""

SOURCE_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'yellow_trips' AS source, MAX(tpep_pickup_datetime) AS max_pickup FROM yellow_trips
  UNION ALL
  SELECT 'green_trips', MAX(lpep_pickup_datetime) FROM green_trips),
a AS (
  SELECT source, max_pickup,
         (epoch_us(TIMESTAMPTZ '2021-01-01 12:00:00+00') - epoch_us(max_pickup)) / 3600000000.0
           AS age_hours
  FROM n)
SELECT source, max_pickup, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
         AS status
FROM a
"""

BASE_CODES_SQL = """
WITH c AS (
  SELECT dispatching_base_num, CAST(COUNT(*) AS BIGINT) AS num_trips
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1),
r AS (SELECT *, trim(substr(dispatching_base_num, 2)) AS rest FROM c),
n AS (SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]{1,18}') THEN CAST(rest AS BIGINT) END
                  AS n FROM r)
SELECT dispatching_base_num,
       CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || format('{:03x}', n) END AS base_code,
       num_trips
FROM n
"""

VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""


def main(argv: list[str] | None = None) -> int:
    """``python -m farebox.plans.reports --green G --yellow Y --output O [--replace]``."""
    import argparse

    from farebox.session import build_session
    parser = argparse.ArgumentParser(description="Monthly revenue per pickup location and service")
    parser.add_argument("--green", required=True, help="green trips (Parquet files or folder)")
    parser.add_argument("--yellow", required=True, help="yellow trips (Parquet files or folder)")
    parser.add_argument("--output", required=True, help="folder for the single-file report")
    parser.add_argument("--replace", action="store_true", help="replace an earlier report")
    args = parser.parse_args(argv)
    spark = build_session("monthly-revenue-report")
    run_revenue_report(spark, args.green, args.yellow, args.output, replace=args.replace)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
