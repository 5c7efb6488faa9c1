"""Warehouse jobs: staged services, union, clean trips, fact, dimensions, revenue mart.

Each job reads the raw tables from ``data_dir`` and returns its model. ``trip_fact``
stores the fact under its column contract; the others stay lazy so Spark plans the
whole chain as one job with one de-duplication shuffle and one aggregate shuffle.

The ``*_SQL`` constants state the same models in plain SQL over the raw tables; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas as S
from farebox.models import warehouse as wh
from farebox.plans.common import run_dir, table
from farebox.plans.loads import LOAD_FHV_YEAR_SQL, loaded_fhv


def staged_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.stage_green(table(spark, data_dir, "green_trips"))


def staged_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.stage_yellow(table(spark, data_dir, "yellow_trips"))


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips: renamed, typed, exact money, rows without a vendor removed."""
    return staged_green(spark, data_dir)


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips: renamed, typed, exact money, rows without a vendor removed."""
    return staged_yellow(spark, data_dir)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both staged services in one table with a service tag and yellow defaults."""
    return wh.union_trips(staged_green(spark, data_dir), staged_yellow(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated trips with a surrogate trip id and the payment description."""
    return wh.clean_trips(union_trips(spark, data_dir), table(spark, data_dir, "payment_types"))


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact, lazily, with its column contract already enforced."""
    return wh.trip_fact(clean_trips(spark, data_dir), table(spark, data_dir, "taxi_zones"))


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact, check its 27-column contract, store it, and read it back."""
    fact = build_trip_fact(spark, data_dir)
    path = f"{run_dir(spark, 'trip_fact')}/trip_fact"
    fact.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return wh.enforce_contract(stored, S.TRIP_FACT_COLUMNS)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension from the zone lookup."""
    return wh.zone_dimension(table(spark, data_dir, "taxi_zones"))


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors present in the trip fact, with their names."""
    return wh.vendor_dimension(build_trip_fact(spark, data_dir))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart per pickup zone name and service."""
    return wh.monthly_zone_revenue(build_trip_fact(spark, data_dir))


# ---------------------------------------------------------------------------
# The same models in SQL over the raw tables (DuckDB dialect).

def _money(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,9))"


_MONEY_SQL = ", ".join(f"{_money(c)} AS {c}" for c in
                       ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"))

STAGE_GREEN_SQL = f"""
SELECT VendorID AS vendor_id, RatecodeID AS rate_code_id, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       {_money('trip_distance')} AS trip_distance, trip_type, {_MONEY_SQL},
       {_money('ehail_fee')} AS ehail_fee,
       {_money('improvement_surcharge')} AS improvement_surcharge,
       {_money('total_amount')} AS total_amount, payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_SQL = f"""
SELECT VendorID AS vendor_id, RatecodeID AS rate_code_id, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       {_money('trip_distance')} AS trip_distance, {_MONEY_SQL},
       {_money('improvement_surcharge')} AS improvement_surcharge,
       {_money('total_amount')} AS total_amount, payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

_UNION_COLS = ", ".join(S.names(S.STAGE_GREEN_COLUMNS))

UNION_TRIPS_SQL = f"""
WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL})
SELECT {_UNION_COLS}, 'Green' AS service_type FROM g
UNION ALL
SELECT {_UNION_COLS.replace('trip_type', 'CAST(1 AS INTEGER) AS trip_type')
        .replace('ehail_fee', 'CAST(0 AS DECIMAL(38,9)) AS ehail_fee')},
       'Yellow' AS service_type FROM y
"""

_CLEAN_ORDER = [c for c in S.names(S.CLEAN_TRIP_COLUMNS)
                if c not in ("trip_id", "payment_type_description")]
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in ["dropoff_datetime"] + [
    c for c in _CLEAN_ORDER if c not in wh.DEDUP_KEYS and c != "dropoff_datetime"])

CLEAN_TRIPS_SQL = f"""
WITH u AS ({UNION_TRIPS_SQL}),
p AS (SELECT * REPLACE (COALESCE(payment_type, 0) AS payment_type) FROM u),
d AS (
  SELECT * FROM p
  QUALIFY ROW_NUMBER() OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id,
                             service_type ORDER BY {_TIE_BREAK}) = 1)
SELECT md5(concat_ws('-', CAST(vendor_id AS VARCHAR),
                     strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                     CAST(pickup_location_id AS VARCHAR), service_type)) AS trip_id,
       {', '.join('d.' + c for c in _CLEAN_ORDER)},
       COALESCE(pt.description, 'Unknown') AS payment_type_description
FROM d LEFT JOIN payment_types pt ON d.payment_type = pt.payment_type
"""

TRIP_FACT_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       c.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
       c.trip_distance, c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                      date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
         AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({TRIP_FACT_SQL})
SELECT COALESCE(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       SUM(fare_amount) AS revenue_monthly_fare,
       SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax,
       SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(ehail_fee) AS revenue_monthly_ehail_fee,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       CAST(COUNT(*) AS BIGINT) AS total_monthly_trips,
       AVG(passenger_count) AS avg_monthly_passenger_count,
       CAST(AVG(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM f
GROUP BY 1, 2, 3
"""

ZONE_DIMENSION_SQL = """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

VENDOR_DIMENSION_SQL = f"""
WITH f AS ({TRIP_FACT_SQL})
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
                      WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM f
"""


# ---------------------------------------------------------------------------
# For-hire vehicles and model sizes


def stage_fhv(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips from the raw table one pass of monthly loads builds."""
    return wh.stage_fhv(loaded_fhv(spark, data_dir, year))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the revenue mart and of the staged for-hire trips."""
    from pyspark.sql import functions as F
    mart = monthly_zone_revenue(spark, data_dir).agg(F.count(F.lit(1)).alias("num_rows"))
    fhv = stage_fhv(spark, data_dir).agg(F.count(F.lit(1)).alias("num_rows"))
    return (mart.select(F.lit("monthly_zone_revenue").alias("model"), "num_rows")
            .unionByName(fhv.select(F.lit("stage_fhv").alias("model"), "num_rows")))


STAGE_FHV_SQL = f"""
WITH raw AS ({LOAD_FHV_YEAR_SQL})
SELECT unique_row_id, dispatching_base_num, pickup_datetime,
       dropOff_datetime AS dropoff_datetime, PUlocationID AS pickup_location_id,
       DOlocationID AS dropoff_location_id, SR_Flag AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM raw WHERE dispatching_base_num IS NOT NULL
"""

MODEL_ROW_COUNTS_SQL = f"""
SELECT 'monthly_zone_revenue' AS model, CAST(COUNT(*) AS BIGINT) AS num_rows
FROM ({MONTHLY_ZONE_REVENUE_SQL})
UNION ALL
SELECT 'stage_fhv', CAST(COUNT(*) AS BIGINT) FROM ({STAGE_FHV_SQL})
"""
